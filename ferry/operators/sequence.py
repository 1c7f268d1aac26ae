"""Previous-row lookups per key without putting a key's rows into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import shared_root


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``previous_<c>`` for each of ``columns``: its value in the previous row of the same key.

    Rows must be unique in ``key`` + ``order``.  Instead of a window per key,
    which would hold all rows of a hot key in one task, rows are range
    partitioned and sorted by (key, order), so a hot key spreads over several
    ordered partitions, and numbered in that order.  Inside a partition a
    row's predecessor is the previous number; the first row of a partition
    takes the last number of the previous non-empty partition, from a table
    with one row per partition (at most ``partitions`` rows, so broadcasting it
    is bounded).  Rows then meet their predecessor through an equi-join on the
    unique number, and the values are kept only where the key matches.  The
    numbered rows are checkpointed so that both sides of the join see the same
    numbers.  ``has_previous`` tells whether a predecessor exists; a row whose
    key holds a null never has one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, orders = list(key), list(order)
    numbered = (
        df.repartitionByRange(n, *keys, *orders)
        .sortWithinPartitions(*keys, *orders)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    shared_root(spark)
    numbered = numbered.checkpoint(eager=True)
    bounds = numbered.groupBy("_part").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    bounds = bounds.withColumn("_before", F.lag("_last").over(Window.orderBy("_part")))
    located = numbered.join(F.broadcast(bounds.select("_part", "_first", "_before")), "_part").withColumn(
        "_prev", F.when(F.col("_id") == F.col("_first"), F.col("_before")).otherwise(F.col("_id") - 1)
    )
    earlier = numbered.select(
        F.col("_id").alias("_prev"),
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.col(c).alias(f"_val_{c}") for c in columns],
    )
    joined = located.join(earlier, "_prev", "left")
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_key_{k}") for k in keys])
    same = F.coalesce(same, F.lit(False))
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"_val_{c}")).alias(f"previous_{c}") for c in columns],
        same.alias("has_previous"),
    )
