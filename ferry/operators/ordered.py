"""Write a table in one global order, in files of equal row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import passing_work_dir
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Target


def write_in_order(df: DataFrame, order: Sequence[str], rows_per_file: int, path: str, ranges: int = 1) -> DataFrame:
    """Write ``df``, sorted by ``order``, as ``<path>/file_no=<n>/`` with one Parquet file of ``rows_per_file`` rows each.

    Returns a list of the files: file_no (from 1), n_rows, and ``first_<c>`` and ``last_<c>`` for
    the leading ``ranges`` columns of ``order``. A lookup by these needs to open only the files whose
    range holds the key. Rows are sorted in ranges, one per task, so a row's place is its place in its range
    plus the rows of the ranges before it, and no value's rows have to fit into one task.
    """
    spark, columns = df.sparkSession, df.columns
    with passing_work_dir(spark, "ordered") as folder:
        ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
        write(ordered.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), Target(folder, Format.PARQUET))
        rows = spark.read.parquet(folder)
        # One row per range, so at most as many as a shuffle has partitions.
        sizes = rows.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        sizes = sizes.withColumn("_before", F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
        place = F.col("_before") + F.col("_at") - F.col("_first")
        placed = rows.join(F.broadcast(sizes), "_range").withColumn("file_no", F.floor(place / rows_per_file) + 1)
        placed = placed.repartition("file_no").sortWithinPartitions("file_no", "_at").select(*columns, "file_no")
        write(placed, Target(path, Format.PARQUET, partition_by=("file_no",)))
    leading = F.struct(*order[:ranges])
    stored = spark.read.schema(placed.schema).parquet(path)
    files = stored.groupBy("file_no").agg(F.count("*").alias("n_rows"), F.min(leading).alias("first"), F.max(leading).alias("last"))
    return files.select("file_no", "n_rows", *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in order[:ranges]))
