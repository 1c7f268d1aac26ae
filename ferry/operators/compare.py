"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any fixed value works: it only gives the second row hash a different starting state.
_SECOND_HASH_SEED = 0x5BD1E995


def _row_hashes(cols: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes of a row; null flags are hashed too, since the hash skips nulls."""
    values = [F.col(c) for c in cols] + [F.isnull(F.col(c)) for c in cols]
    return F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(_SECOND_HASH_SEED), *values).alias("_h2")


def multiset_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``source`` and ``target``.

    Output: ``side`` (``'source'`` if the row has more copies there, else
    ``'target'``), the row's columns, and ``extra``, the difference in copies.
    Nulls compare equal.

    Rows are compared through a 128-bit hash: each side contributes
    (hash, +1 or -1) per row, summed per hash with map-side partial sums, so
    the shuffle carries 16 bytes per row rather than whole rows.  Only rows
    behind hashes whose sum is not zero are fetched again, through a join that
    AQE broadcasts when those hashes are few.
    """
    cols = source.columns
    target = target.select(*cols)
    signed = source.select(*_row_hashes(cols), F.lit(1).alias("_sign")).unionByName(
        target.select(*_row_hashes(cols), F.lit(-1).alias("_sign"))
    )
    diff = signed.groupBy("_h1", "_h2").agg(F.sum("_sign").alias("_d")).where(F.col("_d") != 0)
    rows = (
        source.select(*_row_hashes(cols), *cols)
        .unionByName(target.select(*_row_hashes(cols), *cols))
        .join(diff, ["_h1", "_h2"])
        .dropDuplicates(["_h1", "_h2"])
    )
    return rows.select(
        F.when(F.col("_d") > 0, F.lit("source")).otherwise(F.lit("target")).alias("side"),
        *cols,
        F.abs(F.col("_d")).cast("bigint").alias("extra"),
    )
