"""Keyed merges: keep one row per key, the latest by an ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest.

    A grouped ``max`` over a struct led by the ordering columns.  It is an
    aggregate, so each task first reduces its own rows per key before the
    shuffle: a hot key costs one row per task, not all of its copies.  Rows
    tied on ``order`` must be equal in every column (as for exact repeats),
    otherwise the greatest remaining column decides.  Columns keep their order.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    merged = df.groupBy(*key).agg(packed)
    return merged.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in df.columns])
