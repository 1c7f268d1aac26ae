"""Find out about text columns: the tightest type of each, the values that dominate it, and how a file's values differ from earlier ones.

Each function turns the columns into rows (column, value), so that one grouped
aggregate serves them all. What tasks send on is a few numbers or a sketch per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ferry.functions.fields import null_marker, strict_date, strict_timestamp_ntz

#: The most digits that a decimal can hold.
MAX_DIGITS = 38


def column_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and column of ``df``: the columns to ``keep``, ``column`` (its name) and ``value``."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns))
    return df.select(*keep, F.explode(pairs).alias("_pair")).select(*keep, "_pair.*")


def narrowest_types(df: DataFrame, columns: Sequence[str], marker: str = "\\N") -> DataFrame:
    """(column, type, nullable): the first type that gives back every value of a text column exactly.

    Tried in this order: INT, BIGINT, DECIMAL(p,s), DATE, TIMESTAMP_NTZ, STRING. A value that is
    exactly ``marker`` is null. Whether a type holds all values is known from what each task
    knows of its own, so one deviating value anywhere is enough to widen the type.
    """
    value = F.col("value")
    # Numbers as they are written back: no sign but a minus, no leading zeros, no minus before a zero.
    number = value.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z") & ~value.rlike(r"\A-[0.]+\z")
    whole = number & ~value.contains(".")
    scale = F.length(F.regexp_extract(value, r"\.([0-9]+)\z", 1))
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    facts = column_values(df, columns).withColumn("value", null_marker(value, marker)).groupBy("column").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("filled"),
        count(whole & value.try_cast("int").isNotNull()).alias("ints"),
        count(whole & value.try_cast("bigint").isNotNull()).alias("bigints"),
        count(number).alias("numbers"),
        F.min(scale).alias("least_scale"),
        F.max(scale).alias("scale"),
        F.max(F.length(F.regexp_extract(value, r"\A-?([0-9]+)", 1))).alias("before_point"),
        F.count(strict_date(value)).alias("dates"),
        F.count(strict_timestamp_ntz(value)).alias("timestamps"),
    )
    fits = lambda found: (F.col("filled") > 0) & (F.col(found) == F.col("filled"))
    digits = F.col("before_point") + F.col("scale")
    decimal = fits("numbers") & (F.col("least_scale") == F.col("scale")) & (digits <= MAX_DIGITS)
    kind = (
        F.when(fits("ints"), "INT")
        .when(fits("bigints"), "BIGINT")
        .when(decimal, F.format_string("DECIMAL(%d,%d)", digits, "scale"))
        .when(fits("dates"), "DATE")
        .when(fits("timestamps"), "TIMESTAMP_NTZ")
        .otherwise("STRING")
    )
    return facts.select("column", kind.alias("type"), (F.col("filled") < F.col("rows")).alias("nullable"))


def with_types(df: DataFrame, types: Mapping[str, str], marker: str = "\\N") -> DataFrame:
    """Text columns read as the given types; ``marker`` is null."""
    return df.select(*(null_marker(F.col(c), marker).cast(kind).alias(c) for c, kind in types.items()))


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = 0.01, marker: str = "\\N", fan_in: int = 256) -> DataFrame:
    """(column, value, approx_count): every value that at least ``share`` of the rows have in a column.

    A first pass keeps a sketch of bounded size per column, over hashes of the values. It can't miss a
    frequent value, but it may add others and its counts are too high or low by up to a few percent
    of the limit. So a second pass counts the few candidates exactly. Sketches are merged in
    two levels, as a single task shouldn't get one from each input split. ``marker`` is never listed.
    """
    tracked = int(100 / share)
    values = column_values(df, columns).withColumn("value", null_marker("value", marker))
    hashed = values.select("column", F.xxhash64("value").alias("hash"), F.col("value").isNotNull().alias("filled"))
    parts = hashed.groupBy("column", F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("part")).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k_accumulate(hash, {tracked}) FILTER (WHERE filled)").alias("sketch")
    )
    merged = parts.groupBy("column").agg(F.sum("rows").alias("rows"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    likely = merged.select("column", "rows", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")).alias("found"))
    # At most 2 / share rows per column.
    likely = F.broadcast(likely.select("column", "rows", F.col("found.item").alias("hash")))
    chosen = values.where("value is not null").withColumn("hash", F.xxhash64("value")).join(likely, ["column", "hash"])
    counted = chosen.groupBy("column", "value").agg(F.count("*").alias("approx_count"), F.first("rows").alias("rows"))
    return counted.where(F.col("approx_count") >= share * F.col("rows")).select("column", "value", "approx_count")


@F.pandas_udf(DoubleType())
def greatest_difference(own: pd.Series, other: pd.Series) -> pd.Series:
    """How far the shares of values up to x differ at most between two sorted lists of equal length; null if one is missing."""

    def between(a: np.ndarray, b: np.ndarray) -> float:
        places = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, places, "right") - np.searchsorted(b, places, "right")).max() / len(a)

    return pd.Series([None if a is None or b is None else between(a, b) for a, b in zip(own, other)], dtype="float64")


def value_drift(df: DataFrame, file: str, columns: Sequence[str], k: int = 16384, steps: int = 2000) -> DataFrame:
    """(file, column, n_values, drift): how unlike all earlier files' values those of each file are distributed.

    Drift is the greatest difference between two shares over all x: that of the file's
    values up to x, and that of all earlier files' values (by file name). 0 means equal
    distributions, 1 disjoint ones; null, that no earlier file has values. Columns hold whole
    numbers or null. A file is reduced to a quantile sketch per column, whose ranks are off by under 0.0005
    at this size, and the sketches of earlier files are merged one by one, a row per file. ``steps``
    quantiles of either side are compared, which adds at most 1 / ``steps``.
    """
    values = column_values(df, columns, [file]).where("value is not null")
    files = values.groupBy(file, "column").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_bigint(F.col("value").cast("long"), F.lit(k)).alias("sketch")
    )
    before = Window.partitionBy("column").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("earlier", F.kll_merge_agg_bigint("sketch").over(before))
    grid = F.array(*(F.lit(i / steps) for i in range(1, steps + 1)))
    own = F.kll_sketch_get_quantile_bigint("sketch", grid)
    other = F.when(F.kll_sketch_get_n_bigint("earlier") > 0, F.kll_sketch_get_quantile_bigint("earlier", grid))
    return files.select(file, "column", "n_values", own.alias("own"), other.alias("other")).select(
        file, "column", "n_values", greatest_difference("own", "other").alias("drift")
    )
