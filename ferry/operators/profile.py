"""Counts that describe deliveries: widths, reconciliation and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.fields import null_marker
from ferry.operators.split import with_field_count


def width_profile(lines: DataFrame, delimiter: str) -> DataFrame:
    """Lines per file and field count: ``file``, ``n_fields``, ``n_lines``."""
    counted = with_field_count(lines, delimiter)
    return (
        counted.groupBy("file", F.col("n_fields").cast("int").alias("n_fields"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def reconciliation(lines: DataFrame, delimiter: str, width: int) -> DataFrame:
    """Per file: ``lines_in``, ``rows_out`` (at least ``width`` fields) and ``rejected``.

    One grouped aggregate; each task pre-counts its own files, so a file
    holding a large share of the lines does not load one task.
    """
    counted = with_field_count(lines, delimiter)
    good = F.col("n_fields") >= F.lit(width)
    return counted.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count(F.when(good, F.lit(1))).alias("rows_out"),
        F.count(F.when(~good, F.lit(1))).alias("rejected"),
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], marker: str | None = "\\N", lg_k: int = 14, fan_in: int = 256
) -> DataFrame:
    """Per column: ``non_null`` (exact) and ``approx_distinct`` (HLL sketch estimate).

    Values equal to ``marker`` count as null; the empty string is a value.
    Each task builds one HLL sketch per column (``2**lg_k`` registers,
    relative error about ``1.04 / 2**(lg_k/2)``, under 1% at the default).
    Sketches are merged in two levels: tasks are spread over ``fan_in``
    groups by input partition, each group merges its tasks' sketches, and a
    last step merges the groups, so no single task receives one sketch per
    input split.  The one result row becomes one row per column.
    """
    partial = []
    final = []
    for c in columns:
        v = null_marker(F.col(c), marker) if marker is not None else F.col(c)
        # The sketch skips empty strings, which are values here, so sketch a 64-bit hash instead.
        hashed = F.when(v.isNotNull(), F.xxhash64(v))
        partial.append(F.count(v).alias(f"n_{c}"))
        partial.append(F.hll_sketch_agg(hashed, lg_k).alias(f"s_{c}"))
        final.append(F.sum(f"n_{c}").alias(f"n_{c}"))
        final.append(F.hll_sketch_estimate(F.hll_union_agg(f"s_{c}")).alias(f"d_{c}"))
    group = F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_group")
    wide = df.groupBy(group).agg(*partial).agg(*final)
    pairs = ", ".join(f"'{c}', `n_{c}`, `d_{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) as (column, non_null, approx_distinct)").select(
        F.col("column"), F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
    )


def repeat_report(lines: DataFrame) -> DataFrame:
    """Per file: ``lines_in``, ``repeated_in_file`` and ``repeated_from_earlier``.

    A non-blank line counts as ``repeated_from_earlier`` when the same text
    was first delivered in a file earlier by name, and as ``repeated_in_file``
    when it repeats an earlier line of its own file; it may count as both.
    Lines are compared by a 128-bit hash of their text.  Occurrences are first
    counted per (text, file), so a line repeated millions of times becomes one
    row per file; each text's first file then comes from an aggregate and a
    join, not from a window over all of the text's files.
    """
    text = F.col("line")
    keyed = lines.where(text != F.lit("")).select(
        "file", F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(0x5BD1E995), text).alias("_h2")
    )
    per_file = keyed.groupBy("_h1", "_h2", "file").agg(F.count(F.lit(1)).alias("_c"))
    firsts = per_file.groupBy("_h1", "_h2").agg(F.min("file").alias("_first"))
    per_file = per_file.join(firsts, ["_h1", "_h2"])
    repeats = per_file.groupBy("file").agg(
        F.sum(F.when(F.col("file") > F.col("_first"), F.col("_c")).otherwise(0)).alias("repeated_from_earlier"),
        F.sum(F.col("_c") - 1).alias("repeated_in_file"),
    )
    totals = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines_in"))
    return totals.join(repeats, "file", "left").select(
        "file",
        "lines_in",
        F.coalesce(F.col("repeated_in_file"), F.lit(0)).cast("bigint").alias("repeated_in_file"),
        F.coalesce(F.col("repeated_from_earlier"), F.lit(0)).cast("bigint").alias("repeated_from_earlier"),
    )
