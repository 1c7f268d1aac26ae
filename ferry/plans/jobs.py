"""Reusable jobs: convert a table, compact files, query a view."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sinks.writers import write
from ferry.sources.evolved import load_evolved
from ferry.sources.formats import Format, Source, Target
from ferry.sources.readers import load


# Reading back CSV written by ``write``: records may span lines, and with a null
# marker no writer emits (a value equal to it would read as null), only an
# unquoted empty field reads as null while a quoted empty field stays the empty
# string.
CSV_DECODE_OPTIONS = {"multiLine": "true", "nullValue": "\u0000ferry:null\u0000"}


def convert(spark: SparkSession, source: Source, target: Target) -> DataFrame:
    """Copy ``source`` to ``target`` unchanged and return the target read back.

    The plan is a scan followed by a write: no shuffle, one task per input
    split.  Rows, repeats, column order, types and nulls are kept as far as the
    target format can hold them.  The target must not exist unless its mode is
    ``overwrite``, and a target holding a source file is always refused.
    """
    df = load(spark, source)
    write(df, target)
    return read_back(spark, target, df)


def convert_evolved(spark: SparkSession, path: str, target: Target, fmt: Format = Format.AVRO) -> DataFrame:
    """Copy a folder of files with different schema versions to one table, see ``load_evolved``; returns it read back."""
    df = load_evolved(spark, path, fmt)
    write(df, target)
    return read_back(spark, target, df)


def read_back(spark: SparkSession, target: Target, written: DataFrame | None = None) -> DataFrame:
    """Read a written target in its own format.

    Text formats that do not store types (CSV without a header, JSON) are read
    with ``written``'s schema when it is given.  CSV is decoded by the rules it
    was written with: quoted values may span lines, an unquoted empty field is
    null and a quoted empty field is the empty string.
    """
    fmt = Format.of(target.format)
    schema = None
    if written is not None and fmt in (Format.JSON, Format.CSV):
        schema = written.schema
    options = {k: v for k, v in dict(target.options).items() if k not in ("compression", "avroSchema")}
    if fmt in (Format.CSV, Format.CSV_HEADER):
        options.pop("header", None)
        options = {**CSV_DECODE_OPTIONS, **options}
    return load(spark, Source(target.path, fmt, options, schema))


def convert_all(spark: SparkSession, plan: Sequence[tuple[str, Source, Target]]) -> DataFrame:
    """Run named conversions one after the other and report on each; one that fails doesn't stop the others.

    Returns ``source`` (the name), ``source_format``, ``target_format``, ``status`` (done or
    failed), ``rows_in``, ``rows_out`` (read back from the target) and ``error``.
    """
    report = []
    for name, source, target in plan:
        rows_in = rows_out = error = None
        try:
            rows_in = load(spark, source).count()
            rows_out = convert(spark, source, target).count()
        except Exception as failure:  # whatever stops one conversion is reported, not raised
            error = f"{type(failure).__name__}: {failure}"
        formats = (Format.of(source.format).value, Format.of(target.format).value)
        report.append((name, *formats, "failed" if error else "done", rows_in, rows_out, error))
    return spark.createDataFrame(
        report, "source string, source_format string, target_format string, status string, rows_in long, rows_out long, error string"
    )


def sql_over_view(
    spark: SparkSession, df: DataFrame, view: str, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``query`` with named parameters.

    Parameters are bound by Spark (``:name`` markers), never spliced into the
    text, so values need no quoting.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=dict(args or {}))


def equals_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly: case, spaces and Unicode form all count."""
    return df.where(F.col(column) == F.lit(value))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (ascending), as a table.

    With an ordering Spark plans a top-``n`` (each task keeps its best ``n``),
    so the cost does not grow with a full sort.  Without one the rows are any
    ``n``.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    return df.limit(n)


def input_bytes(df: DataFrame) -> int:
    """Size in bytes that Spark's statistics give for ``df`` (file sizes for a plain scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def compact(
    spark: SparkSession,
    source: Source,
    target: Target,
    max_files: int | None = None,
    target_file_bytes: int = 512 * 1024 * 1024,
) -> DataFrame:
    """Rewrite ``source`` into fewer, larger files under ``target`` and read it back.

    The number of files is ``max_files`` when given, otherwise the input size
    divided by ``target_file_bytes`` (at least one).  ``coalesce`` merges
    input splits into that many write tasks without a shuffle, so each task
    reads about one output file's worth of small files.  Every row is kept:
    the result is the same multiset of rows.
    """
    df = load(spark, source)
    if max_files is None:
        max_files = max(1, -(-input_bytes(df) // target_file_bytes))
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    write(df.coalesce(max_files), target)
    return read_back(spark, target, df)
