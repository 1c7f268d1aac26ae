"""Write a table in any supported format, with a guard against overwriting the input."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from ferry.sources.formats import AVRO_FORMAT, Format, Target

_MODES = {"errorifexists", "error", "overwrite", "append", "ignore"}

# Text formats write timestamps with microseconds by default (Spark's own default
# cuts them to milliseconds); callers may pass other formats.
TIMESTAMP_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class TargetOverlapsSource(ValueError):
    """Raised when a write would replace files that the written table reads."""


def _plain(uri: str) -> str:
    path = unquote(uri)
    path = re.sub(r"^file:/+", "/", path)
    return path.rstrip("/")


def _qualified(df: DataFrame, path: str) -> str:
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _plain(fs.makeQualified(hpath).toString())


def input_files(df: DataFrame) -> set[str]:
    """Files ``df`` reads, also when part of its plan is served from a cache.

    ``DataFrame.inputFiles`` looks at the optimised plan, where a cached
    sub-plan is an opaque leaf; the analysed plan still names the file relations.
    """
    files = set(df.inputFiles())
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            files.update(str(f) for f in relation.inputFiles())
    return files


def refuse_overlap(df: DataFrame, target_path: str) -> None:
    """Fail, before anything is written or deleted, if ``target_path`` holds an input file of ``df``.

    Spark deletes an overwrite target before its tasks read the source, so
    overwriting a folder the job reads from would destroy the input.
    """
    target = _qualified(df, target_path)
    prefix = target + "/"
    for f in input_files(df):
        plain = _plain(f)
        if plain == target or plain.startswith(prefix):
            raise TargetOverlapsSource(f"target {target_path} contains input file {f}; refusing to write")


def write(df: DataFrame, target: Target) -> str:
    """Write ``df`` to ``target`` and return the target path.

    CSV is written without a header, with a comma unless the options name
    another delimiter, and without trimming values (Spark trims on write by
    default).  CSV and JSON keep microseconds in timestamps.  Every other
    option is passed to Spark unchanged.
    ``Format.TEXT`` needs exactly one string column.  The default save mode
    refuses an existing target.
    """
    fmt = Format.of(target.format)
    mode = target.mode.lower()
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {target.mode!r}")
    refuse_overlap(df, target.path)
    options = dict(target.options)
    if fmt in (Format.CSV, Format.CSV_HEADER, Format.JSON):
        options = {**TIMESTAMP_TEXT_OPTIONS, **options}
    writer = df.write.mode(mode)
    if target.partition_by:
        writer = writer.partitionBy(*target.partition_by)
    if fmt in (Format.CSV, Format.CSV_HEADER):
        options.setdefault("delimiter", ",")
        options.setdefault("ignoreLeadingWhiteSpace", "false")
        options.setdefault("ignoreTrailingWhiteSpace", "false")
        options["header"] = "true" if fmt is Format.CSV_HEADER else options.get("header", "false")
        writer.options(**options).csv(target.path)
    elif fmt is Format.PARQUET:
        writer.options(**options).parquet(target.path)
    elif fmt is Format.AVRO:
        writer.options(**options).format(AVRO_FORMAT).save(target.path)
    elif fmt is Format.JSON:
        writer.options(**options).json(target.path)
    else:
        data_cols = [f for f in df.schema.fields if f.name not in target.partition_by]
        if len(data_cols) != 1 or not isinstance(data_cols[0].dataType, StringType):
            raise ValueError("text output needs exactly one string column")
        writer.options(**options).text(target.path)
    return target.path
