"""Readers for every supported format, plus line-numbered text deliveries."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ferry.session import new_work_dir
from ferry.sources.formats import AVRO_FORMAT, Format, Source


def stored_path(uri: str) -> str:
    """The path of a file as Spark lists it, for reading just this file.

    Readers take brackets, braces, ``*``, ``?`` and backslashes as wildcards, so those in a name are escaped.
    """
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(uri))


def load(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``source`` in its format, forwarding every option to Spark's reader.

    Nothing is inferred from values: CSV columns stay strings, Parquet and
    Avro keep their stored schema, JSON and text follow ``source.schema`` when
    one is given.
    """
    fmt = Format.of(source.format)
    reader = spark.read.options(**dict(source.options))
    if source.schema is not None:
        reader = reader.schema(source.schema)
    if fmt is Format.CSV:
        return reader.csv(source.path)
    if fmt is Format.CSV_HEADER:
        return reader.option("header", "true").csv(source.path)
    if fmt is Format.PARQUET:
        return reader.parquet(source.path)
    if fmt is Format.AVRO:
        return reader.format(AVRO_FORMAT).load(source.path)
    if fmt is Format.JSON:
        return reader.json(source.path)
    return reader.text(source.path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, column ``value``.

    Files whose name ends in ``.gz`` are decompressed; the final line feed of
    a file adds no row and a blank line is the empty string.
    """
    return spark.read.text(path)


def text_lines_raw(df: DataFrame) -> DataFrame:
    """Select what line numbering needs from a text scan (batch or streaming).

    Keeps the line and the identity of the input split it came from. Spark gives a
    file's name with special characters written as ``%23``; here it is as stored.
    """
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.when(name.contains("%"), decoded).otherwise(name).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def save_scan(raw: DataFrame, folder: str) -> DataFrame:
    """Read a text scan (see ``text_lines_raw``) once, into Parquet under ``folder``.

    Each line keeps its input split and its position there. How Spark cuts files
    into splits depends on the cores at hand when a scan starts, so two scans of the
    same files may not agree; everything that needs positions works from this copy.
    """
    raw.withColumn("_pos", F.monotonically_increasing_id()).write.parquet(folder)
    return raw.sparkSession.read.parquet(folder)


def number_lines(scan: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """The lines of a saved scan, or only the ``chosen`` rows of it, as ``file``, ``line_no`` and ``line``.

    A split is read in file order by one task, so a line's number is its place in
    its split plus the lines of the earlier splits of its file. Those counts have one
    row per split, so no file is ever funnelled through one task.
    """
    splits = scan.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n"))
    lines = scan if chosen is None else chosen
    return lines.join(splits, ["_path", "_block"]).select(
        "file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files (plain or gzipped) as a lines table: ``file``, ``line_no`` (1-based), ``line``.

    The files are read when this is called. The copy that the result works from stays
    in a work folder.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return number_lines(save_scan(text_lines_raw(spark.read.text(paths)), new_work_dir(spark, "text-lines")))


def text_schema_for_bytes(schema: StructType) -> StructType:
    """``schema`` with every top-level binary column declared as a string."""
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, BinaryType) else f.dataType, f.nullable, f.metadata)
            for f in schema.fields
        ]
    )


def read_parquet_bytes_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet whose text columns are unannotated byte arrays as strings.

    The schema is discovered once and the byte-array columns are re-declared as
    strings for this read only, so other reads in the session still see binary.
    The bytes are taken as UTF-8 without validation; see
    ``ferry.functions.repair_utf8`` for a repairing decode.
    """
    stored = spark.read.parquet(path).schema
    return spark.read.schema(text_schema_for_bytes(stored)).parquet(path)

