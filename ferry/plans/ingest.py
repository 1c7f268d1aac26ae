"""Ingest delivered text files (plain or gzipped) into tables of named string columns.

A delivery is a folder of text files; ``.gz`` files are decompressed by
Spark's codec lookup.  The files are read once, into a passing work folder; the
decompressed copy, the rejected lines and the accepted rows are all written from
there, and a lost executor rereads that copy rather than the archives.  Only
rejected lines are numbered, since only they need it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.split import (
    first_file_line,
    generated_names,
    names_from,
    python_field_count,
    rejected_lines,
    split_fields,
    with_field_count,
)
from ferry.plans.jobs import read_back
from ferry.session import list_subdirs, passing_work_dir, path_exists
from ferry.sinks.writers import write
from ferry.sources.formats import AVRO_FORMAT, Format, Target
from ferry.sources.readers import number_lines, save_scan, stored_path, text_lines_raw


def short_lines(scan: DataFrame, delimiter: str, width: int, drop_trailing_empty: bool = False) -> DataFrame:
    """Lines of a saved scan with fewer than ``width`` fields: ``file``, ``line_no``, ``line``, ``n_fields``."""
    short = with_field_count(scan, delimiter, drop_trailing_empty=drop_trailing_empty).where(F.col("n_fields") < width)
    return rejected_lines(number_lines(scan, short), delimiter, width, drop_trailing_empty=drop_trailing_empty)


def discovered_names(spark: SparkSession, path: str, delimiter: str, drop_trailing_empty: bool = False) -> list[str]:
    """``column_1..column_N``, N = field count of line 1 of the first non-empty file by name."""
    first = first_file_line(spark, path)
    return generated_names(0 if first is None else python_field_count(first, delimiter, drop_trailing_empty))


def ingest_text_files(
    spark: SparkSession,
    path: str,
    delimiter: str,
    target: Target,
    names: str | Sequence[str] | None = None,
    rejected_target: Target | None = None,
    text_copy_target: Target | None = None,
    drop_trailing_empty: bool = False,
) -> DataFrame:
    """Split every line of the files under ``path`` and write the named columns to ``target``.

    ``names`` None discovers ``column_1..column_N`` from the first line of the
    first file by name.  Lines with fewer fields go to ``rejected_target``
    (file, line_no, line, n_fields); without one, such a line fails the job.
    ``text_copy_target`` receives the decompressed lines, one per line.
    ``drop_trailing_empty`` splits like the JVM's ``String.split``.
    Returns ``target`` read back.
    """
    drop = drop_trailing_empty
    cols = names_from(names) if names is not None else discovered_names(spark, path, delimiter, drop)
    with passing_work_dir(spark, "text-scan") as folder:
        scan = save_scan(text_lines_raw(spark.read.text(path)), folder)
        if text_copy_target is not None:
            write(scan.select(F.col("line").alias("value")), text_copy_target)
        if rejected_target is not None:
            write(short_lines(scan, delimiter, len(cols), drop), rejected_target)
            write(split_fields(scan, delimiter, cols, short="skip", drop_trailing_empty=drop), target)
        else:
            write(split_fields(number_lines(scan), delimiter, cols, short="fail", drop_trailing_empty=drop), target)
    return read_back(spark, target)


def _below(root: str, uri: str) -> str:
    """A file's path below the folder ``root``, or all of it if it lies elsewhere."""
    path, root = unquote(uri), root.rstrip("/") + "/"
    place = path.find(root)
    return path[place + len(root) :] if place >= 0 else path


def ingest_files_resumably(
    spark: SparkSession,
    path: str,
    delimiter: str,
    names: str | Sequence[str],
    out_dir: str,
    files_per_commit: int | None = None,
) -> DataFrame:
    """Ingest the files under ``path``, subfolders included, into Avro under ``out_dir``; a rerun takes only new ones.

    Files are known by their path below ``path``, so equal names in different
    folders don't meet.  They are taken in that order, ``files_per_commit`` at a time
    (by default 16 for each core of the cluster, since an archive is one task).  Group
    ``n`` is written to ``data/group=<n>`` (Avro) and ``rejected/group=<n>`` (Parquet).
    Then its files are recorded in ``commits/group=<n>``; only groups recorded there
    count.  What an interrupted run left of a group is replaced by the next one, and
    nothing of a recorded group is read or written again.  Returns the accepted rows
    read back, in ``names``.
    """
    cols = names_from(names)
    commits = f"{out_dir}/commits"
    found = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    files = spark.createDataFrame([(_below(path, f), stored_path(f)) for f in found], "file STRING, path STRING")
    done = sorted(int(d[6:]) for d in list_subdirs(spark, commits) if path_exists(spark, f"{commits}/{d}/_SUCCESS"))
    if done:
        recorded = spark.read.schema("file STRING").json([f"{commits}/group={n}" for n in done])
        files = files.join(recorded, "file", "left_anti")
    pending = files.orderBy("file").collect()
    size = files_per_commit or 16 * spark.sparkContext.defaultParallelism
    for start in range(0, len(pending), size):
        group, number = pending[start : start + size], done[-1] + 1 if done else 0
        folder = f"group={number}"
        with passing_work_dir(spark, "text-scan") as scanned:
            scan = save_scan(text_lines_raw(spark.read.text([f["path"] for f in group])), scanned)
            write(split_fields(scan, delimiter, cols, short="skip"), Target(f"{out_dir}/data/{folder}", Format.AVRO, mode="overwrite"))
            write(short_lines(scan, delimiter, len(cols)), Target(f"{out_dir}/rejected/{folder}", Format.PARQUET, mode="overwrite"))
        record = spark.createDataFrame([(f["file"],) for f in group], "file STRING").coalesce(1)
        write(record, Target(f"{commits}/{folder}", Format.JSON, mode="overwrite"))
        done.append(number)
    if not done:
        return spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in cols))
    return spark.read.format(AVRO_FORMAT).load([f"{out_dir}/data/group={n}" for n in done]).select(*cols)
