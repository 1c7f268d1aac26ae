"""Split delimited lines into named string columns, and sort out lines that do not fit.

The input is a *lines table*: one row per delivered line with ``file``,
``line_no`` and ``line`` (see ``ferry.sources.readers.read_text_lines``).  The
split is one projection, so it fuses with the scan and any filter into a
single generated stage; nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.fields import field_count, split_literal
from ferry.sources.readers import stored_path

MATCH_DELIMITER = "::"
MATCH_FIELDS = (
    "match_id",
    "season",
    "matchday",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "match_date",
    "epoch_text",
)

DUMP_DELIMITER = "\u0001"
# Declared names of the eleven dump columns: the Spanish numerals one to eleven.
DUMP_NAMES = "uno dos tres cuatro cinco seis siete ocho nueve diez once"

_PARTS = "_parts"


def names_from(spec: str | Sequence[str]) -> list[str]:
    """Column names from a space-separated list or a sequence."""
    names = spec.split() if isinstance(spec, str) else list(spec)
    if not names:
        raise ValueError("at least one column name is needed")
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat: {names}")
    return names


def generated_names(width: int) -> list[str]:
    """``column_1`` .. ``column_<width>``, numbered from 1."""
    return [f"column_{i}" for i in range(1, max(width, 1) + 1)]


def with_field_count(
    lines: DataFrame, delimiter: str, line_col: str = "line", drop_trailing_empty: bool = False
) -> DataFrame:
    """Add the number of fields, ``n_fields``, to a lines table."""
    if drop_trailing_empty:
        return lines.withColumn("n_fields", F.size(split_literal(line_col, delimiter, True)))
    return lines.withColumn("n_fields", field_count(line_col, delimiter))


def _width_check(width: int, line_col: str, has_position: bool):
    where = (
        F.format_string(" (file %s, line %d)", F.col("file"), F.col("line_no"))
        if has_position
        else F.lit("")
    )
    message = F.concat(
        F.lit(f"expected {width} fields but found "),
        F.col("n_fields").cast("string"),
        where,
    )
    return F.when(F.col("n_fields") < F.lit(width), F.raise_error(message)).otherwise(F.lit(True))


def split_fields(
    lines: DataFrame,
    delimiter: str,
    names: str | Sequence[str],
    *,
    short: str = "fail",
    line_col: str = "line",
    keep: Sequence[str] = (),
    drop_trailing_empty: bool = False,
) -> DataFrame:
    """Split each line on the literal ``delimiter`` and name the first fields.

    Fields are strings exactly as written: no trimming, quoting or null
    marker; empty fields are ``''`` and a trailing empty field is kept (unless
    ``drop_trailing_empty``).  Fields beyond ``len(names)`` are ignored.

    ``short`` says what happens to a line with fewer fields than names:
    ``"fail"`` stops the job with an error naming both counts, ``"skip"``
    leaves it out (pair with ``rejected_lines`` to keep it).  The width check
    sits in a filter so that it survives column pruning, even under ``count()``.
    """
    cols = names_from(names)
    width = len(cols)
    counted = with_field_count(lines, delimiter, line_col, drop_trailing_empty)
    if short == "fail":
        has_position = "file" in lines.columns and "line_no" in lines.columns
        counted = counted.where(_width_check(width, line_col, has_position))
    elif short == "skip":
        counted = counted.where(F.col("n_fields") >= F.lit(width))
    else:
        raise ValueError("short must be 'fail' or 'skip'")
    return counted.withColumn(_PARTS, split_literal(line_col, delimiter, drop_trailing_empty)).select(
        *[F.col(c) for c in keep],
        *[F.get(F.col(_PARTS), i).alias(name) for i, name in enumerate(cols)],
    )


def rejected_lines(
    lines: DataFrame, delimiter: str, width: int, line_col: str = "line", drop_trailing_empty: bool = False
) -> DataFrame:
    """Lines with fewer than ``width`` fields: ``file``, ``line_no``, ``line``, ``n_fields``."""
    counted = with_field_count(lines, delimiter, line_col, drop_trailing_empty)
    return counted.where(F.col("n_fields") < F.lit(width)).select(
        "file", "line_no", F.col(line_col).alias("line"), F.col("n_fields").cast("int").alias("n_fields")
    )


def python_field_count(line: str, delimiter: str, drop_trailing_empty: bool = False) -> int:
    """Field count of one line, by the same rules as ``split_literal``."""
    parts = line.split(delimiter)
    if drop_trailing_empty and line != "":
        while parts and parts[-1] == "":
            parts.pop()
    return len(parts)


def first_line_width(lines: DataFrame, delimiter: str) -> int:
    """Field count of line 1 of the first non-empty file in file-name order (0 if none).

    Computed as one aggregate over the lines numbered 1, so only a single row
    reaches the driver.
    """
    row = (
        lines.where(F.col("line_no") == 1)
        .agg(F.min_by(F.col("line"), F.col("file")).alias("line"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    if row is None or row["n"] == 0:
        return 0
    return python_field_count(row["line"], delimiter)


def first_file_line(spark: SparkSession, path: str) -> str | None:
    """Line 1 of the first non-empty text file under ``path``, taking files in name order.

    Reads one line per file tried, from the split that starts the file, so it
    costs a listing and a tiny job regardless of the input size.
    """
    files = sorted(spark.read.text(path).inputFiles(), key=lambda f: (unquote(f).rsplit("/", 1)[-1], f))
    for f in files:
        first = (
            spark.read.text(stored_path(f))
            .where(F.col("_metadata.file_block_start") == 0)
            .limit(1)
            .collect()
        )
        if first:
            return first[0]["value"]
    return None
