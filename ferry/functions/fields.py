"""Column expressions over delimited text.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Timestamps count microseconds in 64 bits.
LAST_EPOCH_SECOND = (2**63 - 1) // 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(delimiter: str) -> str:
    """A Java regular expression matching ``delimiter`` literally.

    Spark's ``split`` takes a pattern; a delimiter such as ``|`` must not be
    read as one.  A backslash before a non-alphanumeric character always
    quotes it in Java regular expressions.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def split_literal(line: Column | str, delimiter: str, drop_trailing_empty: bool = False) -> Column:
    """Split ``line`` on the literal ``delimiter`` into an array of strings.

    Every field is kept as written: empty fields are ``''``, trailing empty
    fields are kept, a blank line is one empty field.  With
    ``drop_trailing_empty`` the result follows the JVM's ``String.split``:
    trailing empty fields are removed, except that a blank line stays ``['']``.
    """
    parts = F.split(_col(line), literal_pattern(delimiter), -1)
    if not drop_trailing_empty:
        return parts
    # 1-based position, from the end, of the last non-empty field (0 if none).
    last = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    keep = F.when(last > 0, F.size(parts) - last + 1).otherwise(
        F.when(_col(line) == F.lit(""), F.lit(1)).otherwise(F.lit(0))
    )
    return F.when(keep > 0, F.slice(parts, 1, keep)).otherwise(F.array().cast("array<string>"))


def field_count(line: Column | str, delimiter: str) -> Column:
    """Number of ``delimiter``-separated fields, trailing empty fields counted; a blank line has one.

    Counts delimiters by what removing them takes away, which is cheaper than splitting.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    text = _col(line)
    removed = F.length(text) - F.length(F.replace(text, F.lit(delimiter), F.lit("")))
    return (removed / len(delimiter)).cast("int") + 1


def null_marker(value: Column | str, marker: str = "\\N") -> Column:
    """Null where ``value`` is exactly the null marker (``\\N`` by default), else ``value``."""
    v = _col(value)
    return F.when(v != F.lit(marker), v)


def digits_to_int(value: Column | str, type_name: str = "int") -> Column:
    """The base-10 integer if ``value`` is only ASCII digits (and fits), else null."""
    v = _col(value)
    return F.when(v.rlike(r"\A[0-9]+\z"), v.try_cast(type_name))


def strict_date(value: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """The date if ``value`` is exactly a valid date in ``pattern``, else null.

    Only fixed-width numeric patterns are accepted (``yyyy``, ``MM``, ``dd``
    and literal separators): the shape is checked with a regular expression
    first, so a short day or a four-digit year in the wrong place gives null.
    """
    shape = "".join(r"[0-9]" if ch in "yMd" else ("\\" + ch if not ch.isalnum() else ch) for ch in pattern)
    v = _col(value)
    return F.when(v.rlike(rf"\A{shape}\z"), F.try_to_date(v, pattern))


def strict_timestamp_ntz(value: Column | str) -> Column:
    """A zone-less timestamp if ``value`` is exactly ``yyyy-MM-dd HH:mm:ss`` and valid, else null."""
    v = _col(value)
    return F.when(
        v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        v.try_cast("timestamp_ntz"),
    )


def epoch_text_to_timestamp(value: Column | str) -> Column:
    """The UTC instant for epoch-seconds text of the form ``<digits>.0``, else null.

    Null too if the instant lies beyond the last timestamp that Spark can hold.
    """
    seconds = F.regexp_extract(_col(value), r"\A([0-9]+)\.0\z", 1).try_cast("bigint")
    return F.when(seconds <= LAST_EPOCH_SECOND, F.timestamp_seconds(seconds))


def repair_utf8(value: Column | str) -> Column:
    """Bytes (or raw text) as a UTF-8 string; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))
