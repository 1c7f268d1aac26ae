"""Splitting lines on literal delimiters, widths and short-line handling."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ferry.functions.fields import field_count, literal_pattern, split_literal
from ferry.operators.split import (
    first_line_width,
    generated_names,
    names_from,
    rejected_lines,
    split_fields,
)


def jvm_split(line: str, delim: str) -> list[str]:
    """What the JVM's String.split(regex-quoted delim) returns, written out by hand."""
    parts = line.split(delim)
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_literal_pattern_quotes_regex_characters():
    assert literal_pattern("::") == "\\:\\:"
    assert literal_pattern("|") == "\\|"
    assert literal_pattern("a.b") == "a\\.b"
    with pytest.raises(ValueError):
        literal_pattern("")


def test_split_keeps_fields_as_written(spark):
    cases = [
        ("a::b::c", ["a", "b", "c"]),
        ("::b::c", ["", "b", "c"]),
        ("a::b::c::d", ["a", "b", "c", "d"]),
        ('"a::b"::c', ['"a', 'b"', "c"]),
        ("a::\\N::c", ["a", "\\N", "c"]),
        ("a:::b::c", ["a", ":b", "c"]),
        ("a::b::", ["a", "b", ""]),
        ("::::", ["", "", ""]),
        ("", [""]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(split_literal("line", "::")).collect()]
    assert got == [want for _, want in cases]


def test_pipe_is_not_a_pattern(spark):
    df = spark.createDataFrame([("a|b|c",), ("a,b",)], "line string")
    assert [r[0] for r in df.select(split_literal("line", "|")).collect()] == [["a", "b", "c"], ["a,b"]]


def test_drop_trailing_empty_matches_the_jvm_on_every_short_string(spark):
    lines = ["".join(p) for n in range(0, 7) for p in itertools.product("a:", repeat=n)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", split_literal("line", "::", drop_trailing_empty=True).alias("p")).collect()
    for row in got:
        assert row["p"] == jvm_split(row["line"], "::"), row["line"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters="\x01\n\r", blacklist_categories=("Cs",))), min_size=1, max_size=6))
def test_join_then_split_is_identity(spark, fields):
    line = "\x01".join(fields)
    row = spark.createDataFrame([(line,)], "line string").select(split_literal("line", "\x01").alias("p")).first()
    assert row["p"] == fields


def test_field_count_counts_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a::b::",), ("",), ("a",)], "line string")
    assert [r[0] for r in df.select(field_count("line", "::")).collect()] == [3, 1, 1]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def test_split_fields_skip_and_rejected(spark):
    # Made-up delivery lines: a good row, a short row, a blank line and one with extra fields.
    lines = _lines(
        spark,
        [("f1", 1, "1::x::y"), ("f1", 2, "2::x"), ("f1", 3, ""), ("f2", 1, "3::p::q::extra")],
    )
    parsed = split_fields(lines, "::", "a b c", short="skip").collect()
    assert [tuple(r) for r in parsed] == [("1", "x", "y"), ("3", "p", "q")]
    bad = rejected_lines(lines, "::", 3).orderBy("file", "line_no").collect()
    assert [tuple(r) for r in bad] == [("f1", 2, "2::x", 2), ("f1", 3, "", 1)]


def test_split_fields_fail_names_both_counts(spark):
    lines = _lines(spark, [("f1", 1, "1::x::y"), ("f1", 2, "2::x")])
    with pytest.raises(PySparkException) as err:
        split_fields(lines, "::", "a b c", short="fail").collect()
    assert "expected 3 fields but found 2" in str(err.value)
    with pytest.raises(PySparkException):
        split_fields(lines, "::", "a b c", short="fail").count()


def test_first_line_width_uses_first_file_by_name(spark):
    lines = _lines(spark, [("b.txt", 1, "1\x012"), ("a.txt", 1, "1\x012\x013\x01"), ("a.txt", 2, "x")])
    assert first_line_width(lines, "\x01") == 4
    assert first_line_width(lines.where(F.lit(False)), "\x01") == 0


def test_names():
    assert names_from("uno dos  tres") == ["uno", "dos", "tres"]
    assert generated_names(3) == ["column_1", "column_2", "column_3"]
    assert generated_names(0) == ["column_1"]
    with pytest.raises(ValueError):
        names_from("a a")


def test_regex_characters_split_literally(spark):
    cases = [(".", "a.b.c", ["a", "b", "c"]), ("||", "a||b|c", ["a", "b|c"]), ("$", "x$y", ["x", "y"]), ("\\", "p\\q", ["p", "q"]), ("a.b", "1a.b2axb3", ["1", "2axb3"])]
    for delimiter, line, want in cases:
        row = spark.createDataFrame([(line,)], "line string").select(split_literal("line", delimiter).alias("p")).first()
        assert row["p"] == want, delimiter
