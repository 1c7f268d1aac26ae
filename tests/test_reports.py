"""Reports over hand-written deliveries with hand-written results."""

from __future__ import annotations

from ferry.functions.fields import epoch_text_to_timestamp
from ferry.operators.profile import repeat_report
from ferry.plans import matches, tables

LINES = "line_id bigint, file string, line_no int, line string"


def _store(spark, folder: str, table: str, files: dict[str, list[str]]) -> None:
    rows = [(n * 100 + i, name, i, line) for n, (name, lines) in enumerate(files.items()) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/{table}.parquet")


def _appearance(key: str, player: str, minutes: str, goals: str) -> str:
    return "\x01".join([key, "7", "1970-71", "CD A", player, "ST", minutes, goals, "", "\\N", "\\N"])


def test_empty_seasons_stay_empty(spark, scratch):
    _store(spark, scratch, "match_lines", {"m-0": ["1::::1::A::B::1::0::12/09/1970::", "2::1970-71::1::A::B::1::0::12/09/1970::"]})
    assert sorted(r["season"] for r in matches.matches_by_season(spark, scratch).collect()) == ["", "1970-71"]


def test_epochs_of_any_length(spark):
    texts = ["21942000.0", "0000021942000.0", "1000000000000.0", "9223372036855.0", "99999999999999999999.0", "12", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    seconds = [r[0] for r in rows.select(epoch_text_to_timestamp("t").cast("bigint")).collect()]
    assert seconds == [21942000, 21942000, 1000000000000, None, None, None, None, None]


def test_a_line_can_repeat_within_and_across_files(spark):
    rows = [("a", 1, "x"), ("b", 1, "x"), ("b", 2, "x"), ("b", 3, ""), ("b", 4, "")]
    found = repeat_report(spark.createDataFrame(rows, "file string, line_no int, line string")).collect()
    assert {r["file"]: (r["lines_in"], r["repeated_in_file"], r["repeated_from_earlier"]) for r in found} == {"a": (1, 0, 0), "b": (4, 1, 2)}


def test_required_fields_are_declared_non_null(spark, scratch):
    users = spark.createDataFrame([(1, "Ana ", 30, None)], "user_id bigint, first_name string, age int, last_name string")
    users.write.parquet(f"{scratch}/user_records.parquet")
    typed = tables.user_records_typed(spark, scratch)
    assert [(f.name, f.nullable) for f in typed.schema.fields] == [("first_name", True), ("age", False), ("last_name", True)]
    assert [tuple(r) for r in typed.collect()] == [("Ana ", 30, None)]


def test_lines_are_split_once(spark, small_tables):
    parsed = matches.parsed_matches(matches.match_lines(spark, small_tables))
    assert parsed._jdf.queryExecution().executedPlan().toString().count("split(") == 1
