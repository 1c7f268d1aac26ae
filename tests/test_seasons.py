"""Ratings and match sheets, which have no SQL, and conversions that fail."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ferry.plans import seasons
from ferry.plans.jobs import convert_all
from ferry.sources.formats import Format, Source, Target
from tests.test_reports import _appearance, _store


def test_ratings_solve_their_equations(spark, small_tables):
    results = seasons.club_results(seasons.canonical_matches(spark, small_tables)).collect()
    ratings = {(r["season"], r["team_id"]): r for r in seasons.team_strength_ratings(spark, small_tables).collect()}
    balance, others, played = defaultdict(int), defaultdict(float), defaultdict(int)
    for r in results:
        club = (r["season"], r["team_id"])
        played[club] += 1
        balance[club] += (r["goals_for"] > r["goals_against"]) - (r["goals_for"] < r["goals_against"])
        others[club] += ratings[r["season"], r["opponent_id"]]["rating"]
    assert set(played) == set(ratings)
    for club, row in ratings.items():
        assert row["played"] == played[club]
        assert (2 + played[club]) * row["rating"] == pytest.approx(1 + balance[club] / 2 + others[club])


def test_match_sheets_hold_the_last_delivered_appearances(spark, scratch):
    # Made-up deliveries: appearance 2 is corrected, 9 has no id, 4 belongs to no known match.
    match = lambda key: f"{key}::1970-71::1::CD A::CD B::1::0::12/09/1970::"
    _store(spark, scratch, "match_lines", {"m-0": [match("7"), match("8")]})
    other = _appearance("4", "Eva", "90", "0").replace("\x017\x01", "\x0199\x01")
    first = [_appearance("10", "Ana", "90", "1"), _appearance("2", "", "45", "0"), _appearance("\\N", "Eva", "1", "0"), other]
    _store(spark, scratch, "dump_lines", {"d-0": first, "d-1": [_appearance("2", "\\N", "46", "0")]})
    sheets = {r["match_id"]: r["appearances"] for r in seasons.match_sheets_json(spark, scratch).collect()}
    assert sheets["8"] == []
    assert [(a["appearance_id"], a["player_name"], a["minutes"], a["cards"], a["comment"]) for a in sheets["7"]] == [
        (2, None, 46, "", None),
        (10, "Ana", 90, "", None),
    ]


def test_no_list_is_made_for_unknown_matches(spark):
    # Made-up appearances, of which two name no usable match.
    columns = [f"null AS {c}" for c in seasons.APPEARANCE_FIELDS if c not in ("appearance_id", "match_id")]
    appearances = spark.createDataFrame([(1, "7"), (2, "\\N"), (3, "\\N"), (4, "7")], "appearance_id long, of_match string")
    lists = seasons.appearance_lists(appearances.selectExpr("*", *columns), spark.createDataFrame([("7",), ("8",)], "match_id string"))
    assert [(r["match_id"], [a["appearance_id"] for a in r["appearances"]]) for r in lists.collect()] == [("7", [1, 4])]


def test_a_failed_conversion_does_not_stop_the_others(spark, scratch):
    spark.createDataFrame([([1.0],), ([2.0],)], "v array<double>").write.parquet(f"{scratch}/lists")
    lists = Source(f"{scratch}/lists", Format.PARQUET)
    plan = [
        ("to csv", lists, Target(f"{scratch}/csv", Format.CSV)),
        ("missing", Source(f"{scratch}/nothing", Format.PARQUET), Target(f"{scratch}/x", Format.AVRO)),
        ("to json", lists, Target(f"{scratch}/json", Format.JSON)),
    ]
    report = {r["source"]: (r["status"], r["rows_in"], r["rows_out"], bool(r["error"])) for r in convert_all(spark, plan).collect()}
    assert report == {"to csv": ("failed", 2, None, True), "missing": ("failed", None, None, True), "to json": ("done", 2, 2, False)}
