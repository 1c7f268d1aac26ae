"""Keyed merges, multiset comparison, league tables and record conformance on built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

import pytest

from ferry.operators.compare import multiset_diff
from ferry.operators.latest import keep_latest
from ferry.operators.standings import league_table
from ferry.plans.keyed import KeyedTable


def test_keep_latest_picks_the_greatest_order(spark):
    rows = [("a", 1, "f1", 1, "old"), ("a", 1, "f2", 5, "new"), ("b", 2, "f1", 3, "only"), ("a", 1, "f2", 5, "new")]
    df = spark.createDataFrame(rows, "k string, x int, file string, line_no int, v string")
    got = sorted(tuple(r) for r in keep_latest(df, ["k"], ["file", "line_no"]).collect())
    assert got == [("a", 1, "f2", 5, "new"), ("b", 2, "f1", 3, "only")]
    assert keep_latest(df, ["k"], ["file", "line_no"]).columns == df.columns


def test_merging_deliveries_one_by_one_equals_all_at_once(spark):
    rng = random.Random(7)
    deliveries = [[(str(rng.randrange(20)), f"f{d}", n, rng.randrange(5)) for n in range(1, 30)] for d in range(4)]
    schema = "id string, file string, line_no int, goals int"
    current = spark.createDataFrame([], schema)
    for rows in deliveries:
        current = keep_latest(current.union(spark.createDataFrame(rows, schema)), ["id"], ["file", "line_no"])
    again = keep_latest(current.union(spark.createDataFrame(deliveries[-1], schema)), ["id"], ["file", "line_no"])
    everything = spark.createDataFrame(list(itertools.chain(*deliveries)), schema)
    brute = {}
    for row in sorted(itertools.chain(*deliveries), key=lambda r: (r[1], r[2])):
        brute[row[0]] = row
    assert sorted(tuple(r) for r in current.collect()) == sorted(brute.values())
    assert sorted(tuple(r) for r in again.collect()) == sorted(brute.values())
    assert sorted(tuple(r) for r in keep_latest(everything, ["id"], ["file", "line_no"]).collect()) == sorted(brute.values())


def test_keyed_table_versions_make_reruns_harmless(spark, scratch):
    schema = "id string, at timestamp, v string"
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    table = KeyedTable(f"{scratch}/t", ["id"], ["at"])
    assert table.read(spark) is None
    table.merge(spark, spark.createDataFrame([("a", t1, "x"), ("b", t1, "y")], schema), 1)
    second = spark.createDataFrame([("a", t2, "x2"), ("b", dt.datetime(2019, 1, 1), "older")], schema)
    table.merge(spark, second, 2)
    table.merge(spark, second, 2)
    assert table.latest_version(spark) == 2
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", t2, "x2"), ("b", t1, "y")]
    assert sorted(tuple(r) for r in table.read(spark, below=2).collect()) == [("a", t1, "x"), ("b", t1, "y")]


def test_multiset_diff_counts_copies(spark):
    schema = "a int, b string"
    source = [(1, "x"), (1, "x"), (2, None), (3, "z")]
    target = [(1, "x"), (2, None), (3, "z "), (4, "w"), (4, "w")]
    got = multiset_diff(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema)).collect()
    s, t = Counter(source), Counter(target)
    want = [("source", *r, n) for r, n in (s - t).items()] + [("target", *r, n) for r, n in (t - s).items()]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_league_table(spark):
    rows = [
        ("2000-01", "A", "B", "2", "1"),
        ("2000-01", "B", "A", "0", "0"),
        ("2000-01", "A", "C", "-", "1"),
        ("2000-01", "C", "A", "", "3"),
        ("2001-02", "A", "B", "0", "4"),
    ]
    df = spark.createDataFrame(rows, "season string, home_team string, away_team string, home_goals string, away_goals string")
    got = {(r["season"], r["team"]): tuple(r)[2:] for r in league_table(df).collect()}
    assert got == {
        ("2000-01", "A"): (2, 1, 1, 0, 2, 1, 4),
        ("2000-01", "B"): (2, 0, 1, 1, 1, 2, 1),
        ("2001-02", "A"): (1, 0, 0, 1, 0, 4, 0),
        ("2001-02", "B"): (1, 1, 0, 0, 4, 0, 3),
    }


def test_multiset_diff_finds_cut_timestamps_and_trimmed_text(spark, small_tables):
    from pyspark.sql import functions as F

    source = spark.read.parquet(f"{small_tables}/episodes.parquet")
    changed = source.withColumn(
        "updated_at", F.when(F.col("episode_no") == 1, F.date_trunc("millisecond", "updated_at")).otherwise(F.col("updated_at"))
    ).withColumn("title", F.when(F.col("episode_no") == 2, F.trim("title")).otherwise(F.col("title")))
    got = multiset_diff(source, changed).collect()
    s, t = Counter(tuple(r) for r in source.collect()), Counter(tuple(r) for r in changed.collect())
    want = [("source", *r, n) for r, n in (s - t).items()] + [("target", *r, n) for r, n in (t - s).items()]
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert multiset_diff(source, source).count() == 0
    swapped = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert multiset_diff(swapped, swapped.select(F.col("b").alias("a"), F.col("a").alias("b"))).count() == 0
    one = spark.createDataFrame([(None, "x")], "a string, b string")
    other = spark.createDataFrame([("x", None)], "a string, b string")
    assert multiset_diff(one, other).count() == 2


def test_with_previous_matches_a_plain_scan_even_for_a_hot_key(spark):
    from ferry.operators.sequence import with_previous

    rng = random.Random(3)
    # Made-up versions: key "hot" holds most rows, the rest are spread thin.
    rows = [("hot", t, rng.choice([None, 1.5, 2.0, 7.25])) for t in range(400)]
    rows += [(f"k{i}", t, float(t)) for i in range(60) for t in range(rng.randrange(1, 4))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int, r double")
    got = with_previous(df, ["k"], ["t"], ["r", "t"], partitions=7).collect()
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for prev, cur in zip([None] + seq[:-1], seq):
            expected[(k, cur[1])] = (None if prev is None else prev[2], None if prev is None else prev[1], prev is not None)
    assert len(got) == len(rows)
    for row in got:
        assert (row["previous_r"], row["previous_t"], row["has_previous"]) == expected[(row["k"], row["t"])]


def test_keyed_table_change_batches_and_compaction(spark, scratch):
    rng = random.Random(11)
    schema = "id string, file string, line_no int, goals int"
    batches = [[(str(rng.randrange(15)), f"f{b}", n, rng.randrange(5)) for n in range(1, 12)] for b in range(7)]
    table = KeyedTable(f"{scratch}/t", ["id"], ["file", "line_no"])
    assert table.is_empty(spark) and table.read(spark) is None
    for b, rows in enumerate(batches):
        table.append(spark, spark.createDataFrame(rows, schema), b)
        if (b + 1) % 3 == 0:
            table.compact(spark, b + 1)
    table.append(spark, spark.createDataFrame(batches[4], schema), 4)
    # Made-up leftovers of a change batch that never committed: no _SUCCESS, so never read.
    spark.createDataFrame([("0", "zz", 1, 99)], schema).write.parquet(f"{scratch}/t/changes/batch=7")
    import os

    os.remove(f"{scratch}/t/changes/batch=7/_SUCCESS")
    brute = {}
    for row in sorted(itertools.chain(*batches), key=lambda r: (r[1], r[2])):
        brute[row[0]] = row
    assert table.latest_version(spark) == 6 and table.change_batches(spark) == list(range(7))
    assert sorted(tuple(r) for r in table.read(spark).collect()) == sorted(brute.values())
    before_five = {}
    for row in sorted(itertools.chain(*batches[:5]), key=lambda r: (r[1], r[2])):
        before_five[row[0]] = row
    assert sorted(tuple(r) for r in table.read(spark, below=5).collect()) == sorted(before_five.values())


def test_with_previous_never_links_null_keys(spark):
    from ferry.operators.sequence import with_previous

    df = spark.createDataFrame([(None, 1, 1.0), (None, 2, 2.0), ("a", 1, 3.0), ("a", 2, 4.0)], "k string, t int, r double")
    got = {(r["k"], r["t"]): (r["previous_r"], r["has_previous"]) for r in with_previous(df, ["k"], ["t"], ["r"], 3).collect()}
    assert got == {(None, 1): (None, False), (None, 2): (None, False), ("a", 1): (None, False), ("a", 2): (3.0, True)}


def test_small_changes_leave_the_base_of_a_keyed_table(spark, scratch):
    import os

    rows = lambda ids, goals: spark.createDataFrame([(i, "f", i, goals, "x" * 50) for i in ids], "id int, file string, line_no int, goals int, note string")
    table = KeyedTable(f"{scratch}/t", ["id"], ["goals"])
    table.append(spark, rows(range(20_000), 1), 0)
    assert table.changed_share(spark) == float("inf")
    table.compact(spark, 1)
    files = {f: os.stat(f"{scratch}/t/v=1/{f}").st_mtime_ns for f in os.listdir(f"{scratch}/t/v=1")}
    table.append(spark, rows(range(5), 2), 1)
    assert 0 < table.changed_share(spark) < 0.5
    assert {f: os.stat(f"{scratch}/t/v=1/{f}").st_mtime_ns for f in os.listdir(f"{scratch}/t/v=1")} == files
    assert table.read(spark).where("goals = 2").count() == 5 and table.read(spark).count() == 20_000
