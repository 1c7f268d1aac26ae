"""Appearances and matches that arrive in any order, with a restart after each file."""

from __future__ import annotations

import datetime as dt
import os

from ferry.sinks.writers import write
from ferry.streaming import pairs
from ferry.streaming.pairs import read_pairs, start_pairing

AT = lambda hour: dt.datetime(2025, 7, 2, hour)


def match(match_id: str, home: str) -> str:
    return "::".join([match_id, "s", "1", home, "away", "", "", "", ""])


def appearance(appearance_id: str, match_id: str, player: str) -> str:
    return "\x01".join([appearance_id, match_id, "s", "t", player, "", "", "", "", "", ""])


def test_pairs_are_published_once_both_sides_are_there(spark, scratch):
    # Made-up files: repeated keys, a short line, ids that fit nothing, and a file that the log doesn't list.
    files = [
        ("dump", "d1", 1, [appearance("1", "m1", "Ana"), appearance("2", "m2", "Bo"), appearance("x", "m1", "no id"), appearance("5", "\\N", "none")], 0),
        ("match", "m1", 2, [match("m1", "first"), match("m1", "second"), "m2::short"], 1),
        ("match", "m2", 3, [match("m1", "later"), match("\\N", "odd")], 1),
        ("dump", "d2", 4, [appearance("1", "m1", "again"), appearance("3", "m1", "Cy"), appearance("4", "m3", "Di")], 2),
        ("match", "unlisted", None, [match("m2", "unlisted"), match("m3", "unlisted")], 2),
        ("match", "m3", 5, [match("m2", "home"), match("m3", "home")], 4),
    ]
    log = spark.createDataFrame([(name, AT(hour)) for _, name, hour, _, _ in files if hour], "file string, arrived_at timestamp")
    for feed in ("match", "dump"):
        os.makedirs(f"{scratch}/{feed}")
    seen: set = set()
    for feed, name, _, lines, n_pairs in files:
        with open(f"{scratch}/{feed}/{name}", "w", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in lines))
        for _ in range(2):
            start_pairing(spark, f"{scratch}/match", f"{scratch}/dump", log, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        found = [tuple(r) for r in read_pairs(spark, f"{scratch}/out").collect()]
        assert len(found) == len(set(found)) == n_pairs
        assert seen <= set(found)
        seen = set(found)
    assert {(r[0], r[1], r[3], r[4], r[6].hour) for r in seen} == {
        (1, "m1", "Ana", "first", 2), (3, "m1", "Cy", "first", 4), (2, "m2", "Bo", "home", 5), (4, "m3", "Di", "home", 5)
    }


def test_lines_are_not_shuffled_to_be_numbered(spark, scratch, monkeypatch):
    # Made-up files.
    plans: list[str] = []
    monkeypatch.setattr(pairs, "write", lambda rows, target: (plans.append(rows._jdf.queryExecution().toString()), write(rows, target)))
    for feed, line in (("match", match("m1", "home")), ("dump", appearance("1", "m1", "Ana"))):
        os.makedirs(f"{scratch}/{feed}")
        with open(f"{scratch}/{feed}/{feed}", "w", encoding="utf-8") as file:
            file.write(line + "\n")
    log = spark.createDataFrame([("match", AT(1)), ("dump", AT(2))], "file string, arrived_at timestamp")
    start_pairing(spark, f"{scratch}/match", f"{scratch}/dump", log, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert read_pairs(spark, f"{scratch}/out").count() == 1
    assert len(plans) == 3 and not any("hashpartitioning(_path" in plan for plan in plans)
