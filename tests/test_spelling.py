"""Nearest names against comparing each with each."""

from __future__ import annotations

import random

from ferry.operators.spelling import nearest_names
from ferry.plans.seasons import suggest_clubs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_match_comparing_all(spark):
    rng = random.Random(9)
    make = lambda: "".join(rng.choice("añbc") for _ in range(rng.randint(0, 7)))
    names, known = [make() for _ in range(250)], [make() for _ in range(40)]
    expected = set()
    for name in names:
        distances = {other: edits(name, other) for other in known}
        best = min(distances.values())
        expected |= {(name, other, d) for other, d in distances.items() if d == best <= 2}
    frames = (spark.createDataFrame([(name,) for name in [*found, None]], "n string") for found in (names, known))
    found = nearest_names(*frames).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_clubs_for_unknown_names(spark):
    register = spark.createDataFrame([(1, "Real Norte"), (2, "Real Norte B"), (3, "CD Añil"), (4, "Real Nort")], "team_id long, name string")
    rows = [("Real Norte ", "CD Anil"), ("CD Anil", "cd anil"), ("Real Nrte", "Nowhere FC"), ("", "CD Añil"), (None, "REAL NORTE")]
    found = suggest_clubs(spark.createDataFrame(rows, "home_team string, away_team string"), register)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("cd anil", 2, 3, "CD Añil", 1), ("real nrte", 1, 1, "Real Norte", 1), ("nowhere fc", 1, None, None, None), ("", 1, None, None, None)], key=str
    )
