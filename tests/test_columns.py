"""Column types, frequent values and drift against plain counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ferry.operators.columns import frequent_values, narrowest_types, value_drift, with_types

TYPES = [
    (["1", "-5", "2147483647", "\\N"], "INT", True),
    (["1", "2147483648"], "BIGINT", False),
    (["1", "9223372036854775808"], "DECIMAL(19,0)", False),
    (["0.50", "-12.25"], "DECIMAL(4,2)", False),
    (["0.5", "12.25"], "STRING", False),
    (["1", "2.5"], "STRING", False),
    (["-0.0", "1.0"], "STRING", False),
    (["9" * 38], "DECIMAL(38,0)", False),
    (["9" * 39], "STRING", False),
    (["2024-02-29", "1999-12-31"], "DATE", False),
    (["2024-02-29", "2023-02-29"], "STRING", False),
    (["2024-02-29 23:59:59"], "TIMESTAMP_NTZ", False),
    (["2024-02-29", "2024-02-29 00:00:00"], "STRING", False),
    (["\\N"], "STRING", True),
    ([""], "STRING", False),
    *((["1", odd], "STRING", False) for odd in ("007", "+1", "-0", "1e3", " 5", "5 ", "1.", ".5", "1\n", "٣", "")),
]


def test_types_hold_every_value(spark):
    names = [f"c{i}" for i in range(len(TYPES))]
    longest = max(len(values) for values, _, _ in TYPES)
    rows = [tuple(values[i % len(values)] for values, _, _ in TYPES) for i in range(longest)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).repartition(3)
    found = {r["column"]: (r["type"], r["nullable"]) for r in narrowest_types(df, names).collect()}
    assert found == {c: (kind, nullable) for c, (_, kind, nullable) in zip(names, TYPES)}
    typed = with_types(df, {c: kind for c, (kind, _) in found.items()})
    back = typed.select(*(typed[c].cast("string") for c in names)).collect()
    assert Counter(tuple(r) for r in back) == Counter(tuple(None if v == "\\N" else v for v in r) for r in rows)


def test_frequent_values(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "b", "\\N", "", f"x{rng.random()}"]), f"{int(rng.paretovariate(0.7))}") for _ in range(20_000)]
    found = frequent_values(spark.createDataFrame(rows, "p string, q string").repartition(7), ["p", "q"]).collect()
    expected = {(c, value): n for i, c in enumerate("pq") for value, n in Counter(r[i] for r in rows).items() if n >= 200 and value != "\\N"}
    assert {(r["column"], r["value"]): r["approx_count"] for r in found} == expected


@pytest.mark.parametrize("k, allowed", [(16384, 0.002), (200, 0.05)])
def test_drift_is_the_greatest_difference_of_shares(spark, k, allowed):
    rng = random.Random(7)
    make = {"f1": lambda: rng.randint(0, 90), "f2": lambda: None, "f3": lambda: rng.choice([90, rng.randint(0, 10**9)]), "f4": lambda: int(rng.gauss(50, 20))}
    rows = [(file, value(), 5) for file, value in make.items() for _ in range(9000)]
    found = {(r["file"], r["column"]): r for r in value_drift(spark.createDataFrame(rows, "file string, v long, same long"), "file", ["v", "same"], k).collect()}
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    earlier: list[int] = []
    for file in make:
        own = [v for f, v, _ in rows if f == file and v is not None]
        if not own:
            assert (file, "v") not in found
            continue
        assert found[file, "v"]["n_values"] == len(own)
        if earlier:
            points = rng.sample(sorted({*own, *earlier}), 60) + list(range(-30, 130))
            exact = max(abs(share(own, x) - share(earlier, x)) for x in points)
            assert exact - allowed <= found[file, "v"]["drift"] <= 1
        else:
            assert found[file, "v"]["drift"] is None
        earlier += own
    assert [found[file, "same"]["drift"] for file in make] == [None, 0, 0, 0]
