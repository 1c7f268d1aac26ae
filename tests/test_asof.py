"""States as of a time, against looking through all states."""

from __future__ import annotations

import random

from ferry.operators.asof import states_at


def test_last_state_begun_by_then(spark):
    rng = random.Random(3)
    states = [(key, time, f"{key}{time}") for key in "abc" for time in rng.sample(range(100), 12)]
    asked = [(rng.choice(["a", "b", "x", None]), rng.choice([None, *range(100)])) for _ in range(400)]
    found = states_at(spark.createDataFrame(asked, "k string, t int"), spark.createDataFrame(states, "k string, since int, name string"), ["k"], "t", "since")
    expected = {}
    for key, time in asked:
        if key is not None and time is not None:
            before = [(since, name) for k, since, name in states if k == key and since <= time]
            expected[key, time] = max(before) if before else None
    assert {(r["k"], r["t"]): r["state"] and tuple(r["state"]) for r in found.collect()} == expected
    assert found.count() == len(expected)
