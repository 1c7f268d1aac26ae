import hashlib
import random

import numpy as np
import pytest

from ferry.llm.prefixes import Slots, number_turns, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie's rows from lists of members by sequence of turns."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: sum(len(other) == len(node) + 1 for other in below[node]) for node in members}
    found = []
    for node, ids in members.items():
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        leaves = sum(children[other] == 0 for other in below[node])
        found.append((ids[0], len(node), parent, len(ids), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 50, 400, np.uint64), np.arange(400, dtype=np.uint64)
    slots = Slots(x, y)
    assert sorted(slots.find(x, y)) == list(range(400))
    assert (slots.find(x, y + np.uint64(400)) == -1).all()
    assert Slots(x[:0], y[:0]).find(x[:1], y[:1]).tolist() == [-1]


@pytest.mark.parametrize("shard, band", [(200_000, 50_000), (40, 3)])
def test_trie_matches_lists_of_members(spark, shard, band):
    # Made-up turns: few different ones, so that many conversations begin alike.
    rng = random.Random(5)
    conversations = {i: [(rng.choice("ua"), rng.choice(["", "é", "hello", "a" * 50])) for _ in range(rng.choice([0, 1, 2, 4, 9]))] for i in range(150)}
    conversations |= {1000 + i: conversations[3] for i in range(40)}
    rows = [(conv_id, position, *turn) for conv_id, turns in conversations.items() for position, turn in enumerate(turns, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(4)
    trie = prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long"), shard, band)
    assert sorted(map(tuple, trie.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_odd_turns(spark):
    # Made up: no id, no number, no role or text, repeated numbers and rows, and columns with clashing names.
    rows = [(1, 2, "b", "y"), (1, None, None, "x"), (1, 2, "a", None), (1, 2, "a", None), (None, 1, "u", "z"), (2, 5, "", "x")]
    schema = "conv_id long, turn int, role string, text string, depth string, x string, part string"
    turns = number_turns(spark.createDataFrame([(*row, "n", "n", "n") for row in rows], schema))
    assert sorted(map(tuple, turns.collect())) == [(1, 1, "", "x"), (1, 2, "a", ""), (1, 3, "a", ""), (1, 4, "b", "y"), (2, 1, "", "x")]
    expected = plain_trie({1: [("", "x"), ("a", ""), ("a", ""), ("b", "y")], 2: [("", "x")]})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == sorted(expected, key=str)
    assert prefix_trie(turns.limit(0)).count() == 0
