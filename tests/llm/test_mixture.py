import random

import pytest

from ferry.llm.mixture import mix, source_targets, with_copies


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, again and again, until no source is above its limit."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(ordered)}
    target: dict[str | None, float] = {}
    while len(target) < len(sizes):
        rest, open_sources = sum(sizes.values()) - sum(target.values()), [s for s in ordered if s not in target]
        level = rest / sum(weight[s] for s in open_sources)
        full = {s: 3.0 * sizes[s] for s in open_sources if weight[s] * level > 3 * sizes[s]}
        target |= full or {s: weight[s] * level for s in open_sources}
    return target


def test_targets_match_sharing_in_rounds(spark):
    rng = random.Random(6)
    for case in range(6):
        names = [None, *"bcdefghij", "B", "é", "\U0001f600"]
        sizes = {s: rng.choice([0, 1, 10, 100, 10_000]) + case for s in rng.sample(names, rng.randint(1, len(names)))}
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r["source"]: r["target"] for r in found} == pytest.approx(plain_targets(sizes))


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), "abc"[i % 7 % 3]) for i in range(9000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = with_copies(documents).groupBy("document.source").agg({"size": "sum", "target": "max"}).count()
    assert taken == 3
    mixed = with_copies(documents).selectExpr("document.source s", "size * copies t", "target").groupBy("s").agg({"t": "sum", "target": "max"})
    assert all(abs(r["sum(t)"] / r["max(target)"] - 1) < 0.05 for r in mixed.collect())
    assert sorted(mix(documents).collect()) == sorted(mix(documents.repartition(5)).collect())


def test_odd_rows(spark, odd_documents):
    mixed = mix(odd_documents)
    assert mixed.columns == odd_documents.columns and 0 < mixed.count() <= 3 * odd_documents.count()
    assert mix(odd_documents.limit(0)).count() == 0
