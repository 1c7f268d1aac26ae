import numpy as np
from pyspark.sql import functions as F

from ferry.llm import neighbours, projections
from ferry.llm.neighbours import nearest
from ferry.llm.projections import linked_vectors

ODD = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [float("inf")] + [1.0] * 31), (904, [1.0, None] * 16), (905, [1.0] * 5), (None, [1.0] * 32)]


def table(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + rows[:3] + ODD, "id long, v array<double>")


def test_groups_match_all_cosines(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((25, 32))
    # Copies close to their centre, some closer to the threshold, and one large group.
    noise = np.repeat([0.02, 0.1, 0.2, 0.28], 3)
    x = np.concatenate([np.repeat(centres, 12, 0) + np.tile(noise, 25)[:, None] * rng.standard_normal((300, 32)), centres[0] + 0.05 * rng.standard_normal((200, 32))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cosine = unit @ unit.T
    found = {r["id"]: r["n_links"] for r in linked_vectors(table(spark, x)).collect()}
    links, sure = (cosine >= 0.9).sum(1) - 1, (cosine >= 0.92).sum(1) - 1
    assert not set(found) & {i for i, _ in ODD}
    assert all(sure[i] <= found.get(i, 0) <= links[i] for i in range(len(x)))
    assert sum(found.values()) >= 0.99 * links.sum()
    assert linked_vectors(table(spark, x).limit(0)).count() == 0


def test_links_of_a_large_group_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(projections, "BLOCK", 100)
    rng = np.random.default_rng(3)
    # Pairs of the large group lie around a cosine of 0.93. Some vectors have exact copies.
    centre = rng.standard_normal(32)
    x = np.concatenate([centre / np.linalg.norm(centre) + 0.0485 * rng.standard_normal((900, 32)), rng.standard_normal((300, 32))])
    x[1000:1100], x[1100:1150] = x[1100:1200], x[7]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(table(spark, x)).collect()}
    assert links[:900].mean() > 700
    assert sum(n for n, _ in found.values()) >= 0.99 * links.sum()
    assert all(found.get(i, (0, i))[0] <= links[i] for i in range(len(x)))
    assert found[1100] == (links[7], 0) and found[1160] == (1, 1060)


def test_nearest_match_all_products(spark):
    x = np.random.default_rng(1).standard_normal((700, 32)) * np.linspace(0.5, 2, 700)[:, None]
    x[50] = x[51]  # a tie
    found = nearest(table(spark, x), F.col("id") % 20 == 0, 10).collect()
    got = {q: [(r["id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in range(0, 700, 20)}
    hits = 0
    for q, listed in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(700), -scores.round(9)))[:10]
        hits += len({i for i, _ in listed} & set(best.tolist()))
        assert len(listed) == 10 and np.allclose([s for _, s in listed], [scores[i] for i, _ in listed])
    assert hits >= 0.98 * 10 * len(got)
    assert nearest(table(spark, x[:4]), F.col("id") == 0, 10).count() == 3
    assert nearest(table(spark, x).limit(0), F.col("id") == 0).count() == 0


def test_clustered_vectors_take_few_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 60)
    searched = []
    needed = neighbours.cells_needed
    monkeypatch.setattr(neighbours, "cells_needed", lambda *given: searched.append(needed(*given)) or searched[-1])
    rng = np.random.default_rng(5)
    x = np.repeat(rng.standard_normal((30, 32)), 40, 0) + 0.3 * rng.standard_normal((1200, 32))
    x[3] = 0.001 * x[3]
    found = nearest(table(spark, x), F.col("id") % 10 == 3, 10).collect()
    hits = 0
    for q in range(3, 1200, 10):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r["id"] for r in found if r["query_id"] == q} & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 1200 and hits >= 0.95 * 1200
    assert searched[0] <= 8  # of 20


def test_whole_tables_with_clashing_columns(spark, scratch):
    # Extra columns have names that the operators use themselves.
    rng = np.random.default_rng(9)
    x = np.repeat(rng.standard_normal((10, 16)), 3, 0) + 0.01 * rng.standard_normal((30, 16))
    rows = [(i, v.tolist(), "extra", "extra", "extra", "extra") for i, v in enumerate(x)] + [(30, None, *["extra"] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, v string, cell string, key string").write.parquet(f"{scratch}/embeddings.parquet")
    groups = sorted(projections.vector_groups(spark, scratch).collect())
    assert [tuple(r) for r in groups] == [(i, 2, i - i % 3, i % 3 == 0) for i in range(30)] + [(30, 0, 30, True)]
    found = neighbours.nearest_vectors(spark, scratch).collect()
    assert {r["vec_id"] for r in found if r["query_id"] == 0 and r["rank"] <= 2} == {1, 2} and len(found) == 40
