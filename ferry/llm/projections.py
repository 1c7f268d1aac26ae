"""Group vectors that point nearly the same way.

Two vectors are linked if their cosine reaches a threshold. Close vectors stay close
on any line they are projected to, distant ones rarely do on many lines at once. So
vectors are projected to many random lines, in tables of several lines each. Two
vectors collide in a table if they fall into the same cells on its first lines, where
Spark can bring them together, and if each lies in a window centred on the other along
its last line. Collisions are counted per pair. Pairs with enough of them are verified by
their exact cosine.

The number of tables follows from the share of pairs exactly at the threshold that may
be missed (0.5% by default; from 0.92 on, under one in ten thousand for a threshold of
0.9). Cells get finer with the number of vectors, so that unrelated vectors rarely meet.

Thousands of near copies would give millions of pairs, which are never listed:

1. Equal vectors count as one, with a weight.
2. Each vector is first compared only with the smallest id in its cells. The links found
   join most of a group.
3. Pairs are then listed only where parts that are still separate share a cell.
4. Links never leave a group. So they are counted inside each group by matrix products,
   block against block, which also finds those links whose vectors never collided.

Odd rows: vectors that are null, zero, or hold null or non-finite numbers, or whose
length isn't the most common one, link with nothing; rows that share an id count as one
vector, the first in order of its numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.saved import saved
from ferry.llm.shingles import mixed

#: Width of a cell and half width of a window, in standard deviations between projections of a pair at the threshold.
CELL = 4.5
WINDOW = 3.0
#: Collisions after which a pair is verified.
NEEDED = 2
#: Vectors per block when links are counted inside groups.
BLOCK = 4096


def _cell_chance(width: float) -> float:
    """Chance that two normal projections, one standard deviation apart, fall into the same cell of this width."""
    inside = math.erf(width / math.sqrt(2))
    return inside - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-(width**2) / 2))


class Tables(NamedTuple):
    """How vectors are projected: lines per table whose cells are joined on, tables, and the cells' width."""

    lines: int
    tables: int
    dimensions: int
    deviation: float

    @classmethod
    def calibrated(cls, n_vectors: int, dimensions: int, threshold: float, missed: float = 0.005) -> Tables:
        """Tables in which under one unrelated vector meets each, and pairs at the threshold collide often enough."""
        distance = math.sqrt(2 - 2 * threshold)
        unrelated = _cell_chance(CELL * distance / math.sqrt(2))
        lines = max(16, math.ceil(math.log(max(2, n_vectors)) / -math.log(unrelated)))
        hit = _cell_chance(CELL) ** lines * math.erf(WINDOW / math.sqrt(2))
        tables = NEEDED
        while sum(math.comb(tables, i) * hit**i * (1 - hit) ** (tables - i) for i in range(NEEDED)) > missed:
            tables += 1
        return cls(lines, tables, dimensions, distance / math.sqrt(dimensions))

    def project(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector and table: the joined cells as one key, and the place along the last line, in window widths."""
        rng = np.random.default_rng(22)
        keys = np.repeat(np.arange(self.tables, dtype=np.uint64)[None], len(unit), axis=0)
        for _ in range(self.lines):
            lines = rng.standard_normal((self.dimensions, self.tables)).astype(np.float32)
            cells = np.floor(unit @ lines / np.float32(CELL * self.deviation * math.sqrt(self.dimensions)) + rng.random(self.tables, np.float32))
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + cells.astype(np.int64).view(np.uint64))
        last = rng.standard_normal((self.dimensions, self.tables)).astype(np.float32)
        return keys.view(np.int64), unit @ last / np.float32(WINDOW * self.deviation * math.sqrt(self.dimensions))


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(id, v) for the ids and vectors, given in this order, that can be compared."""
    named = vectors.toDF("id", "v")
    clean = named.where(
        F.col("id").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    )
    return clean.groupBy("id").agg(F.min("v").alias("v"))


def cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(a, b, cosine) for pairs (a, b) of ids of ``vectors`` (id, v)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack(batch.column(i).to_numpy(zero_copy_only=False)).astype(float) for i in (2, 3))
                dot = lambda x, y: np.einsum("ij,ij->i", x, y)
                found = dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["a", "b", "cosine"])

    both = pairs.join(vectors.toDF("a", "va"), "a").join(vectors.toDF("b", "vb"), "b").select("a", "b", "va", "vb")
    return both.mapInArrow(work, "a long, b long, cosine double")


def _projected(vectors: DataFrame, tables: Tables) -> DataFrame:
    """(id, keys, places) per vector, the latter two with a value per table."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                v = np.stack(part.column(1).to_numpy(zero_copy_only=False)).astype(float)
                v /= np.abs(v).max(axis=1, keepdims=True)  # keeps squares of extreme numbers in range
                keys, places = tables.project((v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32))
                columns = [pa.array(list(keys), pa.list_(pa.int64())), pa.array(list(places), pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "keys", "places"])

    return vectors.mapInArrow(work, "id long, keys array<long>, places array<float>")


def _counted(members: DataFrame, threshold: float) -> DataFrame:
    """(id, near): weight of all vectors linked with each, itself included, for the members (id, v, n, component_id) of groups.

    A large group is cut into blocks, and every two of them meet in a task of their own. Small
    groups share blocks. Only sums leave a task.
    """

    def count(rows: pa.Table) -> pa.Table:
        v = np.stack(rows["v"].to_numpy()).astype(float)
        v /= np.abs(v).max(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        n, group, block = (rows[name].to_numpy() for name in ("n", "component_id", "block"))
        one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        crossed = rows["low"][0].as_py() != rows["high"][0].as_py()
        near = np.zeros(len(v), np.int64)
        if not crossed or block.min() != block.max():
            for part in np.array_split(one, len(one) // 512 + 1):
                linked = (v[part] @ v[other].T >= threshold) & (group[part][:, None] == group[other])
                near[part] += linked @ n[other]
                if crossed:
                    near[other] += n[part] @ linked
        return pa.table([rows["id"], pa.array(near)], ["id", "near"])

    sizes = saved(members.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")))
    shares = math.ceil((sizes.where("blocks = 1").agg(F.sum("size")).first()[0] or 1) / BLOCK)
    alone = F.col("blocks") > 1
    share = F.pmod(F.xxhash64("component_id"), F.lit(shares))
    dealt = members.join(sizes.drop("size"), "component_id").select(
        *("id", "v", "n", "component_id"),
        alone.alias("alone"),
        F.when(alone, F.col("component_id")).otherwise(share).alias("share"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("met"),
    )
    dealt = dealt.withColumn("low", F.least("block", "met")).withColumn("high", F.greatest("block", "met")).drop("met")
    met = dealt.groupBy("alone", "share", "low", "high").applyInArrow(count, "id long, near long")
    return met.groupBy("id").agg(F.sum("near").alias("near"))


def linked_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(id, n_links, component_id) for every vector (id, v) that is linked with another."""
    valid = valid_vectors(vectors)
    common = valid.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = common["d"] if common else 1
    valid = saved(valid.where(F.size("v") == dimensions))
    distinct = saved(valid.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    projected = saved(_projected(distinct.select("id", "v"), Tables.calibrated(distinct.count(), dimensions, threshold)))
    placed = projected.select("id", F.explode(F.arrays_zip("keys", "places")).alias("in")).select("id", "in.keys", "in.places").toDF("id", "key", "place")

    def links(collisions: DataFrame) -> DataFrame:
        """The pairs (a, b) that collide often enough and are close."""
        often = collisions.where(F.abs(F.col("place_a") - F.col("place_b")) <= 1).groupBy("a", "b").count().where(F.col("count") >= NEEDED)
        return cosines(often.select("a", "b"), distinct.select("id", "v")).where(F.col("cosine") >= threshold).select("a", "b")

    # Saved first: Spark splits the large partitions of a join only if no aggregate shares its stage.
    centres = placed.groupBy("key").agg(F.min(F.struct("id", "place")).alias("centre"), F.max("id").alias("last")).where("centre.id < last")
    centres = saved(centres.select("key", F.col("centre.id").alias("b"), F.col("centre.place").alias("place_b")))
    with_centre = placed.toDF("a", "key", "place_a").join(centres, "key").where("a != b")
    parts = saved(components(links(with_centre)))

    # Collisions between members of parts that are still separate.
    placed = placed.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id")).drop("component_id")
    several = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    placed = saved(placed.join(saved(several), "key"))
    one, other = (placed.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "part", "place"))) for side in "ab")
    across = one.join(other, "key").where("part_a < part_b").withColumnsRenamed({"id_a": "a", "id_b": "b"})
    groups = saved(components(links(across).union(parts.select("id", "component_id"))))

    near = _counted(distinct.join(groups, "id"), threshold)
    found = distinct.join(groups, "id", "left").join(near, "id", "left").where("near is not null or n > 1")
    found = found.select("v", "n", (F.coalesce("near", "n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"), F.col("id").alias("first"))
    # Copies of a vector share its numbers; only they need to be looked up by these.
    found = saved(found)
    copies = valid.join(found.where("n > 1").drop("n", "first"), "v").select("id", "n_links", "component_id")
    return found.where("n = 1").select(F.col("first").alias("id"), "n_links", "component_id").union(copies)


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: how many others it is linked with, its group's smallest id, and whether it is the one to keep."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = linked_vectors(vectors).withColumnRenamed("id", "vec_id")
    group = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        group.alias("component_id"),
        F.col("vec_id").eqNullSafe(group).alias("kept"),
    )
