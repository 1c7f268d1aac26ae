"""Find each query vector's nearest vectors by inner product, from one-bit codes.

An index holds, per vector, one bit for each coordinate after a random rotation: its
sign. From these bits, the vector's length and the cosine between vector and signs, an
inner product with any query can be estimated, and the error of that estimate has a
known bound. A search estimates all products, computes some of the highest exactly, and
then reranks every vector whose bound reaches the last of the best found so far. Scores
are always exact.

Vectors are padded with zeros before the rotation, so that short ones get enough bits
for close bounds. The default bound of three standard errors leaves out about one true
neighbour in a thousand at the edge of the list, and fewer further up.

The index is parted into cells around centres that are fitted on a bounded sample; every
vector is indexed. A query searches the cells whose centres have the largest inner
products with it. How many it takes is measured: some queries first search all cells, and
the others as many as hold 99% of what those found. Vectors that form clusters need a
few cells, evenly spread ones need most.

Cells and their queries are cut into blocks of bounded size that meet in tasks of their
own. Each meeting returns a short list per query; the lists are then merged.

Odd rows: vectors that are null, zero, or hold null or non-finite numbers, or whose
length isn't the most common one, take no part; rows that share an id count as one
vector; with few vectors a query gets all of them; equal scores go by smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.projections import valid_vectors
from ferry.llm.saved import saved

#: Bits per coordinate of a vector.
BITS = 4
#: Vectors per block of the index, and queries per block.
INDEX_BLOCK = 8192
QUERY_BLOCK = 1024
#: Vectors per cell, on average, up to this many cells. Every cell that a query searches returns a list, so cells smaller
#: than a block would cost more than they save.
CELL_SIZE = INDEX_BLOCK
MOST_CELLS = 1024
#: Vectors that the centres of the cells are fitted on.
SAMPLE = 16_384
#: Queries that search every cell, and the share of what they find that the searched cells must hold.
TRIALS = 200
HELD = 0.99
#: Half width of the bound, in standard errors.
CONFIDENCE = 3.0


@lru_cache(maxsize=1)
def rotation(dimensions: int) -> np.ndarray:
    """A random rotation of padded vectors, without the rows that only meet the padding."""
    width = dimensions * BITS + -dimensions * BITS % 8
    square = np.linalg.qr(np.random.default_rng(23).standard_normal((width, width)))[0]
    return square[:dimensions].astype(np.float32)


def encode(v: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs after rotation, lengths, and cosines between vectors and signs."""
    length = np.linalg.norm(v, axis=1)
    placed = (v / length[:, None]) @ turned
    return np.packbits(placed > 0, axis=1), length, np.abs(placed).sum(axis=1) / math.sqrt(turned.shape[1])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(float)


def _closest(v: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * v @ centres.T, axis=1)


def fit_centres(v: np.ndarray, cells: int) -> np.ndarray:
    """Centres of so many clusters of the given vectors, by ten rounds of k-means."""
    centres = v[np.random.default_rng(24).permutation(len(v))[:cells]]
    for _ in range(10):
        own = _closest(v, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=len(centres))[:, None]
        np.add.at(sums, own, v)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def build_index(vectors: DataFrame, dimensions: int, centres: np.ndarray) -> DataFrame:
    """(id, v, code, length, fit, cell) per vector (id, v)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = rotation(dimensions)
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1))
                codes, length, fit = encode(v, turned)
                added = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(fit), pa.array(_closest(v, centres))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *added], ["id", "v", "code", "length", "fit", "cell"])

    return vectors.select("id", F.col("v").cast("array<double>").alias("v")).mapInArrow(
        work, "id long, v array<double>, code binary, length double, fit double, cell long"
    )


def _with_cells(queries: DataFrame, centres: np.ndarray, searched: int) -> DataFrame:
    """(id, v, cells) per query (id, v): so many cells, the most promising first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.argsort(-_matrix(batch.column(1)) @ centres.T, axis=1, kind="stable")[:, :searched]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(cells))], ["id", "v", "cells"])

    return queries.mapInArrow(work, "id long, v array<double>, cells array<long>")


def search_block(queries: pa.Table, index: pa.Table, dimensions: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact scores of the ``k`` best vectors of an index block for each query."""
    q, v = _matrix(queries["v"]), _matrix(index["v"])
    query_ids, ids = queries["id"].to_numpy(), index["id"].to_numpy()
    length, fit = index["length"].to_numpy(), index["fit"].to_numpy()
    turned = rotation(dimensions)
    packed = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(len(v), -1)
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    width = turned.shape[1]
    scale = (length / fit / math.sqrt(width)).astype(np.float32)
    estimate = ((q @ turned).astype(np.float32) @ signs.T) * scale
    error = length * np.sqrt(np.maximum(0, 1 / fit**2 - 1)) * CONFIDENCE / math.sqrt(width - 1)
    estimate[query_ids[:, None] == ids[None]] = -np.inf

    exact = lambda rows, columns: np.einsum("ij,ij->i", q[rows], v[columns])
    first = min(2 * k, len(v))
    likely = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
    scores = np.stack([exact(np.full(first, row), columns) for row, columns in enumerate(likely)])
    scores[np.take_along_axis(estimate, likely, 1) == -np.inf] = -np.inf
    reached = -np.partition(-scores, min(k, first) - 1, axis=1)[:, min(k, first) - 1]
    # A little slack keeps ties that rounding would part.
    bound = estimate + (np.linalg.norm(q, axis=1)[:, None] * error[None]).astype(np.float32)
    hopeful = bound >= (reached - 1e-6 * np.abs(reached))[:, None] if len(v) > first else np.ones_like(estimate, bool)
    np.put_along_axis(hopeful, likely, True, 1)
    rows, columns = np.nonzero(hopeful & (estimate > -np.inf))
    found = np.concatenate([exact(rows[at : at + 100_000], columns[at : at + 100_000]) for at in range(0, len(rows), 100_000)] or [np.zeros(0)])
    order = np.lexsort((ids[columns], -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return query_ids[rows][place < k], ids[columns][place < k], found[place < k]


def _search(queries: DataFrame, index: DataFrame, dimensions: int, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best vectors in the cells of each query (id, v, cells)."""
    asked = queries.select("id", "v", F.explode("cells").alias("cell"))
    blocks = lambda rows, size, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))
    counts = saved(blocks(index, INDEX_BLOCK, "index_blocks").join(blocks(asked, QUERY_BLOCK, "query_blocks"), "cell"))
    # One row per cell, so there are at most MOST_CELLS.
    sized = lambda rows: rows.join(F.broadcast(counts.toDF(*counts.columns)), "cell")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    dealt = sized(asked).withColumn("query_block", own("query_blocks")).withColumn("index_block", every("index_blocks"))
    offered = sized(index).withColumn("index_block", own("index_blocks")).withColumn("query_block", every("query_blocks"))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = search_block(asked, held, dimensions, k) if len(asked) and len(held) else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    place = ["cell", "query_block", "index_block"]
    best = dealt.groupBy(*place).cogroup(offered.groupBy(*place)).applyInArrow(meet, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def cells_needed(queries: DataFrame, index: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many cells hold nearly all of the ``k`` best vectors, measured with some of the queries (id, v)."""
    if len(centres) == 1:
        return 1
    trials = saved(_with_cells(queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS), centres, len(centres)))
    found = _search(trials, index, centres.shape[1], k).join(trials.select(F.col("id").alias("query_id"), "cells"), "query_id")
    place = found.join(index.select("id", "cell"), "id").select(F.array_position("cells", F.col("cell")).alias("place"))
    return math.ceil(place.agg(F.percentile("place", HELD)).first()[0] or 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other vectors of each vector (id, v) for which ``is_query`` holds.

    A query gets fewer only if there are fewer other vectors.
    """
    valid = valid_vectors(vectors)
    common = valid.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    n, dimensions = (common["count"], common["d"]) if common else (0, 1)
    valid = saved(valid.where(F.size("v") == dimensions))
    sample = valid.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"]
    centres = fit_centres(_matrix(sample), max(1, min(n // CELL_SIZE, MOST_CELLS))) if n else np.zeros((1, dimensions))
    index = saved(build_index(valid, dimensions, centres))
    queries = index.where(is_query).select("id", "v")
    searched = cells_needed(queries, index, centres, k)
    found = saved(_search(_with_cells(queries, centres, searched), index, dimensions, k))
    if searched == len(centres):
        return found
    # Small cells can hold fewer than k vectors; such queries search all cells.
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("id"))
    rest = _with_cells(queries.join(full, "id", "left_anti"), centres, len(centres))
    return found.join(full.toDF("query_id"), "query_id", "left_semi").union(_search(rest, index, dimensions, k))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
