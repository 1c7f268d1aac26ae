"""Rank documents by how well they match each of many short texts, such as benchmark questions.

A word's weight grows with its rarity. A document scores for each word that an item holds,
more for a repeated one and less the longer the document is. All scores are whole numbers.

Items and documents each form a tree. A node holds, word by word, the most that anything
below it has: an item node the weights, a document node the scores for repeats. The product of
two nodes is thus a bound on every score between them. Where it is below the weakest score in
the top lists of all its items, the whole batch of pairs is passed over, and no result is lost.
At the bottom, the product is the score itself.

Items come in blocks of bounded size, which are sent to every executor; each block is one
search over all documents. Documents stay where they are. A task builds trees over some hundred of them
at a time and keeps its best for each item, and only those meet in the final ranking.

Odd rows: null texts and texts without words match nothing; rows without a doc_id count for
the statistics, but can't be listed; rows with equal ids are listed one by one. Items that
share an id are one item with the words of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ferry.llm.batches import slices
from ferry.llm.saved import saved

#: Documents listed for each item.
TOP = 10
#: Bytes of item texts that are searched for together. One longer text is a block of its own.
BLOCK_BYTES = 2_000_000
#: Children of a tree's node.
FAN = 8
#: Numbers in the table of the documents that a task compares at a time (4 bytes each).
CELLS = 4_000_000
#: Words are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
_LETTERS = bytes(code if code >= 128 or chr(code).isalnum() else 32 for code in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8."""
    return (text or "").encode("utf-8").translate(_LETTERS).split()


class Items(NamedTuple):
    """A block of items: their ids, of type ``kind``, and the numbers of each one's words in ``vocabulary``."""

    kind: DataType
    ids: list
    terms: list[np.ndarray]
    vocabulary: list[bytes]


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Items]:
    """The ``items`` (id, text) in blocks, read one after the other."""
    item_id, _ = items.columns
    of_item: dict[object, set[bytes]] = {}
    size = 0

    def block() -> Items:
        number = {term: i for i, term in enumerate(sorted(set().union(*of_item.values())))}
        terms = [np.array(sorted(number[term] for term in found), np.int64) for found in of_item.values()]
        return Items(items.schema[item_id].dataType, list(of_item), terms, list(number))

    for row in items.orderBy(item_id).toLocalIterator():
        if size >= block_bytes and row[0] not in of_item:
            yield block()
            of_item, size = {}, 0
        of_item.setdefault(row[0], set()).update(words(row[1]))
        size += len(row[1] or "")
    if of_item:
        yield block()


def count_terms(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n, terms, times): a document's number of words, and how often it has which of the ``vocabulary``.

    Documents without words are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kind = documents.select("doc_id").schema[0].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shared.value)}
        for batch in slices(batches):
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                found = words(text.as_py())
                numbers = np.fromiter(map(number.get, found, repeat(-1)), np.int32, len(found))
                which, often = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(found))
                terms.append(which)
                times.append(often)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column), pa.int32())) for column in (terms, times)]
            made = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
            yield made.filter(pc.greater(made.column(1), 0))

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n long, terms array<int>, times array<int>")


class ItemNode(NamedTuple):
    """Children ``first`` to ``last`` of the level below, and their weights (a row each) for the ``terms`` that any of them has."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray


def item_tree(terms: list[np.ndarray], weights: np.ndarray) -> tuple[list[list[ItemNode]], np.ndarray]:
    """The levels of a tree over items, lowest first, and the order that it puts the items in.

    Items that have much weight in common become neighbours. The top level is one node.
    """
    left, order = dict(enumerate(terms)), []
    in_first = np.zeros(len(weights))
    while left:
        first = next(iter(left.values()))
        in_first[first] = weights[first]
        near = sorted(left, key=lambda i: -in_first[left[i]].sum())[:FAN] if len(left) > FAN else list(left)
        in_first[first] = 0
        order += near
        for i in near:
            del left[i]
    below = [(terms[i], weights[terms[i]]) for i in order]
    levels = []
    while len(below) > 1 or not levels:
        nodes = []
        for first in range(0, len(below), FAN):
            children = below[first : first + FAN]
            union = np.unique(np.concatenate([of_child for of_child, _ in children]))
            rows = np.zeros((len(children), len(union)))
            for row, (of_child, values) in zip(rows, children):
                row[np.searchsorted(union, of_child)] = values
            nodes.append(ItemNode(first, first + len(children), union, rows))
        levels.append(nodes)
        below = [(node.terms, node.weights.max(axis=0)) for node in nodes]
    return levels, np.array(order)


def maxima(rows: np.ndarray) -> np.ndarray:
    """The column-wise maximum of every ``FAN`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), FAN), axis=0)


class Search:
    """The best documents for each item among those seen so far. Equal scores go by ascending id."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, top: int = TOP):
        self.levels, self.order = item_tree(terms, weights)
        self.weights = weights
        # Places not taken yet: a score must reach 1 to be listed.
        self.scores = np.ones((len(terms), top))
        self.ids = np.full((len(terms), top), np.iinfo(np.int64).max)
        self.compared = 0

    def weakest(self, level: int, first: int, last: int) -> np.ndarray:
        """The lowest score that still counts for any item below the nodes from ``first`` to ``last``; level 0 holds the items."""
        width = FAN**level
        found = self.scores[first * width : last * width, -1]
        return np.minimum.reduceat(found, np.arange(0, len(found), width))

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Take in documents, given as rows of ``values``: what each scores per unit of a word's weight."""
        # Documents whose heaviest word is the same become neighbours.
        order = np.argsort((values * self.weights.astype(np.float32)).argmax(axis=1), kind="stable")
        ids, rows = ids[order], [values[order]]
        while len(rows[-1]) > 1 or len(rows) == 1:
            rows.append(maxima(rows[-1]))
        stack = [(len(self.levels), 0, len(rows) - 1, 0)]
        while stack:
            level, item, height, document = stack.pop()
            node = self.levels[level - 1][item]
            first = document * FAN if height else document
            below = rows[max(height - 1, 0)][first : first + (FAN if height else 1)]
            bounds = node.weights @ below[:, node.terms].T.astype(np.float64)
            self.compared += bounds.size
            if level == 1 and height <= 1:
                self.list(node.first, bounds, ids[first : first + len(below)])
                continue
            # The tree that ended first stays at its lowest nodes while the other one is descended.
            likely = bounds >= self.weakest(level - 1, node.first, node.last)[:, None]
            if level == 1:
                open_pairs = [(bounds[:, j].max(), 1, item, height - 1, first + j) for j in np.flatnonzero(likely.any(axis=0))]
            else:
                open_pairs = [(bounds[i, j], level - 1, node.first + i, max(height - 1, 0), first + j) for i, j in zip(*np.nonzero(likely))]
            # The most promising pair is next, as it may raise the scores that others have to reach.
            stack += [pair[1:] for pair in sorted(open_pairs)]

    def list(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter documents in the top lists of the items from ``first`` on (a row of ``scores`` each)."""
        worst, last = self.scores[first : first + len(scores), -1:], self.ids[first : first + len(scores), -1:]
        for i in np.flatnonzero(((scores > worst) | ((scores == worst) & (ids < last))).any(axis=1)):
            both = np.concatenate([self.scores[first + i], scores[i]]), np.concatenate([self.ids[first + i], ids])
            best = np.lexsort((both[1], -both[0]))[: self.scores.shape[1]]
            self.scores[first + i], self.ids[first + i] = both[0][best], both[1][best]


def rank_block(documents: DataFrame, items: Items, top: int = TOP, cells: int = CELLS) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for each of the ``items``."""
    spark = documents.sparkSession
    counted = saved(count_terms(documents, items.vocabulary))
    n_docs, n_words = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(items.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.float64)
    shared = spark.sparkContext.broadcast((items.ids, items.terms, weights))
    at_once = min(1024, max(FAN, cells // max(len(weights), 1)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, weights = shared.value
        search = Search(terms, weights, top)
        for batch in slices(batches, at_once):
            doc_ids, n, lists, times = batch.columns
            values = np.zeros((len(doc_ids), len(weights)), np.float32)
            rows = np.repeat(np.arange(len(doc_ids)), lists.value_lengths().to_numpy())
            often = times.flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * n.to_numpy() * n_docs // n_words
            values[rows, lists.flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 8 * length[rows])
            search.add(doc_ids.to_numpy(), values)
        place, rank = np.nonzero(search.ids < np.iinfo(np.int64).max)
        found = [item_ids[i] for i in search.order[place]]
        columns = [pa.array(found, id_type), pa.array(search.ids[place, rank]), pa.array(search.scores[place, rank].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    id_type = to_arrow_type(items.kind)
    listed = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).withColumn("doc_id", F.col("doc_id").cast("long"))
    return listed.mapInArrow(work, f"item_id {items.kind.simpleString()}, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best of the ``documents`` (doc_id, text) for each of the ``items`` (item_id, text)."""
    found = None
    for block in item_blocks(items.select("item_id", "text"), block_bytes):
        best = rank_block(documents, block, top)
        found = best if found is None else found.union(best)
    if found is None:
        return items.limit(0).select("item_id", F.lit(1).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item, which may hold its text."""
    documents, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(documents, items)
