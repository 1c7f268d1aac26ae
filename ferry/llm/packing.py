"""Pack encoded documents into training sequences of one length, with little padding.

Each document is encoded, closed by an end token and cut: as many full sequences as it
fills, and a rest. Rests are put together by first-fit decreasing. The longest goes first, and
each goes into the first open sequence with room for it, which a tournament tree over the
free room of all sequences finds in a few steps.

Documents are spread at random, and each task packs groups of a few thousand rests as they
come, so no task sees more than its share and memory stays bounded, however long a document
or large a source is. Some thousand random rests leave well under 1% of a group's room free. Most
of that is in the sequence opened last; such mostly empty ones are cut into sequences
whose lengths are powers of two, which need no padding.

Odd rows: null and empty texts consist of the end token alone; rows with equal ids, and
without one, are packed like any others; names of special tokens are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ferry.llm.batches import slices
from ferry.llm.bytepairs import SPLIT_PATTERN, read_ranks

#: Tokens in a sequence.
LENGTH = 2048
#: The token that ends each document.
END = 1
#: Rests that are packed together, up to 8 kB each.
GROUP = 4096
#: A sequence with more than this share of its room free is cut instead of padded.
FREE = 1 / 16

#: Rows that a task hands over at a time, up to 8 kB each.
ROWS = 1000


class Piece(NamedTuple):
    """Part of a document: its owner's id and length, how many tokens come before it there, and its own."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


@lru_cache(maxsize=1)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def first_fit(sizes: Iterable[int], room: int) -> list[int]:
    """For each size in turn, the number of the first bin that still has room for it.

    A tree's leaves hold the room left in each bin, and every node the most of those below it.
    """
    sizes = list(sizes)
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    most = [room] * (2 * leaves)
    found = []
    for size in sizes:
        at = 1
        while at < leaves:
            at = 2 * at if most[2 * at] >= size else 2 * at + 1
        found.append(at - leaves)
        most[at] -= size
        while at > 1:
            at //= 2
            most[at] = max(most[2 * at], most[2 * at + 1])
    return found


def powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The same tokens as sequences whose lengths are powers of two, longest first."""
    rest = sum(len(piece.ids) for piece in pieces)
    waiting = pieces[::-1]
    while rest:
        room = 1 << (rest.bit_length() - 1)
        rest -= room
        taken = []
        while room:
            piece = waiting.pop()
            if len(piece.ids) > room:
                piece, left = piece.cut(room)
                waiting.append(left)
            taken.append(piece)
            room -= len(piece.ids)
        yield taken


def pack_rests(rests: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Sequences of at most ``length`` tokens from pieces that are shorter than that."""
    rests = sorted(rests, key=lambda piece: -len(piece.ids))
    bins: dict[int, list[Piece]] = {}
    for piece, number in zip(rests, first_fit((len(piece.ids) for piece in rests), length)):
        bins.setdefault(number, []).append(piece)
    for pieces in bins.values():
        if length - sum(len(piece.ids) for piece in pieces) > length * FREE:
            yield from powers(pieces)
        else:
            yield pieces


def sequences(documents: Iterable[tuple[object, np.ndarray]], length: int = LENGTH, group: int = GROUP) -> Iterator[list[Piece]]:
    """The tokens of (id, tokens) pairs as sequences: full ones as they come, rests in groups."""
    rests = []
    for doc_id, ids in documents:
        left = Piece(doc_id, len(ids), 0, ids)
        while len(left.ids) >= length:
            full, left = left.cut(length)
            yield [full]
        if len(left.ids):
            rests.append(left._replace(ids=left.ids.copy()))
        if len(rests) == group:
            yield from pack_rests(rests, length)
            rests = []
    yield from pack_rests(rests, length)


def pack_documents(documents: DataFrame, ranks_file: bytes, length: int = LENGTH, end: int = END, group: int = GROUP) -> DataFrame:
    """One row per piece of a document: where it comes from, its packed ids, and its place in a sequence.

    Columns: doc_id, start, token_ids (little-endian 32-bit integers), doc_tokens, sequence_id,
    offset. ``start`` counts the document's tokens before the piece, and ``offset`` those before it in
    its sequence. A sequence whose length is neither ``length`` nor a power of two is to be padded.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks_file)
    kind = documents.select("doc_id").schema[0].dataType
    names = ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(kind), pa.int64(), pa.binary(), *[pa.int64()] * 3]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        encoding = _encoding(shared.value)
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield doc_id, np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u4")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed() -> Iterator[tuple]:
            for number, pieces in enumerate(sequences(encoded(batches), length, group), TaskContext.get().partitionId() << 40):
                offset = 0
                for piece in pieces:
                    yield piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, number, offset
                    offset += len(piece.ids)

        rows = placed()
        while some := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*some), types)], names)

    # Sorted, so that a task that is repeated packs the same groups.
    mixed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place")).hint("rebalance", "place")
    mixed = mixed.sortWithinPartitions("place").select("doc_id", "text")
    columns = "start long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return mixed.mapInArrow(work, f"doc_id {kind.simpleString()}, {columns}")


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(documents, read_ranks()).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
