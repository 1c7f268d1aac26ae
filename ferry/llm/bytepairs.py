"""Byte-level BPE encoding in linear time, and decoding.

The usual encoder merges neighbouring parts pair by pair. This one walks over the
bytes once instead. It takes the longest token that starts at a position, found
with an Aho-Corasick automaton, and keeps it if merging would never have joined
the token and its predecessor differently. If it would have, the next shorter
token is tried, and when none is left the walk steps back one token. Whether two
tokens can stand side by side depends on those two alone, so the answers are
remembered. The result equals that of exact merging.

The automaton works on text, so bytes are mapped to the 256 characters of
Latin-1. Ranks come from a ``.tiktoken`` file; tokens are never trained here.

Encoded texts are packed: each id takes four bytes, lowest first, which is how
token files are commonly stored and half the size of an array of longs.

Odd rows: null and empty texts encode to no ids and decode to no bytes; texts of
any length are encoded whole; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.batches import slices

#: Splits a text before encoding; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space followed by a word. The pattern above always splits where white space follows something else.
CHUNK_PATTERN = r"[{0}]*[^{0}]+|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Encodings of so many short pieces are remembered per worker (about 150 MB); then the memory starts anew.
REMEMBERED_PIECES = 500_000
#: Longer pieces are encoded each time.
REMEMBERED_LENGTH = 40
#: Answers for so many pairs of tokens are remembered per worker (about 100 MB).
REMEMBERED_PAIRS = 500_000


class Encoder:
    """Encodes pieces of text by the ranks of a ``.tiktoken`` file, given as its content."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.ids = {token: rank for rank, token in self.tokens.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN)
        self.chunk = re.compile(CHUNK_PATTERN)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every token in a piece; decoding does without it."""
        found = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            found.add_word(token.decode("latin-1"), rank)
        found.make_automaton()
        return found

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece by merging, lowest rank first; its time grows with the square of the length."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        never = len(self.tokens)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, never) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == never:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two."""
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            both = [self.tokens[left], self.tokens[right]]
            found = self.compatible[left, right] = self.merge(b"".join(both)) == both
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        starting: list[list[int]] = [[] for _ in piece]  # tokens by where they start, shortest first
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - len(self.tokens[rank])].append(rank)
        dead = bytearray(len(piece) + 1)  # places that the walk came back from
        chosen: list[int] = []
        at = 0
        while at < len(piece):
            while starting[at]:
                rank = starting[at].pop()
                after = at + len(self.tokens[rank])
                if not dead[after] and (not chosen or self.fits(chosen[-1], rank)):
                    chosen.append(rank)
                    at = after
                    break
            else:
                dead[at] = 1
                at -= len(self.tokens[chosen.pop()])
        return chosen

    def _packed(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode("utf-8")), dtype="<u4").tobytes()

    def _new(self, chunk: str) -> bytes:
        """Packed ids of a chunk not met before; short chunks and their pieces are remembered."""
        known, pieces = self.known, self.split.findall(chunk)
        if len(known) >= REMEMBERED_PIECES:
            known.clear()
        if len(chunk) > REMEMBERED_LENGTH:
            return b"".join(map(self._packed, pieces))
        for piece in pieces:
            if piece not in known:
                known[piece] = self._packed(piece)
        packed = known[chunk] = b"".join([known[piece] for piece in pieces])
        return packed

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        known, new = self.known, self._new
        return b"".join([known.get(chunk) or new(chunk) for chunk in self.chunk.findall(text or "")])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> Encoder:
    return Encoder(ranks_file)


def read_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _add_column(df: DataFrame, column: str, of: str, ranks_file: bytes, work) -> DataFrame:
    """``df`` with a binary column made from column ``of`` by ``work(encoder, value)``, in Arrow batches."""
    shared = df.sparkSession.sparkContext.broadcast(ranks_file)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            kept = [i for i, name in enumerate(batch.schema.names) if name != column]
            made = [work(encoder, value.as_py()) for value in batch.column(batch.schema.get_field_index(of))]
            arrays = [*(batch.column(i) for i in kept), pa.array(made, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [*(batch.schema.names[i] for i in kept), column])

    kept = [field for field in df.schema.fields if field.name != column]
    return df.mapInArrow(add, T.StructType([*kept, T.StructField(column, T.BinaryType())]))


def encode_documents(documents: DataFrame, ranks_file: bytes) -> DataFrame:
    """The documents with ``token_ids``, their packed ids. A column of that name is replaced."""
    return _add_column(documents, "token_ids", "text", ranks_file, lambda encoder, text: encoder.encode(text))


def decode_documents(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """Encoded documents with ``decoded``, the UTF-8 bytes of their text. A column of that name is replaced."""
    return _add_column(encoded, "decoded", "token_ids", ranks_file, lambda encoder, packed: encoder.decode(packed or b""))


def encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the bytes decoded from them."""
    ranks_file = read_ranks()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, ranks_file).drop("text")
    return decode_documents(encoded, ranks_file).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
