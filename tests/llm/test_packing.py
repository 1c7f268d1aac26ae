import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm.bytepairs import read_ranks
from ferry.llm.packing import first_fit, pack_documents, sequences


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 40))]
        room, expected = [20] * 40, []
        for size in sizes:
            expected.append(next(i for i, left in enumerate(room) if left >= size))
            room[expected[-1]] -= size
        assert first_fit(sizes, 20) == expected


@pytest.mark.parametrize("group", [3, 1000])
def test_sequences_hold_every_token_once_with_little_padding(group):
    rng = random.Random(2)
    documents = [(i, np.arange(rng.choice([0, 1, 5, 64, 65, 200, 700]), dtype="<u4")) for i in range(1000)]
    found, padding = defaultdict(list), 0
    for pieces in sequences(documents, 64, group):
        size = sum(len(piece.ids) for piece in pieces)
        assert 0 < size <= 64
        padding += 64 - size if size & (size - 1) else 0
        for piece in pieces:
            found[piece.doc_id].append(piece)
    for doc_id, ids in documents:
        pieces = sorted(found[doc_id], key=lambda piece: piece.start)
        assert [t for piece in pieces for t in piece.ids] == ids.tolist()
        assert all(piece.ids[0] == piece.start and piece.doc_tokens == len(ids) for piece in pieces)
    assert padding <= 0.01 * sum(len(ids) for _, ids in documents)


def test_documents_come_back_from_their_sequences(spark, odd_documents):
    rows = pack_documents(odd_documents, read_ranks(), length=128, group=4).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted((r["doc_id"] or 0, [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in odd_documents.collect())
    # Rows that share an id are told apart by their length, and equal ones come in equal pieces.
    parts = defaultdict(list)
    for r in rows:
        parts[r["doc_id"] or 0, r["doc_tokens"]].append((r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()))
    for doc_id, ids in expected:
        for start, piece in parts[doc_id, len(ids)]:
            assert ids[start : start + len(piece)] == piece
    assert sum(len(r["token_ids"]) for r in rows) == 4 * sum(len(ids) for _, ids in expected)
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], len(r["token_ids"]) // 4))
    for places in filled.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 128
    assert pack_documents(odd_documents.limit(0), read_ranks()).count() == 0
