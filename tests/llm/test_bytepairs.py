import random

import numpy as np
import tiktoken

from ferry.llm.bytepairs import SPLIT_PATTERN, Encoder, decode_documents, encode_documents, read_ranks


def test_ids_match_exact_merging():
    encoder = Encoder(read_ranks())
    merging = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(encoder.ids), special_tokens={})
    rng = random.Random(8)
    letters = ["abcdefghijklmnopqrstuvwxyzABCE  \n\t'ltse€漢\U0001f6000123.,!-_\x1c\x85\xa0 ", "ab", "theing", "aeiou st", " \n"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.choice([0, 3, 8, 20, 60]))) for _ in range(8000)]
    texts += ["a" * 20_000, "".join(rng.choice("abcdefgh") for _ in range(20_000)), "<|endoftext|>"]
    for text in texts:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == merging.encode_ordinary(text), text[:80]
        assert encoder.decode(packed) == text.encode()


def test_odd_rows(spark, odd_documents):
    decoded = decode_documents(encode_documents(odd_documents, read_ranks()), read_ranks())
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in decoded.collect())
    assert decoded.columns == [*odd_documents.columns, "token_ids", "decoded"]
    assert encode_documents(odd_documents.limit(0), read_ranks()).count() == 0
