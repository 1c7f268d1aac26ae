import math
import random
import re
from collections import Counter

import numpy as np

from ferry.llm.ranking import Search, rank_documents, words


def plain_ranks(documents: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in pattern.findall(text or "")]
    counted = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    wanted: dict = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(split(text))
    found = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, c in counted:
            if doc_id is not None and c:
                length = 100 - 90 + 90 * c.total() * n_docs // n_words
                weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                score = sum(weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * length)) for w in terms if c[w])
                if score > 0:
                    scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return found


def key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def made_up(rng: random.Random, n_docs: int, n_items: int) -> tuple[list[tuple], list[tuple]]:
    vocabulary = [f"{rng.choice(['Wort', 'mot', 'é', '9x'])}{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", "-", " ", ", "]).join(vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n))
    items = [(i, text(rng.randint(1, 12))) for i in range(n_items)]
    documents = [(i, text(rng.choice([0, 3, 30, 200])) + rng.choice(["", " " + rng.choice(items)[1]])) for i in range(n_docs)]
    return documents + [(n_docs + i, documents[5][1]) for i in range(40)], items


def test_words():
    assert words("Über-ÄB_c9\x00Don't \u0085x\x7f") == [word.encode() for word in ("Über", "Äb", "c9", "don", "t", "\u0085x")]
    assert words(None) == []


def test_ranks_match_scoring_all_pairs(spark):
    documents, items = made_up(random.Random(11), 700, 45)
    items += [(3, "mot1 mot2"), (None, "mot3"), (900, None), (901, "nowhere")]
    documents += [(None, documents[7][1]), (None, None), (7, documents[7][1]), (8, "mot1 " * 5000)]
    stored = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as item_id", "'y' as score").repartition(5)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain_ranks(documents, items, 7), key=key)
    for block_bytes in (2_000_000, 600):
        found = rank_documents(stored, wanted, 7, block_bytes)
        assert sorted(map(tuple, found.collect()), key=key) == expected
    assert rank_documents(stored.limit(0), wanted).count() == 0
    assert rank_documents(stored, wanted.limit(0)).count() == 0


def test_bounds_pass_over_most_pairs():
    rng = np.random.default_rng(3)
    terms = [np.sort(rng.choice(2000, 8, replace=False)) for _ in range(64)]
    search = Search(terms, np.full(2000, 1000.0), 1)
    for start in range(0, 8000, 1000):
        values = np.zeros((1000, 2000), np.float32)
        for row in values:
            row[rng.choice(2000, 20)] = 1000
        if start == 0:
            for item, of_item in enumerate(terms):
                values[item, of_item] = 1000
        search.add(np.arange(start, start + 1000), values)
    assert search.ids[np.argsort(search.order), 0].tolist() == list(range(64))
    assert search.compared < 64 * 8000 / 4
