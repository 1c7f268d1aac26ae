import random
from collections import Counter

import pytest

from ferry.llm.repeats import remove_repeats


def plain(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Size and kept bytes of each text, by counting every string of the given length."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    found = []
    for r in raw:
        gone = {j for i in range(len(r) - length + 1) if seen[r[i : i + length]] > 1 for j in range(i, i + length)}
        found.append((len(r), bytes(b for i, b in enumerate(r) if i not in gone)))
    return found


@pytest.mark.parametrize("sorted_together", [4096, 3])
def test_removal_matches_counting_every_string(spark, sorted_together):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) + " " for _ in range(60)]
    passages = ["".join(rng.choice(words) for _ in range(60)) for _ in range(5)]
    texts = [None, "", "a" * 2000, "ab" * 300, "a" * 39, "漢字" * 60]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, 250)
            parts += [rng.choice(passages)[start : start + rng.randint(5, 150)], "".join(rng.choice("xyzé") for _ in range(rng.randint(0, 9)))]
        texts.append("".join(parts))
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 40, sorted_together).orderBy("doc_id").collect()
    assert [(r["n_bytes"], bytes(r["kept"])) for r in found] == plain(texts, 40)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(run["end"] - run["start"] for run in r["removed"]) for r in found)


def test_odd_rows(spark, odd_documents):
    found = remove_repeats(odd_documents)
    kept = sorted((r["doc_id"] or 0, len(r["kept"])) for r in found.collect())
    # Both copies of document 1 are emptied, and most of document 2; the long run of one letter repeats itself.
    assert kept == [(0, 10), (0, 10), (1, 0), (1, 0), (2, 5), (3, 0), (4, 0), (5, 4), (6, 0), (7, 27), (7, 46), (8, 17)]
    assert remove_repeats(odd_documents.limit(0)).count() == 0
