import random
import re

from ferry.llm.similar import VALUES_PER_BAND, bands_for, drop_similar, group_similar


def sequences(text: str | None) -> set[tuple[str, ...]]:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(upper, lower)))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def plain_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    """Set size and smallest linked place of each text, by comparing all pairs."""
    sets = [sequences(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "One two", "one TWO", "one two three"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(30, 200))]
        for _ in range(14):  # a chain of copies that drift from each other
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    found = group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == plain_groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_few_pairs_share_no_band_at_any_percentage():
    assert bands_for(85) == 21 and bands_for(100) == 1
    for percent in (50, 80, 85, 95):
        assert (1 - (percent / 100) ** VALUES_PER_BAND) ** bands_for(percent) <= 5e-5


def test_odd_rows(spark, odd_documents):
    left = drop_similar(odd_documents)
    assert left.columns == odd_documents.columns
    found = sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in left.collect())
    assert [doc_id for doc_id, _ in found] == [0, 1, 3, 4, 5, 6, 7, 7, 8]
    assert drop_similar(odd_documents.limit(0)).count() == 0


def test_different_texts_of_one_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1] + " more"), (None, texts[2]), (None, texts[2] + " more"), (3, texts[0])]
    left = drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"][0] for r in left) == ["a", "b", "c"]
