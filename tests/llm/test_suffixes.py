import random

from ferry.llm.suffixes import common, order


def test_order_and_common_lengths_match_plain_sorting():
    rng = random.Random(2)
    for _ in range(3000):
        stem = bytes(rng.choice(b"ab") for _ in range(40))
        texts = [stem[: rng.randint(0, 40)] + bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 12))]
        for shallow in (0, 3, 12):
            found = order(texts, shallow=shallow)
            ordered = [texts[i] for i, _ in found]
            assert ordered == sorted(texts) and sorted(i for i, _ in found) == list(range(len(texts)))
            assert [n for _, n in found] == [0, *map(common, ordered, ordered[1:])][: len(texts)]
