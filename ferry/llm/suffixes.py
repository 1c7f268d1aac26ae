"""Order strings that share long beginnings, and tell how far neighbours agree.

Multikey quicksort compares one character at a time and splits strings into those
below, at and above a pivot. That is quick while strings differ early. Strings that still
agree at some depth go into a blind trie instead. It stores only the places where strings
part, so a new string is led to a likely neighbour without reading it, and one comparison
with that neighbour then finds its place.
"""

from __future__ import annotations

from collections.abc import Sequence

#: Characters that quicksort looks at before tries take over.
SHALLOW = 12


def common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def _char(text: bytes, at: int) -> int:
    """A character's code; the end comes before all of them."""
    return text[at] if at < len(text) else -1


class _Fork:
    """Strings that agree up to ``depth``, by the character there. Leaves are lists of equal strings."""

    __slots__ = ("depth", "ways")

    def __init__(self, depth: int, ways: dict[int, _Fork | list[int]]):
        self.depth, self.ways = depth, ways


def blind_order(texts: Sequence[bytes], members: Sequence[int]) -> list[tuple[int, int]]:
    """Members in the order of their texts, each with the length it has in common with the one before."""
    top = _Fork(-1, {0: [members[0]]})
    for member in members[1:]:
        text = texts[member]
        path, way, node = [top], [0], top.ways[0]
        while isinstance(node, _Fork):
            path.append(node)
            char = _char(text, node.depth)
            way.append(char if char in node.ways else next(iter(node.ways)))
            node = node.ways[way[-1]]
        other = texts[node[0]]
        agreed = common(text, other)
        if agreed == len(text) == len(other):
            node.append(member)
            continue
        while path[-1].depth > agreed:
            path.pop()
            way.pop()
        fork = path[-1]
        if fork.depth == agreed:
            fork.ways[_char(text, agreed)] = [member]
        else:
            fork.ways[way[-1]] = _Fork(agreed, {_char(other, agreed): fork.ways[way[-1]], _char(text, agreed): [member]})
    ordered: list[tuple[int, int]] = []
    ahead: list[tuple[_Fork | list[int], int]] = [(top.ways[0], 0)]
    while ahead:
        node, agreed = ahead.pop()
        if isinstance(node, _Fork):
            ways = [node.ways[char] for char in sorted(node.ways)]
            ahead += [(way, node.depth) for way in ways[:0:-1]] + [(ways[0], agreed)]
        else:
            ordered += [(node[0], agreed)] + [(member, len(texts[member])) for member in node[1:]]
    return ordered


def order(texts: Sequence[bytes], members: Sequence[int] | None = None, depth: int = 0, shallow: int = SHALLOW) -> list[tuple[int, int]]:
    """Places of the texts in sorted order, each with the length its text has in common with the one before (0 for the first)."""
    members = range(len(texts)) if members is None else members
    if len(members) < 2:
        return [(member, 0) for member in members]
    if depth >= shallow:
        return blind_order(texts, members)
    chars = [_char(texts[member], depth) for member in members]
    pivot = sorted(chars)[len(chars) // 2]
    equal = [member for member, char in zip(members, chars) if char == pivot]
    middle = [(member, depth) for member in equal] if pivot < 0 else order(texts, equal, depth + 1, shallow)
    parts = [
        order(texts, [member for member, char in zip(members, chars) if char < pivot], depth, shallow),
        middle,
        order(texts, [member for member, char in zip(members, chars) if char > pivot], depth, shallow),
    ]
    ordered: list[tuple[int, int]] = []
    for part in filter(None, parts):
        ordered += [(part[0][0], depth if ordered else 0), *part[1:]]
    return ordered
