"""Remove passages that occur more than once in a corpus.

A byte is removed if some string of ``length`` bytes that covers it also starts anywhere
else, in another text or the same one. Sorting every suffix of a corpus would settle that,
but almost all suffixes are unlike any other. So the work goes in steps that leave
ever fewer of them:

1. Each window of ``length`` bytes gets an anchor: of the shorter strings in it, the one
   with the lowest hash. Equal windows have equal anchors at equal places. Neighbouring
   windows mostly share one, so there is about one anchor per hundred bytes, with a
   stretch of text that holds its windows.
2. Windows whose anchor occurs once are unique. Stretches that occur more than once
   are repeated throughout. Both are settled by counting.
3. What is left are the ends of repeated passages: different stretches around equal
   anchors. Their suffixes, read from the anchor onwards and backwards, are sorted, first by
   quicksort and then in blind tries. The lengths that neighbours have in common
   show which windows agree.

Groups of stretches sorted in one task are bounded. In larger ones, such as those at the
end of a notice that millions of texts hold, windows are counted by digest instead.

Anchors and digests are 64-bit hashes taken in pairs of independent ones.

Odd rows: null and empty texts have no bytes; equal texts repeat each other, so all of
them are emptied if long enough; rows may share ids, as texts are told apart by content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.batches import slices
from ferry.llm.saved import saved
from ferry.llm.shingles import Powers, mixed, running_hash
from ferry.llm.suffixes import order

#: Bytes that must occur again.
LENGTH = 400
#: Windows of a text handled at a time; their places must fit into the low bits of a hash.
_BLOCK = 1 << 19
_PLACE_BITS = np.uint64((1 << 20) - 1)
#: Up to so many stretches around one anchor are sorted in one task (about 500 bytes each).
SORTED_TOGETHER = 4096
#: Tables of up to so many rows of fixed width are sent to every executor (under 50 MB).
BROADCAST_ROWS = 500_000

_rng = np.random.default_rng(24)
_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = Powers(int(_rng.integers(0, 2**62)) * 2 + 1)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(raw: np.ndarray, length: int = LENGTH) -> Iterator[np.ndarray]:
    """Rows (anchor, stretch, start, windows, offset) of a text's bytes, in blocks.

    ``anchor`` and ``stretch`` are hashes. ``start`` is the first window's place, ``offset``
    the anchor's distance from there. The stretch ends with the last window.
    """
    size = length // 2
    for begin in range(0, len(raw) - length + 1, _BLOCK):
        part = raw[begin : begin + _BLOCK + length - 1]
        up, down = _POWERS.first(len(part) + 1)
        sums = running_hash(_VALUES[part], up[: len(part)])
        hashes = mixed((sums[size:] - sums[:-size]) * down[: len(part) - size + 1])
        placed = (hashes & ~_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (lowest(placed, length - size + 1) & _PLACE_BITS).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
        last = np.concatenate([first[1:], [len(chosen)]]) - 1
        anchors, windows = chosen[first], last - first + 1
        whole = mixed((sums[last + length] - sums[first]) * down[first] + np.uint64(7))
        whole = mixed(whole + (windows * 4096 + anchors - first).astype(np.uint64))
        yield np.stack([hashes[anchors].view(np.int64), whole.view(np.int64), first + begin, windows, anchors - first])


def repeated_windows(pieces: list[bytes], offsets: list[int], windows: list[int], length: int) -> list[list[tuple[int, int]]]:
    """Per piece, the ranges of its windows, ends inclusive, that also occur in another piece.

    All pieces hold the same anchor, at ``offsets``, and each starts with its first window.
    """
    after = [piece[offset:] for piece, offset in zip(pieces, offsets)]
    before = [piece[:offset][::-1] for piece, offset in zip(pieces, offsets)]
    depth = length // 2  # the anchor itself
    orders = [order(after, depth=depth, shallow=depth + 12), order(before)]
    n = len(pieces)
    sequence = [np.array([member for member, _ in found]) for found in orders]
    agreed = [np.array([common for _, common in found]) for found in orders]
    place = [np.argsort(members) for members in sequence]
    found: list[list[tuple[int, int]]] = []
    for i in range(n):
        shared = np.empty((2, n), np.int64)  # by piece: bytes in common with piece i from the anchor on, and before it
        for side in (0, 1):
            at, steps = place[side][i], agreed[side]
            shared[side, sequence[side][at + 1 :]] = np.minimum.accumulate(steps[at + 1 :])
            shared[side, sequence[side][:at]] = np.minimum.accumulate(steps[at:0:-1])[::-1]
            shared[side, i] = -1
        # A window that starts d bytes before the anchor needs d bytes in common before it and the rest after it.
        low = np.maximum(offsets[i] - shared[1], 0)
        high = np.minimum(offsets[i] - (length - shared[0]), windows[i] - 1)
        fits = (low <= high) & (shared[0] >= 0)
        found.append(merged(zip(low[fits].tolist(), high[fits].tolist())))
    return found


def merged(ranges: Iterable[tuple[int, int]], gap: int = 1) -> list[tuple[int, int]]:
    """Ranges, ends inclusive, joined where the next begins at most ``gap`` after an end."""
    joined: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if joined and low <= joined[-1][1] + gap:
            joined[-1] = (joined[-1][0], max(joined[-1][1], high))
        else:
            joined.append((low, high))
    return joined


def _anchored(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, stretch, text_key, start, windows, offset) for the stretches of all texts (text_key, text)."""
    names = ["anchor", "stretch", "text_key", "start", "windows", "offset"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, keys = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for found in stretches(np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8), length):
                    rows.append(found)
                    keys.append(np.full(found.shape[1], key))
            if rows:
                anchor, stretch, start, windows, offset = np.concatenate(rows, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (anchor, stretch, np.concatenate(keys), start)), pa.array(windows, pa.int32()), pa.array(offset, pa.int32())], names
                )

    return texts.mapInArrow(work, "anchor long, stretch long, text_key long, start long, windows int, offset int")


def _with_few(big: DataFrame, few: DataFrame, on: str, rows: int) -> DataFrame:
    """An inner join that sends ``few`` to every executor if its ``rows`` are few indeed, and lets Spark choose otherwise."""
    return big.join(F.broadcast(few) if rows <= BROADCAST_ROWS else few, on)


def _pieces(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``edges`` with ``piece``, the bytes of each stretch, taken from the texts."""
    wanted = saved(edges.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "stretch", "start", "windows", "offset", "n")).alias("at")))
    names = ["anchor", "stretch", "text_key", "start", "windows", "offset", "n", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for key, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                raw = text.as_py().encode("utf-8")
                for p in places.as_py():
                    piece = raw[p["start"] : p["start"] + p["windows"] - 1 + length]
                    rows.append((p["anchor"], p["stretch"], key, p["start"], p["windows"], p["offset"], p["n"], piece))
            if rows:
                types = [*[pa.int64()] * 4, pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = _with_few(texts, wanted, "text_key", edges.count()).select("text_key", "text", "at")
    cut_out = found.mapInArrow(
        cut, "anchor long, stretch long, text_key long, start long, windows int, offset int, n long, piece binary"
    )
    # Equal texts give the same pieces.
    return cut_out.groupBy("anchor", "stretch").agg(*(F.first(c).alias(c) for c in names[2:]))


def _sorted_edges(pieces: DataFrame, length: int) -> DataFrame:
    """(text_key, low, high): repeated windows among the pieces around each anchor."""

    def compare(group: pa.Table) -> pa.Table:
        offsets, windows = group["offset"].to_pylist(), group["windows"].to_pylist()
        found = repeated_windows(group["piece"].to_pylist(), offsets, windows, length)
        keys, starts = group["text_key"].to_pylist(), group["start"].to_pylist()
        rows = [(keys[i], starts[i] + low, starts[i] + high) for i, ranges in enumerate(found) for low, high in ranges]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["text_key", "low", "high"])

    return pieces.groupBy("anchor").applyInArrow(compare, "text_key long, low long, high long")


def _counted_edges(pieces: DataFrame, length: int) -> DataFrame:
    """The same by counting the digests of all windows, for anchors with any number of pieces."""
    windows = pieces.select("text_key", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
    window = F.substring("piece", F.col("i") + 1, F.lit(length))
    digests = windows.select("text_key", (F.col("start") + F.col("i")).alias("low"), F.xxhash64(window).alias("x"), F.xxhash64(F.lit(1), window).alias("y"))
    often = digests.groupBy("x", "y").count().where("count > 1").select("x", "y")
    return digests.join(often, ["x", "y"]).select("text_key", "low", F.col("low").alias("high"))


def repeated_ranges(texts: DataFrame, length: int = LENGTH, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """(text_key, ranges): where windows of ``length`` bytes that occur again start, ends inclusive.

    ``texts`` has (text_key, text), where equal texts have equal keys.
    """
    # Equal texts have equal rows, so a large group of copies goes on as one text with a count.
    found = _anchored(texts, length).groupBy("anchor", "stretch", "text_key", "start", "windows", "offset")
    # Saved first: Spark splits the large partitions of a join only if no aggregate shares its stage.
    everywhere = anchored = saved(found.agg(F.count("*").alias("copies")))
    again = saved(anchored.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor"))
    anchored = saved(anchored.join(again, "anchor", "left_semi"))
    place = F.struct("text_key", "start", "windows", "offset")
    different = saved(anchored.groupBy("anchor", "stretch").agg(F.sum("copies").alias("n"), F.min(place).alias("at")))
    repeated = saved(different.where("n > 1").select("anchor", "stretch"))
    # From the first table, whose files hold a common stretch in equal shares; after a join, one file holds all of it, which Spark can't split.
    whole = everywhere.join(repeated, ["anchor", "stretch"], "left_semi")

    shared = saved(different.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1"))
    edges = saved(different.join(shared, "anchor").select("anchor", "stretch", "n", "pieces", "at.*"))
    few, many = edges.where(F.col("pieces") <= sorted_together), edges.where(F.col("pieces") > sorted_together)
    found = _sorted_edges(_pieces(texts, few, length), length)
    if not many.isEmpty():
        found = found.union(_counted_edges(_pieces(texts, many, length), length))
    found = found.union(whole.select("text_key", F.col("start").alias("low"), (F.col("start") + F.col("windows") - 1).alias("high")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [merged((r["low"], r["high"]) for r in found) for found in batch.column(1).to_pylist()]
            ranges = [[{"low": low, "high": high} for low, high in r] for r in ranges]
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranges, kind)], ["text_key", "ranges"])

    # A set, since equal texts repeat their ranges; it holds no more than one text's stretches.
    gathered = found.groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return gathered.mapInArrow(join, "text_key long, ranges array<struct<low: long, high: long>>")


def remove_repeats(documents: DataFrame, length: int = LENGTH, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) per row of ``documents`` (doc_id, text).

    ``removed`` lists the runs of removed bytes, ends exclusive; ``kept`` holds the others.
    """
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text")
    ranges = saved(repeated_ranges(texts.where("text is not null"), length, sorted_together))
    size = ranges.agg(F.sum(F.size("ranges"))).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode("utf-8")
                runs = merged(((r["low"], r["high"] + length) for r in found.as_py() or ()), gap=0)
                sizes.append(len(raw))
                removed.append([{"start": start, "end": end} for start, end in runs])
                edges = [0, *(edge for run in runs for edge in run), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "removed", "kept"])

    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    matched = keyed.join(F.broadcast(ranges) if size <= BROADCAST_ROWS else ranges, "text_key", "left")
    kind = documents.select("doc_id").dtypes[0][1]
    return matched.select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeated passages, and a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    lengths = F.transform("removed", lambda run: run["end"] - run["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
