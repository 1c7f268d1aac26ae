"""Count conversations by the turns they begin with, as a trie: each node is a distinct sequence of first turns.

Cached model states can be reused where conversations begin alike. The trie tells how
many share each beginning, how it branches, and how much text need not be read again.

A sequence is known by its depth and a digest of two 64-bit numbers, made from a hash of each turn
and its position. So any part of a conversation can be hashed on its own, and leaving out the last
turn gives the parent's digest. Conversations are dealt to shards of bounded size. A shard numbers the
distinct digests in it by a minimal perfect hash and checks each lookup against the stored
digest. What its nodes count is scattered into flat arrays by these numbers and added up
from the deepest nodes to their parents. Each node counts in one shard only, that of its smallest
member, so the sums of all shards add up to those of the whole trie. A beginning that a
third of all conversations share is one row per shard.

Conversations of any length are cut into bands of turns, each in a shard of its own. Only the
list of the conversations that end at one node is digested by a single task, since SHA-256 reads
its input in order; it gets them in long strings.

Odd rows: turns without a conv_id are left out; null roles and texts count as empty; turns
without a number come first, and those with equal numbers go by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.saved import saved
from ferry.llm.shingles import mixed

#: Turns of conversations that a shard gets, on average.
SHARD = 200_000
#: Turns of one conversation that a shard gets at most.
BAND = 50_000

KEY = ["depth", "x", "y"]


class Slots:
    """A minimal perfect hash: distinct digests (x, y) get the numbers from 0 on.

    Each digest picks a place in a table. Those alone in theirs keep it, all others try
    again in the next table, which is as much smaller. The stored digests tell unknown ones.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.tables: list[np.ndarray] = []
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        taken = 0
        while len(x):
            place = self._places(x, y, len(self.tables), 2 * len(x))
            alone = np.bincount(place, minlength=2 * len(x)) == 1
            self.tables.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            settled = alone[place]
            slots = self.tables[-1][place[settled]]
            self.x[slots], self.y[slots] = x[settled], y[settled]
            taken += len(slots)
            x, y = x[~settled], y[~settled]

    @staticmethod
    def _places(x: np.ndarray, y: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mixed(x ^ mixed(y + np.uint64(table))) % np.uint64(size)).astype(np.int64)

    def find(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of each digest, or -1."""
        found, left = np.full(len(x), -1), np.arange(len(x))
        for number, table in enumerate(self.tables):
            slots = table[self._places(x[left], y[left], number, len(table))]
            hit = slots >= 0
            at, slots = left[hit], slots[hit]
            same = (self.x[slots] == x[at]) & (self.y[slots] == y[at])
            found[at[same]] = slots[same]
            left = left[~hit]
        return found


def subtree_sums(depth: np.ndarray, digest: np.ndarray, parent: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Depth, digest and summed values of each distinct node, with those of all nodes below it.

    Rows may repeat a node; their values add up. ``digest`` and ``parent`` hold (x, y) columns.
    """
    order = np.lexsort(digest)
    x, y = digest[:, order]
    new = np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
    slots = Slots(x[new], y[new])
    node = slots.find(*digest)
    depths, above = np.zeros(len(slots.x), np.int64), np.full(len(slots.x), -1)
    depths[node], above[node] = depth, slots.find(*parent)
    sums = np.zeros((len(values), len(slots.x)), np.int64)
    for total, column in zip(sums, values):
        np.add.at(total, node, column)
    inner = np.flatnonzero(above >= 0)
    inner = inner[np.argsort(-depths[inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(depths[inner])) + 1):
        for total in sums:
            np.add.at(total, above[level], total[level])
    return depths, slots.x, slots.y, sums


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): turns (conv_id, turn, role, text) in order, numbered from 1 in each conversation.

    Turns are sorted over the whole table, so a long conversation may span many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    lines = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = saved(lines.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    runs = lines.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    runs = saved(runs.select("conv_id", "part", (F.col("first") - before).alias("origin")))
    return lines.join(runs, ["conv_id", "part"]).select("conv_id", (F.col("at") - F.col("origin") + 1).alias("position"), "role", "text")


def prefixes(turns: DataFrame, conv_ids: DataFrame, band: int = BAND) -> DataFrame:
    """A row per conversation and number of first turns: conv_id, band, depth, digest (x, y), parent's digest (px, py), bytes of the last text."""
    hashed = turns.select(
        "conv_id",
        F.col("position").alias("depth"),
        F.floor(F.col("position") / band).cast("long").alias("band"),
        F.xxhash64("position", "role", "text").alias("own_x"),
        F.xxhash64("text", "position", "role").alias("own_y"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    hashed = saved(hashed)
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = hashed.groupBy("conv_id", "band").agg(*(F.bit_xor(f"own_{c}").alias(c) for c in "xy"))
    bands = saved(bands.select("conv_id", "band", *(F.bit_xor(c).over(earlier).alias(f"before_{c}") for c in "xy")).where("before_x is not null"))
    here = Window.partitionBy("conv_id", "band").orderBy("depth")
    running = hashed.select("*", *(F.bit_xor(f"own_{c}").over(here).alias(f"run_{c}") for c in "xy")).join(bands, ["conv_id", "band"], "left")
    digest = {c: F.col(f"run_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "xy"}
    parent = [digest[c].bitwiseXOR(F.col(f"own_{c}")).alias(f"p{c}") for c in "xy"]
    none = [F.lit(value).cast("long").alias(name) for name, value in (("band", 0), ("depth", 0), ("x", 0), ("y", 0), ("px", None), ("py", None), ("bytes", 0))]
    inner = running.select("conv_id", "band", "depth", *(digest[c].alias(c) for c in "xy"), *parent, "bytes")
    return inner.union(conv_ids.select("conv_id", *none))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(depth, x, y, ends_sha256) from (depth, x, y, conv_id): SHA-256 of each node's ids in ascending order, joined by commas."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[int]] = {}
            for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                found.setdefault(tuple(key), []).append(conv_id)
            made = [(*key, ids[0], ",".join(map(str, ids))) for key, ids in found.items()]
            if made:
                yield rows(made, [*KEY, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, key, state = [], None, None
        for batch in batches:
            for *of_row, ids in zip(*(batch.column(name).to_pylist() for name in [*KEY, "ids"])):
                if of_row == key:
                    state.update(b",")
                else:
                    made += [(*key, state.hexdigest())] if key else []
                    key, state = of_row, hashlib.sha256()
                state.update(ids.encode())
            if made:
                yield rows(made, [*KEY, "ends_sha256"])
                made = []
        if key:
            yield rows([(*key, state.hexdigest())], [*KEY, "ends_sha256"])

    def rows(made: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*made)], names)

    ordered = ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    joined = ordered.mapInArrow(runs, "depth long, x long, y long, first long, ids string")
    gathered = joined.repartition(*KEY).sortWithinPartitions(*KEY, "first")
    return gathered.mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard: int = SHARD, band: int = BAND) -> DataFrame:
    """One row per distinct sequence of first turns, down from the empty one.

    ``turns`` holds (conv_id, position, role, text) with positions from 1, see ``number_turns``;
    ``conv_ids`` lists all conversations if some have no turns. Columns: conv_id, the smallest
    of the conversations that begin so; depth, the number of turns; parent_conv_id, the conv_id of
    the sequence without its last turn; n_convs, how many begin so; n_children, the distinct next
    turns; n_leaves, the sequences at or below that none continues; saved_bytes, the last turn's text for
    each conversation but the first, summed over all sequences at or below; and ends_sha256, a
    digest of the conversations that end here.
    """
    conv_ids = (turns if conv_ids is None else conv_ids).where("conv_id is not null").select("conv_id").distinct()
    paths = saved(prefixes(turns, conv_ids, band))
    members = saved(
        paths.groupBy(*KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in ("px", "py", "bytes")))
    )
    children = members.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y"))
    nodes = saved(members.join(children.agg(F.count("*").alias("n_children")), KEY, "left").fillna(0, ["n_children"]))

    # A node counts on the path of its smallest member.
    leaf, again = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    counted = nodes.select("conv_id", "depth", leaf.alias("leaves"), again.alias("saved"))
    counted = saved(paths.drop("bytes").join(counted, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]))
    # What a conversation counts in later bands is added where the band before them ends.
    later = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    beyond = counted.where("band > 0").groupBy("conv_id", "band").agg(
        F.min_by(F.struct("px", "py"), "depth").alias("end"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    beyond = beyond.select("conv_id", "band", "end", *(F.sum(c).over(later).alias(c) for c in ("leaves", "saved")))
    row = ["conv_id", "band", "depth", "x", "y", "px", "py", "leaves", "saved"]
    end = counted.alias("p").join(beyond.alias("b"), F.expr("p.conv_id = b.conv_id and p.band = b.band - 1 and p.x = b.end.px and p.y = b.end.py"))
    dealt = counted.select(row).union(end.select(*(f"p.{c}" for c in row[:-2]), "b.leaves", "b.saved"))
    n_shards = counted.count() // shard + 1

    def add_up(rows: pa.Table) -> pa.Table:
        column = {name: rows[name].fill_null(0).to_numpy() for name in row}
        pair = lambda a, b: np.stack([column[a], column[b]]).view(np.uint64)
        # The root's parent is its own digest here; it has none.
        parent = pair("px", "py")
        parent[:, column["depth"] == 0] = np.uint64(1)
        depth, x, y, (leaves, saved_bytes) = subtree_sums(column["depth"], pair("x", "y"), parent, np.stack([column["leaves"], column["saved"]]))
        return pa.table([depth, x.view(np.int64), y.view(np.int64), leaves, saved_bytes], [*KEY, "n_leaves", "saved_bytes"])

    shards = dealt.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(n_shards)).alias("shard"), "band")
    sums = shards.applyInArrow(add_up, "depth long, x long, y long, n_leaves long, saved_bytes long")
    sums = sums.groupBy(*KEY).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("end.*", "conv_id")
    parents = members.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(saved(sums), KEY).join(saved(ends_digests(last)), KEY, "left").join(parents, ["depth", "px", "py"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
