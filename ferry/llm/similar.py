"""Group documents whose texts are nearly the same.

Two documents are linked if their sets of five-word sequences overlap by a given
share; linked documents and those linked through others form a group.

Candidates come from min-max hashing: each of the permutations of all sequences gives
two values of a set, its first and its last member. Both match between two
sets with a probability equal to their similarity, so a signature takes half the
hash evaluations. Signatures are cut into bands, and sets that agree on a band meet in
a bucket. There are so many bands that a pair just similar enough fails to meet with
probability 5e-5: 21 at a similarity of 0.85, 33 at 0.8.

Buckets can hold any share of the documents, so their pairs are never listed:

1. Equal sets count as one, under the smallest document id.
2. In each bucket, every set is compared with the one of smallest id, its centre.
   Links found that way join most of a bucket.
3. What is left are pairs of different groups in one bucket. One minus similarity is a
   metric, and distances to the centre are known, so pairs whose distances differ too
   much can't be linked. Of the others, sketches of 2048 bits tell which are too far
   apart: a linked pair's sketches differ by more than allowed once in three million
   times. Only pairs that pass both tests are compared.

All comparisons use the full sets.

Odd rows: null and blank texts have no set and link with nothing; texts under five
words are one sequence; rows that share an id count as one document; a row without an
id takes the id of its group, or none, and is kept only in the latter case. Where documents
are dropped, only texts count: different texts of one id, or without an id, are documents of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.batches import slices
from ferry.llm.components import components
from ferry.llm.saved import saved
from ferry.llm.shingles import mixed, shared, shingle_set

#: Two documents are linked from so many percent of common sequences on.
PERCENT = 85
VALUES_PER_BAND = 6
#: A pair that is just similar enough shares no band with this probability at most.
MISSED = 5e-5


def _permutations(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_SKETCH = _permutations(22, 1024)
#: So many values are permuted at a time, which bounds the memory that a long text takes.
_BLOCK = 1 << 20
#: Tables of up to so many rows of fixed width are sent to every executor (under 50 MB).
BROADCAST_ROWS = 500_000


def bands_for(percent: int) -> int:
    """How many bands it takes to find pairs with so many percent of common sequences."""
    agree = (percent / 100) ** VALUES_PER_BAND
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def signature(found: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """First and last member of a set under each permutation."""
    low = np.full(len(permutations), 2**64 - 1, np.uint64)
    high = np.zeros(len(permutations), np.uint64)
    block = _BLOCK // len(permutations)
    for at in range(0, len(found), block):
        permuted = permutations[:, None] * found[None, at : at + block]
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    return np.concatenate([low, high])


def band_keys(found: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """A bucket key per band; keys of different bands don't meet."""
    rows = mixed(signature(found, permutations)).reshape(VALUES_PER_BAND, -1)
    keys = np.arange(1, rows.shape[1] + 1, dtype=np.uint64)
    for row in rows:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def describe(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, bands) per document; equal texts, and equal sets, have equal keys."""
    permutations = _permutations(21, bands_for(percent) * VALUES_PER_BAND // 2)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys, bands = [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py())
                sizes.append(len(found))
                # Two independent sums of the members.
                keys.append(b"".join(int(mixed(found ^ np.uint64(s)).sum()).to_bytes(8, "big") for s in (1, 2)) if len(found) else None)
                bands.append(band_keys(found, permutations) if len(found) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            names = ["doc_id", "text_key", "n_shingles", "set_key", "bands"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        work, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"
    )


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents with these ids. A few ids are sent to every executor, so that other texts aren't moved."""
    ids = saved(ids.distinct().toDF("id"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "id", "left_semi")


def sketches(texts: DataFrame) -> DataFrame:
    """(id, sketch): one bit of each value of a long signature, as an array of longs, per text (id, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [mixed(signature(shingle_set(text.as_py()), _SKETCH)) & np.uint64(1) for text in batch.column(1)]
            packed = [np.packbits(b.astype(np.uint8)).view(np.int64) for b in bits]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.list_(pa.int64()))], ["id", "sketch"])

    return texts.mapInArrow(work, "id long, sketch array<long>").dropDuplicates(["id"])


def compare(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b, common, total): sizes of the intersection and union of the sets of each pair (a, b) of ids."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[str | None, np.ndarray] = (None, np.zeros(0, np.uint64))
        for batch in slices(batches):
            common, total = [], []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                if (text := text_b.as_py()) != last[0]:  # a bucket's pairs share b and mostly come together
                    last = (text, shingle_set(text))
                a, b = shingle_set(text_a.as_py()), last[1]
                common.append(shared(a, b))
                total.append(len(a) + len(b) - common[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(total, pa.int64())], ["a", "b", "common", "total"]
            )

    pairs = saved(pairs)
    texts = _texts_of(documents, pairs.select("a").union(pairs.select("b")))
    with_a = pairs.join(texts.toDF("a", "text_a"), "a")
    with_both = with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return with_both.mapInArrow(work, "a long, b long, common long, total long")


def group_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_key) per row of ``documents`` (doc_id, text); one of each group is kept."""
    described = saved(describe(documents, percent))
    sets = described.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "bands")).alias("of"))
    sets = saved(sets.select("set_key", F.col("of.doc_id").alias("a"), F.col("of.bands").alias("bands")))
    members = sets.select("a", F.explode("bands").alias("bucket"))
    # Saved first: Spark splits the large partitions of a join only if no aggregate shares its stage.
    centres = saved(members.groupBy("bucket").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last"))
    placed = saved(members.join(centres, "bucket").where("a != b"))
    # An id with several texts is compared by each of them.
    texts = documents.select("doc_id", "text")
    compared = saved(compare(placed.select("a", "b").distinct(), texts))
    linked = F.col("common") * 100 >= F.col("total") * percent
    groups = saved(components(compared.where(linked).select("a", "b")))

    in_group = placed.join(groups.withColumnRenamed("id", "a"), "a", "left").join(
        compared.select("a", "b", (1 - F.col("common") / F.col("total")).alias("distance")), ["a", "b"]
    )
    in_group = saved(in_group.select("bucket", "a", "distance", F.coalesce("component_id", "a").alias("group")))
    several = in_group.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = saved(in_group.join(saved(several.select("bucket")), "bucket"))
    drawn = sketches(_texts_of(texts, left.select("a"))).withColumnRenamed("id", "a")
    left = saved(left.join(drawn, "a"))
    x, y = left.alias("x"), left.alias("y")
    near = F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - percent / 100 + 1e-9
    bits = 2 * len(_SKETCH)
    differing = reduce(add, (F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(bits // 64)))
    chance = (1 - percent / 100) / 2  # that a bit differs between sets that are just similar enough
    near &= differing <= bits * chance + 5 * math.sqrt(bits * chance * (1 - chance))
    open_pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.a") < F.col("y.a")) & (F.col("x.group") != F.col("y.group")) & near)
    late = compare(open_pairs.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct(), texts).where(linked)
    groups = components(compared.where(linked).select("a", "b").union(late.select("a", "b")))

    found = sets.select("set_key", "a").join(groups.withColumnRenamed("id", "a"), "a", "left")
    found = found.select("set_key", F.coalesce("component_id", "a").alias("component_id"))
    return described.join(found, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
        "text_key",
    )


def _numbered(documents: DataFrame) -> DataFrame:
    """(id, document) per row: its doc_id, or a hash where it has none or shares it with another text."""
    doc_id = F.col("doc_id").cast("long").alias("id")
    keys = documents.select(doc_id, F.xxhash64("text").alias("text_key")).where("id is not null")
    several = keys.groupBy("id").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low != high")
    several = saved(several.select("id", F.lit(True).alias("several")))
    n = several.count()
    packed = documents.select(doc_id, F.struct("*").alias("document"))
    packed = packed.join(F.broadcast(several) if n <= BROADCAST_ROWS else several, "id", "left") if n else packed.withColumn("several", F.lit(False))
    # Hashes lie above usual ids, so that a group keeps the document with the smallest of those.
    own = F.xxhash64("id", "document.text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return packed.select(F.when(F.col("id").isNull() | F.coalesce("several", F.lit(False)), own).otherwise(F.col("id")).alias("id"), "document")


def drop_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns kept, with one row left of each group of equal or similar texts."""
    numbered = _numbered(documents)
    groups = group_similar(numbered.select(F.col("id").alias("doc_id"), F.col("document.text").alias("text")), percent).where("kept")
    chosen = saved(groups.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")))
    few = chosen.count() <= BROADCAST_ROWS
    matched = numbered.join(F.broadcast(chosen) if few else chosen, "id")
    left = matched.where("n = 1").select("document")
    if not chosen.where("n > 1").isEmpty():
        left = left.union(matched.where("n > 1").groupBy("id").agg(F.first("document").alias("document")).select("document"))
    return left.select("document.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to, and whether it is the one to keep."""
    return group_similar(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
