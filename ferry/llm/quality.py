"""Score documents for quality with a regularised quadratic discriminant.

Each text is described by a few statistics of its characters and words. Each
class of labelled documents is modelled as a Gaussian over these statistics. A
document's score comes from the difference of the two log densities.

Covariances are shrunk towards their pooled diagonal, so rare classes and
statistics that never vary give no singular matrix. Each class keeps the Cholesky
factor of its covariance, and a Mahalanobis distance then is one small product. The
log-density difference becomes a probability through a logistic curve, fitted to
the labelled documents.

Statistics cover whole texts. Class sums, products and the logistic curve's
gradients are added up by Spark over all labelled rows: tasks return one small
matrix each, whatever the size of the input.

Odd rows: null and empty texts have all statistics at zero and get a score like
any other; rows without a label, or whose label is null, teach nothing; if one of
the classes is missing, every score is the share of good labels (one half
without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.batches import slices
from ferry.llm.saved import saved

#: Score from which a document counts as good.
GOOD = 0.3

#: What ``text_statistics`` returns, in order.
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "non_ascii",
    "repeated_neighbours",
    "distinct_words",
    "words_without_letters",
    "marked_words",
)

#: Character kinds by byte: 1 letter a-z, 2 letter A-Z, 3 digit, 4 common punctuation, 5 other ASCII symbol, 6 white space, 7 non-ASCII.
_KINDS = np.full(256, 7, np.uint8)
_KINDS[:128] = 5
_KINDS[[9, 10, 11, 12, 13, 32]] = 6
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[ord(c) for c in ".,;:'\"?!()-"]] = 4


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; shares pass through a square root, which spreads small ones.

    Shares over a handful of words say little, so they are drawn towards zero.
    """
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    words = (text or "").split()
    if not words:
        return np.zeros(len(STATISTICS))
    kinds = np.bincount(_KINDS[raw], minlength=8)
    black = len(raw) - kinds[6]
    n = len(words)
    repeated = sum(map(str.__eq__, words, words[1:]))
    plain = sum(map(str.isalpha, words))
    lettered = sum(word[0].isalpha() for word in words)
    marked = sum(not word[-1].isalnum() and word[-1] not in ".,;:'\"?)" for word in words)
    shares = (
        kinds[2] / max(1, kinds[1] + kinds[2]),
        kinds[3] / black,
        kinds[4] / black,
        kinds[5] / black,
        kinds[7] / black,
        repeated / n,
        len(set(words)) / n,
        1 - max(plain, lettered) / n,
        marked / n,
    )
    logs = np.log1p([n, black / n, n / (1 + (text or "").count("\n"))])
    return np.concatenate([logs, np.sqrt(np.array(shares) * n / (n + 5))])


def with_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of the documents and ``statistics``, an array of doubles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(len(keep))
            found = [text_statistics(text.as_py()).tolist() for text in texts]
            arrays = [*(batch.column(i) for i in range(len(keep))), pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, [*keep, "statistics"])

    schema = T.StructType([*(documents.schema[c] for c in keep), T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(describe, schema)


def _summed(labelled: DataFrame, work) -> np.ndarray:
    """Sum of ``work(statistics, labels)``, an array, over all batches of (statistics, quality)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
                part = work(x, batch.column(1).to_numpy(zero_copy_only=False).astype(float))
                total = part if total is None else total + part
        if total is not None:
            values = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["i", "v"])

    parts = labelled.select("statistics", "quality").mapInArrow(add, "i int, v double")
    rows = parts.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([row.v for row in rows])


class Gaussian(NamedTuple):
    """A class: mean, inverse Cholesky factor of the covariance, and logarithm of share over density scale."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


class QualityModel(NamedTuple):
    """Two classes and the logistic curve from log-density difference to score."""

    classes: tuple[Gaussian, Gaussian] | None
    curve: tuple[float, float]

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density as a good document less that as a poor one, drawn in where it is large."""
        poor, good = self.classes
        return np.arcsinh(good.log_density(x) - poor.log_density(x))

    def score(self, x: np.ndarray) -> np.ndarray:
        offset, slope = self.curve
        z = offset + (slope * self.difference(x) if self.classes else np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_quality(labelled: DataFrame, shrink: float = 0.05, steps: int = 6) -> QualityModel:
    """A model from rows (statistics, quality), where quality is 1 for good documents and 0 for poor ones.

    ``shrink`` is the weight of the pooled diagonal in each covariance.
    """
    d = len(STATISTICS)

    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        ones = np.hstack([np.ones((len(x), 1)), x])
        return np.stack([ones[y == c].T @ ones[y == c] for c in (0, 1)])

    sums = _summed(labelled, moments)
    sums = sums.reshape(2, d + 1, d + 1) if len(sums) else np.zeros((2, d + 1, d + 1))
    counts = sums[:, 0, 0]
    if counts.min() < 2:
        share = (counts[1] + 1) / (counts.sum() + 2) if counts.sum() else 0.5
        return QualityModel(None, (float(np.log(share / (1 - share))), 0.0))
    means = sums[:, 0, 1:] / counts[:, None]
    spreads = [sums[c, 1:, 1:] / counts[c] - np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = np.diag(np.average([np.diag(s) for s in spreads], axis=0, weights=counts) + 1e-4)
    classes = []
    for c in (0, 1):
        factor = np.linalg.cholesky((1 - shrink) * spreads[c] + shrink * pooled)
        scale = np.log(counts[c] / counts.sum()) - np.log(np.diag(factor)).sum()
        classes.append(Gaussian(means[c], np.linalg.inv(factor), float(scale)))
    model = QualityModel((classes[0], classes[1]), (0.0, 1.0))
    curve = np.array([0.0, 1.0])
    for _ in range(steps):  # Newton's method, with a slight pull to zero that keeps separable classes finite
        now = model._replace(curve=(float(curve[0]), float(curve[1])))

        def gradient(x: np.ndarray, y: np.ndarray, now: QualityModel = now) -> np.ndarray:
            z = np.stack([np.ones(len(x)), now.difference(x)])
            p = now.score(x)
            return np.concatenate([z @ (y - p), ((z * (p * (1 - p))) @ z.T).ravel()])

        found = _summed(labelled, gradient)
        pull = np.array([0.0, 1.0])
        curve = curve + np.linalg.solve(found[2:].reshape(2, 2) + np.diag(pull + 1e-6), found[:2] - pull * curve)
    return model._replace(curve=(float(curve[0]), float(curve[1])))


def with_scores(described: DataFrame, model: QualityModel) -> DataFrame:
    """Described documents with ``score`` in place of ``statistics``."""

    @F.pandas_udf("double")
    def score(statistics):
        import pandas as pd

        return pd.Series(model.score(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype=float)

    return described.withColumn("score", score("statistics")).drop("statistics")


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is in the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _labelled(described: DataFrame, labels: DataFrame) -> DataFrame:
    """(statistics, quality) of the described documents with a label that isn't held out."""
    taught = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1))
    return saved(described.join(taught.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id").select("statistics", "quality"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) per document, by a model fitted to ``labels`` (doc_id, quality) that are not held out."""
    described = saved(with_statistics(documents, ["doc_id"]))
    model = fit_quality(_labelled(described, labels))
    return with_scores(described, model).select("doc_id", held_out("doc_id").alias("held_out"), "score")


def fit_documents(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model that ``score_documents`` uses, for scoring other columns or tables."""
    return fit_quality(_labelled(with_statistics(documents, ["doc_id"]), labels))


def good_documents(documents: DataFrame, model: QualityModel, least: float = GOOD) -> DataFrame:
    """The documents, all columns kept, that score ``least`` or more."""

    place = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(np.stack([text_statistics(text.as_py()) for text in batch.column(place)]))
            yield batch.filter(pa.array(scores >= least))

    return documents.mapInArrow(choose, documents.schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    scored = score_documents(documents, labels)
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
