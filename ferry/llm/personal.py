"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict formats with checks (card checksums, address ranges, digit counts) always
count. Around them, loose generators propose anything that might be written
differently: cards grouped by dots, phone numbers without a country code, spelled-out
"at" signs. Numbers may stand side by side, so each part of a run of digit groups is
proposed too. Proposals may overlap. Boosted trees rate each by its format and its
neighbours, and a proposal is taken if its rating passes the threshold of its kind.

The trees learn from three quarters of all texts. Strict matches are written anew in
loose forms, alone or beside another number, and only the proposal that covers
one exactly is right. Other proposals are judged by what doesn't depend on spelling:
checksums, address ranges, digit counts and the words before them; those that this leaves
open are not learnt from. Thresholds are set on the other quarter, which the trees didn't
see: the lowest at which at least 98% of the proposals taken are right. A kind without
such evidence takes none.

Spark counts equal descriptions of proposals once. For each tree, tasks add up the
gradients over these counts and return one small table each, whatever the size of the input.

Every search is linear in the text's length, so long texts without spaces are
searched whole. Positions count code points; ends are exclusive.

Odd rows: null and empty texts hold nothing; repeated rows get equal results;
without any proposals to learn from only strict matches count.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.batches import slices
from ferry.llm.saved import saved

KINDS = ("email", "ip", "card", "phone")

#: Each strict match is written anew so many times to learn from.
REWRITTEN = 6
#: Ratings are counted in so many steps when thresholds are set.
STEPS = 10_000

# Strict formats. A run of digits that fails from its start fails from anywhere inside, so no search begins there.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BEFORE_AT = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose formats.
_AT = re.compile(r"[\w.%+-]{1,64}(?:@| ?[\[(](?:at|AT)[\])] ?)[\w-]{1,64}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]{1,64}){0,8}")
_DOTTED = re.compile(r"(?:\.|[\[(](?:dot|DOT)[\])] ?)[^\W\d_]{2,}$")
_NUMBERS = re.compile(r"(?<![\w.])[+(]{0,2}[0-9][0-9 ()./ -]*+")
_GROUP = re.compile(r"[+(]{0,2}[0-9]++")

#: Words that tend to stand before each kind, in the languages at hand.
CUES = {
    "email": ("mail", "e-mail", "email", "contact", "kontakt", "contacto", "courriel", "correo"),
    "ip": ("ip", "host", "server", "address", "adresse", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "telefon", "anruf", "téléphone", "teléfono"),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    strict: bool


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2])]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def strict_spans(text: str) -> list[Span]:
    """Matches of the strict formats, non-overlapping within a kind, by start and kind."""
    found = []
    taken = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > taken and not _BEFORE_AT.match(text[start - 1]):
            start -= 1
        if start < match.start():
            taken = match.end()
            found.append(Span("email", start, taken, True))
        else:
            taken = max(taken, start)
    found += [Span("ip", *m.span(), True) for m in _IP.finditer(text) if _is_ip(m[0])]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append(Span("card", *match.span(), True))
    found += [Span("phone", *m.span(), True) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def number_parts(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, digits) of all stretches of 7 to 19 digits that start and end at digit groups of one run."""
    for run in _NUMBERS.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        if re.match(r"\w", text[groups[-1][1] : groups[-1][1] + 1]):
            groups.pop()  # its digits begin a word
        sizes = [len(_digits(text[start:end])) for start, end in groups]
        for i, (start, _) in enumerate(groups):
            n = 0
            for (_, end), size in zip(groups[i : i + 19], sizes[i : i + 19]):
                n += size
                if n > 19 or end - start > 44:
                    break
                if n >= 7:
                    yield start, end, n


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Anything that might be personal data; one stretch may be proposed as several kinds."""
    found = [("email", *m.span()) for m in _AT.finditer(text)] if "@" in text or "(at)" in text.lower() or "[at]" in text.lower() else []
    for start, end, n in number_parts(text):
        if n <= 12 and text.count(".", start, end) == 3:
            found.append(("ip", start, end))
        if n >= 12:
            found.append(("card", start, end))
        if n <= 15:
            found.append(("phone", start, end))
    return found


def rewrite(kind: str, found: str, rng: random.Random) -> str:
    """The same address or number in a loose form."""
    if kind == "email":
        at, dot = rng.choice((" (at) ", "(at)", " [at] ", "[at]", " (AT) ")), rng.choice((".", ".", " [dot] ", "(dot)"))
        user, _, host = found.partition("@")
        return user + at + host.replace(".", dot)
    if kind == "card":
        digits = _digits(found)
        return rng.choice(("", " ", "-", ".")).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", found)
    if kind == "phone" and len(_digits(found)) - len(groups[0]) >= 7 and rng.random() < 0.7:
        area, *rest = groups[1:]  # without the country code
        opened = rng.random() < 0.4
        return (f"({area}) " if opened and rest else area + rng.choice(" -./") * bool(rest)) + rng.choice(" -.").join(rest)
    return found


def examples(text: str) -> Iterator[tuple[int, str, tuple[str, int, int], bool]]:
    """(number, text, proposal, right) to learn from; those numbered 0 are in the text as it stands, others in rewritten parts of it."""
    strict = strict_spans(text)
    taken = bytearray(len(text))
    for span in strict:
        taken[span.start : span.end] = b"x" * (span.end - span.start)
    for proposal in proposals(text):
        if taken.find(b"x", *proposal[1:]) < 0 and (right := judge(text, *proposal)) is not None:
            yield 0, text, proposal, right
    rng = random.Random(text)
    numbers = [s for s in strict if s.kind != "email"]
    for n, span in enumerate(strict * REWRITTEN, 1):
        found = text[span.start : span.end]
        if span.kind == "email" and rng.random() < 0.3:
            found = re.sub(r"(@[^.]*).*", r"\1", found)  # without a domain it is no address
        parts = [(span.kind, rewrite(span.kind, found, rng))]
        if span.kind != "email" and rng.random() < 0.4:
            other = rng.choice(numbers)
            parts.insert(rng.randrange(2), (other.kind, rewrite(other.kind, text[other.start : other.end], rng)))
        written, places = text[max(0, span.start - 40) : span.start], []
        for i, (kind, part) in enumerate(parts):
            written += " " * (i > 0)
            places.append((kind, len(written), len(written) + len(part)))
            written += part
        written += text[span.end : span.end + 20]
        for kind, start, end in proposals(written):
            if start < places[-1][2] and places[0][1] < end:
                right = judge(written, kind, start, end) if kind == "email" else (kind, start, end) in places
                yield n, written, (kind, start, end), right


def judge(text: str, kind: str, start: int, end: int) -> bool | None:
    """Whether a proposal is personal data, by checks that don't depend on its spelling; None if they can't tell."""
    span = text[start:end]
    if kind == "email":
        return bool(_DOTTED.search(span))
    if kind == "ip":
        return bool(_IP.fullmatch(span)) and _is_ip(span)
    if kind == "card":
        return luhn(_digits(span))
    if _cued(text, kind, start):
        return True
    return None if len(_digits(span)) >= 9 and len(re.findall("[0-9]+", span)) >= 3 else False


def _cued(text: str, kind: str, start: int) -> bool:
    last_words = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", text[max(0, start - 40) : start].lower())[-3:]
    return any(word in CUES[kind] for word in last_words)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a proposal."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = _digits(span)
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    return [
        KINDS.index(kind),
        len(span),
        len(digits),
        len(groups),
        max(groups),
        min(groups),
        groups[0],
        span.startswith("+"),
        span.count("("),
        span.count("."),
        span.count("-") + span.count(" "),
        "@" in span,
        bool(_DOTTED.search(span)),
        len(digits) >= 12 and luhn(digits),
        kind == "ip" and all(0 < g <= 3 for g in groups) and max(map(int, re.findall("[0-9]{1,3}", span))) <= 255,
        _cued(text, kind, start),
        before.rstrip()[-1:] in (":", "=", "#"),
        text[end : end + 1].isalnum(),
        groups[-1],
        before.rstrip(" \u00a0()./-+")[-1:].isdigit(),
        text[end : end + 5].lstrip(" \u00a0()./-+")[:1].isdigit(),
    ]


class Trees(NamedTuple):
    """Boosted regression trees of depth two: per tree three splits (feature, threshold) and four leaves."""

    split_on: np.ndarray
    split_at: np.ndarray
    leaves: np.ndarray
    offset: float

    def rate(self, x: np.ndarray) -> np.ndarray:
        """Probabilities for rows of features."""
        total = np.full(len(x), self.offset)
        for on, at, leaves in zip(self.split_on, self.split_at, self.leaves):
            right = x[:, on[0]] > at[0]
            inner = np.where(right, x[:, on[2]] > at[2], x[:, on[1]] > at[1])
            total += leaves[2 * right + inner]
        return 1 / (1 + np.exp(-total))


def _cuts(described: DataFrame) -> list[np.ndarray]:
    """Per feature up to 32 values to split at, which part the proposals evenly."""
    counted = described.select("n", F.posexplode("x").alias("feature", "value")).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    cuts = []
    for _, rows in counted.toPandas().sort_values(["feature", "value"]).groupby("feature"):
        up_to = rows["n"].to_numpy().cumsum()
        places = np.floor(np.linspace(0, 1, 33)[:-1] * (up_to[-1] - 1))
        cuts.append(np.unique(rows["value"].to_numpy()[np.searchsorted(up_to, places, side="right")]))
    return cuts


def _sums(described: DataFrame, model: Trees, cuts: list[np.ndarray]) -> np.ndarray:
    """Gradients and their weights, summed for every pair of bins that two features fall into."""
    first = np.cumsum([0, *(len(c) + 1 for c in cuts)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, first[-1], first[-1]))
        for batch in slices(batches, 5_000):
            x = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
            n, right = (batch.column(i).to_numpy().astype(float) for i in (1, 2))
            bins = np.zeros((len(x), first[-1]))
            for feature, thresholds in enumerate(cuts):
                bins[np.arange(len(x)), first[feature] + np.searchsorted(thresholds, x[:, feature])] = 1
            p = model.rate(x)
            total += [(bins.T * part) @ bins for part in (right - n * p, n * p * (1 - p))]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = described.select("x", "n", "n_right").mapInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in parts).reshape(2, first[-1], first[-1])


def _best_split(sums: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, int, np.ndarray]:
    """The split (feature, number of its threshold) after which two constants fit the gradient best, and the sums on both sides."""
    best, split, at = -1.0, (0, 0, np.zeros((2, 2))), 0
    for feature, thresholds in enumerate(cuts):
        left = sums[:, at : at + len(thresholds) + 1].cumsum(axis=1)
        left, whole = left[:, :-1], left[:, -1:]
        at += len(thresholds) + 1
        sides = np.stack([left, whole - left])
        gain = (sides[:, 0] ** 2 / (sides[:, 1] + 1)).sum(axis=0)
        if gain.max() > best:
            best, split = gain.max(), (feature, int(gain.argmax()), sides[:, :, gain.argmax()])
    return split


def boost(described: DataFrame, trees: int = 40, rate: float = 0.3) -> Trees:
    """Fit trees to distinct rows of features (x, n, n_right), each tree to the gradient that the earlier ones leave."""
    cuts = _cuts(described)
    first = np.cumsum([0, *(len(c) + 1 for c in cuts)])
    n, right = described.agg(F.sum("n"), F.sum("n_right")).first()
    share = np.clip(right / n, 0.001, 0.999)
    model = Trees(np.zeros((0, 3), int), np.zeros((0, 3)), np.zeros((0, 4)), float(np.log(share / (1 - share))))
    for _ in range(trees):
        sums = _sums(described, model, cuts)
        on, at, _ = _best_split(np.diagonal(sums, axis1=1, axis2=2), cuts)
        middle = first[on] + at + 1
        inner = [_best_split(sums[:, side].sum(axis=1), cuts) for side in (slice(first[on], middle), slice(middle, first[on + 1]))]
        splits = [(on, at), *((on, at) for on, at, _ in inner)]
        leaves = [rate * gradient / (weight + 1) for _, _, sides in inner for gradient, weight in sides]
        model = Trees(
            np.vstack([model.split_on, [on for on, _ in splits]]),
            np.vstack([model.split_at, [cuts[on][at] for on, at in splits]]),
            np.vstack([model.leaves, leaves]),
            model.offset,
        )
    return model


def best_apart(ratings: np.ndarray, places: list[tuple[int, int]], among: list[int], taken: bytearray) -> list[int]:
    """Which proposals to take, best first, so that none overlaps another or a ``taken`` position; of equals the first, longest one."""
    chosen = []
    for i in sorted(among, key=lambda i: (-ratings[i], places[i][0], -places[i][1])):
        start, end = places[i]
        if taken.find(b"x", start, end) < 0:
            taken[start:end] = b"x" * (end - start)
            chosen.append(i)
    return chosen


class Finder(NamedTuple):
    """Trees and a threshold per kind; without trees only strict formats are found."""

    trees: Trees | None = None
    thresholds: tuple[float, ...] = (np.inf,) * len(KINDS)

    def spans(self, text: str | None) -> list[Span]:
        """All personal data in a text, strict matches first where others overlap them."""
        found = strict_spans(text or "")
        if self.trees is None or not text or not (proposed := proposals(text)):
            return found
        ratings = self.trees.rate(np.array([features(text, *p) for p in proposed], float))
        taken = bytearray(len(text))
        for span in found:
            taken[span.start : span.end] = b"x" * (span.end - span.start)
        passed = [i for i, (kind, _, _) in enumerate(proposed) if ratings[i] >= self.thresholds[KINDS.index(kind)]]
        found += [Span(*proposed[i], False) for i in best_apart(ratings, [p[1:] for p in proposed], passed, taken)]
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _described(documents: DataFrame) -> DataFrame:
    """Distinct features ``x`` of the proposals to learn from, how many have them and how many of those are right."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts: dict[tuple[float, ...], list[int]] = {}
            for text in batch.column(0).to_pylist():
                for _, written, proposal, right in examples(text):
                    count = counts.setdefault(tuple(map(float, features(written, *proposal))), [0, 0])
                    count[0] += 1
                    count[1] += right
            columns = [list(counts), *([c[i] for c in counts.values()] for i in (0, 1))]
            types = (pa.list_(pa.float64()), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["x", "n", "n_right"])

    described = documents.select("text").mapInArrow(describe, "x array<double>, n long, n_right long")
    return described.groupBy("x").agg(F.sum("n").alias("n"), F.sum("n_right").alias("n_right"))


def _rated(documents: DataFrame, trees: Trees) -> DataFrame:
    """Per kind and step of the rating: proposals, right ones, and of those that would be taken the number, weight and right weight."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                for n, group in groupby(examples(text), key=lambda example: example[0]):
                    found = list(group)
                    ratings = trees.rate(np.array([features(written, *proposal) for _, written, proposal, _ in found]))
                    places = [proposal[1:] for _, _, proposal, _ in found]
                    # Only the best of overlapping proposals is ever taken, so only those count.
                    best = set(best_apart(ratings, places, list(range(len(found))), bytearray(max(end for _, end in places))))
                    weight = 1 if n == 0 else 1 / REWRITTEN
                    for i, (_, _, (kind, _, _), right) in enumerate(found):
                        taken = i in best
                        rows.append((KINDS.index(kind), round(ratings[i] * STEPS), 1, int(right), int(taken), weight * taken, weight * taken * right))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names)

    names = ["kind", "step", "n", "n_right", "n_taken", "weight", "right"]
    types = [pa.int64()] * 5 + [pa.float64()] * 2
    rated = documents.select("text").mapInArrow(rate, "kind long, step long, n long, n_right long, n_taken long, weight double, right double")
    return rated.groupBy("kind", "step").agg(*(F.sum(name).alias(name) for name in names[2:]))


def fit_finder(documents: DataFrame, precision: float = 0.98) -> Finder:
    """Trees and thresholds from all documents (doc_id, text)."""
    texts = documents.where(F.length("text") > 0).select("text")
    unseen = F.crc32(F.col("text").cast("binary")) % 4 == 0
    described = saved(_described(texts.where(~unseen)))
    learnt = described.agg(F.sum("n"), F.sum("n_right")).first()
    if not learnt[0]:
        return Finder()
    trees = boost(described)
    rated = _rated(texts.where(unseen), trees).toPandas().sort_values("step", ascending=False)
    n, right = learnt[0] + rated["n"].sum(), learnt[1] + rated["n_right"].sum()
    if rated.empty or n < 50 or right in (0, n):
        return Finder()
    thresholds = []
    for kind in range(len(KINDS)):
        taken = rated[(rated["kind"] == kind) & (rated["n_taken"] > 0)]
        right = taken["right"].cumsum() / taken["weight"].cumsum()
        enough = np.flatnonzero((right >= precision) & (taken["n_taken"].cumsum() >= 10))
        # Halfway to the next rating, since texts at hand don't show the lowest one that is right; but more likely right than not.
        steps = np.append(taken["step"] / STEPS, 0.0)
        thresholds.append(max(0.5, float(steps[enough[-1] : enough[-1] + 2].mean())) if len(enough) else np.inf)
    return Finder(trees, tuple(thresholds))


SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("strict", T.BooleanType())]
    )
)


def find_personal_data(documents: DataFrame, finder: Finder) -> DataFrame:
    """(doc_id, spans) per document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])
        for batch in slices(batches):
            found = [[s._asdict() for s in finder.spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(struct))], ["doc_id", "spans"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("spans", SPANS)])
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with a label such as ``[EMAIL]`` in place of each span; overlapping spans share the first one's."""
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact_documents(documents: DataFrame, finder: Finder) -> DataFrame:
    """The documents, all columns kept, with personal data in ``text`` replaced by labels."""
    place = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = (text.as_py() for text in batch.column(place))
            cleaned = pa.array([redact(text, finder.spans(text)) for text in texts], pa.string())
            yield batch.set_column(place, "text", cleaned)

    return documents.mapInArrow(clean, documents.schema)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: strict matches by kind, a digest of them, and all spans as text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, fit_finder(documents))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
