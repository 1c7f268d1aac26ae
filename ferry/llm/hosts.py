"""Allow or block web pages by host rules, and by the link graph where no rule fits.

Rules name a host and the start of a path. They fit the host and all its
subdomains, and the longest fitting rule wins. Pages without a rule take the
verdict of their host, which comes from links:

* Trust starts at hosts whose pages a rule allows and follows links forward
  (personalised PageRank).
* Distrust starts at hosts whose pages a rule blocks and follows links
  backward: a host is suspect by the share of its links that lead to such hosts.

A host's seed is the share of its pages that rules allow or block. A host is
blocked where distrust exceeds trust by more than a threshold; the default of
one half blocks a host without links if rules block over half of its pages.

Only DataFrame functions run here. Pages are reduced to one row per host, and
links to one row per pair of hosts, before anything is joined.

Odd rows: a url that is null or lacks ``://`` has an empty host and path, fits no
rule and is allowed; null html has no links; repeated pages count as pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.saved import saved


class Rule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Host and path after the first "://".
LOCATION = r"://([^/?#]*)([^?#]*)"
#: Host of a link that names one, with or without a scheme.
LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]*)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    """Host between the first "://" and the next "/", "?", "#" or the end, A-Z lower-cased; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, LOCATION, 1), F.lit("")))


def path_of(url: str) -> Column:
    """Path after the host, up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, LOCATION, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """One row per pair of different hosts that a page links: (source, target)."""
    found = pages.where(F.col("html").contains("//")).select(
        host_of("url").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("target")
    )
    linked = found.select("source", _lower(F.col("target")).alias("target"))
    return linked.where((F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))).distinct()


def propagate(seeds: DataFrame, links: DataFrame, follow: float = 0.85, rounds: int | None = None, tolerance: float = 1e-4) -> DataFrame:
    """Scores (host, trust, distrust) once steps along the links change none by more than ``tolerance``, or after ``rounds`` steps.

    ``seeds`` has (host, trust, distrust), ``links`` (source, target). In each step a host gets
    its seed and ``follow`` times what comes along the links: of trust, an equal part from
    each host that links to it; of distrust, the average of those that it links to. So one bad link among many
    good ones costs little. A host without links keeps its seed.

    Scores are saved before they meet the links: Spark can then split the links of a host that has very many.
    """
    if links.isEmpty():
        return seeds
    edges = saved(links.join(saved(links.groupBy("source").agg(F.count("*").alias("n_out"))), "source"))
    part = lambda score: follow * F.col(score) / F.col("n_out")
    scores = before = seeds
    for step in count(1):
        forward = edges.join(scores.withColumnRenamed("host", "source"), "source")
        backward = edges.join(scores.withColumnRenamed("host", "target"), "target")
        passed = forward.select(F.col("target").alias("host"), part("trust").alias("trust"), F.lit(0.0).alias("distrust")).unionByName(
            backward.select(F.col("source").alias("host"), F.lit(0.0).alias("trust"), part("distrust").alias("distrust"))
        )
        scores = saved(seeds.unionByName(passed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
        if step == rounds:
            return scores
        if step % 4 == 0:
            # Hosts never leave the table, so each earlier score meets its later one.
            earlier = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
            change = lambda now, then: F.abs(F.col(now) - F.coalesce(then, F.lit(0.0)))
            moved = F.max(F.greatest(change("trust", "t"), change("distrust", "d")))
            if (scores.join(earlier, "host", "left").agg(moved).first()[0] or 0.0) <= tolerance:
                return scores
            before = scores


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    ``pages`` has page_id, url and html.
    """
    located = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    ruled = located.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce((F.col("found.verdict") == verdict).cast("double"), F.lit(0.0)))
    seeds = saved(
        ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    )
    scores = propagate(seeds, saved(host_links(pages)))
    blocked = scores.where(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit("block").alias("host_verdict"))
    return ruled.join(blocked, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "host_verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by host rules and the link graph."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
