"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every linked node; a component's id is the smallest of its nodes.

    ``links`` has two columns of ids; their direction, repeats, links of a node to
    itself and nulls make no difference. Each round points the larger neighbours of
    a node, and then its smaller ones, at the smallest it knows, until every node
    points at its component's smallest; the number of rounds grows with the logarithm of
    the longest path. A node may have any number of neighbours: they meet it in a join,
    whose large partitions Spark splits, and minima are taken before rows are moved.
    """
    a, b = links.columns
    # Minima are saved before the join: Spark splits its large partitions only if no aggregate shares its stage.
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        smallest = saved(smallest)
        raised = both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        raised = saved(raised.distinct())
        smallest = saved(raised.groupBy("node").agg(F.min("other").alias("least")))
        lowered = raised.join(smallest, "node").where("other > least").select("other", "least")
        edges = saved(lowered.union(smallest).distinct().toDF("high", "low"))
    roots = edges.select("low").distinct()
    return edges.union(roots.select("low", "low")).toDF("id", "component_id")
