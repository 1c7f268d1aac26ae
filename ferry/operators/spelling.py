"""Find the known names nearest to misspelt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, times: int) -> Column:
    """The distinct texts that are left when up to ``times`` characters of ``name`` are left out, itself included."""
    found = latest = F.array(name)
    for _ in range(times):
        without_one = lambda text: F.when(
            F.length(text) > 0,
            F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))),
        ).otherwise(F.array().cast("array<string>"))
        latest = F.array_distinct(F.flatten(F.transform(latest, without_one)))
        found = F.array_union(found, latest)
    return found


def nearest_names(names: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """(name, known, distance): for each of the ``names``, all nearest ``known`` ones up to that edit distance.

    Both have one column. Two texts that are ``distance`` edits apart have a common text that leaves out
    as many characters of each at most. So names meet in a join on such texts instead of being
    compared each with each, and only those that meet are measured. A name of n characters has about
    n * n / 2 such texts at distance 2, so this suits names, not long texts. Names without any are left out.
    """
    left, right = (
        df.toDF("name").where("name is not null").distinct().select(F.col("name").alias(column), F.explode(shortened(F.col("name"), distance)).alias("_left_over"))
        for df, column in ((names, "name"), (known, "known"))
    )
    pairs = left.join(right, "_left_over").select("name", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known", distance)).where("distance >= 0")
    best = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(best, ["name", "distance"]).select("name", "known", "distance")
