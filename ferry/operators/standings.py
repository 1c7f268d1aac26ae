"""League tables from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.fields import digits_to_int


def league_table(matches: DataFrame) -> DataFrame:
    """Per season and team: played, won, drawn, lost, goals_for, goals_against, points.

    Only matches whose two scores are plain digits count.  Each match gives
    one record to each side; the records are summed in one grouped aggregate,
    so a club with many matches is pre-summed in every task.
    """
    hg = digits_to_int("home_goals", "bigint")
    ag = digits_to_int("away_goals", "bigint")
    scored = matches.select("season", "home_team", "away_team", hg.alias("hg"), ag.alias("ag")).where(
        F.col("hg").isNotNull() & F.col("ag").isNotNull()
    )
    sides = scored.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("hg").alias("gf"), F.col("ag").alias("ga")),
                F.struct(F.col("away_team").alias("team"), F.col("ag").alias("gf"), F.col("hg").alias("ga")),
            )
        ).alias("r"),
    ).select("season", "r.team", "r.gf", "r.ga")
    won = F.when(F.col("gf") > F.col("ga"), 1).otherwise(0)
    drawn = F.when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    lost = F.when(F.col("gf") < F.col("ga"), 1).otherwise(0)
    table = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(won).cast("bigint").alias("won"),
        F.sum(drawn).cast("bigint").alias("drawn"),
        F.sum(lost).cast("bigint").alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return table.withColumn("points", (F.lit(3) * F.col("won") + F.col("drawn")).cast("bigint"))
