"""Named views over the stored deliveries, for ad-hoc Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ferry.plans import dumps, matches, tables
from ferry.sources.readers import read_table


def delivery_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The views: parsed and rejected match lines, typed appearances, episodes, users, clubs."""
    lines = matches.match_lines(spark, tables_dir)
    return {
        "matches": matches.parsed_matches(lines),
        "rejected_match_lines": matches.rejected_match_lines(lines),
        "appearances": dumps.appearances(spark, tables_dir),
        "episodes": read_table(spark, tables_dir, "episodes"),
        "users": read_table(spark, tables_dir, "user_records"),
        "clubs": tables.register_utf8_repaired(spark, tables_dir),
    }


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register ``delivery_views`` as temporary views and return their names.

    The views are plans, not copies: each query reads only the tables and
    columns it uses, with filters pushed to the scans where Spark can.
    """
    views = delivery_views(spark, tables_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, tables_dir: str, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register the views and run ``query`` with named parameters (``:name``)."""
    register_views(spark, tables_dir)
    return spark.sql(query, args=dict(args or {}))
