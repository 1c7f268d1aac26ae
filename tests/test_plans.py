"""The physical plans have the shape the design relies on."""

from __future__ import annotations

from ferry.operators.latest import keep_latest
from ferry.operators.split import MATCH_DELIMITER, MATCH_FIELDS, split_fields
from ferry.plans import matches
from ferry.sources.formats import Format, Source
from ferry.sources.readers import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "ExistingRDD")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_is_one_map_only_stage_over_a_pruned_scan(spark, small_tables):
    parsed = matches.home_matches(spark, small_tables)
    text = plan(parsed)
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)
    assert "ReadSchema: struct<line:string>" in text
    assert "WholeStageCodegen" in text or "*(" in text


def test_strict_split_keeps_its_check_under_count(spark, small_tables):
    lines = matches.match_lines(spark, small_tables)
    strict = split_fields(lines, MATCH_DELIMITER, MATCH_FIELDS, short="fail")
    assert "raise_error" in plan(strict.groupBy().count())


def test_conversion_reads_without_shuffle(spark, small_tables):
    df = load(spark, Source(f"{small_tables}/episodes.parquet", Format.PARQUET))
    assert "Exchange" not in plan(df)
    assert not any(node in plan(df) for node in PYTHON_NODES)


def test_keep_latest_aggregates_partially_before_the_shuffle(spark, small_tables):
    parsed = matches.parsed_matches(matches.match_lines(spark, small_tables), keep_position=True)
    text = plan(keep_latest(parsed, ["match_id"], ["file", "line_no"]))
    assert "partial_max" in text
    assert text.count("Exchange") == 1


def test_grouped_counts_pre_aggregate(spark, small_tables):
    text = plan(matches.match_file_reconciliation(spark, small_tables))
    assert "partial_count" in text


def test_season_filter_prunes_to_one_folder(spark, small_tables, scratch):
    from pyspark.sql import functions as F

    out = f"{scratch}/by-season"
    table = matches.matches_by_season(spark, small_tables, out_dir=out)
    season = table.select("season").first()["season"]
    one = table.where(F.col("season") == season)
    text = plan(one)
    assert "PartitionFilters: [(coalesce(season" in text and season in text
    read = spark.read.parquet(out).where(F.col("season") == season).select("_metadata.file_path").distinct()
    files = [r[0] for r in read.collect()]
    assert files and all(f"season={season}/" in f for f in files)
    folders = {name for name in __import__("os").listdir(out) if name.startswith("season=")}
    assert len(folders) == table.select("season").distinct().count()
    assert one.count() == table.where(F.col("season") == season).count()


def test_line_numbering_never_shuffles_the_lines(spark, scratch):
    import os

    from ferry.sources.readers import read_text_lines

    os.makedirs(f"{scratch}/t")
    for i in range(3):
        with open(f"{scratch}/t/f{i}.txt", "w") as fh:
            fh.write("".join(f"line {n}\n" for n in range(2000)))
    text = plan(read_text_lines(spark, f"{scratch}/t"))
    assert "BroadcastHashJoin" in text
    # Only the per-split aggregate is exchanged, never the scan of the lines themselves.
    assert "Exchange hashpartitioning(_path" in text and text.count("Exchange hashpartitioning") == 2
