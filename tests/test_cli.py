"""The command line runs conversions and ingests on the caller's session."""

from __future__ import annotations

import gzip
import os

from ferry.__main__ import main
from tests.conftest import bag


def test_convert_and_ingest_from_the_command_line(spark, small_tables, scratch):
    assert main(["convert", f"parquet:{small_tables}/user_records.parquet", f"avro:{scratch}/users"]) == 0
    users = spark.read.parquet(f"{small_tables}/user_records.parquet")
    back = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f"{scratch}/users")
    assert bag(back.collect()) == bag(users.collect())

    os.makedirs(f"{scratch}/in")
    with gzip.open(f"{scratch}/in/a.txt.gz", "wt") as fh:
        fh.write("1\x01x\n2\n")
    argv = ["ingest", f"{scratch}/in", f"parquet:{scratch}/rows", "--delimiter", "\\u0001", "--names", "k v", "--rejected", f"{scratch}/bad"]
    assert main(argv) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rows").collect()] == [("1", "x")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("a.txt.gz", 2, "2", 1)]


def test_home_matches_from_text_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # Made-up match lines: two home games of the team, one away, one short line.
    lines = [
        "1::1970-71::1::CD Malaga::Real Madrid::1::0::12/09/1970::21942000.0",
        "2::1970-71::2::Valencia::CD Malaga::2::2::19/09/1970::22546800.0",
        "3::1970-71::3::CD Malaga::Celta::0::3::26/09/1970::",
        "short::line",
    ]
    with gzip.open(f"{scratch}/in/m.txt.gz", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    argv = ["home-matches", f"{scratch}/in", "--team", "CD Malaga", "--rejected", f"{scratch}/bad", "--target", f"parquet:{scratch}/out"]
    assert main(argv) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(tuple(line.split("::")) for line in [lines[0], lines[2]])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("m.txt.gz", 4, "short::line", 2)]


def test_preview_prints_schema_and_rows(spark, small_tables, capsys):
    assert main(["preview", f"parquet:{small_tables}/episodes.parquet", "-n", "3", "--order-by", "episode_id"]) == 0
    out = capsys.readouterr().out
    assert "episode_id: long" in out and "updated_at: timestamp" in out


def test_sql_over_the_delivery_views(spark, tables, scratch):
    from ferry.plans import matches
    from ferry.plans.views import run_sql
    from tests.conftest import duck_rows

    query = "SELECT * FROM matches WHERE home_team = :team"
    got = run_sql(spark, tables, query, {"team": "CD Montañera"}).collect()
    assert bag(got) == bag(duck_rows(tables, matches.HOME_MATCHES_SQL))
    joined = run_sql(spark, tables, "SELECT count(*) FROM appearances a JOIN clubs c ON a.team = c.name").first()[0]
    assert joined > 0
    argv = ["sql", tables, "SELECT season, count(*) AS n FROM matches GROUP BY season", "--target", f"parquet:{scratch}/by-season"]
    assert main(argv) == 0
    assert spark.read.parquet(f"{scratch}/by-season").agg({"n": "sum"}).first()[0] == len(duck_rows(tables, matches.ALL_PARSED_MATCHES_SQL))


def test_verify_reports_no_differences_after_a_conversion(spark, small_tables, scratch):
    assert main(["convert", f"parquet:{small_tables}/episodes.parquet", f"avro:{scratch}/episodes"]) == 0
    argv = ["verify", f"parquet:{small_tables}/episodes.parquet", f"avro:{scratch}/episodes", "--target", f"parquet:{scratch}/diff"]
    assert main(argv) == 0
    assert spark.read.parquet(f"{scratch}/diff").count() == 0
    assert main(["verify", f"parquet:{small_tables}/episodes.parquet", f"parquet:{small_tables}/episodes.parquet"]) == 0


def test_watch_processes_arrived_files_once(spark, scratch):
    os.makedirs(f"{scratch}/incoming")
    # Made-up arriving file: one full line and one short line.
    with open(f"{scratch}/incoming/a.txt", "w") as fh:
        fh.write("1::x::y\nshort\n")
    argv = [
        "watch", f"{scratch}/incoming", f"parquet:{scratch}/rows", "--delimiter", "::", "--names", "a b c",
        "--rejected", f"{scratch}/bad", "--checkpoint", f"{scratch}/ck",
    ]
    assert main(argv) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rows").select("a", "b", "c").collect()] == [("1", "x", "y")]
    assert main(argv) == 0
    assert spark.read.parquet(f"{scratch}/rows").count() == 1
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["short"]


def test_resumable_ingest_from_the_command_line(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i in range(3):
        with gzip.open(f"{scratch}/in/d{i}.txt.gz", "wt") as fh:
            fh.write(f"{i}\x01a\x01b\nshort\n")
    argv = ["ingest-resumable", f"{scratch}/in", f"{scratch}/out", "--delimiter", "\\u0001", "--names", "x y z", "--files-per-commit", "2"]
    assert main(argv) == 0
    assert main(argv) == 0
    rows = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(f"{scratch}/out/data").select("x", "y", "z")
    assert sorted(tuple(r) for r in rows.collect()) == [(str(i), "a", "b") for i in range(3)]
