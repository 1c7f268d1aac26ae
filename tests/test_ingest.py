"""File deliveries: gzip ingest with rejected lines, discovered widths, resumable runs, CSV decoding."""

from __future__ import annotations

import csv
import gzip
import io
import os

import pyarrow.parquet as pq
import pytest
from ferry.plans.ingest import ingest_files_resumably, ingest_text_files
from ferry.sources.formats import Format, Target
from ferry.sources.readers import load, read_text
from tests.conftest import bag

D = "\x01"
# Made-up dump files: a full line, a short one, a trailing separator, a twelfth field, a blank line.
FILES = {
    "dump-0.txt": [D.join(["1", "\\N", "", "x y", "ñ"]), D.join(["2", "b"]), D.join(["3", "c", "d", "e", ""]), ""],
    "dump-1.txt": [D.join(["4", "p", "q", "r", "s", "extra"]), D.join(["5", "a", "b", "c", "d"])],
    "dump-2.txt": [],
}


def _write_gz(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with gzip.open(os.path.join(folder, name + ".gz"), "wt", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_gzip_ingest_with_named_columns(spark, scratch):
    _write_gz(f"{scratch}/in", FILES)
    out = ingest_text_files(
        spark,
        f"{scratch}/in",
        D,
        Target(f"{scratch}/avro", Format.AVRO),
        names="a b c d e",
        rejected_target=Target(f"{scratch}/rejected", Format.PARQUET),
        text_copy_target=Target(f"{scratch}/text", Format.TEXT),
    )
    want = [tuple(line.split(D)[:5]) for lines in FILES.values() for line in lines if len(line.split(D)) >= 5]
    assert bag(out.collect()) == bag(want)
    rejected = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect())
    assert rejected == [("dump-0.txt.gz", 2, "2\x01b", 2), ("dump-0.txt.gz", 4, "", 1)]
    copy = [r[0] for r in read_text(spark, f"{scratch}/text").collect()]
    assert sorted(copy) == sorted(line for lines in FILES.values() for line in lines)


def test_gzip_ingest_discovers_width_from_first_file(spark, scratch):
    _write_gz(f"{scratch}/in", {"b.txt": ["1\x012\x013"], "a.txt": [], "c.txt": ["9\x018"]})
    out = ingest_text_files(
        spark, f"{scratch}/in", D, Target(f"{scratch}/avro", Format.AVRO), rejected_target=Target(f"{scratch}/r", Format.PARQUET)
    )
    assert out.columns == ["column_1", "column_2", "column_3"]
    assert [tuple(r) for r in out.collect()] == [("1", "2", "3")]


def _times(folder: str) -> dict[str, int]:
    """Modification times of all files below a folder."""
    return {os.path.join(top, f): os.stat(os.path.join(top, f)).st_mtime_ns for top, _, files in os.walk(folder) for f in files}


#: Readers would take these names for patterns; some of them match other names of the list.
PATTERNS = ["[0]", "d1", "d[1]", "d*", "d?", "dx", "{a,b}", "a", "e\\f", "e f", "50%20", "#1+1"]


def test_names_with_wildcards_stand_for_themselves(spark, scratch):
    _write_gz(f"{scratch}/in", {name: [f"{i}\x01{name}", "short"] for i, name in enumerate(PATTERNS)})
    want = [(str(i), name) for i, name in enumerate(PATTERNS)]
    rejected = Target(f"{scratch}/rejected", Format.PARQUET)
    discovered = ingest_text_files(spark, f"{scratch}/in", D, Target(f"{scratch}/avro", Format.AVRO), rejected_target=rejected)
    assert discovered.columns == ["column_1", "column_2"]
    assert bag(discovered.collect()) == bag(want)
    assert sorted(r["file"] for r in spark.read.parquet(rejected.path).collect()) == sorted(f"{name}.gz" for name in PATTERNS)
    for files_per_commit in (1, 5):
        out = f"{scratch}/resumable-{files_per_commit}"
        for _ in range(2):
            found = ingest_files_resumably(spark, f"{scratch}/in", D, "number name", out, files_per_commit)
            assert bag(found.collect()) == bag(want)


def test_resumable_ingest_takes_new_files_only(spark, scratch):
    lines = lambda i: [D.join([str(i), str(n), "x", "y", "z"]) for n in range(5)] + ["short"]
    run = lambda: ingest_files_resumably(spark, f"{scratch}/in", D, "a b c d e", f"{scratch}/out", files_per_commit=2)
    want = []
    # Exports name the files of every folder alike.
    for step, folders in enumerate((["day=1", "day=2", "day=3"], [], ["day=0", "day=4"], [])):
        before = _times(f"{scratch}/out")
        for folder in folders:
            _write_gz(f"{scratch}/in/{folder}", {"000000_0": lines(folder) + lines(folder)[:1]})
            want += [tuple(line.split(D)) for line in lines(folder) + lines(folder)[:1] if line != "short"]
        assert bag(run().collect()) == bag(want)
        after = _times(f"{scratch}/out")
        assert {f: after.get(f) for f in before} == before
        assert folders or after == before
    assert spark.read.parquet(f"{scratch}/out/rejected").count() == 5


def test_resumable_ingest_carries_on_after_a_failed_group(spark, scratch):
    files = {f"part-{i:02d}.txt": [D.join([str(i), str(n), "x", "y", "z"]) for n in range(3)] for i in range(4)}
    _write_gz(f"{scratch}/in", files)
    # A made-up archive that breaks off half-way stops the second group.
    whole = open(f"{scratch}/in/part-02.txt.gz", "rb").read()
    with open(f"{scratch}/in/part-02.txt.gz", "wb") as file:
        file.write(whole[:20])
    run = lambda: ingest_files_resumably(spark, f"{scratch}/in", D, "a b c d e", f"{scratch}/out", files_per_commit=2)
    with pytest.raises(Exception):
        run()
    with open(f"{scratch}/in/part-02.txt.gz", "wb") as file:
        file.write(whole)
    # Made-up rows stand for what the stopped group left behind.
    junk = spark.createDataFrame([("junk",) * 5], "a string, b string, c string, d string, e string")
    junk.write.format("org.apache.spark.sql.avro.AvroFileFormat").mode("overwrite").save(f"{scratch}/out/data/group=1")
    before = _times(f"{scratch}/out/data/group=0")
    assert before and bag(run().collect()) == bag([tuple(line.split(D)) for lines in files.values() for line in lines])
    assert _times(f"{scratch}/out/data/group=0") == before


def _python_csv(lines: list[str]) -> list[list[str | None]]:
    """Decode roster lines by the stated rules with Python's csv module."""
    rows = []
    for record in csv.reader(io.StringIO("\n".join(lines)), delimiter=",", quotechar='"', escapechar="\\", doublequote=False):
        rows.append(record)
    return rows


def _typed(row):
    """The typed roster row, by the conversion rules, computed in plain Python."""
    import datetime as dt
    import re

    def integer(v, bits=32):
        if v is None or not re.fullmatch(r"[0-9]+", v) or int(v) >= 2 ** (bits - 1):
            return None
        return int(v)

    def date(v):
        if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None

    pid, name, team, pos, born, height, shirt, nat, notes = row
    return (integer(pid, 64), name, team, pos, date(born), integer(height), integer(shirt), nat, notes)



def test_ingest_can_split_like_the_jvm(spark, scratch):
    # Made-up lines: a trailing separator would be an empty last field, unless dropped.
    _write_gz(f"{scratch}/in", {"a.txt": ["1\x012\x01", "3\x014\x015"]})
    kept = ingest_text_files(spark, f"{scratch}/in", D, Target(f"{scratch}/kept", Format.PARQUET), rejected_target=Target(f"{scratch}/r1", Format.PARQUET))
    assert kept.columns == ["column_1", "column_2", "column_3"]
    assert sorted(tuple(r) for r in kept.collect()) == [("1", "2", ""), ("3", "4", "5")]
    dropped = ingest_text_files(
        spark, f"{scratch}/in", D, Target(f"{scratch}/dropped", Format.PARQUET),
        rejected_target=Target(f"{scratch}/r2", Format.PARQUET), drop_trailing_empty=True,
    )
    assert dropped.columns == ["column_1", "column_2"]
    assert sorted(tuple(r) for r in dropped.collect()) == [("1", "2"), ("3", "4")]


def test_line_numbers_hold_when_splits_change_between_scans(spark, scratch):
    from ferry.sources.readers import number_lines, save_scan, text_lines_raw

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", encoding="utf-8") as file:
        file.writelines(f"line {n}\n" for n in range(1, 50_001))
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "3"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        scan = save_scan(text_lines_raw(spark.read.text(f"{scratch}/in")), f"{scratch}/scan")
        assert scan.select("_block").distinct().count() > 1
        numbered = number_lines(scan)
        spark.conf.set("spark.sql.files.minPartitionNum", "11")
        rows = numbered.collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert len(rows) == 50_000 and all(row["line"] == f"line {row['line_no']}" for row in rows)
