"""Readers and writers: every format pair, raw output, save modes and the overlap guard."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ferry.plans.jobs import convert, read_back
from ferry.sinks.writers import TargetOverlapsSource, write
from ferry.sources.formats import Format, Source, Target
from ferry.sources.readers import load, read_parquet_bytes_as_text, read_text, read_text_lines
from tests.conftest import bag

SCHEMA = "id BIGINT, name STRING, age INT, score DOUBLE, day DATE, at TIMESTAMP"

# Made-up rows with the awkward values text formats tend to lose.
ROWS = [
    (1, "plain", 30, 1.5, dt.date(2020, 1, 2), dt.datetime(2021, 3, 4, 5, 6, 7, 123456)),
    (2, "", None, None, None, None),
    (3, None, -1, 0.1, dt.date(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 0, 1)),
    (4, " padded ", 999, -2.25, dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    (5, 'quote " comma , pipe | \\N', 7, 3.0, None, None),
    (6, "line\nfeed\ttab ñandú 😀", 8, 4.0, None, None),
    (6, "line\nfeed\ttab ñandú 😀", 8, 4.0, None, None),
]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("fmt", [Format.PARQUET, Format.AVRO, Format.JSON, Format.CSV])
def test_round_trip_keeps_every_row(spark, table, scratch, fmt):
    target = Target(f"{scratch}/out", fmt)
    write(table, target)
    back = read_back(spark, target, table)
    assert back.columns == table.columns
    assert bag(back.collect()) == bag(table.collect())
    if fmt in (Format.PARQUET, Format.AVRO):
        assert back.schema == table.schema


@pytest.mark.parametrize("source_fmt", [Format.PARQUET, Format.AVRO, Format.JSON])
@pytest.mark.parametrize("target_fmt", [Format.PARQUET, Format.AVRO, Format.JSON, Format.CSV])
def test_every_format_pair(spark, table, scratch, source_fmt, target_fmt):
    write(table, Target(f"{scratch}/src", source_fmt))
    back = convert(spark, Source(f"{scratch}/src", source_fmt, schema=SCHEMA if source_fmt is Format.JSON else None), Target(f"{scratch}/dst", target_fmt))
    if target_fmt is Format.CSV:
        back = read_back(spark, Target(f"{scratch}/dst", target_fmt), table)
    assert bag(back.collect()) == bag(table.collect())


def _lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_csv_raw_output(spark, scratch):
    df = spark.createDataFrame([(1, "", None, "a b ", 'q"r')], "id INT, e STRING, n STRING, s STRING, q STRING")
    write(df.coalesce(1), Target(f"{scratch}/c", Format.CSV))
    assert _lines(f"{scratch}/c") == ['1,"",,a b ,"q\\"r"']
    write(df.coalesce(1), Target(f"{scratch}/p", Format.CSV, {"delimiter": "|"}))
    assert _lines(f"{scratch}/p") == ['1|""||a b |"q\\"r"']


def test_json_leaves_out_null_fields(spark, scratch):
    df = spark.createDataFrame([(1, None, "ñ")], "id INT, n STRING, s STRING")
    write(df.coalesce(1), Target(f"{scratch}/j", Format.JSON))
    (line,) = _lines(f"{scratch}/j")
    assert json.loads(line) == {"id": 1, "s": "ñ"}
    assert list(json.loads(line)) == ["id", "s"]


def test_avro_files_embed_a_schema(spark, table, scratch):
    write(table.coalesce(1), Target(f"{scratch}/a", Format.AVRO))
    (path,) = glob.glob(f"{scratch}/a/part-*.avro")
    head = open(path, "rb").read(4096)
    assert head[:4] == b"Obj\x01"
    assert b'"name":"id"' in head and b'"name":"at"' in head


def test_text_sink_needs_one_string_column(spark, table, scratch):
    with pytest.raises(ValueError):
        write(table, Target(f"{scratch}/t", Format.TEXT))
    lines = spark.createDataFrame([("a",), ("",), ("ü",)], "value string").coalesce(1)
    write(lines, Target(f"{scratch}/t", Format.TEXT))
    assert _lines(f"{scratch}/t") == ["a", "", "ü"]


def test_default_mode_refuses_an_existing_target(spark, table, scratch):
    target = Target(f"{scratch}/p", Format.PARQUET)
    write(table, target)
    with pytest.raises(AnalysisException):
        write(table, target)
    assert bag(spark.read.parquet(target.path).collect()) == bag(table.collect())


def test_overwrite_replaces_but_never_its_own_input(spark, table, scratch):
    target = Target(f"{scratch}/p", Format.PARQUET, mode="overwrite")
    write(table, target)
    write(table, target)
    again = spark.read.parquet(target.path)
    assert again.count() == len(ROWS)
    with pytest.raises(TargetOverlapsSource):
        write(again, target)
    with pytest.raises(TargetOverlapsSource):
        write(again, Target(scratch, Format.PARQUET, mode="overwrite"))
    cached = again.select("id", "name").persist()
    cached.count()
    with pytest.raises(TargetOverlapsSource):
        write(cached.where("id > 0"), target)
    cached.unpersist()
    assert spark.read.parquet(target.path).count() == len(ROWS)


def test_unknown_format_and_mode():
    with pytest.raises(ValueError):
        Format.of("orc")
    assert Format.of("CSVheader") is Format.CSV_HEADER


def test_binary_columns_read_as_text_for_one_read_only(spark, scratch):
    path = f"{scratch}/bytes.parquet"
    pq.write_table(pa.table({"k": pa.array([1, 2]), "b": pa.array([b"Montan\xc3\xa9", None], pa.binary())}), path)
    text = read_parquet_bytes_as_text(spark, path)
    assert [tuple(r) for r in text.orderBy("k").collect()] == [(1, "Montané"), (2, None)]
    assert dict(spark.read.parquet(path).dtypes)["b"] == "binary"


def test_text_and_gzip_scans_agree(spark, scratch):
    os.makedirs(f"{scratch}/plain")
    os.makedirs(f"{scratch}/gz")
    content = "a\n\nb::c\n  d\n"
    open(f"{scratch}/plain/one.txt", "w").write(content)
    with gzip.open(f"{scratch}/gz/one.txt.gz", "wt") as fh:
        fh.write(content)
    plain = [r[0] for r in read_text(spark, f"{scratch}/plain").collect()]
    packed = [r[0] for r in read_text(spark, f"{scratch}/gz").collect()]
    assert plain == packed == ["a", "", "b::c", "  d"]


def test_read_text_lines_numbers_lines_across_splits(spark, scratch):
    os.makedirs(f"{scratch}/d")
    files = {f"f{i}.txt": [f"{i}-{n}-" + "x" * (n % 17) for n in range(1, 400 + 37 * i)] for i in range(3)}
    for name, lines in files.items():
        with open(f"{scratch}/d/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with gzip.open(f"{scratch}/d/g.txt.gz", "wt") as fh:
        fh.write("p\nq\n\nr\n")
    files["g.txt.gz"] = ["p", "q", "", "r"]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_text_lines(spark, f"{scratch}/d").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_csv_header_read_keeps_strings(spark, scratch):
    os.makedirs(f"{scratch}/r")
    open(f"{scratch}/r/a.csv", "w").write('id,name,note\n1,"Ana, B",\n2," x ","say \\"hi\\""\n3,short\n')
    open(f"{scratch}/r/b.csv", "w").write("id,name,note\n4,Zoë,n,extra\n")
    rows = load(spark, Source(f"{scratch}/r", Format.CSV_HEADER)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("1", "Ana, B", None),
        ("2", " x ", 'say "hi"'),
        ("3", "short", None),
        ("4", "Zoë", "n"),
    ]
    positional = load(spark, Source(f"{scratch}/r", Format.CSV)).columns
    assert positional == ["_c0", "_c1", "_c2"]


def test_compact_writes_at_most_k_files(spark, small_tables, scratch):
    from ferry.plans.jobs import compact

    episodes = spark.read.parquet(f"{small_tables}/episodes.parquet")
    write(episodes.repartition(12), Target(f"{scratch}/small", Format.PARQUET))
    back = compact(spark, Source(f"{scratch}/small", Format.PARQUET), Target(f"{scratch}/four", Format.PARQUET), 4)
    assert len(glob.glob(f"{scratch}/four/part-*.parquet")) <= 4
    assert bag(back.collect()) == bag(episodes.collect())
    sized = compact(spark, Source(f"{scratch}/small", Format.PARQUET), Target(f"{scratch}/sized", Format.PARQUET))
    assert len(glob.glob(f"{scratch}/sized/part-*.parquet")) == 1
    assert sized.count() == episodes.count()
    assert len(os.listdir(f"{scratch}/small")) >= 12


def test_line_endings_and_empty_files(spark, scratch):
    os.makedirs(f"{scratch}/mixed")
    open(f"{scratch}/mixed/crlf.txt", "wb").write(b"a::b\r\nc\r\n\r\nd")
    open(f"{scratch}/mixed/empty.txt", "wb").write(b"")
    got = sorted(tuple(r) for r in read_text_lines(spark, f"{scratch}/mixed").collect())
    assert got == [("crlf.txt", 1, "a::b"), ("crlf.txt", 2, "c"), ("crlf.txt", 3, ""), ("crlf.txt", 4, "d")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)), min_size=1, max_size=8))
def test_text_formats_round_trip_any_text(spark, values):
    import tempfile

    folder = tempfile.mkdtemp(prefix="ferry-text-")
    df = spark.createDataFrame(list(enumerate(values)), "id int, s string")
    for n, (fmt, options) in enumerate([(Format.CSV, {}), (Format.CSV, {"delimiter": "|"}), (Format.JSON, {})]):
        target = Target(f"{folder}/{n}", fmt, options)
        write(df.coalesce(1), target)
        back = sorted(tuple(r) for r in read_back(spark, target, df).collect())
        assert back == sorted(enumerate(values))


def test_missing_source_fails_before_anything_is_written(spark, scratch):
    from ferry.plans.jobs import convert

    with pytest.raises(AnalysisException) as err:
        convert(spark, Source(f"{scratch}/nothing-here", Format.PARQUET), Target(f"{scratch}/out", Format.AVRO))
    assert "PATH_NOT_FOUND" in str(err.value)
    assert not os.path.exists(f"{scratch}/out")


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.lists(st.text(alphabet="ab:ñ ", max_size=30), max_size=40), min_size=1, max_size=4),
    st.integers(min_value=40, max_value=400),
)
def test_line_numbers_hold_for_any_split_size(spark, files, split_bytes):
    import tempfile

    folder = tempfile.mkdtemp(prefix="ferry-lines-")
    want = []
    for i, lines in enumerate(files):
        with open(f"{folder}/f{i}.txt", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        want.extend((f"f{i}.txt", n, line) for n, line in enumerate(lines, 1))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = read_text_lines(spark, folder).collect() if want else []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_overlap_guard_sees_through_path_spellings(spark, table, scratch):
    from ferry.plans.jobs import compact

    write(table, Target(f"{scratch}/data/p", Format.PARQUET))
    written = spark.read.parquet(f"{scratch}/data/p")
    for spelling in (f"file://{scratch}/data", f"{scratch}/data/", f"file:{scratch}/data/p"):
        with pytest.raises(TargetOverlapsSource):
            write(written, Target(spelling, Format.PARQUET, mode="overwrite"))
    assert spark.read.parquet(f"{scratch}/data/p").count() == len(ROWS)
    write(written, Target(f"{scratch}/data-copy", Format.PARQUET, mode="overwrite"))
    with pytest.raises(ValueError):
        compact(spark, Source(f"{scratch}/data/p", Format.PARQUET), Target(f"{scratch}/c", Format.PARQUET), 0)
