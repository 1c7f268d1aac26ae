"""Streaming jobs: files land one at a time, the job restarts between them, results stay exact."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import shutil

from ferry.operators.split import MATCH_FIELDS
from ferry.plans.keyed import KeyedTable
from ferry.sources.formats import Format, Target
from ferry.sinks.writers import write
from ferry.streaming import files as streams
from tests.conftest import bag

# Made-up deliveries: a re-delivered match with a new score, a short line and a blank line.
DELIVERIES = {
    "m-000.txt": ["1::1970-71::1::CD A::CD B::1::0::12/09/1970::21942000.0", "2::1970-71::1::CD B::CD A::2::2::12/09/1970::", "short::line"],
    "m-001.txt": ["1::1970-71::1::CD A::CD B::3::0::12/09/1970::21942000.0", "", "3::1970-71::2::CD A::CD C::-::0::19/09/1970::x::extra"],
    "m-002.txt": ["1::1970-71::1::CD A::CD B::3::0::12/09/1970::21942000.0"],
}


def _deliver(work: str, start, gz: bool = False) -> None:
    os.makedirs(f"{work}/staged", exist_ok=True)
    os.makedirs(f"{work}/incoming", exist_ok=True)
    for name, lines in sorted(DELIVERIES.items()):
        body = "".join(line + "\n" for line in lines)
        staged = f"{work}/staged/{name}" + (".gz" if gz else "")
        if gz:
            with gzip.open(staged, "wt", encoding="utf-8") as fh:
                fh.write(body)
        else:
            with open(staged, "w", encoding="utf-8") as fh:
                fh.write(body)
        shutil.move(staged, f"{work}/incoming/{os.path.basename(staged)}")
        start().awaitTermination()
    start().awaitTermination()


def _parsed():
    return [tuple(line.split("::")[:9]) for lines in DELIVERIES.values() for line in lines if len(line.split("::")) >= 9]


def test_split_stream_is_exactly_once(spark, scratch):
    start = lambda: streams.start_split_files(
        spark, f"{scratch}/incoming", "::", MATCH_FIELDS, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck"
    )
    _deliver(scratch, start, gz=True)
    schema = ", ".join(f"{c} STRING" for c in MATCH_FIELDS)
    assert bag(streams.read_batches(spark, f"{scratch}/out", MATCH_FIELDS, schema).collect()) == bag(_parsed())
    bad = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/bad").select("file", "line_no", "line", "n_fields").collect())
    assert bad == [("m-000.txt.gz", 3, "short::line", 2), ("m-001.txt.gz", 2, "", 1)]


def test_counts_and_upserts_survive_restarts(spark, scratch):
    counts = lambda: streams.start_home_team_counts(spark, f"{scratch}/incoming", f"{scratch}/counts", f"{scratch}/ck1")
    upsert = lambda: streams.start_keyed_upsert_lines(spark, f"{scratch}/incoming", f"{scratch}/table", f"{scratch}/ck2")
    _deliver(scratch, lambda: (counts().awaitTermination(), upsert())[1])
    got = streams.read_latest_snapshot(spark, f"{scratch}/counts", "home_team STRING, n_lines BIGINT")
    assert sorted(tuple(r) for r in got.collect()) == [("CD A", 4), ("CD B", 1)]
    table = KeyedTable(f"{scratch}/table", ["match_id"], ["file", "line_no"]).read(spark)
    latest = {r["match_id"]: (r["home_goals"], r["file"]) for r in table.collect()}
    assert latest == {"1": ("3", "m-002.txt"), "2": ("2", "m-000.txt"), "3": ("-", "m-001.txt")}


def test_home_matches_file_sink(spark, scratch):
    start = lambda: streams.start_home_matches(spark, f"{scratch}/incoming", "CD A", f"{scratch}/out", f"{scratch}/ck")
    _deliver(scratch, start)
    want = [r for r in _parsed() if r[3] == "CD A"]
    assert bag(spark.read.parquet(f"{scratch}/out").select(*MATCH_FIELDS).collect()) == bag(want)


def test_avro_files_converted_and_upserted(spark, scratch):
    schema = "id BIGINT, v STRING, at TIMESTAMP"
    t = [dt.datetime(2020, 1, d) for d in range(1, 4)]
    batches = [[(1, "a", t[0]), (2, "b", t[0])], [(1, "a2", t[2]), (1, "a2", t[2])], [(1, "stale", t[1]), (3, None, t[1])]]
    os.makedirs(f"{scratch}/incoming")
    conv = lambda: streams.start_avro_to_parquet(spark, f"{scratch}/incoming", schema, f"{scratch}/pq", f"{scratch}/ck1")
    ups = lambda: streams.start_keyed_upsert_records(spark, f"{scratch}/incoming", schema, ["id"], ["at"], f"{scratch}/t", f"{scratch}/ck2")
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema).coalesce(1), Target(f"{scratch}/staged{i}", Format.AVRO))
        (part,) = [f for f in os.listdir(f"{scratch}/staged{i}") if f.endswith(".avro")]
        shutil.move(f"{scratch}/staged{i}/{part}", f"{scratch}/incoming/batch-{i}.avro")
        conv().awaitTermination()
        ups().awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/pq").collect()) == bag([r for rows in batches for r in rows])
    table = KeyedTable(f"{scratch}/t", ["id"], ["at"]).read(spark)
    assert sorted(tuple(r) for r in table.collect()) == [(1, "a2", t[2]), (2, "b", t[0]), (3, None, t[1])]


def test_a_batch_cut_short_is_replaced_on_restart(spark, scratch):
    """A stop after a batch wrote output but before it was committed leaves junk that the replay replaces."""
    start = lambda: streams.start_split_files(
        spark, f"{scratch}/incoming", "::", MATCH_FIELDS, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ck"
    )
    _deliver(scratch, start)
    commits = sorted(int(n) for n in os.listdir(f"{scratch}/ck/commits") if n.isdigit())
    last = commits[-1]
    os.remove(f"{scratch}/ck/commits/{last}")
    if os.path.exists(f"{scratch}/ck/commits/.{last}.crc"):
        os.remove(f"{scratch}/ck/commits/.{last}.crc")
    # Made-up partial output of the interrupted batch.
    junk = spark.createDataFrame([tuple(["junk"] * 9)], ", ".join(f"{c} STRING" for c in MATCH_FIELDS))
    junk.write.mode("append").parquet(f"{scratch}/out/batch_id={last}")
    start().awaitTermination()
    schema = ", ".join(f"{c} STRING" for c in MATCH_FIELDS)
    assert bag(streams.read_batches(spark, f"{scratch}/out", MATCH_FIELDS, schema).collect()) == bag(_parsed())


def test_a_new_checkpoint_may_not_take_over_a_keyed_table(spark, scratch):
    import pytest

    upsert = lambda ck: streams.start_keyed_upsert_lines(spark, f"{scratch}/incoming", f"{scratch}/table", f"{scratch}/{ck}")
    _deliver(scratch, lambda: upsert("ck"))
    with pytest.raises(ValueError):
        upsert("other-ck")
    upsert("ck").awaitTermination()


def test_a_new_checkpoint_may_not_overwrite_earlier_batches(spark, scratch):
    import pytest

    start = lambda ck: streams.start_split_files(
        spark, f"{scratch}/incoming", "::", MATCH_FIELDS, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/{ck}"
    )
    _deliver(scratch, lambda: start("ck"))
    with pytest.raises(ValueError):
        start("other-ck")
