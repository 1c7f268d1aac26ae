"""Folders of files with different schema versions, and tables written in one order."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from ferry.operators.ordered import write_in_order
from ferry.plans.jobs import convert_evolved
from ferry.sources.evolved import common_type, load_evolved
from ferry.sources.formats import AVRO_FORMAT, Format, Target
from tests.conftest import bag


@pytest.mark.parametrize("fmt, name", [(Format.AVRO, AVRO_FORMAT), (Format.PARQUET, "parquet")])
def test_every_column_and_row_is_kept(spark, scratch, fmt, name):
    versions = [
        ("a int, b string", [(1, "x"), (None, "")]),
        ("b string, a bigint, c double", [("y", 2**40, 0.5), (None, 1, None)]),
        ("c float, e date", [(0.25, None)]),
        ("a int, b string", [(1, "x")]),
    ]
    for schema, rows in versions:
        spark.createDataFrame(rows, schema).coalesce(1).write.format(name).mode("append").save(f"{scratch}/in")
    found = convert_evolved(spark, f"{scratch}/in", Target(f"{scratch}/out", Format.PARQUET), fmt).select("a", "b", "c", "e")
    assert [kind for _, kind in found.dtypes] == ["bigint", "string", "double", "date"]
    expected = [(1, "x", None, None)] * 2 + [(None, "", None, None), (2**40, "y", 0.5, None), (1, None, None, None), (None, None, 0.25, None)]
    assert bag(found.collect()) == bag(expected)


def test_common_types(spark, scratch):
    decimal = T.DecimalType
    cases = [
        (T.IntegerType(), T.LongType(), T.LongType()),
        (T.IntegerType(), T.FloatType(), T.DoubleType()),
        (T.IntegerType(), decimal(5, 2), decimal(12, 2)),
        (decimal(5, 4), decimal(5, 1), decimal(8, 4)),
        (T.LongType(), T.DoubleType(), None),
        (T.StringType(), T.IntegerType(), None),
        (decimal(38, 0), decimal(5, 2), None),
    ]
    for a, b, expected in cases:
        for one, other in ((a, b), (b, a)):
            if expected:
                assert common_type(one, other) == expected
            else:
                with pytest.raises(ValueError):
                    common_type(one, other)
    for schema, row in (("v string", ("1",)), ("v int", (1,))):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/mixed")
    with pytest.raises(ValueError, match="column v"):
        load_evolved(spark, f"{scratch}/mixed", Format.PARQUET)


def test_files_of_equal_size_in_one_order(spark, scratch):
    rng = random.Random(8)
    rows = [(rng.choice([None, "ä", "b", "B", "b"]), rng.choice([None, *range(50)]), i) for i in range(1003)]
    listed = write_in_order(spark.createDataFrame(rows, "k string, n int, i int").repartition(5), ["k", "n"], 100, f"{scratch}/out", 1).orderBy("file_no")
    order = lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)
    expected = [r[:2] for r in sorted(rows, key=order)]
    stored = []
    for r in listed.collect():
        (path,) = glob.glob(f"{scratch}/out/file_no={r['file_no']}/*.parquet")
        part = pq.ParquetFile(path).read()
        stored += zip(*(part[c].to_pylist() for c in "kni"))
        assert r["n_rows"] == part.num_rows == min(100, 1003 - 100 * (r["file_no"] - 1))
        assert (r["first_k"], r["last_k"]) == (part["k"][0].as_py(), part["k"][-1].as_py())
    assert [r[:2] for r in stored] == expected
    assert sorted(r[2] for r in stored) == list(range(1003))
