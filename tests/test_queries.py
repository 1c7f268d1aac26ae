"""Each named query over the stored tables against SQL that states its result."""

from __future__ import annotations

import pytest

from ferry.plans import matches, tables


@pytest.mark.parametrize(
    "query, message",
    [
        (matches.parse_matches, "expected 9 fields but found"),
        (tables.user_records_typed, "age"),
    ],
)
def test_strict_queries_fail_on_short_or_null_rows(spark, tables, query, message):
    with pytest.raises(Exception) as err:
        query(spark, tables).collect()
    assert message in str(err.value)


def test_team_register_decoding(spark, tables):
    from ferry.plans import tables as plans

    repaired = {r["team_id"]: r for r in plans.register_utf8_repaired(spark, tables).collect()}
    raw = {r["team_id"]: r for r in spark.read.parquet(f"{tables}/team_register.parquet").collect()}
    text = {r["team_id"]: r for r in plans.rewrite_register_as_text(spark, tables).collect()}
    assert set(repaired) == set(raw) == set(text)
    for key, row in raw.items():
        for col in ("name", "city", "stadium", "short_code"):
            value = row[col]
            want = None if value is None else bytes(value).decode("utf-8", errors="replace")
            assert repaired[key][col] == want
            if value is not None and "�" not in want:
                assert text[key][col] == want
        assert text[key]["founded"] == row["founded"] and text[key]["capacity"] == row["capacity"]


def test_user_avro_schema_declares_a_required_age(spark, small_tables, scratch):
    import glob
    import json

    back = tables.users_as_avro_records(spark, small_tables, out_dir=scratch)
    assert back.columns == ["first_name", "age", "last_name"]
    (first,) = sorted(glob.glob(f"{scratch}/records/part-*.avro"))[:1]
    header = open(first, "rb").read(8192)
    start = header.index(b'{"type":"record"')
    schema, _ = json.JSONDecoder().raw_decode(header[start:].decode("utf-8", errors="ignore"))
    types = {f["name"]: f["type"] for f in schema["fields"]}
    assert types == {"first_name": ["string", "null"], "age": "int", "last_name": ["string", "null"]}
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.where("age IS NOT NULL").count() == 0
    users = spark.read.parquet(f"{small_tables}/user_records.parquet")
    assert rejected.count() == users.where("age IS NULL").count()
