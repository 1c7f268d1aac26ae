"""Strict text-to-type parsing and UTF-8 repair."""

from __future__ import annotations

import datetime as dt

from ferry.functions.fields import (
    digits_to_int,
    epoch_text_to_timestamp,
    null_marker,
    repair_utf8,
    strict_date,
    strict_timestamp_ntz,
)


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_digits_to_int(spark):
    values = ["12", "007", "", "-", " 5", "5 ", "+5", "1e3", None, "99999999999", "٣"]
    assert _one(spark, values, digits_to_int("v")) == [12, 7, None, None, None, None, None, None, None, None, None]
    assert _one(spark, ["99999999999"], digits_to_int("v", "bigint")) == [99999999999]


def test_strict_date(spark):
    values = ["12/09/1970", "31/02/2000", "1/2/2000", "1970-09-12", "12/09/1970 ", None]
    want = [dt.date(1970, 9, 12), None, None, None, None, None]
    assert _one(spark, values, strict_date("v", "dd/MM/yyyy")) == want
    assert _one(spark, ["2001-02-03", "2001-2-3", "2001-02-30"], strict_date("v")) == [dt.date(2001, 2, 3), None, None]


def test_strict_timestamp_ntz(spark):
    values = ["2019-10-06 15:33:15", "2019-02-30 10:00:00", "2019-10-06", "2019-10-06T15:33:15", "\\N"]
    want = [dt.datetime(2019, 10, 6, 15, 33, 15), None, None, None, None]
    assert _one(spark, values, strict_timestamp_ntz("v")) == want


def test_epoch_text_is_midnight_at_utc_plus_one(spark):
    values = ["21942000.0", "21942000", "", "21942000.5", "-1.0", "9999999999999999.0"]
    got = _one(spark, values, epoch_text_to_timestamp("v"))
    assert got[0] == dt.datetime(1970, 9, 11, 23, 0)
    assert got[1:] == [None, None, None, None, None]


def test_null_marker(spark):
    assert _one(spark, ["\\N", "", "x", None], null_marker("v")) == [None, "", "x", None]


def test_repair_utf8_replaces_each_invalid_sequence(spark):
    # Made-up byte strings, two of them deliberately corrupted.
    values = [b"Caf\xc3\xa9", b"Bavi\xf1a", b"\xff\xfeok", None]
    got = _one(spark, values, repair_utf8("v"), "v binary")
    assert got == ["Café", "Bavi�a", "��ok", None]
