"""Overdue files: reported before they arrive, closed when they do, whatever the order of the log's rows."""

from __future__ import annotations

import datetime as dt
import itertools

from ferry.streaming.deliveries import LOG_SCHEMA, read_overdue_report, start_overdue_report

AT = lambda hour, minute=0: dt.datetime(2025, 7, 2, hour, minute)


def test_reports_open_and_close(spark, scratch):
    def hear(*rows):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        start_overdue_report(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        return sorted((r["file"], r["due_at"].hour, r["arrived_at"] and r["arrived_at"].hour) for r in read_overdue_report(spark, f"{scratch}/table").collect())

    expected = [(1, "late", AT(8), None), (2, "exact", AT(9), None), (3, "any", None, None), (4, "never", AT(10), None), (5, "good", AT(23), None)]
    assert hear(*expected) == []
    assert hear((2, "exact", AT(9), AT(9))) == [("late", 8, None)]
    assert hear((1, "late", AT(8), AT(12)), (3, "any", None, AT(13))) == [("late", 8, 12), ("never", 10, None)]
    # Rows that come long after their time still count, such as an earlier arrival of the same file.
    assert hear((6, "never", AT(7), AT(6)), (7, "late", AT(10), AT(11)), (8, "unannounced", AT(1), AT(2))) == [("late", 10, 11), ("unannounced", 1, 2)]
    assert hear((5, "good", AT(23), AT(22))) == [("late", 10, 11), ("unannounced", 1, 2)]


def test_order_of_rows_makes_no_difference(spark, scratch):
    rows = [(1, "f", AT(8), None), (1, "f", AT(8), AT(9)), (2, "g", AT(9), AT(7)), (3, "f", AT(12), AT(10))]
    for number, order in enumerate(list(itertools.permutations(rows))[::7]):
        for row in order:
            spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log{number}")
        start_overdue_report(spark, f"{scratch}/log{number}", f"{scratch}/t{number}", f"{scratch}/c{number}", max_files_per_trigger=1).awaitTermination()
        assert [tuple(r) for r in read_overdue_report(spark, f"{scratch}/t{number}").collect()] == [("f", AT(8), AT(9))]
