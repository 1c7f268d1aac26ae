"""Watch a delivery log for files that are overdue.

The log says which files are expected and by when, and later that they came. A file is
overdue from the moment its due time passes without it, so something must happen although no
row arrives for it: each file keeps a little state with a timer. Time is that of the log itself,
the latest arrival heard of, which makes a replay give the same reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ferry.plans.keyed import KeyedTable
from ferry.streaming.files import AVAILABLE_NOW, Trigger, apply_changes, owned_table, stream_reader, stream_writer

LOG_SCHEMA = "delivery_id BIGINT, file STRING, due_at TIMESTAMP, arrived_at TIMESTAMP"
#: A missing time.
NEVER = -1
REPORT = "file STRING, revision BIGINT, due BIGINT, arrived BIGINT, overdue BOOLEAN"
#: The delivery that counts, what was last reported about it, and how many reports there were.
STATE = "delivery_id BIGINT, due BIGINT, arrived BIGINT, revision BIGINT, told_due BIGINT, told_arrived BIGINT, told_overdue BOOLEAN"


def follow_file(key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report a file when it becomes overdue, when it then arrives, and when a report turns out wrong.

    Of several deliveries of a file, the one that arrived first counts, or else the one with the lowest id.
    """
    delivery_id, due, arrived, revision, *told = state.get if state.exists else (NEVER, NEVER, NEVER, 0, NEVER, NEVER, False)
    order = lambda arrived, delivery_id: (arrived == NEVER, arrived, delivery_id)
    for frame in frames:
        for row in frame[frame["clock"].isna()].itertuples():
            if delivery_id == NEVER or order(row.arrived, row.delivery_id) < order(arrived, delivery_id):
                delivery_id, due, arrived = int(row.delivery_id), int(row.due), int(row.arrived)
    now = state.getCurrentWatermarkMs()
    missing = arrived == NEVER
    overdue = due != NEVER and (due // 1000 < now if missing else due < arrived)
    found = [due, arrived, overdue] if overdue else [NEVER, NEVER, False]
    if found != list(told):
        revision += 1
        yield pd.DataFrame([(key[0], revision, *found)], columns=["file", "revision", "due", "arrived", "overdue"])
    if delivery_id != NEVER:
        state.update((delivery_id, due, arrived, revision, *found))
        if missing and due != NEVER and not overdue:
            state.setTimeoutTimestamp(due // 1000)


def start_overdue_report(
    spark: SparkSession,
    watch_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    compact_share: float = 0.5,
) -> StreamingQuery:
    """Keep the table of files that are or were overdue, from the Parquet files of a delivery log.

    A row of the log without ``arrived_at`` announces a file, a later one with it says that it came.
    Rows may come in any order, and none comes too late: only copies of them, which hold nothing but the
    time, move the clock, so Spark may drop those that are late. See ``read_overdue_report``.
    """
    table = owned_table(spark, KeyedTable(table_dir, ["file"], ["revision"]), checkpoint_dir)
    micros = lambda column: F.coalesce(F.unix_micros(column), F.lit(NEVER)).alias(column[:-3])
    log = stream_reader(spark, max_files_per_trigger).schema(LOG_SCHEMA).parquet(watch_dir)
    clock = F.explode(F.array_distinct(F.array(F.lit(None).cast("timestamp"), F.col("arrived_at")))).alias("clock")
    ticking = log.select("file", "delivery_id", micros("due_at"), micros("arrived_at"), clock).withWatermark("clock", "0 seconds")
    reports = ticking.groupBy("file").applyInPandasWithState(follow_file, REPORT, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def keep(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, table, batch, batch_id, compact_share)

    return stream_writer(reports, checkpoint_dir, trigger, name).outputMode("update").foreachBatch(keep).start()


def read_overdue_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """(file, due_at, arrived_at) of every file that was ever overdue; ``arrived_at`` is null while it is missing."""
    table = KeyedTable(table_dir, ["file"], ["revision"]).read(spark)
    rows = spark.createDataFrame([], REPORT) if table is None else table
    time = lambda column: F.when(F.col(column) != NEVER, F.timestamp_micros(column)).alias(f"{column}_at")
    return rows.where("overdue").select("file", time("due"), time("arrived"))
