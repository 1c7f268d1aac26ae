"""Continuous ingest of delivery files that land in a watched folder.

Every job reads new files with Spark's file source, which records in its
checkpoint which files each micro-batch took.  After a restart the last
unfinished micro-batch is replayed with exactly the same files, and each job's
output is written so that a replay replaces rather than repeats:

* ``foreachBatch`` jobs write micro-batch ``n`` into ``<out>/batch_id=<n>`` in
  overwrite mode (or as keyed-table change batch ``n``), so the table seen by
  readers holds every file exactly once;
* the plain filters and conversions use Spark's file sink, whose own log makes
  the output exactly-once.

A micro-batch takes all files that have arrived, so that a cluster reads them side
by side; ``max_files_per_trigger`` sets a limit.
Triggers: ``{"availableNow": True}`` processes what is there and stops;
``{"processingTime": "30 seconds"}`` keeps running.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ferry.operators.split import MATCH_DELIMITER, MATCH_FIELDS, names_from, split_fields, with_field_count
from ferry.plans.ingest import short_lines
from ferry.plans.keyed import KeyedTable
from ferry.session import list_subdirs, passing_work_dir, path_exists
from ferry.sinks.writers import write
from ferry.sources.formats import AVRO_FORMAT, Format, Target
from ferry.sources.readers import number_lines, save_scan, text_lines_raw

Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def stream_reader(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader if max_files_per_trigger is None else reader.option("maxFilesPerTrigger", max_files_per_trigger)


def stream_writer(df: DataFrame, checkpoint_dir: str, trigger: Trigger, name: str | None):
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**dict(trigger))
    return writer.queryName(name) if name else writer


def owned_table(spark: SparkSession, table: KeyedTable, checkpoint_dir: str) -> KeyedTable:
    """``table``, if this checkpoint may write it.

    Keyed-table versions are numbered by micro-batch, so a table written by
    another checkpoint would be overwritten from version 1.  A checkpoint that
    has not planned a batch yet may only start on an empty table.
    """
    if not path_exists(spark, f"{checkpoint_dir}/offsets/0") and not table.is_empty(spark):
        raise ValueError(
            f"{table.root} already holds versions written under another checkpoint; "
            "resume with that checkpoint or merge into a new table folder"
        )
    return table


def owned_outputs(spark: SparkSession, checkpoint_dir: str, *out_dirs: str) -> None:
    """Refuse ``batch_id=<n>`` outputs that another checkpoint wrote (a new one would overwrite them)."""
    if path_exists(spark, f"{checkpoint_dir}/offsets/0"):
        return
    for out_dir in out_dirs:
        if any(d.startswith("batch_id=") for d in list_subdirs(spark, out_dir)):
            raise ValueError(f"{out_dir} holds batches written under another checkpoint; resume with it or use a new folder")


def apply_changes(spark: SparkSession, table: KeyedTable, rows: DataFrame, batch_id: int, compact_share: float) -> None:
    """Write micro-batch ``batch_id`` as a change batch; fold changes into a new base once they reach that share of it."""
    table.append(spark, rows, batch_id)
    if table.changed_share(spark) >= compact_share:
        table.compact(spark, batch_id + 1)


def start_split_files(
    spark: SparkSession,
    watch_dir: str,
    delimiter: str,
    names: str | Sequence[str],
    out_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    out_format: Format = Format.PARQUET,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Split arriving text files (plain or gzipped) into named columns as they land.

    Accepted rows go to ``out_dir`` in ``out_format``; lines with too few
    fields go to ``rejected_dir`` with their file, line number and field count.
    """
    cols = names_from(names)
    owned_outputs(spark, checkpoint_dir, out_dir, rejected_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        with passing_work_dir(spark, "batch-scan") as scanned:
            scan = save_scan(batch, scanned)
            accepted = split_fields(scan, delimiter, cols, short="skip")
            write(accepted, Target(f"{out_dir}/{folder}", out_format, mode="overwrite"))
            rejected = short_lines(scan, delimiter, len(cols))
            write(rejected, Target(f"{rejected_dir}/{folder}", Format.PARQUET, mode="overwrite"))

    raw = text_lines_raw(stream_reader(spark, max_files_per_trigger).text(watch_dir))
    return stream_writer(raw, checkpoint_dir, trigger, name).foreachBatch(handle).start()


def start_home_matches(
    spark: SparkSession,
    watch_dir: str,
    team: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append the arriving matches whose home team is exactly ``team`` to a Parquet table."""
    lines = stream_reader(spark, max_files_per_trigger).text(watch_dir)
    parsed = split_fields(lines, MATCH_DELIMITER, MATCH_FIELDS, short="skip", line_col="value")
    selected = parsed.where(F.col("home_team") == F.lit(team))
    return stream_writer(selected, checkpoint_dir, trigger, name).format("parquet").outputMode("append").start(out_dir)


def start_home_team_counts(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running count of parsed match lines per home team, kept as streaming state.

    After each micro-batch the whole count table is published as the snapshot
    ``<out_dir>/batch_id=<n>``; ``read_latest_snapshot`` returns the newest.
    """
    lines = stream_reader(spark, max_files_per_trigger).text(watch_dir)
    parsed = split_fields(lines, MATCH_DELIMITER, MATCH_FIELDS, short="skip", line_col="value")
    counts = parsed.groupBy("home_team").agg(F.count(F.lit(1)).alias("n_lines"))
    owned_outputs(spark, checkpoint_dir, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch, Target(f"{out_dir}/batch_id={batch_id}", Format.PARQUET, mode="overwrite"))

    return stream_writer(counts, checkpoint_dir, trigger, name).outputMode("complete").foreachBatch(publish).start()


def start_daily_intake(
    spark: SparkSession,
    feeds: Mapping[str, tuple[str, str, int]],
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Running totals of lines received, rejected and overdue, per UTC day of arrival and feed.

    ``feeds`` maps a feed's name to its watched folder, delimiter and number of fields.
    ``deliveries`` is the delivery log (file, due_at, arrived_at); lines of files that it
    doesn't list count under a null day. The totals are streaming state without a
    watermark, so no line comes too late; each micro-batch publishes them as a snapshot.
    """
    log = deliveries.groupBy("file").agg(F.min(F.struct("arrived_at", "due_at")).alias("log"))
    received = None
    for feed, (watch_dir, delimiter, width) in feeds.items():
        lines = text_lines_raw(stream_reader(spark, max_files_per_trigger).text(watch_dir))
        short = with_field_count(lines, delimiter).select("file", F.lit(feed).alias("feed"), (F.col("n_fields") < width).alias("short"))
        received = short if received is None else received.union(short)
    arrived = F.col("log.arrived_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86400).cast("int"))
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    totals = received.join(log, "file", "left").groupBy(day.alias("day"), "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        count(F.col("short")).alias("rejected"),
        count(arrived > F.col("log.due_at")).alias("overdue"),
        F.max(arrived).alias("last_arrival"),
    )
    owned_outputs(spark, checkpoint_dir, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch, Target(f"{out_dir}/batch_id={batch_id}", Format.PARQUET, mode="overwrite"))

    return stream_writer(totals, checkpoint_dir, trigger, name).outputMode("complete").foreachBatch(publish).start()


def start_keyed_upsert_lines(
    spark: SparkSession,
    watch_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    compact_share: float = 0.5,
) -> StreamingQuery:
    """Merge arriving match files into a table keyed by match_id; the last delivered line wins.

    Lines are ordered by (file name, line number), so replaying a file, or
    receiving it late, never lets an older line win.  Each micro-batch is
    written as a change batch of the ``KeyedTable`` (cost: its own rows); once the
    changes reach ``compact_share`` of the base, they are folded into a new one.
    """
    table = owned_table(spark, KeyedTable(table_dir, ["match_id"], ["file", "line_no"]), checkpoint_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with passing_work_dir(spark, "batch-scan") as scanned:
            lines = number_lines(save_scan(batch, scanned))
            parsed = split_fields(lines, MATCH_DELIMITER, MATCH_FIELDS, short="skip", keep=("file", "line_no"))
            apply_changes(spark, table, parsed, batch_id, compact_share)

    raw = text_lines_raw(stream_reader(spark, max_files_per_trigger).text(watch_dir))
    return stream_writer(raw, checkpoint_dir, trigger, name).foreachBatch(handle).start()


def start_avro_to_parquet(
    spark: SparkSession,
    watch_dir: str,
    schema: StructType | str,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Convert each arriving Avro file to Parquet through the exactly-once file sink."""
    stream = stream_reader(spark, max_files_per_trigger).format(AVRO_FORMAT).schema(schema).load(watch_dir)
    return stream_writer(stream, checkpoint_dir, trigger, name).format("parquet").outputMode("append").start(out_dir)


def start_keyed_upsert_records(
    spark: SparkSession,
    watch_dir: str,
    schema: StructType | str,
    key: Sequence[str],
    order: Sequence[str],
    table_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
    compact_share: float = 0.5,
) -> StreamingQuery:
    """Merge arriving Avro files into a keyed table; a row replaces the stored one if later in ``order``.

    Micro-batches are written as change batches and folded into a new base once
    they reach ``compact_share`` of it (see ``KeyedTable``).
    """
    table = owned_table(spark, KeyedTable(table_dir, key, order), checkpoint_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_changes(spark, table, batch, batch_id, compact_share)

    stream = stream_reader(spark, max_files_per_trigger).format(AVRO_FORMAT).schema(schema).load(watch_dir)
    return stream_writer(stream, checkpoint_dir, trigger, name).foreachBatch(handle).start()


def read_batches(spark: SparkSession, out_dir: str, columns: Sequence[str], schema: str, fmt: Format = Format.PARQUET) -> DataFrame:
    """Everything the ``foreachBatch`` writers committed under ``out_dir``, in ``columns``."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(AVRO_FORMAT) if fmt is Format.AVRO else spark.read.format(fmt.value)
    return reader.load(out_dir).select(*columns)


def read_latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest committed ``batch_id=<n>`` snapshot under ``out_dir``."""
    ids = [
        int(d.split("=", 1)[1])
        for d in list_subdirs(spark, out_dir)
        if d.startswith("batch_id=") and path_exists(spark, f"{out_dir}/{d}/_SUCCESS")
    ]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out_dir}/batch_id={max(ids)}")
