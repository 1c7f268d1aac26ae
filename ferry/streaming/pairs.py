"""Publish each player appearance together with its match, whichever of the two arrives first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.fields import null_marker
from ferry.operators.records import APPEARANCE_FIELDS, typed_appearances
from ferry.operators.split import DUMP_DELIMITER, MATCH_DELIMITER, MATCH_FIELDS, split_fields
from ferry.session import passing_work_dir, path_exists
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Target
from ferry.sources.readers import save_scan, text_lines_raw
from ferry.streaming.files import AVAILABLE_NOW, Trigger, owned_outputs, stream_reader, stream_writer

MATCHES = "match_id STRING, arrived_at TIMESTAMP, home_team STRING, away_team STRING"
APPEARANCES = "appearance_id BIGINT, arrived_at TIMESTAMP, match_id STRING, team STRING, player_name STRING"
PAIRS = (
    "appearance_id BIGINT, match_id STRING, team STRING, player_name STRING, home_team STRING, away_team STRING, paired_at TIMESTAMP"
)

#: Orders the lines of a saved scan as their numbers would, which only a join could tell.
PLACE = ("file", "_block", "_pos")


def first_arrivals(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The row of each ``key`` that arrived first, in order of arrived_at, file and place in the file."""
    first = F.min(F.struct("arrived_at", *PLACE, *columns)).alias("first")
    return rows.groupBy(key).agg(first).select(key, "first.arrived_at", *(f"first.{c}" for c in columns))


def before_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote to ``folder``; anything of this one is left over from a run that stopped."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(folder)
    return stored.where(F.col("batch_id") < batch_id).drop("batch_id")


def start_pairing(
    spark: SparkSession,
    match_dir: str,
    appearance_dir: str,
    deliveries: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a row to ``<out_dir>/pairs`` as soon as an appearance and its match have both arrived.

    ``deliveries`` is the delivery log (file, arrived_at); lines of files that it doesn't list are left
    out. Of matches with one match_id, and of appearances with one appearance_id, the first counts. Both are kept for
    good, in ``matches`` and ``appearances``, so either side may wait for any time. A micro-batch joins what it
    brings with all that came before, and writes folders of its own, which a replay replaces
    by the same rows. It reads the ids of everything kept, so large batches suit this job better than many small ones.
    """
    folders = {part: f"{out_dir}/{part}" for part in ("matches", "appearances", "pairs")}
    owned_outputs(spark, checkpoint_dir, *folders.values())
    log = deliveries.where("arrived_at is not null").groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def keep(part: str, rows: DataFrame) -> DataFrame:
            target = Target(f"{folders[part]}/batch_id={batch_id}", Format.PARQUET, mode="overwrite")
            write(rows, target)
            return spark.read.schema(rows.schema).parquet(target.path)

        old_matches = before_batch(spark, folders["matches"], MATCHES, batch_id)
        old_appearances = before_batch(spark, folders["appearances"], APPEARANCES, batch_id)
        with passing_work_dir(spark, "batch-scan") as scanned:
            scan = save_scan(batch, scanned)
            lines = {feed: scan.where(F.col("feed") == feed) for feed in ("match", "appearance")}
            parsed = split_fields(lines["match"], MATCH_DELIMITER, MATCH_FIELDS, short="skip", keep=PLACE).join(log, "file")
            matches = first_arrivals(parsed, "match_id", ["home_team", "away_team"])
            matches = keep("matches", matches.join(old_matches, "match_id", "left_anti"))
            fields = split_fields(lines["appearance"], DUMP_DELIMITER, APPEARANCE_FIELDS, short="skip", keep=PLACE)
            fields = fields.withColumn("of_match", null_marker("match_id"))
            typed = typed_appearances(fields, keep=(*PLACE, "of_match")).where("appearance_id is not null").join(log, "file")
            typed = typed.drop("match_id").withColumnRenamed("of_match", "match_id")
            appearances = first_arrivals(typed, "appearance_id", ["match_id", "team", "player_name"])
            appearances = keep("appearances", appearances.join(old_appearances, "appearance_id", "left_anti"))
        met = appearances.join(matches.union(old_matches).withColumnRenamed("arrived_at", "match_arrived_at"), "match_id")
        waited = old_appearances.join(matches.withColumnRenamed("arrived_at", "match_arrived_at"), "match_id")
        paired_at = F.greatest("arrived_at", "match_arrived_at").alias("paired_at")
        columns = ["appearance_id", "match_id", "team", "player_name", "home_team", "away_team", paired_at]
        keep("pairs", met.select(*columns).union(waited.select(*columns)))

    feeds = [
        text_lines_raw(stream_reader(spark, max_files_per_trigger).text(folder)).withColumn("feed", F.lit(feed))
        for feed, folder in (("match", match_dir), ("appearance", appearance_dir))
    ]
    return stream_writer(feeds[0].union(feeds[1]), checkpoint_dir, trigger, name).foreachBatch(handle).start()


def read_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published rows."""
    return before_batch(spark, f"{out_dir}/pairs", PAIRS, 2**62)
