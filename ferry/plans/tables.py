"""Conversions and record-level jobs over stored tables (episodes, users, club register)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ferry.functions.fields import repair_utf8
from ferry.operators.compare import multiset_diff
from ferry.operators.latest import keep_latest
from ferry.operators.records import USER_RECORD, avro_schema, conform, split_by_required
from ferry.operators.sequence import with_previous
from ferry.plans.jobs import convert, preview, read_back
from ferry.plans.keyed import KeyedTable
from ferry.session import new_work_dir
from ferry.sinks.writers import TargetOverlapsSource, write
from ferry.sources.formats import Format, Source, Target
from ferry.sources.readers import load, read_parquet_bytes_as_text, read_table


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def users_to_format(spark: SparkSession, tables_dir: str, fmt: Format = Format.AVRO, out_dir: str | None = None) -> DataFrame:
    """Convert the user records from Parquet to ``fmt`` and read the result back."""
    out_dir = out_dir or new_work_dir(spark, f"users-{Format.of(fmt).value}")
    return convert(
        spark, Source(_table_path(tables_dir, "user_records"), Format.PARQUET), Target(out_dir, fmt)
    )


def register_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The club register with its byte-array columns read as strings (this read only)."""
    return read_parquet_bytes_as_text(spark, _table_path(tables_dir, "team_register"))


def rewrite_register_as_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the club register as Parquet with string columns; read the new table back."""
    out_dir = out_dir or new_work_dir(spark, "team-register-text")
    write(register_as_text(spark, tables_dir), Target(out_dir, Format.PARQUET))
    return spark.read.parquet(out_dir)


def register_utf8_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The club register with byte arrays decoded as UTF-8, invalid bytes as U+FFFD."""
    reg = read_table(spark, tables_dir, "team_register")
    return reg.select(
        *[
            repair_utf8(F.col(f.name)).alias(f.name) if isinstance(f.dataType, BinaryType) else F.col(f.name)
            for f in reg.schema.fields
        ]
    )


def user_records_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows conformed to (first_name, age INT NOT NULL, last_name); a null age fails the job."""
    return conform(read_table(spark, tables_dir, "user_records"), USER_RECORD)


def users_as_avro_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store users as Avro under the declared record type; rows with null age go to ``rejected``.

    The Avro schema is written explicitly, so age is a plain (non-null) int in
    the files.  Returns the Avro records read back.
    """
    out_dir = out_dir or new_work_dir(spark, "users-avro")
    good, bad = split_by_required(read_table(spark, tables_dir, "user_records"), USER_RECORD, keep=("user_id",))
    write(bad, Target(f"{out_dir}/rejected", Format.PARQUET))
    target = Target(f"{out_dir}/records", Format.AVRO, {"avroSchema": avro_schema(USER_RECORD, "User")})
    write(good, target)
    return read_back(spark, target)


def episodes_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` episodes by (episode_id, updated_at)."""
    return preview(read_table(spark, tables_dir, "episodes"), n, ["episode_id", "updated_at"])


def latest_episodes(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the episode records into a table keyed by episode_id, newest updated_at winning."""
    table = KeyedTable(table_dir or new_work_dir(spark, "episodes-by-id"), ["episode_id"], ["updated_at"])
    version = (table.latest_version(spark) or 0) + 1
    return table.merge(spark, read_table(spark, tables_dir, "episodes"), version)


def missing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the episode numbers of each show's seasons, as unbroken runs that were never delivered.

    Only the columns that the numbers need are merged. Numbers are made distinct first, so the window per
    season holds one row per number.
    """
    versions = read_table(spark, tables_dir, "episodes").select("episode_id", "updated_at", "series", "season_no", "episode_no")
    latest = keep_latest(versions, ["episode_id"], ["updated_at"])
    numbers = latest.where("episode_no >= 1").select("series", "season_no", "episode_no").distinct()
    before = F.lag("episode_no", 1, 0).over(Window.partitionBy("series", "season_no").orderBy("episode_no"))
    return numbers.withColumn("before", before).where("episode_no > before + 1").select(
        "series", "season_no", (F.col("before") + 1).alias("first_missing"), (F.col("episode_no") - 1).alias("last_missing")
    )


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per show, over the newest version of each episode: episodes, rated episodes,
    average rating, total running time, first and last air date, and
    corrections (versions delivered beyond the first, exact copies not counted).

    Versions are first reduced per episode (newest row and version count) and
    then per show, two grouped aggregates with partial aggregation, so a show
    holding a large share of the episodes is pre-summed in every task.
    """
    versions = read_table(spark, tables_dir, "episodes").dropDuplicates(["episode_id", "updated_at"])
    per_episode = versions.groupBy("episode_id").agg(
        F.max(F.struct("updated_at", "series", "rating", "duration_s", "air_date")).alias("v"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_episode.groupBy(F.col("v.series").alias("series")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("v.rating").alias("rated_episodes"),
        F.avg("v.rating").alias("avg_rating"),
        F.sum("v.duration_s").cast("bigint").alias("total_duration_s"),
        F.min("v.air_date").alias("first_air_date"),
        F.max("v.air_date").alias("last_air_date"),
        (F.sum("n_versions") - F.count(F.lit(1))).cast("bigint").alias("corrections"),
    )


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every re-delivered version of an episode with the rating of the version before it.

    One row per version that has an earlier version (by updated_at) of the
    same episode; exact copies count once.  ``rating_change`` is the rating
    minus the previous rating (null when either is unknown).  The previous
    version comes from ``with_previous``, so an episode with very many
    versions is still spread over several tasks.
    """
    episodes = read_table(spark, tables_dir, "episodes").select("episode_id", "updated_at", "title", "rating")
    versions = episodes.dropDuplicates(["episode_id", "updated_at"])
    linked = with_previous(versions, ["episode_id"], ["updated_at"], ["rating"])
    return linked.where(F.col("has_previous")).select(
        "episode_id",
        "updated_at",
        "title",
        "previous_rating",
        "rating",
        (F.col("rating") - F.col("previous_rating")).alias("rating_change"),
    )


def episodes_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The episodes Parquet table with its stored schema."""
    return load(spark, Source(_table_path(tables_dir, "episodes"), Format.PARQUET))


def episodes_to_format(spark: SparkSession, tables_dir: str, fmt: Format, out_dir: str | None = None) -> DataFrame:
    """Write the episodes in ``fmt`` to a new folder and read them back."""
    out_dir = out_dir or new_work_dir(spark, f"episodes-{Format.of(fmt).value}")
    return convert(spark, Source(_table_path(tables_dir, "episodes"), Format.PARQUET), Target(out_dir, fmt))


def users_as_text_lines(
    spark: SparkSession, tables_dir: str, fmt: Format = Format.CSV, options: dict | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the user records as headerless CSV (or JSON) and return the files' raw lines."""
    out_dir = out_dir or new_work_dir(spark, f"users-lines-{Format.of(fmt).value}")
    write(read_table(spark, tables_dir, "user_records"), Target(out_dir, fmt, dict(options or {})))
    return spark.read.text(out_dir)


def write_twice_default_mode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the users twice to one Parquet target in the default mode; the second write must fail.

    Returns the target read back, which still holds the first write only.
    """
    out_dir = out_dir or new_work_dir(spark, "users-save-error")
    users = read_table(spark, tables_dir, "user_records")
    target = Target(out_dir, Format.PARQUET)
    write(users, target)
    try:
        write(users, target)
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    else:
        raise RuntimeError(f"a second write to {out_dir} was not refused")
    return spark.read.parquet(out_dir)


def write_twice_overwrite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite one Parquet target twice, then show an overwrite of its own input is refused.

    Returns the target read back: the users exactly once.
    """
    out_dir = out_dir or new_work_dir(spark, "users-save-overwrite")
    users = read_table(spark, tables_dir, "user_records")
    target = Target(out_dir, Format.PARQUET, mode="overwrite")
    write(users, target)
    write(users, target)
    written = spark.read.parquet(out_dir)
    try:
        write(written, target)
    except TargetOverlapsSource:
        pass
    else:
        raise RuntimeError(f"overwriting {out_dir} with its own rows was not refused")
    return spark.read.parquet(out_dir)


def verify_episodes_avro(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the episodes from Parquet to Avro and list every row whose count differs."""
    source_path = _table_path(tables_dir, "episodes")
    source = load(spark, Source(source_path, Format.PARQUET))
    out_dir = out_dir or new_work_dir(spark, "episodes-verify")
    converted = convert(spark, Source(source_path, Format.PARQUET), Target(out_dir, Format.AVRO))
    target = converted.select(*[F.col(f.name).cast(f.dataType) for f in source.schema.fields])
    return multiset_diff(source, target)


def episodes_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The episodes written to a new Parquet folder, read back."""
    return episodes_to_format(spark, tables_dir, Format.PARQUET)


def episodes_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The episodes written as Avro container files, read back."""
    return episodes_to_format(spark, tables_dir, Format.AVRO)


def users_to_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the user records written as headerless comma-separated text."""
    return users_as_text_lines(spark, tables_dir, Format.CSV)


def users_to_pipe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the user records written with '|' as the delimiter."""
    return users_as_text_lines(spark, tables_dir, Format.CSV, {"delimiter": "|"})


def users_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the user records written as JSON lines (null fields left out)."""
    return users_as_text_lines(spark, tables_dir, Format.JSON)


# Expected-result SQL (DuckDB, over the stored tables) stating what the queries above return.
ALL_USERS_SQL = """
SELECT user_id, first_name, age, last_name FROM user_records"""

USERS_WITH_AGE_SQL = """
SELECT first_name, age, last_name FROM user_records WHERE age IS NOT NULL"""

ALL_EPISODES_SQL = """
SELECT * FROM episodes"""

FIRST_EPISODES_SQL = """
SELECT * FROM episodes ORDER BY episode_id, updated_at LIMIT 20"""

LATEST_EPISODES_SQL = """
SELECT DISTINCT * FROM episodes
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY episode_id)"""

SERIES_SUMMARY_SQL = """
WITH versions AS (SELECT DISTINCT ON (episode_id, updated_at) * FROM episodes),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY episode_id) AS n_versions FROM versions
  QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY updated_at DESC) = 1
)
SELECT series, count(*) AS episodes, count(rating) AS rated_episodes, avg(rating) AS avg_rating,
       sum(duration_s) AS total_duration_s, min(air_date) AS first_air_date, max(air_date) AS last_air_date,
       sum(n_versions) - count(*) AS corrections
FROM latest GROUP BY series"""

RATING_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT ON (episode_id, updated_at) * FROM episodes),
linked AS (
  SELECT episode_id, updated_at, title, rating,
         lag(rating) OVER w AS previous_rating, lag(updated_at) OVER w AS previous_at
  FROM versions WINDOW w AS (PARTITION BY episode_id ORDER BY updated_at)
)
SELECT episode_id, updated_at, title, previous_rating, rating, rating - previous_rating AS rating_change
FROM linked WHERE previous_at IS NOT NULL"""

NO_DIFFERENCES_SQL = """
SELECT 'source' AS side, *, CAST(0 AS BIGINT) AS extra FROM episodes WHERE false"""


def _delimited_users_sql(delimiter: str) -> str:
    def text(col: str) -> str:
        return f"""CASE WHEN {col} IS NULL THEN '' WHEN {col} = '' THEN '""' ELSE {col} END"""

    parts = ["CAST(user_id AS VARCHAR)", text("first_name"), "coalesce(CAST(age AS VARCHAR), '')", text("last_name")]
    return "\nSELECT " + f" || '{delimiter}' || ".join(parts) + " AS value FROM user_records"


USERS_CSV_LINES_SQL = _delimited_users_sql(",")
USERS_PIPE_LINES_SQL = _delimited_users_sql("|")

USERS_JSON_LINES_SQL = """
SELECT '{' || concat_ws(',',
         '"user_id":' || CAST(user_id AS VARCHAR),
         '"first_name":' || to_json(first_name),
         '"age":' || CAST(age AS VARCHAR),
         '"last_name":' || to_json(last_name)) || '}' AS value
FROM user_records"""

MISSING_EPISODES_SQL = """
WITH latest AS (
  SELECT * FROM episodes QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY updated_at DESC) = 1
),
numbers AS (SELECT DISTINCT series, season_no, episode_no FROM latest WHERE episode_no >= 1),
gaps AS (
  SELECT *, lag(episode_no, 1, 0) OVER (PARTITION BY series, season_no ORDER BY episode_no) AS b FROM numbers
)
SELECT series, season_no, CAST(b + 1 AS INTEGER) AS first_missing, CAST(episode_no - 1 AS INTEGER) AS last_missing
FROM gaps WHERE episode_no > b + 1"""
