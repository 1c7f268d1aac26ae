"""Queries over delivered match files (``match_lines``: file, line_no, line).

Match lines hold nine ``::``-separated fields.  Parsed matches are the lines
with at least nine fields, as written; shorter lines are rejected, with their
file and position, instead of stopping the job (except in ``parse_matches``,
which is the strict parser).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.fields import repair_utf8, strict_date
from ferry.operators.latest import keep_latest
from ferry.operators.profile import reconciliation, repeat_report
from ferry.operators.records import typed_matches
from ferry.operators.split import MATCH_DELIMITER, MATCH_FIELDS, rejected_lines, split_fields
from ferry.operators.standings import league_table
from ferry.plans.jobs import equals_filter, sql_over_view
from ferry.plans.keyed import KeyedTable
from ferry.session import new_work_dir
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Target
from ferry.sources.readers import read_table

DEFAULT_TEAM = "CD Montañera"
MATCH_VIEW = "matches"
HOME_TEAM_QUERY = "SELECT * FROM matches WHERE home_team = :team"


def match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered match lines: ``file``, ``line_no``, ``line``."""
    return read_table(spark, tables_dir, "match_lines").select("file", "line_no", "line")


def parsed_matches(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Lines with at least nine fields, split into the nine named string columns."""
    keep = ("file", "line_no") if keep_position else ()
    return split_fields(lines, MATCH_DELIMITER, MATCH_FIELDS, short="skip", keep=keep)


def rejected_match_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than nine fields: ``file``, ``line_no``, ``line``, ``n_fields``."""
    return rejected_lines(lines, MATCH_DELIMITER, len(MATCH_FIELDS))


def report_home_matches(
    spark: SparkSession, lines: DataFrame, team: str = DEFAULT_TEAM, rejected_dir: str | None = None
) -> DataFrame:
    """One team's home matches from a lines table, by parameterised SQL over the ``matches`` view.

    ``lines`` is any lines table (``file``, ``line_no``, ``line``): the stored
    one, or ``read_text_lines`` over a folder of delivered text files.  Short
    lines are written to ``rejected_dir`` (a fresh work folder by default) and
    the job carries on with the rest.
    """
    rejected_dir = rejected_dir or new_work_dir(spark, "rejected-match-lines")
    write(rejected_match_lines(lines), Target(rejected_dir, Format.PARQUET))
    return sql_over_view(spark, parsed_matches(lines), MATCH_VIEW, HOME_TEAM_QUERY, {"team": team})


def home_matches_report(
    spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM, rejected_dir: str | None = None
) -> DataFrame:
    """One team's home matches from the stored match lines (see ``report_home_matches``)."""
    return report_home_matches(spark, match_lines(spark, tables_dir), team, rejected_dir)


def parse_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All match lines as nine named strings; any line with fewer than nine fields fails the job."""
    return split_fields(match_lines(spark, tables_dir), MATCH_DELIMITER, MATCH_FIELDS, short="fail")


def matches_sql(
    spark: SparkSession, tables_dir: str, query: str = HOME_TEAM_QUERY, args: dict | None = None
) -> DataFrame:
    """Run ``query`` over the parsed matches registered as the view ``matches``."""
    args = {"team": DEFAULT_TEAM} if args is None and query == HOME_TEAM_QUERY else args
    return sql_over_view(spark, parsed_matches(match_lines(spark, tables_dir)), MATCH_VIEW, query, args)


def home_matches(spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Parsed matches whose home team is exactly ``team``."""
    return equals_filter(parsed_matches(match_lines(spark, tables_dir)), "home_team", team)


def team_matches(spark: SparkSession, tables_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Every parsed match ``team`` played, with ``side`` 'home' or 'away'."""
    parsed = parsed_matches(match_lines(spark, tables_dir))
    home = F.col("home_team") == F.lit(team)
    return parsed.where(home | (F.col("away_team") == F.lit(team))).withColumn(
        "side", F.when(home, F.lit("home")).otherwise(F.lit("away"))
    )


def quarantine_match_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the deliveries into a parsed table and a quarantine table; return the quarantine.

    Writes ``<out_dir>/parsed`` (nine string columns) and ``<out_dir>/quarantine``
    (file, line_no, line, n_fields) as Parquet and reads the quarantine back.
    """
    lines = match_lines(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "match-quarantine")
    write(parsed_matches(lines), Target(f"{out_dir}/parsed", Format.PARQUET))
    write(rejected_match_lines(lines), Target(f"{out_dir}/quarantine", Format.PARQUET))
    return spark.read.parquet(f"{out_dir}/quarantine")


def match_table_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed matches with integer keys and goals, a real date and the kickoff timestamp."""
    return typed_matches(parsed_matches(match_lines(spark, tables_dir)))


def distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct combination of the nine parsed fields."""
    return parsed_matches(match_lines(spark, tables_dir)).distinct()


def latest_matches(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every delivery into a table keyed by match_id; the last delivered line wins.

    Deliveries are ordered by (file name, line number).  Merging is
    associative, so all pending deliveries are merged into the keyed table in
    one grouped aggregate rather than one job per file; the table keeps each
    row's delivery position so that later merges stay correct.
    """
    table = KeyedTable(table_dir or new_work_dir(spark, "matches-by-id"), ["match_id"], ["file", "line_no"])
    incoming = parsed_matches(match_lines(spark, tables_dir), keep_position=True)
    version = (table.latest_version(spark) or 0) + 1
    return table.merge(spark, incoming, version).select(*MATCH_FIELDS)


def merged_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged deliveries as a plan (one row per match_id, last delivered line wins), not written."""
    incoming = parsed_matches(match_lines(spark, tables_dir), keep_position=True)
    return keep_latest(incoming, ["match_id"], ["file", "line_no"]).select(*MATCH_FIELDS)


def home_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct match_ids per exact home_team value, after merging re-deliveries."""
    merged = merged_matches(spark, tables_dir)
    return merged.groupBy("home_team").agg(F.count(F.lit(1)).alias("n_matches"))


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season and team over the merged matches with plain-digit scores."""
    return league_table(merged_matches(spark, tables_dir))


def matches_by_season(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed matches as Parquet with one ``season=<value>`` folder per season; read back.

    The rows go through a ``rebalance`` on season before the write: adaptive
    execution then hash-distributes them by season and splits any season
    larger than the advisory partition size into several writers (and merges
    small ones), so a season holding a large share of the rows is neither one
    task nor one huge file, and small seasons do not scatter into many tiny
    files.  A folder name can't hold an empty value, so an empty season comes back
    from Spark's folder for nulls; parsed fields are never null.
    """
    out_dir = out_dir or new_work_dir(spark, "matches-by-season")
    parsed = parsed_matches(match_lines(spark, tables_dir))
    write(parsed.hint("rebalance", "season"), Target(out_dir, Format.PARQUET, partition_by=("season",)))
    schema = ", ".join(f"{c} STRING" for c in MATCH_FIELDS)
    stored = spark.read.schema(schema).parquet(out_dir)
    return stored.withColumn("season", F.coalesce("season", F.lit(""))).select(*MATCH_FIELDS)


def match_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines in, rows out (nine or more fields) and rejected lines."""
    return reconciliation(match_lines(spark, tables_dir), MATCH_DELIMITER, len(MATCH_FIELDS))


def match_lines_to_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw match lines as plain text files and read them back, one row per line."""
    out_dir = out_dir or new_work_dir(spark, "match-text")
    lines = match_lines(spark, tables_dir).select(F.col("line").alias("value"))
    write(lines, Target(out_dir, Format.TEXT))
    return spark.read.text(out_dir)


# Expected-result SQL (DuckDB, over the ``match_lines`` table) stating what the queries
# above return.  Lists are 1-based and ``string_split`` splits on the literal
# delimiter, keeping empty fields, as Spark's split does here.
_PARSED_MATCHES_CTE = """
WITH split AS (SELECT file, line_no, string_split(line, '::') AS f FROM match_lines),
parsed AS (
  SELECT file, line_no, f[1] AS match_id, f[2] AS season, f[3] AS matchday, f[4] AS home_team,
         f[5] AS away_team, f[6] AS home_goals, f[7] AS away_goals, f[8] AS match_date, f[9] AS epoch_text
  FROM split WHERE len(f) >= 9
)"""
_NINE = "match_id, season, matchday, home_team, away_team, home_goals, away_goals, match_date, epoch_text"

HOME_MATCHES_SQL = _PARSED_MATCHES_CTE + f"""
SELECT {_NINE} FROM parsed WHERE home_team = 'CD Montañera'"""

TEAM_MATCHES_SQL = _PARSED_MATCHES_CTE + f"""
SELECT {_NINE}, CASE WHEN home_team = 'CD Montañera' THEN 'home' ELSE 'away' END AS side
FROM parsed WHERE home_team = 'CD Montañera' OR away_team = 'CD Montañera'"""

ALL_PARSED_MATCHES_SQL = _PARSED_MATCHES_CTE + f"""
SELECT {_NINE} FROM parsed"""

REJECTED_MATCH_LINES_SQL = """
SELECT file, line_no, line, CAST(len(string_split(line, '::')) AS INTEGER) AS n_fields
FROM match_lines WHERE len(string_split(line, '::')) < 9"""

TYPED_MATCHES_SQL = _PARSED_MATCHES_CTE + """
SELECT CASE WHEN regexp_full_match(match_id, '[0-9]+') THEN TRY_CAST(match_id AS BIGINT) END AS match_id,
       season,
       CASE WHEN regexp_full_match(matchday, '[0-9]+') THEN TRY_CAST(matchday AS INTEGER) END AS matchday,
       home_team, away_team,
       CASE WHEN regexp_full_match(home_goals, '[0-9]+') THEN TRY_CAST(home_goals AS INTEGER) END AS home_goals,
       CASE WHEN regexp_full_match(away_goals, '[0-9]+') THEN TRY_CAST(away_goals AS INTEGER) END AS away_goals,
       CASE WHEN regexp_full_match(match_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(match_date, '%d/%m/%Y') AS DATE) END AS match_date,
       CASE WHEN regexp_full_match(epoch_text, '[0-9]+\\.0') AND TRY_CAST(split_part(epoch_text, '.', 1) AS BIGINT) <= 9223372036854
            THEN to_timestamp(TRY_CAST(split_part(epoch_text, '.', 1) AS BIGINT)) END AS kickoff_ts
FROM parsed"""

DISTINCT_MATCHES_SQL = _PARSED_MATCHES_CTE + f"""
SELECT DISTINCT {_NINE} FROM parsed"""

_LATEST_MATCHES_CTE = _PARSED_MATCHES_CTE + f""",
latest AS (
  SELECT {_NINE} FROM parsed
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY file DESC, line_no DESC) = 1
)"""

LATEST_MATCHES_SQL = _LATEST_MATCHES_CTE + f"""
SELECT {_NINE} FROM latest"""

HOME_MATCH_COUNTS_SQL = _LATEST_MATCHES_CTE + """
SELECT home_team, count(*) AS n_matches FROM latest GROUP BY home_team"""

SEASON_STANDINGS_SQL = _LATEST_MATCHES_CTE + """,
scored AS (
  SELECT season, home_team, away_team, CAST(home_goals AS BIGINT) AS hg, CAST(away_goals AS BIGINT) AS ag
  FROM latest WHERE regexp_full_match(home_goals, '[0-9]+') AND regexp_full_match(away_goals, '[0-9]+')
),
sides AS (
  SELECT season, home_team AS team, hg AS gf, ag AS ga FROM scored
  UNION ALL
  SELECT season, away_team AS team, ag AS gf, hg AS ga FROM scored
)
SELECT season, team, count(*) AS played,
       sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS won,
       sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS drawn,
       sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS lost,
       sum(gf) AS goals_for, sum(ga) AS goals_against,
       3 * sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) + sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS points
FROM sides GROUP BY season, team"""

MATCH_FILE_RECONCILIATION_SQL = """
SELECT file, count(*) AS lines_in,
       count(*) FILTER (WHERE len(string_split(line, '::')) >= 9) AS rows_out,
       count(*) FILTER (WHERE len(string_split(line, '::')) < 9) AS rejected
FROM match_lines GROUP BY file"""

MATCH_LINES_TEXT_SQL = """
SELECT line AS value FROM match_lines"""


def match_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed match with the stadium and capacity of its home club from the club register.

    Club names are compared exactly after decoding the register's bytes as
    UTF-8; when several register rows share a name, the one with the smallest
    team_id counts, so a match is never repeated.  Matches whose home club is
    not registered keep null venue columns.
    """
    register = read_table(spark, tables_dir, "team_register").select(
        "team_id", repair_utf8("name").alias("name"), repair_utf8("stadium").alias("stadium"), "capacity"
    )
    venues = register.groupBy("name").agg(
        F.min_by(F.struct("stadium", "capacity"), F.col("team_id")).alias("v")
    ).select(F.col("name").alias("_club"), F.col("v.stadium").alias("stadium"), F.col("v.capacity").alias("capacity"))
    parsed = parsed_matches(match_lines(spark, tables_dir))
    joined = parsed.join(venues, parsed["home_team"] == venues["_club"], "left")
    return joined.select(*MATCH_FIELDS, "stadium", "capacity")


def late_match_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match lines whose date is earlier than a date already delivered in an earlier file.

    Files are taken in name order.  A file's watermark is the latest valid
    match date of all earlier files; a parsed line with a valid date before
    its file's watermark is late, by ``days_late`` days.  Watermarks need one
    row per file (the latest date of each file, then a running maximum over
    files).  That table is derived in the same job, so the join is left to
    adaptive execution, which broadcasts it once its measured size is known to
    be under the threshold and shuffles otherwise.
    """
    lines = parsed_matches(match_lines(spark, tables_dir), keep_position=True).select(
        "file", "line_no", "match_id", strict_date("match_date", "dd/MM/yyyy").alias("match_date")
    )
    per_file = lines.groupBy("file").agg(F.max("match_date").alias("_latest"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select(F.col("file").alias("_file"), F.max("_latest").over(earlier).alias("watermark"))
    joined = lines.join(marks, lines["file"] == marks["_file"], "inner")
    return joined.where(F.col("match_date") < F.col("watermark")).select(
        "file",
        "line_no",
        "match_id",
        "match_date",
        "watermark",
        F.datediff("watermark", "match_date").alias("days_late"),
    )


def delivery_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match file: lines in, lines repeating its own earlier lines, lines first sent in an earlier file."""
    return repeat_report(match_lines(spark, tables_dir))


DELIVERY_REPEATS_SQL = """
WITH firsts AS (SELECT line, min(file) AS first_file FROM match_lines WHERE line <> '' GROUP BY line),
per_file AS (
  SELECT m.file, m.line, count(*) AS c, any_value(f.first_file) AS first_file
  FROM match_lines m JOIN firsts f USING (line) GROUP BY m.file, m.line
)
SELECT t.file, t.lines_in,
       coalesce(sum(p.c - 1), 0) AS repeated_in_file,
       coalesce(sum(CASE WHEN p.file > p.first_file THEN p.c ELSE 0 END), 0) AS repeated_from_earlier
FROM (SELECT file, count(*) AS lines_in FROM match_lines GROUP BY file) t
LEFT JOIN per_file p ON p.file = t.file
GROUP BY t.file, t.lines_in"""

MATCH_VENUES_SQL = _PARSED_MATCHES_CTE + f""",
venues AS (
  SELECT decode(name) AS club, decode(stadium) AS stadium, capacity FROM team_register
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY team_id) = 1
)
SELECT {_NINE}, v.stadium, v.capacity FROM parsed p LEFT JOIN venues v ON p.home_team = v.club"""

LATE_MATCH_LINES_SQL = _PARSED_MATCHES_CTE + """,
dated AS (
  SELECT file, line_no, match_id,
         CASE WHEN regexp_full_match(match_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(match_date, '%d/%m/%Y') AS DATE) END AS match_date
  FROM parsed
),
marks AS (
  SELECT file, max(latest) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM (SELECT file, max(match_date) AS latest FROM dated GROUP BY file)
)
SELECT d.file, d.line_no, d.match_id, d.match_date, m.watermark, datediff('day', d.match_date, m.watermark) AS days_late
FROM dated d JOIN marks m USING (file) WHERE d.match_date < m.watermark"""
