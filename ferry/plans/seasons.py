"""Reports over the clean match table: every match once, typed, with both teams linked to the club register.

Team names arrive padded, re-cased or in another Unicode form. They are compared in
one form; since there are few names, however many matches, only the distinct ones are
brought to it.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ferry.functions.fields import digits_to_int, null_marker, repair_utf8, strict_date
from ferry.operators.asof import states_at
from ferry.operators.latest import keep_latest
from ferry.operators.records import APPEARANCE_FIELDS, typed_appearances
from ferry.operators.sequence import with_previous
from ferry.operators.spelling import nearest_names
from ferry.operators.split import DUMP_DELIMITER, MATCH_FIELDS, split_fields
from ferry.plans.dumps import dump_lines
from ferry.plans.jobs import read_back
from ferry.plans.matches import LATEST_MATCHES_SQL, match_lines, merged_matches, parsed_matches
from ferry.session import new_work_dir
from ferry.sinks.writers import write
from ferry.sources.formats import Format, Target
from ferry.sources.readers import read_table


@F.pandas_udf(StringType())
def one_form(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, lower-cased, without spaces at either end."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name).lower().strip(" "))


def link_clubs(names: DataFrame, register: DataFrame) -> DataFrame:
    """(name, team_id, club) for each of the distinct ``names``; both are null where no club fits.

    Of several register rows with the same name, the one with the lowest team_id counts.
    """
    clubs = register.select(one_form("name").alias("form"), F.struct("team_id", F.col("name").alias("club")).alias("of"))
    clubs = clubs.groupBy("form").agg(F.min("of").alias("of"))
    return names.toDF("name").withColumn("form", one_form("name")).join(clubs, "form", "left").select("name", "of.team_id", "of.club")


def canonical_matches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per match_id: its last delivered line, typed, with the clubs that played.

    Team names that fit no club are written to ``<out_dir>/unknown_teams``.
    """
    out_dir = out_dir or new_work_dir(spark, "canonical-matches")
    merged = merged_matches(spark, tables_dir)
    register = club_register(spark, tables_dir)
    names = merged.select(F.explode(F.array("home_team", "away_team"))).distinct()
    # Stored, so that Spark knows how small the table is when it joins it.
    write(link_clubs(names, register), Target(f"{out_dir}/teams", Format.PARQUET))
    teams = spark.read.parquet(f"{out_dir}/teams")
    write(teams.where("team_id is null").select("name"), Target(f"{out_dir}/unknown_teams", Format.PARQUET))
    home, away = (teams.toDF(f"{side}_team", f"{side}_team_id", f"{side}_club") for side in ("home", "away"))
    date = F.coalesce(strict_date("match_date", "dd/MM/yyyy"), strict_date("match_date", "yyyy-MM-dd"))
    return merged.join(home, "home_team", "left").join(away, "away_team", "left").select(
        "match_id",
        "season",
        digits_to_int("matchday").alias("matchday"),
        "home_team_id",
        F.coalesce("home_club", "home_team").alias("home_team"),
        "away_team_id",
        F.coalesce("away_club", "away_team").alias("away_team"),
        digits_to_int("home_goals").alias("home_goals"),
        digits_to_int("away_goals").alias("away_goals"),
        date.alias("match_date"),
    )


def suggest_clubs(matches: DataFrame, register: DataFrame) -> DataFrame:
    """Likely clubs for the team names in ``matches`` (home_team, away_team) that no club of the register has.

    One row per name and club at the smallest edit distance, up to 2; names without any have
    one row with nulls. Names are compared in one form, and ``matches`` counts those with the name on either side.
    ``register`` holds (team_id, name).
    """
    # Equal pairs of names are counted first, so the form of a name isn't made for each match.
    pairs = matches.groupBy("home_team", "away_team").count()
    sides = F.array_distinct(F.array(one_form("home_team"), one_form("away_team")))
    names = pairs.select(F.explode(sides).alias("name"), "count").where("name is not null").groupBy("name").agg(F.sum("count").alias("matches"))
    clubs = register.select(one_form("name").alias("known"), "team_id", F.col("name").alias("team"))
    unknown = names.join(clubs.select(F.col("known").alias("name")), "name", "left_anti")
    near = nearest_names(unknown.select("name"), clubs.select("known")).join(clubs, "known")
    return unknown.join(near, "name", "left").select("name", "matches", "team_id", "team", "distance")


def club_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(team_id, name) of all clubs, names as text."""
    return read_table(spark, tables_dir, "team_register").select("team_id", repair_utf8("name").alias("name"))


def club_results(matches: DataFrame) -> DataFrame:
    """Two rows per match that counts, one for each club: team_id, team, opponent_id, opponent, goals_for, goals_against.

    A match counts if both clubs and both scores are known and the clubs differ.
    """
    counted = matches.where("home_team_id != away_team_id and home_goals is not null and away_goals is not null")
    side = lambda us, them: F.struct(
        F.col(f"{us}_team_id").alias("team_id"),
        F.col(f"{us}_team").alias("team"),
        F.col(f"{them}_team_id").alias("opponent_id"),
        F.col(f"{them}_team").alias("opponent"),
        F.col(f"{us}_goals").cast("long").alias("goals_for"),
        F.col(f"{them}_goals").cast("long").alias("goals_against"),
    )
    sides = F.explode(F.array(side("home", "away"), side("away", "home"))).alias("r")
    return counted.select("season", "matchday", "match_date", sides).select("season", "matchday", "match_date", "r.*")


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every pair of clubs against each other over all seasons."""
    results = club_results(canonical_matches(spark, tables_dir)).where("team_id < opponent_id")
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    ours, theirs = F.col("goals_for"), F.col("goals_against")
    return results.groupBy(F.col("team_id").alias("team_a_id"), F.col("opponent_id").alias("team_b_id")).agg(
        F.min("team").alias("team_a"),
        F.min("opponent").alias("team_b"),
        F.count("*").alias("played"),
        count(ours > theirs).alias("wins_a"),
        count(ours == theirs).alias("draws"),
        count(ours < theirs).alias("wins_b"),
        F.sum(ours).alias("goals_a"),
        F.sum(theirs).alias("goals_b"),
        F.max("match_date").alias("last_played"),
    )


def standings_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league table after every matchday of every season, with each club's position.

    Matches are summed per club and matchday first; the running totals then cover one row
    per club and matchday, however many matches or copies of them there are.
    """
    results = club_results(canonical_matches(spark, tables_dir)).where("matchday is not null")
    points = F.when(F.col("goals_for") > F.col("goals_against"), 3).when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0)
    totals = ("played", "goals_for", "goals_against", "points")
    daily = results.groupBy("season", "matchday", "team_id", "team").agg(
        F.count("*").alias("played"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"), F.sum(points).alias("points")
    )
    days, clubs = daily.select("season", "matchday").distinct(), daily.select("season", "team_id", "team").distinct()
    every = days.join(clubs, "season").join(daily, ["season", "matchday", "team_id", "team"], "left")
    so_far = Window.partitionBy("season", "team_id").orderBy("matchday")
    table = every.select("season", "matchday", "team_id", "team", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals))
    ahead = Window.partitionBy("season", "matchday").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")
    )
    return table.withColumn("position", F.rank().over(ahead))


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every club per season by its results and the strength of its opponents.

    A rating is ``(1 + (won - lost) / 2 + sum of the opponents' ratings) / (2 + played)``.
    The clubs of a season form one system of linear equations. Its input is one row
    per pair of clubs, so a season's task grows with its clubs, not with its matches.
    """
    won = F.when(F.col("goals_for") > F.col("goals_against"), 1).when(F.col("goals_for") < F.col("goals_against"), -1).otherwise(0)
    pairs = club_results(canonical_matches(spark, tables_dir)).groupBy("season", "team_id", "team", "opponent_id").agg(
        F.count("*").alias("met"), F.sum(won).alias("balance")
    )

    def solve(season: pd.DataFrame) -> pd.DataFrame:
        clubs = season.groupby("team_id").agg(season=("season", "first"), team=("team", "first"), played=("met", "sum"), balance=("balance", "sum"))
        system = np.diag(2.0 + clubs["played"].to_numpy())
        system[clubs.index.get_indexer(season["team_id"]), clubs.index.get_indexer(season["opponent_id"])] -= season["met"].to_numpy()
        clubs["rating"] = np.linalg.solve(system, 1 + clubs["balance"].to_numpy() / 2)
        return clubs.reset_index()[["season", "team_id", "team", "played", "rating"]]

    return pairs.groupBy("season").applyInPandas(solve, "season string, team_id long, team string, played long, rating double")


def match_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each match, with the time span in which it was current.

    A version begins where a match's fields differ from those that the previous arrival
    left. Neighbouring states come from ``with_previous``, so a match that was delivered
    very often is still spread over several tasks.
    """
    log = read_table(spark, tables_dir, "file_deliveries").groupBy("file").agg(F.min("arrived_at").alias("valid_from"))
    arrived = parsed_matches(match_lines(spark, tables_dir), keep_position=True).join(log.where("valid_from is not null"), "file")
    states = keep_latest(arrived, ["match_id", "valid_from"], ["file", "line_no"])
    states = states.select("match_id", "valid_from", F.struct(*MATCH_FIELDS[1:]).alias("state"))
    compared = with_previous(states, ["match_id"], ["valid_from"], ["state"])
    versions = compared.where(~F.col("has_previous") | (F.col("state") != F.col("previous_state")))
    # In descending order, the previous version is the next one.
    reverse = versions.select("match_id", "valid_from", "state", (-F.unix_micros("valid_from")).alias("back"))
    dated = with_previous(reverse, ["match_id"], ["back"], ["valid_from"])
    return dated.select("match_id", "state.*", "valid_from", F.col("previous_valid_from").alias("valid_to"))


def appearances_as_of(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every appearance line with the match as it was known when the line's file arrived.

    Reports made at that time can be reproduced from it, since later corrections don't show.
    """
    log = read_table(spark, tables_dir, "file_deliveries").groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))
    lines = read_table(spark, tables_dir, "dump_lines").select("line_id", "file", "line")
    fields = split_fields(lines, DUMP_DELIMITER, APPEARANCE_FIELDS, short="skip", keep=("line_id", "file"))
    asked = fields.join(log, "file", "left").select(
        "line_id", *(null_marker(F.col(c)).alias(c) for c in ("appearance_id", "match_id")), "arrived_at"
    )
    known = ["home_team", "away_team", "home_goals", "away_goals", "match_date", "valid_from"]
    versions = match_version_history(spark, tables_dir).select("match_id", *known)
    # Stored, so that Spark can split the join where many lines ask about one match.
    target = Target(out_dir or new_work_dir(spark, "matches-as-of"), Format.PARQUET)
    write(states_at(asked, versions, ["match_id"], "arrived_at", "valid_from"), target)
    return asked.join(spark.read.parquet(target.path), ["match_id", "arrived_at"], "left").select(
        "line_id", "appearance_id", "match_id", "arrived_at", *(f"state.{c}" for c in known)
    )


def appearance_lists(appearances: DataFrame, match_ids: DataFrame) -> DataFrame:
    """(match_id, appearances) for each of the matches that has any, in ascending order of appearance_id.

    Appearances of unknown matches go first: many may share one unusable id, whose list could outgrow a task.
    """
    known = appearances.withColumn("match_id", F.col("of_match")).join(match_ids, "match_id", "left_semi")
    columns = [c for c in APPEARANCE_FIELDS if c != "match_id"]
    # The id comes first and is unique, so sorting the structs sorts by it.
    return known.groupBy("match_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("appearances"))


def match_sheets_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per match with its player appearances, as last delivered, read back."""
    fields = split_fields(dump_lines(spark, tables_dir), DUMP_DELIMITER, APPEARANCE_FIELDS, short="skip", keep=("file", "line_no"))
    fields = fields.withColumn("of_match", F.col("match_id"))
    typed = typed_appearances(fields, keep=("file", "line_no", "of_match")).where("appearance_id is not null")
    latest = keep_latest(typed, ["appearance_id"], ["file", "line_no"])
    sheets = appearance_lists(latest, parsed_matches(match_lines(spark, tables_dir)).select("match_id").distinct())
    matches = merged_matches(spark, tables_dir).join(sheets, "match_id", "left")
    documents = matches.select(*MATCH_FIELDS, F.coalesce("appearances", F.array().cast(sheets.schema["appearances"].dataType)).alias("appearances"))
    target = Target(out_dir or new_work_dir(spark, "match-sheets"), Format.JSON)
    write(documents, target)
    return read_back(spark, target, documents)


# Expected-result SQL (DuckDB, over the stored tables) for the reports above.
_CANONICAL_CTE = f"""
WITH latest AS ({LATEST_MATCHES_SQL}),
clubs AS (
  SELECT team_id, decode(name) AS club, trim(lower(nfc_normalize(decode(name))), ' ') AS form FROM team_register
  QUALIFY row_number() OVER (PARTITION BY trim(lower(nfc_normalize(decode(name))), ' ') ORDER BY team_id) = 1
),
canonical AS (
  SELECT match_id, season,
         CASE WHEN regexp_full_match(matchday, '[0-9]+') THEN TRY_CAST(matchday AS INTEGER) END AS matchday,
         h.team_id AS home_team_id, coalesce(h.club, home_team) AS home_team,
         a.team_id AS away_team_id, coalesce(a.club, away_team) AS away_team,
         CASE WHEN regexp_full_match(home_goals, '[0-9]+') THEN TRY_CAST(home_goals AS INTEGER) END AS home_goals,
         CASE WHEN regexp_full_match(away_goals, '[0-9]+') THEN TRY_CAST(away_goals AS INTEGER) END AS away_goals,
         CASE WHEN regexp_full_match(match_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(match_date, '%d/%m/%Y') AS DATE)
              WHEN regexp_full_match(match_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(match_date AS DATE) END AS match_date
  FROM latest
  LEFT JOIN clubs h ON h.form = trim(lower(nfc_normalize(home_team)), ' ')
  LEFT JOIN clubs a ON a.form = trim(lower(nfc_normalize(away_team)), ' ')
),
results AS (
  SELECT season, matchday, match_date, home_team_id AS id, home_team AS team, away_team_id AS other_id, away_team AS other,
         CAST(home_goals AS BIGINT) AS gf, CAST(away_goals AS BIGINT) AS ga
  FROM canonical WHERE home_team_id <> away_team_id AND home_goals IS NOT NULL AND away_goals IS NOT NULL
  UNION ALL
  SELECT season, matchday, match_date, away_team_id, away_team, home_team_id, home_team, away_goals, home_goals
  FROM canonical WHERE home_team_id <> away_team_id AND home_goals IS NOT NULL AND away_goals IS NOT NULL
)"""

CANONICAL_MATCHES_SQL = f"{_CANONICAL_CTE} SELECT * FROM canonical"

HEAD_TO_HEAD_SQL = f"""{_CANONICAL_CTE}
SELECT id AS team_a_id, other_id AS team_b_id, min(team) AS team_a, min(other) AS team_b, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS wins_a, count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS wins_b,
       sum(gf) AS goals_a, sum(ga) AS goals_b, max(match_date) AS last_played
FROM results WHERE id < other_id GROUP BY 1, 2"""

STANDINGS_BY_MATCHDAY_SQL = f"""{_CANONICAL_CTE},
days AS (SELECT DISTINCT season, matchday FROM results WHERE matchday IS NOT NULL),
clubs_of AS (SELECT DISTINCT season, id, team FROM results WHERE matchday IS NOT NULL),
standing AS (
  SELECT d.season, d.matchday, c.id AS team_id, c.team, count(r.id) AS played, coalesce(sum(r.gf), 0) AS goals_for,
         coalesce(sum(r.ga), 0) AS goals_against,
         coalesce(sum(CASE WHEN r.gf > r.ga THEN 3 WHEN r.gf = r.ga THEN 1 ELSE 0 END), 0) AS points
  FROM days d JOIN clubs_of c USING (season)
  LEFT JOIN results r ON r.season = d.season AND r.id = c.id AND r.matchday <= d.matchday
  GROUP BY 1, 2, 3, 4
)
SELECT *, rank() OVER (PARTITION BY season, matchday ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS position
FROM standing"""

_NINE = ", ".join(MATCH_FIELDS)
MATCH_VERSION_HISTORY_SQL = f"""
WITH log AS (SELECT file, min(arrived_at) AS valid_from FROM file_deliveries GROUP BY file),
parsed AS (SELECT file, line_no, string_split(line, '::') AS f FROM match_lines WHERE len(string_split(line, '::')) >= 9),
states AS (
  SELECT {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(MATCH_FIELDS, 1))}, valid_from FROM parsed JOIN log USING (file)
  QUALIFY row_number() OVER (PARTITION BY f[1], valid_from ORDER BY file DESC, line_no DESC) = 1
),
marked AS (
  SELECT *, lag([{_NINE}]) OVER (PARTITION BY match_id ORDER BY valid_from) IS DISTINCT FROM [{_NINE}] AS changed FROM states
)
SELECT {_NINE}, valid_from, lead(valid_from) OVER (PARTITION BY match_id ORDER BY valid_from) AS valid_to FROM marked WHERE changed"""


APPEARANCES_AS_OF_SQL = f"""
WITH versions AS ({MATCH_VERSION_HISTORY_SQL}),
log AS (SELECT file, min(arrived_at) AS arrived_at FROM file_deliveries GROUP BY file),
lines AS (SELECT line_id, file, string_split(line, chr(1)) AS f FROM dump_lines WHERE len(string_split(line, chr(1))) >= 11)
SELECT line_id, nullif(f[1], '\\N') AS appearance_id, nullif(f[2], '\\N') AS match_id, arrived_at,
       home_team, away_team, home_goals, away_goals, match_date, valid_from
FROM lines LEFT JOIN log USING (file)
LEFT JOIN versions v ON v.match_id = nullif(f[2], '\\N') AND valid_from <= arrived_at AND (valid_to IS NULL OR valid_to > arrived_at)"""
