"""Ingestion jobs: typed, deduplicated source tables and their quarantines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import yyyymmdd_to_date
from courtcast.functions.dates import iso_weekday, season_of_date
from courtcast.functions.names import full_name, norm_name
from courtcast.jobs.sql import (
    AVAILABLE_SLATE_CTE,
    CLEAN_BOX_SCORES_CTE,
    DISTINCT_GAMES_CTE,
    norm_sql,
)
from courtcast.operators.cleaning import (
    available_slate,
    clean_box_scores,
    distinct_games,
    quarantined_box_scores,
    slate_with_names,
)
from courtcast.operators.matchups import season_ratings, unmatched_ratings
from courtcast.session import scratch_path, table_path
from courtcast.sources.delivered import load_files
from courtcast.sources.schemas import GAMES
from courtcast.sources.sinks import write_and_reload, write_table
from courtcast.sources.tables import read_table

BOX_SCORE_COLUMNS = [
    "log_id", "name", "team", "position", "game_date", "season", "minutes", "points",
    "rebounds", "defensive_rebounds", "offensive_rebounds", "assists", "blocks", "turnovers",
    "steals", "free_throws_attempted", "free_throws_made", "three_pointers_attempted",
    "three_pointers_made", "field_goals_attempted", "field_goals_made", "personal_fouls",
    "plus_minus", "loaded_at",
]
GAME_COLUMNS = [f.name for f in GAMES.fields]


def ingest_player_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean box-score table, written partitioned by season.

    Each run writes a new folder below ``out_dir`` and lists it in ``runs``
    last, so runs can be repeated, and one that stopped leaves no trace there;
    the latest one listed holds the table.

    Null names go to a quarantine table beside it.  The output has one row
    per kept source row, ``game_date`` as a date, and is a fixed point:
    cleaning it again changes nothing.
    """
    raw = read_table(spark, tables_dir, "player_games")
    root = out_dir or scratch_path(spark, "box_scores")
    target = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    write_table(quarantined_box_scores(raw), f"{target}/quarantine")
    clean = clean_box_scores(raw, in_ranges=True).withColumn("game_date", yyyymmdd_to_date("game_date"))
    table = write_and_reload(
        spark, clean.select(*BOX_SCORE_COLUMNS), f"{target}/clean", "box_scores",
        partition_by=["season"],
    )
    run = spark.range(1).select(F.lit(target).alias("folder"), F.current_timestamp().alias("finished_at"))
    run.write.mode("append").parquet(f"{root.rstrip('/')}/runs")
    return table


INGEST_PLAYER_GAMES_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}
SELECT log_id, name, team, position, strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS game_date,
       season, minutes, points, rebounds, defensive_rebounds, offensive_rebounds, assists,
       blocks, turnovers, steals, free_throws_attempted, free_throws_made,
       three_pointers_attempted, three_pointers_made, field_goals_attempted, field_goals_made,
       personal_fouls, plus_minus, loaded_at
FROM clean
"""


def split_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) distinct games.

    A game is quarantined when a team meets itself or when one of its teams
    has another game on the same date.
    """
    g = distinct_games(games)
    sides = g.select("game_id", F.col("team").alias("side_team"), "game_date").unionByName(
        g.select("game_id", F.col("o_team").alias("side_team"), "game_date")
    )
    per_day = Window.partitionBy("side_team", "game_date")
    clashes = (
        sides.withColumn("_n", F.count("*").over(per_day))
        .filter(F.col("_n") > 1)
        .select("game_id")
        .distinct()
        .withColumn("_clash", F.lit(True))
    )
    flagged = g.join(clashes, "game_id", "left").withColumn(
        "reason",
        F.when(F.col("team") == F.col("o_team"), F.lit("same_team")).when(
            F.col("_clash"), F.lit("two_games_one_date")
        ),
    )
    valid = flagged.filter(F.col("reason").isNull()).select(*games.columns)
    bad = flagged.filter(F.col("reason").isNotNull()).select(*games.columns, "reason")
    return valid, bad


def ingest_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schedule and results, one row per game, written partitioned by season."""
    valid, bad = split_games(read_table(spark, tables_dir, "games"))
    target = out_dir or scratch_path(spark, "games")
    write_table(bad, f"{target}/quarantine")
    typed = valid.withColumn("game_date", yyyymmdd_to_date("game_date"))
    return write_and_reload(
        spark, typed.select(*GAME_COLUMNS), f"{target}/games", "games",
        partition_by=["season"],
    )


INGEST_GAMES_SQL = f"""
WITH {DISTINCT_GAMES_CTE}
SELECT game_id, team, o_team, strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS game_date,
       season, playoffs, points, o_points, line, total, rest, o_rest, streak, o_streak,
       site_streak, o_site_streak, o_wins, o_losses, overtime
FROM g
"""

SLATE_COLUMNS = [
    "entry_id",
    "position",
    "first_name",
    "last_name",
    "salary",
    "team_code",
    "opponent_code",
    "injury_indicator",
    "slate_date",
]


def ingest_slate(spark: SparkSession, tables_dir: str, out_dir: str | None = None, aliases=None) -> DataFrame:
    """Available slate players with nickname and normalised name, per slate date."""
    slate = read_table(spark, tables_dir, "slate", SLATE_COLUMNS)
    teams = read_table(spark, tables_dir, "teams", ["team_code", "team"])
    avail = slate_with_names(available_slate(slate, teams), aliases)
    out = avail.select(
        *SLATE_COLUMNS[:-1],
        yyyymmdd_to_date("slate_date").alias("slate_date"),
        "team",
        "name",
    )
    return write_and_reload(
        spark, out, out_dir, "slate", partition_by=["slate_date"]
    )


INGEST_SLATE_SQL = f"""
WITH {AVAILABLE_SLATE_CTE}
SELECT entry_id, position, first_name, last_name, salary, team_code, opponent_code,
       injury_indicator, strptime(CAST(slate_date AS VARCHAR), '%Y%m%d')::DATE AS slate_date,
       team, {norm_sql("first_name || ' ' || last_name")} AS name
FROM avail
"""

RATINGS_COLUMNS = [
    "team", "season", "pace", "ast", "tov", "orr", "drr", "rebr", "eff_fg_pct", "ts_pct",
    "off_eff", "def_eff", "rpi", "w", "l", "pct", "sos", "pwr", "pf", "pa", "ewl", "ewp",
]


def ingest_season_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Efficiency and strength ratings matched on exact (team, season).

    The team-seasons found in only one of the tables are written beside the
    ratings as ``unmatched``, so the loss at this join is visible.
    """
    eff = read_table(spark, tables_dir, "efficiency")
    sos = read_table(spark, tables_dir, "strength")
    target = out_dir or scratch_path(spark, "ratings")
    write_table(unmatched_ratings(eff, sos), f"{target}/unmatched")
    return write_and_reload(
        spark, season_ratings(eff, sos).select(*RATINGS_COLUMNS), f"{target}/ratings", "ratings"
    )


INGEST_SEASON_RATINGS_SQL = """
SELECT e.team, e.season, pace, ast, tov, orr, drr, rebr, eff_fg_pct, ts_pct, off_eff, def_eff,
       rpi, w, l, pct, sos, pwr, pf, pa, ewl, ewp
FROM efficiency e JOIN strength s ON e.team = s.team AND e.season = s.season
"""


def name_normalize(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Every distinct raw spelling of box scores and slates with its identity name."""
    pg = read_table(spark, tables_dir, "player_games", ["name"])
    slate = read_table(spark, tables_dir, "slate", ["first_name", "last_name"])
    raw = pg.filter(F.col("name").isNotNull()).select(F.col("name").alias("raw_name")).unionByName(
        slate.select(full_name().alias("raw_name"))
    )
    return raw.distinct().select("raw_name", norm_name("raw_name", aliases).alias("name"))


NAME_NORMALIZE_SQL = f"""
WITH raw AS (
  SELECT name AS raw_name FROM player_games WHERE name IS NOT NULL
  UNION
  SELECT first_name || ' ' || last_name FROM slate
)
SELECT raw_name, {norm_sql('raw_name')} AS name FROM raw
"""


def parse_game_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct yyyymmdd integers of box scores and games as calendar dates."""
    pg = read_table(spark, tables_dir, "player_games", ["game_date"])
    g = read_table(spark, tables_dir, "games", ["game_date"])
    days = pg.unionByName(g).distinct()
    d = yyyymmdd_to_date("game_date")
    return days.select(
        "game_date",
        d.alias("date"),
        season_of_date(d).alias("season_of_date"),
        iso_weekday(d).alias("weekday"),
    )


PARSE_GAME_DATES_SQL = """
WITH days AS (
  SELECT game_date FROM player_games UNION SELECT game_date FROM games
), parsed AS (
  SELECT game_date, try_strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS date FROM days
)
SELECT game_date, date,
       CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season_of_date,
       CAST(isodow(date) AS INTEGER) AS weekday
FROM parsed
"""


def available_slate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slate players not ruled out, with team nickname and full name."""
    slate = read_table(
        spark, tables_dir, "slate",
        ["entry_id", "slate_date", "first_name", "last_name", "team_code", "position",
         "salary", "injury_indicator"],
    )
    teams = read_table(spark, tables_dir, "teams", ["team_code", "team"])
    return available_slate(slate, teams).select(
        "entry_id",
        "slate_date",
        full_name().alias("full_name"),
        "team",
        "position",
        "salary",
        "injury_indicator",
    )


AVAILABLE_SLATE_SQL = f"""
WITH {AVAILABLE_SLATE_CTE}
SELECT entry_id, slate_date, first_name || ' ' || last_name AS full_name, team, position,
       salary, injury_indicator
FROM avail
"""


def regular_season_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games with ``playoffs = 0``; playoff and unknown games dropped."""
    g = read_table(
        spark, tables_dir, "games", ["game_id", "team", "o_team", "game_date", "season", "playoffs"]
    )
    return distinct_games(g).filter(F.col("playoffs") == 0)


REGULAR_SEASON_GAMES_SQL = f"""
WITH {DISTINCT_GAMES_CTE}
SELECT game_id, team, o_team, game_date, season, playoffs FROM g WHERE playoffs = 0
"""


def load_source_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed table per source from delivered CSV files, and a report of their columns."""
    files = spark.read.parquet(table_path(tables_dir, "source_files"))
    return load_files(files, out_dir or scratch_path(spark, "sources"))
