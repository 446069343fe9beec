"""Jobs that meet box scores with their games, opponents and slates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_run_date, yyyymmdd_to_date
from courtcast.functions.names import full_name, norm_name
from courtcast.functions.scoring import fantasy_score
from courtcast.jobs.players import clean_rows, normed_rows
from courtcast.jobs.sql import (
    AVAILABLE_SLATE_CTE,
    CLEAN_BOX_SCORES_CTE,
    DISTINCT_GAMES_CTE,
    GAME_SIDES_CTE,
    NORMED_BOX_SCORES_CTE,
    norm_sql,
    score_sql,
)
from courtcast.operators.cleaning import available_slate, distinct_games, regular_season
from courtcast.operators.matchups import (
    attach_games,
    attach_opponent_ratings,
    game_context,
    season_ratings,
)
from courtcast.session import materialize
from courtcast.sources.tables import read_table

GAME_SIDE_INPUT = [
    "game_id", "team", "o_team", "game_date", "season", "playoffs", "points", "o_points",
    "line", "total", "rest", "o_rest", "streak", "o_streak", "site_streak", "o_site_streak",
    "o_wins", "o_losses",
]


def regular_games(spark: SparkSession, tables_dir: str, columns=GAME_SIDE_INPUT) -> DataFrame:
    return distinct_games(regular_season(read_table(spark, tables_dir, "games", columns)))


def player_game_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each box score with its regular-season game seen from the player's side."""
    rows = clean_rows(spark, tables_dir).select("log_id", "team", "game_date", "season")
    return attach_games(rows, regular_games(spark, tables_dir)).select(
        "log_id", "team", "o_team", "game_id", "site", "line", "rest", "o_wins"
    )


PLAYER_GAME_SIDES_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {GAME_SIDES_CTE}
SELECT c.log_id, c.team, s.o_team, s.game_id, s.site, s.line, s.rest, s.o_wins
FROM clean c JOIN sides s ON c.team = s.team AND c.game_date = s.game_date AND c.season = s.season
"""

OPPONENT_RATING_COLUMNS = ["pace", "ast", "tov", "orr", "drr", "eff_fg_pct", "ts_pct", "def_eff", "sos"]


def opponent_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-game rows with the opponent's season ratings; unrated opponents drop out."""
    rows = clean_rows(spark, tables_dir).select("log_id", "team", "game_date", "season")
    sides = attach_games(rows, regular_games(spark, tables_dir))
    ratings = season_ratings(
        read_table(spark, tables_dir, "efficiency"), read_table(spark, tables_dir, "strength")
    )
    return attach_opponent_ratings(sides, ratings, OPPONENT_RATING_COLUMNS).select(
        "log_id", "o_team", "season", *OPPONENT_RATING_COLUMNS
    )


OPPONENT_RATINGS_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {GAME_SIDES_CTE},
r AS (SELECT e.team, e.season, pace, ast, tov, orr, drr, eff_fg_pct, ts_pct, def_eff, sos
      FROM efficiency e JOIN strength s ON e.team = s.team AND e.season = s.season)
SELECT c.log_id, s.o_team, c.season, pace, ast, tov, orr, drr, eff_fg_pct, ts_pct, def_eff, sos
FROM clean c JOIN sides s ON c.team = s.team AND c.game_date = s.game_date AND c.season = s.season
JOIN r ON r.team = s.o_team AND r.season = c.season
"""


def game_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, total and back-to-back flags of every distinct game."""
    g = distinct_games(
        read_table(spark, tables_dir, "games", ["game_id", "points", "o_points", "rest", "o_rest"])
    )
    return game_context(g).select("game_id", "margin", "game_total", "b2b", "o_b2b")


GAME_CONTEXT_SQL = f"""
WITH {DISTINCT_GAMES_CTE}
SELECT game_id, points - o_points AS margin, points + o_points AS game_total,
       rest = 0 AS b2b, o_rest = 0 AS o_b2b
FROM g
"""


def _named_sides(spark: SparkSession, tables_dir: str, aliases=None, drop_blank=True) -> DataFrame:
    rows = normed_rows(spark, tables_dir, aliases, drop_blank=drop_blank)
    return attach_games(rows, regular_games(spark, tables_dir, [
        "game_id", "team", "o_team", "game_date", "season", "playoffs", "line", "rest", "o_rest",
    ]))


def home_away_splits(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Games and mean fantasy score per player, season and site."""
    return _named_sides(spark, tables_dir, aliases).groupBy("name", "season", "site").agg(
        F.count("*").alias("games"), F.avg("score").alias("score_avg")
    )


HOME_AWAY_SPLITS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}, {GAME_SIDES_CTE}
SELECT n.name, n.season, s.site, count(*) AS games, avg({score_sql('n.')}) AS score_avg
FROM normed n JOIN sides s ON n.team = s.team AND n.game_date = s.game_date AND n.season = s.season
WHERE n.name <> '' GROUP BY 1, 2, 3
"""


def rest_splits(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Games and mean fantasy score on zero rest days against rested games."""
    sides = _named_sides(spark, tables_dir, aliases)
    own_rest = F.when(F.col("site") == 1, F.col("rest")).otherwise(F.col("o_rest"))
    return (
        sides.withColumn("_rest", own_rest)
        .filter(F.col("_rest").isNotNull())
        .groupBy("name", "season", (F.col("_rest") == 0).alias("b2b"))
        .agg(F.count("*").alias("games"), F.avg("score").alias("score_avg"))
    )


REST_SPLITS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}, {GAME_SIDES_CTE},
j AS (
  SELECT n.*, CASE WHEN s.site = 1 THEN s.rest ELSE s.o_rest END AS own_rest
  FROM normed n JOIN sides s ON n.team = s.team AND n.game_date = s.game_date AND n.season = s.season
  WHERE n.name <> ''
)
SELECT name, season, own_rest = 0 AS b2b, count(*) AS games, avg({score_sql()}) AS score_avg
FROM j WHERE own_rest IS NOT NULL GROUP BY 1, 2, 3
"""


def points_allowed_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fantasy points each defense allows per opposing position and season."""
    rows = clean_rows(spark, tables_dir).withColumn("score", fantasy_score())
    sides = attach_games(
        rows, regular_games(spark, tables_dir, ["game_id", "team", "o_team", "game_date", "season", "playoffs"])
    )
    return sides.groupBy(F.col("o_team").alias("defense"), "season", "position").agg(
        F.count("*").alias("player_games"),
        F.countDistinct("game_id").alias("games"),
        F.avg("score").alias("allowed_avg"),
    )


POINTS_ALLOWED_BY_POSITION_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {GAME_SIDES_CTE}
SELECT s.o_team AS defense, c.season, c.position, count(*) AS player_games,
       count(DISTINCT s.game_id) AS games, avg({score_sql('c.')}) AS allowed_avg
FROM clean c JOIN sides s ON c.team = s.team AND c.game_date = s.game_date AND c.season = s.season
GROUP BY 1, 2, 3
"""


def append_slate(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = "2016-12-09",
    season: int = 2016,
) -> DataFrame:
    """Box-score history plus the run date's available slate as future rows."""
    day = parse_run_date(run_date)
    day_int = int(day.strftime("%Y%m%d"))
    history = clean_rows(spark, tables_dir).select(
        "name", "team", yyyymmdd_to_date("game_date").alias("date"), "season",
        F.lit(False).alias("is_slate"), "points",
    )
    slate = read_table(spark, tables_dir, "slate").filter(F.col("slate_date") == day_int)
    future = available_slate(slate, read_table(spark, tables_dir, "teams")).select(
        full_name().alias("name"), "team", F.lit(day).alias("date"), F.lit(season).alias("season"),
        F.lit(True).alias("is_slate"), F.lit(None).cast("int").alias("points"),
    )
    return history.unionByName(future)


APPEND_SLATE_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {AVAILABLE_SLATE_CTE}
SELECT name, team, strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS date, season,
       false AS is_slate, points FROM clean
UNION ALL
SELECT first_name || ' ' || last_name, team, DATE '2016-12-09', 2016, true, CAST(NULL AS INTEGER)
FROM avail WHERE slate_date = 20161209
"""


def slate_value_rank(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` slate players by listed points per thousand salary, per date and position."""
    slate = read_table(
        spark, tables_dir, "slate", ["entry_id", "slate_date", "position", "fppg", "salary", "injury_indicator"]
    )
    avail = slate.dropDuplicates(["entry_id"]).filter(~F.col("injury_indicator").eqNullSafe("O"))
    value = F.col("fppg") / F.col("salary") * 1000
    w = Window.partitionBy("slate_date", "position").orderBy(F.col("value").desc(), F.col("entry_id"))
    return (
        avail.withColumn("value", value)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("slate_date", "position", F.col("rank").cast("int"), "entry_id", "value")
    )


SLATE_VALUE_RANK_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS _c FROM slate) WHERE _c = 1
    AND injury_indicator IS DISTINCT FROM 'O'
), r AS (
  SELECT slate_date, position, entry_id, fppg / salary * 1000 AS value,
         row_number() OVER (PARTITION BY slate_date, position ORDER BY fppg / salary * 1000 DESC, entry_id COLLATE C) AS rank
  FROM s
)
SELECT slate_date, position, CAST(rank AS INTEGER) AS rank, entry_id, value FROM r WHERE rank <= 5
"""


def slate_form(
    spark: SparkSession,
    tables_dir: str,
    form_games: int = 10,
    season: int = 2016,
    aliases=None,
) -> DataFrame:
    """Per available slate entry: season games and recent form before its date.

    Box scores are reduced per name and date first, to the ``form_games`` latest
    rows and the number of season games.  A name then has a few rows per day
    of the calendar, however many box scores share it (the blank name has a
    large part of all).  Slate entries join that timeline as marker rows,
    before any game of the same date, and running windows over it give the
    season games and the mean score of the last ``form_games`` games before
    each marker.
    """
    slate = read_table(spark, tables_dir, "slate")
    teams = read_table(spark, tables_dir, "teams", ["team_code", "team"])
    entries = available_slate(slate, teams).select(
        "entry_id", "salary", "fppg", F.col("slate_date").alias("day"),
        norm_name(full_name(), aliases).alias("name"),
    )
    history = materialize(
        clean_rows(spark, tables_dir)
        .select(
            norm_name("name", aliases).alias("name"), F.col("game_date").alias("day"),
            "log_id", "season", fantasy_score().alias("score"),
        )
        .join(entries.select("name").distinct(), "name", "left_semi")
    )
    latest = Window.partitionBy("name", "day").orderBy(F.desc("log_id"))
    games = (
        history.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") <= form_games)
        .select("name", "day", "log_id", "score", F.lit(1).alias("_game"))
    )
    counts = history.filter(F.col("season") == season).groupBy("name", "day").agg(
        F.count("*").alias("_season_rows")
    )
    timeline = entries.unionByName(games, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    order = [F.col("day"), F.col("entry_id").isNull(), F.col("log_id"), F.col("entry_id")]
    upto = Window.partitionBy("name").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = timeline.withColumns(
        {
            "_game_no": F.coalesce(F.sum("_game").over(upto), F.lit(0)),
            "season_games": F.coalesce(F.sum("_season_rows").over(upto), F.lit(0)),
        }
    )
    recent = Window.partitionBy("name").orderBy("_game_no").rangeBetween(-(form_games - 1), 0)
    return (
        numbered.withColumn("form", F.when(F.col("_game_no") > 0, F.avg("score").over(recent)))
        .filter(F.col("entry_id").isNotNull())
        .select("entry_id", "name", "salary", "fppg", "season_games", "form")
    )


def slate_history_match(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Whether each available slate player has current-season box scores before the slate."""
    return slate_form(spark, tables_dir, aliases=aliases).select(
        "entry_id", "name", "season_games", (F.col("season_games") > 0).alias("matched")
    )


SLATE_HISTORY_MATCH_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {AVAILABLE_SLATE_CTE},
e AS (SELECT entry_id, slate_date, {norm_sql("first_name || ' ' || last_name")} AS name FROM avail),
h AS (SELECT {norm_sql('name')} AS name, game_date FROM clean WHERE season = 2016)
SELECT e.entry_id, e.name, count(h.name) AS season_games, count(h.name) > 0 AS matched
FROM e LEFT JOIN h ON h.name = e.name AND h.game_date < e.slate_date
GROUP BY e.entry_id, e.name
"""


def salary_form_gap(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Listed average against the mean score of the last ten games before the slate."""
    return slate_form(spark, tables_dir, aliases=aliases).select(
        "entry_id", "salary", "fppg", "form", (F.col("fppg") - F.col("form")).alias("gap")
    )


SALARY_FORM_GAP_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {AVAILABLE_SLATE_CTE},
e AS (SELECT entry_id, salary, fppg, slate_date, {norm_sql("first_name || ' ' || last_name")} AS name FROM avail),
h AS (SELECT {norm_sql('name')} AS name, game_date, log_id, {score_sql()} AS score FROM clean),
r AS (
  SELECT e.entry_id, h.score,
         row_number() OVER (PARTITION BY e.entry_id ORDER BY h.game_date DESC, h.log_id DESC) AS k
  FROM e JOIN h ON h.name = e.name AND h.game_date < e.slate_date
), f AS (SELECT entry_id, avg(score) AS form FROM r WHERE k <= 10 GROUP BY 1)
SELECT e.entry_id, e.salary, e.fppg, f.form, e.fppg - f.form AS gap
FROM e LEFT JOIN f USING (entry_id)
"""
