"""Per-player jobs over clean box scores: history, splits, streaks and leaders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import yyyymmdd_to_date
from courtcast.functions.names import norm_name
from courtcast.functions.scoring import fantasy_score
from courtcast.jobs.sql import CLEAN_BOX_SCORES_CTE, NORMED_BOX_SCORES_CTE, score_sql
from courtcast.operators.cleaning import clean_box_scores
from courtcast.operators.history import dense_ids, lag_columns, trailing_means
from courtcast.operators.lookups import join_lookup
from courtcast.operators.sequences import (
    DEFAULT_BLOCK_ROWS,
    DEFAULT_HOT_ROWS,
    hot_keys,
    sequence_windows,
)
from courtcast.session import materialize
from courtcast.sources.tables import read_table

# The twelve stats in the order the per-season mean table lists them.
SEASON_MEAN_STATS = [
    "points",
    "defensive_rebounds",
    "offensive_rebounds",
    "assists",
    "blocks",
    "turnovers",
    "steals",
    "minutes",
    "free_throws_attempted",
    "free_throws_made",
    "three_pointers_attempted",
    "three_pointers_made",
]

# Source order of a player's box scores: date, then team, then row id.
BOX_SCORE_ORDER = ["game_date", "team", "log_id"]


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_box_scores(read_table(spark, tables_dir, "player_games"))


def normed_rows(
    spark: SparkSession,
    tables_dir: str,
    aliases: Mapping[str, str] | None = None,
    drop_blank: bool = False,
) -> DataFrame:
    """Clean box scores keyed by normalised name, with the fantasy score."""
    df = clean_rows(spark, tables_dir).withColumns(
        {"name": norm_name("name", aliases), "score": fantasy_score()}
    )
    return df.filter(F.col("name") != "") if drop_blank else df


def season_stat_means(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Mean of each of the twelve stats per player and season (nulls skipped)."""
    df = normed_rows(spark, tables_dir, aliases)
    return df.groupBy("name", "season").agg(
        F.count("*").alias("games"), *[F.avg(s).alias(f"{s}_avg") for s in SEASON_MEAN_STATS]
    )


SEASON_STAT_MEANS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, season, count(*) AS games,
       {", ".join(f"avg({s}) AS {s}_avg" for s in SEASON_MEAN_STATS)}
FROM normed GROUP BY name, season
"""


def score_volatility(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Mean and sample deviation of the fantasy score per player and season."""
    df = normed_rows(spark, tables_dir, aliases).filter(F.col("score").isNotNull())
    return df.groupBy("name", "season").agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
        F.stddev_samp("score").alias("sd"),
    )


SCORE_VOLATILITY_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, season, count(*) AS n, avg({score_sql()}) AS mean, stddev_samp({score_sql()}) AS sd
FROM normed WHERE {score_sql()} IS NOT NULL GROUP BY name, season
"""


def box_score_order() -> list:
    return [F.col(c).asc() for c in BOX_SCORE_ORDER]


def hot_names(spark: SparkSession, tables_dir: str, hot_rows: int, aliases=None) -> DataFrame:
    """Normalised names with more than ``hot_rows`` raw rows.

    Counted on the raw scan, which only over-counts, so every name that is
    hot after cleaning is listed; listing a few more costs nothing in
    correctness.
    """
    raw = read_table(spark, tables_dir, "player_games", ["name"]).filter(F.col("name").isNotNull())
    return hot_keys(raw.select(norm_name("name", aliases).alias("name")), "name", hot_rows)


def rows_to_scan(
    spark: SparkSession, tables_dir: str, stats: Sequence[str], hot: DataFrame, aliases=None
) -> DataFrame:
    """What a scan in source order needs of the clean box scores.

    Stored if there are ``hot`` names: their rows are read apart from the
    others, several times, and cleaning moves every row.
    """
    rows = normed_rows(spark, tables_dir, aliases).select("name", *BOX_SCORE_ORDER, *stats)
    return rows if hot.isEmpty() else materialize(rows)


def lag_features(
    spark: SparkSession,
    tables_dir: str,
    aliases=None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Points and minutes of each player's previous one to five games."""
    hot = hot_names(spark, tables_dir, hot_rows, aliases)
    df = rows_to_scan(spark, tables_dir, ["points", "minutes"], hot, aliases)
    lagged = sequence_windows(
        df, "name", box_score_order(), 5,
        lambda d, w: lag_columns(d, ["points", "minutes"], 5, window=w),
        hot=hot,
        block_rows=block_rows,
    )
    return lagged.select(
        "log_id",
        "name",
        *[f"points_lag{k}" for k in range(1, 6)],
        "minutes_lag1",
        "minutes_lag5",
    )


LAG_FEATURES_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT log_id, name,
  {", ".join(f"lag(points, {k}) OVER w AS points_lag{k}" for k in range(1, 6))},
  lag(minutes, 1) OVER w AS minutes_lag1, lag(minutes, 5) OVER w AS minutes_lag5
FROM normed WINDOW w AS (PARTITION BY name ORDER BY game_date, team, log_id)
"""


def trailing_means_job(
    spark: SparkSession,
    tables_dir: str,
    aliases=None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Mean of the previous five games' points, assists and minutes."""
    hot = hot_names(spark, tables_dir, hot_rows, aliases)
    df = rows_to_scan(spark, tables_dir, ["points", "assists", "minutes"], hot, aliases)
    means = sequence_windows(
        df, "name", box_score_order(), 5,
        lambda d, w: trailing_means(d, ["points", "assists", "minutes"], 5, window=w),
        hot=hot,
        block_rows=block_rows,
    )
    return means.select("log_id", "points_last5", "assists_last5", "minutes_last5")


TRAILING_MEANS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT log_id,
  avg(points) OVER w AS points_last5, avg(assists) OVER w AS assists_last5,
  avg(minutes) OVER w AS minutes_last5
FROM normed
WINDOW w AS (PARTITION BY name ORDER BY game_date, team, log_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def rebound_totals(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Season rebounds per game as offensive mean plus defensive mean."""
    df = normed_rows(spark, tables_dir, aliases)
    return df.groupBy("name", "season").agg(
        (F.avg("offensive_rebounds") + F.avg("defensive_rebounds")).alias("rebounds_avg")
    )


REBOUND_TOTALS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, season, avg(offensive_rebounds) + avg(defensive_rebounds) AS rebounds_avg
FROM normed GROUP BY name, season
"""


def entity_ids(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Dense 1-based id of every distinct normalised name, in sorted order."""
    return dense_ids(normed_rows(spark, tables_dir, aliases).select("name"))


ENTITY_IDS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, CAST(dense_rank() OVER (ORDER BY name COLLATE C) AS INTEGER) AS name_num
FROM (SELECT DISTINCT name FROM normed)
"""


def fantasy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fantasy score of each kept box score."""
    return clean_rows(spark, tables_dir).select("log_id", fantasy_score().alias("fan_points"))


FANTASY_SCORES_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}
SELECT log_id, {score_sql()} AS fan_points FROM clean
"""


def player_career_summary(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Career span, games, teams and per-game averages of each named player."""
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True)
    return df.groupBy("name").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.countDistinct("season").alias("seasons"),
        F.count("*").alias("games"),
        F.countDistinct("team").alias("teams"),
        F.avg("points").alias("points_avg"),
        F.avg("minutes").alias("minutes_avg"),
        F.avg("score").alias("score_avg"),
    )


PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(*) AS games, count(DISTINCT team) AS teams,
       avg(points) AS points_avg, avg(minutes) AS minutes_avg, avg({score_sql()}) AS score_avg
FROM normed WHERE name <> '' GROUP BY name
"""


def player_team_stints(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Maximal runs of consecutive games with one team, per player."""
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True)
    w = Window.partitionBy("name").orderBy("game_date", "log_id")
    changed = F.coalesce(F.lag("team").over(w) != F.col("team"), F.lit(True)).cast("int")
    numbered = df.withColumn("_new", changed).withColumn(
        "stint_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("name", "stint_no").agg(
        F.first("team").alias("team"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count("*").alias("games"),
    )


PLAYER_TEAM_STINTS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE},
c AS (
  SELECT *, CASE WHEN lag(team) OVER w = team THEN 0 ELSE 1 END AS _new
  FROM normed WHERE name <> '' WINDOW w AS (PARTITION BY name ORDER BY game_date, log_id)
), s AS (
  SELECT *, CAST(sum(_new) OVER (PARTITION BY name ORDER BY game_date, log_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stint_no
  FROM c
)
SELECT name, stint_no, any_value(team) AS team, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games
FROM s GROUP BY name, stint_no
"""


def consistency_rate(spark: SparkSession, tables_dir: str, threshold: float = 25.0, aliases=None) -> DataFrame:
    """Share of a player's scored games in a season reaching ``threshold``."""
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True).filter(F.col("score").isNotNull())
    agg = df.groupBy("name", "season").agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("score") >= threshold).alias("hits"),
    )
    return agg.withColumn("rate", F.col("hits") / F.col("scored"))


CONSISTENCY_RATE_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, season, count(*) AS scored, count(*) FILTER (WHERE {score_sql()} >= 25) AS hits,
       count(*) FILTER (WHERE {score_sql()} >= 25) / count(*) AS rate
FROM normed WHERE name <> '' AND {score_sql()} IS NOT NULL GROUP BY name, season
"""


def scoring_streaks(spark: SparkSession, tables_dir: str, min_points: int = 20, aliases=None) -> DataFrame:
    """Longest run and number of runs of games with at least ``min_points``."""
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True)
    hit = F.coalesce(F.col("points") >= min_points, F.lit(False))
    order = ["game_date", "log_id"]
    w_all = Window.partitionBy("name", "season").orderBy(*order)
    w_hit = Window.partitionBy("name", "season", "_hit").orderBy(*order)
    islands = (
        df.withColumn("_hit", hit)
        .withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_hit))
        .groupBy("name", "season", "_hit", "_island")
        .agg(F.count("*").alias("_len"))
    )
    return islands.groupBy("name", "season").agg(
        F.coalesce(F.max(F.when(F.col("_hit"), F.col("_len"))), F.lit(0)).cast("int").alias("longest"),
        F.count(F.when(F.col("_hit"), 1)).cast("int").alias("runs"),
    )


SCORING_STREAKS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE},
h AS (SELECT *, coalesce(points >= 20, false) AS _hit FROM normed WHERE name <> ''),
i AS (
  SELECT name, season, _hit,
    row_number() OVER (PARTITION BY name, season ORDER BY game_date, log_id)
    - row_number() OVER (PARTITION BY name, season, _hit ORDER BY game_date, log_id) AS _island
  FROM h
), l AS (SELECT name, season, _hit, _island, count(*) AS _len FROM i GROUP BY ALL)
SELECT name, season, CAST(coalesce(max(_len) FILTER (WHERE _hit), 0) AS INTEGER) AS longest,
       CAST(count(*) FILTER (WHERE _hit) AS INTEGER) AS runs
FROM l GROUP BY name, season
"""


def minutes_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each box score's share of its team's recorded minutes in the game.

    Team totals come from an aggregate (combined on the map side) and are
    joined back as a lookup of one row per team and date, so a team-day with
    a huge number of rows is never gathered into one task.
    """
    # The cleaned rows feed the totals, their size check and the join back:
    # store the four needed columns once rather than cleaning three times.
    df = materialize(clean_rows(spark, tables_dir).select("log_id", "team", "game_date", "minutes"))
    totals = df.groupBy("team", "game_date").agg(F.sum("minutes").alias("team_minutes"))
    return join_lookup(df, totals, ["team", "game_date"]).select(
        "log_id",
        "team_minutes",
        F.when(F.col("team_minutes") != 0, F.col("minutes") / F.col("team_minutes")).alias("share"),
    )


MINUTES_SHARE_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE},
t AS (SELECT *, sum(minutes) OVER (PARTITION BY team, game_date) AS team_minutes FROM clean)
SELECT log_id, team_minutes, CASE WHEN team_minutes <> 0 THEN minutes / team_minutes END AS share FROM t
"""


def approx_players_per_season(spark: SparkSession, tables_dir: str, aliases=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct named players per season and team."""
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True)
    return df.groupBy("season", "team").agg(
        F.approx_count_distinct("name", rsd).alias("players")
    )


EXACT_PLAYERS_PER_SEASON_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT season, team, count(DISTINCT name) AS players FROM normed WHERE name <> '' GROUP BY 1, 2
"""


def approx_score_percentiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: Sequence[float] = (0.1, 0.5, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate score percentiles per position and season (rank error 1/accuracy)."""
    df = clean_rows(spark, tables_dir).withColumn("score", fantasy_score()).filter(
        F.col("score").isNotNull()
    )
    q = df.groupBy("position", "season").agg(
        F.percentile_approx("score", list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("position", "season", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_scorers_by_date(spark: SparkSession, tables_dir: str, k: int = 10, aliases=None) -> DataFrame:
    """The ``k`` highest fantasy scores of each game date.

    Ranked in two steps: the top ``k`` within each (date, team) first, then
    the top ``k`` of those candidates per date, so no task sorts a whole
    day's rows.  Exact, because a date's top ``k`` are among its teams' top ``k``.
    """
    df = normed_rows(spark, tables_dir, aliases, drop_blank=True).filter(F.col("score").isNotNull())
    order = [F.col("score").desc(), F.col("name").asc(), F.col("log_id").asc()]
    local = df.withColumn(
        "_r", F.row_number().over(Window.partitionBy("game_date", "team").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("game_date").orderBy(*order))
    ).filter(F.col("rank") <= k)
    return ranked.select("game_date", F.col("rank").cast("int"), "log_id", "name", "score")


TOP_SCORERS_BY_DATE_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE},
r AS (
  SELECT game_date, log_id, name, {score_sql()} AS score,
         row_number() OVER (PARTITION BY game_date ORDER BY {score_sql()} DESC, name COLLATE C, log_id) AS rank
  FROM normed WHERE name <> '' AND {score_sql()} IS NOT NULL
)
SELECT game_date, CAST(rank AS INTEGER) AS rank, log_id, name, score FROM r WHERE rank <= 10
"""


def rolling_form_30_days(spark: SparkSession, tables_dir: str, days: int = 30, aliases=None) -> DataFrame:
    """Rows and mean score of each player's games in the ``days`` days before each game.

    Games are summed per name and date first, so the window over a name has one
    row per day of the calendar.
    """
    rows = materialize(
        normed_rows(spark, tables_dir, aliases, drop_blank=True).select("log_id", "name", "game_date", "score")
    )
    daily = rows.groupBy("name", "game_date").agg(
        F.count("*").alias("_rows"), F.count("score").alias("_scored"), F.sum("score").alias("_sum")
    )
    day = F.unix_date(yyyymmdd_to_date("game_date"))
    w = Window.partitionBy("name").orderBy(day).rangeBetween(-days, -1)
    before = daily.select(
        "name",
        "game_date",
        F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("n_window"),
        (F.sum("_sum").over(w) / F.nullif(F.sum("_scored").over(w), F.lit(0))).alias("form_30d"),
    )
    return rows.join(before, ["name", "game_date"]).select("log_id", "name", "n_window", "form_30d")


ROLLING_FORM_30_DAYS_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE},
d AS (SELECT *, strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS day FROM normed WHERE name <> '')
SELECT log_id, name, count(*) OVER w AS n_window, avg({score_sql()}) OVER w AS form_30d
FROM d WINDOW w AS (PARTITION BY name ORDER BY day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
"""


def team_game_box_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team totals of the main box-score stats per game, from player rows."""
    df = clean_rows(spark, tables_dir)
    return df.groupBy("team", "game_date").agg(
        F.count("*").alias("players"),
        F.sum("points").alias("points"),
        F.sum("rebounds").alias("rebounds"),
        F.sum("assists").alias("assists"),
        F.sum("turnovers").alias("turnovers"),
        F.sum("minutes").alias("minutes"),
    )


TEAM_GAME_BOX_TOTALS_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}
SELECT team, game_date, count(*) AS players, sum(points)::BIGINT AS points,
       sum(rebounds)::BIGINT AS rebounds, sum(assists)::BIGINT AS assists,
       sum(turnovers)::BIGINT AS turnovers, sum(minutes) AS minutes
FROM clean GROUP BY team, game_date
"""
