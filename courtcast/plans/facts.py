"""Files to player-game facts, and facts to model features.

``build_facts`` is one lazy plan: clean box scores plus the day's slate,
joined once to the union of both role views of regular-season games, then to
the opponent's season ratings, names resolved, cut off at the run date.

``build_features`` adds the panel history in one pass over a hash
partitioning by player name.  The order of steps is part of the meaning:
joins first (lags count only rows that survived them), then the cutoff, then
windows, then the filter that drops player-seasons without any score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_run_date, yyyymmdd_to_date
from courtcast.functions.names import full_name, norm_name
from courtcast.functions.scoring import fantasy_score
from courtcast.operators.cleaning import (
    available_slate,
    clean_box_scores,
    distinct_games,
    regular_season,
)
from courtcast.operators.history import HISTORY_STATS, lag_columns, trailing_means
from courtcast.operators.sequences import (
    DEFAULT_BLOCK_ROWS,
    DEFAULT_HOT_ROWS,
    sequence_windows,
)
from courtcast.operators.matchups import (
    MODEL_RATINGS,
    attach_games,
    attach_opponent_ratings,
    season_ratings,
)

FACT_STATS = HISTORY_STATS[:7] + [
    "minutes",
    "free_throws_attempted",
    "free_throws_made",
    "three_pointers_attempted",
    "three_pointers_made",
    "rebounds",
]

GAME_COLUMNS = [
    "site",
    "line",
    "total",
    "rest",
    "o_rest",
    "streak",
    "o_streak",
    "site_streak",
    "o_site_streak",
    "o_wins",
    "o_losses",
    "h_points",
    "o_points",
]

# Published column order of the fact table.
FACT_COLUMNS = (
    ["name", "team", "o_team", "date", "season", "is_slate"]
    + GAME_COLUMNS
    + ["margin", "game_total", "b2b", "o_b2b"]
    + [
        "points", "defensive_rebounds", "offensive_rebounds", "assists", "blocks", "turnovers",
        "steals", "minutes", "free_throws_attempted", "free_throws_made",
        "three_pointers_attempted", "three_pointers_made", "rebounds",
    ]
    + ["pace", "ast", "tov", "orr", "drr", "eff_fg_pct", "ts_pct", "def_eff", "sos"]
)

# Order of a player's rows: by date, the slate row before a played row of the
# same day (so its lags never hold that day's result), then team, then the
# source row id as the last tie-break.
def history_order() -> list:
    return [
        F.col("date").asc(),
        F.col("is_slate").desc(),
        F.col("team").asc(),
        F.col("log_id").asc_nulls_first(),
    ]


# What tells versions of a box score apart, beside its team and row id.
VERSION_COLUMNS = ["raw_name", "game_date", "loaded_at"]


def history_rows(player_games: DataFrame) -> DataFrame:
    """Clean box scores in the shape of fact rows (``is_slate`` false)."""
    return clean_box_scores(player_games).select(
        "log_id",
        "name",
        "team",
        "game_date",
        "season",
        F.lit(False).alias("is_slate"),
        "loaded_at",
        *FACT_STATS,
    )


def slate_rows(
    slate: DataFrame,
    teams: DataFrame,
    run_date: dt.date,
    season: int,
    stat_types: Mapping[str, str],
) -> DataFrame:
    """The run date's available slate as future rows with null outcomes."""
    day = int(run_date.strftime("%Y%m%d"))
    return available_slate(slate.filter(F.col("slate_date") == day), teams).select(
        F.lit(None).cast("bigint").alias("log_id"),
        full_name().alias("name"),
        "team",
        F.lit(day).alias("game_date"),
        F.lit(season).alias("season"),
        F.lit(True).alias("is_slate"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
        *[F.lit(None).cast(stat_types[s]).alias(s) for s in FACT_STATS],
    )


def build_facts(
    player_games: DataFrame,
    slate: DataFrame,
    teams: DataFrame,
    games: DataFrame,
    efficiency: DataFrame,
    strength: DataFrame,
    run_date: str | dt.date = "2016-12-09",
    season: int = 2016,
    cutoff: str | dt.date | None = None,
    aliases: Mapping[str, str] | None = None,
    keep_log_id: bool = False,
    keep_versions: bool = False,
    keep_lost: bool = False,
) -> DataFrame:
    """Player-game fact rows up to and including the cutoff.

    Every history or slate row meets one regular-season game from its side
    and the opponent's ratings; rows without either are dropped.  With
    ``keep_lost`` they stay, and ``lost_at`` says what they lack (``game`` or
    ``ratings``; ``kept`` for facts).  ``keep_versions`` adds the
    ``VERSION_COLUMNS``, null for slate rows.
    """
    run_day = parse_run_date(run_date)
    cut = parse_run_date(cutoff) if cutoff is not None else run_day
    cut_int = int(cut.strftime("%Y%m%d"))
    stat_types = {f.name: f.dataType.simpleString() for f in player_games.schema.fields}

    history = history_rows(player_games.filter(F.col("game_date") <= cut_int))
    rows = history.unionByName(slate_rows(slate, teams, run_day, season, stat_types))
    # Filters first so they reach the scan; repeated game rows are identical
    # copies, so filtering before removing them keeps the same games.
    sched = distinct_games(regular_season(games.filter(F.col("game_date") <= cut_int)))
    how = "left" if keep_lost else "inner"
    matched = attach_games(rows, sched, how=how)
    ratings = season_ratings(efficiency, strength).withColumn("_rated", F.lit(True))
    rated = attach_opponent_ratings(matched, ratings, [*MODEL_RATINGS, "_rated"], how=how)
    lost_at = F.when(F.col("site").isNull(), "game").when(F.col("_rated").isNull(), "ratings").otherwise("kept")
    versions = {"raw_name": F.col("name"), "game_date": F.col("game_date"), "loaded_at": F.col("loaded_at")}
    return rated.select(
        norm_name("name", aliases).alias("name"),
        "team",
        "o_team",
        yyyymmdd_to_date("game_date").alias("date"),
        "season",
        "is_slate",
        *GAME_COLUMNS,
        (F.col("h_points") - F.col("o_points")).alias("margin"),
        (F.col("h_points") + F.col("o_points")).alias("game_total"),
        (F.col("rest") == 0).alias("b2b"),
        (F.col("o_rest") == 0).alias("o_b2b"),
        *FACT_STATS,
        *MODEL_RATINGS,
        *(["log_id"] if keep_log_id else []),
        *([F.when(~F.col("is_slate"), versions[c]).alias(c) for c in VERSION_COLUMNS] if keep_versions else []),
        *([lost_at.alias("lost_at")] if keep_lost else []),
    )


def build_features(
    facts: DataFrame,
    depth: int = 5,
    span: int = 5,
    hot_rows: int = DEFAULT_HOT_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """History features for every fact row.

    Adds for each of the twelve stats its lags, trailing mean and season mean
    (all counting the row's own season through the cutoff), the rebound
    totals, the fantasy score and its season mean and deviation; then keeps
    only player-seasons with at least one score.
    """
    if "log_id" not in facts.columns:
        facts = facts.withColumn("log_id", F.lit(None).cast("bigint"))
    scored = facts.withColumn("fan_points", fantasy_score())
    season = {f"{s}_avg": F.avg(s) for s in HISTORY_STATS} | {
        "mean": F.avg("fan_points"), "sd": F.stddev_samp("fan_points"), "_scored": F.count("fan_points"),
    }

    def history(df: DataFrame, w) -> DataFrame:
        lagged = lag_columns(df, HISTORY_STATS, depth, window=w)
        return trailing_means(lagged, HISTORY_STATS, span, window=w)

    windowed = sequence_windows(
        scored, "name", history_order(), max(depth, span), history,
        hot_rows=hot_rows, block_rows=block_rows, within=["season"], totals=season,
    )
    return windowed.filter("_scored > 0").drop("_scored").withColumns(
        {
            "rebounds_avg": F.col("offensive_rebounds_avg") + F.col("defensive_rebounds_avg"),
            "rebounds_last5": F.col("offensive_rebounds_last5")
            + F.col("defensive_rebounds_last5"),
        }
    )


def feature_columns() -> list[str]:
    """The 105 model inputs, in the order the model sees them.

    Volatility, game context, opponent ratings, then per stat the trailing
    means, the season means and the lags.  The lag block lists three-point
    attempts before makes; the mean blocks list makes first.
    """
    lag_stats = HISTORY_STATS[:10] + ["three_pointers_attempted", "three_pointers_made"]
    return (
        ["sd"]
        + [
            "line",
            "total",
            "site_streak",
            "o_site_streak",
            "streak",
            "o_streak",
            "rest",
            "o_rest",
            "site",
            "o_wins",
            "o_losses",
        ]
        + MODEL_RATINGS
        + [s + "_last5" for s in HISTORY_STATS]
        + [s + "_avg" for s in HISTORY_STATS]
        + [f"{s}_lag{k}" for s in lag_stats for k in range(1, 6)]
    )


def training_split(features: DataFrame, cutoff: str | dt.date = "2016-12-09") -> DataFrame:
    """Label each feature row: ``train`` before the cutoff, ``project`` for
    slate rows on it, ``cutoff_day`` for played rows on it."""
    cut = F.lit(parse_run_date(cutoff))
    return features.withColumn(
        "role",
        F.when(F.col("date") < cut, F.lit("train"))
        .when((F.col("date") == cut) & F.col("is_slate"), F.lit("project"))
        .when(F.col("date") == cut, F.lit("cutoff_day")),
    )


def training_rows(features: DataFrame, cutoff: str | dt.date = "2016-12-09") -> DataFrame:
    """Rows strictly before the cutoff that carry outcomes."""
    cut = F.lit(parse_run_date(cutoff))
    return features.filter((F.col("date") < cut) & ~F.col("is_slate"))


