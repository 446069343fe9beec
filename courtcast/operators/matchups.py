"""Attach games and opponent ratings to player rows.

A game row is stored once, from the home side.  A player row meets its game
either as home or as visitor; instead of joining the player table twice
(once per role) we union the two role views of the much smaller game table
and join once on (team, date, season).  A team plays at most once per date,
so each player row matches at most one view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.lookups import join_lookup

RATING_COLUMNS = [
    "pace",
    "ast",
    "tov",
    "orr",
    "drr",
    "rebr",
    "eff_fg_pct",
    "ts_pct",
    "off_eff",
    "def_eff",
    "rpi",
    "w",
    "l",
    "pct",
    "sos",
    "pwr",
    "pf",
    "pa",
    "ewl",
    "ewp",
]

# Opponent ratings the model uses, in feature order.
MODEL_RATINGS = ["pace", "ast", "tov", "def_eff", "eff_fg_pct", "ts_pct", "sos", "orr", "drr"]


def game_sides(
    games: DataFrame,
    negate: Sequence[str] = ("line",),
) -> DataFrame:
    """Each game twice: from the home side (site 1) and the visitor side (site 0).

    On the visitor view ``team`` and ``o_team`` swap and the columns in
    ``negate`` change sign.  Every other column keeps the home view, as the
    feature set expects (rest, streaks and records stay the home side's).
    ``h_points`` is always the home score.
    """
    base = games.withColumnRenamed("points", "h_points")
    negate = [c for c in negate if c in base.columns]
    others = [c for c in base.columns if c not in ("team", "o_team", *negate)]
    home = base.select(
        F.col("team"),
        F.col("o_team"),
        F.lit(1).alias("site"),
        *[F.col(c) for c in negate],
        *others,
    )
    away = base.select(
        F.col("o_team").alias("team"),
        F.col("team").alias("o_team"),
        F.lit(0).alias("site"),
        *[(-F.col(c)).alias(c) for c in negate],
        *others,
    )
    return home.unionByName(away)


def attach_games(
    rows: DataFrame,
    games: DataFrame,
    keys: Sequence[str] = ("team", "game_date", "season"),
    how: str = "inner",
) -> DataFrame:
    """Join of player rows to the game seen from their side."""
    return rows.join(game_sides(games), list(keys), how)


def season_ratings(efficiency: DataFrame, strength: DataFrame) -> DataFrame:
    """Efficiency and schedule strength in one row per team and season.

    Inner join on the exact (team, season): team-seasons present in one
    table only (renamed or missing teams) are lost, see
    :func:`unmatched_ratings`.  ``city`` is not a key and is dropped.
    """
    return efficiency.drop("city").join(strength.drop("city"), ["team", "season"])


def unmatched_ratings(efficiency: DataFrame, strength: DataFrame) -> DataFrame:
    """Team-seasons found in only one ratings table, with the table name."""
    e = efficiency.select("team", "season").distinct()
    s = strength.select("team", "season").distinct()
    return e.join(s, ["team", "season"], "left_anti").withColumn(
        "only_in", F.lit("efficiency")
    ).unionByName(
        s.join(e, ["team", "season"], "left_anti").withColumn("only_in", F.lit("strength"))
    )


def attach_opponent_ratings(
    rows: DataFrame,
    ratings: DataFrame,
    columns: Sequence[str] = MODEL_RATINGS,
    season_offset: int = 0,
    how: str = "inner",
) -> DataFrame:
    """Join the opponent's season ratings by (o_team, season).

    ``season_offset=-1`` attaches the previous season's ratings instead,
    which were complete before any game of the current season was played.
    """
    r = ratings.select(
        F.col("team").alias("o_team"),
        (F.col("season") - season_offset).alias("season"),
        *columns,
    )
    return join_lookup(rows, r, ["o_team", "season"], how)


def game_context(games: DataFrame) -> DataFrame:
    """Margin and total of the home score, and back-to-back flags.

    Nulls propagate: an unplayed game has no margin, a null rest no flag.
    """
    return games.withColumns(
        {
            "margin": F.col("points") - F.col("o_points"),
            "game_total": F.col("points") + F.col("o_points"),
            "b2b": F.col("rest") == 0,
            "o_b2b": F.col("o_rest") == 0,
        }
    )
