"""Projections for every delivered slate day, from delivered files alone.

Deliveries hold pieces of the source tables.  A box score or slate entry whose
game, ratings or history are missing stays; its features are missing then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import season_of_date, yyyymmdd_to_date
from courtcast.functions.names import full_name, norm_name
from courtcast.operators.cleaning import available_slate, clean_box_scores
from courtcast.operators.matchups import MODEL_RATINGS, attach_opponent_ratings
from courtcast.plans import training
from courtcast.plans.backtest import with_earlier_history, with_game_sides
from courtcast.plans.facts import FACT_STATS, GAME_COLUMNS
from courtcast.session import materialize

PROJECTION_SCHEMA = (
    "entry_id string, slate_date date, name string, team string, "
    + ", ".join(f"pred_{target} double" for target in training.TARGETS) + ", projected double"
)


def known_ratings(efficiency: DataFrame, strength: DataFrame) -> DataFrame:
    """Ratings per team and season, also where only one of the tables has them."""
    return efficiency.drop("city").join(strength.drop("city"), ["team", "season"], "full").select("team", "season", *MODEL_RATINGS)


def in_context(rows: DataFrame, games: DataFrame, ratings: DataFrame) -> DataFrame:
    """``rows`` (team, game_date) with date, season, game and the opponent's ratings of the season before."""
    date = yyyymmdd_to_date("game_date")
    season = F.coalesce(F.col("season") if "season" in rows.columns else F.lit(None), F.col("_side.season"), season_of_date(date))
    sided = with_game_sides(rows, games).select(
        *[c for c in rows.columns if c not in ("season", "game_date")], date.alias("date"), season.cast("int").alias("season"),
        "_side.o_team", *[f"_side.{c}" for c in GAME_COLUMNS],
    )
    return attach_opponent_ratings(sided, ratings, season_offset=-1, how="left")


def project_deliveries(tables: dict[str, DataFrame], model_dir: str) -> DataFrame:
    """Projections of all available slate entries in ``tables``, by table name.

    The models see box scores dated before the first slate day only, and are
    saved under ``model_dir``.  Each day is projected from the history before it.
    """
    entries = available_slate(tables["slate"], tables["teams"]).select(
        "entry_id", "team", norm_name(full_name()).alias("name"), F.col("slate_date").alias("game_date")
    )
    ratings = materialize(known_ratings(tables["efficiency"], tables["strength"]))
    asked = materialize(in_context(entries, tables["games"], ratings).dropna(subset=["date"]))
    played = materialize(in_context(
        clean_box_scores(tables["player_games"]).select(
            norm_name("name").alias("name"), "team", "game_date", "season", "log_id", *FACT_STATS
        ),
        tables["games"], ratings,
    ))
    first = asked.agg(F.min("date")).first()[0]
    if first is None:
        return asked.sparkSession.createDataFrame([], PROJECTION_SCHEMA)
    past = played.where(F.col("date") < F.lit(first))
    models = {t: fit["model"] for t, fit in training.fit_all(with_earlier_history(past, past), model_dir=model_dir).items()}
    players = played.join(asked.select("name").distinct(), "name", "left_semi")
    return training.project(
        with_earlier_history(asked, players), models, ["entry_id", "date", "name", "team"]
    ).withColumnRenamed("date", "slate_date")
