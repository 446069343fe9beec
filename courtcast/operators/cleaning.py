"""Cleaning of raw source rows: repeats, late corrections and quarantine.

Box scores arrive as scraped.  About one row in a hundred is delivered twice,
another one in a hundred is later corrected under a new ``log_id``, and one
in ten has an empty name.  The clean table keeps, for every raw name, team
and date, the latest delivery; rows with an empty name cannot be matched to a
player, so each distinct one is kept as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.names import full_name, is_blank, norm_name

# Natural key of a box score, used to find later corrections of a row.
BOX_SCORE_KEY = ["name", "team", "game_date"]


def _version_group() -> list[Column]:
    """Rows that are versions of one box score.

    Named rows group on the natural key.  Blank names are not an identity,
    so each ``log_id`` is its own group; copies of a row share a ``log_id``.
    Grouping on all four keys also spreads the one hot blank name over
    many tasks instead of one.
    """
    return [
        F.col("name"),
        F.col("team"),
        F.col("game_date"),
        F.when(is_blank("name"), F.col("log_id")).alias("_blank_id"),
    ]


def _in_ranges(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows dealt out by ranges of date, team and name, and the columns that versions of one box score share.

    Versions stay together, so they can be compared without moving rows again,
    and a table written from here has a range of dates in each file.
    """
    ranges = ["game_date", "team", "name", "_blank_id"]
    rows = rows.withColumn("_blank_id", F.when(is_blank("name"), F.col("log_id")))
    return rows.repartitionByRange(*ranges), ranges


def _latest_first() -> list[Column]:
    return [F.col("loaded_at").desc_nulls_last(), F.col("log_id").desc_nulls_last()]


def clean_box_scores(player_games: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Drop null names, repeats and superseded versions of box scores.

    Among rows with the same non-blank raw name, team and game_date the one
    with the latest ``loaded_at`` wins, ties going to the larger ``log_id``.
    One window pass; columns keep their source types.  With ``in_ranges`` the
    result is ready to be written: each partition has a range of dates.
    """
    rows, group = player_games.filter(F.col("name").isNotNull()), _version_group()
    if in_ranges:
        rows, group = _in_ranges(rows)
    w = Window.partitionBy(*group).orderBy(*_latest_first())
    return (
        rows.withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .select(*player_games.columns)
    )


def box_score_versions(player_games: DataFrame) -> DataFrame:
    """All versions of each box score with version (from 1), valid_from and valid_to (null for the last).

    At any time, the rows whose span holds it are the clean box scores of what
    was loaded until then.  Each partition has a range of dates.
    """
    rows, group = _in_ranges(player_games.filter(F.col("name").isNotNull()))
    w = Window.partitionBy(*group).orderBy("loaded_at", "log_id")
    return rows.dropDuplicates([*group, "log_id"]).select(
        *player_games.columns,
        F.row_number().over(w).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )


def known_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The clean box scores as they were at a time (without a zone: UTC)."""
    micros = int((time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)).timestamp() * 1_000_000)
    at = F.timestamp_micros(F.lit(micros))
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop(
        "version", "valid_from", "valid_to"
    )


def quarantined_box_scores(player_games: DataFrame) -> DataFrame:
    """Rows that cannot enter the clean table, with the reason."""
    return player_games.filter(F.col("name").isNull()).withColumn(
        "reason", F.lit("null_name")
    )


def superseded_box_scores(player_games: DataFrame) -> DataFrame:
    """Versions of named box scores replaced by a later delivery.

    Returns each superseded row beside the kept row's ``log_id`` and points.
    """
    named = player_games.filter(F.col("name").isNotNull() & ~is_blank("name")).dropDuplicates(
        ["log_id"]
    )
    w = Window.partitionBy(*BOX_SCORE_KEY).orderBy(*_latest_first())
    ranked = named.withColumn("_version", F.row_number().over(w)).withColumn(
        "_kept_log_id", F.first("log_id").over(w)
    ).withColumn("_kept_points", F.first("points").over(w))
    return ranked.filter(F.col("_version") > 1)


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per ``game_id``; repeated deliveries are identical copies."""
    return games.dropDuplicates(["game_id"])


def regular_season(games: DataFrame) -> DataFrame:
    """Non-playoff games; a null playoff flag is not known to be regular."""
    return games.filter(F.col("playoffs") == 0)


def available_entries(slate: DataFrame) -> DataFrame:
    """Slate rows not ruled out.

    Only the exact flag ``O`` rules a player out; ``GTD``, empty and null stay.
    """
    return slate.dropDuplicates(["entry_id"]).filter(~F.col("injury_indicator").eqNullSafe("O"))


def available_slate(slate: DataFrame, teams: DataFrame) -> DataFrame:
    """Slate rows not ruled out, with the team nickname attached.

    Teams is a lookup of 30 rows per league; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    lookup = teams.select("team_code", "team")
    return available_entries(slate).join(lookup, "team_code")


def slate_with_names(slate: DataFrame, aliases=None) -> DataFrame:
    """Add ``full_name`` and the normalised ``name`` to slate rows."""
    return slate.withColumn("full_name", full_name()).withColumn(
        "name", norm_name("full_name", aliases)
    )


def drop_blank_names(df: DataFrame, column: str = "name") -> DataFrame:
    return df.filter(F.col(column) != F.lit(""))
