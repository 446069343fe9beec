"""Who is who: player ids that never change, and namesakes told apart."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.names import norm_name
from courtcast.jobs.players import normed_rows
from courtcast.jobs.sql import NORMED_BOX_SCORES_CTE, norm_sql
from courtcast.operators.history import dense_ids
from courtcast.session import scratch_path
from courtcast.sources.tables import read_table

DICTIONARY_SCHEMA = "name string, player_id bigint, since date"


def read_dictionary(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    """The stored dictionary, or as it was after the batch of an earlier day."""
    stored = spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
    return stored if day is None else stored.where(F.col("since") <= F.lit(day))


def append_names(player_games: DataFrame, path: str) -> None:
    """Add the names of newly arrived rows to the dictionary at ``path``.

    Rows of each UTC day are one batch.  Names that are new in a batch get the
    next ids in sorted order, so one call for many days gives the same ids as one
    call for each.  Names that the dictionary has keep their ids.
    """
    spark = player_games.sparkSession
    spark.createDataFrame([], DICTIONARY_SCHEMA).write.mode("append").parquet(path)  # where there is none yet
    known = read_dictionary(spark, path)
    last = known.agg(F.max("player_id")).first()[0] or 0
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    arrived = player_games.where("name IS NOT NULL").groupBy(norm_name("name").alias("name")).agg(F.min(day).alias("since"))
    new = arrived.join(known, "name", "left_anti").select(F.struct("since", "name").alias("entry"))
    dense_ids(new, "entry", "place").select(
        "entry.name", (F.col("place") + last).cast("bigint").alias("player_id"), "entry.since"
    ).write.mode("append").parquet(path)


def stable_player_ids(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The dictionary of player ids after all arrivals so far have been added."""
    path = path or scratch_path(spark, "player-ids")
    append_names(read_table(spark, tables_dir, "player_games", ["name", "loaded_at"]), path)
    return read_dictionary(spark, path)


STABLE_PLAYER_IDS_SQL = f"""
WITH arrived AS (
  SELECT {norm_sql('name')} AS name, min(CAST(loaded_at AS DATE)) AS since
  FROM player_games WHERE name IS NOT NULL GROUP BY 1
)
SELECT name, row_number() OVER (ORDER BY since, name) AS player_id, since FROM arrived
"""


def stints(rows: DataFrame) -> DataFrame:
    """Each name's time with one team in one season: first and last date, games and most frequent position."""
    keys = ["name", "season", "team"]
    by_position = rows.groupBy(*keys, "position").agg(
        F.count("*").alias("n"), F.min("game_date").alias("first"), F.max("game_date").alias("last")
    )
    return by_position.groupBy(*keys).agg(
        F.min(F.struct(-F.col("n"), "position")).getField("position").alias("position"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"), F.sum("n").alias("games"),
    )


def tell_apart(stints: pd.DataFrame) -> pd.DataFrame:
    """Number the persons behind one name: stints that overlap belong to different ones.

    A stint goes to a person whose earlier ones have ended, if possible with the
    same position, then the same team, then the latest end.
    """
    stints = stints.sort_values(["first_date", "team", "season"])
    latest: list = []  # each person's latest stint
    persons = []
    for stint in stints.itertuples():
        free = [i for i, last in enumerate(latest) if last.last_date < stint.first_date]
        fit = lambda i: (latest[i].position == stint.position, latest[i].team == stint.team, latest[i].last_date, -i)
        person = max(free, key=fit, default=len(latest))
        latest[person:person + 1] = [stint]
        persons.append(person + 1)
    return stints.assign(person=persons)


def player_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person that each name's stints belong to.

    A name is one task's group by its stints, of which it has few, not by its box scores.
    """
    return stints(normed_rows(spark, tables_dir, drop_blank=True)).groupBy("name").applyInPandas(
        tell_apart, "name string, season int, team string, person int, position string, first_date int, last_date int, games bigint"
    )


# The longest chain of overlapping stints can't be stated simply, so this covers names without overlaps only.
SINGLE_IDENTITIES_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE},
stints AS (
  SELECT name, season, team, min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games
  FROM normed WHERE name <> '' GROUP BY ALL
),
checked AS (
  SELECT *, first_date <= max(last_date) OVER (
    PARTITION BY name ORDER BY first_date, team, season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clashes
  FROM stints
)
SELECT name, season, team, 1 AS person, first_date, last_date, games
FROM checked WHERE name NOT IN (SELECT name FROM checked WHERE clashes)
"""
