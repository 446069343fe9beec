"""Jobs that keep the past: box-score versions, and facts as they were known on a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.dates import yyyymmdd_to_date
from courtcast.operators.cleaning import box_score_versions, known_at
from courtcast.plans.facts import build_facts
from courtcast.session import scratch_path
from courtcast.sources.sinks import write_table
from courtcast.sources.tables import Tables


def write_versions(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write all versions of all box scores, by season; returns the stored table."""
    versions = box_score_versions(Tables(spark, tables_dir).player_games)
    write_table(versions, path, partition_by=["season"])
    return spark.read.schema(versions.schema).parquet(path)


def box_score_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every version of each box score with the time in which it was current."""
    return write_versions(spark, tables_dir, path or scratch_path(spark, "versions")).select(
        "log_id", "name", "team", yyyymmdd_to_date("game_date").alias("game_date"), "season", "minutes", "points",
        "version", "valid_from", "valid_to",
    )


BOX_SCORE_HISTORY_SQL = """
WITH rows AS (
  SELECT *, CASE WHEN trim(name, ' ') = '' THEN log_id END AS own
  FROM (SELECT DISTINCT * FROM player_games WHERE name IS NOT NULL)
)
SELECT log_id, name, team, strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE AS game_date, season, minutes, points,
       CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM rows
WINDOW w AS (PARTITION BY name, team, game_date, own ORDER BY loaded_at, log_id)
"""


def facts_as_known(
    spark: SparkSession, tables_dir: str, versions: DataFrame, time: dt.datetime, run_date: str | dt.date, season: int
) -> DataFrame:
    """The facts of a run date from box scores as they were at ``time``, without later rows and corrections."""
    t = Tables(spark, tables_dir)
    return build_facts(
        known_at(versions, time).select(t.player_games.columns), t.slate, t.teams, t.games, t.efficiency, t.strength,
        run_date=run_date, season=season,
    )
