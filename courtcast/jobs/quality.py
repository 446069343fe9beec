"""Data-quality jobs: rule checks, corrections, lateness, profiles, name conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import yyyymmdd_to_date
from courtcast.functions.names import full_name, norm_name
from courtcast.jobs.sql import (
    CLEAN_BOX_SCORES_CTE,
    DISTINCT_GAMES_CTE,
    NORMED_BOX_SCORES_CTE,
    norm_sql,
)
from courtcast.operators.cleaning import (
    clean_box_scores,
    distinct_games,
    superseded_box_scores,
)
from courtcast.sources.schemas import SCHEMAS
from courtcast.sources.sinks import write_and_reload
from courtcast.sources.tables import read_table

# Stats that can never be negative (plus_minus legitimately is).
NON_NEGATIVE_STATS = [
    "minutes", "points", "rebounds", "defensive_rebounds", "offensive_rebounds", "assists",
    "blocks", "steals", "turnovers", "free_throws_attempted", "free_throws_made",
    "three_pointers_attempted", "three_pointers_made", "field_goals_attempted",
    "field_goals_made", "personal_fouls",
]

MAX_MINUTES = 68.0


def _fails(cond) -> F.Column:
    """A rule fails only when all of its inputs are present."""
    return F.coalesce(cond, F.lit(False))


def box_score_rules() -> dict[str, F.Column]:
    """Accounting rules of a box score, each true when the row breaks it."""
    c = F.col
    return {
        "made_gt_attempted": _fails(c("free_throws_made") > c("free_throws_attempted"))
        | _fails(c("three_pointers_made") > c("three_pointers_attempted"))
        | _fails(c("field_goals_made") > c("field_goals_attempted")),
        "rebound_sum": _fails(
            c("rebounds") != c("offensive_rebounds") + c("defensive_rebounds")
        ),
        "negative": F.greatest(*[_fails(c(s) < 0) for s in NON_NEGATIVE_STATS]),
        "minutes_range": _fails((c("minutes") < 0) | (c("minutes") > MAX_MINUTES)),
        "null_name": c("name").isNull(),
        "three_gt_fg": _fails(c("three_pointers_attempted") > c("field_goals_attempted")),
    }


def box_score_violations(player_games: DataFrame) -> DataFrame:
    """One row per source row and broken rule; a map-only pass, no shuffle."""
    flags = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in box_score_rules().items()])
    )
    return player_games.select(
        "log_id", F.explode(flags).alias("rule"), "game_date", "team"
    )


def box_score_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of box-score rows that break accounting rules."""
    pg = read_table(spark, tables_dir, "player_games")
    return write_and_reload(spark, box_score_violations(pg), out_dir, "box_score_quarantine")


_NEG = " OR ".join(f"{s} < 0" for s in NON_NEGATIVE_STATS)
BOX_SCORE_VALIDATION_SQL = f"""
WITH flagged AS (
  SELECT log_id, game_date, team,
    coalesce(free_throws_made > free_throws_attempted, false)
      OR coalesce(three_pointers_made > three_pointers_attempted, false)
      OR coalesce(field_goals_made > field_goals_attempted, false) AS made_gt_attempted,
    coalesce(rebounds <> offensive_rebounds + defensive_rebounds, false) AS rebound_sum,
    coalesce({_NEG}, false) AS negative,
    coalesce(minutes < 0 OR minutes > 68, false) AS minutes_range,
    name IS NULL AS null_name,
    coalesce(three_pointers_attempted > field_goals_attempted, false) AS three_gt_fg
  FROM player_games
)
SELECT log_id, 'made_gt_attempted' AS rule, game_date, team FROM flagged WHERE made_gt_attempted
UNION ALL SELECT log_id, 'rebound_sum', game_date, team FROM flagged WHERE rebound_sum
UNION ALL SELECT log_id, 'negative', game_date, team FROM flagged WHERE negative
UNION ALL SELECT log_id, 'minutes_range', game_date, team FROM flagged WHERE minutes_range
UNION ALL SELECT log_id, 'null_name', game_date, team FROM flagged WHERE null_name
UNION ALL SELECT log_id, 'three_gt_fg', game_date, team FROM flagged WHERE three_gt_fg
"""


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded box-score versions beside the version that was kept."""
    pg = read_table(
        spark, tables_dir, "player_games", ["log_id", "name", "team", "game_date", "points", "loaded_at"]
    )
    return superseded_box_scores(pg).select(
        F.col("log_id").alias("old_log_id"),
        F.col("_kept_log_id").alias("new_log_id"),
        "name",
        "team",
        "game_date",
        F.col("points").alias("old_points"),
        F.col("_kept_points").alias("new_points"),
        (F.col("_kept_points") - F.col("points")).alias("points_delta"),
    )


CORRECTION_AUDIT_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS _c FROM player_games)
  WHERE _c = 1 AND name IS NOT NULL AND trim(name, ' ') <> ''
), r AS (
  SELECT *, row_number() OVER w AS _v, first_value(log_id) OVER w AS new_log_id,
         first_value(points) OVER w AS new_points
  FROM d WINDOW w AS (PARTITION BY name, team, game_date ORDER BY loaded_at DESC, log_id DESC)
)
SELECT log_id AS old_log_id, new_log_id, name, team, game_date, points AS old_points,
       new_points, new_points - points AS points_delta
FROM r WHERE _v > 1
"""


def delay_bucket(days: F.Column) -> F.Column:
    return (
        F.when(days < 2, F.lit("0-1"))
        .when(days < 10, F.lit("2-9"))
        .when(days < 30, F.lit("10-29"))
        .otherwise(F.lit("30+"))
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of box scores per season arriving within each delay bucket.

    Delay is counted in whole days from the game's midnight UTC, using epoch
    arithmetic so the session time zone does not matter.
    """
    pg = read_table(spark, tables_dir, "player_games", ["season", "game_date", "loaded_at"])
    delay = F.floor(
        (F.unix_seconds("loaded_at") - F.unix_date(yyyymmdd_to_date("game_date")) * 86400) / 86400
    )
    counts = pg.groupBy("season", delay_bucket(delay).alias("bucket")).agg(
        F.count("*").alias("rows")
    )
    return counts.withColumn(
        "share", F.col("rows") / F.sum("rows").over(Window.partitionBy("season"))
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT season, floor((epoch(loaded_at) - epoch(strptime(CAST(game_date AS VARCHAR), '%Y%m%d'))) / 86400) AS days
  FROM player_games
), b AS (
  SELECT season, CASE WHEN days < 2 THEN '0-1' WHEN days < 10 THEN '2-9'
                      WHEN days < 30 THEN '10-29' ELSE '30+' END AS bucket
  FROM d
)
SELECT season, bucket, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM b GROUP BY season, bucket
"""

PROFILED_TABLES = ["player_games", "games", "slate", "teams", "efficiency", "strength"]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    The table is unpivoted to (column, value) so that all columns are
    profiled by one shuffle with map-side pre-aggregation, instead of one
    distinct count per column.
    """
    def as_text(field) -> F.Column:
        col = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            # -0.0 and 0.0 are one value.
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col.cast("string")

    values = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value"))
                    for f in df.schema.fields
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    per_value = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        "distinct_values",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and distinct-value profile of every column of the six source tables."""
    out = None
    for name in PROFILED_TABLES:
        prof = null_profile(read_table(spark, tables_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _profile_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for f in SCHEMAS[t].fields:
            c = f.name
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
                f"(count(*) - count({c})) / count(*) AS null_share FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def _raw_spellings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pg = read_table(spark, tables_dir, "player_games", ["name", "team"]).filter(
        F.col("name").isNotNull()
    )
    slate = read_table(spark, tables_dir, "slate", ["first_name", "last_name"])
    spellings = pg.select(F.col("name").alias("raw")).unionByName(
        slate.select(full_name().alias("raw"))
    )
    return pg, spellings


def name_spelling_conflicts(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Normalised names reached from two or more distinct raw spellings."""
    pg, spellings = _raw_spellings(spark, tables_dir)
    per_name = (
        spellings.distinct()
        .withColumn("name", norm_name("raw", aliases))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.count("*").alias("spellings"))
        .filter(F.col("spellings") >= 2)
    )
    usage = (
        pg.withColumn("name", norm_name("name", aliases))
        .groupBy("name")
        .agg(F.count("*").alias("pg_rows"), F.countDistinct("team").alias("teams"))
    )
    return per_name.join(usage, "name", "left").select(
        "name",
        "spellings",
        F.coalesce("pg_rows", F.lit(0)).alias("pg_rows"),
        F.coalesce("teams", F.lit(0)).alias("teams"),
    )


NAME_SPELLING_CONFLICTS_SQL = f"""
WITH raw AS (
  SELECT name AS raw FROM player_games WHERE name IS NOT NULL
  UNION SELECT first_name || ' ' || last_name FROM slate
), n AS (
  SELECT {norm_sql('raw')} AS name, count(*) AS spellings FROM raw GROUP BY 1
), u AS (
  SELECT {norm_sql('name')} AS name, count(*) AS pg_rows, count(DISTINCT team) AS teams
  FROM player_games WHERE name IS NOT NULL GROUP BY 1
)
SELECT n.name, spellings, coalesce(pg_rows, 0) AS pg_rows, coalesce(teams, 0) AS teams
FROM n LEFT JOIN u USING (name) WHERE spellings >= 2 AND n.name <> ''
"""


def duplicate_player_dates(spark: SparkSession, tables_dir: str, aliases=None) -> DataFrame:
    """Normalised names with several kept box scores on one date."""
    clean = clean_box_scores(read_table(spark, tables_dir, "player_games"))
    return (
        clean.withColumn("name", norm_name("name", aliases))
        .filter(F.col("name") != "")
        .groupBy("name", "game_date")
        .agg(F.count("*").alias("rows"), F.countDistinct("team").alias("teams"))
        .filter(F.col("rows") >= 2)
    )


DUPLICATE_PLAYER_DATES_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}
SELECT name, game_date, count(*) AS rows, count(DISTINCT team) AS teams
FROM normed WHERE name <> '' GROUP BY name, game_date HAVING count(*) >= 2
"""


def reconcile_team_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team points summed from box scores against the game's score, per side."""
    clean = clean_box_scores(read_table(spark, tables_dir, "player_games"))
    box = clean.groupBy("team", "game_date").agg(F.sum("points").alias("box_points"))
    g = distinct_games(
        read_table(spark, tables_dir, "games", ["game_id", "team", "o_team", "game_date", "points", "o_points"])
    ).filter(F.col("points").isNotNull())
    sides = g.select(
        "game_id", F.lit("home").alias("side"), "team", "game_date", F.col("points").alias("game_points")
    ).unionByName(
        g.select(
            "game_id",
            F.lit("visitor").alias("side"),
            F.col("o_team").alias("team"),
            "game_date",
            F.col("o_points").alias("game_points"),
        )
    )
    return sides.join(box, ["team", "game_date"], "left").select(
        "game_id",
        "side",
        "team",
        "box_points",
        "game_points",
        (F.col("box_points") - F.col("game_points")).alias("diff"),
    )


RECONCILE_TEAM_POINTS_SQL = f"""
WITH {CLEAN_BOX_SCORES_CTE}, {DISTINCT_GAMES_CTE},
box AS (SELECT team, game_date, sum(points)::BIGINT AS box_points FROM clean GROUP BY 1, 2),
sides AS (
  SELECT game_id, 'home' AS side, team, game_date, points AS game_points FROM g WHERE points IS NOT NULL
  UNION ALL
  SELECT game_id, 'visitor', o_team, game_date, o_points FROM g WHERE points IS NOT NULL
)
SELECT game_id, side, team, box_points, game_points, box_points - game_points AS diff
FROM sides LEFT JOIN box USING (team, game_date)
"""


def ratings_join_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-seasons of regular-season games missing from a ratings table."""
    g = distinct_games(
        read_table(spark, tables_dir, "games", ["game_id", "team", "o_team", "season", "playoffs"])
    ).filter(F.col("playoffs") == 0)
    involved = (
        g.select("game_id", "team", "season")
        .unionByName(g.select("game_id", F.col("o_team").alias("team"), "season"))
        .groupBy("team", "season")
        .agg(F.countDistinct("game_id").alias("games"))
    )
    eff = read_table(spark, tables_dir, "efficiency", ["team", "season"]).distinct()
    sos = read_table(spark, tables_dir, "strength", ["team", "season"]).distinct()
    flagged = (
        involved.join(eff.withColumn("_e", F.lit(True)), ["team", "season"], "left")
        .join(sos.withColumn("_s", F.lit(True)), ["team", "season"], "left")
        .select(
            "team",
            "season",
            "games",
            F.col("_e").isNull().alias("missing_eff"),
            F.col("_s").isNull().alias("missing_str"),
        )
    )
    return flagged.filter(F.col("missing_eff") | F.col("missing_str"))


RATINGS_JOIN_LOSSES_SQL = f"""
WITH {DISTINCT_GAMES_CTE},
inv AS (
  SELECT team, season, count(DISTINCT game_id) AS games FROM (
    SELECT game_id, team, season FROM g WHERE playoffs = 0
    UNION ALL SELECT game_id, o_team, season FROM g WHERE playoffs = 0) GROUP BY 1, 2
)
SELECT team, season, games,
  NOT EXISTS (SELECT 1 FROM efficiency e WHERE e.team = inv.team AND e.season = inv.season) AS missing_eff,
  NOT EXISTS (SELECT 1 FROM strength s WHERE s.team = inv.team AND s.season = inv.season) AS missing_str
FROM inv
WHERE NOT EXISTS (SELECT 1 FROM efficiency e WHERE e.team = inv.team AND e.season = inv.season)
   OR NOT EXISTS (SELECT 1 FROM strength s WHERE s.team = inv.team AND s.season = inv.season)
"""


def rest_days(games: DataFrame) -> DataFrame:
    """Days of rest before each game and side, from the schedule itself."""
    g = distinct_games(games)
    sides = g.select(
        "game_id", F.lit("home").alias("side"), "team", "season", "game_date", F.col("rest").alias("given_rest")
    ).unionByName(
        g.select(
            "game_id",
            F.lit("visitor").alias("side"),
            F.col("o_team").alias("team"),
            "season",
            "game_date",
            F.col("o_rest").alias("given_rest"),
        )
    )
    day = yyyymmdd_to_date("game_date")
    w = Window.partitionBy("team", "season").orderBy("game_date")
    return sides.withColumn(
        "derived_rest", (F.datediff(day, F.lag(day).over(w)) - 1).cast("int")
    )


def rest_days_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed rest days against the given rest columns."""
    g = read_table(
        spark, tables_dir, "games", ["game_id", "team", "o_team", "game_date", "season", "rest", "o_rest"]
    )
    return rest_days(g).select(
        "game_id",
        "side",
        "derived_rest",
        "given_rest",
        (F.col("derived_rest") == F.col("given_rest")).alias("matches"),
    )


REST_DAYS_CHECK_SQL = f"""
WITH {DISTINCT_GAMES_CTE},
s AS (
  SELECT game_id, 'home' AS side, team, season, game_date, rest AS given_rest FROM g
  UNION ALL SELECT game_id, 'visitor', o_team, season, game_date, o_rest FROM g
), d AS (
  SELECT *, CAST(date_diff('day',
      lag(strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE) OVER (PARTITION BY team, season ORDER BY game_date),
      strptime(CAST(game_date AS VARCHAR), '%Y%m%d')::DATE) - 1 AS INTEGER) AS derived_rest
  FROM s
)
SELECT game_id, side, derived_rest, given_rest, derived_rest = given_rest AS matches FROM d
"""


def league_rating_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League means of efficiency ratings per season."""
    eff = read_table(spark, tables_dir, "efficiency", ["season", "pace", "tov", "off_eff", "def_eff"])
    return eff.groupBy("season").agg(
        F.count("*").alias("teams"),
        F.avg("pace").alias("pace"),
        F.avg("tov").alias("tov"),
        F.avg("off_eff").alias("off_eff"),
        F.avg("def_eff").alias("def_eff"),
    )


LEAGUE_RATING_TRENDS_SQL = """
SELECT season, count(*) AS teams, avg(pace) AS pace, avg(tov) AS tov, avg(off_eff) AS off_eff,
       avg(def_eff) AS def_eff
FROM efficiency GROUP BY season
"""

