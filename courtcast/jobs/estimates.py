"""Expected score and spread of slate players, also of those with few games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.names import full_name, norm_name
from courtcast.jobs.players import normed_rows
from courtcast.jobs.sql import AVAILABLE_SLATE_CTE, NORMED_BOX_SCORES_CTE, norm_sql, score_sql
from courtcast.operators.cleaning import available_slate
from courtcast.session import materialize
from courtcast.sources.tables import Tables


def running_totals(scores: DataFrame, days: list[int]) -> DataFrame:
    """Number, sum and sum of squares of each name's earlier scores, by position and slate day.

    Scores are first summed between slate days, so that each name has at most one
    row a day before the totals run up.
    """
    slate_days = F.array(*map(F.lit, days))
    sums = scores.select(
        "name", "position", "score", F.array_min(F.filter(slate_days, lambda day: day > F.col("game_date"))).alias("slate_date")
    ).where("slate_date IS NOT NULL").groupBy("name", "position", "slate_date").agg(
        F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares")
    )
    every_day = sums.select("name", "position").distinct().select("*", F.explode(slate_days).alias("slate_date"))
    so_far = Window.partitionBy("name", "position").orderBy("slate_date")
    return every_day.join(sums, ["name", "position", "slate_date"], "left").select(
        "name", "position", "slate_date", *[F.sum(c).over(so_far).alias(c) for c in ("n", "total", "squares")]
    ).where("n > 0")


def newcomer_estimates(spark: SparkSession, tables_dir: str, season: int = 2016) -> DataFrame:
    """Expected fantasy score and spread of every available slate entry.

    A player's own mean and variance in the season so far are shrunk towards those
    of the position: the fewer games, and the less players differ in that
    position, the more the position counts.
    """
    t = Tables(spark, tables_dir)
    entries = available_slate(t.slate, t.teams).select("entry_id", norm_name(full_name()).alias("name"), "position", "slate_date")
    days = sorted(row[0] for row in t.slate.select("slate_date").distinct().collect())  # one a day
    scores = normed_rows(spark, tables_dir, drop_blank=True).where((F.col("season") == season) & F.col("score").isNotNull())
    totals = materialize(running_totals(scores, days))
    mean, off = F.col("total") / F.col("n"), F.greatest(F.col("squares") - F.col("total") ** 2 / F.col("n"), F.lit(0.0))
    within = F.try_divide(F.sum(off), F.sum("n") - F.count("*"))
    between = F.var_samp(mean) - within * F.avg(1 / F.col("n"))
    positions = totals.groupBy("slate_date", "position").agg(
        F.avg(mean).alias("usual"), within.alias("within"), F.when(between < 0, 0.0).otherwise(between).alias("between")
    )
    players = totals.groupBy("slate_date", "name").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).select(
        "slate_date", "name", "n", mean.alias("mean"), F.try_divide(off, F.col("n") - 1).alias("variance")
    )
    own = F.coalesce(F.try_divide(F.col("between"), F.col("between") + F.col("within") / F.col("n")), F.lit(0.0))
    blend = lambda mine, common: F.col("own") * F.col(mine) + (1 - F.col("own")) * F.col(common)
    return (
        entries.join(players, ["slate_date", "name"], "left").join(positions, ["slate_date", "position"], "left")
        .withColumn("own", own)
        .select(
            "entry_id", "name", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.when(F.col("own") == 0, F.col("usual")).otherwise(blend("mean", "usual")).alias("expected"),
            F.sqrt(F.when(F.col("n") >= 2, blend("variance", "within")).otherwise(F.col("within"))).alias("spread"),
        )
    )


NEWCOMER_ESTIMATES_SQL = f"""
WITH {NORMED_BOX_SCORES_CTE}, {AVAILABLE_SLATE_CTE},
entries AS (
  SELECT entry_id, {norm_sql("first_name || ' ' || last_name")} AS name, position, slate_date FROM avail
),
scores AS (
  SELECT name, position, game_date, {score_sql()} AS score
  FROM normed WHERE name <> '' AND season = 2016 AND {score_sql()} IS NOT NULL
),
past AS (
  SELECT d.slate_date, s.* FROM (SELECT DISTINCT slate_date FROM slate) d JOIN scores s ON s.game_date < d.slate_date
),
means AS (
  SELECT slate_date, position, name, count(*) AS n, avg(score) AS mean, var_pop(score) * count(*) AS off FROM past GROUP BY ALL
),
within AS (
  SELECT slate_date, position, avg(mean) AS M, sum(off) / nullif(sum(n) - count(*), 0) AS W,
         var_samp(mean) AS between_names, avg(1.0 / n) AS share
  FROM means GROUP BY ALL
),
positions AS (
  SELECT *, CASE WHEN between_names IS NOT NULL AND W IS NOT NULL THEN greatest(between_names - W * share, 0) END AS B FROM within
),
players AS (
  SELECT slate_date, name, count(*) AS n, avg(score) AS mine, var_samp(score) AS v FROM past GROUP BY ALL
),
joined AS (
  SELECT e.*, coalesce(p.n, 0) AS n, mine, v, M, W, coalesce(B / nullif(B + W / nullif(p.n, 0), 0), 0) AS own
  FROM entries e LEFT JOIN players p USING (slate_date, name) LEFT JOIN positions q USING (slate_date, position)
)
SELECT entry_id, name, position, n, CASE WHEN own = 0 THEN M ELSE own * mine + (1 - own) * M END AS expected,
       sqrt(CASE WHEN n < 2 THEN W ELSE own * v + (1 - own) * W END) AS spread
FROM joined
"""
