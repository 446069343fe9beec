"""Suggestions for the list of name aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.names import norm_name
from courtcast.operators.cleaning import clean_box_scores, drop_blank_names, slate_with_names
from courtcast.sources.tables import read_table


def name_alias_candidates(spark: SparkSession, tables_dir: str, season: int = 2016, aliases=None) -> DataFrame:
    """The likeliest other spelling of each slate name that has no box score.

    Compared are the names in the team's box scores of ``season`` that no slate
    has, so a team's list is at most its squad.  The nearest by edit distance is
    suggested; names without candidates stay, with null.
    """
    teams = read_table(spark, tables_dir, "teams").select("team_code", "team")
    slate = drop_blank_names(slate_with_names(read_table(spark, tables_dir, "slate"), aliases))
    offered = slate.join(teams, "team_code").select("name", "team").distinct()
    scores = clean_box_scores(read_table(spark, tables_dir, "player_games"))
    played = drop_blank_names(scores.select(norm_name("name", aliases).alias("name"), "team", "season").distinct())
    unmatched = offered.join(played.select("name").distinct(), "name", "left_anti")
    candidates = (
        played.where(F.col("season") == season).select("name", "team").distinct()
        .join(slate.select("name").distinct(), "name", "left_anti")
        .withColumnRenamed("name", "candidate")
    )
    nearest = F.min(F.when(
        F.col("candidate").isNotNull(),
        F.struct(F.levenshtein("name", "candidate").alias("distance"), "candidate"),
    ))
    return (
        unmatched.join(candidates, "team", "left").groupBy("name", "team")
        .agg(F.count("candidate").alias("candidates"), nearest.alias("nearest"))
        .select("name", "team", "candidates", "nearest.candidate", "nearest.distance")
    )
