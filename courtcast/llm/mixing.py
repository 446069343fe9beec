"""Mix sources of documents to target weights by pivotal rounding.

A source's target and size say how many copies of each of its documents the mix
should hold, as a fraction.  The whole part is taken at once.  The fractional
parts are settled in pairs: two documents trade expected words at random until
one of them is fully in or out, so a source's total never moves.  Each group of
documents ends with at most one open fraction; these meet in the next level of
a reduction tree, until one is left per source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096  # documents settled together; also the tree's fan-in
SETTLED = "id string, source string, size long, copies long, part double, draw double, place long"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """``sources`` (source, source_size) with each source's target in words.

    All sizes together are shared by weight; weights repeat over the sources in
    code-point order, null last.  A target stops at ``max_copies`` times the
    source's size, and the excess goes to the others by weight until none is
    above.  That leaves one level of words per weight for all open sources:
    sources fill up in the order of their room per weight.  The table has one
    row per source, so its windows are small.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights))
    rows = sources.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    full = F.col("room") <= level * F.col("weight")
    return (
        rows.select("source", "source_size", "weight", "room", level.alias("level"), full.alias("full"))
        .withColumn("open_level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source", "source_size",
            F.when(F.col("full"), F.col("room")).otherwise(F.col("open_level") * F.col("weight")).alias("target"),
        )
    )


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Trade the words of open documents in pairs until at most one is open.

    Long documents come first, so the one left open is short as a rule.
    """
    group = group.sort_values(["size", "draw", "id"], ascending=False, ignore_index=True)
    part, copies = group["part"].to_numpy(copy=True), group["copies"].to_numpy(copy=True)
    sizes, draws = group["size"].to_numpy(), group["draw"].to_numpy()
    held = -1
    for i in (part > 0).nonzero()[0]:
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        give = min(part[held] * a, (1 - part[i]) * b)  # words from the held document to this one
        take = min(part[i] * b, (1 - part[held]) * a)
        moved = give if draws[i] * (give + take) < take else -take
        part[held] -= moved / a
        part[i] += moved / b
        for k in (held, i):
            if part[k] < 1e-9 or part[k] > 1 - 1e-9:
                copies[k] += round(part[k])
                part[k] = 0
        held = held if part[held] else i if part[i] else -1
    return group.assign(part=part, copies=copies)


def mix_plan(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document a mix to target weights takes.

    Returns ``doc_id``, source, size (words), source_size, target (of its
    source, in words) and copies, at most ``max_copies``.  The words taken from
    a source differ from its target by less than one document.  Runs with the
    same rows and seed agree.

    A null text has no words; documents without words get the whole part of
    their source's copies, and none if the source has no words.  Rows that
    repeat an id within a source are one document.  A null source is a source.
    """
    sizes = (
        df.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("id", "source").agg(F.sum("size").alias("size"))
    )
    sizes = materialize(sizes)
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    )
    targets = source_targets(sources.drop("documents"), weights, max_copies)
    rates = materialize(
        targets.join(sources.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    )
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64(F.lit(seed), "id")
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    open_rows = (
        sizes.join(rates.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("rate", F.least(copies, F.lit(float(max_copies))))
        .select(
            F.col("id").cast("string").alias("id"), "source", "size",
            F.floor("rate").alias("copies"),
            F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0).alias("part"),
            (F.pmod(key, F.lit(2**53)) / float(2**53)).alias("draw"),
            F.pmod(F.xxhash64(F.lit(seed + 1), "id"), groups).alias("place"),
        )
    )
    most = rates.agg(F.max("documents")).first()[0] or 0
    levels = []
    while True:
        settled = materialize(open_rows.groupBy("source", "place").applyInPandas(settle, SETTLED))
        levels.append(settled.where("part = 0"))
        open_rows = settled.where("part > 0")
        most = -(-most // GROUP_ROWS)
        if most <= 1:
            break
        open_rows = open_rows.withColumn("place", F.floor(F.col("place") / GROUP_ROWS))
    last = open_rows.withColumn("copies", F.col("copies") + (F.col("draw") < F.col("part")).cast("long"))
    decided = last
    for level in levels:
        decided = decided.unionByName(level)
    kind = df.schema[doc_id].dataType
    return decided.join(rates.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").cast(kind).alias(doc_id), F.col("source").alias(source), "size", "source_size", "target", "copies"
    )


def mixed(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The rows of the mix: each row of ``df`` as often as ``mix_plan`` takes it."""
    plan = mix_plan(df, doc_id, text, source, **settings).where("copies > 0")
    plan = plan.select(F.col(doc_id).alias("id"), F.col(source).alias("s"), "copies")
    rows = df.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("source"))
    same = rows["id"].eqNullSafe(plan["id"]) & rows["source"].eqNullSafe(plan["s"])
    repeated = rows.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")
