"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are projected on random lines, and each line keeps its vectors sorted.
A query opens a window around its own place on every line and widens all of
them step by step.  A vector that lies in enough windows has collided often
enough to be verified by its exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
COLLISIONS = 50  # windows of the 128 that a candidate has to lie in
VERIFIED_SHARE = 0.1  # widening stops when this share of a block was verified
LEAST_VERIFIED = 256  # rows of a block that are verified in any case
FIRST_WIDTH, WIDENING, STEPS = 0.7, 1.15, 6  # of windows to each side, for unit vectors
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of the ``k`` nearest rows found in one block for each query."""
    rows, asked = unit(vectors), unit(queries)
    lines = np.random.default_rng(0).standard_normal((vectors.shape[1], LINES))
    places = rows @ lines
    order = np.ascontiguousarray(np.argsort(places, axis=0).T)
    places = np.take_along_axis(places.T, order, axis=1)
    centres = asked @ lines
    wanted = max(k + 1, LEAST_VERIFIED, int(VERIFIED_SHARE * len(ids)))
    widths = [*(FIRST_WIDTH * WIDENING**i for i in range(STEPS)), np.inf]
    windows = np.array([
        [[np.searchsorted(line, c - w, "left"), np.searchsorted(line, c + w, "right")] for w in widths]
        for line, c in zip(places, centres.T, strict=True)
    ]).transpose(1, 3, 0, 2)  # by step, query, line and end
    found = []
    for q, query_id in enumerate(query_ids):
        hits = np.zeros(len(ids), np.int64)
        inner = np.repeat(windows[0, q, :, :1], 2, axis=1)
        for outer in windows[:, q]:
            fresh = [
                line[a:b]
                for line, (low, high), (was_low, was_high) in zip(order, outer.tolist(), inner.tolist(), strict=True)
                for a, b in ((low, was_low), (was_high, high))
                if a < b
            ]
            if fresh:
                hits += np.bincount(np.concatenate(fresh), minlength=len(ids))
            inner = outer
            near = np.flatnonzero(hits >= COLLISIONS)
            if len(near) >= min(wanted, len(ids)):
                break
        near = near[ids[near] != query_id]
        cosine = np.einsum("ij,j->i", rows[near], asked[q])
        best = np.lexsort((ids[near], -cosine))[:k]
        found += [(query_id, ids[near[i]], cosine[i]) for i in best]
    return found


def nearest(
    df: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``, by cosine.

    Returns query_id, rank (from 1), ``vec_id`` and score, nearest first and
    ties by smaller id.  A row with the query's own id is no candidate.  With
    fewer than ``k`` candidates, all are returned.

    Rows and queries are cut into blocks, and each pair of blocks is searched
    on its own.  Vectors that are null or zero or hold a null, NaN or infinite
    component take no part, nor do rows with a null id.  Of rows that repeat an
    id, one counts.  All vectors need the same length.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    rows, asked = clean(df), clean(queries)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(query_blocks))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id").drop_duplicates("id")
        part = part.sort_values("id").drop_duplicates("id")
        found = []
        if len(block) and len(part):
            found = search_block(
                block["id"].to_numpy(), np.stack(block["vector"]), part["id"].to_numpy(), np.stack(part["vector"]), k
            )
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    found = (
        rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
        .applyInPandas(search, "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(vec_id), "score"
    )
