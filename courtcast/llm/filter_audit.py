"""How filters overlap: what each removes in every order in which they can run.

Which filters a document fails is a mask.  A mask alone decides what happens at
each step of each order, so it stands for one big integer: a row of wide fields,
one per order, step and counter, that hold 0 or 1.  Adding these integers counts
all documents at all steps at once.  Fields are 64 bits wide, so that no sum of
documents runs over into the next one.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize

FIELD = np.dtype("<u8")


@cache
def packed(filters: str, mask: int, marks: tuple[bool, ...]) -> int:
    """All counters of one document as one integer.

    Fields are ordered by order, step and counter: kept, removed, redundant,
    unique, then one per mark for marked documents that are removed.
    """
    steps = []
    for order in permutations(range(len(filters))):
        out = False
        for place in order:
            fails = bool(mask >> place & 1)
            removed = fails and not out
            redundant = fails and out
            out = out or fails
            steps.append([not out, removed, redundant, mask == 1 << place, *[removed and m for m in marks]])
    return int.from_bytes(np.array(steps, FIELD).tobytes(), "little")


def unpacked(total: int, filters: str, marks: list[str]) -> pd.DataFrame:
    """The counters of a sum of packed integers, one row for each order and step."""
    orders = ["".join(order) for order in permutations(filters)]
    names = ["kept", "removed", "redundant", "unique_fails", *marks]
    size = len(orders) * len(filters) * len(names)
    fields = np.frombuffer(total.to_bytes(size * FIELD.itemsize, "little"), FIELD).astype("int64")
    rows = pd.DataFrame(fields.reshape(-1, len(names)), columns=names)
    rows.insert(0, "filter_order", np.repeat(orders, len(filters)))
    rows.insert(1, "step", np.tile(np.arange(1, len(filters) + 1), len(orders)))
    letter = [order[step - 1] for order, step in zip(rows["filter_order"], rows["step"])]
    rows["shapley"] = rows.groupby(letter)["removed"].transform("sum")
    return rows


def failure_counts(
    df: DataFrame, failures: dict[str, Column], part: Column, marks: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents by part, marks and mask of failed filters: columns part, the marks, mask and documents.

    ``failures`` has the condition of each filter, from the lowest bit of the mask.
    The highest bit is one more filter, which every row fails but the first one
    with its text.  That is the row of smallest id, null ids last; equal ids are
    ordered by the other columns.  ``marks`` has an id, named like that of ``df``,
    and boolean columns; a document is marked if any row of its id is.  A null
    condition doesn't fail, a null text is an empty one, and parts are strings,
    with null as the empty string.

    Only counts of equal rows are shuffled, so a text with very many copies is no
    burden: the first row of each text is taken out of the counts, not marked.
    """
    names = [name for name in marks.columns if name != doc_id]
    marked = marks.groupBy(F.col(doc_id).alias("id")).agg(*[F.max(name).alias(name) for name in names])
    copy = 1 << len(failures)
    keys = ["part", *names, "mask"]
    rows = df.select(
        F.col(doc_id).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0)).alias("mask"),
    ).join(marked, "id", "left").fillna(False, names)
    equal = materialize(rows.groupBy("digest", *keys).agg(F.min("id").alias("id"), F.count("*").alias("documents")))
    first = equal.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *keys)).alias("first"))
    moved = F.explode(F.array(
        F.struct(F.col("first.mask").alias("mask"), F.lit(1).cast("long").alias("documents")),
        F.struct((F.col("first.mask") + copy).alias("mask"), F.lit(-1).cast("long").alias("documents")),
    ))
    return (
        equal.select("part", *names, (F.col("mask") + copy).alias("mask"), "documents")
        .union(first.select("first.part", *[f"first.{name}" for name in names], moved.alias("moved"))
               .select("part", *names, "moved.*"))
        .groupBy(keys).agg(F.sum("documents").alias("documents")).where("documents > 0")
    )


def filter_interactions(counts: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``counts`` comes from :func:`failure_counts`; ``filters`` has one letter for
    each bit of its masks, from the lowest.  Counters are documents: kept after
    the step, removed by it, redundant (fail its filter, but were removed
    before), unique_fails (fail its filter only) and, for each mark, marked ones
    removed by the step.  ``shapley`` sums what the step's filter removes over
    all orders.  An empty table gives no parts and no rows.

    A part has one row of ``counts`` for each mask and combination of marks, so
    its group is small whatever the number of documents.
    """
    counters = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(
            documents * packed(filters, mask, tuple(marked))
            for mask, documents, *marked in rows[["mask", "documents", *marks]].itertuples(index=False)
        )
        result = unpacked(int(total), filters, marks)
        result.insert(0, "part", rows["part"].iloc[0])
        return result

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counters)
    return counts.groupBy("part").applyInPandas(audit, schema)
