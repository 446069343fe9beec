"""Ordered per-entity windows that stay balanced when one key is huge.

A lag or a trailing mean looks back a fixed number of rows in one entity's
order.  Spark evaluates such windows one entity per task, so a key holding a
large share of all rows -- the empty player name, say -- becomes a single
straggler task.

Keys above a row threshold are therefore scanned in blocks, with exact results:

1. Their rows are range-partitioned by key and order, so each partition is one
   block of consecutive rows, wherever a key or a date begins or ends.
2. A small table counts each key's rows per block.  It says which of the last
   rows of earlier blocks a block has to look back on; mostly these are the
   last ``depth`` rows of the block before it.
3. These boundary rows are handed on to the block as read-only copies, the
   window runs per key and block, and the copies are dropped.

Keys under the threshold keep the plain one-window-per-key plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators.lookups import join_lookup
from courtcast.session import materialize

Build = Callable[[DataFrame, Window], DataFrame]

# A career spans a few thousand games at most; a key far beyond that is a
# data artefact (such as the blank name) and gets the blocked plan.
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_BLOCK_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows, stored with their count ``_rows``."""
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return materialize(counts.filter((F.col("_rows") > threshold) & F.col(key).isNotNull()))


def handed_on(placed: DataFrame, key: str, depth: int) -> DataFrame:
    """Copies of the rows that each block needs from earlier ones, under that block's number.

    ``placed`` has rows numbered by ``_at`` within their ``_block``.  A block may
    hold fewer than ``depth`` rows of a key, so up to ``depth`` earlier blocks
    count.
    """
    by_block = Window.partitionBy(key).orderBy("_block")
    spans = (
        placed.groupBy(key, "_block").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
        .withColumn("_before", F.sum("_n").over(by_block) - F.col("_n"))
        .withColumn("_earlier", F.collect_list(F.struct("_block", "_first", "_before")).over(by_block.rowsBetween(-depth, -1)))
    )
    needed = spans.select(key, F.col("_block").alias("_to"), "_before", F.explode("_earlier").alias("e")).select(
        key, "_to", F.col("e._block").alias("_block"),
        # The key's last ``depth`` rows before the block start here.
        (F.col("e._first") + F.col("_before") - depth - F.col("e._before")).alias("_from"),
    )
    return placed.join(needed, [key, "_block"]).filter(F.col("_at") >= F.col("_from")).withColumn(
        "_block", F.col("_to")
    ).select(placed.columns)


def sequence_windows(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    depth: int,
    build: Build,
    hot_rows: int = DEFAULT_HOT_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    hot: DataFrame | None = None,
    within: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``build(df, window)`` with a window ordered by ``order`` per ``key``.

    ``build`` may only look back at most ``depth`` rows (lags, bounded row
    frames).  ``order`` must be a total order.  ``hot`` are the keys to scan in
    blocks of about ``block_rows`` rows, from ``hot_keys``.

    ``totals`` are aggregates over all rows that are equal in ``key`` and the
    columns ``within``.  They are added before ``build`` runs and share its
    shuffle, so the many columns that it adds are never moved.
    """
    totals = dict(totals or {})
    groups = [key, *within]
    hot = hot_keys(df, key, hot_rows) if hot is None else hot
    rows = hot.agg(F.sum("_rows")).first()[0]
    plain_window = Window.partitionBy(key).orderBy(*order)

    def whole_keys(part: DataFrame) -> DataFrame:
        if totals:
            over = Window.partitionBy(*groups)
            part = part.repartition(key).withColumns({c: e.over(over) for c, e in totals.items()})
        return build(part, plain_window)

    if not rows:
        return whole_keys(df)
    plain = whole_keys(df.join(hot, key, "left_anti"))
    busy = df.join(hot, key, "left_semi")
    if totals:
        busy = join_lookup(busy, busy.groupBy(*groups).agg(*[e.alias(c) for c, e in totals.items()]), groups, "left")
    placed = materialize(
        busy
        .repartitionByRange(-(-rows // block_rows), F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .select("*", F.spark_partition_id().alias("_block"), F.monotonically_increasing_id().alias("_at"))
    )
    both = placed.withColumn("_copy", F.lit(False)).unionByName(
        handed_on(placed, key, depth).withColumn("_copy", F.lit(True))
    )
    blocked = build(both, Window.partitionBy(key, "_block").orderBy("_at"))
    return plain.unionByName(blocked.filter(~F.col("_copy")).select(*plain.columns))


def prior_totals(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """Totals over each row's strictly earlier rows of the same key.

    Adds ``_prior_rows`` and, per value column v, ``_prior_n_v`` (non-null
    count), ``_prior_sum_v`` and ``_prior_sq_v`` (sum of squares).  The
    running totals are split in two: within a chunk of the leading order
    column (a window per key and chunk), and over whole earlier chunks (a
    running sum over the small per-chunk totals, joined back).  No task ever
    holds all of a key's rows, so a hot key costs no more than its chunks.
    """
    earlier = Window.partitionBy(*key, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def totals(over=None):
        agg = (lambda e: e.over(over)) if over is not None else (lambda e: e)
        cols = {"_rows": agg(F.count(F.lit(1)))}
        for v in values:
            cols[f"_n_{v}"] = agg(F.count(v))
            cols[f"_sum_{v}"] = agg(F.sum(F.col(v).cast("double")))
            cols[f"_sq_{v}"] = agg(F.sum(F.col(v).cast("double") * F.col(v).cast("double")))
        return cols

    names = list(totals().keys())
    within = df.withColumns({f"_in{c}": e for c, e in totals(earlier).items()})
    per_chunk = df.groupBy(*key, chunk).agg(*[e.alias(c) for c, e in totals().items()])
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = per_chunk.select(
        *key, chunk, *[F.sum(c).over(before).alias(f"_pre{c}") for c in names]
    )
    joined = within.join(chunk_prior, [*key, chunk])
    out = joined.withColumns(
        {
            f"_prior{c}": F.coalesce(F.col(f"_in{c}"), F.lit(0)) + F.coalesce(F.col(f"_pre{c}"), F.lit(0))
            for c in names
        }
    )
    return out.drop(*[f"_in{c}" for c in names], *[f"_pre{c}" for c in names])


def prior_mean(value: str) -> Column:
    n = F.col(f"_prior_n_{value}")
    return F.when(n > 0, F.col(f"_prior_sum_{value}") / n)


def prior_stddev(value: str) -> Column:
    """Sample deviation of the earlier non-null values; null under two values."""
    n = F.col(f"_prior_n_{value}")
    s, q = F.col(f"_prior_sum_{value}"), F.col(f"_prior_sq_{value}")
    var = (q - s * s / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
