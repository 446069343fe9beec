"""Per-entity history: lags, trailing means, season means and volatility.

Row-order history (lags, trailing means) is computed with window functions
over one partitioning of the entity key, so the dozens of derived columns
share a single shuffle; see ``sequences`` for keys too large for one task.
Whole-group statistics (season means, volatility) are aggregated and joined
back, which combines map-side and lets adaptive execution split a hot group.

Missing values follow the panel rules: a missing stat still occupies its
place among the previous five games, and a mean over no values is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import materialize

# The twelve box-score stats that get history features, in feature order.
HISTORY_STATS = [
    "points",
    "defensive_rebounds",
    "offensive_rebounds",
    "assists",
    "blocks",
    "steals",
    "turnovers",
    "minutes",
    "free_throws_attempted",
    "free_throws_made",
    "three_pointers_made",
    "three_pointers_attempted",
]


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def entity_window(key: Sequence[str], order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(*key).orderBy(*_cols(order))


def lag_columns(
    df: DataFrame,
    stats: Sequence[str],
    depth: int = 5,
    key: Sequence[str] = ("name",),
    order: Sequence[str | Column] = ("date",),
    suffix: str = "_lag{k}",
    window: Window | None = None,
) -> DataFrame:
    """``x_lag1`` .. ``x_lag{depth}``: the value k rows earlier for the entity."""
    w = window if window is not None else entity_window(key, order)
    return df.withColumns(
        {
            s + suffix.format(k=k): F.lag(s, k).over(w)
            for s in stats
            for k in range(1, depth + 1)
        }
    )


def trailing_means(
    df: DataFrame,
    stats: Sequence[str],
    span: int = 5,
    key: Sequence[str] = ("name",),
    order: Sequence[str | Column] = ("date",),
    suffix: str = "_last5",
    window: Window | None = None,
) -> DataFrame:
    """Mean of the non-null values among the previous ``span`` rows.

    The current row is excluded; a null still takes one of the places.
    """
    w = (window if window is not None else entity_window(key, order)).rowsBetween(-span, -1)
    return df.withColumns({s + suffix: F.avg(s).over(w) for s in stats})


def dense_ids(
    names: DataFrame,
    column: str = "name",
    id_column: str = "name_num",
) -> DataFrame:
    """1-based dense rank of the distinct values of ``column`` in sorted order.

    The distinct values are range-partitioned and sorted, so no single task
    sees them all.  Each partition's rows are numbered locally and shifted by
    the count of all earlier partitions, taken from a per-partition count
    table whose size is the number of partitions.
    """
    distinct = names.select(column).distinct()
    ordered = (
        distinct.repartitionByRange(column)
        .sortWithinPartitions(column)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    # Fix the partitioning and order once, so both uses below agree.
    ordered = materialize(ordered)
    counts = ordered.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_local").alias("_first")
    )
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(
            column,
            (F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .cast("int")
            .alias(id_column),
        )
    )
