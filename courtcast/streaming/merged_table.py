"""A table in parts that micro-batches merge into.

Each batch reads the current version of the parts that it has rows for, merges
its rows and writes these parts anew into a folder of its own.  A commit then
names the new folders; readers take each part's latest one.  Other parts stay as
they are, and versions written earlier are never changed.

A batch replayed after a restart starts from the commits of earlier batches only,
so it gives the same parts again, whether or not its first attempt committed.  A
table therefore belongs to one stream and its checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "part string, path string, batch long, run string"


def part_paths(spark: SparkSession, target: str, before: int | None = None) -> dict[str, str]:
    """Folder of each part's latest version, or of the latest one before a batch.

    There is one entry per part, so choose parts whose number is bounded, such as
    months.
    """
    commits = spark.read.schema(COMMITS).parquet(f"{target}/commits")
    if before is not None:
        commits = commits.where(F.col("batch") < before)
    latest = commits.groupBy("part").agg(F.max_by("path", F.struct("batch", "run")).alias("path"))
    return {row.part: row.path for row in latest.collect()}


def merge_batch(
    batch: DataFrame, batch_id: int, target: str, part: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge one micro-batch into the table at ``target``.

    ``part`` is an SQL expression that says where a row belongs.  ``merge`` gets all rows of some parts, old
    and new, and returns those that stay; rows that replace each other must
    belong to one part.
    """
    spark = batch.sparkSession
    run = uuid.uuid4().hex[:12]
    part_name = F.expr(part).cast("string").alias("part")
    touched = [row.part for row in batch.select(part_name).distinct().collect()]
    current = part_paths(spark, target, before=batch_id) if batch_id else {}
    old = [current[p] for p in touched if p in current]
    rows = batch.unionByName(spark.read.schema(batch.schema).parquet(*old)) if old else batch
    folder = f"{target}/parts/batch={batch_id}-{run}"
    if touched:
        # Few files for a small part, several tasks for a large one.
        merge(rows).select("*", part_name).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
    commits = [(p, f"{folder}/part={p}", batch_id, run) for p in touched]
    spark.createDataFrame(commits, COMMITS).coalesce(1).write.mode("append").parquet(f"{target}/commits")


def read_merged(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The table as of the last committed batch; empty if no batch had rows."""
    paths = part_paths(spark, target)
    return spark.read.schema(schema).parquet(*paths.values()) if paths else spark.createDataFrame([], schema)
