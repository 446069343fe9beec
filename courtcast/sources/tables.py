"""Readers for the source tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.session import table_path
from courtcast.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one source table with its declared schema.

    ``columns`` selects a subset right at the scan, so only those Parquet
    column chunks are read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __call__(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, columns)

    @property
    def player_games(self) -> DataFrame:
        return self("player_games")

    @property
    def games(self) -> DataFrame:
        return self("games")

    @property
    def slate(self) -> DataFrame:
        return self("slate")

    @property
    def teams(self) -> DataFrame:
        return self("teams")

    @property
    def efficiency(self) -> DataFrame:
        return self("efficiency")

    @property
    def strength(self) -> DataFrame:
        return self("strength")
