"""Delivered CSV files, kept as text in a table, turned into typed tables."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize, scratch_path
from courtcast.sources.csv import normalize_headers
from courtcast.sources.schemas import SCHEMAS
from courtcast.sources.sinks import write_table

INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
MISSING = "NA"


def column_names(headers: list[str]) -> list[str]:
    """Safe names that don't depend on a column's place, as files order columns differently."""
    spelled = []
    for header in headers:
        if not any(c.isalnum() for c in header):  # such as +/-
            header = header.replace("+", " plus ").replace("-", " minus ").replace("%", " pct ").replace("/", " ")
        spelled.append(header if header.strip() else "blank")
    return normalize_headers(spelled)


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of each file: source, is_header and its fields by column name.

    ``files`` has columns source and content, a CSV text with a header row, which
    gives a row too, with null fields.  Fields that a record lacks are absent; all
    others are the exact text.  Fields beyond the header's belong to blank headers.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for source, content in zip(batch["source"], batch["content"], strict=True):
                lines = csv.reader(io.StringIO(content, newline=""))
                header, records = next(lines, []), [line for line in lines if line]
                beyond = max(map(len, records), default=0) - len(header)
                names = column_names(header + [""] * beyond)
                fields = [dict.fromkeys(names), *[dict(zip(names, line)) for line in records]]
                if names:
                    is_header = [True] + [False] * len(records)
                    yield pd.DataFrame({"source": source, "is_header": is_header, "fields": fields})

    return files.select("source", "content").mapInPandas(
        parse, "source string, is_header boolean, fields map<string,string>"
    )


def column_report(records: DataFrame) -> DataFrame:
    """Type, rows, missing and distinct values of each source's columns.

    A column is bigint or double if all its fields, other than empty ones and
    NA, are such numbers, and else string.  NA is missing, as are empty fields
    of number columns and columns that a file lacks.
    """
    values = (
        records.select("source", F.explode("fields").alias("column_name", "value"))
        .groupBy("source", "column_name", "value").agg(F.count("*").alias("n"))
    )
    value = F.col("value")
    filled = value.isNotNull() & ~value.isin("", MISSING)
    whole = value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()
    when = lambda condition, of: F.when(condition, of)
    columns = values.groupBy("source", "column_name").agg(
        F.coalesce(F.bool_and(when(filled, whole)), F.lit(False)).alias("whole"),
        F.coalesce(F.bool_and(when(filled, value.rlike(DECIMAL))), F.lit(False)).alias("decimal"),
        F.coalesce(F.sum(when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(when(value == "", F.col("n"))), F.lit(0)).alias("empty"),
        F.count_distinct(when(filled, value.try_cast("bigint"))).alias("integers"),
        F.count_distinct(when(filled, value.try_cast("double"))).alias("decimals"),
        F.count_if(value != MISSING).alias("texts"),
    )
    rows = records.groupBy("source").agg(F.count_if(~F.col("is_header")).alias("rows"))
    kind = F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").otherwise("string")
    by_kind = lambda *of: F.when(F.col("whole"), of[0]).when(F.col("decimal"), of[1]).otherwise(of[2])
    there = F.col("filled") + by_kind(F.lit(0), F.lit(0), F.col("empty"))
    return columns.join(rows, "source").select(
        "source", "column_name", kind.alias("type"), "rows", (F.col("rows") - there).alias("missing"),
        by_kind(F.col("integers"), F.col("decimals"), F.col("texts")).alias("distinct_values"),
    )


def typed(value: Column, kind: str) -> Column:
    return F.when(value != MISSING, value if kind == "string" else value.try_cast(kind))


def stored_records(files: DataFrame) -> DataFrame:
    """The records of all files, stored by source so that each source is read alone."""
    spark, records = files.sparkSession, file_records(files)
    path = write_table(records, scratch_path(spark, "records"), partition_by=["source"])
    return spark.read.schema(records.schema).parquet(path)


# Delivered columns that the library's tables name otherwise.
RENAMED = {
    "player_games": {"three_pointers_attempted": "c_3pa", "three_pointers_made": "c_3pm"},
    "slate": {"entry_id": "id", "team_code": "team", "opponent_code": "opponent"},
}
# What makes two records of a source the same one.
RECORD_KEYS = {
    "player_games": ["log_id"], "games": ["game_id"], "slate": ["entry_id"], "teams": ["team_code"],
    "efficiency": ["team", "season"], "strength": ["team", "season"],
}


def source_table(records: DataFrame, source: str) -> DataFrame:
    """The delivered records of one source as the table that the jobs read, each record once.

    Columns that weren't delivered are null.  Records without a key are left out.
    """
    renamed, of_source = RENAMED.get(source, {}), records.where((F.col("source") == source) & ~F.col("is_header"))
    field = lambda name: F.try_element_at("fields", F.lit(name))
    columns = {f.name: F.coalesce(field(f.name), field(renamed.get(f.name, f.name))) for f in SCHEMAS[source]}
    if source == "teams":
        # Two columns are called team; nicknames have small letters and codes don't.
        both = F.array(field("team"), field("team_2"))
        pick = lambda is_name: F.get(F.filter(both, lambda value: value.rlike("[a-z]") == is_name), F.lit(0))
        columns |= {"team": pick(True), "team_code": pick(False)}
    typed_columns = [typed(columns[f.name], f.dataType.simpleString()).alias(f.name) for f in SCHEMAS[source]]
    keys = RECORD_KEYS[source]
    return of_source.select(*typed_columns).dropna(subset=keys).dropDuplicates(keys)


def load_files(files: DataFrame, root: str) -> DataFrame:
    """Write one typed table per source below ``root``; returns the column report."""
    records = stored_records(files)
    report = materialize(column_report(records))
    columns: dict[str, list] = {}
    for row in report.orderBy("source", "column_name").collect():  # one row per column
        field = F.try_element_at("fields", F.lit(row["column_name"]))
        columns.setdefault(row["source"], []).append(typed(field, row["type"]).alias(row["column_name"]))
    for source, wanted in columns.items():
        of_source = records.where((F.col("source") == source) & ~F.col("is_header"))
        write_table(of_source.select(*wanted), f"{root.rstrip('/')}/{source}.parquet")
    return report
