"""CSV sources: header normalisation and typed reads.

Source files arrive as CSV with spreadsheet headers such as ``EFF FG%``,
``Injury Indicator`` or the pair ``team``/``Team``.  Spark's CSV reader would
keep such names (dots and spaces break column references; case-insensitive
resolution makes ``team``/``Team`` ambiguous), so headers are normalised by a
rule and the file is read positionally against a declared schema.
"""

from __future__ import annotations

import keyword
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in for a quoted empty field while reading (a control character that
# does not occur in the data).
EMPTY_MARK = "\u0000"

# Headers that are SQL keywords or otherwise unsafe once lower-cased.
RESERVED = {"to": "tov", "from": "from_", "select": "select_", "order": "order_", "group": "group_"}

# Headers of the source files, in file order, as published with the data.
SOURCE_HEADERS: dict[str, list[str]] = {
    "efficiency": [
        "city", "team", "PACE", "AST", "TO", "ORR", "DRR", "REBR", "EFF FG%", "TS%",
        "OFF EFF", "DEF EFF", "season",
    ],
    "strength": [
        "city", "team", "RPI", "W", "L", "PCT", "SOS", "PWR", "PF", "PA", "EWL", "EWP", "season",
    ],
    "slate": [
        "Id", "Position", "First Name", "Nickname", "Last Name", "FPPG", "Played", "Salary",
        "Game", "Team", "Opponent", "Injury Indicator", "Injury Details", "", "",
    ],
    "teams": ["city", "team", "Team"],
}

# Renames from the normalised header to this library's column names, where
# the source name is ambiguous or means something else here.
SOURCE_RENAMES: dict[str, dict[str, str]] = {
    "slate": {"id": "entry_id", "team": "team_code", "opponent": "opponent_code"},
    "teams": {"team_2": "team_code"},
}


def normalize_header(header: str) -> str:
    """One header to a safe lower-case identifier (collisions not handled)."""
    text = header.strip().lower().replace("%", " pct")
    text = re.sub(r"[^0-9a-z]+", "_", text).strip("_")
    if text and text[0].isdigit():
        text = "c_" + text
    if keyword.iskeyword(text):
        text = text + "_"
    return RESERVED.get(text, text)


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Safe, unique column names for a header row.

    Blank headers become ``_c<position>``; a name that collides with an
    earlier one (after lower-casing) gets ``_2``, ``_3``, ... appended.
    """
    out: list[str] = []
    seen: dict[str, int] = {}
    for i, header in enumerate(headers):
        name = normalize_header(header) or f"_c{i}"
        if name in seen:
            seen[name] += 1
            name = f"{name}_{seen[name]}"
        seen.setdefault(name, 1)
        out.append(name)
    return out


def source_columns(table: str) -> list[str]:
    """Library column names of a source file's columns, in file order."""
    renames = SOURCE_RENAMES.get(table, {})
    return [renames.get(c, c) for c in normalize_headers(SOURCE_HEADERS[table])]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header row of a CSV file (one line, read through Spark)."""
    import csv as _csv

    first = spark.read.text(path).limit(1).first()
    if first is None:
        return []
    return next(_csv.reader([first[0].lstrip("\ufeff")]))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    header_names: Mapping[str, str] | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header row into safe, typed columns.

    The header is normalised by rule (plus ``header_names`` overrides) and
    the file is read positionally with those names, all values as text, so
    colliding or blank headers never reach Spark's name resolution.  Values
    are then cast to the declared ``schema`` where one is given; extra
    columns stay text.  ``columns`` selects a subset right after the read.
    """
    names = normalize_headers(read_header(spark, path))
    if header_names:
        names = [header_names.get(n, n) for n in names]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    # A quoted empty field is an empty string and an unquoted one is missing;
    # Spark would read both as null, so quoted empties get a marker first.
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("emptyValue", EMPTY_MARK)
        # Quotes within a quoted field are doubled, and it may hold line breaks.
        .option("escape", '"')
        .option("multiLine", True)
        .schema(text_schema)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    df = df.select(
        *[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )
    if schema is not None:
        types = {f.name: f.dataType for f in schema.fields}
        df = df.select(
            *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
        )
    if columns is not None:
        df = df.select(*columns)
    return df
