"""Drop lines that several documents share, keeping them in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(lines: Column) -> Column:
    """The lines without ASCII white space at their ends and with A-Z in lower case."""
    # lower() does the same on plain ASCII text, and is much faster.
    return F.transform(
        F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))),
        lambda bare: F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
            F.translate(bare, UPPER, LOWER)
        ),
    )


def key_hash(key: Column) -> Column:
    """128 bits, so that different lines don't meet even among trillions."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the 0-based, ascending positions in ``dropped``, in linear time."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            F.slice(ends, F.lit(1), F.size(ends) - 1),
            F.slice(ends, F.lit(2), F.size(ends) - 1),
            lambda before, at: F.slice(lines, before + 2, at - before - 1),
        )
    )


def drop_shared_lines(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """``df`` with shared lines removed from ``text``, plus n_lines and n_dropped.

    Lines are compared by ``line_keys``.  A key of at least ``min_chars`` code
    points that at least ``min_documents`` documents hold stays only in the
    smallest document id that holds it, there at all its places.  n_lines
    counts the lines before.

    A null text is an empty one, which is one empty line.  Rows that repeat a
    document id never take lines from each other.  Rows with a null id lose no
    line and take none.  Columns named n_lines or n_dropped are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    docs = df.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"),
        F.xxhash64(whole).alias("version"),
        F.transform(line_keys(lines), lambda k: F.when(F.char_length(k) >= min_chars, key_hash(k))).alias("keys"),
    )
    # The outer form keeps Spark from testing the arrays first, which would
    # compute all keys twice.  The result is stored, as Spark can split a very
    # common line's rows in the join below only if neither side is an aggregate.
    shared = materialize(
        docs.select("id", F.explode_outer(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key.h1", "key.h2")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("documents"))
        .where((F.col("first") != F.col("last")) & (F.col("documents") >= min_documents))
        .select("h1", "h2", "first")
    )
    dropped = (
        docs.select("id", "version", F.posexplode_outer("keys").alias("at", "key"))
        .where("key is not null")
        .select("id", "version", "at", "key.h1", "key.h2")
        .join(shared, ["h1", "h2"])
        .where("id != first")
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )
    rows = df.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(whole).alias("version"))
    found = rows.join(dropped, ["id", "version"], "left").select("row.*", "dropped")
    kept = F.when(F.col("dropped").isNull(), whole).otherwise(
        F.array_join(without_positions(lines, F.col("dropped")), "\n")
    )
    others = [c for c in df.columns if c not in ("n_lines", "n_dropped")]
    return found.select(
        *[kept.alias(c) if c == text else F.col(c) for c in others],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
