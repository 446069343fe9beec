"""The operators applied to whole tables: one function per query, taking
(spark, tables_dir) and returning a DataFrame.

Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import (
    bpe_trie,
    filter_audit,
    licence_scan,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    token_counts,
)
from courtcast.session import table_path

TOKEN_LIMIT = 4096
PIECE_MODEL, BYTE_VOCABULARY = "piece_bpe_32k.model", "byte_bpe_50k.json"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(documents, read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return quality.score(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.token_counts(documents, vocabulary(PIECE_MODEL)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with an earlier one."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document; one document of each is kept."""
    groups = near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("is_kept", F.col("doc_id") == F.col("group_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = main_text.extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts by known form."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    samples = secret_scan.labelled_samples(documents, "doc_id", "text")
    found = secret_scan.find_secrets(documents, secret_scan.RandomnessModel.train(*samples)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secret_scan.FORMS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe_trie.encode(documents, vocabulary(BYTE_VOCABULARY), keep_text=False)
    return bpe_trie.decode(encoded, vocabulary(BYTE_VOCABULARY)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    plan = mixing.mix_plan(read(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, and what its licences demand of those who reuse it."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = F.filter("licences", lambda place: place["counted"])
    words = F.transform(counted, lambda place: place["word"])
    listed = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return licence_scan.find_licences(documents).select(
        "doc_id",
        "n_words",
        F.size(counted).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        listed(counted).alias("base_labels"),
        listed("licences").alias("labels"),
        F.col("duty").alias("score"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order in which they can run.

    A: short; B: repetitive; C: many capitals; D: markup or code; E: copy of an earlier document.
    """
    labels = read(spark, tables_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good_lost"), (F.col("toxic") == 1).alias("toxic_lost")
    )
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    documents = read(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words")
    )
    failures = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    counts = filter_audit.failure_counts(documents, failures, F.col("lang"), labels)
    return filter_audit.filter_interactions(counts, "ABCDE", ["good_lost", "toxic_lost"])
