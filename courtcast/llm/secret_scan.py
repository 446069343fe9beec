"""Find secrets in texts: by known forms, and by how random a string looks.

Passwords and keys in known forms are found by patterns.  Further strings are
judged by two Markov models over neighbouring characters, one of random strings
and one of ordinary words and identifiers; a string counts as a secret when its
log-likelihood under the first exceeds that under the second by enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.  Each has a
# pattern, the group that holds the secret, and the characters it needs.
FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*FORMS, RANDOM]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
STRINGS = r"[A-Za-z0-9+/_-]{%d,}"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as array of (start, kind's place, end, value).

    Positions are code points.  What lies between the matches gives them: each
    starts after all text and all matches before it.
    """
    gaps = F.split(text, pattern)
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.transform(gaps, lambda g: F.char_length(g)).alias("gap"),
    )
    span = "struct<start:int,place:int,end:int,value:string>"
    none = F.array().cast(f"array<{span}>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(F.char_length(match["whole"]), F.lit(0))
        one = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), match["value"].alias("value")
        )
        keep = F.coalesce(F.char_length(match["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(one))).otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def pair_counts(strings: DataFrame) -> np.ndarray:
    """How often each character of the alphabet follows each other one in column ``string``."""
    at = F.explode(F.sequence(F.lit(1), F.char_length("string") - 1))
    pairs = (
        strings.where(F.char_length("string") > 1)
        .select("string", at.alias("at"))
        .groupBy(F.substring("string", F.col("at"), F.lit(2)).alias("pair"))
        .count()
    )
    counts = np.zeros((len(ALPHABET), len(ALPHABET)))
    for pair, n in pairs.where(F.col("pair").rlike(rf"^[{ALPHABET}]{{2}}$")).collect():  # one row a pair of characters
        counts[ALPHABET.index(pair[0]), ALPHABET.index(pair[1])] = n
    return counts


@dataclass(frozen=True)
class RandomnessModel:
    """Log of how much likelier each pair of characters is in random strings."""

    weights: tuple[float, ...]

    @classmethod
    def train(cls, random: DataFrame, ordinary: DataFrame, smoothing: float = 5.0) -> RandomnessModel:
        """From labelled samples, each with a column ``string``.

        After a character that a sample hardly has, the next one is expected as
        often as it occurs overall; ``smoothing`` is the weight of that, in
        characters.  A table without strings gives a uniform model.
        """
        def logs(counts: np.ndarray) -> np.ndarray:
            overall = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * len(ALPHABET))
            return np.log((counts + smoothing * overall) / (counts.sum(axis=1, keepdims=True) + smoothing))

        weights = logs(pair_counts(random)) - logs(pair_counts(ordinary))
        return cls(tuple(weights.round(4).ravel().tolist()))

    def score(self, string: Column) -> Column:
        """Log-likelihood ratio of a string over the alphabet; above 0 speaks for random."""
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast("array<double>")
        place = lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i, F.lit(1))) - 1
        return F.aggregate(
            F.sequence(F.lit(1), F.char_length(string) - 1),
            F.lit(0.0),
            lambda total, i: total + F.get(weights, place(i) * len(ALPHABET) + place(i + 1)),
        )


def labelled_samples(df: DataFrame, doc_id: str, text: str, documents: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Random strings and ordinary ones for training, from at most ``documents`` rows.

    The random strings are secrets in known forms and one encoded digest for
    each text; words and identifiers of the same texts, with those secrets taken
    out, are the ordinary ones.  The rows
    are those of smallest hash, so they are the same in each run.
    """
    order = F.xxhash64(F.col(doc_id).cast("string"))
    chosen = df.select(F.col(doc_id).alias("id")).orderBy(order, doc_id).limit(documents).distinct()
    texts = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    found = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in FORMS.values()])
    digest = F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("="))
    random = texts.select(F.explode(F.concat(found, F.array(digest))).alias("string")).where(F.char_length("string") >= 12)
    rest = F.regexp_replace("text", "|".join(f"(?:{p})" for p, _, _ in reversed(FORMS.values())), " ")
    ordinary = texts.select(F.explode(F.regexp_extract_all(rest, F.lit(STRINGS % 8), F.lit(0))).alias("string"))
    return random, ordinary


def find_secrets(
    df: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    out: str = "secrets",
    min_chars: int = 20,
    min_score: float = 12.0,
) -> DataFrame:
    """``df`` with the secrets of each whole text: array of (start, end, kind, value).

    Positions are code points, the end exclusive; the order is by start, then
    by kind as in ``KINDS``.  Kind "random" are strings of ``min_chars`` or more
    whose score exceeds ``min_score`` and that touch no secret of a known form.
    Null and empty texts have none.  A column named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = df.withColumn(out, F.concat(*[spans(whole, k, *form) for k, form in FORMS.items()]))
    long = spans(whole, RANDOM, STRINGS % min_chars, 0, min_chars)
    more = F.filter(
        long,
        lambda s: ~F.exists(out, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        & (model.score(s["value"]) > min_score),
    )
    kinds = F.array(*map(F.lit, KINDS))
    return base.withColumn(
        out,
        F.transform(
            F.array_sort(F.concat(out, more)),
            lambda s: F.struct(s["start"], s["end"], F.get(kinds, s["place"]).alias("kind"), s["value"]),
        ),
    )
