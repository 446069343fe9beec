"""Quality scores of texts, learned from pairs of which one text is preferred.

A Bradley-Terry model: the chance that one text is preferred over another is the
logistic function of the difference of their scores.  Scores are linear in a few
features of the text, so the model is a logistic regression without intercept
on feature differences.  A quantile of the scores then separates what to keep.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns
from courtcast.session import materialize

KEEP_SCORE = 0.7  # score at the threshold between rejected and kept texts
FEATURES = ["upper", "digits", "symbols", "exclamations", "echoes", "distinct", "word_length", "ends"]
FEW = 50_000  # numbers that are sorted at once
BYTES = np.arange(256)
KINDS = np.stack([
    (BYTES >= ord("A")) & (BYTES <= ord("Z")),
    (BYTES >= ord("0")) & (BYTES <= ord("9")),
    np.isin(BYTES, list(b"#$%&*+<=>@\\^_`{|}~")),
    BYTES == ord("!"),
]).T.astype(float)


def features(text: str | None) -> list[float]:
    """Shares of character kinds and of word habits; all 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n = len(words)
    letters = n + int(counts[[*range(65, 91), *range(97, 123)]].sum())
    kinds = counts @ KINDS
    echoes = sum(a == b for a, b in zip(words, words[1:]))
    return [
        kinds[0] / letters,
        *(min(1.0, k / n) for k in kinds[1:]),
        echoes / n,
        len(set(words)) / n,
        min(1.0, sum(map(len, words)) / n / 20),
        sum(w[-1] in ".,;:?" for w in words) / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float  # raw score that separates rejected from kept texts

    def score(self, text: str | None) -> float:
        raw = float(np.dot(self.weights, features(text))) - self.threshold
        shifted = raw + math.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, shifted))))


def with_features(df: DataFrame, text: str) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    return add_columns(df, text, [T.StructField("features", T.ArrayType(T.DoubleType()))], compute, keep_source=False)


def nth_value(values: DataFrame, place: int, few: int = FEW) -> float:
    """The value at ``place``, from 0, in ascending order, found by narrowing the range that holds it."""
    low, high, rows = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    while rows > few and low < high:
        share = (F.col("value") - low) / (high - low)
        ranges = values.where(F.col("value").between(low, high)).groupBy(F.floor(share * 1000).alias("range")).agg(
            F.min("value"), F.max("value"), F.count("value")
        )
        for _, low, high, rows in sorted(ranges.collect()):
            if place < rows:
                break
            place -= rows
    if low == high:
        return low
    return sorted(row.value for row in values.where(F.col("value").between(low, high)).collect())[place]


def quantile(values: DataFrame, share: float, few: int = FEW) -> float:
    """The exact quantile of the column ``value``, between two values in proportion; no task holds all of them."""
    at = share * (values.count() - 1)
    below, above = (nth_value(values, place, few) for place in (math.floor(at), math.ceil(at)))
    return below + (above - below) * (at - math.floor(at))


def fit(
    df: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    reject_share: float | None = None,
) -> QualityModel:
    """Learn scores from texts labelled 1 (good) and 0 (bad).

    Uses all labelled rows.  Each text of the commoner label meets about four of
    the rarer one.  The threshold is the quantile of the labelled texts' scores
    at ``reject_share``, by default the share of label 0.

    Rows without label or id are left out.  If a label is missing altogether,
    nothing is learned and every text scores ``KEEP_SCORE``.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    )
    # Texts are read where they are; only their features meet the labels.
    texts = with_features(df.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text")
    known = materialize(texts.join(chosen, "id").select("id", "label", "features"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    slots = max(1, min(counts.values()) // 4)
    slot = F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(slots))
    side = lambda value, name: known.where(F.col("label") == value).select(slot.alias("slot"), F.col("features").alias(name))
    pairs = side(1, "good").join(side(0, "bad"), "slot")
    # Each pair is seen from both sides, as a regression needs both outcomes.
    seen = pairs.select(F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.zip_with("good", "bad", lambda a, b: a - b).alias("x")),
        F.struct(F.lit(0.0).alias("label"), F.zip_with("bad", "good", lambda a, b: a - b).alias("x")),
    )).alias("pair")).select("pair.label", array_to_vector("pair.x").alias("features"))
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50).fit(seen)
    weights = tuple(fitted.coefficients.toArray().tolist())
    share = counts[0] / sum(counts.values()) if reject_share is None else reject_share
    raw = sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))
    return QualityModel(weights, quantile(known.select(raw.alias("value")), float(share)))


def score(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``df`` with each whole text's score from 0 to 1; at ``KEEP_SCORE`` or more it is worth keeping.

    Null and empty texts are scored like any text without bad habits.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())]

    return add_columns(df, text, [T.StructField(out, T.DoubleType())], compute)
