"""Fingerprints of texts as sums of hashed paragraphs.

A paragraph hashes to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each number modulo a power of two.  So the order of
paragraphs doesn't matter, and paragraphs can be added or removed without
reading the rest of the text.  A paragraph here ends after a line break or
after a punctuation mark with a space, so that short texts have some as well.

A vector is 1 (which counts the paragraphs) and 120 lanes that are 0 or 1 by
the bits of two hashes, three lanes in a number.  Lanes of unrelated paragraphs
agree by chance only, which makes the angle between two fingerprints a measure
of the paragraphs that two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = r"(?<=\n|[.,;:!?|] )"
LANE_BITS, LANES = 20, 3
ONE_EACH = sum(1 << LANE_BITS * i for i in range(LANES))
MODULUS_MASK = (1 << LANE_BITS * LANES) - 1  # sums are modulo 2**60


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column) -> Column:
    """Array of 41 numbers; all zero for a null or empty text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    hashes = F.transform(parts, lambda p: F.struct(F.xxhash64(p).alias("h1"), F.xxhash64(F.lit(1), p).alias("h2")))

    def total(hashes: Column, shift: int) -> Column:
        lanes_of = lambda h: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(ONE_EACH))
        add = lambda sum_, h: (sum_ + lanes_of(h)).bitwiseAND(F.lit(MODULUS_MASK))
        return F.aggregate(hashes, F.lit(0).cast("long"), add)

    return bound(hashes, lambda both: F.concat(
        F.array(F.size(both).cast("long")),
        *[bound(both[name], lambda h: F.array(*[total(h, k) for k in range(LANE_BITS)])) for name in ("h1", "h2")],
    ))


def added(left: Column, right: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def removed(whole: Column, part: Column) -> Column:
    """Fingerprint of what stays when ``part``'s paragraphs are taken out of ``whole``."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(print_: Column) -> Column:
    """The fingerprint as hexadecimal digits, 15 for each number."""
    return F.array_join(F.transform(print_, lambda n: F.lpad(F.lower(F.hex(n)), 15, "0")), "")


def lanes(print_: Column) -> Column:
    """Each lane's ones less its zeros."""
    count = F.element_at(print_, 1)
    lane = lambda n, i: 2 * F.shiftright(n, LANE_BITS * i).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) - count
    return F.flatten(
        F.transform(F.slice(print_, 2, 2 * LANE_BITS), lambda n: F.array(*[lane(n, i).cast("double") for i in range(LANES)]))
    )


def product(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def likeness(left: Column, right: Column) -> Column:
    """0 to 1: cosine of two fingerprints, about the share of paragraphs in common.

    Equal fingerprints give 1, those of two empty texts too; an empty text and
    another give 0.
    """
    def cosine(a: Column, b: Column) -> Column:
        length = F.sqrt(product(a, a) * product(b, b))
        return F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / length))).otherwise(0.0)

    measured = bound(lanes(left), lambda a: bound(lanes(right), lambda b: cosine(a, b)))
    return F.when(left == right, 1.0).otherwise(measured)
