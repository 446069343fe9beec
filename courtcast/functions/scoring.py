"""Fantasy score: a weighted sum of box-score stats.

A score is null when any weighted stat is null; a partial sum would rank a
player with a missing stat as if they had scored zero in it.

Weights such as 1.2 and 1.5 are not exact in binary floating point, so a
plain double sum can give 31.299999999999997 for one player and 31.3 for
another with the same true score, and ties would then break by accident.
When every weight is a whole number of tenths (or hundredths, ...) the score
is summed exactly in integers and divided once, which yields the double
nearest to the true score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily-fantasy weights per stat, in the order the score is summed.
DEFAULT_WEIGHTS: dict[str, float] = {
    "points": 1.0,
    "rebounds": 1.2,
    "assists": 1.5,
    "blocks": 2.0,
    "steals": 2.0,
    "turnovers": -1.0,
}


def _integer_scale(weights: Mapping[str, float], max_digits: int = 6) -> int | None:
    """Smallest power of ten turning every weight into an integer."""
    for digits in range(max_digits + 1):
        scale = 10**digits
        if all(abs(w * scale - round(w * scale)) < 1e-9 for w in weights.values()):
            return scale
    return None


def fantasy_score(
    weights: Mapping[str, float] | None = None,
    prefix: str = "",
    integral_stats: bool = True,
) -> Column:
    """Weighted stat sum as a double column; null if any term is null.

    ``prefix`` reads the stats from prefixed columns (e.g. ``pred_``);
    predictions are not integers, so pass ``integral_stats=False`` for them.
    """
    weights = DEFAULT_WEIGHTS if weights is None else weights
    scale = _integer_scale(weights) if integral_stats else None
    if scale is not None:
        total = None
        for stat, weight in weights.items():
            term = F.col(prefix + stat).cast("bigint") * F.lit(int(round(weight * scale)))
            total = term if total is None else total + term
        return total.cast("double") / F.lit(float(scale))
    total = None
    for stat, weight in weights.items():
        term = F.col(prefix + stat).cast("double") * F.lit(float(weight))
        total = term if total is None else total + term
    return total
