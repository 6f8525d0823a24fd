"""Price tiers: half-open price ranges with text labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier edges and labels of the click reports: [0, 5) '0-5', [5, 10) '5-10', [10, 15) '10-15',
# [15, inf) '>15'. Negative and missing prices fall back to the unknown label, spelled as the reports
# have always spelled it.
PRICE_TIER_EDGES: tuple[tuple[float, float | None, str], ...] = (
    (0.0, 5.0, "0-5"),
    (5.0, 10.0, "5-10"),
    (10.0, 15.0, "10-15"),
    (15.0, None, ">15"),
)
UNKNOWN_TIER = "UNKOWN_RANGE"


def price_tier(
    price: Column | str,
    edges: Sequence[tuple[float, float | None, str]] = PRICE_TIER_EDGES,
    unknown: str = UNKNOWN_TIER,
) -> Column:
    """Label a price with the first tier ``lo <= price < hi`` it falls in (``hi=None`` is open-ended)."""
    p = F.col(price) if isinstance(price, str) else price
    expr = None
    for lo, hi, label in edges:
        cond = p >= F.lit(lo) if hi is None else (p >= F.lit(lo)) & (p < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))
