"""Column-level helpers used by the operators."""

from eventtally.functions.tiers import PRICE_TIER_EDGES, UNKNOWN_TIER, price_tier
from eventtally.functions.timeparse import (
    STRICT_TIME_PATTERN,
    day_of_minute,
    hour_of_minute,
    minute_key_text,
    minute_number,
    parse_event_time,
    period_start,
)

__all__ = [
    "PRICE_TIER_EDGES",
    "STRICT_TIME_PATTERN",
    "UNKNOWN_TIER",
    "day_of_minute",
    "hour_of_minute",
    "minute_key_text",
    "minute_number",
    "parse_event_time",
    "period_start",
    "price_tier",
]
