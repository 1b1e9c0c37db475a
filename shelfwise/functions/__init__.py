"""Column expressions: parsing, bucketing, tags and scores.

Every function here returns a ``Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from shelfwise.functions.numbers import is_number, parse_double, parse_long
from shelfwise.functions.pricing import is_free, price_range, price_tier, report_price_tier
from shelfwise.functions.scores import (
    has_achievements,
    owners_midpoint,
    sentiment_score,
    success_metric,
    total_ratings,
)
from shelfwise.functions.tags import (
    ALLOWED_GENRES,
    allowed_genre_set,
    distinct_trimmed_tags,
    split_tags,
    tag_count,
)

__all__ = [
    "ALLOWED_GENRES",
    "allowed_genre_set",
    "distinct_trimmed_tags",
    "has_achievements",
    "is_free",
    "is_number",
    "owners_midpoint",
    "parse_double",
    "parse_long",
    "price_range",
    "price_tier",
    "report_price_tier",
    "sentiment_score",
    "split_tags",
    "success_metric",
    "tag_count",
    "total_ratings",
]
