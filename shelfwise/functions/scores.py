"""Review, owner and success measures of a listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the success score: positive ratings, average playtime, owners.
SUCCESS_WEIGHTS = (0.5, 0.3, 0.2)
DIGITS = r"^[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def total_ratings(pos="positive_ratings", neg="negative_ratings") -> Column:
    """Positive plus negative ratings; null when either is null."""
    return _col(pos) + _col(neg)


def sentiment_score(pos="positive_ratings", neg="negative_ratings") -> Column:
    """Share of positive ratings; null unless there is at least one rating."""
    total = total_ratings(pos, neg)
    return F.when(total > 0, _col(pos) / total)


def has_achievements(c="achievements") -> Column:
    """1 when the game has any achievement; 0 otherwise, also for null."""
    return F.when(_col(c) > 0, 1).otherwise(0).cast("int")


def owners_midpoint(c="owners") -> Column:
    """Floored midpoint of an owner range such as ``20,000-50,000``.

    Commas are removed and the text is split on ``-``.  When the first two
    pieces are both digit strings the result is the floor of their mean;
    otherwise (null, ``unknown``, a single piece, a signed or fractional
    bound, a bound beyond 64 bits) it is 0.
    """
    # Literal replace and split_part: no regular expression per row.
    text = F.replace(_col(c), F.lit(","), F.lit(""))
    low, high = F.split_part(text, F.lit("-"), F.lit(1)), F.split_part(text, F.lit("-"), F.lit(2))
    low_n = F.when(low.rlike(DIGITS), low.try_cast("decimal(20,0)"))
    high_n = F.when(high.rlike(DIGITS), high.try_cast("decimal(20,0)"))
    mid = F.floor((low_n + high_n) / 2).try_cast("bigint")
    return F.coalesce(mid, F.lit(0).cast("bigint"))


def success_metric(
    pos="positive_ratings", playtime="average_playtime", owners="owners_numeric", weights=SUCCESS_WEIGHTS
) -> Column:
    """Weighted success score, summed in the order of the weights; null propagates."""
    w_pos, w_play, w_own = weights
    return _col(pos) * w_pos + _col(playtime) * w_play + _col(owners) * w_own
