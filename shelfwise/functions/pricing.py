"""Price bucketings.

The catalog uses three bucketings that differ at their edges, and each
report keeps its own:

* ``price_tier`` (stored with the features): Free at 0, Low in (0, 10],
  Medium in (10, 30], High otherwise, including null and negative prices.
* ``report_price_tier`` (exploratory tier summary): as above, except that a
  negative price is Low.
* ``price_range`` (playtime report): ``<10``, ``10-30`` for [10, 30), and
  ``30+`` otherwise, including null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def price_tier(c="price") -> Column:
    p = _col(c)
    return (
        F.when(p == 0, "Free")
        .when((p > 0) & (p <= 10), "Low")
        .when((p > 10) & (p <= 30), "Medium")
        .otherwise("High")
    )


def report_price_tier(c="price") -> Column:
    p = _col(c)
    return (
        F.when(p == 0, "Free")
        .when(p <= 10, "Low")
        .when((p > 10) & (p <= 30), "Medium")
        .otherwise("High")
    )


def price_range(c="price") -> Column:
    p = _col(c)
    return F.when(p < 10, "<10").when((p >= 10) & (p < 30), "10-30").otherwise("30+")


def is_free(c="price") -> Column:
    """1 when the price is exactly 0; an unknown price counts as paid."""
    return F.when(_col(c) == 0, 1).otherwise(0).cast("int")
