"""Grouped reports: means, counts and top-k.

All reports aggregate with ``groupBy().agg``, which Spark runs as a partial
aggregate on each map task and a final one after the shuffle, so a hot key
costs one row per task in the shuffle.  Top-k reports use ``row_number``
with a ``rank <= k`` filter, which Spark turns into a partial group limit
before the shuffle (``WindowGroupLimit``), again bounding what a hot group
sends to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, by: str, k: int, tiebreak: str, by_desc: bool = True, tiebreak_desc: bool = False) -> DataFrame:
    """The ``k`` first rows by ``by`` (nulls last), ties by ``tiebreak`` (nulls last), ordered so."""
    first = F.desc_nulls_last(by) if by_desc else F.asc_nulls_last(by)
    second = F.desc_nulls_last(tiebreak) if tiebreak_desc else F.asc_nulls_last(tiebreak)
    return df.orderBy(first, second).limit(k)


def top_k_per_group(df: DataFrame, group, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based rank."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def mean_of(c) -> Column:
    """Mean of the non-null values; null when there are none."""
    return F.avg(_col(c))


def share(cond: Column) -> Column:
    """Share of rows for which ``cond`` holds (null counts as false)."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))
