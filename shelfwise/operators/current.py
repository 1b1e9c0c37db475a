"""The current catalog: the latest capture of each game.

For each ``app_id`` the row with the greatest ``scraped_at`` wins; among
rows tied on it, the greatest ``positive_ratings`` (nulls lowest), then the
smallest ``name`` in byte order (nulls last).  The choice is a ``min`` over a struct
whose leading fields encode that order, so Spark aggregates it partially on
each map task before the shuffle: a game captured millions of times still
sends one row per task, not all its captures, to one reducer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "app_id"


def capture_order(ts: str = "scraped_at", pos: str = "positive_ratings", name: str = "name") -> list[Column]:
    """Struct fields that sort the preferred capture first under ``min``."""
    return [
        F.col(ts).isNull().alias("_o1"),
        F.negative(F.unix_micros(F.col(ts))).alias("_o2"),
        F.col(pos).isNull().alias("_o3"),
        F.negative(F.col(pos)).alias("_o4"),
        F.col(name).isNull().alias("_o5"),
        F.col(name).alias("_o6"),
    ]


def latest_per_key(df: DataFrame, keys=(KEY,)) -> DataFrame:
    """One row per ``keys``: the preferred capture by ``capture_order``."""
    payload = [c for c in df.columns]
    best = F.min(F.struct(*capture_order(), F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best._row.*")


def current_catalog(clean: DataFrame) -> DataFrame:
    """Latest capture of every game in the cleaned catalog."""
    return latest_per_key(clean, (KEY,))


def merge_captures(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of cleaned captures into a current catalog.

    Only games present in the batch are recomputed: the rest of the current
    table passes through an anti join.  The result is the same whatever the
    order or split of the batches, and merging a batch twice changes nothing.
    """
    batch = batch.select(*current.columns)
    keys = batch.select(KEY).distinct()
    untouched = current.join(keys, KEY, "left_anti")
    touched = current.join(keys, KEY, "left_semi").unionByName(batch)
    return untouched.unionByName(latest_per_key(touched, (KEY,)))


def captures(clean: DataFrame) -> DataFrame:
    """One row per distinct (app_id, scraped_at), chosen by the same tie rule."""
    return latest_per_key(clean, (KEY, "scraped_at"))
