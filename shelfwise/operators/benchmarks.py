"""Comparisons of games with their peers, and how certain means are."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.tags import allowed_genre_set
from shelfwise.operators.ranking import exact_medians
from shelfwise.operators.reports import valid_tier_rows
from shelfwise.session import ensure_checkpoint_dir

#: Games of a tier are dealt to so many cells by a hash; a resample draws whole cells.
CELLS = 1 << 16
RESAMPLES = 600


def price_benchmark(current: DataFrame) -> DataFrame:
    """Each paid game's price beside the median price of successful games with the same genres.

    Games with the same set of allowed genres are peers; a peer is successful if its
    score reaches the peers' median.  There are at most 2^13 sets, so the
    two tables of medians stay small, while large sets are ranked across tasks.
    """
    ensure_checkpoint_dir(current.sparkSession)
    mix = F.array_join(F.array_sort(allowed_genre_set("genres")), ";")
    games = current.where(F.col("price") > 0).select("app_id", mix.alias("genre_mix"), "price", "success_metric")
    games = games.where("genre_mix != ''").checkpoint()
    typical = exact_medians(games, "genre_mix", "success_metric").withColumnRenamed("median", "typical_success")
    successful = games.join(F.broadcast(typical), "genre_mix").where("success_metric >= typical_success").select("genre_mix", "price")
    counts = successful.groupBy("genre_mix").agg(F.count(F.lit(1)).alias("peer_count"))
    prices = exact_medians(successful, "genre_mix", "price").withColumnRenamed("median", "peer_price")
    peers = counts.join(prices, "genre_mix")
    return games.join(F.broadcast(peers), "genre_mix", "left").select(
        "app_id",
        "genre_mix",
        "price",
        F.coalesce("peer_count", F.lit(0)).alias("peer_count"),
        "peer_price",
        (F.col("price") - F.col("peer_price")).alias("price_gap"),
    )


#: Chances of being drawn at most 0, 1, 2, ... times, for a Poisson variable of mean 1.
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def _times_drawn(seeds: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample draws each cell, fixed by the cells' 64-bit ``seeds``."""
    mixed = seeds.view(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return np.searchsorted(AT_MOST, (mixed >> np.uint64(11)) / float(1 << 53), side="right")


def _resampled(cell_sums: DataFrame, resamples: int) -> DataFrame:
    """``price_tier``, ``resample``, ``n`` and ``total``: games and scores that each resample draws, by task."""

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            tiers = batch.column("price_tier").dictionary_encode()
            codes = tiers.indices.to_numpy(zero_copy_only=False)
            seeds, *values = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("seed", "n", "total"))
            for code, tier in enumerate(tiers.dictionary.to_pylist()):
                own = codes == code
                found = _times_drawn(seeds[own], resamples).T @ np.column_stack([v[own] for v in values])
                sums[tier] = sums.get(tier, 0) + found
        for tier, found in sums.items():
            yield pa.record_batch({"price_tier": pa.array([tier] * resamples), "resample": pa.array(range(resamples), pa.int32()), "n": pa.array(found[:, 0]), "total": pa.array(found[:, 1])})

    seeded = cell_sums.select("price_tier", F.xxhash64("price_tier", "cell").alias("seed"), F.col("n").cast("double").alias("n"), "total")
    return seeded.mapInArrow(drawn, "price_tier string, resample int, n double, total double")


def tier_success_intervals(current: DataFrame, resamples: int = RESAMPLES, cells: int = CELLS) -> DataFrame:
    """Games and mean success per price tier, with the 95 % bootstrap interval of the mean.

    A resample would draw each game a random number of times.  Here it draws
    cells of randomly grouped games, which gives sums of the same spread; in
    tiers far smaller than ``cells`` nearly every game has a cell of its own.  The
    draws follow from hashes of the games' ids, so reruns agree.
    """
    ensure_checkpoint_dir(current.sparkSession)
    games = valid_tier_rows(current).groupBy("price_tier", F.pmod(F.xxhash64("app_id"), F.lit(cells)).alias("cell"))
    cell_sums = games.agg(F.count(F.lit(1)).alias("n"), F.sum("success_metric").alias("total")).checkpoint()
    means = cell_sums.groupBy("price_tier").agg(F.sum("n").alias("game_count"), (F.sum("total") / F.sum("n")).alias("avg_success"))
    drawn = _resampled(cell_sums, resamples).groupBy("price_tier", "resample").agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0.0))).alias("mean"))
    bounds = drawn.groupBy("price_tier").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("b"))
    mean = F.col("avg_success")
    return means.join(bounds, "price_tier", "left").select(
        "price_tier", "game_count", "avg_success", F.least(mean, F.col("b")[0]).alias("low"), F.greatest(mean, F.col("b")[1]).alias("high")
    )
