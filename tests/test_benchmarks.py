"""Peer prices, success factors and bootstrap intervals against plain Python, on invented games."""

import math
import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from shelfwise.functions.tags import ALLOWED_GENRES
from shelfwise.models.factors import success_factors
from shelfwise.operators.benchmarks import price_benchmark, tier_success_intervals


def test_peer_prices_equal_plain_medians(spark):
    rng = random.Random(1)
    mixes = ["Indie", "Indie; Action;Indie", "Action;Indie", "RPG", "indie", None, "Casual;x"]
    rows = [(k, rng.choice(mixes[:3] if k % 2 else mixes), rng.choice([0.0, None, 5.0, 7.5, 10.0, 20.0]), rng.choice([None, *map(float, range(12))])) for k in range(400)]
    rows += [(900, "Gore", 3.0, None), (901, "Sports", 4.0, 1.0)]
    current = spark.createDataFrame(rows, "app_id long, genres string, price double, success_metric double").repartition(4)
    mix = lambda genres: ";".join(sorted({g.strip() for g in (genres or "").split(";")} & set(ALLOWED_GENRES)))
    games = [(i, mix(g), p, s) for i, g, p, s in rows if p and mix(g)]
    expected = set()
    for i, m, p, _ in games:
        scores = [s for _, n, _, s in games if n == m and s is not None]
        prices = [q for _, n, q, s in games if n == m and s is not None and s >= statistics.median(scores)]
        peer = statistics.median(prices) if prices else None
        expected.add((i, m, p, len(prices), peer, None if peer is None else p - peer))
    assert {tuple(r) for r in price_benchmark(current).collect()} == expected


def test_factors_equal_a_plain_solution(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(300):
        genres = [g for g in ALLOWED_GENRES[:12] if rng.random() < 0.3]
        price = float(rng.choice([0, 5, 20]))
        rows.append((";".join(genres) or None, price, rng.choice(["windows", "windows;mac", None]), int(rng.integers(2)), 50.0 * len(genres) - price + float(rng.normal())))
    columns = "genres string, price double, platforms string, has_achievements int, success_metric double"
    current = spark.createDataFrame([*rows, ("Action", None, None, 1, 9e9), ("Action", 1.0, None, 1, None)], columns).repartition(3)
    x = np.array([[*(g in (genres or "").split(";") for g in ALLOWED_GENRES), p == 0, p, len(platforms.split(";")) if platforms else 0, a] for genres, p, platforms, a, _ in rows], float)
    y = np.array([r[-1] for r in rows])
    # The penalty as further rows, the intercept as a column that has none.
    design = np.vstack([np.column_stack([np.ones(len(x)), x]), np.column_stack([np.zeros(17), np.eye(17)])])
    weights = np.linalg.lstsq(design, np.concatenate([y, np.zeros(17)]), rcond=None)[0][1:]
    found = success_factors(current).collect()
    assert [r.factor for r in found] == [*ALLOWED_GENRES, "is_free", "price", "num_platforms", "has_achievements"]
    assert np.allclose([r.weight for r in found], weights) and [r.game_count for r in found] == (x != 0).sum(axis=0).tolist()
    assert found[12].weight == 0
    assert all(r.weight == 0 and r.game_count == 0 for r in success_factors(current.limit(0)).collect())


def test_intervals_match_a_plain_bootstrap_and_repeat(spark):
    random_values = np.random.default_rng(3)
    tiers = {"Free": random_values.lognormal(5, 1.5, 3000), "Low": random_values.normal(10, 2, 40), "High": np.array([7.0])}
    rows = [(k, tier, float(v)) for tier, values in tiers.items() for k, v in enumerate(values)]
    current = spark.createDataFrame([*rows, (1, "Low", None), (2, "Low", -1.0)], "app_id long, price_tier string, success_metric double")
    found = {r.price_tier: r for r in tier_success_intervals(current).collect()}
    for tier, values in tiers.items():
        low, high = np.quantile([random_values.choice(values, len(values)).mean() for _ in range(4000)], [0.025, 0.975])
        r = found[tier]
        assert r.game_count == len(values) and math.isclose(r.avg_success, values.mean())
        assert abs(r.low - low) <= 0.15 * (high - low) and abs(r.high - high) <= 0.15 * (high - low)
        assert r.low <= r.avg_success <= r.high
    again = {r.price_tier: r for r in tier_success_intervals(current.orderBy(F.rand(1)).repartition(7)).collect()}
    assert all(math.isclose(again[t].low, r.low) and math.isclose(again[t].high, r.high) for t, r in found.items())


def test_intervals_of_grouped_games_keep_their_width(spark):
    values = np.random.default_rng(4).exponential(10, 20_000)
    current = spark.createDataFrame([(k, "Low", float(v)) for k, v in enumerate(values)], "app_id long, price_tier string, success_metric double")
    r = tier_success_intervals(current, cells=2000).first()
    assert math.isclose(r.high - r.low, 2 * 1.96 * values.std() / math.sqrt(len(values)), rel_tol=0.15)
