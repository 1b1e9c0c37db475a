"""The capture stream: equal to the batch jobs, across batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.cleaning import clean_listings, quarantine_listings
from shelfwise.operators.current import current_catalog
from shelfwise.operators.features import engineer_features
from shelfwise.operators.reports import genre_profile, tier_success
from shelfwise.sources.tables import load_listings
from shelfwise.streaming.catalog_stream import CatalogStream
from shelfwise.streaming.consumers import CurrentCatalog, DailyCaptures, GenreProfile, TierSuccess


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_across_restarts(spark, small_dir):
    raw = load_listings(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "incoming")
    # Split the stored rows into three files; copies of a row may land in different files.
    parts = raw.withColumn("_part", (F.abs(F.hash(*raw.columns, F.monotonically_increasing_id())) % 3))
    parts = parts.persist()
    out = os.path.join(work, "state")

    def make(out_dir):
        consumers = [TierSuccess(out_dir), GenreProfile(out_dir), CurrentCatalog(out_dir), DailyCaptures(out_dir)]
        return CatalogStream(out_dir, consumers), consumers

    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(source, f"file{i}")
        )
        # A new job object each time stands for a restart; progress comes from the checkpoint.
        stream, consumers = make(out)
        stream.run(spark, source + "/*", files_per_batch=1)
    parts.unpersist()
    stream, (tiers, genres, current, daily) = make(out)

    clean = clean_listings(raw)
    assert multiset(stream.cleaned(spark)) == multiset(clean)
    assert stream.quarantined(spark).count() == quarantine_listings(raw).count()
    expected = {r.price_tier: r for r in tier_success(engineer_features(clean)).collect()}
    for r in tiers.result(spark).collect():
        assert r.row_count == expected[r.price_tier].row_count
        assert abs(r.avg_success - expected[r.price_tier].avg_success) <= 1e-9 * abs(r.avg_success)
    means = {r.genre: r for r in genre_profile(engineer_features(clean)).collect()}
    running = genres.result(spark).collect()
    assert {r.genre for r in running} == means.keys()
    for r in running:
        assert list(r[1:]) == pytest.approx(list(means[r.genre][1:]))
    assert multiset(current.result(spark)) == multiset(current_catalog(clean).select(*[f.name for f in schemas.CLEAN.fields]))
    day = F.to_date("scraped_at")
    expected_daily = clean.where(F.col("scraped_at").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_distinct("app_id").alias("games"))
    assert multiset(daily.result(spark)) == multiset(expected_daily)


def test_failed_batch_is_replayed_without_loss_or_repeats(spark, small_dir):
    raw = load_listings(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-fail-")
    source, out = os.path.join(work, "incoming"), os.path.join(work, "state")
    halves = raw.withColumn("_h", F.abs(F.hash(*raw.columns)) % 2).persist()
    for i in range(2):
        halves.where(F.col("_h") == i).drop("_h").coalesce(1).write.parquet(os.path.join(source, f"file{i}"))
    halves.unpersist()

    class FailOnce:
        """Stands for a lost executor: fails batch 1 after the batch's cleaned rows were written."""

        def __init__(self):
            self.failed = False

        def __call__(self, spark_, clean, batch_id):
            if batch_id == 1 and not self.failed:
                self.failed = True
                raise RuntimeError("simulated failure")

    flaky = FailOnce()
    tiers = TierSuccess(out)
    with pytest.raises(Exception):
        CatalogStream(out, [tiers, flaky]).run(spark, source + "/*", files_per_batch=1)
    CatalogStream(out, [tiers, flaky]).run(spark, source + "/*", files_per_batch=1)
    stream = CatalogStream(out)
    clean = clean_listings(raw)
    assert multiset(stream.cleaned(spark)) == multiset(clean)
    expected = {r.price_tier: r.row_count for r in tier_success(engineer_features(clean)).collect()}
    assert {r.price_tier: r.row_count for r in tiers.result(spark).collect()} == expected
