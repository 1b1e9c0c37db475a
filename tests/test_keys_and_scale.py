"""Key columns under other names, hot values, wide vocabularies, and reports with values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.numbers import parse_double, parse_long
from shelfwise.functions.scores import owners_midpoint
from shelfwise.operators import reports as rep
from shelfwise.operators.current import current_catalog
from shelfwise.operators.ranking import smaller_counts
from shelfwise.plans import catalog, exports
from shelfwise.session import run_folder
from shelfwise.streaming.catalog_stream import CatalogStream
from tests.test_cleaning import T0, raw_rows


def stored_listings(spark, rows, *keys):
    """A tables folder whose listings name the game key ``keys``."""
    df = raw_rows(spark, rows)
    for key in keys:
        df = df.withColumn(key, F.col("appid"))
    folder = run_folder(spark, "invented")
    (df if "appid" in keys else df.drop("appid")).write.parquet(f"{folder}/game_listings.parquet")
    return folder


GAME = {"appid": 10, "name": "a", "scraped_at": T0, "price": "5"}


@pytest.mark.parametrize("key", ["appid", "steam_appid"])
def test_either_key_name_is_read(spark, key):
    assert [r.app_id for r in catalog.clean_catalog(spark, stored_listings(spark, [GAME], key)).collect()] == [10]


@pytest.mark.parametrize("keys", [(), ("appid", "steam_appid")])
def test_missing_or_doubled_key_fails(spark, keys):
    folder = stored_listings(spark, [GAME], *keys)
    with pytest.raises(ValueError, match="key"):
        catalog.clean_catalog(spark, folder)
    with pytest.raises(ValueError, match="key"):
        CatalogStream(run_folder(spark, "stream")).run(spark, f"{folder}/game_listings.parquet")


def test_stream_keeps_captures_that_are_microseconds_apart(spark):
    folder, out = run_folder(spark, "captures"), run_folder(spark, "stream")
    stream = CatalogStream(out)
    for k, zone in enumerate(["UTC", "Asia/Tokyo", "UTC"]):
        late = T0 + datetime.timedelta(microseconds=543 * min(k, 1))
        raw_rows(spark, [{**GAME, "scraped_at": late}]).coalesce(1).write.mode("append").parquet(folder)
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            stream.run(spark, folder)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert stream.cleaned(spark).count() == 2


def test_numbers_end_where_the_text_ends(spark):
    rows = [("5\n",), ("9007199254740993",), ("-7.9",), ("10-20\n",), ("10-20",)]
    got = spark.createDataFrame(rows, "t string").select(parse_double("t"), parse_long("t"), owners_midpoint("t")).collect()
    assert [r[0] for r in got][0] is None
    assert [r[1] for r in got] == [None, 9007199254740993, -7, None, None]
    assert [r[2] for r in got] == [0, 0, 0, 0, 15]


def test_null_name_loses_a_tie(spark):
    row = lambda name: tuple({"app_id": 1, "name": name, "scraped_at": T0}.get(f.name) for f in schemas.CLEAN)
    assert current_catalog(spark.createDataFrame([row(None), row("b")], schemas.CLEAN)).first().name == "b"


def test_hot_value_ranks_are_exact(spark):
    rows = [("g", 0.0)] * 900 + [("g", float(v)) for v in range(1, 101)] + [("h", 3.0)]
    ranked = smaller_counts(spark.createDataFrame(rows, "genre string, v double"), "genre", "v", 7)
    assert all(r._smaller == (0 if r.v == 0 or r.genre == "h" else 899 + r.v) for r in ranked.collect())
    assert ranked.count() == 1001


def test_release_months_and_publisher_tiers_by_hand(spark):
    rows = [("2020-01-05", "P", "Low", 10.0), ("05 Jan, 2021", "P", "Low", 30.0), ("2021-02-01", "P", "High", 50.0), ("TBA", "Q", "Low", None), ("2020-13-01", None, "Low", 1.0), ("2021-02-02", "Q", "Low", None)]
    current = spark.createDataFrame(rows, "release_date string, publisher string, price_tier string, success_metric double")
    months = [tuple(r) for r in rep.success_by_release_month(current).orderBy("release_month").collect()]
    assert months == [(1, 2, 20.0, -5.0), (2, 2, 50.0, 10.0)]
    mix = {(r.publisher, r.price_tier): (r.game_count, r.publisher_games, round(r.tier_share, 3), r.avg_success) for r in rep.publisher_tier_mix(current).collect()}
    assert mix == {("P", "Low"): (2, 3, 0.667, 20.0), ("P", "High"): (1, 3, 0.333, 50.0), ("Q", "Low"): (2, 2, 1.0, None)}
