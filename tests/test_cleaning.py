"""Cleaning, quarantine, features and the current catalog on hand-built rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import features as feat
from shelfwise.operators.cleaning import clean_listings, count_copies, distinct_rows, normalize_key, quarantine_listings
from shelfwise.operators.current import current_catalog, merge_captures

T0 = datetime.datetime(2025, 1, 1, 0, 0, 0)


def raw_rows(spark, rows):
    """Raw listings with every column null except those given (made-up games for the test)."""
    names = [f.name for f in schemas.LISTINGS.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.LISTINGS)


def test_dedupe_before_trim_and_drop_rules(spark):
    df = raw_rows(spark, [
        {"appid": 1, "name": "a", "scraped_at": T0},
        {"appid": 1, "name": "a", "scraped_at": T0},
        {"appid": 1, "name": " a ", "scraped_at": T0},
        {"appid": 2, "name": None, "scraped_at": T0},
        {"appid": None, "name": "x", "scraped_at": T0},
        {},
        {"appid": 3, "name": "   ", "price": " 9.99 ", "scraped_at": T0},
    ])
    clean = clean_listings(df).orderBy("app_id", "name").collect()
    assert [(r.app_id, r.name) for r in clean] == [(1, "a"), (1, "a"), (3, None)]
    assert clean[2].price == 9.99
    q = quarantine_listings(df)
    reasons = sorted(r.reason for r in q.collect())
    assert reasons == ["duplicate", "empty", "no_key", "no_name"]
    assert len(clean) + q.count() == df.count()


def test_distinct_rows_compare_every_column(spark):
    game = {"appid": 1, "name": "a", "scraped_at": T0}
    df = raw_rows(spark, [
        game, game,
        game | {"developer": "x"},
        game | {"publisher": "x"},
        game | {"developer": "-"},
        game | {"developer": ""},
        game | {"developer": "x1:y"}, game | {"developer": "x", "publisher": "y"},
        game | {"scraped_at": T0 + datetime.timedelta(microseconds=1)},
        {}, {},
    ])
    rows = distinct_rows(df, ["appid", "name"])
    assert rows.columns == ["appid", "name"]
    assert rows.count() == df.distinct().count() == 9
    assert clean_listings(df, columns=["app_id", "name"]).count() == clean_listings(df).count() == 8


def test_key_alias_errors(spark):
    df = spark.createDataFrame([(1, 2)], "appid long, steam_appid long")
    with pytest.raises(ValueError):
        normalize_key(df)
    with pytest.raises(ValueError):
        normalize_key(spark.createDataFrame([(1,)], "id long"))


def test_latest_capture_tie_rule_and_merge_order(spark):
    clean = spark.createDataFrame(
        [
            (1, "b", 10.0, T0),
            (1, "a", 10.0, T0),
            (1, "z", None, T0),
            (1, "old", 99.0, T0 - datetime.timedelta(days=5)),
            (2, "late", 1.0, None),
            (2, "timed", 0.0, T0),
        ],
        "app_id long, name string, positive_ratings double, scraped_at timestamp",
    )
    got = {r.app_id: r.name for r in current_catalog(clean).collect()}
    assert got == {1: "a", 2: "timed"}
    first, second = clean.where("name in ('b', 'old', 'late')"), clean.where("name not in ('b', 'old', 'late')")
    merged = merge_captures(current_catalog(second), first)
    assert {r.app_id: r.name for r in merged.collect()} == got
    again = merge_captures(merged, first)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_flags_substring_token_and_collision(spark):
    df = spark.createDataFrame([("RPG",), ("Action RPG",), ("Indie",), (None,)], "genres string")
    sub = [r.is_RPG for r in feat.add_genre_flags(df, ["RPG"]).collect()]
    tok = [r.is_RPG for r in feat.add_genre_flags(df, ["RPG"], match="token").collect()]
    assert sub == [1, 1, 0, 0]
    assert tok == [1, 0, 0, 0]
    with pytest.raises(ValueError):
        feat.add_genre_flags(df, ["Early Access", "Early_Access"])


def test_min_max_scale(spark):
    df = spark.createDataFrame([(None,), (10.0,), (20.0,)], "price double")
    assert sorted(r.s for r in feat.min_max_scale(df, "price", "s").collect()) == [0.0, 0.5, 1.0]
    const = spark.createDataFrame([(3.0,), (3.0,)], "price double")
    assert [r.s for r in feat.min_max_scale(const, "price", "s").collect()] == [0.5, 0.5]


def test_cleaning_laws_on_odd_rows(spark, odd_dir):
    from shelfwise.sources.tables import load_listings

    raw = load_listings(spark, odd_dir)
    clean = clean_listings(raw)
    assert clean.where(F.col("app_id").isNull()).count() == 0
    assert clean.count() + quarantine_listings(raw).count() == raw.count()


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    import tempfile

    from shelfwise.operators.features import engineer_features
    from shelfwise.plans.catalog import refresh_current_tables
    from shelfwise.sources.tables import load_listings

    clean = clean_listings(load_listings(spark, small_dir))
    cut = datetime.datetime(2026, 1, 1)
    old = clean.where(F.col("scraped_at") < cut)
    new = clean.where(~(F.col("scraped_at") < cut) | F.col("scraped_at").isNull())
    state = tempfile.mkdtemp(prefix="refresh-test-")
    refresh_current_tables(spark, state, old, 0)
    paths = refresh_current_tables(spark, state, new, 1)
    refreshed = spark.read.schema(schemas.FEATURES).parquet(paths["features"])
    full = engineer_features(current_catalog(clean))
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted(tuple(r) for r in full.collect())


def test_dedupe_after_trim_collapses_padded_copies(spark):
    df = raw_rows(spark, [
        {"appid": 1, "name": "a", "scraped_at": T0},
        {"appid": 1, "name": " a ", "scraped_at": T0},
    ])
    assert clean_listings(df).count() == 2
    assert clean_listings(df, dedupe_after_trim=True).count() == 1


def test_text_readers_keep_every_line(spark, tmp_path):
    from shelfwise.sources.report_lines import read_keyed_metrics, read_labelled_values

    # Made-up result files with one malformed line each.
    (tmp_path / "tier.txt").write_text("Free\t1.50\nHigh\n")
    (tmp_path / "corr.txt").write_text("Correlation between A and Success: 0.5\t\nbroken\n")
    tiers = read_keyed_metrics(spark, str(tmp_path / "tier.txt"), "key", ["value"]).collect()
    corr = read_labelled_values(spark, str(tmp_path / "corr.txt")).collect()
    assert sorted(r.accepted for r in tiers) == [False, True]
    assert sorted(r.accepted for r in corr) == [False, True]


def test_quarantine_expands_many_copies_in_chunks(spark):
    from shelfwise.operators.cleaning import quarantine_from_triage, triage_listings

    # One made-up row seen 25 times and another seen 3 times, expanded in chunks of 4 copies.
    rows = [{"appid": 5, "name": "x", "scraped_at": T0}] * 25 + [{"appid": 6, "name": "y", "scraped_at": T0}] * 3
    q = quarantine_from_triage(triage_listings(raw_rows(spark, rows)), copies_per_chunk=4)
    counts = {r.app_id: r["count"] for r in q.groupBy("app_id").count().collect()}
    assert counts == {5: 24, 6: 2}


@pytest.mark.parametrize("group", [clean_listings, count_copies])
def test_whole_rows_are_grouped_after_they_are_dealt_out(spark, group):
    plan = group(normalize_key(raw_rows(spark, [{"appid": 1, "name": "a"}])))._jdf.queryExecution().sparkPlan().toString()
    # The plan lists the last step first: no grouping may stand below the dealing out.
    assert "HashAggregate" in plan and "REPARTITION_BY_COL" in plan
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")
