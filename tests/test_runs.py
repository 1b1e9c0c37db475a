"""Whole-chain run, exploratory report set and file round trips."""

import os

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import reports as rep
from shelfwise.plans import runs
from shelfwise.plans.tables import cleaned, featured


def test_analysis_run_writes_every_output(spark, small_dir, tmp_path):
    out = {r.output: r.row_count for r in runs.catalog_analysis_run(spark, small_dir, str(tmp_path / "run")).collect()}
    clean = cleaned(spark, small_dir).count()
    assert out["clean"] == clean and out["features"] == clean
    assert out["tier_lines"] == rep.tier_success(featured(spark, small_dir)).count()
    assert out["correlation_lines"] == 3
    lines = [r.value for r in spark.read.text(str(tmp_path / "run" / "tier_lines")).collect()]
    assert all(len(line.split("\t")) == 2 and len(line.split("\t")[1].split(".")[1]) == 2 for line in lines)


def test_explore_matches_single_reports(spark, small_dir):
    got = runs.explore_catalog(spark, small_dir)
    feats = featured(spark, small_dir)
    tiers = {r.tier: r.avg_success for r in rep.tier_summary(feats).collect()}
    mine = {r.item: r.value for r in got.where(F.col("report") == "tier_summary").collect()}
    assert mine.keys() == tiers.keys()
    assert all(abs(mine[k] - tiers[k]) <= 1e-9 * abs(tiers[k]) for k in tiers)
    profile = {r.item: r.value for r in got.where(F.col("report") == "profile").collect()}
    assert profile == {"row_count": feats.count(), "column_count": len(feats.columns)}
    assert got.where(F.col("report") == "tier_games").agg(F.sum("value")).first()[0] == profile["row_count"]


def test_feature_documents_round_trip(spark, small_dir):
    back = runs.export_feature_documents(spark, small_dir)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in featured(spark, small_dir).collect())


def test_feature_documents_are_compressed(spark, small_dir):
    documents = runs.export_feature_documents(spark, small_dir)
    text = documents.agg(F.sum(F.length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))).first()[0]
    assert sum(os.path.getsize(name.removeprefix("file://")) for name in documents.inputFiles()) < text / 2


def test_missing_columns_are_named(spark, tmp_path):
    table = spark.createDataFrame([(1, 2.0)], "app_id long, price double")
    with pytest.raises(ValueError, match="genres.*pc_minimum"):
        runs.analyse_unified(table, str(tmp_path))
