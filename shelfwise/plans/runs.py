"""File round trips, document export and whole-chain runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise import schemas
from shelfwise.operators import exports as ex
from shelfwise.operators import features as feat
from shelfwise.operators import reports as rep
from shelfwise.operators.cleaning import select_required
from shelfwise.plans.catalog import write_clean_catalog
from shelfwise.plans.exports import write_exports
from shelfwise.plans.history import mean_by_requirement, unified
from shelfwise.plans.models import classifier_scores
from shelfwise.plans.tables import cleaned, featured
from shelfwise.session import ensure_checkpoint_dir, run_folder
from shelfwise.sources.files import (
    drop_vector_columns,
    read_csv,
    read_json_documents,
    write_csv,
    write_json_documents,
    write_text_lines,
)


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalog written as headed CSV and read back with its schema."""
    path = run_folder(spark, "clean_csv")
    write_csv(cleaned(spark, tables_dir), path)
    return read_csv(spark, path, schemas.CLEAN)


def export_feature_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table stored as gzipped JSON documents (null fields kept), read back with its schema."""
    path = run_folder(spark, "feature_documents")
    write_json_documents(featured(spark, tables_dir), path, compression="gzip")
    return read_json_documents(spark, path, schemas.FEATURES)


def catalog_analysis_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Clean, derive features, run the three report jobs, write their lines and JSON exports.

    The cleaned table is written once and every later stage reads it back,
    so the raw feed is grouped a single time.  Returns one row per written
    output: its name, path and row count.  Without ``out_dir`` a new folder
    under the checkpoint root is used; ``mode="overwrite"`` replaces
    earlier output in ``out_dir``.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or run_folder(spark, "analysis_run")
    written = write_clean_catalog(spark, tables_dir, out, mode)
    clean = spark.read.schema(schemas.CLEAN).parquet(written["clean"])
    tags = feat.vocabulary_tags(feat.genre_vocabulary(clean))
    features_path = f"{out}/features"
    with feat.case_sensitive(spark):
        feat.add_genre_flags(feat.engineer_features(clean), tags).write.mode(mode).parquet(features_path)
    features = spark.read.schema(schemas.FEATURES).parquet(features_path)

    tiers = rep.tier_success(features)
    genres = rep.genre_profile(features)
    correlations = rep.review_correlations(features)
    labels = {
        "positive_ratings": "Positive Ratings",
        "negative_ratings": "Negative Ratings",
        "sentiment_score": "Sentiment Score",
    }
    label = _with_labels(correlations, labels)
    outputs = {
        "tier_lines": (ex.metric_lines(tiers, "price_tier", ["avg_success"]), "text"),
        "genre_lines": (
            ex.metric_lines(genres, "genre", ["avg_success", "avg_playtime", "avg_positive_ratings", "avg_price"]),
            "text",
        ),
        "correlation_lines": (
            ex.labelled_lines(label, "label", "correlation", "Correlation between {} and Success: {}"),
            "text",
        ),
        "tier_json": (tiers.select(tiers.price_tier.alias("key"), tiers.avg_success.alias("value")), "json"),
        "genre_json": (genres, "json"),
        "correlation_json": (correlations, "json"),
    }
    rows = [("clean", written["clean"]), ("quarantine", written["quarantine"]), ("features", features_path)]
    for name, (df, kind) in outputs.items():
        path = f"{out}/{name}"
        (write_text_lines if kind == "text" else write_json_documents)(df.coalesce(1), path, mode)
        rows.append((name, path))
    exports = write_exports(spark, tables_dir, f"{out}/exports", mode)
    rows += [(f"export_{k}", v) for k, v in exports.items()]
    counted = []
    for name, path in rows:
        reader = spark.read.text if name.endswith("_lines") else (
            spark.read.json if "json" in name or name.startswith("export_") else spark.read.parquet
        )
        n = reader(path).count() if name != "features" else features.count()
        counted.append((name, path, n))
    return spark.createDataFrame(counted, "output string, path string, row_count bigint")


def _with_labels(correlations: DataFrame, labels: dict) -> DataFrame:
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return correlations.withColumn("label", mapping[F.col("feature")])


#: Columns of the unified table that its reports and classifiers read.
REPORT_COLUMNS = (
    "app_id", "scraped_at", "genres", "price", "success_metric", "average_playtime", "positive_ratings", "negative_ratings", "sentiment_score", "pc_minimum"
)


def unified_reports(table: DataFrame) -> dict[str, tuple[DataFrame, str, str]]:
    """The exploratory reports over the unified table: each with its ordering mean and the column that breaks ties."""
    return {
        "top_genres_by_success": (rep.top_genres_by(table, "success_metric", "avg_success"), "avg_success", "genre"),
        "top_genres_by_playtime": (rep.top_genres_by(table, "average_playtime", "avg_playtime"), "avg_playtime", "genre"),
        "price_success_correlation": (rep.price_success_correlation(table), "correlation", "correlation"),
        "tier_summary": (rep.tier_summary(table), "avg_success", "tier"),
        "success_by_requirement": (mean_by_requirement(table, "success_metric", "avg_success"), "avg_success", "pc_minimum"),
        "playtime_by_requirement": (mean_by_requirement(table, "average_playtime", "avg_playtime"), "avg_playtime", "pc_minimum"),
        "success_by_sentiment": (rep.success_by_sentiment(table), "avg_success", "sentiment_score"),
        "ratings_success_correlation": (rep.ratings_success_correlation(table), "correlation", "correlation"),
        "playtime_by_price_range": (rep.playtime_by_price_range(table), "avg_playtime", "price_range"),
    }


def report_measures(name: str, report: DataFrame, by: str, tiebreak: str) -> DataFrame:
    """A short report in long form: a row for each of its rows and numeric columns, nulls kept."""
    texts = [f.name for f in report.schema if isinstance(f.dataType, StringType)]
    numbers = [c for c in report.columns if c not in texts]
    order = Window.orderBy(F.desc_nulls_last(by), F.asc_nulls_last(tiebreak))
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    item = F.col(texts[0]) if texts else F.lit(None).cast("string")
    placed = report.select(item.alias("item"), F.row_number().over(order).alias("position"), measures.alias("measures"))
    return placed.select(F.lit(name).alias("report"), "position", "item", F.inline("measures"))


def unified_analysis_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the unified table as headed, gzipped CSV, read it back, and derive every report and classifier score from it.

    ``out_dir`` (a new folder under the checkpoint root by default) gets ``unified``,
    ``reports`` and ``classifier_scores``; ``mode="overwrite"`` replaces those of an earlier
    run.  Fails, naming them, if columns that the reports need are missing.
    Returns the reports: ``report``, ``position`` (from 1), ``item``, ``measure`` and ``value``.
    """
    out = out_dir or run_folder(spark, "unified_analysis")
    table = unified(spark, tables_dir)
    write_csv(table, f"{out}/unified", mode=mode, mark_nulls=True, compression="gzip")
    stored = read_csv(spark, f"{out}/unified", drop_vector_columns(table).schema, mark_nulls=True)
    return analyse_unified(stored, out, mode)


def analyse_unified(table: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """The reports and classifier scores of a stored unified table, written to ``out_dir``; returns the reports."""
    spark = table.sparkSession
    rows = select_required(table, REPORT_COLUMNS).persist()
    size = rep.table_profile(rows).withColumn("column_count", F.lit(len(table.columns)))
    parts = {**unified_reports(rows), "table_size": (size, "row_count", "column_count")}
    result = reduce(DataFrame.unionByName, (report_measures(name, *part) for name, part in parts.items()))
    result.coalesce(1).write.mode(mode).parquet(f"{out_dir}/reports")
    classifier_scores(rows).coalesce(1).write.mode(mode).parquet(f"{out_dir}/classifier_scores")
    rows.unpersist()
    return spark.read.schema(result.schema).parquet(f"{out_dir}/reports")


def explore_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory report set over one persisted feature projection, as (report, item, value) rows."""
    features = featured(spark, tables_dir)
    width = len(features.columns)
    features = features.select(
        "genres", "price", "success_metric", "average_playtime", "positive_ratings", "sentiment_score"
    )
    features = features.persist()
    parts = {
        "top_genres_by_success": rep.top_genres_by(features, "success_metric", "value").select(
            F.col("genre").alias("item"), "value"
        ),
        "top_genres_by_playtime": rep.top_genres_by(features, "average_playtime", "value").select(
            F.col("genre").alias("item"), "value"
        ),
        "tier_summary": rep.tier_summary(features).select(F.col("tier").alias("item"), F.col("avg_success").alias("value")),
        "success_by_sentiment": rep.success_by_sentiment(features).select(
            F.col("sentiment_score").cast("string").alias("item"), F.col("avg_success").alias("value")
        ),
        "playtime_by_price_range": rep.playtime_by_price_range(features).select(
            F.col("price_range").alias("item"), F.col("avg_playtime").alias("value")
        ),
        "price_success_correlation": rep.price_success_correlation(features).select(
            F.lit("price").alias("item"), F.col("correlation").alias("value")
        ),
        "ratings_success_correlation": rep.ratings_success_correlation(features).select(
            F.lit("positive_ratings").alias("item"), F.col("correlation").alias("value")
        ),
        "tier_games": rep.tier_summary(features).select(F.col("tier").alias("item"), F.col("game_count").alias("value")),
        "profile": features.agg(
            F.count(F.lit(1)).alias("row_count"), F.lit(width).cast("long").alias("column_count")
        ).unpivot([], ["row_count", "column_count"], "item", "value"),
    }
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("report"), "item", F.col("value").cast("double"))
        out = part if out is None else out.unionByName(part)
    path = run_folder(spark, "explore")
    out.write.mode("overwrite").parquet(path)
    features.unpersist()
    return spark.read.parquet(path)
