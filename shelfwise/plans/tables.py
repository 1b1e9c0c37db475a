"""Shared derived tables: cleaned catalog, features, current catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.scores import sentiment_score
from shelfwise.operators.cleaning import clean_listings
from shelfwise.operators.current import current_catalog
from shelfwise.operators.features import engineer_features
from shelfwise.sources.tables import load_listings


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_listings(load_listings(spark, tables_dir))


def featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every cleaned row.

    The price range for scaling comes from the cleaned rows before removal
    of exact copies: copies cannot change a minimum or maximum, and the
    range then costs a scan with partial aggregation instead of a second
    whole-row shuffle.
    """
    raw = load_listings(spark, tables_dir)
    return engineer_features(clean_listings(raw), bounds_from=clean_listings(raw, dedupe=False))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``featured`` with the columns that the classifiers read, so that only those are shuffled."""
    columns = (
        "app_id", "scraped_at", "name", "genres", "price", "average_playtime", "positive_ratings", "negative_ratings"
    )
    rows = clean_listings(load_listings(spark, tables_dir), columns=columns)
    return rows.withColumn("sentiment_score", sentiment_score())


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest capture of every game; exact copies cannot change it, so they are not removed first."""
    return current_catalog(clean_listings(load_listings(spark, tables_dir), dedupe=False))


def current_featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the current catalog, price scaled over the current table."""
    return engineer_features(current(spark, tables_dir))
