"""Explicit schemas of the stored tables and of the derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw listing captures as delivered: numbers still arrive as text.
LISTINGS = _schema(
    ("appid", LongType()),
    ("name", StringType()),
    ("release_date", StringType()),
    ("english", IntegerType()),
    ("developer", StringType()),
    ("publisher", StringType()),
    ("platforms", StringType()),
    ("required_age", IntegerType()),
    ("categories", StringType()),
    ("genres", StringType()),
    ("user_tags", StringType()),
    ("achievements", StringType()),
    ("positive_ratings", StringType()),
    ("negative_ratings", StringType()),
    ("average_playtime", StringType()),
    ("median_playtime", StringType()),
    ("owners", StringType()),
    ("price", StringType()),
    ("scraped_at", TimestampType()),
)

# Cleaned catalog: the key is renamed and the measures are typed.
CLEAN = _schema(
    ("app_id", LongType()),
    ("name", StringType()),
    ("release_date", StringType()),
    ("english", IntegerType()),
    ("developer", StringType()),
    ("publisher", StringType()),
    ("platforms", StringType()),
    ("required_age", IntegerType()),
    ("categories", StringType()),
    ("genres", StringType()),
    ("user_tags", StringType()),
    ("achievements", LongType()),
    ("positive_ratings", DoubleType()),
    ("negative_ratings", DoubleType()),
    ("average_playtime", DoubleType()),
    ("median_playtime", DoubleType()),
    ("owners", StringType()),
    ("price", DoubleType()),
    ("scraped_at", TimestampType()),
)

# Columns the feature job appends to every cleaned row (genre flags aside).
FEATURE_EXTRA = _schema(
    ("price_tier", StringType()),
    ("price_scaled", DoubleType()),
    ("total_ratings", DoubleType()),
    ("sentiment_score", DoubleType()),
    ("has_achievements", IntegerType()),
    ("owners_numeric", LongType()),
    ("success_metric", DoubleType()),
)

FEATURES = StructType(CLEAN.fields + FEATURE_EXTRA.fields)

REQUIREMENTS = _schema(
    ("store_appid", LongType()),
    ("pc_minimum", StringType()),
    ("pc_recommended", StringType()),
    ("mac_requirements", StringType()),
    ("linux_requirements", StringType()),
)

REPORT_LINES = _schema(
    ("run_id", LongType()),
    ("report", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

SPLIT = _schema(("app_id", LongType()), ("is_test", BooleanType()))

# Measures typed as double by cleaning, and the one typed as bigint.
DOUBLE_MEASURES = ("positive_ratings", "negative_ratings", "average_playtime", "median_playtime")
LONG_MEASURES = ("achievements",)
