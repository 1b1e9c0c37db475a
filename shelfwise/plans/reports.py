"""Report jobs over the feature table and the current catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models import factors
from shelfwise.operators import benchmarks, player_tags, rivals
from shelfwise.operators import reports as rep
from shelfwise.plans.tables import current_featured, featured
from shelfwise.sources.tables import load_listings, load_stored_listings

# Report jobs over all feature rows.


def tier_success_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.tier_success(featured(spark, tables_dir))


def genre_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_profile(featured(spark, tables_dir))


def review_correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.review_correlations(featured(spark, tables_dir))


def review_correlations_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.review_correlations_by_tier(featured(spark, tables_dir))


def top_genres_by_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_genres_by(featured(spark, tables_dir), "success_metric", "avg_success")


def top_genres_by_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_genres_by(featured(spark, tables_dir), "average_playtime", "avg_playtime")


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.tier_summary(featured(spark, tables_dir))


def success_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.success_by_sentiment(featured(spark, tables_dir))


def playtime_by_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.playtime_by_price_range(featured(spark, tables_dir))


def price_success_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.price_success_correlation(featured(spark, tables_dir))


def ratings_success_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.ratings_success_correlation(featured(spark, tables_dir))


def free_share_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.free_share_by_genre(featured(spark, tables_dir))


# Reports over the current catalog (one row per game).


def genre_tier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_tier_matrix(current_featured(spark, tables_dir))


def top_games_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_games_per_genre(current_featured(spark, tables_dir))


def success_percentile_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.success_percentile_in_genre(current_featured(spark, tables_dir))


def top_games_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_games_overall(current_featured(spark, tables_dir))


def publisher_success_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.publisher_success_summary(current_featured(spark, tables_dir))


def publisher_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.publisher_concentration(current_featured(spark, tables_dir))


def developer_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.developer_leaderboard(current_featured(spark, tables_dir))


def release_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.release_year_trends(current_featured(spark, tables_dir))


def platform_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.platform_count(current_featured(spark, tables_dir))


def success_by_platform_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.success_by_platform_count(current_featured(spark, tables_dir))


def platform_support_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.platform_support_summary(current_featured(spark, tables_dir))


def owners_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.owners_distribution(current_featured(spark, tables_dir))


def achievement_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.achievement_effect(current_featured(spark, tables_dir))


def sentiment_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.sentiment_band_report(current_featured(spark, tables_dir))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.category_report(current_featured(spark, tables_dir))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_cooccurrence(current_featured(spark, tables_dir))


def top_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_user_tags(current_featured(spark, tables_dir))


def user_tag_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which player tags go with successful games: games and mean success per tag."""
    return rep.user_tag_success(current_featured(spark, tables_dir))


def approx_top_user_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.frequent_user_tags(current_featured(spark, tables_dir))


def measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.measure_correlations(current_featured(spark, tables_dir))


def genre_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.genre_correlations(current_featured(spark, tables_dir))


def median_playtime_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.playtime_quartiles_by_genre(current_featured(spark, tables_dir))


def success_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.success_histogram(current_featured(spark, tables_dir))


def approx_success_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_success_quantiles_by_genre(current_featured(spark, tables_dir))


def approx_distinct_publishers_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_distinct_publishers_by_genre(current_featured(spark, tables_dir))


# Audits of the raw feed.


def duplicate_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.duplicate_listing_audit(load_listings(spark, tables_dir))


def column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.column_quality(load_stored_listings(spark, tables_dir))


def success_by_release_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.success_by_release_month(current_featured(spark, tables_dir))


def publisher_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.publisher_tier_mix(current_featured(spark, tables_dir))


def success_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.success_factors(current_featured(spark, tables_dir))


def price_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.price_benchmark(current_featured(spark, tables_dir))


def tier_success_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.tier_success_intervals(current_featured(spark, tables_dir))


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_tags.frequent_tag_sets(current_featured(spark, tables_dir))


def similar_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_tags.similar_games(current_featured(spark, tables_dir))


def release_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rivals.release_competition(current_featured(spark, tables_dir))
