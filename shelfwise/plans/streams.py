"""Streaming jobs over the listing captures.

Each job reads ``game_listings`` as a stream (a folder of Parquet files
watched for new ones, or a single file), keeps its progress in a
checkpoint under ``state_dir`` (a new folder under the session's
checkpoint root by default), and returns the maintained table after all
available input is processed.  Running a job again with the same
``state_dir`` resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_folder
from shelfwise.sources.tables import table_path
from shelfwise.streaming.catalog_stream import CatalogStream
from shelfwise.streaming.consumers import CurrentCatalog, DailyCaptures, GenreProfile, TierSuccess


def _run(spark: SparkSession, tables_dir: str, job: str, state_dir: str | None, consumers_for, **kw):
    out = state_dir or run_folder(spark, job)
    consumers = consumers_for(out)
    stream = CatalogStream(out, consumers, **kw)
    stream.run(spark, table_path(tables_dir, "game_listings"))
    return stream, consumers


def ingest_listings_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The cleaned table appended by the stream (quarantine written beside it)."""
    stream, _ = _run(spark, tables_dir, "ingest", state_dir, lambda out: [])
    return stream.cleaned(spark)


def stream_tier_success(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    _, (tiers,) = _run(
        spark, tables_dir, "tier_stream", state_dir, lambda out: [TierSuccess(out)], keep_clean=False, keep_quarantine=False
    )
    return tiers.result(spark)


def stream_genre_profile(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    _, (genres,) = _run(
        spark, tables_dir, "genre_stream", state_dir, lambda out: [GenreProfile(out)], keep_clean=False, keep_quarantine=False
    )
    return genres.result(spark)


def stream_current_catalog(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    _, (current,) = _run(
        spark, tables_dir, "current_stream", state_dir, lambda out: [CurrentCatalog(out)], keep_clean=False, keep_quarantine=False
    )
    return current.result(spark)


def daily_capture_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    _, (daily,) = _run(
        spark, tables_dir, "daily_stream", state_dir, lambda out: [DailyCaptures(out)], keep_clean=False, keep_quarantine=False
    )
    return daily.result(spark)
