"""Cleaning, quarantine, features and the current catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import features as feat
from shelfwise.operators.cleaning import clean_from_triage, quarantine_from_triage, triage_listings
from shelfwise.plans.tables import cleaned, current, current_featured, featured
from shelfwise import schemas
from shelfwise.session import run_folder
from shelfwise.sources.tables import load_listings


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing captures to the cleaned catalog (repeated captures kept)."""
    return cleaned(spark, tables_dir)


def quarantine_rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the reason, as ``write_clean_catalog`` stores them in full."""
    dropped = quarantine_from_triage(triage_listings(load_listings(spark, tables_dir)))
    return dropped.select("app_id", "name", "price", "scraped_at", "reason")


def write_clean_catalog(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write the cleaned table and, beside it, the quarantine.

    ``mode="overwrite"`` replaces earlier output; by default an existing
    table is an error.

    Both come from one grouping of the raw rows, checkpointed once so the
    two writes share it.
    """
    triaged = triage_listings(load_listings(spark, tables_dir)).checkpoint()
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean_from_triage(triaged, [f.name for f in schemas.CLEAN.fields]).write.mode(mode).parquet(clean_path)
    quarantine_from_triage(triaged).write.mode(mode).parquet(quarantine_path)
    return {"clean": clean_path, "quarantine": quarantine_path}


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns for every cleaned listing (genre flags excluded)."""
    return featured(spark, tables_dir)


def genre_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.genre_vocabulary(cleaned(spark, tables_dir))


def genre_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-hot genre flags in long form (one row per distinct listing and tag)."""
    clean = cleaned(spark, tables_dir)
    return feat.genre_flags_long(clean, feat.genre_vocabulary(clean))


def write_feature_table(spark: SparkSession, tables_dir: str, path: str, mode: str = "errorifexists") -> str:
    """Write the wide feature table, one ``is_<tag>`` column per vocabulary tag (``mode="overwrite"`` replaces)."""
    clean = cleaned(spark, tables_dir)
    tags = feat.vocabulary_tags(feat.genre_vocabulary(clean))
    with feat.case_sensitive(spark):
        feat.add_genre_flags(feat.engineer_features(clean), tags).write.mode(mode).parquet(path)
    return path


def catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the written feature table, flags included."""
    path = write_feature_table(spark, tables_dir, run_folder(spark, "features"))
    with feat.case_sensitive(spark):
        width = len(spark.read.parquet(path).columns)
    rows = spark.read.schema(schemas.FEATURES).parquet(path)
    return rows.agg(F.count(F.lit(1)).alias("row_count")).withColumn("column_count", F.lit(width).cast("int"))


def upsert_current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest capture of every game."""
    return current(spark, tables_dir)


def refresh_features_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the current catalog, equal to a full rebuild."""
    return current_featured(spark, tables_dir)


def refresh_current_tables(spark: SparkSession, state_dir: str, new_clean: DataFrame, version: int) -> dict:
    """Merge cleaned captures into the stored current catalog and refresh its feature table.

    ``state_dir`` holds ``current/version=N`` and ``features/version=N``.
    Version ``version`` is built from version ``version - 1`` (or from
    nothing when it is 0): only games in ``new_clean`` are merged and have
    their row features recomputed; the scaled price is recomputed for all
    rows, since the price range may move.  The batch and every result are
    stored and read back, so each step starts from a short plan, and a
    re-run of the same version rewrites the same folders.
    """
    from shelfwise.operators.current import current_catalog, merge_captures

    cur_path, feat_path, batch_path = f"{state_dir}/current", f"{state_dir}/features", f"{state_dir}/batches"
    new_clean.select(*[f.name for f in schemas.CLEAN.fields]).write.mode("overwrite").parquet(
        f"{batch_path}/version={version}"
    )
    batch = spark.read.schema(schemas.CLEAN).parquet(f"{batch_path}/version={version}")
    if version == 0:
        current = current_catalog(batch)
        current.write.mode("overwrite").parquet(f"{cur_path}/version=0")
        stored = spark.read.schema(schemas.CLEAN).parquet(f"{cur_path}/version=0")
        feat.engineer_features(stored).write.mode("overwrite").parquet(f"{feat_path}/version=0")
    else:
        before = spark.read.schema(schemas.CLEAN).parquet(f"{cur_path}/version={version - 1}")
        merged = merge_captures(before, batch)
        merged.write.mode("overwrite").parquet(f"{cur_path}/version={version}")
        stored = spark.read.schema(schemas.CLEAN).parquet(f"{cur_path}/version={version}")
        previous = spark.read.schema(schemas.FEATURES).parquet(f"{feat_path}/version={version - 1}")
        keys = batch.select("app_id").distinct()
        feat.refresh_features(previous, stored, keys).write.mode("overwrite").parquet(f"{feat_path}/version={version}")
    return {"current": f"{cur_path}/version={version}", "features": f"{feat_path}/version={version}"}
