"""Consumers of the cleaned capture stream.

Means are kept as running sums: batch N adds its own to those of batch N-1 and
writes them as version N, so a batch reads one small table however long the
stream has run.  Daily counts keep a summary per batch.  A re-run batch
replaces its earlier attempt.  Results equal the batch job over the whole
table because sums, counts and distinct sets merge exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.tags import ALLOWED_GENRES, split_tags
from shelfwise.operators.correlations import complete
from shelfwise.operators.current import latest_per_key
from shelfwise.operators.features import add_row_features
from shelfwise.operators.reports import valid_tier_rows
from shelfwise.streaming.catalog_stream import CLEAN_COLUMNS, path_exists, write_batch

GENRE_MEASURES = ("success_metric", "average_playtime", "positive_ratings", "price")


def latest_version(spark: SparkSession, root: str) -> int:
    """The highest N of the completely written ``root/version=N``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(versions)


class RunningSums:
    """Sums by ``key`` over all batches so far, one small version per batch."""

    def __init__(self, root: str, key: str):
        self.root, self.key = root, key

    def add(self, spark: SparkSession, part: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the version before plus ``part``."""
        if batch_id > 0:
            before = f"{self.root}/version={batch_id - 1}"
            if not path_exists(spark, before):
                raise RuntimeError(f"no sums at {before}: running sums can't start in the middle of a stream")
            both = part.unionByName(spark.read.schema(part.schema).parquet(before))
            part = both.groupBy(self.key).agg(*[F.sum(c).alias(c) for c in part.columns if c != self.key])
        part.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/version={latest_version(spark, self.root)}")


class TierSuccess:
    """Running mean success per stored price tier (the first report job)."""

    def __init__(self, out_dir: str):
        self.sums = RunningSums(f"{out_dir}/tier_sums", "price_tier")
        self.table = f"{out_dir}/tier_table"

    def __call__(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        kept = valid_tier_rows(add_row_features(clean))
        part = kept.groupBy("price_tier").agg(
            F.sum("success_metric").alias("score_sum"), F.count(F.lit(1)).alias("row_count")
        )
        self.sums.add(spark, part, batch_id)
        # Emit the updated table after every batch.
        self.result(spark).write.mode("overwrite").parquet(self.table)

    def result(self, spark: SparkSession) -> DataFrame:
        mean = (F.col("score_sum") / F.col("row_count")).alias("avg_success")
        return self.sums.read(spark).select("price_tier", mean, "row_count").orderBy("price_tier")


class GenreProfile:
    """Running per-genre means over complete rows (the second report job)."""

    def __init__(self, out_dir: str, allowed=ALLOWED_GENRES):
        self.sums = RunningSums(f"{out_dir}/genre_sums", "genre")
        self.table = f"{out_dir}/genre_table"
        self.allowed = list(allowed)

    def __call__(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        feats = add_row_features(clean).where(complete(*GENRE_MEASURES))
        pieces = F.filter(F.transform(split_tags("genres"), lambda t: F.trim(t)), lambda t: t.isin(self.allowed))
        part = (
            feats.select(F.explode(pieces).alias("genre"), *GENRE_MEASURES)
            .groupBy("genre")
            .agg(*[F.sum(m).alias(m) for m in GENRE_MEASURES], F.count(F.lit(1)).alias("n"))
        )
        self.sums.add(spark, part, batch_id)
        self.result(spark).write.mode("overwrite").parquet(self.table)

    def result(self, spark: SparkSession) -> DataFrame:
        names = {"success_metric": "avg_success", "average_playtime": "avg_playtime",
                 "positive_ratings": "avg_positive_ratings", "price": "avg_price"}
        means = [(F.col(m) / F.col("n")).alias(names[m]) for m in GENRE_MEASURES]
        return self.sums.read(spark).select("genre", *means).orderBy("genre")


class DailyCaptures:
    """Cleaned captures and distinct games per UTC day of capture, late rows included."""

    def __init__(self, out_dir: str):
        self.counts = f"{out_dir}/daily_counts"
        self.pairs = f"{out_dir}/daily_games"

    def __call__(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        # The UTC day, whatever the session time zone.
        day = F.date_from_unix_date(F.floor(F.unix_micros("scraped_at") / 86_400_000_000).cast("int")).alias("day")
        dated = clean.where(F.col("scraped_at").isNotNull())
        write_batch(dated.groupBy(day).agg(F.count(F.lit(1)).alias("captures")), self.counts, batch_id)
        write_batch(dated.select(day, "app_id").distinct(), self.pairs, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        captures = spark.read.parquet(self.counts).groupBy("day").agg(F.sum("captures").alias("captures"))
        games = spark.read.parquet(self.pairs).groupBy("day").agg(F.count_distinct("app_id").alias("games"))
        return captures.join(games, "day", "left").select(
            "day", F.col("captures").cast("bigint"), F.coalesce("games", F.lit(0)).cast("bigint").alias("games")
        )


class CurrentCatalog:
    """The current catalog, merged batch by batch into versioned snapshots.

    Snapshot N is snapshot N-1 merged with batch N.  Only games present in
    the batch are recomputed; a re-run batch rewrites the same snapshot
    from the same inputs, and late or repeated captures never displace a
    newer one because the merge is the same latest-capture rule.
    """

    def __init__(self, out_dir: str):
        self.root = f"{out_dir}/current"

    def snapshot(self, n: int) -> str:
        return f"{self.root}/version={n}"

    def __call__(self, spark: SparkSession, clean: DataFrame, batch_id: int) -> None:
        batch = clean.select(*CLEAN_COLUMNS)
        prev = self.snapshot(batch_id - 1)
        if batch_id > 0 and not path_exists(spark, prev):
            raise RuntimeError(f"no snapshot at {prev}: a current catalog can't start in the middle of a stream")
        if batch_id > 0:
            current = spark.read.parquet(prev)
            keys = batch.select("app_id").distinct()
            untouched = current.join(keys, "app_id", "left_anti")
            touched = current.join(keys, "app_id", "left_semi").unionByName(batch)
            merged = untouched.unionByName(latest_per_key(touched, ("app_id",)))
        else:
            merged = latest_per_key(batch, ("app_id",))
        merged.write.mode("overwrite").parquet(self.snapshot(batch_id))

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.snapshot(latest_version(spark, self.root))).select(*CLEAN_COLUMNS)
