"""Cleaning the listing capture stream, with restart-safe outputs.

Captures arrive as Parquet files; each micro-batch is handled in
``foreachBatch``:

1. Raw rows are grouped with their copy count and a fingerprint (SHA-256
   of the whole row as JSON, nulls included).
2. Fingerprints already stored by earlier batches mark rows as repeats.
   The fingerprint table is partitioned by capture month, and exact copies
   share their capture time, so a batch reads only the months it holds
   (about three when captures arrive up to 60 days late); late copies are
   still matched however late they are.
3. New rows are cleaned exactly as the batch cleaning job does; dropped
   rows go to the quarantine with their reason.
4. Consumers receive the cleaned rows of the batch and write what they
   maintain (tier and genre partial sums, current catalog, daily counts).

Every output of batch N is written to a ``batch_id=N`` folder, replacing
earlier contents, and reads of stored state only look at batches before N.
Spark's checkpoint records which input files belong to which batch, so a
batch re-run after a failure or restart reads the same files and rewrites
the same folders: no row is lost or counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators.cleaning import (
    clean_from_triage,
    count_copies,
    normalize_key,
    quarantine_from_triage,
    triage_counted,
)
from shelfwise.sources.tables import stream_listings

CLEAN_COLUMNS = [f.name for f in schemas.CLEAN.fields]
# Stored fingerprints: partition values are read as text, never inferred.
SEEN_SCHEMA = "fingerprint string, batch_id int, capture_month string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema=None) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``path``; None when there are none."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.where(F.col("batch_id") < batch_id)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=None) -> None:
    """Write one batch's rows to ``path/batch_id=N``, replacing a partial earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


class CatalogStream:
    """A restart-safe cleaning stream with pluggable consumers of the cleaned rows.

    ``consumers`` are callables ``(spark, clean_batch, batch_id)`` invoked
    after the batch's cleaned rows are known.
    """

    def __init__(self, out_dir: str, consumers=(), keep_clean: bool = True, keep_quarantine: bool = True):
        self.out_dir = out_dir.rstrip("/")
        self.consumers = list(consumers)
        self.keep_clean = keep_clean
        self.keep_quarantine = keep_quarantine

    @property
    def clean_path(self) -> str:
        return f"{self.out_dir}/clean"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def seen_path(self) -> str:
        return f"{self.out_dir}/seen"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    def triage(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        raw = normalize_key(batch)
        cols = raw.columns
        # Microseconds, and the UTC month: exact, and the same in every session time zone.
        micros = F.unix_micros("scraped_at")
        exact = [micros.alias(c) if c == "scraped_at" else F.col(c) for c in cols]
        fingerprint = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
        day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
        month_key = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))
        counted = count_copies(raw).withColumns({"fingerprint": fingerprint, "capture_month": month_key})
        seen = earlier_batches(spark, self.seen_path, batch_id, SEEN_SCHEMA)
        if seen is not None:
            # A handful of months; named in the filter, only their folders are read.
            months = [row[0] for row in raw.select(month_key).distinct().collect()]
            seen = seen.where(F.col("capture_month").isin(months))
            marks = seen.select("capture_month", "fingerprint").distinct().withColumn("_seen", F.lit(True))
            counted = counted.join(marks, ["capture_month", "fingerprint"], "left")
        else:
            counted = counted.withColumn("_seen", F.lit(False))
        counted = counted.persist()
        triaged = triage_counted(counted, cols, seen="_seen")
        keys = counted.where(~F.coalesce(F.col("_seen"), F.lit(False))).select("capture_month", "fingerprint")
        return counted, triaged, keys

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted, triaged, keys = self.triage(batch, batch_id)
        try:
            clean = clean_from_triage(triaged, CLEAN_COLUMNS)
            if self.keep_clean:
                write_batch(clean, self.clean_path, batch_id)
            if self.keep_quarantine:
                write_batch(quarantine_from_triage(triaged), self.quarantine_path, batch_id)
            for consumer in self.consumers:
                consumer(spark, clean, batch_id)
            # Fingerprints are stored last: a batch that fails before this
            # point is re-run from scratch without seeing its own rows.
            write_batch(keys, self.seen_path, batch_id, partition_by=["capture_month"])
        finally:
            counted.unpersist()

    def run(self, spark: SparkSession, source: str, files_per_batch: int | None = None) -> None:
        """Process every file available in ``source`` now, resuming from the checkpoint."""
        query = (
            stream_listings(spark, source, files_per_batch)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def cleaned(self, spark: SparkSession) -> DataFrame:
        """The cleaned table so far (all batches)."""
        return spark.read.parquet(self.clean_path).select(*CLEAN_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path).drop("batch_id")
