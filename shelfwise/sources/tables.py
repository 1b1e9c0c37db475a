"""The stored tables, read with explicit schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Reading with a schema skips inference and lets Spark push
filters and column pruning into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfwise import schemas

KEY_NAMES = ("appid", "steam_appid", "app_id")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing captures (``game_listings``), the game key named ``appid`` whatever the file calls it."""
    stored = load_stored_listings(spark, tables_dir)
    return stored.withColumnsRenamed({name: "appid" for name in KEY_NAMES if name in stored.columns})


def load_stored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing captures with the column names of the file."""
    path = table_path(tables_dir, "game_listings")
    return spark.read.schema(listing_schema(spark, path)[0]).parquet(path)


def listing_schema(spark: SparkSession, path: str) -> tuple[StructType, str]:
    """The listing schema with the key under the name that the files at ``path`` give it, and that name.

    An explicit schema reads an absent column as nulls, which would drop every
    row without an error; so the files' own columns are looked at first.
    """
    names = spark.read.parquet(path).columns
    keys = [name for name in KEY_NAMES if name in names]
    if len(keys) != 1:
        raise ValueError(f"listings need exactly one key column of {KEY_NAMES}, found {keys}")
    fields = [StructField(keys[0], f.dataType) if f.name == "appid" else f for f in schemas.LISTINGS]
    return StructType(fields), keys[0]


def load_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System requirement texts per game (``game_requirements``)."""
    return spark.read.schema(schemas.REQUIREMENTS).parquet(table_path(tables_dir, "game_requirements"))


def load_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of report result files awaiting export (``report_lines``)."""
    return spark.read.schema(schemas.REPORT_LINES).parquet(table_path(tables_dir, "report_lines"))


def stream_listings(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing captures read as a stream from a folder or a single Parquet file.

    A folder is watched for new files; a single file is read through a glob
    so the file source accepts it.  ``files_per_batch`` bounds the size of a
    micro-batch.
    """
    schema, key = listing_schema(spark, source)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = source.rstrip("/")
    if path.endswith(".parquet") and not _is_folder(spark, path):
        parent, _, leaf = path.rpartition("/")
        reader = reader.option("basePath", parent)
        path = f"{parent}/{leaf[:-1]}[{leaf[-1]}]"
    return reader.parquet(path).withColumnRenamed(key, "appid")


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
