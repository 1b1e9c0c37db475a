"""Export jobs: report lines to documents, and the reject list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import exports as ex
from shelfwise.session import run_folder
from shelfwise.sources.files import read_json_documents, write_json_documents
from shelfwise.sources.tables import load_report_lines


def _written(spark: SparkSession, documents: DataFrame, name: str) -> DataFrame:
    path = run_folder(spark, name)
    write_json_documents(documents, path)
    return read_json_documents(spark, path, documents.schema)


def export_tier_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier lines as JSON documents, read back from a new folder."""
    return _written(spark, ex.tier_documents(load_report_lines(spark, tables_dir)), "tier_json")


def export_genre_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre lines as JSON documents, read back from a new folder."""
    return _written(spark, ex.genre_documents(load_report_lines(spark, tables_dir)), "genre_json")


def export_correlation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON object of labels and values per run, read back from a new folder as rows."""
    documents = ex.correlation_documents(ex.correlation_values(load_report_lines(spark, tables_dir)))
    return _written(spark, documents, "correlation_json").select("run_id", F.explode("values").alias("label", "value"))


def report_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.rejected_lines(load_report_lines(spark, tables_dir))


def write_exports(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Write the three exports as JSON documents and the rejected lines beside them (``mode="overwrite"`` replaces)."""
    lines = load_report_lines(spark, tables_dir)
    paths = {
        "tier": f"{out_dir}/tier_json",
        "genre": f"{out_dir}/genre_json",
        "correlation": f"{out_dir}/correlation_json",
        "rejects": f"{out_dir}/rejected_lines",
    }
    write_json_documents(ex.tier_documents(lines), paths["tier"], mode)
    write_json_documents(ex.genre_documents(lines), paths["genre"], mode)
    write_json_documents(ex.correlation_documents(ex.correlation_values(lines)), paths["correlation"], mode)
    write_json_documents(ex.rejected_lines(lines), paths["rejects"], mode)
    return paths
