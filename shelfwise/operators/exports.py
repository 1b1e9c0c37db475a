"""Result-file exports: parsing report lines into documents.

Report jobs leave text lines; the exports parse them into typed rows (and
JSON documents), keep every accepted line, and list the rejected ones so
operators can inspect them.  Accepted plus rejected always equals the
input, because both come from one ``accepted`` flag.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.report_lines import parse_keyed_metrics, parse_labelled_values

GENRE_METRICS = ("success_metric", "average_playtime", "positive_ratings", "avg_price")


def parsed_tier_lines(lines: DataFrame) -> DataFrame:
    return parse_keyed_metrics(lines.where(F.col("report") == "tier"), "key", ["value"])


def parsed_genre_lines(lines: DataFrame) -> DataFrame:
    return parse_keyed_metrics(lines.where(F.col("report") == "genre"), "genre", list(GENRE_METRICS))


def parsed_correlation_lines(lines: DataFrame) -> DataFrame:
    return parse_labelled_values(lines.where(F.col("report") == "correlation"))


def tier_documents(lines: DataFrame) -> DataFrame:
    """Accepted tier lines: run_id, line_no, key, value."""
    return parsed_tier_lines(lines).where("accepted").select("run_id", "line_no", "key", "value")


def genre_documents(lines: DataFrame) -> DataFrame:
    """Accepted genre lines with their four metrics (the fourth is a mean price)."""
    return parsed_genre_lines(lines).where("accepted").select("run_id", "line_no", "genre", *GENRE_METRICS)


def correlation_values(lines: DataFrame) -> DataFrame:
    """One value per run and label: that of the accepted line with the highest line number."""
    return (
        parsed_correlation_lines(lines)
        .where("accepted")
        .groupBy("run_id", "label")
        .agg(F.max_by("value", "line_no").alias("value"))
    )


def correlation_documents(values: DataFrame) -> DataFrame:
    """One document per run: ``{label: value, ...}`` as a map column beside ``run_id``."""
    return values.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("values"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that none of the three exports accepts, unchanged."""
    cols = ["run_id", "line_no", "report", "line"]
    parts = [
        parsed_tier_lines(lines).where(~F.col("accepted")).select(*cols),
        parsed_genre_lines(lines).where(~F.col("accepted")).select(*cols),
        parsed_correlation_lines(lines).where(~F.col("accepted")).select(*cols),
        lines.where(~F.col("report").isin("tier", "genre", "correlation") | F.col("report").isNull()).select(*cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_lines(df: DataFrame, key: str, metrics, digits: int = 2) -> DataFrame:
    """``KEY<TAB>v1,...,vn`` text lines with the values rounded to ``digits``."""
    fmt = f"%.{digits}f"
    values = F.concat_ws(",", *[F.format_string(fmt, F.round(F.col(m), digits)) for m in metrics])
    return df.select(F.concat(F.col(key), F.lit("\t"), values).alias("value"))


def labelled_lines(df: DataFrame, label: str, value: str, template: str, digits: int = 2) -> DataFrame:
    """``template``-formatted labelled lines, e.g. ``Correlation between {} and Success: {}``."""
    fmt = f"%.{digits}f"
    before, _, after = template.partition("{}")
    middle, _, tail = after.partition("{}")
    return df.select(
        F.concat(F.lit(before), F.col(label), F.lit(middle), F.format_string(fmt, F.round(F.col(value), digits)), F.lit(tail)).alias(
            "value"
        )
    )
