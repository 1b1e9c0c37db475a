"""Parsers of report result lines.

Report jobs write keyed lines (``KEY<TAB>v1,...,vn``) or labelled lines
(``label: value``).  A line is first stripped of surrounding white space
(spaces, tabs, carriage returns, line feeds).  The parsers never drop a
line: they add an ``accepted`` flag, so exports keep accepted lines and the
reject report keeps the rest, and the two always add up to the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numbers import NUMBER_PATTERN

_EDGE_SPACE = r"^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$"


def strip_space(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_keyed_metrics(lines: DataFrame, key: str, metrics, line_col: str = "line") -> DataFrame:
    """Parse ``KEY<TAB>v1,...,vn`` lines into ``key`` and one double per metric.

    A stripped line is accepted only with exactly one tab and exactly
    ``len(metrics)`` comma-separated numbers after it.
    """
    stripped = strip_space(line_col)
    halves = F.split(stripped, "\t")
    values = F.split(F.get(halves, 1), ",")
    n = len(metrics)
    ok = (F.size(halves) == 2) & (F.size(values) == n)
    for i in range(n):
        ok = ok & F.coalesce(F.get(values, i).rlike(NUMBER_PATTERN), F.lit(False))
    parsed = {key: F.when(ok, F.get(halves, 0))}
    for i, m in enumerate(metrics):
        parsed[m] = F.when(ok, F.get(values, i).try_cast("double"))
    parsed["accepted"] = F.coalesce(ok, F.lit(False))
    return lines.withColumns(parsed)


def parse_labelled_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``label: value`` lines into ``label`` and ``value``.

    The stripped line is split on ``:``; it is accepted when there are at
    least two parts and the second, stripped, is a number.  Parts after the
    second are ignored.
    """
    parts = F.split(strip_space(line_col), ":")
    second = strip_space(F.get(parts, 1))
    ok = F.coalesce((F.size(parts) >= 2) & second.rlike(NUMBER_PATTERN), F.lit(False))
    return lines.withColumns(
        {
            "label": F.when(ok, strip_space(F.get(parts, 0))),
            "value": F.when(ok, second.try_cast("double")),
            "accepted": ok,
        }
    )


def read_keyed_metrics(spark, path: str, key: str, metrics) -> "DataFrame":
    """Read ``KEY<TAB>v1,...,vn`` text files; every line is kept, with ``accepted``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_keyed_metrics(lines, key, metrics)


def read_labelled_values(spark, path: str) -> "DataFrame":
    """Read ``label: value`` text files; every line is kept, with ``accepted``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_labelled_values(lines)
