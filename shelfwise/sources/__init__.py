"""Readers of the stored tables and the file formats at the edges."""
from shelfwise.sources.report_lines import (
    parse_keyed_metrics,
    parse_labelled_values,
    read_keyed_metrics,
    read_labelled_values,
)
from shelfwise.sources.tables import (
    load_listings,
    load_report_lines,
    load_requirements,
    table_path,
)

__all__ = [
    "load_listings",
    "load_report_lines",
    "load_requirements",
    "parse_keyed_metrics",
    "parse_labelled_values",
    "read_keyed_metrics",
    "read_labelled_values",
    "table_path",
]
