"""Strict parsing of numbers that arrive as text.

A number is an optional sign, digits and an optional fraction.  Anything
else (blank, ``n/a``, ``$4.99``, ``1,299.00``, ``1d``) is not a number and
parses to null.  A pattern guards the cast, so junk never reaches a cast
that ANSI mode would turn into an error, and forms that Spark's own cast
accepts but the catalog rules do not (``1d``, `` 1``) stay null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the text is a number, false otherwise; null stays null."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_double(c) -> Column:
    """The text as a double, or null when it is not a number."""
    c = _col(c)
    return F.when(is_number(c), c.try_cast("double"))


def parse_long(c) -> Column:
    """The text as a bigint (fraction truncated), or null when it is not a number."""
    c = _col(c)
    return F.when(is_number(c), F.split_part(c, F.lit("."), F.lit(1)).try_cast("bigint"))
