"""Tag lists stored as ``;``-separated text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen store genres that the genre reports keep, case-sensitive.
ALLOWED_GENRES = (
    "Action",
    "Adventure",
    "Casual",
    "Early Access",
    "Gore",
    "Indie",
    "Massively Multiplayer",
    "RPG",
    "Racing",
    "Simulation",
    "Sports",
    "Strategy",
    "Violent",
)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def split_tags(c, sep=";") -> Column:
    """The pieces of a tag list, untrimmed; null stays null, ``""`` gives one empty piece."""
    # split takes a regex: escape the separator so any literal works.
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_col(c), pattern)


def tag_count(c, sep=";") -> Column:
    """Number of pieces of a tag list, empty pieces included; null for null."""
    return F.when(_col(c).isNotNull(), F.size(split_tags(c, sep)))


def distinct_trimmed_tags(c, sep=";", allowed=None) -> Column:
    """Distinct trimmed, non-empty pieces; optionally only those in ``allowed``."""
    pieces = F.transform(split_tags(c, sep), lambda t: F.trim(t))
    if allowed is None:
        kept = F.filter(pieces, lambda t: t != "")
    else:
        kept = F.filter(pieces, lambda t: t.isin(list(allowed)))
    return F.array_distinct(kept)


def allowed_genre_set(c="genres", allowed=ALLOWED_GENRES) -> Column:
    """Distinct allowed genres of a game, after trimming each piece."""
    return distinct_trimmed_tags(c, ";", allowed)
