"""Feature derivation over cleaned listings.

``engineer_features`` appends price tier, scaled price, rating totals,
sentiment, achievement flag, owner midpoint and the weighted success score
to every cleaned row.  The only table-wide input is the price range for
scaling; it is a one-row aggregate joined back by broadcast, so its size is
fixed whatever the table size.

Genre flags (one 0/1 column per vocabulary tag) need the vocabulary before
the plan can be built.  The vocabulary is computed by Spark and only its
distinct tags reach the driver, as names of columns; ``genre_flags_long``
gives the same flags in long form and keeps the vocabulary distributed.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import pricing, scores
from shelfwise.functions.tags import split_tags

FEATURE_COLUMNS = [f.name for f in schemas.FEATURES.fields]


def min_max_scale(df: DataFrame, col: str, out: str, bounds_from: DataFrame | None = None) -> DataFrame:
    """Rescale ``col`` to [0, 1]; null counts as 0, also for the bounds; a constant column gives 0.5.

    The minimum and maximum come from ``bounds_from`` (``df`` itself by
    default) as one scalar subquery: Spark computes it once and hands every
    task the two numbers.
    """
    source = df if bounds_from is None else bounds_from
    filled = F.coalesce(F.col(col), F.lit(0.0))
    # One scalar subquery returns both bounds; it is referenced once, as a column.
    bounds = source.select(F.struct(F.min(filled).alias("lo"), F.max(filled).alias("hi"))).scalar()
    bounded = df.withColumn("_bounds", bounds)
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    scaled = F.when(hi == lo, F.lit(0.5)).otherwise((filled - lo) / (hi - lo))
    return bounded.withColumn(out, scaled).drop("_bounds")


def add_row_features(df: DataFrame) -> DataFrame:
    """Per-row features (everything except the scaled price)."""
    return df.withColumns(
        {
            "price_tier": pricing.price_tier("price"),
            "total_ratings": scores.total_ratings(),
            "sentiment_score": scores.sentiment_score(),
            "has_achievements": scores.has_achievements(),
            "owners_numeric": scores.owners_midpoint("owners"),
        }
    ).withColumn("success_metric", scores.success_metric())


def engineer_features(clean: DataFrame, bounds_from: DataFrame | None = None) -> DataFrame:
    """Cleaned rows with the feature columns of ``schemas.FEATURES``, in that order.

    ``bounds_from`` names the table whose price range scales the price
    (``clean`` itself by default).
    """
    scaled = min_max_scale(clean, "price", "price_scaled", bounds_from)
    return add_row_features(scaled).select(*FEATURE_COLUMNS)


@contextmanager
def case_sensitive(spark):
    """Resolve column names case-sensitively inside the block, then restore the setting."""
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def genre_vocabulary(clean: DataFrame, col: str = "genres", sep: str = ";") -> DataFrame:
    """Distinct non-empty untrimmed tags with the number of rows containing each."""
    tags = F.explode(F.array_distinct(split_tags(col, sep))).alias("tag")
    return (
        clean.where(F.col(col).isNotNull())
        .select(tags)
        .where(F.col("tag") != "")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def flag_name(tag: str, prefix: str = "is_") -> str:
    return prefix + tag.replace(" ", "_")


def vocabulary_tags(vocabulary: DataFrame) -> list[str]:
    """The sorted tags of a vocabulary, one for each column of the wide table."""
    return sorted(r["tag"] for r in vocabulary.select("tag").collect())


def add_genre_flags(df: DataFrame, tags, col: str = "genres", match: str = "substring") -> DataFrame:
    """One 0/1 column ``is_<tag>`` (spaces as ``_``) per tag.

    ``match="substring"`` sets a flag when the tag occurs anywhere in the
    list (``Action RPG`` sets ``is_RPG``); ``match="token"`` needs an exact
    piece.  Null lists give zeros.  Raises when two tags map to the same
    column name.  Tags differing only in case (``Action``, ``action``) give
    distinct columns, which need case-sensitive resolution (see
    ``case_sensitive``) to be selected or written.
    """
    names = {}
    for tag in tags:
        name = flag_name(tag)
        if name in names or name in df.columns:
            raise ValueError(f"genre flag column {name!r} for tag {tag!r} collides with tag {names.get(name)!r}")
        names[name] = tag
    return df.withColumns({flag_name(t): tag_flag(col, t, match) for t in tags})


def tag_flag(col: str, tag: str, match: str = "substring"):
    """0/1 flag of one tag in a tag list column; null lists give 0."""
    if match == "substring":
        cond = F.col(col).contains(tag)
    elif match == "token":
        cond = F.array_contains(split_tags(col), tag)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return F.when(cond, 1).otherwise(0).cast("int")


def genre_flags_long(clean: DataFrame, vocabulary: DataFrame, col: str = "genres") -> DataFrame:
    """Genre flags in long form: one row per distinct listing row and tag of ``vocabulary``.

    Every listing meets every tag, since the result has a row for each pair.
    """
    rows = clean.dropDuplicates().select("app_id", "scraped_at", col)
    flag = F.when(F.col(col).contains(F.col("tag")), 1).otherwise(0).alias("flag")
    return rows.crossJoin(vocabulary.select("tag")).select("app_id", "scraped_at", "tag", flag)


def refresh_features(previous: DataFrame, current: DataFrame, changed_keys: DataFrame, key: str = "app_id") -> DataFrame:
    """Features of ``current`` reusing ``previous`` for games that did not change.

    ``previous`` is the feature table before the refresh, ``current`` the
    merged current catalog and ``changed_keys`` the keys touched by the new
    captures.  Row features are recomputed only for changed games; the
    scaled price depends on the whole table's price range, so it is
    recomputed for every row, which is a projection with one scalar
    subquery.  The result equals ``engineer_features(current)``.  Pass tables read from
    storage (see ``plans.catalog.refresh_current_tables``): built on long
    lineages, the plan grows too large for the optimizer to handle quickly.
    """
    kept = previous.join(changed_keys, key, "left_anti").select(*[c for c in FEATURE_COLUMNS if c != "price_scaled"])
    fresh = add_row_features(current.join(changed_keys, key, "left_semi")).select(*kept.columns)
    rows = kept.unionByName(fresh)
    return min_max_scale(rows, "price", "price_scaled", bounds_from=current).select(*FEATURE_COLUMNS)
