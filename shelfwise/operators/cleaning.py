"""Cleaning of raw listing captures.

Steps, in order: rename the key alias to ``app_id``; drop rows equal in
every raw column (so copies that differ only by padding both survive);
trim spaces from every string column but price; parse price and the
measures strictly; drop rows null in every column, then rows without key
or name; finally turn empty strings into null.

One grouping over all raw columns serves both the cleaned table and the
quarantine of dropped rows: each distinct raw row carries its copy count,
so duplicates are explained without a second shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from shelfwise import schemas
from shelfwise.functions.numbers import parse_double, parse_long

KEY = "app_id"
# Names under which listing feeds deliver the game key.
KEY_ALIASES = ("appid", "steam_appid")
REASONS = ("duplicate", "empty", "no_key", "no_name")


def normalize_key(df: DataFrame, aliases=KEY_ALIASES, key: str = KEY) -> DataFrame:
    """Rename whichever key alias is present to ``key``.

    Raises when none of the aliases or the key is present, or when more than
    one is, since two key columns would be ambiguous.
    """
    present = [c for c in (key, *aliases) if c in df.columns]
    if not present:
        raise ValueError(f"listing table has no key column: expected one of {(key, *aliases)}")
    if len(present) > 1:
        raise ValueError(f"listing table has conflicting key columns: {present}")
    return df if present[0] == key else df.withColumnRenamed(present[0], key)


def select_required(df: DataFrame, cols) -> DataFrame:
    """Project ``cols``, naming every missing one in the error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*cols)


def _typed_columns(df: DataFrame, key: str = KEY) -> dict:
    """Trimmed and parsed values of every column, keyed by name."""
    out = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name == "price":
            out[field.name] = parse_double(F.trim(c))
        elif field.name in schemas.DOUBLE_MEASURES:
            out[field.name] = parse_double(F.trim(c))
        elif field.name in schemas.LONG_MEASURES:
            out[field.name] = parse_long(F.trim(c))
        elif isinstance(field.dataType, StringType):
            out[field.name] = F.trim(c)
        else:
            out[field.name] = c
    return out


def _blank_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f.name: F.nullif(F.col(f.name), F.lit(""))
            for f in df.schema.fields
            if isinstance(f.dataType, StringType)
        }
    )


def _all_null(cols) -> "F.Column":
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNull()
    return cond


def clean_listings(raw: DataFrame, dedupe: bool = True, dedupe_after_trim: bool = False, columns=None) -> DataFrame:
    """The cleaned catalog: one row per surviving raw row, typed as ``schemas.CLEAN``.

    The plan is one filter and one projection over the deduplicated raw
    rows.  A row with a key is never null in every column, so the key and
    name checks also drop the empty rows.  Keeping the expressions in a
    single projection (rather than a chain of aliasing projections) keeps
    Catalyst's constraint inference small when callers filter the result.

    ``dedupe=False`` skips the removal of exact raw copies (and its
    shuffle); statistics that copies cannot change, such as the price
    range, can be computed from those rows.  ``dedupe_after_trim=True``
    removes copies after trimming and parsing instead, so copies that
    differ only by padding collapse too.

    ``columns`` names the only columns to return, key and name among them.  Copies
    are still rows equal in every raw column, but the others are not shuffled.
    """
    df = normalize_key(raw)
    if dedupe and dedupe_after_trim:
        cleaned = clean_listings(raw, dedupe=False).dropDuplicates()
        return cleaned if columns is None else cleaned.select(*columns)
    if columns is not None:
        df = distinct_rows(df, columns) if dedupe else df.select(*columns)
    elif dedupe:
        df = gathered(df).dropDuplicates()
    typed = _typed_columns(df)
    kept = df.where(F.col(KEY).isNotNull() & typed["name"].isNotNull())
    parsed = {"price", *schemas.DOUBLE_MEASURES, *schemas.LONG_MEASURES}
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in parsed}
    return kept.select(*[(F.nullif(v, F.lit("")) if k in strings else v).alias(k) for k, v in typed.items()])


def gathered(df: DataFrame) -> DataFrame:
    """``df`` with all copies of a row in one task, to be grouped by whole rows.

    Whole rows seldom repeat, so grouping them where they are read removes next to
    nothing and holds a file's share of rows in memory; here a task holds one partition.
    """
    return df.repartition(*df.columns)


def row_digest(df: DataFrame) -> "F.Column":
    """SHA-256 of a whole row: of every value with its length in front, a dash for null."""
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        # Microseconds are exact, where the text of a time repeats when clocks are set back.
        text = (F.unix_micros(value) if isinstance(field.dataType, TimestampType) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def distinct_rows(df: DataFrame, columns) -> DataFrame:
    """``columns`` of every distinct row of ``df``; rows that differ elsewhere only are all kept."""
    rows = df.select(row_digest(df).alias("_digest"), *columns)
    return rows.repartition("_digest").dropDuplicates().drop("_digest")


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct raw rows with their number of copies, ``_copies``."""
    return gathered(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def triage_counted(counted: DataFrame, raw_columns, seen: str | None = None) -> DataFrame:
    """Type distinct raw rows and say what cleaning does with them.

    ``counted`` holds distinct raw rows with ``_copies``.  When ``seen``
    names a boolean column, rows already seen in earlier input are
    duplicates in every copy.  Adds ``_first`` (the first copy is new),
    ``_dups`` (copies that are duplicates), ``_reason`` (null for a first
    copy that survives cleaning, else ``empty``, ``no_key`` or ``no_name``)
    and ``_raw``, the row as it was delivered.
    """
    typed = _typed_columns(counted.select(*raw_columns))
    first = F.lit(True) if seen is None else ~F.coalesce(F.col(seen), F.lit(False))
    reason = (
        F.when(_all_null(typed.values()), "empty")
        .when(typed[KEY].isNull(), "no_key")
        .when(typed["name"].isNull(), "no_name")
    )
    return counted.select(
        *[v.alias(k) for k, v in typed.items()],
        F.struct(*raw_columns).alias("_raw"),
        first.alias("_first"),
        F.when(first, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_dups"),
        F.when(first, reason).alias("_reason"),
    )


def triage_listings(raw: DataFrame) -> DataFrame:
    """``triage_counted`` over a whole raw table: one grouping serves cleaning and quarantine."""
    df = normalize_key(raw)
    return triage_counted(count_copies(df), df.columns)


def clean_from_triage(triaged: DataFrame, columns) -> DataFrame:
    """Cleaned rows from triaged rows: one per distinct, new, surviving raw row."""
    kept = triaged.where(F.col("_first") & F.col("_reason").isNull())
    return _blank_to_null(kept.select(*columns))


COPIES_PER_CHUNK = 1_000_000


def quarantine_from_triage(triaged: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Dropped raw rows, every column as delivered, with the ``reason``; one row per dropped copy.

    A new row's first copy gets its cleaning reason, if any; every other
    copy is a ``duplicate``.  Copies are expanded in two steps: a row's
    copies become chunks of at most ``copies_per_chunk``, the chunks are
    spread over tasks, and each chunk expands to its rows, so a row
    repeated billions of times does not leave one task writing them all.
    """
    first = triaged.where(F.col("_first") & F.col("_reason").isNotNull()).select("_raw.*", F.col("_reason").alias("reason"))
    dups = F.col("_dups")
    chunks = F.ceil(dups / copies_per_chunk).cast("long")
    chunked = triaged.where(dups > 0).select(
        "_raw", dups, F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("_chunk")
    )
    sized = chunked.withColumn(
        "_n", F.least(F.lit(copies_per_chunk).cast("long"), F.col("_dups") - F.col("_chunk") * copies_per_chunk)
    )
    spread = sized.repartition(F.col(f"_raw.{KEY}"), F.col("_chunk"))
    copies = spread.select("_raw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_i"))
    return first.unionByName(copies.select("_raw.*", F.lit("duplicate").alias("reason")))


def quarantine_listings(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with ``reason``; together with the cleaned rows they make the input."""
    return quarantine_from_triage(triage_listings(raw))
