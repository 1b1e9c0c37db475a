"""Reports over feature rows and over the current catalog.

Each function takes a feature DataFrame (all captures, or the current
catalog's features where noted) and returns a small result DataFrame.
Grouping is always ``groupBy().agg`` (partial aggregation before the
shuffle) and rankings are distributed top-k, so no report collects rows to
the driver or sends a whole group to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir
from shelfwise.functions import pricing
from shelfwise.functions.numbers import NUMBER_PATTERN
from shelfwise.functions.tags import ALLOWED_GENRES, allowed_genre_set, distinct_trimmed_tags, split_tags, tag_count
from shelfwise.operators.cleaning import gathered
from shelfwise.operators.correlations import complete, pearson, pearson_zero_filled
from shelfwise.operators.grouping import mean_of, share, top_k, top_k_per_group

REVIEW_FEATURES = ("positive_ratings", "negative_ratings", "sentiment_score")
MEASURES = (
    "positive_ratings",
    "negative_ratings",
    "average_playtime",
    "median_playtime",
    "price",
    "owners_numeric",
    "success_metric",
)


# ---------------------------------------------------------------- report jobs


def valid_tier_rows(features: DataFrame) -> DataFrame:
    """Rows with a valid stored tier and a valid score (the first report job's input).

    A tier is valid unless, trimmed, it is null, ``""`` or ``"0"``; a score
    is valid when it is a finite, non-negative number.
    """
    tier = F.trim(F.col("price_tier"))
    s = F.col("success_metric")
    # sqrt(s) < inf holds exactly for finite s >= 0: a negative or NaN score
    # gives NaN, infinity stays infinite, null stays null.  One reference to
    # the score keeps the predicate small when Spark pushes it below the
    # deduplication, where the score's parsing is inlined per reference.
    return features.where(~F.coalesce(tier, F.lit("")).isin("", "0") & (F.sqrt(s) < float("inf")))


def tier_success(features: DataFrame) -> DataFrame:
    """Mean success per stored price tier over valid tiers and valid scores, ordered by tier."""
    s = F.col("success_metric")
    return (
        valid_tier_rows(features)
        .groupBy("price_tier")
        .agg(F.avg(s).alias("avg_success"), F.count(F.lit(1)).alias("row_count"))
        .orderBy("price_tier")
    )


def genre_profile(features: DataFrame, allowed=ALLOWED_GENRES) -> DataFrame:
    """Per allowed genre: mean success, playtime, positive ratings and price over complete rows.

    Pieces are trimmed and matched case-sensitively; a piece repeated in a
    row counts each time.  Ordered by genre in byte order.
    """
    kept = features.where(complete("success_metric", "average_playtime", "positive_ratings", "price"))
    pieces = F.filter(F.transform(split_tags("genres"), lambda t: F.trim(t)), lambda t: t.isin(list(allowed)))
    return (
        kept.select(F.explode(pieces).alias("genre"), "success_metric", "average_playtime", "positive_ratings", "price")
        .groupBy("genre")
        .agg(
            F.avg("success_metric").alias("avg_success"),
            F.avg("average_playtime").alias("avg_playtime"),
            F.avg("positive_ratings").alias("avg_positive_ratings"),
            F.avg("price").alias("avg_price"),
        )
        .orderBy("genre")
    )


def _review_correlations(group=None):
    mask = complete(*REVIEW_FEATURES, "success_metric")
    return [F.coalesce(pearson(c, "success_metric", mask), F.lit(0.0)).alias(c) for c in REVIEW_FEATURES]


def _unpivot_features(df: DataFrame, ids) -> DataFrame:
    return df.unpivot(list(ids), list(REVIEW_FEATURES), "feature", "correlation")


def review_correlations(features: DataFrame) -> DataFrame:
    """Pearson r of positive ratings, negative ratings and sentiment with the score.

    Rows missing any of the four values are left out of all three; an
    undefined r (zero variance, no rows) is 0.0.
    """
    wide = features.agg(*_review_correlations()).withColumn("_one", F.lit(1))
    return _unpivot_features(wide, ["_one"]).select("feature", "correlation")


def review_correlations_by_tier(features: DataFrame) -> DataFrame:
    """``review_correlations`` within each price tier present."""
    wide = features.groupBy("price_tier").agg(*_review_correlations())
    return _unpivot_features(wide, ["price_tier"])


# ------------------------------------------------------- exploratory reports


def _genre_pieces(features: DataFrame, *measures) -> DataFrame:
    """Untrimmed genre pieces of rows whose genres is not null, ``""`` or ``"0"``."""
    kept = features.where(F.col("genres").isNotNull() & ~F.col("genres").isin("", "0"))
    return kept.select(F.explode(split_tags("genres")).alias("genre"), *measures)


def top_genres_by(features: DataFrame, measure: str, out: str, k: int = 10) -> DataFrame:
    """The ``k`` genre pieces with the highest mean of ``measure``, ties by genre."""
    means = _genre_pieces(features, measure).groupBy("genre").agg(mean_of(measure).alias(out))
    return top_k(means, out, k, "genre")


def tier_summary(features: DataFrame) -> DataFrame:
    """Mean success and row count per report tier (negative prices are Low)."""
    return (
        features.groupBy(pricing.report_price_tier("price").alias("tier"))
        .agg(mean_of("success_metric").alias("avg_success"), F.count(F.lit(1)).alias("game_count"))
        .orderBy(F.desc_nulls_last("avg_success"), F.asc("tier"))
    )


def success_by_sentiment(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact sentiment values with the highest mean success; null is a group."""
    means = features.groupBy("sentiment_score").agg(mean_of("success_metric").alias("avg_success"))
    return top_k(means, "avg_success", k, "sentiment_score")


def playtime_by_price_range(features: DataFrame) -> DataFrame:
    """Mean average playtime per price range, highest first."""
    return (
        features.groupBy(pricing.price_range("price").alias("price_range"))
        .agg(mean_of("average_playtime").alias("avg_playtime"))
        .orderBy(F.desc_nulls_last("avg_playtime"), F.asc("price_range"))
    )


def price_success_correlation(features: DataFrame) -> DataFrame:
    """Pearson r of price and score, missing values taken as 0."""
    return features.agg(pearson_zero_filled("price", "success_metric").alias("correlation"))


def ratings_success_correlation(features: DataFrame) -> DataFrame:
    """Pearson r of positive ratings and score, missing values taken as 0."""
    return features.agg(pearson_zero_filled("positive_ratings", "success_metric").alias("correlation"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def free_share_by_genre(features: DataFrame, allowed=ALLOWED_GENRES) -> DataFrame:
    """Rows, free rows and free share per allowed genre (each genre once per row)."""
    return (
        features.select(F.explode(allowed_genre_set("genres", allowed)).alias("genre"), "price")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("game_count"), F.count(F.when(F.col("price") == 0, 1)).alias("free_count"))
        .withColumn("free_share", F.col("free_count") / F.col("game_count"))
    )


# ------------------------------------------------- current-catalog reports


def game_genres(current: DataFrame, *cols, allowed=ALLOWED_GENRES) -> DataFrame:
    """One row per game and allowed genre (trimmed, each genre once per game)."""
    return current.select(F.explode(allowed_genre_set("genres", allowed)).alias("genre"), *cols)


def genre_tier_matrix(current: DataFrame) -> DataFrame:
    return (
        game_genres(current, "price_tier", "success_metric")
        .groupBy("genre", "price_tier")
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def top_games_per_genre(current: DataFrame, k: int = 10) -> DataFrame:
    scored = game_genres(current, "app_id", "name", "success_metric").where(F.col("success_metric").isNotNull())
    ranked = top_k_per_group(scored, "genre", [F.desc("success_metric"), F.asc("app_id")], k)
    return ranked.select("genre", F.col("rank").cast("int"), "app_id", "name", "success_metric")


def top_games_overall(current: DataFrame, k: int = 100) -> DataFrame:
    top = top_k(current.where(F.col("success_metric").isNotNull()), "success_metric", k, "app_id")
    # The window below sees only the k rows kept by the distributed top-k.
    w = Window.orderBy(F.desc("success_metric"), F.asc("app_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "app_id", "name", "price_tier", "success_metric"
    )


def publisher_success_summary(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(
            F.count(F.lit(1)).alias("game_count"),
            mean_of("success_metric").alias("avg_success"),
            share(F.col("price") == 0).alias("free_share"),
            F.sum("owners_numeric").alias("total_owners"),
        )
    )


def publisher_concentration(current: DataFrame, top: int = 10) -> DataFrame:
    """Distinct publishers, share of games of the ``top`` largest, and the HHI.

    Per-publisher counts are aggregated once; the largest ``top`` come from
    a distributed top-k, and both feed one final aggregate.
    """
    counts = (
        current.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    )
    leaders = counts.orderBy(F.desc("n"), F.asc("publisher")).limit(top).select("n", F.lit(True).alias("_top"))
    both = counts.select("n", F.lit(False).alias("_top")).unionByName(leaders)
    total = F.sum(F.when(~F.col("_top"), F.col("n")))
    return both.agg(
        F.count(F.when(~F.col("_top"), 1)).alias("publishers"),
        (F.sum(F.when(F.col("_top"), F.col("n"))) / total).alias("top_ten_share"),
        (F.sum(F.when(~F.col("_top"), F.col("n").cast("double") * F.col("n"))) / (total.cast("double") * total)).alias(
            "hhi"
        ),
    )


def developer_leaderboard(current: DataFrame, k: int = 20) -> DataFrame:
    per_dev = (
        current.select(F.explode(distinct_trimmed_tags("developer")).alias("developer"), "owners_numeric")
        .groupBy("developer")
        .agg(F.count(F.lit(1)).alias("game_count"), F.sum("owners_numeric").alias("total_owners"))
    )
    return top_k(per_dev, "total_owners", k, "developer")


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def release_year(c="release_date"):
    """Year of ``YYYY-MM-DD`` or ``DD Mon, YYYY`` dates; null for anything else."""
    d = F.col(c)
    months = "|".join(MONTHS)
    iso = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    text = d.rlike(rf"^[0-9]{{2}} ({months}), [0-9]{{4}}\z")
    return F.when(iso, F.substring(d, 1, 4).cast("int")).when(text, F.substring_index(d, " ", -1).cast("int"))


def release_year_trends(current: DataFrame) -> DataFrame:
    return (
        current.select(release_year().alias("release_year"), "price", "success_metric")
        .where(F.col("release_year").isNotNull())
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("game_count"),
            mean_of("price").alias("avg_price"),
            share(F.col("price") == 0).alias("free_share"),
            mean_of("success_metric").alias("avg_success"),
        )
    )


def platform_count(current: DataFrame) -> DataFrame:
    return current.select("app_id", tag_count("platforms").cast("int").alias("num_platforms"))


def success_by_platform_count(current: DataFrame) -> DataFrame:
    return (
        current.select(tag_count("platforms").cast("int").alias("num_platforms"), "success_metric")
        .groupBy("num_platforms")
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def platform_support_summary(current: DataFrame) -> DataFrame:
    return (
        current.select(F.explode(distinct_trimmed_tags("platforms")).alias("platform"), "success_metric", "price")
        .groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("game_count"),
            mean_of("success_metric").alias("avg_success"),
            mean_of("price").alias("avg_price"),
        )
    )


def owners_distribution(current: DataFrame) -> DataFrame:
    return current.groupBy("owners_numeric").agg(
        F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success")
    )


def achievement_effect(current: DataFrame) -> DataFrame:
    return current.groupBy("has_achievements").agg(
        F.count(F.lit(1)).alias("game_count"),
        mean_of("success_metric").alias("avg_success"),
        mean_of("sentiment_score").alias("avg_sentiment"),
    )


def sentiment_band(c="sentiment_score"):
    """Tenth of the sentiment score, 1.0 falling in band 0.9; null stays null."""
    return F.least(F.floor(F.col(c) * 10), F.lit(9)) / 10.0


def sentiment_band_report(current: DataFrame) -> DataFrame:
    return (
        current.groupBy(sentiment_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def category_report(current: DataFrame) -> DataFrame:
    return (
        current.select(F.explode(distinct_trimmed_tags("categories")).alias("category"), "success_metric")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def genre_cooccurrence(current: DataFrame, allowed=ALLOWED_GENRES) -> DataFrame:
    """Games and mean success for each pair of allowed genres on the same game.

    A game has at most ``len(allowed)`` genres, so its pairs are bounded and
    are generated inside the row before one grouped aggregate.
    """
    g = F.array_sort(allowed_genre_set("genres", allowed))
    pairs = F.flatten(
        F.transform(
            g,
            lambda a, i: F.transform(
                F.slice(g, i + 2, F.greatest(F.size(g), F.lit(1))), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        current.select(F.explode(pairs).alias("_p"), "success_metric")
        .groupBy(F.col("_p.a").alias("genre_a"), F.col("_p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def user_tag_success(current: DataFrame) -> DataFrame:
    """Games and mean success per player tag (trimmed, non-empty, each once per game)."""
    return (
        current.select(F.explode(distinct_trimmed_tags("user_tags")).alias("tag"), "success_metric")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("game_count"), mean_of("success_metric").alias("avg_success"))
    )


def user_tag_counts(current: DataFrame) -> DataFrame:
    """Games per player tag (trimmed, non-empty, each once per game)."""
    return (
        current.select(F.explode(distinct_trimmed_tags("user_tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("game_count"))
    )


def top_user_tags(current: DataFrame, k: int = 20) -> DataFrame:
    return top_k(user_tag_counts(current), "game_count", k, "tag")


def frequent_user_tags(current: DataFrame, support: float = 0.05) -> DataFrame:
    """Player tags on more than ``support`` of all current games, with their game counts.

    Counts are exact: the partial aggregate sends at most one row per tag
    per task through the shuffle, which is no more than a mergeable
    heavy-hitter sketch would send, and it never misses nor overstates a tag.
    """
    n = current.select(F.count(F.lit(1))).scalar()
    return user_tag_counts(current).where(F.col("game_count") > n * support)


def measure_correlations(current: DataFrame, measures=MEASURES) -> DataFrame:
    """Pairwise Pearson r over games where both measures are present.

    Each game emits its pairs of measures inside the row (a fixed number,
    21 for seven measures), and one grouped aggregate keyed by the pair
    computes every r.  A few small aggregate functions per row run much
    faster than one aggregate with four functions per pair.
    """
    pairs = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.col(a).cast("double").alias("x"),
            F.col(b).cast("double").alias("y"),
        )
        for i, a in enumerate(measures)
        for b in measures[i + 1:]
    ]
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return (
        current.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p.*")
        .groupBy("measure_a", "measure_b")
        .agg(pearson("x", "y").alias("_r"), F.count(F.when(both, 1)).alias("pairs"))
        .select("measure_a", "measure_b", F.when(F.col("pairs") >= 2, F.col("_r")).alias("correlation"), "pairs")
    )


def genre_correlations(current: DataFrame) -> DataFrame:
    both = F.col("positive_ratings").isNotNull() & F.col("success_metric").isNotNull()
    return (
        game_genres(current, "positive_ratings", "success_metric")
        .groupBy("genre")
        .agg(
            F.count(F.when(both, 1)).alias("row_count"),
            F.coalesce(pearson("positive_ratings", "success_metric"), F.lit(0.0)).alias("correlation"),
        )
    )


def playtime_quartiles_by_genre(current: DataFrame) -> DataFrame:
    """Exact q1, median and q3 of average playtime per allowed genre.

    The p-quantile is the value of rank ceil(p * n): the largest value with
    fewer than ceil(p * n) smaller values in its genre.  ``value_ranks``
    counts them for each distinct value without sending a genre to one task, so the quantiles are a plain grouped ``max`` afterwards.
    """
    from shelfwise.operators.ranking import value_ranks

    rows = game_genres(current, "average_playtime").where(F.col("average_playtime").isNotNull())
    ranked = value_ranks(rows, "genre", "average_playtime")
    n, v = F.col("_group_size"), F.col("average_playtime")

    def quantile(p):
        return F.max(F.when(F.col("_smaller") < F.ceil(n * p), v))

    return ranked.groupBy("genre").agg(
        F.max(n).alias("games"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    )


def success_histogram(current: DataFrame, bins: int = 20) -> DataFrame:
    """Games per equal-width bin of the success score; empty bins appear with 0.

    The scores are stored once, as the range and the counts both need them.  A
    bin index computed by division is corrected by comparing with the bin edges
    themselves, so a score on an edge lands where the edge formula puts it.
    """
    ensure_checkpoint_dir(current.sparkSession)
    scored = current.where(F.col("success_metric").isNotNull()).select("success_metric").checkpoint()
    lo, hi = F.col("_lo"), F.col("_hi")
    w = (hi - lo) / bins
    s = F.col("success_metric")
    guess = F.floor((s - lo) / w).cast("int")
    fixed = F.when(s < lo + guess * w, guess - 1).when(s >= lo + (guess + 1) * w, guess + 1).otherwise(guess)
    b = F.when(hi == lo, 0).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    ends = scored.agg(F.min("success_metric").alias("_lo"), F.max("success_metric").alias("_hi"))
    counts = scored.crossJoin(F.broadcast(ends)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("game_count"))
    edges = ends.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("game_count", F.lit(0)).cast("bigint").alias("game_count"),
    )


def approx_success_quantiles_by_genre(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of the score per allowed genre from mergeable quantile sketches."""
    q = F.percentile_approx("success_metric", [0.5, 0.9, 0.99], accuracy)
    return (
        game_genres(current, "success_metric")
        .where(F.col("success_metric").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("games"), q.alias("_q"))
        .select("genre", "games", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_distinct_publishers_by_genre(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Games and an estimated count of distinct publishers per allowed genre (HyperLogLog++)."""
    return (
        game_genres(current, "publisher")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("games"), F.approx_count_distinct("publisher", rsd).alias("_est"))
        .select("genre", "games", F.least("_est", "games").alias("publishers"))
    )


# ---------------------------------------------------------------- raw audits


def duplicate_listing_audit(raw: DataFrame) -> DataFrame:
    """Repetition and missing keys in the raw feed, as one row of counts.

    The feed is grouped once into distinct rows with their number of copies;
    what the counts need of them is checkpointed.  ``padded_copies`` counts the
    distinct rows that equal another one after trimming spaces from every
    string column.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    key = "appid" if "appid" in raw.columns else "app_id"
    strings = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    trimmed = F.struct(*[(F.trim(c) if c in strings else F.col(c)).alias(c) for c in raw.columns])
    rows = (
        gathered(raw).groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            F.col(key).alias("key"),
            "scraped_at",
            "copies",
            F.forall(F.array(*[F.col(c).isNull() for c in raw.columns]), lambda null: null).alias("empty"),
            F.sha2(F.to_json(trimmed.withField("scraped_at", F.unix_micros("scraped_at")), {"ignoreNullFields": "false"}), 256).alias("trimmed"),
        )
        .checkpoint()
    )
    totals = rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("exact_copies"),
        F.coalesce(F.sum(F.when(F.col("empty"), F.col("copies"))), F.lit(0)).alias("empty_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("copies"))), F.lit(0)).alias("null_key_rows"),
        F.count_distinct("key").alias("distinct_apps"),
    )
    captured = rows.where("key IS NOT NULL").groupBy("key").agg((F.min("scraped_at") < F.max("scraped_at")).alias("several"))
    alike = rows.groupBy("trimmed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return totals.withColumns(
        {
            "multi_capture_apps": captured.select(F.count_if("several")).scalar(),
            "padded_copies": alike.select(F.coalesce(F.sum("n"), F.lit(0))).scalar(),
        }
    )


NUMERIC_TEXT = ("achievements", "positive_ratings", "negative_ratings", "average_playtime", "median_playtime", "price")


def column_quality(raw: DataFrame, numeric_text=NUMERIC_TEXT) -> DataFrame:
    """Null, blank and unparseable counts per raw column, from a single pass."""
    aggs, rows = [], []
    for f in raw.schema.fields:
        c = F.col(f.name)
        is_string = f.dataType.typeName() == "string"
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"null__{f.name}"))
        aggs.append((F.count(F.when(F.trim(c) == "", 1)) if is_string else F.lit(0).cast("bigint")).alias(f"blank__{f.name}"))
        if f.name in numeric_text:
            t = F.trim(c)
            bad = (t != "") & ~t.rlike(NUMBER_PATTERN)
            aggs.append(F.count(F.when(bad, 1)).alias(f"bad__{f.name}"))
            bad_col = F.col(f"bad__{f.name}")
        else:
            bad_col = F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"null__{f.name}").alias("null_rows"),
                F.col(f"blank__{f.name}").alias("blank_rows"),
                bad_col.alias("unparseable_rows"),
            )
        )
    return raw.agg(*aggs).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def success_percentile_in_genre(current: DataFrame) -> DataFrame:
    """Each game's percentile rank of success within each of its allowed genres.

    percentile = (games of the genre with a strictly smaller score) / (n - 1),
    0.0 for a genre with one game; equal scores share a percentile.  See
    ``shelfwise.operators.ranking.smaller_counts`` for how the counts are
    computed without sending a whole genre to one task.
    """
    from shelfwise.operators.ranking import smaller_counts

    ensure_checkpoint_dir(current.sparkSession)
    # Stored once: the ranks of the values and the join back to the games both read it.
    scored = game_genres(current, "app_id", "success_metric").where(F.col("success_metric").isNotNull()).checkpoint()
    ranked = smaller_counts(scored, "genre", "success_metric")
    n = F.col("_group_size")
    return ranked.select(
        "genre",
        "app_id",
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("_smaller") / (n - 1)).alias("percentile"),
    )


def release_day(c="release_date"):
    """The date of ``YYYY-MM-DD`` or ``DD Mon, YYYY``; null for anything else, impossible dates included."""
    text = F.col(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(r"^\d{2} [A-Z][a-z]{2}, \d{4}\z"), F.try_to_date(text, "dd MMM, yyyy")
    )


def success_by_release_month(current: DataFrame) -> DataFrame:
    """Games and mean success per release month, also with the release year's own mean taken out.

    Only release dates written ``YYYY-MM-DD`` or ``DD Mon, YYYY`` count.
    """
    date = release_day()
    dated = current.select(F.year(date).alias("year"), F.month(date).alias("release_month"), "success_metric").where("year IS NOT NULL")
    # Months of years: a small table, from which both means follow.
    sums = dated.groupBy("year", "release_month").agg(
        F.count(F.lit(1)).alias("games"), F.count("success_metric").alias("scores"), F.sum("success_metric").alias("total")
    )
    years = sums.groupBy("year").agg((F.sum("total") / F.nullif(F.sum("scores"), F.lit(0))).alias("level"))
    scores = F.nullif(F.sum("scores"), F.lit(0))
    return sums.join(years, "year").groupBy("release_month").agg(
        F.sum("games").alias("game_count"),
        (F.sum("total") / scores).alias("avg_success"),
        (F.sum(F.col("total") - F.col("scores") * F.col("level")) / scores).alias("avg_above_year"),
    )


def publisher_tier_mix(current: DataFrame) -> DataFrame:
    """Share of each price tier among a publisher's games, and the tier's mean success."""
    tiers = current.where("publisher IS NOT NULL").groupBy("publisher", "price_tier").agg(
        F.count(F.lit(1)).alias("game_count"), F.avg("success_metric").alias("avg_success")
    )
    games = F.sum("game_count").over(Window.partitionBy("publisher"))
    return tiers.withColumn("publisher_games", games).select(
        "publisher", "price_tier", "game_count", "publisher_games", (F.col("game_count") / F.col("publisher_games")).alias("tier_share"), "avg_success"
    )
