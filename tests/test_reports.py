"""Report operators on hand-built rows, and laws over the stored tables."""

import math

from pyspark.sql import functions as F

from shelfwise.operators import reports as rep
from shelfwise.operators.exports import correlation_values, rejected_lines, tier_documents
from shelfwise.plans import reports as plans
from shelfwise.sources.report_lines import parse_keyed_metrics


def test_genre_profile_counts_repeated_pieces(spark):
    # A made-up feature row whose genre list repeats Action and has a genre outside the allow-list.
    df = spark.createDataFrame(
        [("Action; RPG;Puzzle;Action", 10.0, 1.0, 2.0, 3.0)],
        "genres string, success_metric double, average_playtime double, positive_ratings double, price double",
    )
    out = {r.genre: r for r in rep.genre_profile(df).collect()}
    assert set(out) == {"Action", "RPG"}


def test_review_correlations_degenerate(spark):
    schema = "positive_ratings double, negative_ratings double, sentiment_score double, success_metric double"
    for rows in ([(1.0, 2.0, 0.5, 7.0), (2.0, 3.0, 0.4, 7.0)], [(1.0, 2.0, 0.5, 7.0)], []):
        out = rep.review_correlations(spark.createDataFrame(rows, schema)).collect()
        assert [r.correlation for r in out] == [0.0, 0.0, 0.0]


def test_keyed_lines(spark):
    # Made-up result lines, some malformed on purpose.
    lines = spark.createDataFrame(
        [(1, "tier", 1, "a\t1,2"), (1, "tier", 2, "a\t1"), (1, "tier", 3, "a\t1,x"), (1, "tier", 4, "a 1,2")],
        "run_id long, report string, line_no int, line string",
    )
    parsed = parse_keyed_metrics(lines, "key", ["x", "y"]).orderBy("line_no").collect()
    assert [r.accepted for r in parsed] == [True, False, False, False]


def test_export_laws(spark, small_dir):
    from shelfwise.sources.tables import load_report_lines

    lines = load_report_lines(spark, small_dir)
    labelled = spark.createDataFrame(
        [(9, "correlation", 1, "r: 0.5\t"), (9, "correlation", 2, "r: 1:2"), (9, "correlation", 3, "r"),
         (9, "tier", 1, " Free\t1.50\r "), (9, "tier", 2, "")],
        "run_id long, report string, line_no int, line string",
    )
    assert {(r.label, r.value) for r in correlation_values(labelled).collect()} == {("r", 1.0)}
    assert [r.value for r in tier_documents(labelled).collect()] == [1.5]
    assert rejected_lines(labelled).count() == 2
    accepted = (tier_documents(lines).count() + plans_genre(lines) +
                correlation_accepted(lines))
    assert accepted + rejected_lines(lines).count() == lines.count()


def plans_genre(lines):
    from shelfwise.operators.exports import genre_documents
    return genre_documents(lines).count()


def correlation_accepted(lines):
    from shelfwise.operators.exports import parsed_correlation_lines
    return parsed_correlation_lines(lines).where("accepted").count()


def test_current_catalog_reports_laws(spark, small_dir):
    matrix = plans.genre_tier_matrix(spark, small_dir)
    per_genre = matrix.groupBy("genre").agg(F.sum("game_count").alias("n"))
    assert per_genre.count() > 0
    hist = plans.success_histogram(spark, small_dir).collect()
    assert len(hist) == 20
    from shelfwise.plans.tables import current_featured
    cur = current_featured(spark, small_dir)
    assert sum(r.game_count for r in hist) == cur.where(F.col("success_metric").isNotNull()).count()
    tiers = plans.tier_summary(spark, small_dir).collect()
    from shelfwise.plans.tables import featured
    assert sum(r.game_count for r in tiers) == featured(spark, small_dir).count()


def test_approximate_reports_within_bounds(spark, small_dir):
    from shelfwise.plans.tables import current_featured

    cur = current_featured(spark, small_dir)
    pairs = rep.game_genres(cur, "success_metric", "publisher")
    exact = {r.genre: r for r in pairs.groupBy("genre").agg(
        F.count_distinct("publisher").alias("p"), F.collect_list("success_metric").alias("s")).collect()}
    for r in plans.approx_distinct_publishers_by_genre(spark, small_dir).collect():
        assert abs(r.publishers - exact[r.genre].p) <= 0.05 * exact[r.genre].p + 1e-9
    for r in plans.approx_success_quantiles_by_genre(spark, small_dir).collect():
        values = sorted(v for v in exact[r.genre].s if v is not None)
        n = len(values)
        assert r.games == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
    n = cur.count()
    tags = {r.tag: r.game_count for r in rep.user_tag_counts(cur).collect()}
    got = {r.tag: r.game_count for r in plans.approx_top_user_tags(spark, small_dir).collect()}
    assert {t for t, c in tags.items() if c > 0.05 * n} <= set(got)
    assert all(tags[t] > 0.04 * n and tags[t] - 0.01 * n <= c <= tags[t] for t, c in got.items())


def test_percentile_rank_brute_force(spark):
    # Made-up scores with ties, one hot group and a single-member group.
    rows = [("hot", i, float(i % 7)) for i in range(200)] + [("one", 1000, 5.0), ("pair", 1001, 1.0), ("pair", 1002, 1.0)]
    df = spark.createDataFrame(rows, "genre string, app_id long, success_metric double")
    from shelfwise.operators.ranking import smaller_counts

    got = {(r.genre, r.app_id): (r._smaller, r._group_size) for r in smaller_counts(df, "genre", "success_metric", 5).collect()}
    for g, a, s in rows:
        same = [x for gg, _, x in rows if gg == g]
        assert got[(g, a)] == (sum(1 for x in same if x < s), len(same))


def test_previous_in_group_brute_force(spark):
    from shelfwise.operators.ranking import previous_in_group

    # Made-up capture times: one hot group spread over many partitions, small groups, one single row.
    rows = [("hot", t, float(t % 5)) for t in range(300)] + [("a", 1, 1.0), ("a", 2, None), ("b", 7, 3.0)]
    df = spark.createDataFrame(rows, "g string, t long, v double")
    got = {(r.g, r.t): (r._has_prev, r._prev_v) for r in previous_in_group(df, "g", "t", ["v"], 7).collect()}
    for g, t, _ in rows:
        earlier = sorted((tt, vv) for gg, tt, vv in rows if gg == g and tt < t)
        assert got[(g, t)] == ((True, earlier[-1][1]) if earlier else (False, None))


def test_flag_sums_cover_vocabulary_counts(spark, small_dir):
    from shelfwise.operators.features import genre_vocabulary
    from shelfwise.plans import catalog
    from shelfwise.plans.tables import cleaned

    flags = {r.tag: r.n for r in catalog.genre_flags(spark, small_dir).groupBy("tag").agg(F.sum("flag").alias("n")).collect()}
    # Long-form flags list exactly repeated cleaned rows once, so compare with counts over distinct rows.
    distinct_rows = cleaned(spark, small_dir).dropDuplicates()
    vocab = {r.tag: r.row_count for r in genre_vocabulary(distinct_rows).collect()}
    assert flags.keys() == vocab.keys()
    assert all(flags[t] >= vocab[t] for t in vocab)
