"""Tag sets and similar games against counting and comparing everything, on invented games."""

import itertools
import random

import pytest

from shelfwise.operators import player_tags
from shelfwise.operators.player_tags import frequent_tag_sets, similar_games


def games(seed, n, vocabulary):
    """Invented games: some with many tags alike, repeated and padded tags, and none at all."""
    rng = random.Random(seed)
    rows = [(10 * k, ";".join(rng.choices(vocabulary, k=rng.randint(0, 7))), rng.choice([None, 1.0, 2.5, 40.0])) for k in range(n)]
    return [*rows, (7, None, 1.0), (8, " a ;b;a;", 5.0), (9, "b;a", 7.0), (11, "A", None)]


def tag_set(text):
    return frozenset(t.strip(" ") for t in (text or "").split(";")) - {""}


@pytest.mark.parametrize("sets_at_once", [50_000, 5])
def test_frequent_sets_equal_counting_all_sets(spark, sets_at_once):
    rows = games(1, 146, "abcdefgh")
    current = spark.createDataFrame(rows, "app_id long, user_tags string, success_metric double").repartition(3)
    expected = {}
    for _, text, score in rows:
        tags = sorted(tag_set(text))
        for size in range(1, len(tags) + 1):
            for items in itertools.combinations(tags, size):
                expected.setdefault(items, []).append(score)
    expected = {k: v for k, v in expected.items() if len(v) >= 0.02 * len(rows)}
    found = {r.tags: tuple(r)[1:] for r in frequent_tag_sets(current, sets_at_once=sets_at_once).collect()}
    assert max(map(len, expected)) > 3 and found.keys() == {";".join(k) for k in expected}
    for items, scores in expected.items():
        known = [s for s in scores if s is not None]
        size, count, mean = found[";".join(items)]
        assert (size, count) == (len(items), len(scores))
        assert mean == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.mark.parametrize("common, at_once", [(256, 200_000), (3, 90)])
def test_similar_games_equal_comparing_all(spark, monkeypatch, common, at_once):
    monkeypatch.setattr(player_tags, "COMMON_TAGS", common)
    monkeypatch.setattr(player_tags, "TARGET_ROWS", 40)
    rows = games(2, 300, [f"t{k}" for k in range(30)])
    current = spark.createDataFrame(rows, "app_id long, user_tags string, success_metric double").repartition(3)
    sets = {app_id: tag_set(text) for app_id, text, _ in rows}
    expected = set()
    for a, tags in sets.items():
        others = sorted((-len(tags & other) / len(tags | other), b) for b, other in sets.items() if b != a and tags & other)
        expected |= {(a, rank, b, -ratio) for rank, (ratio, b) in enumerate(others[:10], 1)}
    assert {tuple(r) for r in similar_games(current, games_at_once=at_once).collect()} == expected
    assert similar_games(current.limit(0)).count() == 0 and frequent_tag_sets(current.limit(0)).count() == 0


def test_games_of_equal_tags_are_compared_once(spark, monkeypatch):
    compared = []

    class Counted(player_tags.TaggedGames):
        def __init__(self, ids, tags):
            compared.extend(ids)
            super().__init__(ids, tags)

    monkeypatch.setattr(player_tags, "TaggedGames", Counted)
    texts = ["a;b", "b;a;b", "a;b;c", "c; b", "d"]
    rows = [(k, texts[k % 5], 1.0) for k in range(200)]
    found = similar_games(spark.createDataFrame(rows, "app_id long, user_tags string, success_metric double").repartition(4)).collect()
    assert sorted(compared) == [0, 2, 3, 4]
    assert [r.similar_app_id for r in sorted(found) if r.app_id == 1] == [0, 5, 6, 10, 11, 15, 16, 20, 21, 25]
    assert len(found) == 2000 and {r.similarity for r in found} == {1.0}


def test_games_of_equal_tags_are_counted_together(spark, monkeypatch):
    rows_read, counted = [], player_tags._sums_by_set
    monkeypatch.setattr(player_tags, "_sums_by_set", lambda games, sets: rows_read.append(games.count()) or counted(games, sets))
    texts = ["a;b", "b;a;b", "a;b;c", None]
    current = spark.createDataFrame([(k, texts[k % 4], 1.0 + k % 4) for k in range(200)], "app_id long, user_tags string, success_metric double")
    found = {tuple(r) for r in frequent_tag_sets(current.repartition(4)).collect()}
    assert found == {("a", 1, 150, 2.0), ("b", 1, 150, 2.0), ("a;b", 2, 150, 2.0), ("c", 1, 50, 3.0), ("a;c", 2, 50, 3.0), ("b;c", 2, 50, 3.0), ("a;b;c", 3, 50, 3.0)}
    assert set(rows_read) == {3}
