"""Rivals around a release against comparing every two games, on invented games."""

import datetime
import random

from shelfwise.functions.tags import ALLOWED_GENRES
from shelfwise.operators.rivals import release_competition


def test_rivals_equal_comparing_all_games(spark):
    rng = random.Random(3)
    start, rows, games = datetime.date(2020, 1, 1), [], []
    for k in range(400):
        day = start + datetime.timedelta(days=rng.randint(0, 200))
        genres = rng.choices([*ALLOWED_GENRES[:6], "Other", "indie"], k=rng.randint(0, 4))
        text = rng.choice([day.isoformat(), day.strftime("%d %b, %Y")])
        rows.append((k, text, " ; ".join(genres) if genres else None, rng.choice([None, 2.0])))
        if set(genres) & set(ALLOWED_GENRES):
            games.append((k, day, set(genres) & set(ALLOWED_GENRES)))
    rows += [(900, "TBA", "Indie", 1.0), (901, None, "Indie", 1.0), (902, "2020-02-31", "Indie", 1.0), (903, "2020-01-05\n", "Indie", 1.0)]
    rows.append((904, "2031-01-01", ";".join(ALLOWED_GENRES), 1.0))
    games.append((904, datetime.date(2031, 1, 1), set(ALLOWED_GENRES)))
    current = spark.createDataFrame(rows, "app_id long, release_date string, genres string, success_metric double").repartition(3)
    expected = {(a, day, sum(a != b and bool(g & h) and abs((day - other).days) <= 30 for b, other, h in games)) for a, day, g in games}
    found = release_competition(current).collect()
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected)
    assert sum(r.rivals for r in found) % 2 == 0
