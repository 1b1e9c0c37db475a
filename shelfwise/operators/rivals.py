"""How crowded a game's release was: other games of its genres that came out around the same time."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.tags import ALLOWED_GENRES, allowed_genre_set
from shelfwise.operators.reports import release_day
from shelfwise.session import ensure_checkpoint_dir


def release_competition(current: DataFrame, days: int = 30) -> DataFrame:
    """For every dated game with an allowed genre, how many others share one and came out within ``days`` days.

    Games are never paired.  For every combination of genres it is counted how many
    games have all of it, day by day, then over the days around each.  Games
    that share at least one genre with a game follow from the counts of its
    combinations, those of odd size added and those of even size taken away.
    Games of one day and genre set are counted as one row, so the work grows with
    the number of such rows, at most 2^13 a day.
    """
    ensure_checkpoint_dir(current.sparkSession)
    held = allowed_genre_set("genres")
    genres = reduce(lambda a, b: a + b, [F.when(F.array_contains(held, g), 1 << k).otherwise(0) for k, g in enumerate(ALLOWED_GENRES)])
    games = current.select("app_id", release_day().alias("release_day"), genres.alias("genres"), "success_metric")
    games = games.where("release_day IS NOT NULL AND genres > 0").checkpoint()
    rows = games.groupBy("release_day", "genres").agg(F.count(F.lit(1)).alias("n"))

    parts = F.filter(F.sequence(F.lit(1), F.col("genres")), lambda part: part.bitwiseAND(F.col("genres")) == part)
    combinations = rows.select("genres").distinct().select("genres", F.explode(parts).alias("part"))
    spread = rows.join(combinations, "genres")
    near = Window.partitionBy("part").orderBy(F.unix_date("release_day")).rangeBetween(-days, days)
    counts = spread.groupBy("part", "release_day").agg(F.sum("n").alias("n")).select("part", "release_day", F.sum("n").over(near).alias("near"))
    sign = F.when(F.bit_count("part") % 2 == 1, F.col("near")).otherwise(-F.col("near"))
    found = spread.join(counts, ["part", "release_day"]).groupBy("release_day", "genres").agg((F.sum(sign) - 1).alias("rivals"))
    return games.join(found, ["release_day", "genres"]).select("app_id", "release_day", "rivals", "success_metric")
