"""Player tags in combination: sets that many games share, and games with similar tags."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.tags import distinct_trimmed_tags
from shelfwise.session import ensure_checkpoint_dir

#: Tag sets whose games are counted in one pass over the games; more sets take more passes.
SETS_AT_ONCE = 50_000
#: Games, those with a known score, and the sum of their scores.
SUMS = ("games", "scores", "total")
#: Games of different tags that all others are compared with in one pass; larger catalogs take more passes.
GAMES_AT_ONCE = 200_000
#: Tags that are compared as columns of a matrix, the commonest first; rarer ones by their lists of games.
COMMON_TAGS = 256
QUERY_ROWS, TARGET_ROWS = 512, 8192


def game_tags(current: DataFrame) -> DataFrame:
    """``app_id``, ``success_metric`` and each game's distinct ``tags`` (an empty list if it has none)."""
    tags = F.coalesce(distinct_trimmed_tags("user_tags"), F.array().cast("array<string>"))
    return current.select("app_id", "success_metric", tags.alias("tags"))


# ------------------------------------------------------------ frequent sets


def frequent_tag_sets(current: DataFrame, least_share: float = 0.02, sets_at_once: int = SETS_AT_ONCE) -> DataFrame:
    """Every set of tags that at least ``least_share`` of all games have, of any size, with those games' mean score.

    Sets grow by one tag at a time, as all parts of a frequent set are frequent.
    Games with equal tags are added up first.  A pass over these sums then counts
    the games and scores of ``sets_at_once`` possible sets.
    """
    ensure_checkpoint_dir(current.sparkSession)
    games = game_tags(current).groupBy(F.array_sort("tags").alias("tags")).agg(
        F.count(F.lit(1)).alias("games"), F.count("success_metric").alias("scores"), F.coalesce(F.sum("success_metric"), F.lit(0.0)).alias("total")
    ).checkpoint()
    # A hair below, since the share times the number of games may round up.
    least = least_share * (games.agg(F.sum("games")).first()[0] or 0) * (1 - 1e-12)
    sums = [F.sum(c).alias(c) for c in SUMS]
    sets = games.select(F.explode("tags").alias("tag"), *SUMS).groupBy(F.array("tag").alias("tags")).agg(*sums).where(F.col("games") >= least).checkpoint()
    found = sets
    while not sets.isEmpty():
        larger = _larger_sets(sets).checkpoint()
        blocks = -(-larger.count() // sets_at_once)
        if not blocks:
            break
        parts = []
        for block in range(blocks):
            # Sets that begin alike stay together, so each needs only one tag more than the one before.
            rows = larger.where(F.pmod(F.xxhash64(F.col("tags")[0]), F.lit(blocks)) == block).toArrow()
            parts.append(_sums_by_set(games, sorted(rows["tags"].to_pylist())))
        sets = reduce(DataFrame.union, parts).groupBy("tags").agg(*sums).where(F.col("games") >= least).checkpoint()
        found = found.union(sets)
    return found.select(
        F.array_join("tags", ";").alias("tags"), F.size("tags").alias("tag_count"), F.col("games").alias("game_count"), (F.col("total") / F.nullif("scores", F.lit(0))).alias("avg_success")
    )


def _larger_sets(sets: DataFrame) -> DataFrame:
    """The sets of one tag more (``tags``, sorted) whose every part of the size before is among ``sets``."""
    ends = sets.select(F.slice("tags", F.lit(1), F.size("tags") - 1).alias("start"), F.element_at("tags", -1).alias("last"))
    pairs = ends.join(ends.withColumnRenamed("last", "next"), "start").where("last < next")
    larger = pairs.select(F.concat("start", F.array("last", "next")).alias("tags"))
    parts = larger.select("tags", F.explode(F.transform("tags", lambda tag: F.array_remove("tags", tag))).alias("part"))
    known = parts.join(sets.select(F.col("tags").alias("part")), "part", "left_semi")
    return known.groupBy("tags").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("tags")).select("tags")


def _sums_by_set(games: DataFrame, sets: list[list[str]]) -> DataFrame:
    """``tags`` and the ``SUMS`` of the games with each of ``sets``, by task."""
    vocabulary = sorted({tag for items in sets for tag in items})
    places = {tag: k for k, tag in enumerate(vocabulary)}
    coded, tags = [[places[t] for t in items] for items in sets], pa.array(vocabulary, pa.string())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(coded), len(SUMS)))
        for batch in batches:
            lists = batch.column("tags")
            held = pc.index_in(lists.flatten(), tags).fill_null(len(vocabulary)).to_numpy(zero_copy_only=False)
            own = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            has = np.zeros((len(vocabulary) + 1, batch.num_rows), bool)
            has[held, own] = True
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in SUMS])
            having: list[np.ndarray] = []
            last: list[int] = []
            for k, items in enumerate(coded):
                same = next((i for i, (a, b) in enumerate(zip(last, items)) if a != b), min(len(last), len(items)))
                del having[same:]
                for tag in items[same:]:
                    having.append(having[-1] & has[tag] if having else has[tag])
                sums[k] += values @ having[-1]
                last = items
        counts = {c: pa.array(sums[:, k].astype(np.int64)) for k, c in enumerate(SUMS[:2])}
        yield pa.record_batch({"tags": pa.array(sets, pa.list_(pa.string())), **counts, "total": pa.array(sums[:, 2])})

    return games.mapInArrow(summed, "tags array<string>, games long, scores long, total double")


# ------------------------------------------------------------ similar games


class TaggedGames:
    """Games in order of their ids, ready to be compared with others by their tags."""

    def __init__(self, ids: np.ndarray, tags: pa.Array):
        coded = tags.flatten().dictionary_encode()
        counts = np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))
        order = np.argsort(-counts, kind="stable")
        self.vocabulary, self.ids = coded.dictionary.take(pa.array(order)), ids
        self.sizes = pc.list_value_length(tags).to_numpy(zero_copy_only=False).astype(np.int64)
        # Games of similar size lie together, so that whole chunks can be ruled out.
        self.by_size = np.argsort(self.sizes, kind="stable")
        own, tag = self.pairs(tags)
        place = np.empty(len(ids), np.int64)
        place[self.by_size] = np.arange(len(ids))
        self.own, self.tag = place[own], tag
        by_place = np.argsort(self.own, kind="stable")
        self.own, self.tag = self.own[by_place], self.tag[by_place]

    def pairs(self, tags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row and number of every known tag."""
        own = np.repeat(np.arange(len(tags)), pc.list_value_length(tags).to_numpy(zero_copy_only=False))
        found = pc.index_in(tags.flatten(), self.vocabulary)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        return own[known], found.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)

    def _shared(self, rows: int, own: np.ndarray, tag: np.ndarray, start: int, end: int) -> np.ndarray:
        """How many tags each of ``rows`` games shares with each game of a chunk."""
        a, b = np.searchsorted(self.own, [start, end])
        there, theirs = self.own[a:b] - start, self.tag[a:b]
        left, right = np.zeros((rows, COMMON_TAGS), np.float32), np.zeros((COMMON_TAGS, end - start), np.float32)
        left[own[tag < COMMON_TAGS], tag[tag < COMMON_TAGS]] = 1
        right[theirs[theirs < COMMON_TAGS], there[theirs < COMMON_TAGS]] = 1
        shared = left @ right
        rare = theirs >= COMMON_TAGS
        order = np.argsort(theirs[rare], kind="stable")
        there, theirs = there[rare][order], theirs[rare][order]
        own, tag = own[tag >= COMMON_TAGS], tag[tag >= COMMON_TAGS]
        first, last = np.searchsorted(theirs, tag), np.searchsorted(theirs, tag, side="right")
        n = last - first
        np.add.at(shared, (np.repeat(own, n), there[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]), 1)
        return shared

    def nearest(self, ids: np.ndarray, tags: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and similarity of the ``k`` most similar games of each row; ties go to the smaller id.

        Similarity and place in order of ids are packed into one number, so
        one comparison settles both.  Chunks come nearest in size first; one
        is left out if no game in it could reach any row's ``k`` best.
        """
        own, tag = self.pairs(tags)
        sizes = pc.list_value_length(tags).to_numpy(zero_copy_only=False).astype(np.int64)
        best = np.zeros((len(ids), k), np.int64)
        starts = range(0, len(self.ids), TARGET_ROWS)
        ends = [min(s + TARGET_ROWS, len(self.ids)) for s in starts]
        bounds = []
        for start, end in zip(starts, ends):
            low, high = self.sizes[self.by_size[start]], self.sizes[self.by_size[end - 1]]
            bounds.append(np.minimum(sizes, high) / np.maximum(np.maximum(sizes, low), 1))
        for chunk in np.argsort([-b.mean() for b in bounds], kind="stable"):
            if (self._packed(bounds[chunk], 0) < best[:, -1]).all():
                continue
            games = self.by_size[starts[chunk] : ends[chunk]]
            shared = self._shared(len(ids), own, tag, starts[chunk], ends[chunk]).astype(np.float64)
            ratio = shared / np.maximum(sizes[:, None] + self.sizes[games] - shared, 1)
            value = self._packed(ratio, games)
            value[(shared == 0) | (ids[:, None] == self.ids[games])] = 0
            if value.shape[1] > k:
                value = np.partition(value, value.shape[1] - k, axis=1)[:, -k:]
            best = -np.sort(-np.concatenate([best, value], axis=1), axis=1)[:, :k]
        rows, _ = np.nonzero(best)
        place = (1 << 31) - 1 - (best[best > 0] & ((1 << 31) - 1))
        # The packed ratio tells the number of shared tags, and that the exact similarity.
        ratio, both = (best[best > 0] >> 31) / ((1 << 31) - 1), sizes[rows] + self.sizes[place]
        shared = np.rint(ratio * both / (1 + ratio))
        return rows, self.ids[place], shared / (both - shared)

    @staticmethod
    def _packed(ratio: np.ndarray, place) -> np.ndarray:
        """Different ratios of fewer than 2^15 tags stay different in 31 bits."""
        return np.rint(ratio * ((1 << 31) - 1)).astype(np.int64) << 31 | (1 << 31) - 1 - place


def similar_games(current: DataFrame, k: int = 10, games_at_once: int = GAMES_AT_ONCE) -> DataFrame:
    """The ``k`` other games whose tags are most like each game's, by Jaccard similarity.

    Games with equal tags have the same neighbours, so every tag set is compared
    once, under the smallest id of its games.  The ``k`` best games lie in the set
    itself and its ``k`` best others, as each set that comes before another has a
    game that does.  All sets are compared with ``games_at_once`` of them in each
    pass, which bounds what a task receives.  Ties go to the smaller ``app_id``;
    games that share no tag are never listed.
    """
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    games = game_tags(current).where(F.size("tags") > 0).select("app_id", F.array_sort("tags").alias("tags")).checkpoint()
    first = Window.partitionBy("tags").orderBy("app_id")
    members = games.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    sets = members.groupBy("tags").agg(F.min("app_id").alias("app_id"), F.array_sort(F.collect_list("app_id")).alias("members")).checkpoint()
    blocks = max(1, -(-sets.count() // games_at_once))
    found = sets.select("app_id", F.col("app_id").alias("similar_app_id"), F.lit(1.0).alias("similarity"))
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("app_id"), F.lit(blocks)) == block).select("app_id", "tags").toArrow().sort_by("app_id").combine_chunks()
        if rows.num_rows:
            found = found.union(_nearest(sets.select("app_id", "tags"), TaggedGames(rows["app_id"].to_numpy(), rows["tags"].combine_chunks()), k))
    # One game more than wanted, since a game may find itself among them.
    near = found.join(sets.select(F.col("app_id").alias("similar_app_id"), "members"), "similar_app_id")
    near = near.select("app_id", F.explode("members").alias("similar_app_id"), "similarity")
    order = Window.partitionBy("app_id").orderBy(F.desc("similarity"), "similar_app_id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = best.groupBy("app_id").agg(F.array_sort(F.collect_list(F.struct("place", "similar_app_id", "similarity"))).alias("best"))
    lists = sets.select("app_id", "tags").join(lists, "app_id").select("tags", "best")
    others = F.slice(F.filter("best", lambda other: other["similar_app_id"] != F.col("app_id")), 1, k)
    ranked = games.join(lists, "tags").select("app_id", F.posexplode(others).alias("place", "other"))
    return ranked.select("app_id", (F.col("place") + 1).alias("rank"), "other.similar_app_id", "other.similarity")


def _nearest(games: DataFrame, others: TaggedGames, k: int) -> DataFrame:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("tags"))
            batch = batch.take(pc.array_sort_indices(sizes))
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                ids = part.column("app_id").to_numpy(zero_copy_only=False)
                rows, similar, ratio = others.nearest(ids, part.column("tags"), k)
                yield pa.record_batch({"app_id": pa.array(ids[rows]), "similar_app_id": pa.array(similar), "similarity": pa.array(ratio)})

    return games.mapInArrow(nearest, "app_id long, similar_app_id long, similarity double")
