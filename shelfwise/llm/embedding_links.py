"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours of neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import sorted_groups, stored
from shelfwise.llm.components import components

LEAF = 256
BLOCK = 1024


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length one; vectors without a direction are left out."""
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = wide.where("v IS NOT NULL AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    scaled = finite.select("vec_id", "v", F.expr("array_max(transform(v, x -> abs(x)))").alias("most")).where("most > 0")
    even = scaled.select("vec_id", F.expr("transform(v, x -> x / most)").alias("v"))
    length = even.withColumn("length", F.expr("sqrt(aggregate(v, double(0), (s, x) -> s + x * x))"))
    return length.select("vec_id", F.expr("transform(v, x -> x / length)").alias("unit"))


def collapsed(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Equal vectors as one, and which one stands for each.

    The first table has ``vec_id`` (the smallest of those that are equal), ``unit``
    and ``copies``; the second ``vec_id`` and ``first``.  However many copies a
    vector has, only their number is compared from here on.
    """
    keys = {"key": F.xxhash64("unit"), "key2": F.xxhash64(F.lit(1), "unit")}
    marked = units.withColumns(keys)
    first = stored(marked.groupBy(*keys).agg(F.min(F.struct("vec_id", "unit")).alias("v"), F.count("*").alias("copies")), "distinct-units")
    members = marked.select("vec_id", *keys).join(first.select(*keys, F.col("v.vec_id").alias("first")), [*keys])
    return first.select("v.vec_id", "v.unit", "copies"), members.select("vec_id", "first")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _connected(related: np.ndarray) -> np.ndarray:
    """For each row of a symmetric relation, which holds the diagonal, the first row that it is connected to."""
    first = np.arange(len(related))
    while True:
        lower = np.where(related, first, len(first)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower


def _nearest_of(cosines: np.ndarray, ids: np.ndarray, neighbours: int) -> list[np.ndarray]:
    k = min(neighbours, len(ids) - 1)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    found = [np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(cosines, near, axis=1).ravel()]
    return [column[found[2] > -2] for column in found]


def _local_joins(rows: DataFrame, neighbours: int, threshold: float) -> DataFrame:
    """Compare all vectors (``id``, ``own`` group, ``unit``) of each ``place`` with each other.

    Returns for every vector its most similar others and the most similar ones
    that no links connect it to.  Rows without a ``cosine`` name two groups that
    links connect; they cover every link of the place, however many there are.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["place"]):
            if len(group) < 2:
                continue
            ids, own, units = group.column("id").to_numpy(), group.column("own").to_numpy(), matrix(group.column("unit"))
            cosines = units @ units.T
            first = _connected((cosines >= threshold) | (own[:, None] == own))
            cosines[ids[:, None] == ids] = -2
            found = [_nearest_of(cosines, ids, neighbours)]
            if (first != np.arange(len(first))).any():
                cosines[first[:, None] == first] = -2
                found.append(_nearest_of(cosines, ids, neighbours))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "cosine"])
            pairs = np.unique(np.stack([own, own[first]])[:, own != own[first]], axis=1)
            if pairs.size:
                yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.float64())], ["a", "b", "cosine"])

    placed = rows.repartition("place").sortWithinPartitions("place")
    return placed.mapInArrow(joined, "a long, b long, cosine double")


def _dealt(rows: DataFrame, seed: int) -> DataFrame:
    """Split each ``place`` of more than ``BLOCK`` rows at random, another way for each ``seed``."""
    sizes = rows.groupBy("place").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    part = F.pmod(F.xxhash64("id", "place", F.lit(seed)), F.ceil(F.col("size") * 1.25 / BLOCK))
    return rows.join(sizes, "place", "left").withColumn("place", F.xxhash64("place", F.coalesce(part, F.lit(0)))).drop("size")


def _grouped(rows: DataFrame, groups: DataFrame, column: str, name: str) -> DataFrame:
    """Add the group of the vector in ``column`` as ``name``; a vector without links is its own."""
    known = groups.select(F.col("node").alias(column), F.col("component").alias(name))
    return rows.join(known, column, "left").withColumn(name, F.coalesce(name, column))


def nearest(edges: DataFrame, groups: DataFrame, neighbours: int) -> DataFrame:
    """The most similar neighbours of every vector inside its group, and as many outside it.

    Lists that are full of links thus never hide what lies beyond them.  Outside,
    two groups, or a group and a vector, know each other by their nearest
    members, so a large group neither fills a list nor gathers at one vector.
    """
    best = edges.where("cosine IS NOT NULL").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    best = _grouped(_grouped(best, groups, "a", "of_a"), groups, "b", "of_b")
    beyond = best.where("of_a != of_b").groupBy("a", "of_a", "of_b").agg(F.max(F.struct("cosine", "b")).alias("to"))
    beyond = beyond.groupBy("of_a", F.col("to.b").alias("b")).agg(F.max(F.struct("to.cosine", "a")).alias("of"))
    both = best.where("of_a = of_b").selectExpr("a", "b", "cosine", "true AS inside").union(beyond.selectExpr("of.a", "b", "of.cosine", "false"))
    order = Window.partitionBy("a", "inside").orderBy(F.desc("cosine"), "b")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("a", "b", "cosine")


def compared_leaves(units: DataFrame, groups: DataFrame | None, n: int, width: int, trees: int, neighbours: int, threshold: float, seed: int) -> DataFrame:
    """Local joins within the leaves of random hyperplane trees, other ones for each ``seed``."""
    depth = max(0, round(math.log2(max(1, n / LEAF))))
    planes = np.random.default_rng(seed).normal(size=(width, trees * depth)) if depth else np.zeros((width, 0))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(depth, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = (matrix(batch.column("unit")) @ planes > 0).reshape(batch.num_rows, trees, depth)
            place = (sides * powers).sum(axis=2) * trees + np.arange(trees)
            yield pa.record_batch({"id": batch.column("vec_id"), "leaves": pa.array(list(place), pa.list_(pa.int64()))})

    places = stored(units.mapInArrow(leaves, "id long, leaves array<long>").select("id", F.explode("leaves").alias("place")), "leaves")
    dealt = _dealt(places, seed)
    dealt = _grouped(dealt, groups, "id", "own") if groups else dealt.withColumn("own", F.col("id"))
    return _local_joins(dealt.join(units.withColumnRenamed("vec_id", "id"), "id"), neighbours, threshold)


def refined(graph: DataFrame, groups: DataFrame, units: DataFrame, neighbours: int, threshold: float, seed: int) -> DataFrame:
    """One round of NN-descent: everything that has or is a neighbour of a vector meets at that vector."""
    around = graph.selectExpr("a AS place", "b AS id").union(graph.selectExpr("b AS place", "a AS id")).distinct()
    met = _grouped(_dealt(around, seed), groups, "id", "own")
    return _local_joins(met.join(units.withColumnRenamed("vec_id", "id"), "id"), neighbours, threshold)


def recall(units: DataFrame, groups: DataFrame, threshold: float, sample: int) -> float:
    """Average share of a vector's links, found by comparing it with all others, whose ends ``groups`` connects.

    Averaged over the vectors that have links, of ``sample`` drawn from all and
    of ``sample`` drawn from one vector a group; the lower average counts, so a
    large group can't hide that small ones are missed.
    """
    rows = _grouped(units, groups, "vec_id", "own")
    samples = [drawn.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect() for drawn in (rows, rows.where("vec_id = own"))]
    audited = list({r.vec_id: r for drawn in samples for r in drawn}.values())
    ids, own, wanted = (np.array([r[c] for r in audited]) for c in ("vec_id", "own", "unit"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                other = batch.column("vec_id").to_numpy()
                row, column = np.nonzero((wanted @ matrix(batch.column("unit")).T >= threshold) & (ids[:, None] != other))
                yield pa.record_batch({"a": pa.array(ids[row]), "of_a": pa.array(own[row]), "b": pa.array(other[column])})

    true = _grouped(units.mapInArrow(links, "a long, of_a long, b long"), groups, "b", "of_b")
    found = dict(true.groupBy("a").agg(F.avg(F.expr("double(of_a = of_b)"))).collect())
    shares = [[found[r.vec_id] for r in drawn if r.vec_id in found] for drawn in samples]
    return min(float(np.mean(s)) if s else 1.0 for s in shares)


def _linked(rows: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector within its connected group, every two blocks of which are compared in double precision."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "low", "high"]):
            ids, side, units = group.column("id").to_numpy(), group.column("block").to_numpy(), matrix(group.column("unit"))
            copies = group.column("copies").to_numpy()
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            if group.column("low")[0].as_py() != group.column("high")[0].as_py():
                linked &= side[:, None] != side
            yield pa.record_batch({"id": pa.array(ids), "links": pa.array(linked @ copies)})

    keys = ["component", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(counted, "id long, links long")


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, trees: int = 8, neighbours: int = 8, target_recall: float = 0.97, audited: int = 200, most_rounds: int = 6) -> DataFrame:
    """Link all vectors whose cosine similarity is at least ``threshold``.

    A first neighbour graph comes from random trees.  Rounds of NN-descent
    refine it until the links of ``audited`` vectors, compared with all others,
    are connected in it to the ``target_recall``; a round that falls short is
    followed by one with new trees as well, and a target still missed after
    ``most_rounds`` is an error.  Every link that a comparison finds connects its
    ends, and each vector goes on looking for neighbours outside its connected
    group.  In the end each group is compared in blocks, so that every link in
    it counts while only counts leave a task.

    Returns a row for each vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vector reachable by links) and
    ``kept`` (whether it is that one).  Null or zero vectors and those with null
    or non-finite components link with nothing.  All others must have the same
    length.  An id that occurs repeatedly is one vector (the smallest, if they
    differ) and gets its row as often.  Equal vectors are compared once and
    counted in full.  Other columns are ignored; an empty table gives an empty result.
    """
    whole = stored(usable(vectors).groupBy("vec_id").agg(F.min("unit").alias("unit")), "units")
    counted, members = collapsed(whole)
    units = counted.select("vec_id", "unit")
    n, width = units.agg(F.count("*"), F.max(F.size("unit"))).first()
    everything = vectors.select("vec_id")
    if not n:
        return everything.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    met = stored(compared_leaves(units, None, n, width, trees, neighbours, threshold, 11), "met")
    groups = components(met.where("cosine IS NULL").select("a", "b"))
    graph = stored(nearest(met, groups, neighbours), "graph")
    reached = 0.0
    for step in range(most_rounds):
        found = refined(graph, groups, units, neighbours, threshold, step)
        if step:
            found = found.union(compared_leaves(units, groups, n, width, trees, neighbours, threshold, 11 + step))
        met = stored(found, "met")
        groups = components(groups.selectExpr("node AS a", "component AS b").union(met.where("cosine IS NULL").select("a", "b")))
        reached = recall(units, groups, threshold, audited)
        if reached >= target_recall:
            break
        graph = stored(nearest(graph.union(met), groups, neighbours), "graph")
    else:
        raise RuntimeError(f"links are connected to {reached:.3f} after {most_rounds} rounds, below the target of {target_recall}; allow more rounds or trees")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    paired = (
        groups.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .join(counted, F.col("vec_id") == F.col("node"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", F.col("node").alias("id"), "unit", "copies")
    )
    links = _linked(paired, threshold).groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    found = counted.select(F.col("vec_id").alias("first"), "copies").join(groups.select(F.col("node").alias("first"), "component"), "first", "left").join(links, "first", "left")
    found = found.select("first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    return (
        everything.join(members.join(found, "first"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
