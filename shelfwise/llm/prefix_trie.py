"""The trie of conversation beginnings, with totals for every subtree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.operators.ranking import positions

#: Turns whose hashes are combined in one go; longer conversations are spread over several groups.
CHUNK = 512


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of every turn.

    Turns are in order of ``turn`` (nulls first), then role and text; null roles and
    texts are empty.  Rows without a ``conv_id`` belong to no conversation and
    are left out.  Conversations are numbered by a sort over ranges of
    rows, so even a very long one is shared by several tasks.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = positions(rows, F.col("conv_id"), F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), F.col("role"), F.col("text"))
    first = placed.groupBy("conv_id").agg(F.min("_position").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("_position") - F.col("first") + 1).alias("depth"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way through the trie: ``conv_id``, ``depth``, ``node``, ``parent``, ``words`` of the last text.

    A node is named by two 64-bit hashes of all turns up to it, each turn with its depth.
    """
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    own = numbered_turns(turns).select(
        "conv_id", "depth", F.floor(F.col("depth") / CHUNK).alias("chunk"), *[h.alias(n) for h, n in zip(hashes, "ab")], F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    )
    inner = Window.partitionBy("conv_id", "chunk").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = own.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    offsets = chunks.select("conv_id", "chunk", *[F.coalesce(F.bit_xor(n).over(before), F.lit(0)).alias(f"{n}0") for n in "ab"])
    here = {n: F.bit_xor(n).over(inner) for n in "ab"}
    joined = own.withColumns({"a1": here["a"], "b1": here["b"]}).join(offsets, ["conv_id", "chunk"])
    node = [F.col(f"{n}0").bitwiseXOR(F.col(f"{n}1")) for n in "ab"]
    steps = joined.select(
        "conv_id",
        "depth",
        F.struct(*[c.alias(n) for c, n in zip(node, "ab")]).alias("node"),
        F.struct(*[c.bitwiseXOR(F.col(n)).alias(n) for c, n in zip(node, "ab")]).alias("parent"),
        F.col("words").cast("long").alias("words"),
    )
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    none = F.lit(None).cast(steps.schema["parent"].dataType)
    every = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    return steps.union(every.select("conv_id", F.lit(0).cast("long"), root, none, F.lit(0).cast("long")))


def _subtree_sums(paths: DataFrame, own: DataFrame, sums: list[str], height: int) -> DataFrame:
    """For every node of ``own`` (``node``, ``parent`` and ``sums``), the sums over its subtree.

    The trie is cut into bands of ``height`` levels.  Each node adds to its
    ancestors inside its band only.  The tops of the bands form a trie of their
    own, ``height`` times lower, whose subtree sums are found in the same way
    first; each finished sum is then handed to the node above that top.
    """
    band = Window.partitionBy("conv_id", F.floor(F.col("depth") / height)).orderBy("depth")
    lines = paths.withColumn("line", F.collect_list("node").over(band)).groupBy("node").agg(F.any_value("line").alias("line"))
    own = own.join(lines, "node")
    if (paths.agg(F.max("depth")).first()[0] or 0) >= height:
        own = stored(own, "band-nodes")
        top = F.col("line")[0]
        above = own.select(F.col("node").alias("parent"), top.alias("above"))
        tops = own.where(F.col("node") == top).select("node", "parent").join(above, "parent", "left").select("node", F.col("above").alias("parent"))
        tops = tops.join(own.groupBy(top.alias("node")).agg(*[F.sum(c).alias(c) for c in sums]), "node")
        upper = paths.where(F.col("depth") % height == 0).withColumn("depth", F.floor(F.col("depth") / height))
        finished = _subtree_sums(upper, tops, sums, height).join(own.select("node", "parent"), "node")
        handed = finished.groupBy(F.col("parent").alias("node")).agg(*[F.sum(c).alias(f"{c}_below") for c in sums])
        own = own.join(handed, "node", "left").withColumns({c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in sums})
    spread = own.select(F.explode("line").alias("node"), *sums)
    return stored(spread.groupBy("node").agg(*[F.sum(c).alias(c) for c in sums]), "subtree-sums")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> tuple[DataFrame, DataFrame]:
    """The trie of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; see ``numbered_turns`` for
    their order and for nulls.  ``conversations`` may name more ``conv_id``; those
    without turns end at the root.  A node stands for one sequence of first
    turns (roles and texts), the root for none; repeated rows are turns of their
    own.  An empty table has no nodes, not even a root.

    The first table has a row for each node, named by ``conv_id``, the smallest
    conversation that begins with it, and ``depth``, its number of turns:
    ``parent_conv_id`` (null for the root), ``n_convs`` that begin with it,
    ``n_children``, ``n_leaves`` below or at it and ``saved_tokens``, the words that a
    model need not read again if it keeps what it read of shared beginnings,
    summed over the subtree.  The second has a row for each conversation:
    ``member``, and ``conv_id`` and ``depth`` of the node where it ends.
    """
    paths = stored(_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    nodes = paths.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.count("*").alias("n_convs"), F.any_value("words").alias("words")
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = _subtree_sums(paths, own, ["n_leaves", "saved_tokens"], height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    result = nodes.join(sums, "node").join(parents, "parent", "left")
    last = paths.groupBy(F.col("conv_id").alias("member")).agg(F.max_by("node", "depth").alias("node"))
    ends = last.join(nodes.select("node", "conv_id", "depth"), "node").select("member", "conv_id", "depth")
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
