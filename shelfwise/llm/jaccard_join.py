"""Near-duplicate documents by word n-gram Jaccard similarity, found with a MinHash LSH forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import hashed_words, scrambled, shingles, sliced, sorted_groups, stored
from shelfwise.llm.components import components

BLOCK_CLASSES = 512
BLOCK_WORDS = 400_000


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """The longest signature prefix at which the forest still reaches ``recall``.

    Two texts of similarity s share the first d values of a tree with
    probability s**d.  The matched prefix starts at the full ``depth`` and is
    shortened until a pair exactly at the threshold meets in at least one tree
    often enough; more similar pairs meet more often.
    """
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def signatures(documents: DataFrame, width: int, trees: int, depth: int) -> DataFrame:
    """``doc_id``, a digest of the word sequence, the word count and each tree's signature.

    Texts without a word are left out, as they resemble nothing.
    """
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, trees * depth, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, trees * depth, np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            starts, words = hashed_words(batch.column("text"))
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(starts[:-1], sizes).astype(np.uint64)
            digest = [np.add.reduceat(scrambled(words + place * np.uint64(odd)), starts[full]) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
            ends, runs = shingles(starts, words, width)
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(full), trees * depth), np.uint16)
            for k, (factor, shift) in enumerate(zip(factors, shifts)):
                least[:, k] = np.minimum.reduceat(runs * factor + shift, ends[full]) >> np.uint32(5)
            data, step = least.tobytes(), 2 * depth
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(full)),
                    "digest": pa.array([a + b for a, b in zip(*([x.tobytes() for x in d] for d in digest))], pa.binary()),
                    "words": pa.array(sizes[full]),
                    "signature": pa.array([[data[at : at + step] for at in range(row, row + trees * step, step)] for row in range(0, len(data), trees * step)], pa.list_(pa.binary())),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, "doc_id long, digest binary, words long, signature array<binary>")


def verified(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact comparison of every two texts of a block, or of the two blocks of a pair.

    For each text: ``links``, the documents whose text is similar enough, and
    ``root``, the smallest class that it is connected to within the rows at hand.
    """
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for group in sorted_groups(batches, ["component", "low", "high"]):
        ids, copies = (group.column(c).to_numpy() for c in ("class_id", "copies"))
        side = group.column("block").to_numpy()
        linked = similar(group.column("text"), width, threshold)
        if group.column("low")[0] != group.column("high")[0]:
            linked &= side[:, None] != side
        np.fill_diagonal(linked, False)
        roots = ids.copy()
        near = linked | np.eye(len(ids), dtype=bool)
        while (after := np.where(near, roots, np.iinfo(np.int64).max).min(axis=1)).tolist() != roots.tolist():
            roots = after
        out.append((ids, roots, linked @ copies))
        if sum(len(x[0]) for x in out) > 10_000:
            yield _rows(out)
            out = []
    if out:
        yield _rows(out)


def _rows(out: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["class_id", "root", "links"])


def similar(texts: pa.Array, width: int, threshold: float) -> np.ndarray:
    """Which texts have a Jaccard similarity of at least ``threshold``, as a square table.

    Shingles that one text alone holds only count towards its size; the rest
    are multiplied out a few thousand columns at a time.
    """
    ends, runs = shingles(*hashed_words(texts), width)
    own = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((own, runs))
    own, runs = own[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (own[1:] != own[:-1])
    own, runs = own[new], runs[new]
    sizes = np.bincount(own, minlength=len(texts))
    first = np.ones(len(runs), bool)
    first[1:] = runs[1:] != runs[:-1]
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    own, column = own[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(texts), len(texts)), np.float32)
    bounds = np.searchsorted(column, np.arange(0, column[-1] + 4097, 4096)) if len(column) else []
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        held = np.zeros((len(texts), min(4096, column[b - 1] - 4096 * k + 1)), np.float32)
        held[own[a:b], column[a:b] - 4096 * k] = 1
        both += held @ held.T
    union = sizes[:, None] + sizes - both
    return (both >= threshold * union - 1e-6) & (both > 0)


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8, trees: int = 16, depth: int = 8, recall: float = 0.99) -> DataFrame:
    """Link documents whose sets of ``width``-word runs have a Jaccard similarity of ``threshold`` or more.

    Documents of equal words form a class, which is compared once.  A forest of
    ``trees`` sorted tries holds each class's MinHash signature; classes that
    share a prefix in any trie are candidates, the prefix being as long as the
    target ``recall`` at the threshold allows.  Candidates hang on the smallest
    class of their trie node, so nodes of any size give one row a member.
    Every candidate group is then compared exactly inside tasks, a large one in
    pairs of blocks.  Only counts and roots leave a task, never pairs.

    Returns a row for each document: ``doc_id``, ``class_id`` (the smallest
    document it is connected to by links) and ``n_links`` (other documents
    linked directly).  Null, empty and blank texts link with nothing; texts of
    fewer than ``width`` words link with equal ones; repeated rows of one
    ``doc_id`` give one row; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    prefix = 2 * prefix_length(threshold, trees, depth, recall)
    sketches = stored(signatures(documents, width, trees, depth), "signatures")
    classes = sketches.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count_distinct("doc_id").alias("copies"), F.first("words").alias("words"))
    members = stored(sketches.select("doc_id", "digest").distinct().join(classes, "digest").select("doc_id", "class_id", "copies", "words"), "members")
    nodes = members.where("doc_id = class_id").join(sketches.dropDuplicates(["doc_id"]), "doc_id").select(
        "class_id", F.posexplode("signature").alias("tree", "signature")
    ).select("class_id", F.xxhash64("tree", F.substring("signature", 1, prefix)).alias("node"))
    lowest = nodes.groupBy("node").agg(F.min("class_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(nodes.join(lowest, "node").select(F.col("class_id").alias("a"), "b"))

    candidates = groups.join(members.where("doc_id = class_id"), F.col("node") == F.col("class_id")).select("component", "class_id", "copies", "words")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("words") / BLOCK_WORDS)).alias("blocks")
    )
    paired = (
        candidates.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks"))
        .join(documents.dropDuplicates(["doc_id"]), F.col("doc_id") == F.col("class_id"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class_id", "copies", "text")
    )
    compared = stored(
        paired.repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(lambda batches: verified(batches, width, threshold), "class_id long, root long, links long"),
        "links",
    )
    links = compared.groupBy("class_id").agg(F.sum("links").alias("links"))
    connected = components(compared.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    return (
        documents.select("doc_id").distinct()
        .join(members, "doc_id", "left")
        .join(links, "class_id", "left")
        .join(connected, F.col("class_id") == F.col("node"), "left")
        .select(
            "doc_id",
            F.coalesce("component", "class_id", "doc_id").alias("class_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
