"""Remove lines that repeat earlier ones, by an exact set-similarity join on their words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfwise.llm.common import hashed_words, scrambled, sliced, stored

#: Words are counted by hash in so many cells; rarity only orders them, so shared cells cost speed, not results.
CELLS = 1 << 20
#: Lines that are compared at one word at once; commoner words are compared in several blocks.
BLOCK = 1 << 15
#: Rows that are compared in one go.
ROWS = 1 << 18


def least_similar_size(threshold: float) -> int:
    """The fewest words of a line that can be similar to one of other words: k to k + 1 words gives k / (k + 1)."""
    return math.ceil(threshold / (1 - threshold) - 1e-9) if threshold < 1 else 1 << 30


def word_sets(documents: DataFrame, least_words: int, least_bytes: int) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and distinct word hashes of every line with at least ``least_words`` of them or ``least_bytes``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            lists = pc.split_pattern(batch.column("text").fill_null(""), "\n")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            texts = lists.flatten()
            starts, words = hashed_words(texts)
            own = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
            both = np.sort(own << np.uint64(32) | words >> np.uint64(32))  # many times faster than numpy's unique
            both = both[np.diff(both, prepend=~both[:1]) != 0]
            counts = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(starts) - 1)
            long = pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy(zero_copy_only=False) >= least_bytes
            wanted = (counts >= least_words) | long & (counts > 0)
            rows = np.flatnonzero(wanted)
            kept = wanted[(both >> np.uint64(32)).astype(np.int64)]
            offsets = np.concatenate([[0], np.cumsum(counts[rows])]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[rows])),
                    "line": pa.array((np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))[rows]),
                    "words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(both[kept].astype(np.uint32).view(np.int32))),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, line long, words array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The line number and hash of every word of a batch."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).view(np.uint32)


def word_counts(lines: DataFrame) -> np.ndarray:
    """How many lines hold words of each cell, over all lines; 4 MB at any size of the input."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("words"))[1] % CELLS, minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(cells.astype(np.int32)), "n": pa.array(total[cells])})

    counts = np.zeros(CELLS, np.int32)
    cells = lines.select("words").mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.least(F.sum("n"), F.lit((1 << 31) - 1)).cast("int").alias("n")).toArrow()
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def prefixes(lines: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """The rarest words of each line, enough of them that two similar lines share one.

    ``same`` stands for the line's set of words, ``place`` is the word's rank by
    rarity and ``size`` the number of words.  ``even`` and ``odd`` are 128 bits,
    each telling whether an even or odd number of words falls on it.  Lines
    that share a word share a ``key``.  Words that no other line can hold are left
    out.  Lines with a very common word are dealt to blocks, and every two
    blocks have a key, so that no key gathers more than about ``BLOCK`` lines.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pa.array(np.unique(batch.column("same").to_numpy(), return_index=True)[1]))
            own, words = _flat(batch.column("words"))
            sizes = np.bincount(own, minlength=batch.num_rows)
            starts = np.cumsum(sizes) - sizes
            mixed = scrambled(words.astype(np.uint64))
            bits = [np.bitwise_xor.reduceat(np.where(mixed >> np.uint64(63) == k, np.uint64(1) << (mixed & np.uint64(63)), np.uint64(0)), starts) for k in (0, 1)]
            held = counts[words % CELLS]
            order = np.lexsort((held.astype(np.uint64) << np.uint64(32) | words, own))
            place = np.arange(len(order)) - starts[own]
            kept = (place < (sizes - np.ceil(threshold * sizes - 1e-9).astype(int) + 1)[own]) & (held[order] > 1)
            place, own, words, held = place[kept], own[kept], words[order][kept].astype(np.uint64), held[order][kept]
            same = batch.column("same").to_numpy()[own]
            blocks = -(-held.astype(np.int64) // BLOCK)
            rows = np.repeat(np.arange(len(own)), blocks)
            other = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            mine = (scrambled(same.view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)[rows]
            pair = np.minimum(mine, other) * blocks[rows] + np.maximum(mine, other)
            yield pa.record_batch(
                {
                    "key": pa.array(scrambled(words[rows] << np.uint64(32) | pair.astype(np.uint64)).view(np.int64)),
                    "same": pa.array(same[rows]),
                    "place": pa.array(place[rows].astype(np.int32)),
                    "size": pa.array(sizes[own][rows].astype(np.int32)),
                    "even": pa.array(bits[0][own][rows].view(np.int64)),
                    "odd": pa.array(bits[1][own][rows].view(np.int64)),
                }
            )

    return lines.withColumn("same", F.xxhash64("words")).mapInArrow(rarest, "key long, same long, place int, size int, even long, odd long")


def with_partners(rare: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``prefixes`` that have a possible partner under the same key.

    Rows of a key lie together in order of size.  Each is compared with the next,
    the next but one and so on, all rows at once, until the sizes differ too much.
    """

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, same, place, size, even, odd = (c.to_numpy() for c in batch.columns)
        found, left = np.zeros(len(key), bool), np.arange(len(key))
        for step in range(1, len(key)):
            left = left[left + step < len(key)]
            after = left + step
            near = (key[left] == key[after]) & (size[left] >= threshold * size[after] - 1e-6)
            left, after = left[near], after[near]
            if not len(left):
                break
            total = size[left] + size[after]
            needed = threshold / (1 + threshold) * total - 1e-6
            fits = (np.minimum(size[left] - place[left], size[after] - place[after]) >= needed) & (same[left] != same[after])
            one, two, total, needed = left[fits], after[fits], total[fits], needed[fits]
            apart = np.bitwise_count(even[one] ^ even[two]).astype(np.int64) + np.bitwise_count(odd[one] ^ odd[two])
            fits = (total - apart) / 2 >= needed
            found[one[fits]] = found[two[fits]] = True
        return batch.filter(pa.array(found))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS:
                continue
            rows = pa.concat_batches(held)
            keys = rows.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            held = [rows.slice(whole)]
            yield compared(rows.slice(0, whole))
        if held:
            yield compared(pa.concat_batches(held))

    return rare.repartition("key").sortWithinPartitions("key", "size").mapInArrow(partners, rare.schema)


def possible(threshold: float) -> str:
    """Whether ``a`` and ``b``, which share a word of their prefixes, can be similar enough.

    Their sizes must be close, and every bit in which they differ stands for at
    least one word that only one has.  A pair needs to pass only at the rarest
    word that it shares, where no earlier word counts: from there on, both
    must have words enough.
    """
    needed = f"{threshold / (1 + threshold)} * (a.size + b.size) - 1e-6"
    return (
        f"a.size >= {threshold} * b.size - 1e-6 AND b.size >= {threshold} * a.size - 1e-6 "
        f"AND least(a.size - a.place, b.size - b.place) >= {needed} "
        f"AND (a.size + b.size - bit_count(a.even ^ b.even) - bit_count(a.odd ^ b.odd)) / 2 >= {needed}"
    )


def repeated_lines(documents: DataFrame, threshold: float, least_words: int, least_bytes: int) -> DataFrame:
    """``doc_id`` and ``line`` of every line that is similar to an earlier one, by document, then line.

    Lines of equal words are found by grouping and the first of them stands for
    all; those too short to be similar in any other way are compared in no other.
    First the sets of words that have a possible partner at all are found, then
    those are compared.  Neither step returns pairs, so a line with very many
    variants costs one row a word.
    """
    lines = stored(word_sets(documents, least_words, least_bytes), "lines")
    places = lines.select(F.xxhash64("words").alias("same"), F.struct("doc_id", "line").alias("at"))
    firsts = places.groupBy("same").agg(F.min("at").alias("first"))
    equal = places.join(firsts, "same").where("at != first").select("at.doc_id", "at.line")

    lines = lines.where(F.size("words") >= least_similar_size(threshold))
    near = stored(with_partners(prefixes(lines, word_counts(lines), threshold), threshold), "candidates")
    sets = lines.withColumn("same", F.xxhash64("words")).join(near.select("same").distinct(), "same", "left_semi")
    sets = sets.groupBy("same").agg(F.min(F.struct("doc_id", "line", "words")).alias("first"))
    whole = near.distinct().join(sets, "same")
    earlier = "struct(b.first.doc_id, b.first.line) < struct(a.first.doc_id, a.first.line)"
    shared = "size(array_intersect(a.first.words, b.first.words))"
    exact = F.expr(f"a.key = b.key AND {earlier} AND {possible(threshold)} AND {shared} >= {threshold / (1 + threshold)} * (a.size + b.size) - 1e-6")
    similar = whole.alias("a").join(whole.alias("b"), exact, "left_semi").select("first.doc_id", "first.line")
    return equal.union(stored(similar, "similar")).distinct()


def dedupe_lines(documents: DataFrame, threshold: float = 0.8, least_words: int = 5, least_bytes: int = 20) -> DataFrame:
    """Take out every line whose set of words is similar to that of an earlier line.

    Lines stand between line breaks and are ordered by ``doc_id``, then place.
    Words are lower case, between white space; two lines are similar if the
    Jaccard similarity of their words is at least ``threshold``.  Lines that have
    both fewer than ``least_words`` distinct words and fewer than ``least_bytes`` in
    UTF-8, as empty ones do, always stay and are compared with none: they repeat
    by chance.  With 0 for both, every line that has a word is compared.

    Returns ``documents`` with the remaining ``text`` and ``removed_lines``,
    which replaces a column of that name.  A document that repeats others
    entirely keeps an empty text; null texts stay null.  Documents that share a
    ``doc_id`` lose the same lines.  Documents without an id keep every line and
    take none from others.
    """
    documents = documents.drop("removed_lines")
    identified = documents.where("doc_id IS NOT NULL")
    removed = repeated_lines(identified, threshold, least_words, least_bytes).groupBy("doc_id").agg(F.array_sort(F.collect_list("line")).alias("_removed"))
    joined = documents.join(removed, "doc_id", "left").select(*documents.columns, "_removed")
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            removed = batch.column("_removed")
            counts = pc.fill_null(pc.list_value_length(removed), 0)
            texts = batch.column("text")
            if pc.any(pc.greater(counts, 0)).as_py():
                lists = pc.split_pattern(texts, "\n")
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                starts = np.concatenate([[0], np.cumsum(sizes)])
                kept = np.ones(starts[-1], bool)
                kept[np.repeat(starts[:-1], counts.to_numpy()) + removed.flatten().to_numpy()] = False
                ends = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
                lines = pa.ListArray.from_arrays(pa.array(ends), lists.flatten().filter(pa.array(kept)))
                texts = pc.if_else(pc.is_valid(texts), pc.binary_join(lines, "\n"), texts)
            yield pa.RecordBatch.from_arrays([*[texts if n == "text" else batch.column(n) for n in names], counts.cast(pa.int32())], [*names, "removed_lines"])

    return joined.mapInArrow(cut, StructType([*documents.schema, StructField("removed_lines", IntegerType())]))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that earlier documents had."""
    return dedupe_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
