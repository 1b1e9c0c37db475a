"""Helpers shared by the corpus operators: stored tables, hashed words, sorted groups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import run_folder

SLICE_BYTES = 8 << 20

#: Spark's setting that deletes the shuffle files of a query once it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The shuffle files behind the table are deleted once it is written.
    """
    session = df.sparkSession
    path = f"{run_folder(session, name)}/table"
    before = session.conf.get(SHUFFLE_CLEANUP, "false")
    session.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        session.conf.set(SHUFFLE_CLEANUP, before)
    return session.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, or one row if it is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(start, end - start)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words between white space, as 64-bit hashes.

    Returns ``starts`` (one more than texts) and ``hashes``; the words of
    text ``i`` are ``hashes[starts[i]:starts[i + 1]]``.  Each distinct word
    is hashed once.  Null texts have no words.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    codes = words.indices.to_numpy(zero_copy_only=False)
    real = np.fromiter(map(bool, distinct), bool, len(distinct))[codes]
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    before = np.concatenate([[0], np.cumsum(real)])
    return before[np.concatenate([[0], ends])], table[codes[real]]


def shingles(starts: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, laid out like the words.

    A text of fewer words gives one shingle of all of them, none if it has no word.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    own = np.repeat(np.arange(len(counts)), counts)
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = starts[own] + np.arange(ends[-1]) - ends[own]
    stop = starts[own + 1]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    mixed = np.zeros(len(first), np.uint64)
    for k in range(width):
        there = first + k < stop
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + np.where(there, padded[first + k], np.uint64(k + 1))
    return ends, scrambled(mixed)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Whole groups of rows with equal ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = [column[0].as_py() for column in columns]
        change[0] = first != last
        starts = np.flatnonzero(change)
        if held and (not len(starts) or starts[0] > 0):
            held.append(batch.slice(0, starts[0] if len(starts) else batch.num_rows))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if held:
                yield pa.concat_batches(held)
            held = [batch.slice(start, end - start)]
        last = [column[-1].as_py() for column in columns]
    if held:
        yield pa.concat_batches(held)


#: Lower-case form of every byte that stands in a word, 0 for all others.
_WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


@dataclass
class Words:
    """The words of a batch of texts: runs of digits, letters and characters beyond ASCII, only A-Z lower-cased.

    Those of text ``i`` are ``words[starts[i]:starts[i + 1]]``; word ``w`` covers
    the bytes ``begins[w]`` to ``ends[w]`` of the text, and ``own[w]`` is its text.
    """

    words: pa.StringArray
    starts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @property
    def own(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def plain_words(texts: pa.Array) -> Words:
    """The words of every text; null texts have none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset) if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2] if len(texts) else None
    plain = _WORD_BYTES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.zeros(0, np.uint8)
    edges = (offsets - offsets[0]).astype(np.int64)
    inside = np.concatenate([[False], plain > 0, [False]])
    joined = inside[1:] & inside[:-1]
    joined[edges] = False
    begins = np.flatnonzero(inside[1:-1] & ~joined[:-1])
    ends = np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1
    places = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(places), pa.py_buffer(plain[plain > 0]))
    starts = np.searchsorted(begins, edges)
    before = edges[:-1].repeat(np.diff(starts))
    return Words(words, starts, begins - before, ends - before)


def bounded_blocks(items: DataFrame, key: str, most_chars: int) -> Iterator[list]:
    """All rows of ``items`` (``key``, ``text``), fetched in blocks of about ``most_chars`` characters.

    Rows are dealt to blocks by a hash, and the number of blocks follows from
    the size of the table, so what the driver holds at once does not grow with it.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // most_chars)
    for block in range(blocks):
        if rows := items.where(F.pmod(F.xxhash64(key, "text"), F.lit(blocks)) == block).select(key, "text").collect():
            yield rows
