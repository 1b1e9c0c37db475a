"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import sliced, stored

CACHED_WORDS = 700_000


class WordTokenizer:
    """Token ids of texts under a tokenizer that drops white space between words.

    Such a tokenizer treats every run of other characters by itself, so each
    distinct run is encoded once.  The ids of all known runs lie in one array,
    from which a batch gathers its own.  About ``CACHED_WORDS`` runs are
    remembered between batches.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        size = max(end_id, *vocabulary.values()) + 1
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.closing = np.zeros(size, bool)
        self.closing[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Know only the end of a text, as entry 0."""
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.array([self.end_id], self.kind), np.array([0, 1])

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each text end, its end id included, and all ids."""
        # A comma or full stop between a letter and white space is a word of its own.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts.fill_null("")), r"(\pL)([.,])(\s|$)", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(plain)
        words = lists.flatten().dictionary_encode()
        if len(self.places) > CACHED_WORDS:
            self._forget()
        places = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy(zero_copy_only=False)]
        word_ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        places = np.insert(places, word_ends, 0)
        starts, sizes = self.ends[places], np.diff(self.ends)[places]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)]
        return after[word_ends + np.arange(len(word_ends))], ids

    def _places(self, words: list[str]) -> np.ndarray:
        """The entry of each distinct word; new words are encoded first."""
        fresh = [w for w in words if w not in self.places]
        rest = [w for w in fresh if not w.isalpha()]
        letters = [w for w in fresh if w.isalpha() and not w.isascii()]
        order = [w for w in fresh if w.isascii() and w.isalpha()]
        # Plain letters reach the tokenizer's model as they are.
        found = [[token.id for token in self.tokenizer.model.tokenize(w)] for w in order]
        ids, sizes = [self.ids], [np.diff(self.ends)]
        for start in range(0, len(letters), 2048):
            part = letters[start : start + 2048]
            joined = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, self.kind)
            ends = (np.flatnonzero(self.closing[joined]) + 1).tolist()
            if len(ends) == len(part):
                found += [joined[a:b] for a, b in zip([0, *ends], ends)]
                order += part
            else:
                rest += part
        for start in range(0, len(rest), 2048):
            found += [one.ids for one in self.tokenizer.encode_batch_fast(rest[start : start + 2048], add_special_tokens=False)]
        order += rest
        ids.append(np.fromiter(chain.from_iterable(found), self.kind))
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        self.places.update(zip(order, range(len(self.ends) - 1, len(self.ends) - 1 + len(order))))
        self.ids, self.ends = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's token ids, ended by ``end_id``, with the tokens that its partition holds before it."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordTokenizer(tokenizer, end_id)
        part, width, before = TaskContext.get().partitionId(), encoder.kind.itemsize, 0
        for batch in sliced(batches):
            ends, ids = encoder.encoded(batch.column("text"))
            tokens = np.diff(ends, prepend=0)
            bytes_before = pa.py_buffer((np.concatenate([[0], ends]) * width).astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "part": pa.array(np.full(len(ends), part, np.int64)),
                    "before": pa.array(before + ends - tokens),
                    "tokens": pa.array(tokens),
                    "ids": pa.Array.from_buffers(pa.binary(), len(ends), [None, bytes_before, pa.py_buffer(ids)]),
                    "width": pa.array(np.full(len(ends), width, np.int32)),
                }
            )
            before += int(ends[-1])

    schema = "doc_id long, part long, before long, tokens long, ids binary, width int"
    return documents.select("doc_id", "text").mapInArrow(tokens, schema)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Concatenate all documents and cut the stream into sequences of ``length`` tokens.

    The first pass tokenises every document and stores its ids with its place
    within its partition.  A prefix sum over the partitions' token totals (one
    number for each partition) then gives every document its global offset, and
    the second pass cuts it where sequences end.  All sequences but the last
    are full, so only that one is ever padded.  ``tokenizer`` is the path of a
    tokenizer file that drops white space, readable on every executor.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  A null
    or empty text is the end id alone; repeated rows are packed as often as
    they occur; other columns are ignored; an empty table gives no pieces.
    """
    first = stored(tokenized(documents, tokenizer, end_id), "tokens")
    totals = sorted(first.groupBy("part").agg(F.sum("tokens")).collect())
    offsets = dict(zip([part for part, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "ids"):
            rows = []
            for doc_id, part, before, tokens, ids, width in zip(*(c.to_pylist() for c in batch.columns)):
                at, start = offsets[part] + before, 0
                wide = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                while start < tokens:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, tokens - start)
                    rows.append((doc_id, start, size, wide[4 * start : 4 * (start + size)], tokens, sequence, offset))
                    start += size
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return first.mapInArrow(pieces, schema)


PIECE_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, their ids as a checksum."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
