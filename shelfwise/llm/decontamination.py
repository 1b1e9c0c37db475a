"""Find and remove passages of test items in documents, with a suffix automaton of all items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shelfwise.llm.common import bounded_blocks, plain_words, sliced, stored

#: Characters of test items that one automaton covers; more items take further passes over the documents.
ITEM_CHARS = 4_000_000
#: Long stretches are streamed in overlapping pieces of so many words.
PIECE = 256


class ItemAutomaton:
    """Recognises every run of words that occurs in any item.

    State 0 is the empty run.  ``link`` leads to the state of the longest
    shorter ending, ``longest`` is the length of a state's longest run.  A
    *window* is ``width`` consecutive words of an item, or all of a shorter
    one; ``needed`` is the length at which a state's window is complete (a huge
    number for states without one) and ``up`` the next state with a window
    among the shorter endings.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]], width: int):
        ids, texts = zip(*items)
        found = plain_words(pa.array(texts, pa.string()))
        coded = found.words.dictionary_encode()
        self.vocabulary, self.width = coded.dictionary, width
        codes = coded.indices.to_numpy(zero_copy_only=False).tolist()
        runs = [codes[a:b] for a, b in zip(found.starts, found.starts[1:])]
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for run in runs:
            last = 0
            for word in run:
                last = self._extended(last, word)
        self._mark_windows(runs)
        self.names = pa.array([None if i is None else str(i) for i in ids], pa.string())
        self._pack(runs)

    def _state(self, longest: int, link: int, moves: dict[int, int]) -> int:
        self._next.append(moves)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._next) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """A state for the runs of ``state`` that end what ``before`` holds, followed by ``word``."""
        part = self._state(self._longest[before] + 1, self._link[state], dict(self._next[state]))
        self._link[state] = part
        while before >= 0 and self._next[before].get(word) == state:
            self._next[before][word] = part
            before = self._link[before]
        return part

    def _extended(self, last: int, word: int) -> int:
        """The state of the item's words so far, after one more."""
        there = self._next[last].get(word)
        if there is not None:
            return there if self._longest[there] == self._longest[last] + 1 else self._split(last, word, there)
        new, before = self._state(self._longest[last] + 1, 0, {}), last
        while before >= 0 and word not in self._next[before]:
            self._next[before][word] = new
            before = self._link[before]
        if before >= 0:
            there = self._next[before][word]
            self._link[new] = there if self._longest[there] == self._longest[before] + 1 else self._split(before, word, there)
        return new

    def _mark_windows(self, runs: list[list[int]]) -> None:
        self._needed, pairs = [1 << 30] * len(self._next), []
        for item, run in enumerate(runs):
            size, state = min(self.width, len(run)), 0
            for place, word in enumerate(run):
                state = self._next[state][word]
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if place + 1 >= size:
                    self._needed[state] = size
                    pairs.append((state, item))
        self._pairs = sorted(set(pairs))

    def _pack(self, runs: list[list[int]]) -> None:
        """Everything as arrays, which are small and quick to send."""
        size = max(len(self.vocabulary), 1)
        moves = sorted((state * size + word, there) for state, found in enumerate(self._next) for word, there in found.items())
        self.moves, self.targets = np.array(moves, np.int64).reshape(-1, 2).T.copy()
        self.link, self.longest, self.needed = (np.array(x, np.int64) for x in (self._link, self._longest, self._needed))
        self.link[0] = 0
        self.up = np.zeros(len(self.link), np.int64)
        for state in np.argsort(self.longest, kind="stable")[1:]:
            above = self.link[state]
            self.up[state] = above if self.needed[above] < 1 << 30 else self.up[above]
        states, self.items = np.array(self._pairs, np.int64).reshape(-1, 2).T.copy()
        self.first_item = np.searchsorted(states, np.arange(len(self.link) + 1))
        self.shortest = min((min(self.width, len(run)) for run in runs if run), default=self.width)
        followed = np.concatenate([np.array(run[:-1], np.int64) * size + np.array(run[1:], np.int64) for run in runs] or [[]]).astype(np.int64)
        self.bits = max(16, int(8 * len(followed)).bit_length())
        self.followed = np.zeros(1 << self.bits, bool)
        self.followed[self._cell(followed)] = True
        del self._next, self._link, self._longest, self._needed, self._pairs

    def _cell(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pieces(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Beginnings and lengths of the stretches that can hold a window.

        Elsewhere a word, or two words in a row, occur in no item.
        """
        if not len(codes):
            return codes, codes
        known = codes >= 0
        joined = known[:-1] & known[1:]
        joined[starts[(starts > 0) & (starts < len(codes))] - 1] = False
        at = np.flatnonzero(joined)
        joined[at] = self.followed[self._cell(codes[at] * max(len(self.vocabulary), 1) + codes[at + 1])]
        begins = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
        kept = ends - begins >= self.shortest
        begins, ends = begins[kept], ends[kept]
        cuts = np.maximum(-(-(ends - begins - self.width + 1) // PIECE), 1)
        number = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        begins, ends = np.repeat(begins, cuts) + number * PIECE, np.repeat(ends, cuts)
        return begins, np.minimum(ends - begins, PIECE + self.width - 1)

    def windows(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a window ends, with the window's state.

        All stretches advance together, a word at a time.  Each keeps the
        state and length of the longest run of item words that ends there.
        """
        begins, sizes = self.pieces(codes, starts)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order], sizes[order]
        state, length = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
        places, states = [], []
        for step in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -step))
            at = begins[:active] + step
            left = np.arange(active)
            while len(left):
                move = state[left] * len(self.vocabulary) + codes[at[left]]
                found = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
                there = self.moves[found] == move
                state[left[there]] = self.targets[found[there]]
                length[left[there]] += 1
                left = left[~there]
                lost = state[left] == 0
                state[left] = self.link[state[left]]
                length[left] = self.longest[state[left]]
                left = left[~lost]
            now = state[:active]
            window = np.where(self.needed[now] <= length[:active], now, self.up[now])
            while window.any():
                held = window > 0
                places.append(at[held])
                states.append(window[held])
                at, window = at[held], self.up[window[held]]
        return (np.concatenate(places), np.concatenate(states)) if places else (np.zeros(0, np.int64),) * 2


def _matched(documents: DataFrame, automaton: ItemAutomaton, keep_text: bool) -> DataFrame:
    """``documents`` with the automaton's findings added to those of earlier ones."""
    names = [c for c in documents.columns if c not in ("spans", "items", "n_words") and (keep_text or c != "text")]
    more = "spans" in documents.columns

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = plain_words(batch.column("text"))
            starts, own = words.starts, words.own
            codes = pc.index_in(words.words, automaton.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            places, states = automaton.windows(codes, starts)
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, places + 1 - automaton.needed[states], 1)
            np.add.at(change, places + 1, -1)
            doc_states = np.unique(own[places] * len(automaton.link) + states)
            docs, states = np.divmod(doc_states, len(automaton.link))
            sizes = automaton.first_item[states + 1] - automaton.first_item[states]
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            items = automaton.items[np.repeat(automaton.first_item[states], sizes) + offset]
            docs = np.repeat(docs, sizes)
            names_found = automaton.names.take(pa.array(items))
            if more:
                earlier = batch.column("spans")
                bounds = earlier.flatten()
                first = starts[:-1].repeat(pc.list_value_length(earlier).to_numpy(zero_copy_only=False))
                np.add.at(change, first + bounds.field("from").to_numpy(), 1)
                np.add.at(change, first + bounds.field("to").to_numpy(), -1)
                earlier = batch.column("items")
                docs = np.concatenate([docs, np.arange(len(earlier)).repeat(pc.list_value_length(earlier).to_numpy(zero_copy_only=False))])
                names_found = pa.concat_arrays([names_found, earlier.flatten()])
            hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            inner = hit[1:] & hit[:-1]
            inner[starts] = False
            begins, ends = np.flatnonzero(hit[1:-1] & ~inner[:-1]), np.flatnonzero(hit[1:-1] & ~inner[1:]) + 1
            before = starts[own[begins]]
            spans = pa.StructArray.from_arrays([pa.array((x - before).astype(np.int32)) for x in (begins, ends)], ["from", "to"])
            order = np.argsort(docs, kind="stable")
            ends_of = lambda rows: pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(n) for n in names],
                    pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(ends_of(own[begins]), spans),
                    pa.ListArray.from_arrays(ends_of(docs[order]), names_found.take(pa.array(order))),
                ],
                [*names, "n_words", "spans", "items"],
            )

    span = StructType([StructField("from", IntegerType()), StructField("to", IntegerType())])
    added = [StructField("n_words", LongType()), StructField("spans", ArrayType(span)), StructField("items", ArrayType(StringType()))]
    return documents.mapInArrow(found, StructType([*documents.select(*names).schema, *added]))


def leaks(documents: DataFrame, items: DataFrame, width: int = 10, item_chars: int = ITEM_CHARS, keep_text: bool = True) -> DataFrame:
    """Where documents repeat ``width`` or more consecutive words of a test item.

    Words are runs of digits, letters and characters beyond ASCII, compared
    with A-Z in lower case.  An item of fewer than ``width`` words counts where
    all of them occur in a row; items without words never do.

    Returns the columns of ``documents`` (without ``text`` unless ``keep_text``)
    and ``n_words``; ``spans``, the repeated stretches as word numbers ``from`` and
    ``to`` (excluded); and ``items``, the distinct ``item_id`` of the items with a
    window there, as strings in order.  Columns of these names are replaced.
    A null text has no words; repeated rows are treated alike; an item without
    an id marks spans but is not named.

    ``items`` (``item_id``, ``text``) reaches every task as one automaton of at
    most about ``item_chars`` characters; a longer table is matched in several
    passes, each adding to what the ones before found.
    """
    found = documents.drop("n_words", "spans", "items")
    blocks = bounded_blocks(items, "item_id", item_chars)
    block = next(blocks, None)
    if block is None:
        block = [(None, None)]
    while block is not None:
        following = next(blocks, None)
        found = _matched(found, ItemAutomaton(block, width), keep_text or following is not None)
        found = found if following is None else stored(found, "leaks")
        block = following
    return found.withColumn("items", F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))))


def decontaminate(documents: DataFrame, items: DataFrame, width: int = 10, longest: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """Take passages of test items out of ``documents``.

    Repeated stretches of ``longest`` words or more are cut from the text, from
    the first letter of the first word to the last of the last.  A document of
    which test items cover more than the share ``most_coverage`` of all words
    goes as a whole.  Other texts, null ones too, stay as they are.
    """
    found = leaks(documents, items, width)
    covered = F.aggregate("spans", F.lit(0), lambda n, s: n + s["to"] - s["from"])
    kept = found.where((F.col("n_words") == 0) | (covered <= most_coverage * F.col("n_words")))

    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = plain_words(batch.column("text"))
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                spans = [s for s in spans if s["to"] - s["from"] >= longest]
                if spans:
                    data, parts, at = texts[row].encode(), [], 0
                    for s in spans:
                        parts.append(data[at : words.begins[words.starts[row] + s["from"]]])
                        at = words.ends[words.starts[row] + s["to"] - 1]
                    texts[row] = b"".join([*parts, data[at:]]).decode()
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    return kept.mapInArrow(cut, documents.schema)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark items, and which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep_text=False)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
