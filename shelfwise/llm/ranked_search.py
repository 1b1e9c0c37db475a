"""Ranked search of a document collection for long text queries, in whole-number scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import bounded_blocks, plain_words, sliced, stored

#: Characters of queries that are searched for in one go; more queries take further rounds.
QUERY_CHARS = 4_000_000
#: Documents in one part of the index; each part is one row and is searched by itself.
SHARD_DOCUMENTS = 1 << 15
#: Postings after which a part of the index is closed even if it holds fewer documents.
SHARD_POSTINGS = 1 << 20
#: Documents that long lists go through at a time.
RANGE = 2048
#: How much of a part's documents a list may hold to count as short.
SHORT = 1 / 16


def query_terms(rows: list) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all queries, and for every query's distinct terms its number and theirs."""
    found = plain_words(pa.array([text for _, text in rows], pa.string()))
    coded = found.words.dictionary_encode()
    pairs = np.unique(found.own * max(len(coded.dictionary), 1) + coded.indices.to_numpy(zero_copy_only=False))
    return coded.dictionary, *np.divmod(pairs, max(len(coded.dictionary), 1))


def term_index(documents: DataFrame, terms: pa.Array) -> DataFrame:
    """Inverted lists of ``terms`` over all documents, in parts of limited size.

    One row for each part: its documents' ids and numbers of terms; the terms
    that occur, each with the number of its documents; and, term by term, the
    documents (numbered within the part) and how often they hold the term.
    Documents without a term of any kind are left out.
    """
    size = len(terms)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        ids, lengths, keys, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys % size, kind="stable")
        own, term = np.divmod(keys[order], size)
        present, first = np.unique(term, return_index=True)
        columns = {
            "doc_ids": ids,
            "lengths": lengths,
            "terms": present.astype(np.int32),
            "sizes": np.diff([*first, len(term)]).astype(np.int32),
            "documents": own.astype(np.int32),
            "counts": counts[order].astype(np.int32),
        }
        return pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for name, v in columns.items()})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, postings = [], 0, 0
        for batch in sliced(batches):
            found = plain_words(batch.column("text"))
            lengths = np.diff(found.starts)
            real = lengths > 0
            codes = pc.index_in(found.words, terms).fill_null(-1).to_numpy(zero_copy_only=False)
            number = np.cumsum(real) - 1 + documents
            keys, counts = np.unique((number[found.own] * size + codes)[codes >= 0], return_counts=True)
            held.append((batch.column("doc_id").to_numpy(zero_copy_only=False)[real], lengths[real], keys, counts))
            documents, postings = documents + int(real.sum()), postings + len(keys)
            if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield packed(held)
                held, documents, postings = [], 0, 0
        if documents:
            yield packed(held)

    schema = "doc_ids array<long>, lengths array<long>, terms array<int>, sizes array<int>, documents array<int>, counts array<int>"
    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(parts, schema)


class Best:
    """The ``k`` best documents of one query so far: highest score first, ties by id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to enter; one that equals it may still win by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[kept]]), np.concatenate([self.scores, scores[kept]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_part(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: Best) -> None:
    """Add a part's best documents for one query; ``lists`` holds documents (ascending) and scores of each term.

    Short lists are added up term by term.  Their sums then make one more list,
    which is walked together with the long ones by document.  A range of documents
    is skipped if the greatest scores that its lists hold there can't reach the
    best found so far; of the others, only documents in lists that matter are
    scored, and each is dropped as soon as the remaining lists can't lift it enough.
    """
    limit = len(doc_ids) * SHORT
    short = [x for x in lists if len(x[0]) <= limit]
    long = [x for x in lists if len(x[0]) > limit]
    if short:
        documents, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(documents), np.int64)
        np.add.at(sums, place, np.concatenate([s for _, s in short]))
        long.append((documents, sums))
    edges = np.arange(0, len(doc_ids) + RANGE, RANGE)
    cuts = [np.searchsorted(d, edges) for d, _ in long]
    for step in range(len(edges) - 1):
        here = [(d[c[step] : c[step + 1]], s[c[step] : c[step + 1]]) for (d, s), c in zip(long, cuts) if c[step] < c[step + 1]]
        here = sorted(((int(s.max()), d, s) for d, s in here), key=lambda x: x[0])
        reach = np.cumsum([0, *(top for top, _, _ in here)])
        if reach[-1] < best.least:
            continue
        # Documents that only lists before this one hold can't reach the best.
        needed = int(np.searchsorted(reach[1:], best.least))
        total = np.zeros(RANGE, np.int64)
        for _, d, s in here[needed:]:
            total[d - edges[step]] += s
        left = np.flatnonzero(total)
        for k in range(needed - 1, -1, -1):
            left = left[total[left] + reach[k + 1] >= best.least]
            own = np.zeros(RANGE, np.int64)
            own[here[k][1] - edges[step]] = here[k][2]
            total[left] += own[left]
        best.add(doc_ids[left + edges[step]], total[left])


def _searched(index: DataFrame, queries: tuple[np.ndarray, np.ndarray], weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the ``k`` best documents that each task finds for each query."""
    starts = np.searchsorted(queries[0], np.arange(queries[0].max(initial=-1) + 2))
    terms = queries[1]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in starts[1:]]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, present, sizes, docs, counts = (c[row].values.to_numpy() for c in batch.columns)
                balance = 50 + 50 * lengths * documents // length
                counts = counts.astype(np.int64)
                scores = np.repeat(weights[present], sizes) * (1_000_000_000 * counts // (1000 * counts + 20 * balance[docs]))
                ends = np.cumsum(sizes)
                place = np.full(len(weights), -1)
                place[present] = np.arange(len(present))
                for query, one in enumerate(best):
                    own = place[terms[starts[query] : starts[query + 1]]]
                    lists = [(docs[ends[p] - sizes[p] : ends[p]], scores[ends[p] - sizes[p] : ends[p]]) for p in own if p >= 0]
                    if lists:
                        search_part(lists, ids, one)
        yield pa.record_batch(
            {
                "query": pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
                "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)])),
                "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)])),
            }
        )

    return index.mapInArrow(found, "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 50, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``k`` best of all ``documents`` (``doc_id``, ``text``) for every query (``item_id``, ``text``).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  With N documents that have a term, L terms in all of them, n in
    the document, df documents holding the term and tf occurrences there, a
    query's term counts ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times
    ``10^9 tf / (1000 tf + 20 m)``, where ``m = 50 + 50 n N / L``; both divisions drop
    the remainder.  A document's score is the sum over the query's distinct terms.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for documents with a
    score above 0; ties go to the smaller ``doc_id``.  Null texts have no terms,
    documents without an id are left out, and a repeated row ranks as often as it occurs.
    Queries that are equal in ``item_id`` and text give one result.

    The collection is read once to build an index of the queries' terms in parts,
    which are searched independently; only each task's best documents are
    merged.  Queries of more than ``query_chars`` characters are searched in several rounds.
    """
    found = None
    for rows in bounded_blocks(queries.dropDuplicates(["item_id", "text"]), "item_id", query_chars):
        terms, *pairs = query_terms(rows)
        if not len(terms):
            continue
        index = stored(term_index(documents, terms), "term-index")
        total, length = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
        if not total:
            continue
        held = np.zeros(len(terms), np.int64)
        counts = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes").alias("n")).toArrow()
        held[counts["terms"].to_numpy()] = counts["n"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        names = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        part = _searched(index, tuple(pairs), weights, total, length, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    if found is None:
        empty = documents.select("doc_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("score")).limit(0)
        return empty.crossJoin(queries.select("item_id").limit(0)).select("item_id", "rank", "doc_id", "score")
    return found


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that are most like each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
