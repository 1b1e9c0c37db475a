"""Ranked search against scoring every document, on small invented texts."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import ranked_search
from shelfwise.llm.ranked_search import search


def split(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]


def expected(documents, queries, k):
    terms = [(i, split(text)) for i, text in documents]
    terms = [(i, Counter(t), len(t)) for i, t in terms if t]
    n, length = len(terms), sum(size for _, _, size in terms)
    held = Counter(t for _, counts, _ in terms for t in counts)
    for item, text in queries:
        scores = []
        for i, counts, size in terms:
            m = 50 + 50 * size * n // length
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in set(split(text)) if counts[t]]
            scores += [(-sum(parts), i)] if sum(parts) > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("query_chars", [4_000_000, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_chars):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(60)]
    text = lambda low, high: " ".join(rng.choices(vocabulary, weights, k=rng.randint(low, high)))
    documents = [(i, text(1, 80)) for i in range(0, 6000, 2)] + [(1, None), (3, ""), (5, "Élan, W1! w1"), (7, text(20_000, 20_000))]
    documents += [(i + 9001, t) for i, t in documents[:40]]  # ties
    queries = [(q, text(1, 12)) for q in range(12)] + [(20, None), (21, "nowhere"), (22, "élan W1 É"), (23, "w0 " * 50)]
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 500)
    frame = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = search(frame, asked, k=20, query_chars=query_chars)
    assert sorted(map(tuple, found.collect())) == sorted(expected(documents, queries, 20))


def test_empty_tables_give_no_results(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for found in (search(documents.limit(0), queries), search(documents, queries.limit(0))):
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
