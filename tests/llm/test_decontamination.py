"""Passages of test items in documents, against a brute-force search over small invented texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import decontaminate, leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width):
    """Places of repeated words and the items found, by comparing every window with every place."""
    words, places, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(width, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                places |= set(range(k, k + size))
                found |= {str(item_id)} - {"None"}
    return len(words), places, sorted(found)


@pytest.fixture(scope="module")
def items():
    """Invented items: few different words, so that runs overlap; short, equal, empty and unnamed ones."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(4, 30)))) for i in range(25)]
    return [*rows, (30, "É. ü, x"), (31, "Only"), (32, ""), (33, None), (34, rows[0][1]), (None, "q r s t u"), (3, "z z z z z z z")]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(6)
    rows = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)]
    rows += [f"x {(text or '').upper()}; y" for _, text in items]
    return [*rows, None, "", " -- ", "only", "ONLY. only", "q R s, t\nu", "z " * 12, " ".join(rng.choices("ab", k=3000)), "É ü x"]


@pytest.mark.parametrize("item_chars", [4_000_000, 200])
@pytest.mark.parametrize("width", [5, 10])
def test_leaks_equal_brute_force(spark, items, texts, width, item_chars):
    documents = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    found = leaks(documents, spark.createDataFrame(items, "item_id long, text string"), width, item_chars)
    assert found.columns == ["doc_id", "text", "n_words", "spans", "items"]
    for row in found.collect():
        places = {k for s in row.spans for k in range(s["from"], s["to"])}
        assert (row.n_words, places, row["items"]) == expected(row.text, items, width), row.text
        assert all(a["to"] < b["from"] for a, b in zip(row.spans, row.spans[1:]))


def test_passages_are_cut_and_covered_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it: ({item.title()})! And after, é " + "more words " * 9), (2, f"so {item}"), (3, None), (4, "clean text\n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate(documents, tests).collect()}
    assert kept == {1: "Before it: ()! And after, é " + "more words " * 9, 3: None, 4: "clean text\n"}
    assert decontaminate(documents.limit(0), tests).count() == 0
    assert {r.doc_id: r.text for r in decontaminate(documents, tests.limit(0)).collect()} == dict(rows)
    assert leaks(documents, tests).select(F.sum(F.size("spans"))).first()[0] == 2
