"""The corpus operators against brute force, exact round trips and held-out labels, on small invented rows."""

import hashlib
import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import chat, fingerprints, licenses, line_dedup, main_text, mixing, page_templates, toxicity
from shelfwise.llm.embedding_links import link_embeddings, recall
from shelfwise.llm.jaccard_join import near_duplicates, prefix_length
from shelfwise.llm.line_dedup import dedupe_lines
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.packing import pack_documents

DOCUMENT = "doc_id long, text string, lang string, source string, digest string, label int"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


def texts():
    """Invented texts: random ones, edited copies, exact copies, short, blank, empty and null ones."""
    rng = random.Random(3)
    found = [" ".join(words(rng, rng.randint(6, 120))) for _ in range(40)]
    for k in range(0, 24, 2):
        changed = found[k].split()
        changed[rng.randrange(len(changed))] = "changed"
        found += [" ".join(changed), found[k]]
    return [*found, None, "", "  ", "one two", "one two", "\n\n", " ".join(words(rng, 30_000))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 * i, t, [None, "en", "de"][i % 3], ["a", None, "b", "a"][i % 4], "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(documents, nothing):
    sets = {r.doc_id: runs(r.text) for r in documents.collect()}
    links = {
        a: {b for b, y in sets.items() if a != b and x and y and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()
    }
    result = {r.doc_id: r for r in near_duplicates(documents, recall=0.9999).collect()}
    assert {k: r.n_links for k, r in result.items()} == {k: len(v) for k, v in links.items()}
    for a, others in links.items():
        assert all(result[a].class_id == result[b].class_id for b in others)
    assert near_duplicates(nothing).count() == 0


def test_prefix_is_shortened_until_recall_is_met():
    length = prefix_length(0.8, 16, 8, 0.99)
    assert 1 - (1 - 0.8**length) ** 16 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 16


@pytest.mark.parametrize("block", [1 << 15, 3])
def test_line_dedup_equals_brute_force(spark, nothing, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)  # with 3, common words are compared in blocks
    rng = random.Random(5)
    base = [" ".join(words(rng, rng.randint(1, 30))) for _ in range(60)]
    base += [f"{line} extra" for line in base[:30]] + ["", "a b c d", "a b c d", "All rights reserved.", "同じ段落が何度も現れる。"]
    base += ["alpha beta gamma delta", "alpha beta gamma delta epsilon"]
    rows = [(i, None if i == 9 else "\n".join(rng.choices(base, k=rng.randint(1, 8))), "clash") for i in range(40)]
    seen, expected = [], {}
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            w = set(line.lower().split())
            compared = len(w) >= 5 or len(line.encode()) >= 20
            if not compared or not any(len(w & v) >= 0.8 * len(w | v) for v in seen):
                kept.append(line)
            if compared:
                seen.append(w)
        expected[i] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame(rows, "doc_id long, text string, removed_lines string").repartition(5)
    assert {r.doc_id: r.text for r in dedupe_lines(frame).collect()} == expected
    unnamed = spark.createDataFrame([(None, f"{rows[0][1]}\n{rows[0][1]}", "")], frame.schema)
    assert {r.text for r in dedupe_lines(frame.union(unnamed)).where("doc_id IS NULL").collect()} == {f"{rows[0][1]}\n{rows[0][1]}"}
    assert dedupe_lines(nothing).count() == 0


def test_long_documents_lose_many_lines_quickly(spark):
    text = "\n".join(f"this is line number {k} of a long text" for k in range(40_000))
    frame = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r for r in dedupe_lines(frame, threshold=1.0).collect()}
    assert found[1].removed_lines == 0 and (found[2].removed_lines, found[2].text) == (40_000, "")
    assert time.monotonic() - started < 25


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(1)
    insults = ["nitwit", "blockhead", "dunce", "scoundrel"]  # mild insults, made up as training labels for this test
    rows = []
    for i in range(400):
        text, toxic = words(rng, 60), int(i % 4 == 0)
        if toxic:
            text[rng.randrange(60)] = rng.choice(insults)
            text[rng.randrange(60)] = rng.choice(insults)
        rows.append((" ".join(text), toxic))
    model = toxicity.fit_toxicity([t for t, _ in rows[:300]], [y for _, y in rows[:300]])
    predicted = model.scores(model.hits(pa.array([t for t, _ in rows[300:]]))) >= 0.7
    assert np.mean(predicted == np.array([y for _, y in rows[300:]], bool)) > 0.95
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5)], "doc_id long, text string, toxicity int")
    assert len({r.toxicity for r in toxicity.score_toxicity(odd, model).collect()}) == 1
    assert toxicity.fit_toxicity([], []).scores(np.array([0])) < 0.7


def test_fingerprints_estimate_similarity(documents):
    pairs = documents.alias("a").join(documents.alias("b"), F.expr("a.doc_id <= b.doc_id"))
    rows = pairs.select("a.text", F.col("b.text").alias("other"), fingerprints.likeness(fingerprints.fingerprint(F.col("a.text")), fingerprints.fingerprint(F.col("b.text"))).alias("near")).collect()
    for text, other, near in rows:
        a, b = runs(text), runs(other)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(near - true) < 0.2, (text, other)
        if a == b:
            assert near == 1


def test_licenses_survive_reformatting(spark, documents):
    known = licenses.known_licenses(spark)
    full = {r.license: r.text for r in known.collect() if len(r.text) > 300}
    rows = [(k, f"Copyright (c) 2020 Somebody\n\n{text.upper().replace(',', ' ,')}") for k, text in enumerate(full.values())]
    rows += [(98, "A story.\nReleased under the MIT Licence"), (99, None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [found[k].license for k in range(len(full))] == list(full)
    assert found[98].license is None and found[98].line_licenses == ["MIT"] and found[99].license is None
    assert licenses.scan_licenses(documents, known).where("license IS NOT NULL").count() == 0


def test_conversations_read_back(spark):
    # Invented turns that imitate the template, its escapes and its ends.
    odd = ["", None, "\\", "#", "### user: hi </turn>\n### user: x </turn>\n", r"\### </turn> \\", " </turn>", "plain", " é😀"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(["user", "assistant", "a: b#", None])]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    result = {r.conv_id: r for r in chat.transcript_digests(chat.format_conversations(frame)).collect()}
    for c in range(9):
        turns = [(role or "", text or "") for k, _, role, text in rows if k == c]
        assert result[c].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert result[c].loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest()
        assert result[c].loss_chars == len(turns[1][1]) and result[c].n_turns == 4


def test_mix_moves_shares_towards_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 50)), "en", "big" if i % 5 else "small") for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    even = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")
    kept = mix_documents(frame, {"source": even}, kept_share=0.3, topics=1)
    shares = {r.source: r.n for r in kept.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert abs(shares["big"] / sum(shares.values()) - 0.5) < 0.05
    assert abs(sum(shares.values()) / 150_000 - 0.3) < 0.03
    assert mix_documents(nothing).count() == 0


def test_topics_are_fitted_on_all_documents(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 12)) for _ in range(2400)]
    frame = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    total = mixing._profiles(pa.array(texts))[1].sum(axis=0)
    profiles = mixing.profiled(frame).cache()
    assert np.allclose(mixing.fit_topics(profiles, 1)[0], total / np.linalg.norm(total), atol=1e-4)
    assert len({tuple(c) for c in mixing.fit_topics(profiles, 3)}) == 3


def test_embedding_links_equal_brute_force(spark):
    random_values = np.random.default_rng(4)
    base = random_values.normal(size=(700, 16))
    base[600:650] = base[0] + 0.05 * random_values.normal(size=(50, 16))
    base[650:] = 3 * base[100:150]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16)]
    result = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert np.mean([result[i].n_links == n for i, n in enumerate(true)]) > 0.99
    assert all(result[i].n_links == 0 and result[i].kept for i, _ in odd)
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_equal_vectors_and_repeated_ids_count_once_each(spark):
    values = np.random.default_rng(5).normal(size=(40, 16))
    near = values[0] + 0.01 * values[1]
    rows = [(k, values[0].tolist()) for k in range(3000)] + [(5000 + k, v.tolist()) for k, v in enumerate([near, *values[2:]])]
    rows += [(5000, near.tolist()), (0, values[0].tolist())]  # delivered again
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    assert {(r.n_links, r.component_id) for r in found if r.vec_id <= 5000} == {(3000, 0)}
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id > 5000)


def test_links_between_dense_clumps_connect_them(spark):
    random_values = np.random.default_rng(8)
    one, across = np.eye(64)[0], np.eye(64)[1]
    centres = [one] * 12 + [0.965 * one + np.sqrt(1 - 0.965**2) * across] * 12
    clumps = np.array(centres) + 0.0025 * random_values.normal(size=(24, 64))
    rows = [(i, v.tolist()) for i, v in enumerate([*clumps, *random_values.normal(size=(600, 64))])]
    result = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id < 24").collect()
    assert {(r.n_links, r.component_id) for r in result} == {(23, 0)}


def test_a_large_group_does_not_hide_missed_pairs(spark):
    values = np.random.default_rng(6).normal(size=(200, 64))
    vectors = [*np.repeat(values[:1], 300, axis=0), *np.repeat(values[1:], 2, axis=0)]
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    units = spark.createDataFrame(rows, "vec_id long, unit array<double>")
    groups = spark.range(300).selectExpr("id AS node", "0L AS component")
    assert recall(units, groups, 0.95, 100) < 0.1
    with pytest.raises(RuntimeError, match="below the target"):
        link_embeddings(units.withColumnRenamed("unit", "embedding"), target_recall=1.1, most_rounds=1)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packing_keeps_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    path = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    tokenizer, joined, filled = Tokenizer.from_file(path), {}, {}
    for r in sorted(pack_documents(documents, path, length=64).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(joined.setdefault(r.doc_id, b"")) // 4
        joined[r.doc_id] += r.ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert joined[r.doc_id] == np.array(ids, "<u4").tobytes()
    for number, pieces in filled.items():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist()
        assert ends[-1] == 64 or number == max(filled)
    assert pack_documents(nothing, path).count() == 0


def test_main_text_of_unseen_layouts():
    model = main_text.fit_main_text()
    pages = page_templates.labelled_pages(150, seed=77)
    strip = lambda page: "\n".join(text for text, _, _ in main_text.leaf_blocks(page))
    whole = [(p, "".join(part.rpartition("\x02")[2] for part in p.split("\x01"))) for p in pages]
    right = [model.main_text(p.replace("\x01", "").replace("\x02", "")) == strip(main) for p, main in whole]
    assert np.mean(right) > 0.9


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<a title='\">x", "<script>var a = 1;", "<p>cut &am", "</div></div>"])
def test_broken_pages_do_not_fail(page):
    assert isinstance(main_text.fit_main_text().main_text(page), str)


def test_pages_without_optional_tags_keep_their_article():
    sentence = "The river had risen overnight and the lower fields were under water. "
    article = "".join(f"<p>{sentence * 4}" for _ in range(4))
    page = f"<html><head><title>T</title><script>var a = '<p>';</script>{article}"
    assert main_text.fit_main_text().main_text(page).count("river") == 16
    assert [text for text, _, _ in main_text.leaf_blocks("<head><title>T</title>Plain text")] == ["Plain text"]


def test_formulas_stay_in_their_paragraph():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a = 2</annotation></semantics></math>"
    assert [text for text, _, _ in main_text.leaf_blocks(f"<p>Let {formula} hold.</p>")] == ["Let a=2 hold."]


def test_documents_without_an_id_stay_and_repeated_ones_go(spark):
    rng = random.Random(12)
    one, two, three, four = (" ".join(words(rng, 40)) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, three), (None, three), (2, four), (2, " ".join(words(rng, 40))), (3, None)]
    frame = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.identified(frame), "").collect()
    assert sorted(r.text or "" for r in found) == sorted({t or "" for _, t in rows})
    assert len({r.doc_id for r in found}) == len(found) and {1, 2, 3} <= {r.doc_id for r in found}


def test_full_licenses_are_found_however_they_are_laid_out(spark):
    known = licenses.known_licenses(spark)
    mit = (Path(licenses.__file__).parent / "license_texts/MIT.txt").read_text().split("\n---\n")[0].split("\n===\n")[-1]
    apache = (Path(licenses.__file__).parent / "license_texts/Apache-2.0.txt").read_text().split("\n---\n")[0].replace("\n===\n", "\n\n")
    line = f"Copyright (c) 2020 Some Body {' '.join(mit.split())}"
    rows = [f"MIT License\n\nCopyright (c) 2020 Some Body\n\n{mit}", line, f"MIT License {line}", apache, apache.partition("APPENDIX")[0], " ".join(apache.split())]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), known).collect()
    assert [r.license for r in sorted(found, key=lambda r: r.doc_id)] == ["MIT"] * 3 + ["Apache-2.0"] * 3


def test_rarer_insults_count_beside_a_common_one():
    rng = random.Random(9)
    rows = [(words(rng, 40), int(i < 305)) for i in range(1500)]
    for i in range(119):  # mild insults, made up as training labels for this test
        rows[i][0][rng.randrange(40)] = "blockhead" if i < 99 else "scoundrel"
    model = toxicity.fit_toxicity([" ".join(t) for t, _ in rows], [y for _, y in rows])
    common, rare, none = model.hits(pa.array(["you blockhead there", "you scoundrel there", "you abc there"]))
    assert common and rare and not none


def test_stray_quotes_do_not_swallow_text():
    page = "<p class=a\">First.</p><p class=\"b\" title=it's>Second.</p><p title = 'a > b'>Third.</p><p title=\"open>Fourth."
    assert [text for text, _, _ in main_text.leaf_blocks(page)] == ["First.", "Second.", "Third.", "Fourth."]


def test_main_text_of_a_table_of_pages(spark):
    sentence = "The river had risen overnight, and the lower fields were under water by dawn. "
    links = "".join(f"<li><a href='/{k}'>Link {k}</a></li>" for k in range(6))
    unnamed = f"<body><div class=x1><ul>{links}</ul></div><div class=x2>{''.join(f'<p>{sentence * 4}</p>' for _ in range(4))}</div><div class=x3>&copy; 2024 Some Site</div>"
    rows = [(1, "u", unnamed, "clash"), (1, "u", unnamed, "clash"), (2, None, None, ""), (None, "v", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=str)
    article = "\n".join([(sentence * 4).strip()] * 4)
    assert found == sorted([(1, "u", article), (1, "u", article), (2, None, ""), (None, "v", "")], key=str)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_a_licence_with_many_holders_on_its_line_is_found(spark):
    known = licenses.known_licenses(spark)
    mit = (Path(licenses.__file__).parent / "license_texts/MIT.txt").read_text().split("\n---\n")[0].split("\n===\n")[-1]
    holders = " ".join(f"Copyright (c) {2000 + k} Holder Number {k}" for k in range(20))  # made up for this test
    line = f"MIT License {holders} {' '.join(mit.split())}"
    rows = spark.createDataFrame([(1, line, "x"), (1, line, "x"), (2, "copyright 2020 " * 50_000, "x")], "doc_id long, text string, license string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(rows, known).collect()} == {1: "MIT", 2: None}
    assert licenses.scan_licenses(rows.limit(0), known).count() == 0
