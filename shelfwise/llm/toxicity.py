"""Toxicity by compression: which of two dictionaries, toxic or ordinary, makes a text's words shorter."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.common import sliced

DICTIONARY_BYTES = 2048
#: Chance of a false word among all that are tested.  Far stricter than chance alone asks for, since labels
#: that favour a language or subject lend some evidence to its ordinary words too.
FALSE_WORDS = 1e-10
CACHED_WORDS = 500_000
#: Known to both dictionaries and put around each window, so that a frame is compressed however short the window.
LEAD = "0123456789~ABCDEFGHIJ~KLMNOPQRST "


@dataclass
class ToxicityModel:
    """Two dictionaries, the saving at which a word counts as toxic, and the calibration of counts."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 1
    weights: tuple[float, float] = (-3.0, 0.0)
    known: dict[str, int] = field(default_factory=dict)

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "threshold": self.threshold, "weights": self.weights, "known": {}}

    def savings(self, words: list[str]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word against the ordinary one."""
        new = [w for w in words if w not in self.known]
        if new:
            toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
            windows = [f"{LEAD}{w} {LEAD}".encode() for w in new]
            found = dict(zip(new, (len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows)))
            if len(self.known) + len(found) > CACHED_WORDS:
                return np.array([found[w] if w in found else self.known[w] for w in words], np.int64)
            self.known.update(found)
        return np.array([self.known[w] for w in words], np.int64)

    def hits(self, texts: pa.Array, thresholds: list[int] | None = None) -> np.ndarray:
        """Toxic words of each whole text; a row for each of ``thresholds`` if they are given."""
        lists = plain_words(texts)
        words = lists.flatten().dictionary_encode()
        codes, savings = words.indices.to_numpy(zero_copy_only=False), self.savings(words.dictionary.to_pylist())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
        counts = [np.diff(np.concatenate([[0], np.cumsum((savings >= t)[codes])])[ends]) for t in thresholds or [self.threshold]]
        return np.array(counts) if thresholds else counts[0]

    def scores(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * np.log1p(hits), -30, 30)))


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Lower-case words without punctuation."""
    return pc.utf8_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pN]+", " "))


def _shared_words(lists: pa.ListArray) -> list[list[str]]:
    """The non-empty words of each text; equal words are one object, which spares most of the memory."""
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return [[w for w in distinct[part].tolist() if w] for part in np.split(codes, ends[:-1])] if len(ends) else []


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=96, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _dictionary(samples: list[str]) -> bytes:
    """The segments that recur in the samples, or the samples themselves if they are too few to train on."""
    data = [s.encode() for s in samples]
    size = min(DICTIONARY_BYTES, sum(map(len, data)) // 4)
    try:
        content = zstandard.train_dictionary(max(size, 256) + 512, data, k=16, d=6).as_bytes()[-max(size, 256) :]
    except zstandard.ZstdError:
        content = b"".join(data)[-DICTIONARY_BYTES:]
    return content + LEAD.encode()


def _evidence(a: int, n: int, b: int, m: int) -> float:
    """Log-likelihood ratio for a word in ``a`` of ``n`` toxic and ``b`` of ``m`` ordinary texts, 0 if not commoner there."""
    if a * m <= b * n:
        return 0.0
    p = (a + b) / (n + m)
    cells = ((a, n * p), (n - a, n * (1 - p)), (b, m * p), (m - b, m * (1 - p)))
    return 2 * sum(x * math.log(x / e) for x, e in cells if x > 0)


def _spread(texts: list[list[str]]) -> Counter:
    """Texts that hold each word outside eight-word windows that an earlier text had, so that copies count once."""
    seen: set[int] = set()
    counts: Counter = Counter()
    for words in texts:
        windows = [words[k : k + 8] for k in range(0, len(words), 8)]
        keys = [hash(tuple(w)) for w in windows]
        counts.update({word for key, w in zip(keys, windows) if key not in seen for word in w})
        seen.update(keys)
    return counts


def fit_toxicity(texts: pa.Array | list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train both dictionaries and calibrate them on labelled texts.

    The toxic dictionary is trained on the words of toxic texts whose evidence
    against ordinary ones is significant, however much other words have, the
    other on ordinary text.  Without texts of both kinds nothing is toxic.
    """
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    words = _shared_words(plain_words(column))
    label = np.array(toxic, bool)
    groups = [[w for w, y in zip(words, label) if y == kind] for kind in (True, False)]
    n, m = map(len, groups)
    if not n or not m:
        return ToxicityModel(LEAD.encode(), LEAD.encode())
    ours, theirs = map(_spread, groups)
    evidence = {w: _evidence(k, n, theirs[w], m) for w, k in ours.items()}
    least = 2 * math.log(max(len(evidence), 1) / FALSE_WORDS)
    telling = [[w for w in text if evidence.get(w, 0) >= least] for text in groups[0]]
    plain = [" ".join(text[k : k + 40]) for text in groups[1] for k in range(0, len(text), 400)]
    content = _dictionary([f" {' '.join(t)} " for t in telling if t])
    rare = [w for w, value in evidence.items() if value >= least and f" {w} ".encode() not in content]  # training favours common words
    model = ToxicityModel(f" {' '.join(rare)} ".encode() + content, _dictionary(plain))
    by_threshold = model.hits(column, list(range(1, 10)))
    value = [_evidence(int((hits[label] > 0).sum()), n, int((hits[~label] > 0).sum()), m) for hits in by_threshold]
    best = int(np.argmax(value))
    return ToxicityModel(model.toxic, model.ordinary, best + 1, _logistic(np.log1p(by_threshold[best]), label))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly damped logistic regression, by Newton's method."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        beta = np.clip(beta + np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.01 * np.eye(2), slope), -50, 50)
    return float(beta[0]), max(0.0, float(beta[1]))


def drawn_labels(labels: DataFrame, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows of either label, drawn by a hash of the id.

    The rows of each label are counted first, so that only about twice as many
    as are wanted reach the final sort, however many tasks read the labels.
    """
    counts = dict(labels.groupBy("toxic").count().collect())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = [
        labels.where((F.col("toxic") == kind) & (place <= 2 * rows_per_label / max(counts.get(kind, 0), 1))).orderBy(place, "doc_id").limit(rows_per_label)
        for kind in (0, 1)
    ]
    return drawn[0].union(drawn[1])


def train_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = 1500) -> ToxicityModel:
    """Fit on the texts of at most ``rows_per_label`` labelled documents of either kind.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The sample is drawn from
    the labels of known documents; only then are its texts fetched, by a
    broadcast of its ids, so no other text moves.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn_labels(known, rows_per_label)), "doc_id")
    table = sample.orderBy("doc_id").select("text", "toxic").toArrow()
    return fit_toxicity(table["text"].combine_chunks(), table["toxic"].to_pylist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` and ``toxicity``, 0 to 1, from every word of the whole text.

    A null or empty text has no toxic word and gets the lowest score.  An
    existing column ``toxicity`` is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = pa.array(model.scores(model.hits(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    documents = documents.drop("toxicity")
    return documents.mapInArrow(scored, StructType([*documents.schema, StructField("toxicity", DoubleType())]))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labels that a model may learn from; ids of remainder 1 are held out."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that a third of the labels never reach."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(documents, training_labels(spark, sf_dir))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )
