"""Mix documents to target weights of source, language and topic by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import hashed_words, sliced, stored

MARGINS = ("source", "lang", "topic")
HASHED_WORDS = 512
MOST_BROADCAST = 100_000
PROFILED = ["doc_id", "source", "lang", "tokens", "profile"]


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words and its damped counts of hashed words, scaled to length one."""
    starts, words = hashed_words(texts)
    sizes = np.diff(starts)
    cells = np.repeat(np.arange(len(sizes)) * HASHED_WORDS, sizes) + (words % np.uint64(HASHED_WORDS)).astype(np.int64)
    counts = np.log1p(np.bincount(cells, minlength=len(sizes) * HASHED_WORDS).reshape(-1, HASHED_WORDS))
    return sizes, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def profiled(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokens`` (words) and ``profile`` (half-precision numbers) of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sizes, profiles = _profiles(batch.column("text"))
            own = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.record_batch([*own, pa.array(sizes), pa.array([p.tobytes() for p in profiles.astype(np.float16)], pa.binary())], PROFILED)

    rows = documents.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")), "text")
    return rows.mapInArrow(profile, "doc_id long, source string, lang string, tokens long, profile binary")


def _matrix(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.float16).reshape(-1, HASHED_WORDS).astype(np.float64)


def _draw(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """The profile of a document drawn from all, the likelier the less it is like any of ``centres``."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("profile"))
            unlike = 1 - (values @ centres.T).max(axis=1, initial=0)
            chance = (batch.column("drawn").to_numpy() / 2.0**64 + 0.5).clip(1e-18, 1 - 1e-15)
            # The largest of these falls on each document in proportion to how unlike it is.
            key = np.where(unlike > 0.01, np.log(chance) / np.maximum(unlike, 0.01), -np.inf)
            if len(key) and np.isfinite(key.max()):
                yield pa.record_batch({"key": pa.array([key.max()]), "profile": batch.column("profile").slice(int(key.argmax()), 1)})

    rows = profiles.where("tokens > 0").select(F.xxhash64("doc_id").alias("drawn"), "profile").mapInArrow(best, "key double, profile binary")
    found = rows.agg(F.max(F.struct("key", "profile"))["profile"]).toArrow().column(0).combine_chunks()
    return _matrix(found)[0] if found.null_count == 0 else None


def fit_topics(profiles: DataFrame, topics: int, most_rounds: int = 15) -> np.ndarray:
    """Centres of ``topics`` groups of texts with like words, fitted on all documents.

    Every round moves each centre to the mean of the documents nearest to it.
    """
    centres = np.zeros((0, HASHED_WORDS))
    while len(centres) < topics and (drawn := _draw(profiles, centres)) is not None:
        centres = np.vstack([centres, drawn])
    if not len(centres):
        return np.zeros((1, HASHED_WORDS))
    for _ in range(most_rounds):
        moved = _group_sums(profiles, centres)
        filled = moved.any(axis=1, keepdims=True)
        moved = np.where(filled, moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-9), centres)
        settled = np.abs(moved - centres).max() < 0.001
        centres = moved
        if settled:
            break
    return centres


def _group_sums(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The sum of the profiles nearest to each centre."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums of half-precision numbers are exact here, so their order does not matter.
        total = np.zeros(centres.shape)
        for batch in batches:
            values = _matrix(batch.column("profile"))
            total += (np.argmax(values @ centres.T, axis=1) == np.arange(len(centres))[:, None]).astype(float) @ values
        yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    table = profiles.select("profile").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(centres.size)
    result[table["cell"].to_numpy()] = table["value"].to_numpy()
    return result.reshape(centres.shape)


def measured(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` (number of the nearest centre) and ``tokens`` of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = np.argmax(_matrix(batch.column("profile")) @ centres.T, axis=1).astype(str)
            yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "source", "lang")}, "topic": pa.array(topic, pa.string()), "tokens": batch.column("tokens")})

    return profiles.mapInArrow(measure, "doc_id long, source string, lang string, topic string, tokens long")


def tempered_targets(cells: DataFrame, margin: str, temper: float) -> DataFrame:
    """Target shares of a margin: its shares of all tokens to the power ``temper``, so that large values give way to small ones."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("raised"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("raised").alias("all")))).select(margin, (F.col("raised") / F.col("all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], total: float, tolerance: float = 0.005, most_rounds: int = 12) -> DataFrame:
    """Weights of ``cells`` (the margins and ``tokens``) whose sums by each margin are its shares of ``total``.

    Every round scales the weights to one margin after the other.  A weight
    never exceeds the tokens that the cell has, so a value with too few tokens
    gives all of them.  Stops when a round moves less than ``tolerance`` of the total.
    """
    weighted = cells.withColumn("weight", F.col("tokens") * total / F.greatest(F.lit(1.0), F.lit(cells.agg(F.sum("tokens")).first()[0] or 0)))
    for margin, shares in targets.items():
        weighted = weighted.join(shares.select(margin, F.col("share").alias(f"{margin}_share")), margin, "left")
    for _ in range(most_rounds):
        after = weighted.withColumn("before", F.col("weight"))
        for margin in targets:
            held = F.nullif(F.sum("weight").over(Window.partitionBy(margin)), F.lit(0.0))
            factor = F.coalesce(F.col(f"{margin}_share") * total / held, F.lit(0.0))
            after = after.withColumn("weight", F.least("tokens", F.col("weight") * factor))
        after = stored(after, "weights")
        moved = after.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0
        weighted = after.drop("before")
        if moved <= tolerance * total:
            break
    return weighted


def mix_documents(
    documents: DataFrame, targets: dict[str, DataFrame] | None = None, kept_share: float = 0.7, temper: float = 0.7, topics: int = 8, seed: int = 3
) -> DataFrame:
    """Sample documents so that token shares by source, language and topic meet their targets.

    Tokens are summed by cell (source, language, topic), the sums are raked to
    the targets, and every document stays with the probability that its cell's
    weight is of its tokens, drawn by a hash of ``doc_id``.  ``targets`` maps a
    margin to a table of its values and their ``share``; margins without one
    get tempered shares.  ``kept_share`` of all tokens are kept in total.  Topics
    are fitted on all documents.

    Returns the documents kept: ``doc_id``, the three margins, ``tokens`` and
    ``probability``.  Null sources and languages are a value of their own (the
    empty text); documents without words are kept like an average one;
    repeated rows of one id stay or go together; other columns are ignored.
    """
    profiles = stored(profiled(documents), "profiles")
    rows = stored(measured(profiles, fit_topics(profiles, topics)), "measured")
    cells = stored(rows.where("tokens > 0").groupBy(*MARGINS).agg(F.sum("tokens").cast("double").alias("tokens")), "cells")
    shares = {m: (targets or {}).get(m) or stored(tempered_targets(cells, m, temper), "targets") for m in MARGINS}
    total = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    chances = rake(cells, shares, total).select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"))
    if chances.count() <= MOST_BROADCAST:
        chances = F.broadcast(chances)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return rows.join(chances, list(MARGINS), "left").withColumn("probability", F.coalesce("probability", F.lit(kept_share))).where(drawn < F.col("probability")).select(
        "doc_id", *MARGINS, "tokens", "probability"
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a mix with tempered shares of source, language and topic."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
