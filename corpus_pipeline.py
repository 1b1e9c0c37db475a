"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet,
and returns those that it keeps, with the columns of ``documents``; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored
from shelfwise.llm.jaccard_join import near_duplicates
from shelfwise.llm.line_dedup import dedupe_lines
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.toxicity import score_toxicity, train_toxicity, training_labels

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_FROM = 0.7


def identified(docs: DataFrame) -> DataFrame:
    """Give every text an id of its own, which only its exact copies share.

    A document without an id, or with the id of another text, gets the negative
    hash of its id and text; of the texts with one id, one keeps it.
    """
    digest = F.xxhash64("text")
    clashes = docs.groupBy("doc_id").agg(F.min(digest).alias("first"), F.max(digest).alias("last")).where("doc_id IS NOT NULL AND first != last")
    new = -F.abs(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)) - 1
    own = F.when(F.col("doc_id").isNull() | (F.col("first") != digest), new).otherwise(F.col("doc_id"))
    return docs.join(clashes, "doc_id", "left").withColumn("doc_id", own).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit, each with an id; see ``identified``."""
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return score_toxicity(identified(docs), model).where(F.col("toxicity") < TOXIC_FROM).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones had; those with nothing left but repeats go."""
    deduped = dedupe_lines(docs).where("removed_lines = 0 OR trim(text) != ''")
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, once if it was delivered repeatedly."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose token shares by source, language and topic meet their targets."""
    return docs.join(mix_documents(docs).select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
