"""Find licences in a corpus by the digest of their canonical text."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "favour": "favor",
    "honour": "honor",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "programme": "program",
    "copyright owner": "copyright holder",
    "https": "http",
}

#: Known licences beyond this number are joined by a shuffle of digests instead of being sent to every executor.
MOST_BROADCAST = 100_000
#: Words that follow a copyright statement where a licence stands on one line with it.
OPENING = r"\b(?:permission (?:is|to)|redistribution and use|this (?:software|program|library)|licen[sc]ed under|everyone is permitted)\b"
COPYRIGHT = rf"(?m)^\W*(?:copyright (?:\(c\)|©|\d|<)|\(c\)(?=[^\n]*\b(?:19|20)\d\d\b)|©|all rights reserved).*?(?={OPENING}|$)"
#: A copyright statement within a line, from its first word on.
STATEMENT = r"\bcopyright (?:\(c\)|©|\d).*"
#: What follows it in a licence explains how to apply it, and is often left out.
LAST_WORDS = "END OF TERMS AND CONDITIONS"


def without_statements(text: Column) -> Column:
    """The text without copyright statements that run up to a licence's opening words on the same line, however long."""

    def cut(part: Column) -> Column:
        line = F.substring_index(part, "\n", -1)
        return F.concat(F.left(part, F.length(part) - F.length(line)), F.regexp_replace(line, STATEMENT, ""))

    parts = F.split(text, f"(?={OPENING})")
    before = F.transform(F.slice(parts, 1, F.size(parts) - 1), cut)
    return F.when(text.contains("copyright"), F.array_join(F.concat(before, F.slice(parts, -1, 1)), "")).otherwise(text)


def canonical_lines(text: Column) -> Column:
    """The wording of a text by line: lower case, without copyright statements and punctuation."""
    kept = without_statements(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, ""))
    words = F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def usual_spelling(words: Column) -> Column:
    """One spelling for each of ``EQUIVALENT``, also where a line break stood within it."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for variant, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(words)


def digests(text: Column) -> Column:
    """Digests of the whole canonical text, then of each line of it."""
    lines = F.transform(F.array(canonical_lines(text)), lambda lines: F.concat(F.array(F.array_join(lines, " ")), lines))
    return F.transform(F.get(lines, F.lit(0)), lambda unit: F.sha2(usual_spelling(unit), 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences that come with the library, notices that name one included.

    Each file in ``license_texts`` is named for its licence; a line of three
    dashes separates its full text from the notices, one of three equals signs
    ends a heading.  A text counts without a heading and with each of them, and
    also without what follows its terms.
    """
    rows = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        for section in path.read_text(encoding="utf-8").split("\n---\n"):
            *headings, body = section.split("\n===\n")
            terms, end, _ = body.partition(LAST_WORDS)
            rows += [(path.stem, f"{heading}\n{text}".strip()) for text in {body: 0, terms + end: 0} for heading in ["", *headings]]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Which documents are a known licence, and which carry its text or notice as a line.

    The whole text of every document and each of its lines are made canonical
    and joined to the digests of ``licenses`` (``license``, ``text``).  Only
    whole texts and hits are grouped, one short row each.

    Returns a row for each document: ``doc_id``, ``digest`` of its canonical
    text, ``license`` if that whole text is one, and ``line_licenses``, the
    sorted licences that lines of it state.  Null and empty texts match
    nothing; other columns are ignored.
    """
    known = licenses.select(F.get(digests(F.col("text")), F.lit(0)).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    units = documents.select("doc_id", F.posexplode(digests(F.col("text"))).alias("line", "digest"))
    found = units.join(known, "digest", "left").where("line = 0 OR license IS NOT NULL")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("line") == 0, F.col("digest"))).alias("digest"),
        F.max(F.when(F.col("line") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(F.col("line") > 0, F.col("license")))).alias("line_licenses"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents are or state."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licenses(spark))
