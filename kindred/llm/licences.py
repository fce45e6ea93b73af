"""Detect licence texts by the digest of their canonical form.

The canonical form removes differences that don't change a licence's terms: case, punctuation,
whitespace, list markers, copyright lines and spelling variants. Its SHA-256 is hash-joined to the
digests of known licences. Looking up the full text detects licence files, while looking up each
paragraph and line detects notices embedded in other documents. Changing a word changes the digest,
so a modified licence never matches the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.columns import text_or_empty
from kindred.llm.licence_texts import (
    DIGESTS,
    EQUIVALENT_SPELLINGS,
    RIGHTS_RESERVED,
    known_texts,
)
from kindred.operators.skew import lookup_join
from kindred.sources.tables import small_table
from kindred.storage.scratch import stage

# Match a copyright statement or list marker at the start of a line, after any comment markers.
DECORATION_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|[\d<\[:])|©|\(c\)\h*+\d{4})"
    rf"[^\n]*?(?={RIGHTS_RESERVED}|\n|\z)"
)
LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
# Everything but letters, digits and line breaks.
PUNCTUATION_PATTERN = r"[^a-z\n\p{L}\p{N}]++"


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return built-in licences and notices as ``licence_id, text, digest``; long ones are digest-only."""
    text_rows = [(licence_id, text, None) for licence_id, text in known_texts()]
    digest_rows = [
        (licence_id, None, digest)
        for licence_id, digests in DIGESTS.items()
        for digest in digests
    ]
    return small_table(
        spark, text_rows + digest_rows, "licence_id string, text string, digest string"
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``licence_id, text`` from a directory with one ``ID`` or ``ID.txt`` file per licence."""
    licence_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(licence_id.alias("licence_id"), F.col("value").alias("text"))


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Detect licences and return ``doc_id, digest, licence_id, licence_ids`` for every row.

    ``licences`` has ``licence_id`` and ``text``, with any number of variants per id. A row with a
    null text may instead supply the ``digest`` that this function returns for that text. In the
    result, ``licence_id`` is the licence matching the full text, or null, and ``licence_ids`` lists
    those matching the full text, a paragraph or a line. Only match results are shuffled, not texts.

    Null and empty texts get the digest of the empty string and match nothing. Texts are never
    truncated. If licences share a canonical form, the smallest id is reported. Rows with null or
    duplicate ids are preserved, extra columns are ignored, and an empty ``licences`` table matches
    nothing.
    """
    known_digests = stage(_known_digests(licences))
    lines = F.col("lines")
    paragraphs = F.when(
        lines.contains("\n\n"),
        F.transform(F.split(lines, r"\n\n+"), _join_canonical_lines),
    )
    segments = F.concat(
        F.array(_join_canonical_lines(lines)),
        paragraphs.otherwise(F.array()),
        F.split(lines, "\n"),
    )
    is_full_text = F.col("unit") == 0
    segment_digests = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            canonical_lines(text_or_empty()).alias("lines"),
        )
        .select("doc_id", "text_hash", F.posexplode(segments).alias("unit", "form"))
        .filter(is_full_text | (F.col("form") != ""))
        .select("doc_id", "text_hash", "unit", F.sha2("form", 256).alias("digest"))
    )
    matches = (
        lookup_join(segment_digests, known_digests, "digest", "left")
        .filter(is_full_text | F.col("licence_id").isNotNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, F.col("licence_id"))).alias("licence_id"),
            F.sort_array(F.collect_set("licence_id")).alias("licence_ids"),
            F.count_if(is_full_text).alias("copies"),
        )
    )
    per_row = matches.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return per_row.select("doc_id", "digest", "licence_id", "licence_ids")


def canonical_lines(text: Column) -> Column:
    """Normalise a text to its canonical form, preserving line breaks."""
    lowered = F.concat(F.lit("\n"), F.lower(text))
    stripped = F.regexp_replace(
        lowered,
        rf"\n{DECORATION_PATTERN}(?:{COPYRIGHT_PATTERN}|{LIST_MARKER_PATTERN})",
        "\n",
    )
    canonical = F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), PUNCTUATION_PATTERN, ""
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(spelling))
    return canonical


def _known_digests(licences: DataFrame) -> DataFrame:
    """Build a ``digest, licence_id`` lookup table with one row per digest."""
    canonical = _join_canonical_lines(canonical_lines(F.col("text")))
    digest = F.when(canonical != "", F.sha2(canonical, 256))
    if "digest" in licences.columns:
        digest = digest.when(F.col("text").isNull(), F.col("digest"))
    licence_digests = licences.select(digest.alias("digest"), "licence_id").dropna()
    return licence_digests.groupBy("digest").agg(
        F.min("licence_id").alias("licence_id")
    )


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, removing "all rights reserved" unless it is the only text."""
    joined = F.replace(lines, F.lit("\n"), F.lit(""))
    rights_notice = RIGHTS_RESERVED.replace(" ", "")
    return F.regexp_replace(
        joined, rf"{rights_notice}(?:(?!\z)|(?<!\A{rights_notice}))", ""
    )
