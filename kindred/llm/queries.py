"""Queries that run each corpus operator with production settings on the tables in a directory."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.columns import text_or_empty, word_count
from kindred.llm.decontamination import find_contamination
from kindred.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from kindred.llm.licences import builtin_licences, scan_licences
from kindred.llm.mixing import cyclic_schedules, mix_sources
from kindred.llm.near_duplicates import near_duplicate_groups
from kindred.llm.quality import co_train, extract_feature_views, score_quality
from kindred.llm.sharding import shard_documents
from kindred.llm.tables import read_corpus_table
from kindred.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from kindred.storage.scratch import materialize, new_work_folder

N_SHARDS = 40

# Holdout fold for testing each classifier, as (remainder, divisor) of the document id's CRC-32.
TOXICITY_HOLDOUT = (1, 3)
QUALITY_HOLDOUT = (1, 3)
LANGUAGE_HOLDOUT = (0, 5)

# Weights at the start, middle and end of training. Their means over time are 3, 1 and 2.
CURRICULUM = ((4.5, 3.0, 1.5), (0.5, 0.5, 2.5), (1.0, 2.5, 2.0))
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, storing the slot maps in ``output``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", F.crc32(text_or_empty()))
    sharded = shard_documents(
        docs, N_SHARDS, output or new_work_folder(spark, "slot-maps")
    )
    return sharded.select(
        *["doc_id", "size", "text_crc32"],
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *["virtual_slot", "map_version"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*TOXICITY_HOLDOUT)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, labels.withColumnRenamed("toxic", "label"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its first position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    schedules = cyclic_schedules(doc_sizes, CURRICULUM)
    mixed = mix_sources(
        doc_sizes, schedules, MIX_BUDGET, MIX_EPOCHS, F.col("size"), keep_unused=True
    )
    return mixed.filter(F.coalesce("epoch", F.lit(0)) == 0).select(
        *["doc_id", "size", "source_size", "target"],
        (F.col("size") * F.col("copies")).alias("taken"),
        *["source", "position"],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model co-trained without the holdout labels."""
    views = materialize(
        extract_feature_views(read_corpus_table(spark, data_dir, "documents"))
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(*QUALITY_HOLDOUT)
    )
    model = co_train(views, labels.withColumnRenamed("quality", "label"))
    return score_quality(views, model).select(
        "doc_id",
        _in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *["content_score", "page_score"],
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, percent=85)


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))])) AS shingle
    FROM worded WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions as rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(docs.filter(~_in_fold(*LANGUAGE_HOLDOUT)))
    return identify_language(docs, dictionaries).select(
        "doc_id",
        _in_fold(*LANGUAGE_HOLDOUT).alias("held_out"),
        F.col("closest_language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "margin",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences and notices that match all or part of each document."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), builtin_licences(spark)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from the benchmark."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        *["doc_id", "n_words", "n_hit"],
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT * EXCLUDE text, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)),
windows AS (
    SELECT item_id, least(len(w), 10) AS width,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, len(w) - width + 2)]) AS words
    FROM texts WHERE is_item AND len(w) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS start, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS words
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE is_item IS NULL),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (words))
SELECT doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE is_item IS NULL GROUP BY 1, 2
"""


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
