"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Count each document's private shingles (those found in no other document). If they fill its
   entire prefix, as they do for most documents, it can't have a near-duplicate and is pruned.
2. Deduplicate the remaining shingle sets, then link similar sets with ``prefix_join``.
3. Assign each document to the connected component of its shingle set.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.graph.components import relabel
from kindred.llm.columns import apply_text_udf, pack_rows, unpack_rows
from kindred.llm.kernels.shingles import (
    count_private,
    deal_shingles,
    describe_sets,
    find_private,
)
from kindred.llm.prefix_join import min_overlap, similar_set_labels
from kindred.operators.skew import lookup_join, salted_join
from kindred.session import task_count
from kindred.storage.scratch import broadcast_if_small, materialize, stage, stage_result

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Target bytes of input text per shingle-counting task.
BYTES_PER_BUCKET = 16 << 20
MIN_BYTES_PER_BUCKET = 1 << 20

ROW_ID_SCHEMA = "struct<doc_id: bigint, text_hash: bigint>"
SHINGLE_STATS_SCHEMA = f"holders array<smallint>, roll array<struct<row_id: {ROW_ID_SCHEMA}, size: bigint>>"
SET = "struct<shingles: array<bigint>, digest: binary, bitmap: array<bigint>>"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every row.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A document's shingles are its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two
    documents match if their Jaccard similarity is at least ``percent`` percent, inclusive.
    ``component_id`` is the smallest id in the connected component.

    Null and empty texts have no shingles and match nothing. Texts are never truncated. Each row is
    a separate document, so duplicate rows match like any other copies, but sharing an id alone is
    not a match. ``component_id`` is null only if every id in the component is null. Extra columns
    are ignored, and empty input gives empty output.
    """
    groups = stage_result(
        lambda: _assign_duplicate_groups(docs, shingle_words, percent)
    )
    return groups.rows.select(
        "row_id.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("head.doc_id").alias("component_id"),
        F.col("n_rows").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each of the ``near_duplicate_groups``."""
    groups = stage_result(
        lambda: _assign_duplicate_groups(docs, shingle_words, percent)
    )
    keep_flags = (
        groups.rows.filter(F.col("n_rows") > 1)
        .groupBy("row_id", (F.col("row_id") == F.col("head")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    keep_flags = stage(keep_flags.drop("count"), n_repeated=F.count_if("stays"))
    flagged = lookup_join(
        pack_rows(docs, row_id=_row_id()), keep_flags, "row_id", "left"
    )
    deduplicated = flagged.filter(F.col("stays").isNull())
    if keep_flags.figures["n_repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["row_id"])
        )
    return unpack_rows(deduplicated)


def _row_id() -> Column:
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")).cast(
        ROW_ID_SCHEMA
    )


def _assign_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``row_id, size`` per row, with its group's representative (``head``) and ``n_rows``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("shingles need a word, and the similarity 1 to 100 percent")
    texts = docs.select(_row_id().alias("row_id"), "text")
    shingle_counts = materialize(_count_shingles(texts, width))
    size = F.col("size")
    is_candidate = (size > 0) & (
        size - F.col("n_private") >= min_overlap(size, percent)
    )

    candidate_ids = stage(shingle_counts.filter(is_candidate).select("row_id"))
    shingle_set = apply_text_udf(lambda: partial(describe_sets, width=width), SET)
    candidates = materialize(
        texts.join(broadcast_if_small(candidate_ids), "row_id", "left_semi")
        .select("row_id", shingle_set.alias("set"))
        .select("row_id", "set.*", F.monotonically_increasing_id().alias("serial"))
    )
    sort_key = F.struct(F.col("row_id.doc_id").isNull().alias("is_unnamed"), "row_id")
    distinct_sets = materialize(
        candidates.groupBy("digest")
        .agg(
            F.min("serial").alias("node"),
            F.first("shingles").alias("shingles"),
            F.first("bitmap").alias("bitmap"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("size", F.size("shingles").cast("bigint"))
    )

    labelled = distinct_sets.select(
        "digest", "size", "first", "copies", F.col("node").alias("label")
    )
    labelled = relabel(labelled, similar_set_labels(distinct_sets, percent))
    representatives = labelled.groupBy("label").agg(
        F.min("first")["row_id"].alias("head"), F.sum("copies").alias("n_rows")
    )
    groups = lookup_join(labelled, stage(representatives), "label").select(
        "digest", "size", "head", "n_rows"
    )
    digest_counts = distinct_sets.select("digest", "copies")
    grouped = salted_join(
        candidates.select("row_id", "digest"), groups, "digest", counts=digest_counts
    )
    singletons = shingle_counts.filter(~is_candidate).withColumns(
        {"head": F.col("row_id"), "n_rows": F.lit(1)}
    )
    return singletons.drop("n_private").unionByName(grouped.drop("digest"))


def _count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``row_id, size, n_private``, where ``n_private`` is a lower bound on private shingles."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = task_count(
        texts.sparkSession, n_bytes, BYTES_PER_BUCKET, MIN_BYTES_PER_BUCKET
    )
    partition_shingles = partial(deal_shingles, width=width, n_buckets=n_buckets)
    return (
        texts.mapInArrow(
            partition_shingles,
            f"bucket int, chunk binary, keys array<int>, {SHINGLE_STATS_SCHEMA}",
        )
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(find_private, f"chunk binary, {SHINGLE_STATS_SCHEMA}")
        .groupBy("chunk")
        .applyInArrow(
            count_private, f"row_id {ROW_ID_SCHEMA}, size bigint, n_private bigint"
        )
    )
