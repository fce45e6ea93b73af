"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.sources.tables import small_table
from kindred.storage.scratch import stage

# More distinct labels than this is treated as an error, such as an id column passed as labels.
MAX_LABELS = 1_000


def consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per id, dropping nulls and ids with conflicting labels."""
    non_null = labels.select("doc_id", "label").dropna()
    by_id = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("last")
    )
    return by_id.filter(F.col("label") == F.col("last")).drop("last")


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(F.lit("sample"), *columns) / 2.0**64 + 0.5


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> list[tuple[Any, str]]:
    """Sample shuffled, untruncated ``(label, text)`` pairs within per-label row and byte limits."""
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("n_bytes")
    )
    eligible_docs = doc_sizes.filter(F.col("n_bytes").between(1, bytes_per_label))
    candidates = stage(eligible_docs.join(consistent_labels(labels), "doc_id"))
    label_counts = candidates.rows.groupBy("label").count()
    count_rows = label_counts.limit(MAX_LABELS + 1).collect()
    if len(count_rows) > MAX_LABELS:
        raise ValueError(f"a classifier learns at most {MAX_LABELS} labels")
    count_lookup = small_table(
        docs.sparkSession, count_rows, label_counts.schema.toDDL()
    )
    presampled = (
        candidates.rows.join(F.broadcast(count_lookup), "label")
        .filter(uniform_hash("doc_id") * F.col("count") <= 2 * rows_per_label)
        .select(uniform_hash("doc_id"), "doc_id", "label", "n_bytes")
    )

    selected = {}
    n_rows = Counter()
    n_bytes = Counter()
    for _, doc_id, label, size in sorted(presampled.collect()):
        if n_rows[label] < rows_per_label and n_bytes[label] + size <= bytes_per_label:
            selected[doc_id] = (len(selected), label)
            n_rows[label] += 1
            n_bytes[label] += size
    candidates.drop()

    selected_ids = small_table(
        docs.sparkSession, [(doc_id,) for doc_id in selected], "doc_id bigint"
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(selected_ids), "doc_id", "left_semi")
    )
    ordered_sample = sorted(
        (*selected[doc_id], text) for doc_id, text in texts.collect()
    )
    return [(label, text) for _, label, text in ordered_sample]
