"""End-to-end corpus query and pipeline tests against SQL, invariants and held-out labels."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from kindred.llm import queries
from kindred.llm.tables import SCHEMAS
from kindred.storage.scratch import materialize
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
)
from tests.support import parametrize_query, assert_matches_sql


def get_records(outcome):
    rows = outcome.table.to_pylist()
    assert sorted((row["doc_id"],) for row in rows) == outcome.sql(
        "SELECT doc_id FROM documents ORDER BY 1"
    )
    return rows


def compute_holdout_confusion_matrix(outcome, prediction_col, labels_sql, fold):
    """Count each (true label, predicted label) pair among the held-out documents."""
    labels = dict(outcome.sql(labels_sql))
    rows = get_records(outcome)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[1] == fold[0]
        )
        assert 0 <= row["score"] <= 1
    holdout_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    return Counter((labels[row["doc_id"]], row[prediction_col]) for row in holdout_rows)


@parametrize_query(queries.similar_documents, "sf0.01")
def test_similar_documents(outcome):
    assert max(outcome.table["component_size"].to_pylist()) > 2
    assert_matches_sql(outcome.table, queries.SIMILAR_DOCUMENTS_SQL, outcome.data_dir)


@parametrize_query(queries.benchmark_overlap, "sf0.01")
def test_benchmark_overlap(outcome):
    assert any(outcome.table["contaminated"].to_pylist())
    assert_matches_sql(outcome.table, queries.BENCHMARK_OVERLAP_SQL, outcome.data_dir)


@parametrize_query(queries.document_shards, "sf0.01")
def test_document_shards(outcome):
    texts = dict(outcome.sql("SELECT doc_id, text FROM documents"))
    shard_bytes = Counter()
    rows = get_records(outcome)
    for row in rows:
        encoded = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
        )
        shard_bytes[row["shard"]] += row["size"]
    assert sorted(shard_bytes) == list(range(40)) and max(
        shard_bytes.values()
    ) < 1.01 * min(shard_bytes.values())
    row_counts = Counter(row["shard"] for row in rows)
    expected_slots = {
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots


@parametrize_query(queries.curriculum_mix, "sf0.01")
def test_curriculum_mix(outcome):
    rows = get_records(outcome)
    word_counts = Counter()
    for source, text in outcome.sql("SELECT source, text FROM documents"):
        word_counts[source] += len(text.encode().split())
    weights = {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(word_counts))}
    targets = {}
    for source in sorted(
        word_counts, key=lambda source: word_counts[source] / weights[source]
    ):
        remaining_budget = 1.5 * word_counts.total() - sum(targets.values())
        share = weights[source] / sum(w for s, w in weights.items() if s not in targets)
        targets[source] = min(2 * word_counts[source], remaining_budget * share)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


@parametrize_query(queries.toxicity_scores, "sf0.01")
def test_toxicity_scores(outcome):
    confusion = compute_holdout_confusion_matrix(
        outcome, "predicted", "SELECT doc_id, toxic FROM labels", (1, 3)
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


@parametrize_query(queries.quality_scores, "sf0.01")
def test_quality_scores(outcome):
    confusion = compute_holdout_confusion_matrix(
        outcome, "predicted", "SELECT doc_id, quality FROM labels", (1, 3)
    )
    assert (
        confusion[0, 0] >= 4 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
    )


@parametrize_query(queries.document_languages, "sf0.01")
def test_document_languages(outcome):
    confusion = compute_holdout_confusion_matrix(
        outcome, "lang_pred", "SELECT doc_id, lang FROM documents", (0, 5)
    )
    assert (
        sum(n for (lang, predicted), n in confusion.items() if lang == predicted)
        >= 0.95 * confusion.total()
    )


@parametrize_query(queries.licence_findings, "sf0.01")
def test_licence_findings(outcome):
    expected = outcome.sql(
        "SELECT doc_id FROM documents WHERE text ~ '(?is).*(licens|reserved).*'"
    )
    actual = {(row["doc_id"],) for row in get_records(outcome) if row["licence_ids"]}
    assert expected and actual == set(expected)


@parametrize_query(corpus_pipeline.run, "sf0.01")
def test_pipeline_applies_every_stage(outcome):
    doc_counts = Counter(outcome.table["doc_id"].to_pylist())
    toxic = {
        doc_id for (doc_id,) in outcome.sql("SELECT doc_id FROM labels WHERE toxic = 1")
    }
    groups = {row[0]: row[2] for row in outcome.sql(queries.SIMILAR_DOCUMENTS_SQL)}
    contaminated = {
        row[0] for row in outcome.sql(queries.BENCHMARK_OVERLAP_SQL) if row[-1]
    }
    assert len(toxic & set(doc_counts)) <= 0.15 * len(toxic) and not contaminated & set(
        doc_counts
    )
    assert (
        len({groups[doc_id] for doc_id in doc_counts})
        == len(doc_counts)
        > 0.6 * len(groups)
    )
    assert set(doc_counts.values()) == {1, 2}
    assert set(outcome.table["shard"].to_pylist()) == set(range(40))


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, table, odd_docs, tmp_path, is_empty
):
    for name, schema in SCHEMAS.items():
        rows = [(1, generate_text(2, 40))] if name == "benchmark" else []
        table(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = odd_docs.limit(0) if is_empty else odd_docs
    counts = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == odd_docs.columns
        docs = materialize(run_stage(spark, docs, str(tmp_path)))
        counts.append(docs.count())
    if is_empty:
        assert counts == [0] * 5
    else:
        assert counts[:3] == [len(make_edge_case_documents()) - n for n in (0, 2, 3)]
        assert counts[3] == counts[4] > 0
        assert_preserves_conflicting_columns(docs.collect(), "size", "shard")
