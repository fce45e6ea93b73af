"""Tests for co-training on synthetic prose and deliberately corrupted versions of it."""

import pytest

from kindred.llm.quality import co_train, extract_feature_views, score_quality
from kindred.storage.scratch import materialize
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_documents, generate_text

LABELS_SCHEMA = "doc_id bigint, label int"


def test_content_view_learns_unlabelled_junk_type_from_page_view(table):
    def make_text(n):
        words = generate_text(n, 60 + n % 50).split()
        junk = {0: "!! ".join(words).upper(), 1: " | ".join(words)}
        return junk.get(n % 5, generate_text(n, 60 + n % 50))

    docs = table([(n, make_text(n), "xx", "a") for n in range(500)], DOCS_SCHEMA)
    views = materialize(extract_feature_views(docs))
    labels = table(
        [(n, int(n % 5 > 1)) for n in range(100) if n % 5 != 1], LABELS_SCHEMA
    )

    def compute_accuracy(model, column):
        rows = score_quality(views, model).filter("doc_id >= 100").collect()
        return sum((row[column] >= 0.5) == (row.doc_id % 5 > 1) for row in rows) / len(
            rows
        )

    baseline, co_trained = (
        co_train(views, labels, exchanges=n, picks=300) for n in (0, 3)
    )
    assert min(co_trained.n_pseudo_labels.values()) > 100
    assert (
        compute_accuracy(co_trained, "score")
        == compute_accuracy(co_trained, "content_score")
        == 1
    )
    pipe_delimited = views.filter("doc_id % 5 = 1")
    baseline_score, co_trained_score = (
        score_quality(pipe_delimited, model).agg({"content_score": "avg"}).first()[0]
        for model in (baseline, co_trained)
    )
    assert co_trained_score < baseline_score / 2


def test_handles_edge_case_rows_and_labels(odd_docs, table):
    views = materialize(extract_feature_views(odd_docs))
    labels = [
        (1, 0),
        (2, 0),
        (4, 1),
        (4, 1),
        (5, 1),
        (5, 0),
        (None, 1),
        (8, None),
        (77, 1),
    ]
    rows = score_quality(
        views, co_train(views, table(labels, LABELS_SCHEMA), exchanges=1)
    ).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert max(scores[1], scores[2]) < 0.5 < scores[4]


def test_falls_back_to_base_rate_when_a_class_is_missing(odd_docs, no_docs, table):
    views = extract_feature_views(odd_docs)
    empty_views = extract_feature_views(no_docs)
    rows = score_quality(
        views, co_train(views, table([(4, 1)], LABELS_SCHEMA))
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [0.75] * len(make_edge_case_documents())
    )
    assert (
        score_quality(
            empty_views, co_train(empty_views, table([], LABELS_SCHEMA))
        ).collect()
        == []
    )
