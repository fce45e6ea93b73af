"""Tests for the point-of-sale recommendation job: results, stage outputs and failure recovery."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from kindred.jobs import till
from kindred.operators.till import (
    implicit_ratings,
    profile_vectors,
    stage_deduplicated_lines,
)
from kindred.sources.tables import SCHEMAS
from kindred.storage.outputs import Output
from tests.support import assert_same_rows, to_tuples, get_shuffle_row_counts

# Rows are (user, item, quantity, price). Users 1 and 2 share items at very different prices. Users
# 3 and 4 have similar profiles but share no items. User 5 has only a null price, so has no profile.
PURCHASES = [
    *[(1, 10, 1, 1), (1, 11, 1, 1)],
    *[(2, 10, 1, 500), (2, 11, 1, 500), (2, 12, 3, 500), (2, 12, -1, 500)],
    *[(3, 20, 1, 90), (4, 21, 2, 90), (5, 20, 1, None)],
]
EXPECTED_RECOMMENDATIONS = [(1, 12, 6.0), (3, 21, 6.0), (4, 20, 3.0)]


@pytest.fixture
def till_lines(table):
    def create_lines_df(purchases):
        noon = datetime(2025, 1, 6, 12, tzinfo=UTC)
        rows = [
            (line_id, user, user, item, quantity, price and Decimal(price), noon)
            for line_id, (user, item, quantity, price) in enumerate(purchases)
        ]
        return table(rows + rows[:3], SCHEMAS["basket_lines"])

    return create_lines_df


def read_output(spark, output):
    return spark.read.csv(
        f"{output}/current", "user long, item long, score double", sep="|"
    )


def test_uses_both_neighbour_sources_and_persists_all_stages(
    spark, till_lines, tmp_path
):
    input_path = f"{tmp_path}/lines"
    output_path = f"{tmp_path}/lists"
    till_lines(PURCHASES).write.parquet(input_path)
    recommendations_df = till.till_recall(spark, input_path, output_path, hot_n=0)
    assert_same_rows(
        recommendations_df, [(*row, 1) for row in EXPECTED_RECOMMENDATIONS]
    )
    assert_same_rows(read_output(spark, output_path), EXPECTED_RECOMMENDATIONS)

    ratings, vectors, neighbours = (
        to_tuples(spark.read.parquet(f"{output_path}/_stages/{name}/current"))
        for name in ("ratings", "vectors", "neighbours")
    )
    assert len(ratings) == 8 and (2, 12, 2.0) in ratings
    assert sorted(dict(vectors)) == [1, 2, 3, 4]
    assert dict(vectors)[4] == [
        2,
        2,
        2,
        0,
        90,
        90,
        90,
        2 / 3,
        1,
        1,
        1,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
        1,
        0,
    ]
    pairs = [(1, 2, 3.0, "rating"), (3, 5, 5.0, "rating"), (3, 4, 3.0, "feature")]
    assert_same_rows(neighbours, pairs + [(b, a, *rest) for a, b, *rest in pairs])


def test_deduplicated_lines_are_pre_aggregated_before_single_shuffle(till_lines):
    ratings_df = implicit_ratings(
        *stage_deduplicated_lines(till_lines(PURCHASES * 20))
    ).drop("n_baskets")
    assert (2, 12, 40.0) in map(tuple, ratings_df.collect())
    assert get_shuffle_row_counts(ratings_df) == [8]


@pytest.mark.parametrize("reuses_ids", [False, True])
def test_upfront_deduplication_preserves_ratings_and_profiles(table, reuses_ids):
    noon, night = (datetime(2025, 1, 6, hour, tzinfo=UTC) for hour in (12, 23))
    base_row = (1, 1, 1, 10, 2, Decimal(3), noon)
    rows = [
        base_row,
        (2, 2, 2, 10, 1, Decimal(60), night),
        (3, 3, 1, 10, -1, Decimal(3), night),
    ]
    for i in range(7):
        line = (10 + i, *base_row[1:])
        rows.append((*line[:i], None, *line[i + 1 :]))
    if reuses_ids:
        rows += [
            (*base_row[:5], Decimal(4), noon),
            (*base_row[:6], night),
            (1, 1, 1, 11, *base_row[4:]),
        ]
    lines_df = table(rows * 2, SCHEMAS["basket_lines"])
    deduped_df, has_unique_ids = stage_deduplicated_lines(lines_df)
    assert has_unique_ids != reuses_ids
    for transform in (implicit_ratings, profile_vectors):
        assert_same_rows(
            transform(deduped_df, has_unique_ids),
            to_tuples(transform(lines_df)),
            error=0,
        )


def test_guest_only_purchases_produce_no_recommendations(spark, till_lines, tmp_path):
    assert_same_rows(
        till.till_recall(spark, till_lines([(None, 10, 1, 1)]), str(tmp_path)), []
    )


def test_interrupted_run_preserves_output_and_resumes(
    spark, till_lines, tmp_path, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    output_path = str(tmp_path)
    subset_df = till_lines(PURCHASES[:6])
    till.till_recall(spark, till_lines(PURCHASES), output_path, hot_n=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(till, "_neighbours", interrupt)
        till.till_recall(spark, subset_df, output_path, hot_n=0)
    assert_same_rows(read_output(spark, output_path), EXPECTED_RECOMMENDATIONS)

    till.till_recall(spark, subset_df, output_path, hot_n=0)
    assert_same_rows(read_output(spark, output_path), EXPECTED_RECOMMENDATIONS[:1])
    assert len(Output(spark, f"{output_path}/_stages/vectors").versions) == 2
