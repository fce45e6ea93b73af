"""Tests for assembling, indexing and scaling user feature vectors, and fitting models on them."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from kindred.functions.times import utc_midnight
from kindred.models.profiles import (
    ProfileModel,
    assign_segments,
    fit_components,
    fit_segments,
)
from kindred.operators.features import (
    ScalingStats,
    assemble_vectors,
    find_incomplete_users,
    index_features,
    get_latest_blocks,
)
from kindred.sources.blocks import ACTIVE_BLOCKS, FeatureBlock
from kindred.sources.tables import SCHEMAS
from kindred.streaming.features import FeatureHistory
from tests.support import assert_same_rows

BLOCKS = [FeatureBlock("pair", 2), FeatureBlock("single", 1)]
VECTORS_SCHEMA = "user_id bigint, features array<double>"


@pytest.fixture
def by_user(table):
    rows = [(1, 2, [9.0], 1), (1, 2, [3.0], 4), (1, 1, [1.0, 2.0], 3), (2, 2, [5.0], 2)]
    lines = table(
        rows, "user_id bigint, block_no int, vals array<double>, line_no bigint"
    )
    return get_latest_blocks(lines, BLOCKS, order=["line_no"])


@pytest.mark.parametrize(
    ("missing", "incomplete"),
    [
        ("drop", []),
        ("zero", [(2, [0.0, 0.0, 5.0])]),
        ("null", [(2, [None, None, 5.0])]),
    ],
)
def test_assembly_preserves_block_positions(by_user, missing, incomplete):
    vectors = assemble_vectors(by_user, BLOCKS, missing)
    assert_same_rows(vectors, [(1, [1.0, 2.0, 3.0]), *incomplete])


def test_missing_block_is_reported_or_raises(by_user):
    assert_same_rows(find_incomplete_users(by_user, BLOCKS), [(2, ["pair"])])
    with pytest.raises(PySparkException, match="user 2 lacks pair"):
        assemble_vectors(by_user, BLOCKS, "error").collect()


def test_indexing_respects_max_user_id(table):
    vectors = table([(30_000, [0.5, 0.0]), (30_001, [1.0, 1.0])], VECTORS_SCHEMA)
    assert_same_rows(
        index_features(vectors, 30_000), [(30_000, 1, 0.5), (30_000, 2, 0.0)]
    )


def test_saved_scaling_stats_apply_to_new_users(spark, table):
    stats_df = ScalingStats.fit(
        table([(1, [1.0, 0.1]), (2, [5.0, 0.1])], VECTORS_SCHEMA)
    ).to_table(spark)
    new_vectors = table([(3, [7.0, 9.0]), (4, [None, None])], VECTORS_SCHEMA)
    assert_same_rows(
        ScalingStats.from_table(stats_df).apply(new_vectors),
        [(3, [2.0, 0.0]), (4, [None, None])],
    )


def test_few_distinct_vectors_produce_one_segment_each(spark, table, tmp_path):
    model, assignments = fit_segments(
        table([(n, [n % 3, 1.0] * 10) for n in range(30)], VECTORS_SCHEMA)
    )
    assert_same_rows(assignments, [(n, n % 3, 0.0) for n in range(30)])
    model.save(str(tmp_path))
    loaded_model = ProfileModel.load(spark, str(tmp_path))
    new_assignments = assign_segments(
        table([(77, [1.9, 4.0] * 10)], VECTORS_SCHEMA), loaded_model
    )
    assert_same_rows(new_assignments.drop("distance"), [(77, 2)])


def test_identical_vectors_have_no_principal_components(table):
    assert fit_components(
        table([(1, [0.1] * 6), (2, [0.1] * 6)], VECTORS_SCHEMA)
    ).table.isEmpty()


def test_feature_history_returns_point_in_time_vectors(spark, table, tmp_path):
    first_ts = utc_midnight(2025, 1, 1)
    second_ts = utc_midnight(2025, 1, 9)
    updates = [
        (10 * int(value) + block_no, 1, block_no, [value] * block.width, timestamp)
        for value, timestamp in ((1.0, first_ts), (2.0, second_ts))
        for block_no, block in enumerate(ACTIVE_BLOCKS, start=1)
    ]
    history = FeatureHistory(spark, str(tmp_path))
    history.backfill({0: table(updates, SCHEMAS["feature_updates"])})
    assert_same_rows(history.vectors_at(first_ts - timedelta(days=1)), [])
    assert_same_rows(
        history.vectors_at(second_ts - timedelta(days=1)), [(1, [1.0] * 20)]
    )
    assert_same_rows(history.vectors_at(second_ts), [(1, [2.0] * 20)])
