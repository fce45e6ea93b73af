"""Tests for tuning the merge weight of the two neighbour sources, using hand-checkable data."""

import pytest

from kindred.jobs.tuning import tune_merge_weight
from kindred.sources.tables import SCHEMAS
from tests.support import assert_same_rows

# After rescaling, pair (1, 2) scores 5 on ratings and 3 on features. Other pairs have one source.
EDGES = [
    (1, 2, 0.9, "rating"),
    (5, 3, 0.6, "rating"),
    (1, 2, 0.1, "feature"),
    (6, 4, 0.8, "feature"),
]
RATINGS = [(2, 20, 1.0), (2, 21, 1.0), (1, 21, 0.0), (3, 30, 1.0), (4, 40, 1.0)]


@pytest.fixture
def tune(spark, table, tmp_path):
    def run_tuning(holdout, **kwargs):
        events = [
            (event_id, *rating, None, None) for event_id, rating in enumerate(RATINGS)
        ]
        inputs = {
            "similarity_edges": EDGES,
            "rating_events": events,
            "holdout_ratings": holdout,
        }
        input_dfs = [table(rows, SCHEMAS[name]) for name, rows in inputs.items()]
        report_df = tune_merge_weight(spark, *input_dfs, str(tmp_path), **kwargs)
        return report_df, spark.read.csv(
            f"{tmp_path}/current", "a long, b long, sim double", sep="|"
        )

    return run_tuning


def test_selects_blend_when_each_source_has_distinct_hits(tune):
    report_df, edges_df = tune(
        [(5, 30, 1.0), (5, 99, 1.0), (6, 40, 2.0), (1, 21, 5.0), (7, 20, 1.0)]
    )
    blended = [(percent, 3, 2, 1 / 2, percent == 50) for percent in (25, 50, 75)]
    assert_same_rows(
        report_df, [(0, 2, 1, 1 / 3, False), *blended, (100, 2, 1, 1 / 6, False)]
    )
    assert_same_rows(edges_df, [(1, 2, 4.0), (5, 3, 3.0), (6, 4, 5.0)])


def test_selects_weight_with_most_hits_and_excludes_zero_weight_source(tune):
    report_df, edges_df = tune([(5, 30, 1.0)], percents=(0, 100))
    assert_same_rows(report_df, [(0, 2, 0, 0.0, False), (100, 2, 1, 1.0, True)])
    assert_same_rows(edges_df, [(1, 2, 5.0), (5, 3, 3.0)])


def test_empty_holdout_selects_lower_of_equally_balanced_weights(tune):
    report_df, edges_df = tune([], percents=(75, 25))
    assert_same_rows(report_df, [(25, 3, 0, None, True), (75, 3, 0, None, False)])
    assert_same_rows(edges_df, [(1, 2, 3.5), (5, 3, 3.0), (6, 4, 5.0)])


def test_rejects_weights_above_100_percent(tune):
    with pytest.raises(ValueError, match="0 to 100"):
        tune([], percents=(50, 101))
