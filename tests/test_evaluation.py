"""Tests for matching recommendations against the items users later liked."""

from kindred.operators.evaluation import find_hits_by_method
from kindred.operators.ranking import top_k_items
from tests.support import assert_same_rows, get_shuffle_row_counts

PAIRS_SCHEMA = "user_id bigint, item_id bigint"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_recommendations_join_targets_without_extra_shuffle(spark, table):
    scores = spark.range(1_000).selectExpr(
        "id DIV 10 AS user_id", "id AS item_id", "1D AS score"
    )
    targets = table([(0, 0), (1, 12), (2, 5)], PAIRS_SCHEMA)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    try:
        hits = find_hits_by_method({"any": top_k_items(scores, 10)}, targets)
        assert_same_rows(map(tuple, hits.collect()), [("any", 0, 1), ("any", 1, 3)])
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)
    # The hits, targets and scores are each shuffled once.
    assert sorted(get_shuffle_row_counts(hits)) == [2, 3, 1_000]


def test_duplicate_targets_match_once_and_null_ids_never_match(table):
    ranked_rows = [
        (1, 7, 1),
        (1, None, 2),
        (1, 8, 3),
        (None, 7, 1),
        (2, 7, 1),
        (2, 7, 2),
        (3, 7, 1),
    ]
    recommendations = {
        "some": table(ranked_rows, f"{PAIRS_SCHEMA}, rank int"),
        "none": table([], f"{PAIRS_SCHEMA}, rank int"),
    }
    targets = table(
        [(1, 7), (1, 7), (1, None), (None, 7), (2, 7), (3, None)], PAIRS_SCHEMA
    )
    expected = [("some", 1, 1), ("some", 2, 1), ("some", 2, 2)]
    assert_same_rows(find_hits_by_method(recommendations, targets), expected)
    assert_same_rows(find_hits_by_method(recommendations, table([], PAIRS_SCHEMA)), [])
