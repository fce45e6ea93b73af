"""Tests for association rule mining with many duplicates of one large basket."""

from math import comb

from kindred.operators.association import mine_association_rules
from tests.support import assert_same_rows


def test_duplicate_baskets_count_towards_support(spark):
    duplicate_baskets = spark.range(30 * 500).selectExpr(
        "id div 30 AS basket_id", "id % 30 AS item_id"
    )
    single_item_baskets = spark.range(500, 1_500).selectExpr(
        "id AS basket_id", "id AS item_id"
    )
    rules = mine_association_rules(
        duplicate_baskets.union(single_item_baskets).selectExpr("*", "1 AS quantity")
    )
    rule_metrics = rules.selectExpr(
        "size(antecedent) AS length", "n_baskets", "confidence", "lift"
    )
    expected = [
        (1, 500, 1.0, 3.0, 2 * comb(30, 2)),
        (2, 500, 1.0, 3.0, 3 * comb(30, 3)),
    ]
    assert_same_rows(rule_metrics.groupBy(rule_metrics.columns).count(), expected)
