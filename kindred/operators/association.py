"""Apriori-style association rule mining over itemsets of up to three items.

Spark ML's FPGrowth has no maximum itemset length, so a few copies of one large basket produce more
frequent itemsets than any cluster can hold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.kernels.pair_totals import count
from kindred.operators.cooccurrence import pair_totals
from kindred.operators.skew import salted_join
from kindred.storage.scratch import broadcast_if_small, materialize, stage


def mine_association_rules(
    basket_lines: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 1000,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Return ``antecedent, consequent, n_baskets, confidence, lift`` for 1- and 2-item antecedents.

    A rule must hold in at least ``min_baskets`` baskets and have a relative support of at least
    ``1 / support_divisor``. The latter caps the number of frequent items, and so the length of
    every array, at ``support_divisor`` times the mean basket size.
    """
    purchases = basket_lines.filter(
        F.col("item_id").isNotNull() & (F.col("quantity") > 0)
    )
    basket_items = materialize(purchases.select("basket_id", "item_id").distinct())
    total_baskets = basket_items.select("basket_id").distinct().count()
    is_frequent = F.col("count") >= max(
        min_baskets, math.ceil(total_baskets / support_divisor)
    )

    items = stage(basket_items.groupBy("item_id").count().filter(is_frequent))
    basket_items = materialize(
        basket_items.join(broadcast_if_small(items), "item_id", "semi")
    )
    pairs = materialize(
        pair_totals(basket_items, "basket_id", "item_id", {"count": count})
        .filter(is_frequent)
        .withColumn("count", F.col("count").cast("long"))
    )
    itemsets_1 = items.rows.select(F.array("item_id").alias("items"), "count")
    itemsets_2 = pairs.select(F.array("low", "high").alias("items"), "count")
    itemsets_3 = _count_triples(basket_items, pairs, items.rows).filter(is_frequent)

    confidence = F.col("count") / F.col("n_antecedent")
    return (
        itemsets_2.union(itemsets_3)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_except("items", F.array("consequent")))
        .join(
            itemsets_1.union(itemsets_2).toDF("antecedent", "n_antecedent"),
            "antecedent",
        )
        .join(items.rows.toDF("consequent", "n_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            F.col("count").alias("n_baskets"),
            confidence.alias("confidence"),
            (confidence * total_baskets / F.col("n_consequent")).alias("lift"),
        )
    )


def _count_triples(
    basket_items: DataFrame, pairs: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Count the triples whose three pairs are all frequent; no other candidates are generated."""
    extensions = materialize(
        pairs.groupBy("low").agg(F.collect_list("high").alias("partners"))
    )
    # Deduplicate identical baskets so that each is exploded once, weighted by its count.
    items = F.sort_array(F.collect_list("item_id")).alias("rest")
    baskets = basket_items.groupBy("basket_id").agg(items).groupBy("rest").count()
    for item_col, min_size in (("first", 3), ("second", 2)):
        baskets = baskets.filter(F.size("rest") >= min_size).withColumn(
            item_col, F.explode_outer("rest")
        )
        baskets = (
            salted_join(
                baskets,
                extensions.toDF(item_col, "partners"),
                item_col,
                counts=item_counts,
            )
            .withColumn("rest", F.array_intersect("partners", "rest"))
            .drop("partners")
        )
    counts = baskets.select(
        "first", "second", F.explode("rest").alias("third"), "count"
    )
    counts = counts.groupBy("first", "second", "third").agg(
        F.sum("count").alias("count")
    )
    return counts.select(F.array("first", "second", "third").alias("items"), "count")
