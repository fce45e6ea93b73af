"""Blend and re-rank scored candidates into the final recommendation list for each user."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import rank_key
from kindred.operators.blending import blend_scores
from kindred.operators.ranking import LIST_LENGTH, top_k_items, top_k
from kindred.operators.ratings import USER_ITEM_KEY

# Maximum number of items per product class in a diversified list.
MAX_ITEMS_PER_CLASS = 2


def blend_lists(
    scores_by_source: Mapping[str, DataFrame],
    fallback: DataFrame,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``user_id, item_id, score, origin, rank``: one blended list of on-sale items per user.

    Scores from each source are rescaled and merged. Remaining slots are filled with items found
    only in the ranked ``fallback`` list, which get a null score and the origin 'popular'.
    """
    on_sale_items = catalog.filter("on_sale").select("item_id")
    blended = blend_scores(scores_by_source, USER_ITEM_KEY, "score").select(
        *USER_ITEM_KEY, "score", "origin"
    )
    candidates = (
        blended.join(
            fallback.select(*USER_ITEM_KEY, F.col("rank").alias("place")),
            USER_ITEM_KEY,
            "full",
        )
        .join(on_sale_items, "item_id", "semi")
        .fillna({"origin": "popular"})
    )
    fallback_rank = F.when(F.col("score").isNull(), F.col("place"))
    order_by = [rank_key("score").desc_nulls_last(), fallback_rank, "item_id"]
    return top_k(candidates, ["user_id"], order_by, k).select(
        *USER_ITEM_KEY, "score", "origin", "rank"
    )


def diversify(
    scores: DataFrame,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
    max_per_class: int = MAX_ITEMS_PER_CLASS,
) -> DataFrame:
    """Return ``user_id, item_id, class_id, score, rank``: each user's top k, capped per class.

    ``scores`` should contain all of a user's candidates, so that lower-ranked items can replace
    those over the cap. Items without a class are exempt from the cap.
    """
    candidates = scores.join(catalog.select("item_id", "class_id"), "item_id", "left")
    candidates = candidates.withColumn(
        "unclassed", F.when(F.isnull("class_id"), F.col("item_id"))
    )
    order_by = [rank_key("score").desc(), "item_id"]
    capped = top_k(
        candidates, ["user_id", "class_id", "unclassed"], order_by, max_per_class
    )
    return top_k_items(capped.select(*USER_ITEM_KEY, "class_id", "score"), k)
