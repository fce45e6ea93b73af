"""Map raw IDs to contiguous integers for use in vector indices and matrix models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.windows import OrderedGroups


def build_id_dictionary(events: DataFrame) -> DataFrame:
    """Return ``kind, raw_id, dense_id``: users and items, each indexed from 0 by first appearance.

    Later events only append new IDs, so a stored dictionary stays valid as the feed grows.
    """
    unpivot_expr = "stack(2, 'user', user_id, 'item', item_id) AS (kind, raw_id)"
    first_seen = (
        events.selectExpr("event_id", unpivot_expr)
        .filter(F.col("raw_id").isNotNull())
        .groupBy("kind", "raw_id")
        .agg(F.min("event_id").alias("first_event"))
    )
    ordered_ids = OrderedGroups.of(first_seen, ["kind"], ["first_event", "raw_id"])
    return ordered_ids.total_before("dense_id", F.lit(1)).rows.drop("first_event")
