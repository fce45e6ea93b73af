"""The layout of a user's feature vector."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class FeatureBlock(NamedTuple):
    """A group of features computed together and stored in a folder named after the block."""

    name: str
    width: int


# The active blocks, in vector order. A block's number is its 1-based index in this tuple.
ACTIVE_BLOCKS = (
    FeatureBlock("u_each_item_count_sta", 3),
    FeatureBlock("u_total_sessions_rank_percent", 1),
    FeatureBlock("u_item_price_sta", 3),
    FeatureBlock("u_total_money_rank_percent", 1),
    FeatureBlock("u_basket_size_sta", 3),
    FeatureBlock("u_basket_money_slot_percent", 4),
    FeatureBlock("u_order_days_ratio", 1),
    FeatureBlock("u_time_hour_slot_ratio", 4),
)


def vector_width(blocks: Sequence[FeatureBlock]) -> int:
    """Return the length of the feature vector assembled from the given blocks."""
    return sum(block.width for block in blocks)


VECTOR_WIDTH = vector_width(ACTIVE_BLOCKS)
