"""Comparisons and conversions of ratings, scores and distances.

Floating-point sums differ in their last digits with the order of the rows. Whatever decides which
rows come out (a rank, a test for zero) therefore looks at nine decimals only.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_SCALE = 1e9


def is_finite(name: str) -> Column:
    """False, never null, for null, NaN and both infinities."""
    return F.col(name).isNotNull() & (F.abs(name) < math.inf)


def all_finite(values: Column) -> Column:
    """True for a non-empty array without null, NaN or infinite elements."""
    # sort_array puts nulls first, and NaN is the greatest double.
    least = F.get(F.sort_array(values), 0)
    return F.coalesce(
        (least > -math.inf) & (F.array_max(values) < math.inf), F.lit(False)
    )


def is_nonzero(value: Column | str) -> Column:
    """True if the value isn't zero to nine decimals."""
    return F.abs(value) >= 0.5 / ROUNDING_SCALE


def rank_key(name: str) -> Column:
    """A sort key under which values that are equal to nine decimals tie."""
    return F.rint(F.col(name) * ROUNDING_SCALE)


def composite_sort_key(major: Column, minor: Column) -> Column:
    """One number that orders like a whole number of up to 18 digits and then a 64-bit integer.

    As the key of ``min_by`` a struct would do the same, but would force a sort-based aggregation.
    """
    return major.cast("decimal(18,0)") * Decimal(2**64) + minor


def jaccard(n_shared: Column, size_1: Column, size_2: Column) -> Column:
    """The Jaccard similarity of two sets, from their sizes and the size of their overlap."""
    return n_shared / (size_1 + size_2 - n_shared)


def distance_to_similarity(distance: Column) -> Column:
    """A distance as a similarity: 1 at distance 0, falling towards 0."""
    return 1.0 / (1.0 + distance)
