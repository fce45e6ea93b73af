"""Similarity search over item sets with too many near-duplicates to materialise all their pairs.

For top-k search, the sets are indexed in posting lists keyed by set size and prefix item. Each set
is first compared with the lowest ids in its candidate lists, which gives it a lower bound: its
k-th best similarity so far. The set sizes and the item's position give an upper bound for the rest
of a list, and since ties go to lower ids, a list that can at best tie is pruned. For near-duplicate
sets this prunes every long list, so the cost is linear rather than quadratic in their number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import jaccard
from kindred.operators.ranking import top_k, top_k_distinct
from kindred.operators.set_keys import (
    as_join_side,
    exceeds_threshold,
    is_smaller_first,
    overlap_upper_bound,
)
from kindred.operators.skew import fan_out_join
from kindred.storage.scratch import materialize, stage

# The first pass compares each set with this many times k candidates per posting list.
CANDIDATES_PER_RANK = 2


@dataclass(frozen=True)
class HotKeySets:
    """Distinct sets that contain a hot key, and the similarity threshold a pair must exceed.

    ``sets`` has ``set, size, bits, items, tag``, plus ``keys`` (the set's join keys),
    ``as_smaller`` (the keys used when it is the smaller set of a pair) and ``load`` (the number of
    sets per key, summed over its keys). ``describe`` may add columns to pairs, or filter them,
    based on ``tag_1`` and ``tag_2``.
    """

    sets: DataFrame
    limit: Fraction
    describe: Callable[[DataFrame], DataFrame] | None = None

    def all_pairs(self) -> DataFrame:
        """Return each similar pair once, without shuffling or materialising the join output."""
        smaller = self.sets.withColumn("key", F.explode("as_smaller"))
        larger = self.sets.withColumn("key", F.explode("keys"))
        is_first_key = F.col("key") == F.array_min(
            F.array_intersect("as_smaller_1", "keys_2")
        )
        return self._compare(smaller, larger, is_smaller_first() & is_first_key)

    def best_pairs(self, k: int) -> DataFrame:
        """Return the k most similar other sets for each ``set_1``, breaking ties by lower id."""
        size = F.col("size")
        suffix_length = F.col("size") - F.col("place")
        prefix_length = size - F.floor(
            size * self.limit.numerator / self.limit.denominator
        )
        set_cols = ["set", "size", "bits", "items", "tag"]
        postings = self.sets.select(
            *set_cols,
            F.posexplode(F.slice("items", 1, prefix_length)).alias("place", "item"),
        ).withColumn("key", F.xxhash64(F.lit("list"), "item", "size"))

        head_size = CANDIDATES_PER_RANK * k
        index_key = ["item", "size", "key"]
        list_heads = materialize(top_k(postings, index_key, ["set"], head_size))
        list_stats = materialize(
            postings.groupBy(*index_key)
            .agg(F.count("*").alias("length"), F.max(suffix_length).alias("most_rest"))
            .join(
                list_heads.groupBy(*index_key).agg(F.max("set").alias("last_head")),
                index_key,
            )
            .withColumnRenamed("size", "list_size")
        )
        # Positional filter: a pair is found in the list of its first shared item, so only later
        # items can add to the overlap.
        upper_bound = jaccard(
            F.least(suffix_length, "most_rest"), size, F.col("list_size")
        )
        probes = fan_out_join(postings.drop("key"), list_stats, "item").withColumn(
            "bound", upper_bound
        )
        probes = materialize(probes.filter(F.col("bound") > float(self.limit)))
        initial_top_k = materialize(
            _top_k_pairs(self._compare(probes, list_heads, F.lit(True)), k)
        )

        lower_bounds = initial_top_k.filter(F.col("rank") == k)
        lower_bounds = lower_bounds.selectExpr(
            "set_1 AS set", "sim AS floor", "set_2 AS floor_set"
        )
        can_improve = _can_enter_top_k(
            F.col("bound"), F.col("last_head"), "floor", "floor_set"
        )
        probes = probes.filter(F.col("length") > head_size).join(
            lower_bounds, "set", "left"
        )
        probes = stage(probes.filter(can_improve))
        if not probes.n_rows:
            return initial_top_k.drop("rank")

        # Each set probes its unpruned lists, or joins on its own keys if that gives fewer candidates.
        costs = probes.rows.groupBy("set", "floor", "floor_set").agg(
            F.sum("length").alias("cost")
        )
        keyed = self.sets.withColumn("key", F.explode("keys"))
        key_probes = materialize(
            keyed.join(costs, "set").filter(F.col("cost") > F.col("load"))
        )
        list_probes = probes.rows.join(key_probes, "set", "anti")
        probe_cols = [*set_cols, "key", "floor", "floor_set"]
        index_cols = [*set_cols, "key"]
        upper_bound = jaccard(overlap_upper_bound(), F.col("size_1"), F.col("size_2"))
        additional_pairs = self._compare(
            materialize(
                list_probes.select(probe_cols).union(key_probes.select(probe_cols))
            ),
            postings.select(index_cols).union(keyed.select(index_cols)),
            _can_enter_top_k(upper_bound, F.col("set_2"), "floor_1", "floor_set_1"),
        )
        return _top_k_pairs(initial_top_k.drop("rank").union(additional_pairs), k).drop(
            "rank"
        )

    def _compare(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        joined = fan_out_join(as_join_side(left, 1), as_join_side(right, 2), "key")
        is_candidate = (F.col("set_1") != F.col("set_2")) & exceeds_threshold(
            overlap_upper_bound(), self.limit
        )
        n_shared = F.size(F.array_intersect("items_1", "items_2")).cast("long")
        pairs = joined.filter(
            is_candidate & condition & exceeds_threshold(n_shared, self.limit)
        ).select(
            *["set_1", "set_2", "tag_1", "tag_2"],
            n_shared.alias("n_shared"),
            jaccard(n_shared, F.col("size_1"), F.col("size_2")).alias("sim"),
        )
        return (self.describe(pairs) if self.describe else pairs).drop("tag_1", "tag_2")


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_distinct(pairs, ["set_1"], [F.desc("sim"), "set_2"], k)


def _can_enter_top_k(
    sim: Column, min_id: Column, kth_sim_col: str, kth_set_col: str
) -> Column:
    wins_tie = (sim == F.col(kth_sim_col)) & (min_id < F.col(kth_set_col))
    return F.col(kth_sim_col).isNull() | (sim > F.col(kth_sim_col)) | wins_tie
