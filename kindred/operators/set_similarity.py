"""Find users with similar item sets by Jaccard similarity.

Identical sets are deduplicated before the search. The distinct sets are self-joined on the keys
from ``set_keys``, cheap bounds prune most candidates inside the join, and only the remaining pairs
are compared item by item. Sets with a hot key are handled by ``crowds``, which avoids materializing
their pairs. All returned similarities are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import jaccard
from kindred.kernels.pair_totals import count
from kindred.operators.cooccurrence import symmetrize_pairs, pair_totals
from kindred.operators.crowds import HotKeySets
from kindred.operators.ranking import LIST_LENGTH, top_k
from kindred.operators.set_keys import (
    as_join_side,
    exceeds_threshold,
    is_smaller_first,
    minhash_keys,
    overlap_upper_bound,
    prefix_keys,
)
from kindred.operators.skew import FanOut, fan_out_join, lookup_join, salted_join
from kindred.session import run_concurrently, task_count
from kindred.storage.scratch import StagedTable, broadcast_if_small, materialize, stage

# Users are neighbours if the similarity of their item sets is strictly above this.
JACCARD_THRESHOLD = 0.5
# Sets larger than this are compared in row form instead of being collected into arrays.
MAX_ARRAY_ITEMS = 10_000
SETS_PER_TASK = 500_000
# A key is hot if more than roughly this many distinct sets share it.
CROWDED_SETS = 200

Method = Literal["exact", "minhash"]
KeyScheme = Callable[[DataFrame, Fraction], DataFrame]


@dataclass(frozen=True)
class SimilarSets:
    """The result of a similarity search. A set's id is the lowest id of the users who have it.

    ``members`` has ``user_id, set_id``, and ``repeated`` has ``set_id, n_users`` for sets shared by
    multiple users. Pairs have ``set_1, set_2`` followed by value columns, including ``n_shared``
    and ``sim``; a repeated set is paired with itself. ``listed`` stores each pair once, except for
    pairs among the hot-key sets in ``crowd``, which are computed on demand.
    """

    members: DataFrame
    repeated: DataFrame
    listed: DataFrame
    crowd: HotKeySets | None

    @property
    def pairs(self) -> DataFrame:
        """All unordered pairs of similar sets."""
        return self.listed.union(self.crowd.all_pairs()) if self.crowd else self.listed

    def described(
        self, tags: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> SimilarSets:
        """Join ``tag_1`` and ``tag_2`` to the pairs, then enrich or filter them with ``transform``.

        ``tags`` has two columns: the set id and its tag.
        """
        tagged = self.listed
        for side in (1, 2):
            tagged = tagged.join(tags.toDF(f"set_{side}", f"tag_{side}"), f"set_{side}")
        pairs = transform(tagged.select(*self.listed.columns, "tag_1", "tag_2"))
        hot_sets = self.crowd
        if hot_sets:
            sets = hot_sets.sets.drop("tag").join(tags.toDF("set", "tag"), "set")
            hot_sets = HotKeySets(materialize(sets), hot_sets.limit, transform)
        return replace(
            self, listed=materialize(pairs.drop("tag_1", "tag_2")), crowd=hot_sets
        )

    def neighbours(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top k neighbours as ``user_1, user_2``, value columns and ``rank``.

        Ties are broken by lowest id, so users with the same set can share one list of k + 1 users.
        """
        pairs = _to_directed_pairs(self.listed)
        if self.crowd:
            pairs = pairs.union(self.crowd.best_pairs(k + 1))
        top_sets = top_k(pairs, ["set_1"], [F.desc("sim"), "set_2"], k + 1)
        lowest_id_users = top_k(self._side(2), ["set_2"], ["user_2"], k + 1)
        candidates = top_sets.drop("rank").join(lowest_id_users.drop("rank"), "set_2")
        entries = F.sort_array(
            F.collect_list(F.struct("rank", "user_2", *self._values))
        )
        rankings = top_k(
            candidates, ["set_1"], [F.desc("sim"), "user_2"], k + 1
        ).groupBy("set_1")
        rankings = materialize(rankings.agg(entries.alias("entries")))
        is_below_self = F.col("own_rank").between(1, F.col("rank"))
        rank = (F.col("rank") - is_below_self.cast("int")).alias("rank")
        return (
            salted_join(self._side(1), rankings, "set_1", counts=self.repeated)
            .withColumn("own_rank", F.array_position("entries.user_2", F.col("user_1")))
            .select("user_1", "own_rank", F.inline("entries"))
            .select("user_1", "user_2", *self._values, rank)
            .filter((F.col("user_1") != F.col("user_2")) & (F.col("rank") <= k))
        )

    def user_pairs(self) -> DataFrame:
        """Return ``user_1, user_2`` and value columns for all similar users, in both directions."""
        pairs = _to_directed_pairs(materialize(self.pairs))
        user_set_pairs = materialize(fan_out_join(self._side(1), pairs, "set_1"))
        return (
            fan_out_join(user_set_pairs, self._side(2), "set_2")
            .filter(F.col("user_1") != F.col("user_2"))
            .select("user_1", "user_2", *self._values)
        )

    @property
    def _values(self) -> list[str]:
        return self.listed.columns[2:]

    def _side(self, side: int) -> DataFrame:
        return self.members.toDF(f"user_{side}", f"set_{side}")


def find_similar_sets(
    sets: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    method: Method = "exact",
    max_array_items: int = MAX_ARRAY_ITEMS,
    n_tables: int | None = None,
) -> SimilarSets:
    """Find the item sets whose similarity is strictly above the threshold.

    ``sets`` has one row per ``user_id`` and ``item_id``, and is read more than once. The 'exact'
    method finds every pair. 'minhash' misses a few pairs near the threshold, but uses a fixed
    number of keys per set, which is faster for large sets; ``n_tables`` overrides that number.
    """
    if not 0 <= threshold < 1:
        raise ValueError("the threshold must be at least 0 and below 1")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    scheme = {
        "exact": prefix_keys,
        "minhash": partial(minhash_keys, n_tables=n_tables),
    }[method]
    sets = sets.select("user_id", "item_id")
    item_counts = stage(sets.groupBy("item_id").agg(F.count("*").alias("n_raters")))
    # No set can be larger than the item catalog, so skip the per-user count if the catalog is small.
    if item_counts.n_rows <= max_array_items:
        return _search_arrays(sets, item_counts, threshold_ratio, scheme)
    # Find the sets that are oversized or large enough to be similar to an oversized set.
    sizes = sets.groupBy("user_id").agg(F.count("*").alias("size"))
    large = materialize(sizes.filter(F.col("size") > max_array_items * threshold))
    oversized = stage(large.filter(F.col("size") > max_array_items).select("user_id"))
    if not oversized.n_rows:
        return _search_arrays(sets, item_counts, threshold_ratio, scheme)

    regular_sets = sets.join(broadcast_if_small(oversized), "user_id", "anti")
    result = _search_arrays(regular_sets, item_counts, threshold_ratio, scheme)
    duplicates = result.members.filter(F.col("user_id") != F.col("set_id"))
    overlaps = _count_oversized_overlaps(
        sets, large.join(duplicates, "user_id", "anti"), max_array_items
    )
    members = result.members.union(oversized.rows.select("user_id", "user_id"))
    pairs = result.listed.union(
        materialize(_filter_above_threshold(overlaps, threshold_ratio))
    )
    return replace(result, members=members, listed=pairs)


def _to_directed_pairs(pairs: DataFrame) -> DataFrame:
    is_self_pair = F.col("set_1") == F.col("set_2")
    return symmetrize_pairs(pairs.filter(~is_self_pair), "set_1", "set_2").union(
        pairs.filter(is_self_pair)
    )


def _search_arrays(
    sets: DataFrame, item_counts: StagedTable, threshold: Fraction, scheme: KeyScheme
) -> SimilarSets:
    """Run the similarity search on sets that are small enough to collect into arrays."""
    by_user = _collect_items_by_rarity(sets, item_counts)
    distinct = _deduplicate_sets(by_user)
    repeated = distinct.filter(F.col("n_users") > 1)

    def find_members() -> DataFrame:
        return materialize(_map_users_to_sets(by_user.rows, repeated))

    def find_pairs() -> tuple[DataFrame, HotKeySets | None]:
        keys = (
            scheme(distinct, threshold)
            .drop("items", "n_users")
            .withColumnRenamed("set_id", "set")
        )
        candidates, hot_sets = _generate_candidate_pairs(
            materialize(keys), distinct, threshold
        )
        return (
            materialize(
                _filter_above_threshold(
                    _count_overlaps(candidates, distinct), threshold
                )
            ),
            hot_sets,
        )

    members, (pairs, hot_sets) = run_concurrently(
        sets.sparkSession, find_members, find_pairs
    )
    return SimilarSets(members, repeated.select("set_id", "n_users"), pairs, hot_sets)


def _collect_items_by_rarity(sets: DataFrame, item_counts: StagedTable) -> StagedTable:
    sorted_items = F.sort_array(F.collect_list(F.struct("n_raters", "item_id")))
    by_user = lookup_join(sets, item_counts, "item_id").groupBy("user_id")
    return stage(by_user.agg(sorted_items["item_id"].alias("items")))


def _deduplicate_sets(by_user: StagedTable) -> DataFrame:
    """Return ``items, set_id, n_users, size`` and a 64-bit hash bitmap ``bits`` per distinct set."""
    bits = F.expr(
        "aggregate(items, 0L, (bits, item) -> bits | shiftleft(1L, hash(item, 1) & 63))"
    )
    n_tasks = task_count(by_user.rows.sparkSession, by_user.n_rows, SETS_PER_TASK)
    return materialize(
        by_user.rows.groupBy("items")
        .agg(F.min("user_id").alias("set_id"), F.count("*").alias("n_users"))
        .withColumns({"size": F.size("items").cast("long"), "bits": bits})
        .repartition(n_tasks, "set_id")
    )


def _map_users_to_sets(by_user: DataFrame, repeated: DataFrame) -> DataFrame:
    ids, counts = (repeated.select("items", name) for name in ("set_id", "n_users"))
    joined = salted_join(by_user, ids, "items", "left", counts)
    return joined.select("user_id", F.coalesce("set_id", "user_id").alias("set_id"))


def _generate_candidate_pairs(
    keys: DataFrame, distinct: DataFrame, threshold: Fraction
) -> tuple[DataFrame, HotKeySets | None]:
    """Find pairs that share a key and pass the overlap bound, excluding pairs of hot-key sets."""

    def plan_self_join(df: DataFrame) -> FanOut:
        sides = as_join_side(df.filter("as_smaller"), 1), as_join_side(df, 2)
        return FanOut.measure(*sides, "key", CROWDED_SETS**2)

    fan_out, hot_sets = plan_self_join(keys), None
    is_candidate = is_smaller_first() & exceeds_threshold(
        overlap_upper_bound(), threshold
    )
    if fan_out.hot is not None:
        hot_keys = broadcast_if_small(fan_out.hot)
        hot_ids = materialize(
            keys.join(hot_keys, "key", "semi").select("set").distinct()
        )
        hot_sets = _build_hot_key_sets(
            materialize(keys.join(hot_ids, "set", "semi")), distinct, threshold
        )
        hot_flags = hot_ids.withColumn("in_crowd", F.lit(True))
        other_keys = keys.join(hot_keys, "key", "anti")
        fan_out = plan_self_join(materialize(other_keys.join(hot_flags, "set", "left")))
        is_candidate &= F.isnull("in_crowd_1") | F.isnull("in_crowd_2")
    return (
        fan_out.join().filter(is_candidate).select("set_1", "set_2").distinct(),
        hot_sets,
    )


def _build_hot_key_sets(
    keys: DataFrame, distinct: DataFrame, threshold: Fraction
) -> HotKeySets:
    by_set = (
        lookup_join(keys, stage(keys.groupBy("key").count()), "key")
        .groupBy("set", "size", "bits")
        .agg(
            F.collect_set("key").alias("keys"),
            F.collect_set(F.when(F.col("as_smaller"), F.col("key"))).alias(
                "as_smaller"
            ),
            F.sum("count").alias("load"),
        )
    )
    items = distinct.selectExpr("set_id AS set", "items", "0 AS tag")
    return HotKeySets(materialize(by_set.join(items, "set")), threshold)


def _count_overlaps(candidates: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return ``set_1, set_2, size_1, size_2, n_shared`` for candidate pairs and repeated sets."""
    for side in (1, 2):
        arrays = distinct.select("set_id", "size", "items")
        arrays = arrays.toDF(f"set_{side}", f"size_{side}", f"items_{side}")
        candidates = candidates.join(arrays, f"set_{side}")
    n_shared = F.size(F.array_intersect("items_1", "items_2")).cast("long")
    overlaps = candidates.select(
        "set_1", "set_2", "size_1", "size_2", n_shared.alias("n_shared")
    )
    repeated = distinct.filter(F.col("n_users") > 1)
    return overlaps.union(repeated.select("set_id", "set_id", "size", "size", "size"))


def _count_oversized_overlaps(
    sets: DataFrame, large: DataFrame, max_array_items: int
) -> DataFrame:
    """Count the items that oversized sets share with each set large enough to be similar."""
    large = materialize(large)
    entries = sets.join(large, "user_id", "semi")
    return (
        pair_totals(entries, "item_id", "user_id", {"n_shared": count})
        .toDF("set_1", "set_2", "n_shared")
        .join(large.toDF("set_1", "size_1"), "set_1")
        .join(large.toDF("set_2", "size_2"), "set_2")
        .filter(F.greatest("size_1", "size_2") > max_array_items)
        .select("set_1", "set_2", "size_1", "size_2", F.col("n_shared").cast("long"))
    )


def _filter_above_threshold(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    sim = jaccard(F.col("n_shared"), F.col("size_1"), F.col("size_2"))
    similar = overlaps.filter(exceeds_threshold(F.col("n_shared"), threshold))
    return similar.select("set_1", "set_2", "n_shared", sim.alias("sim"))
