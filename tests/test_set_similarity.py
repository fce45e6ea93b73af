"""Check set similarity search against a brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from kindred.operators import set_similarity
from kindred.operators.profiling import compute_minhash_recall
from kindred.operators.ratings import build_item_sets
from kindred.operators.set_keys import prefix_keys
from kindred.operators.set_similarity import find_similar_sets
from kindred.operators.signatures import find_sets_sharing_minhash
from kindred.operators.skew import FanOut
from tests import brute_force
from tests.support import assert_same_rows, rank_top_k, to_tuples


def make_clustered_sets(n_clusters):
    """Generate clusters of sets with varying overlap, each set holding 1 to about 100 items."""
    rng, sets = Random(2), []
    for _ in range(n_clusters):
        core = rng.sample(range(300), rng.choice([1, 2, 3, 5, 8, 15, 16, 17, 33, 90]))
        for _ in range(6):
            core_sample = rng.sample(core, rng.randint(len(core) // 2 + 1, len(core)))
            sets.append(
                {
                    *core_sample,
                    *rng.sample(range(300), rng.randint(0, len(core) // 4 + 1)),
                }
            )
    return dict(enumerate(sets))


def sets_to_df(table, sets):
    pairs = [(user, item) for user, items in sets.items() for item in items]
    return table(pairs, "user_id bigint, item_id bigint")


def test_rating_values_are_ignored_and_threshold_is_exclusive(table):
    rows = [(1, item, 1.0) for item in (1, 2, 3)] + [
        (2, item, -7.5) for item in (1, 2, 3)
    ]
    rows += [(3, item, 1.0) for item in range(1, 7)] + [
        (4, 1, 1.0),
        (4, 2, 1.0),
        (4, 7, 0.0),
    ]
    sets = build_item_sets(
        table(rows, "user_id bigint, item_id bigint, rating double"), hot_n=0
    )
    pairs = [(1, 2, 3, 1.0), (1, 4, 2, 2 / 3), (2, 4, 2, 2 / 3)]
    assert_same_rows(
        find_similar_sets(sets).user_pairs(), pairs + [(b, a, *v) for a, b, *v in pairs]
    )


@pytest.mark.parametrize("threshold", ["0", "1/10", "1/3", "1/2", "7/10", "9/10"])
def test_prefix_filter_has_no_false_negatives(table, threshold):
    sets = dict(
        enumerate({frozenset(items) for items in make_clustered_sets(60).values()})
    )
    rows = [(set_id, sorted(items)) for set_id, items in sets.items()]
    keys = to_tuples(
        prefix_keys(table(rows, "id bigint, items array<bigint>"), Fraction(threshold))
    )
    probe_keys, index_keys = ({set_id: set() for set_id in sets} for _ in range(2))
    for set_id, _, key, is_index_key in keys:
        probe_keys[set_id].add(key)
        index_keys[set_id].update([key] * is_index_key)
    for a, b, *_ in brute_force.jaccard_pairs(sets, float(Fraction(threshold))):
        assert len(sets[a]) > len(sets[b]) or index_keys[a] & probe_keys[b], (
            sets[a],
            sets[b],
        )


@pytest.mark.parametrize(("threshold", "max_array_items"), [(0.3, 1_000), (0.5, 14)])
def test_neighbours_are_exact_including_oversized_sets(
    table, threshold, max_array_items
):
    sets = make_clustered_sets(15)
    sets |= {user + 1_000: items for user, items in sets.items() if user % 4 == 0}
    result = find_similar_sets(
        sets_to_df(table, sets), threshold, max_array_items=max_array_items
    )
    assert_same_rows(
        result.neighbours(3), rank_top_k(brute_force.jaccard_pairs(sets, threshold), 3)
    )


def test_duplicate_sets_are_compared_once(spark):
    users = spark.range(20_000).toDF("user_id")
    result = find_similar_sets(
        users.withColumn("item_id", F.explode(F.lit([1, 2]))), method="minhash"
    )
    assert result.pairs.count() == 1
    counts = result.neighbours(2).groupBy("user_2", "rank").count()
    assert_same_rows(counts, [(0, 1, 19_999), (1, 1, 1), (1, 2, 19_998), (2, 2, 2)])


def test_rejects_invalid_threshold(table):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(sets_to_df(table, {}), threshold=1.0)


def make_overlapping_sets():
    """Generate many sets from a small item pool, plus clustered sets and some duplicates."""
    rng, sets = Random(3), make_clustered_sets(6)
    for user in range(100, 280):
        common_items = rng.sample(range(10), rng.randint(4, 8))
        sets[user] = {*common_items, *rng.sample(range(10, 40), user % 3)}
    return sets | {user + 1_000: items for user, items in sets.items() if user % 9 == 0}


def test_neighbours_and_pairs_are_exact_in_dense_cluster(table, monkeypatch):
    monkeypatch.setattr(set_similarity, "CROWDED_SETS", 20)
    sets = make_overlapping_sets()
    result = find_similar_sets(sets_to_df(table, sets))
    pairs = list(brute_force.jaccard_pairs(sets, 0.5))
    assert 20 < result.crowd.sets.count() < 180
    assert_same_rows(result.neighbours(2), rank_top_k(pairs, 2))
    assert_same_rows(result.user_pairs(), pairs)


def test_dense_cluster_handling_preserves_minhash_results(table, monkeypatch):
    sets = sets_to_df(table, make_overlapping_sets())
    neighbours = to_tuples(find_sets_sharing_minhash(sets, 0.5, 1).neighbours(2))
    recall = compute_minhash_recall(sets)
    monkeypatch.setattr(set_similarity, "CROWDED_SETS", 10)
    assert_same_rows(find_sets_sharing_minhash(sets, 0.5, 1).neighbours(2), neighbours)
    assert_same_rows(compute_minhash_recall(sets), recall)


@pytest.mark.parametrize("method", ["exact", "minhash"])
def test_join_size_is_linear_for_near_duplicate_sets(spark, monkeypatch, method):
    join, join_sizes, n_users = FanOut.join, [], 5_000
    monkeypatch.setattr(
        FanOut, "join", lambda self: join_sizes.append(self.n_rows) or join(self)
    )
    items = F.array_append(F.lit(list(range(8))).cast("array<long>"), F.col("id") + 100)
    sets = (
        spark.range(n_users).select("id", F.explode(items)).toDF("user_id", "item_id")
    )
    counts = (
        find_similar_sets(sets, method=method)
        .neighbours(2)
        .groupBy("user_2", "sim")
        .count()
    )
    assert_same_rows(
        counts, [(0, 0.8, n_users - 1), (1, 0.8, n_users - 1), (2, 0.8, 2)]
    )
    assert sum(join_sizes) < 50 * n_users
