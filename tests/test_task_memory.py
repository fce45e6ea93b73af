"""Tests that Python task memory stays bounded regardless of tile size."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from kindred.kernels import arrays, factors
from kindred.kernels.pair_totals import count, total_pairs
from kindred.operators import slope_one
from kindred.operators.item_based import find_similar_items
from kindred.operators.tiles import TileGrid
from tests.support import to_tuples


@contextmanager
def within_megabytes(limit):
    """Assert that peak memory allocated inside the block stays below ``limit`` MB."""
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] / 1e6 < limit
    finally:
        tracemalloc.stop()


def test_shard_is_chunked_without_splitting_keys(spark, monkeypatch):
    monkeypatch.setattr("kindred.operators.tiles.task_count", lambda *_: 1)
    left_df = spark.range(1_000_000).selectExpr("id % 50000 AS key")
    right_df = spark.range(7)

    def measure_chunk(chunk, block):
        sizes = len(chunk["key"]), len(np.unique(chunk["key"])), len(block["id"])
        return pa.table(
            [[size] for size in sizes], names=["n_left", "n_keys", "n_right"]
        )

    grid = TileGrid.fit(spark, 1_000_000, 7)
    schema = "n_left bigint, n_keys bigint, n_right bigint"
    sizes_df = grid.apply(
        grid.shards(left_df, "key"), grid.blocks(right_df, "id"), measure_chunk, schema
    )
    n_left, n_keys, n_right = zip(*to_tuples(sizes_df), strict=True)
    assert max(n_left) < 300_000
    assert (sum(n_left), sum(n_keys), set(n_right)) == (1_000_000, 50_000, {7})


def test_bundles_have_bounded_size_and_preserve_all_rows():
    values = np.arange(100_000)
    batch = pa.record_batch({"slice": values % 2, "value": values})
    bundles = to_tuples(pa.Table.from_batches(arrays.bundle(iter([batch]))))
    assert max(len(packed_values) for _, packed_values in bundles) <= 256
    actual = [
        (slice_id, value)
        for slice_id, packed_values in bundles
        for value in packed_values
    ]
    assert sorted(actual) == sorted(to_tuples(pa.table(batch)))


def test_sparse_product_sums_large_row_within_memory_limit():
    row, column = np.full(30_000, 3), np.arange(100)
    starts = np.zeros_like(row)
    ends = np.full_like(row, 100)
    with within_megabytes(20):
        products = arrays.sparse_product(
            row, starts, ends, column, 100, lambda _, idx: [idx / 1]
        )
        ((cells, (sums,)),) = products
    assert cells.tolist() == (300 + column).tolist()
    assert sums.tolist() == (30_000 * column).tolist()


def count_pairs_in_large_shard(fresh_mask, megabytes):
    """Count pairs under a memory limit; return the number of pairs and the set of their counts.

    Each of the 500,000 groups contains member 0 and three others. ``fresh_mask`` sets the
    ``fresh`` flag for each of these four positions.
    """
    group, position = np.divmod(np.arange(2_000_000), 4)
    member = np.where(position, 100 * position + group % 100, 0)
    columns = {
        "slice": 0 * group,
        "group_id": group,
        "member": member,
        "fresh": np.take(fresh_mask, position),
    }
    bundles = arrays.bundle(iter(pa.table(columns).to_batches(10_000)))
    tiles = [batch.append_column("tile", batch["slice"]) for batch in bundles]
    with within_megabytes(megabytes):
        totals = pa.Table.from_batches(total_pairs(iter(tiles), {"n": count}, 1))
    return len(totals), set(totals["n"].to_pylist())


def test_counts_pairs_in_large_shard_within_memory_limit():
    assert count_pairs_in_large_shard([True] * 4, megabytes=120) == (600, {5_000})


def test_counts_incremental_pairs_in_large_shard_within_memory_limit():
    fresh_mask = [False, False, True, False]
    assert count_pairs_in_large_shard(fresh_mask, megabytes=120) == (300, {5_000})


def test_builds_normal_equations_for_hot_item_within_memory_limit():
    n_users = 100_000
    objective = factors.Objective(rank=16, penalty=1.0, implicit=False)
    ones = np.ones(n_users, np.int64)
    ratings = pa.table(
        {"user_id": [np.arange(n_users)], "item_id": [ones], "rating": [ones / 1]}
    )
    items = pa.table(
        {"item_id": [1, None], "values": [np.eye(16)[0], np.zeros(16 * 17)]}
    )
    with within_megabytes(50):
        actual = factors.item_equations(ratings, items, objective)
    # Each user's factor vector is half the item's factor vector.
    expected = np.eye(16, 17)
    expected[0, [0, 16]] += 0.25, 0.5
    np.testing.assert_allclose(actual["values"][0].as_py(), n_users * expected.ravel())


@pytest.fixture
def many_ratings(spark):
    """Return ratings of 200,000 users, each rating one of ten 10-item groups 1-10 by position."""
    columns = (
        "id DIV 10 AS user_id",
        "id % 100 AS item_id",
        "double(id % 10 + 1) AS rating",
    )
    return spark.range(2_000_000).selectExpr(*columns)


@pytest.fixture
def limit_pairing(monkeypatch):
    """Return a function that forces pair aggregation into one task and checks its peak memory."""

    def set_memory_limit(megabytes):
        def traced_total_pairs(bundles, **kwargs):
            input_batches = list(bundles)
            tracemalloc.start()
            try:
                yield from total_pairs(iter(input_batches), **kwargs)
                assert tracemalloc.get_traced_memory()[1] / 1e6 < megabytes
            finally:
                tracemalloc.stop()

        monkeypatch.setattr("kindred.operators.cooccurrence.task_count", lambda *_: 1)
        monkeypatch.setattr(
            "kindred.operators.cooccurrence.total_pairs", traced_total_pairs
        )

    return set_memory_limit


def test_training_chunks_ratings_without_splitting_users(many_ratings, monkeypatch):
    def emit_chunk_sizes(bundles, **_):
        def measure_chunks(chunks):
            return [
                (len(c["group_id"]), len(np.unique(c["group_id"])), 1.0, 1.0)
                for c in chunks
            ]

        columns = zip(*arrays.from_pieces(bundles, measure_chunks), strict=True)
        yield pa.record_batch(
            list(map(list, columns)), names=["low", "high", "freq", "sum_diff"]
        )

    monkeypatch.setattr("kindred.operators.cooccurrence.task_count", lambda *_: 1)
    monkeypatch.setattr("kindred.operators.cooccurrence.total_pairs", emit_chunk_sizes)
    n_ratings, n_users, *_ = zip(*to_tuples(slope_one.train(many_ratings)), strict=True)
    assert max(n_ratings) < 300_000
    assert (sum(n_ratings), sum(n_users)) == (2_000_000, 200_000)


def get_co_rated_item_pairs():
    """Return the item pairs that share users in ``many_ratings``, lower ID first."""
    return [(i, j) for i in range(100) for j in range(i + 1, i // 10 * 10 + 10)]


def test_chunked_training_counts_all_users(many_ratings, limit_pairing):
    limit_pairing(megabytes=55)
    expected = [(i, j, 20_000, 20_000 * (i - j)) for i, j in get_co_rated_item_pairs()]
    assert sorted(to_tuples(slope_one.train(many_ratings))) == expected


def test_computes_deltas_for_updated_ratings_without_copying_shard(
    many_ratings, limit_pairing
):
    limit_pairing(megabytes=75)
    ratings_df = many_ratings.selectExpr(
        "*", "rating - int(item_id % 10 = 4) AS old_rating"
    )
    changed_pairs = [
        (i, j) for i, j in get_co_rated_item_pairs() if 4 in (i % 10, j % 10)
    ]
    expected = [(i, j, 0, 20_000 if i % 10 == 4 else -20_000) for i, j in changed_pairs]
    assert sorted(to_tuples(slope_one.compute_model_deltas(ratings_df))) == expected


def test_computes_deltas_for_mostly_new_ratings_within_memory_limit(
    many_ratings, limit_pairing
):
    limit_pairing(megabytes=80)
    ratings_df = many_ratings.selectExpr(
        "*", "if(item_id % 10 < 3, rating, NULL) AS old_rating"
    )
    expected = [
        (i, j, 20_000, 20_000 * (i - j))
        for i, j in get_co_rated_item_pairs()
        if j % 10 >= 3
    ]
    assert sorted(to_tuples(slope_one.compute_model_deltas(ratings_df))) == expected


def test_item_similarity_handles_popular_items_within_memory_limit(
    many_ratings, limit_pairing
):
    limit_pairing(megabytes=40)
    expected = [(i, i // 10 * 10 + (i % 10 == 0), 20_000, 1, 1) for i in range(100)]
    assert sorted(to_tuples(find_similar_items(many_ratings, k=1))) == expected
