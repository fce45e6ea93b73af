"""Property-based tests for the NumPy kernels that run inside tasks. No Spark session is needed."""

import math
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.kernels import arrays
from kindred.kernels.graphs import label_components
from kindred.kernels.pair_totals import count, total_pairs
from tests import brute_force
from tests.support import assert_same_rows, to_tuples

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
seeds = st.integers(0, 2**32)


def make_sparse_entries(rng, n_rows, n_columns, density):
    """Return the row and column ids of a random sparse matrix's entries, in random order."""
    cells = rng.permutation(np.flatnonzero(rng.random(n_rows * n_columns) < density))
    return [3 * ids - 5 for ids in np.divmod(cells, n_columns)]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**62), max_size=30), st.integers(0, 62))
def test_stable_argsort_matches_numpy(keys, shift):
    keys = np.array(keys, np.int64) >> shift
    assert (
        arrays.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )


@hypothesis_settings
@given(seeds, st.integers(1, 3))
def test_each_pair_is_aggregated_in_exactly_one_block(seed, n_blocks):
    rng = np.random.default_rng(seed)
    entries = [
        {
            "group_id": g,
            "member": m,
            "value": rng.integers(9),
            "fresh": rng.random() < 0.6,
        }
        for g, m in zip(*make_sparse_entries(rng, 5, 12, rng.random()), strict=True)
    ]
    totals = defaultdict(lambda: np.zeros(2))
    for low, high in combinations(
        sorted(entries, key=lambda entry: entry["member"]), 2
    ):
        if low["group_id"] == high["group_id"] and (low["fresh"] or high["fresh"]):
            totals[low["member"], high["member"]] += (1, low["value"] - high["value"])

    rows = [{"slice": 0, **entry} for entry in entries]
    batches = [
        pa.RecordBatch.from_pylist(rows[n : n + 4]) for n in range(0, len(rows), 4)
    ]
    with patch.object(arrays, "BUNDLE_BYTES", 200):
        bundles = list(arrays.bundle(iter(batches)))
    terms = {"n": count, "difference": lambda low, high: low["value"] - high["value"]}
    actual = []
    for tile in range(n_blocks):
        tile_bundles = (
            bundle.append_column("tile", pa.array([tile])) for bundle in bundles
        )
        for batch in total_pairs(tile_bundles, terms, n_blocks):
            actual += to_tuples(pa.table(batch))
    assert_same_rows(actual, [(*pair, *sums) for pair, sums in totals.items()])


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_nodes_get_minimum_label_in_connected_component(edges):
    low, high = zip(*edges, strict=True)
    batch = pa.record_batch(
        {"low": low, "high": high, "low_lot": low, "high_lot": high}
    )
    actual = pa.Table.from_batches(label_components(iter([batch])))
    expected = brute_force.connected_components({*low, *high}, edges)
    assert_same_rows(
        actual, [(node, min_label, min_label) for node, min_label, _ in expected]
    )
