"""Tests for virtual-slot sharding: balance, row positions, slot map versions and rebalancing."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    shard_documents,
    stored_position,
    write_shards,
)
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
)


def assert_contiguous_positions(rows):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.place)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def measure_shard_balance(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return len(shard_sizes), max(shard_sizes.values()) / min(shard_sizes.values())


def test_balances_shard_bytes_with_skewed_duplicates(numbered, tmp_path):
    texts = [generate_text(n % 900, 10 + n % 900 % 40) for n in range(1200)] + [
        generate_text(0, 30)
    ] * 600
    rows = shard_documents(numbered(texts), 8, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1800))
    assert measure_shard_balance(rows) == (8, pytest.approx(1, abs=0.01))
    assert_contiguous_positions(rows)
    shard_counts_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert {text for text, n in shard_counts_by_text.items() if n > 1} == {
        generate_text(0, 30)
    }


def test_adding_shard_creates_new_version_and_moves_few_rows(spark, numbered, tmp_path):
    docs = numbered([generate_text(n, 20) for n in range(1000)])
    store_dir = str(tmp_path)
    before = shard_documents(docs, 9, store_dir).collect()
    shard_documents(docs, 9, store_dir)
    after = shard_documents(docs, 10, store_dir).collect()

    store = SlotMapStore(spark, store_dir)
    assert store.versions() == [1, 2]
    assert measure_shard_balance(after) == (10, pytest.approx(1, abs=0.1))
    moved = {(r.doc_id, r.shard) for r in after} - {(r.doc_id, r.shard) for r in before}
    assert len(moved) <= 110 and {shard for _, shard in moved} == {9}
    assert sorted(
        assign_shards(docs.repartition(7), store.load(1)).collect()
    ) == sorted(before)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 100), min_size=12), st.integers(1, 6), st.integers(1, 6))
def test_rebalance_limits_shard_size_to_mean_plus_largest_slot(
    slot_sizes, n_before, n_after
):
    assignments = rebalance(
        rebalance([None] * len(slot_sizes), slot_sizes, n_before), slot_sizes, n_after
    )
    assert set(assignments) <= set(range(n_after))
    for shard in range(n_after):
        shard_size = sum(
            size
            for size, owner in zip(slot_sizes, assignments, strict=True)
            if owner == shard
        )
        assert shard_size <= 1.01 * sum(slot_sizes) / n_after + max(slot_sizes)


def test_edge_case_rows_are_sharded_and_written_in_order(odd_docs, tmp_path):
    sharded = shard_documents(odd_docs, 3, f"{tmp_path}/maps")
    rows = sharded.collect()
    expected_sizes = [
        len((text or "").encode()) + 16 for _, text, *_ in make_edge_case_documents()
    ]
    assert sorted(row.size for row in rows) == sorted(expected_sizes)
    assert_contiguous_positions(rows)
    assert_preserves_conflicting_columns(rows, "size", "shard")

    write_shards(sharded, f"{tmp_path}/shards")
    for shard, n_rows in Counter(row.shard for row in rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        positions = [
            p
            for file in files
            for p in pq.ParquetFile(file).read()["place"].to_pylist()
        ]
        assert positions == list(range(n_rows))


def test_shards_preserve_input_sort_order(spark, numbered, tmp_path):
    docs = numbered([generate_text(n, 5) for n in range(300)])
    assert stored_position(docs) is None
    path = f"{tmp_path}/sorted"
    docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(
        path
    )
    docs = spark.read.parquet(path)
    rows = shard_documents(
        docs, 4, str(tmp_path), position=stored_position(docs)
    ).collect()
    assert_contiguous_positions(rows)
    by_position = sorted(rows, key=lambda row: (row.shard, row.place))
    assert by_position == sorted(rows, key=lambda row: (row.shard, row.doc_id))


def test_accepts_empty_input_and_rejects_zero_shards(no_docs, tmp_path):
    assert shard_documents(no_docs, 4, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(no_docs, 0, str(tmp_path))
