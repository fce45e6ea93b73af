"""Aggregate over pairs of members that co-occur in a group, for one tile."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from kindred.kernels.arrays import (
    Columns,
    from_pieces,
    sparse_product,
    stable_argsort,
    iter_slices,
)
from kindred.kernels.memory import release_memory
from kindred.kernels.sparse_rows import SparseRows

# Approximate number of entries paired with the higher members of their groups in each pass.
ENTRIES_PER_PASS = 250_000


class PairSide:
    """One side of a batch of pairs: ``side["rating"]`` returns the ratings on that side."""

    def __init__(self, columns: Columns, entry_idx: np.ndarray):
        self._columns = columns
        self._entries = entry_idx

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name][self._entries]

    def __len__(self) -> int:
        return len(self._entries)


# Computes a pair's contribution to a total from its lower and higher member.
Term = Callable[[PairSide, PairSide], np.ndarray]


def count(low: PairSide, high: PairSide) -> np.ndarray:
    """Return 1 per co-occurrence, so the total counts the groups that a pair shares."""
    return np.ones(len(low))


def total_pairs(
    bundles: Iterator[pa.RecordBatch], terms: Mapping[str, Term], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Sum the terms for each ``low, high`` pair in which at least one member is ``fresh``.

    All tiles of a shard hold the same entries, and lower members are assigned to them round-robin.
    The bundles must be sorted by ``piece``, and a group must not span pieces.
    """
    tiles = set()

    def record_tile_id(batch: pa.RecordBatch) -> pa.RecordBatch:
        tiles.add(batch["tile"][0].as_py())
        return batch

    if shard := from_pieces(
        (record_tile_id(batch) for batch in bundles if batch.num_rows), _sort_by_group
    ):
        yield from _block_totals(*shard, terms, tiles.pop() % n_blocks, n_blocks)
        del shard
        release_memory()


def _block_totals(
    entries: Columns,
    member_ids: np.ndarray,
    group_ends: np.ndarray,
    terms: Mapping[str, Term],
    block: int,
    n_blocks: int,
) -> Iterator[pa.RecordBatch]:
    is_fresh = entries["fresh"]
    width = len(member_ids)
    n_entries = len(entries["fresh"])
    # Fresh entries pair with the rest of their group; others use an appended fresh-only list.
    fresh_idx, high_member_idx = None, entries.pop("member")
    if not is_fresh.all():
        fresh_idx = np.arange(n_entries, dtype=np.int32)[is_fresh]
        high_member_idx = np.concatenate([high_member_idx, high_member_idx[is_fresh]])
        release_memory()
    member_idx = entries["member"] = high_member_idx[:n_entries]

    def aggregate_pairs(
        low_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        low_idx = low_idx[stable_argsort(member_idx[low_idx])]
        spans = (
            low_idx + 1,
            group_ends[np.searchsorted(group_ends, low_idx, side="right")],
        )
        if fresh_idx is not None:
            is_stale = ~is_fresh[low_idx]
            for bound in spans:
                bound[is_stale] = n_entries + np.searchsorted(
                    fresh_idx, bound[is_stale].astype(np.int32)
                )

        def evaluate_terms(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
            if fresh_idx is not None:
                original_idx = fresh_idx.take(right - n_entries, mode="clip")
                right = np.where(right < n_entries, right, original_idx)
            sides = PairSide(entries, low_idx[left]), PairSide(entries, right)
            return [np.asarray(term(*sides), float) for term in terms.values()]

        return sparse_product(
            member_idx[low_idx].astype(np.int64),
            *spans,
            high_member_idx,
            width,
            evaluate_terms,
        )

    n_passes = n_blocks * math.ceil(len(member_idx) / n_blocks / ENTRIES_PER_PASS)
    for pass_idx in range(block, n_passes, n_blocks):
        for cells, sums in aggregate_pairs(
            _entry_indices_for_pass(member_idx, pass_idx, n_passes)
        ):
            pair_ids = [member_ids[idx] for idx in np.divmod(cells, width)]
            yield pa.record_batch([*pair_ids, *sums], names=["low", "high", *terms])


def _entry_indices_for_pass(
    member_idx: np.ndarray, pass_idx: int, n_passes: int
) -> np.ndarray:
    """Return the indices of the entries whose members are assigned to the given pass."""
    indices = [
        chunk.start
        + np.flatnonzero(member_idx[chunk].astype(np.int32) % n_passes == pass_idx)
        for chunk in iter_slices(len(member_idx))
    ]
    return np.concatenate(indices)


def _sort_by_group(pieces: Iterator[Columns]) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Return the entries sorted by group and member index, the member ids and group end offsets."""
    groups = SparseRows(pieces, "group_id", "member")
    entries = {name: groups.pop(name) for name in list(groups.pieces[0])}
    return entries, groups.column_ids, groups.bounds[1:]
