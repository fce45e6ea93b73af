"""Conversions from Arrow, and index arithmetic on sorted arrays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.kernels.memory import release_memory

# Number of products computed per chunk, small enough to fit in the CPU cache.
CHUNK_PRODUCTS = 1 << 16
# Approximate number of input bytes to buffer before packing rows into bundles.
BUNDLE_BYTES = 8 << 20
# Spark sends Python 10,000 rows per batch, so small bundles limit a batch to about 20 MB.
BYTES_PER_BUNDLE = 2 << 10
# Large arrays are processed in slices of this length to keep temporary arrays small.
SLICE_LENGTH = 1 << 18

# Maps column names to arrays. Null doubles become NaN, and list columns become matrices.
Columns = dict[str, np.ndarray]


def table_to_columns(table: pa.Table) -> Columns:
    """Convert a flat Arrow table to NumPy arrays keyed by column name."""
    return {name: table[name].to_numpy() for name in table.column_names}


def table_of(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Combine batches into one table, which has an empty schema if there are no rows."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    return (
        pa.Table.from_batches(non_empty_batches) if non_empty_batches else pa.table({})
    )


def concat_batches(batches: Iterator[pa.RecordBatch]) -> Columns:
    """Concatenate a task's batches into columns, or return an empty dict if it has no rows."""
    return table_to_columns(table_of(batches))


def piece_by_piece(
    batches: Iterator[pa.RecordBatch],
    prepare: Callable[[Iterable[pa.RecordBatch]], Any],
    kernel: Callable[[pa.Table, Any], pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to the left rows of each ``piece`` and the prepared right rows.

    Rows are structs named ``left`` or ``right`` and must be sorted by piece ID. Right-side pieces
    have negative IDs.
    """
    right = prepare([])
    for piece_id, runs in groupby(
        _split_batches_by_piece(batches), lambda run: max(_get_piece_id(run), -1)
    ):
        structs = (run["right" if piece_id < 0 else "left"] for run in runs)
        piece_batches = (
            pa.record_batch(arr.flatten(), names=arr.type.names) for arr in structs
        )
        if piece_id < 0:
            right = prepare(piece_batches)
        else:
            yield from kernel(table_of(piece_batches), right).to_batches()
        release_memory()
    del right
    release_memory()


def from_pieces(
    bundles: Iterable[pa.RecordBatch], prepare: Callable[[Iterator[Columns]], Any]
) -> Any:
    """Apply ``prepare`` to an iterator of per-piece columns, or return None if there are no rows.

    Bundles must be sorted by ``piece``. If that column is absent, they form a single piece.
    """
    pieces = (
        concat_bundles(runs)
        for _, runs in groupby(_split_batches_by_piece(bundles), _get_piece_id)
    )
    first_piece = next(pieces, None)
    return prepare(chain([first_piece], pieces)) if first_piece else None


def _split_batches_by_piece(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the piece ID changes, skipping empty batches."""
    for batch in batches:
        ids = (
            batch["piece"].to_numpy()
            if "piece" in batch.schema.names
            else np.zeros(len(batch))
        )
        for start, end in pairwise([*run_starts(ids), len(batch)]):
            yield batch.slice(start, end - start)


def _get_piece_id(run: pa.RecordBatch) -> int:
    return run["piece"][0].as_py() if "piece" in run.schema.names else 0


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows with the same ``slice`` (the first column) into bundles: rows of list columns."""
    for first_batch in batches:
        chunk, n_bytes = [first_batch], first_batch.nbytes
        while (
            n_bytes < BUNDLE_BYTES and (next_batch := next(batches, None)) is not None
        ):
            chunk.append(next_batch)
            n_bytes += next_batch.nbytes
        rows = pa.concat_batches(chunk)
        slices, *columns = rows.take(stable_argsort(rows["slice"].to_numpy())).columns
        max_bundle_rows = max(1, BYTES_PER_BUNDLE * len(rows) // max(n_bytes, 1))
        starts = np.union1d(
            run_starts(slices.to_numpy()), np.arange(0, len(rows), max_bundle_rows)
        )
        offsets = np.append(starts, len(rows))
        lists = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        yield pa.record_batch([slices.take(starts), *lists], names=rows.column_names)


def unbundle(bundles: pa.Table) -> Columns:
    """Flatten bundles into columns. The input may mix tables, each with its own columns."""
    columns = {}
    for field in bundles.schema:
        if pa.types.is_list(field.type):
            values = pc.list_flatten(bundles[field.name])
            is_matrix = pa.types.is_list(values.type) and len(values)
            columns[field.name] = (
                lists_to_matrix(values) if is_matrix else values.to_numpy()
            )
    return columns


def concat_bundles(batches: Iterable[pa.RecordBatch]) -> Columns:
    """Unbundle and concatenate one table's batches, releasing each to limit peak memory."""
    parts, columns = defaultdict(list), {}
    for batch in batches:
        for name, values in unbundle(pa.table(batch)).items():
            parts[name].append(values.copy())
    for name in list(parts):
        columns[name] = np.concatenate(parts.pop(name))
        release_memory()
    return columns


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one list per row; the inverse of ``lists_to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. ``group_ids`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)), values
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    When a key and its index fit in one integer, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.arange(len(keys))
    for chunk in iter_slices(len(keys)):
        packed[chunk] |= keys[chunk].astype(np.int64) << index_bits
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def iter_slices(length: int) -> Iterator[slice]:
    """Yield consecutive slices that cover an array of the given length."""
    return (
        slice(start, start + SLICE_LENGTH) for start in range(0, length, SLICE_LENGTH)
    )


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique IDs and each input ID's int32 index into them."""
    unique_ids = np.sort(ids)
    unique_ids = unique_ids[run_starts(unique_ids)]
    codes = np.empty(len(ids), np.int32)
    for chunk in iter_slices(len(ids)):
        chunk_unique_ids, inverse = np.unique(ids[chunk], return_inverse=True)
        codes[chunk] = np.searchsorted(unique_ids, chunk_unique_ids)[inverse]
    return unique_ids, codes


def iter_groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices. Labels must be non-negative integers."""
    order = stable_argsort(labels)
    for start, end in pairwise([*run_starts(labels[order]), len(order)]):
        yield labels[order[start]], order[start:end]


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up queries in a sorted, non-empty array and return their indices and a match mask."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def sparse_product(
    row: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    column: np.ndarray,
    width: int,
    terms: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Multiply two sparse matrices in chunks of complete output rows.

    Left entry ``e`` has row index ``row[e]`` (sorted) and is paired with the right entries in
    ``first[e]:last[e]``, whose column indices are in ``column``. ``terms`` takes the indices of the
    paired entries and returns the values to sum. Yields the sorted flat cell indices,
    ``row * width + column``, and their sums.
    """
    counts = last - first
    offsets = np.cumsum(counts) - counts

    def compute_products(start: int, end: int) -> tuple[np.ndarray, list[np.ndarray]]:
        chunk = slice(start, end)
        left_indices = np.repeat(np.arange(start, end), counts[chunk])
        shift = first[chunk] - offsets[chunk] + offsets[start]
        right_indices = np.arange(len(left_indices)) + np.repeat(shift, counts[chunk])
        cells = np.repeat(row[chunk] * width, counts[chunk]) + column[right_indices]
        return cells, terms(left_indices, right_indices)

    starts = run_starts(row)
    for start, end in pairwise(
        [*starts[run_starts(offsets[starts] // CHUNK_PRODUCTS)], len(row)]
    ):
        # A popular item's row has far more products than cells, so aggregate it incrementally.
        steps = start + run_starts(
            (offsets[start:end] - offsets[start]) // (2 * CHUNK_PRODUCTS)
        )
        cell_offset, unique_cells, sums = row[start] * width, None, []
        for step in pairwise([*steps, end]):
            if not counts[slice(*step)].any():
                continue
            cells, values = compute_products(*step)
            cells -= cell_offset
            if unique_cells is not None:
                cells = np.concatenate([unique_cells, cells])
                values = [
                    np.concatenate(pair) for pair in zip(sums, values, strict=True)
                ]
            unique_cells, sums = _sum_by_cell(cells, values)
        if unique_cells is not None:
            yield unique_cells + cell_offset, sums


def _sum_by_cell(
    cells: np.ndarray, terms: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    if cells.max() < 4 * len(cells):
        unique_cells = np.flatnonzero(np.bincount(cells))
        return unique_cells, [np.bincount(cells, term)[unique_cells] for term in terms]
    order = stable_argsort(cells)
    cells = cells[order]
    starts = run_starts(cells)
    return cells[starts], [np.add.reduceat(term[order], starts) for term in terms]
