"""Compressed sparse row (CSR) representation of one side of a tile."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from kindred.kernels.arrays import Columns, factorize_ids, stable_argsort
from kindred.kernels.memory import release_memory


class SparseRows:
    """A CSR matrix built from pieces of complete rows. Only one piece at a time holds 64-bit ids.

    Row ``r`` has the id ``row_ids[r]`` and the entries ``bounds[r]:bounds[r + 1]``, sorted by
    column. Each entry stores its values and its column as an index into ``column_ids``.
    """

    def __init__(self, pieces: Iterable[Columns], row_key: str, column_key: str):
        """Modify the pieces in place so that each array is freed once it has been converted."""
        self.pieces, piece_metadata = [], []
        for piece in pieces:
            piece_metadata.append(_sort_by_row(piece, row_key, column_key))
            self.pieces.append(piece)
            release_memory()
        row_ids, lengths, column_ids = zip(*piece_metadata, strict=True)
        self.row_ids = np.concatenate(row_ids)
        self.bounds = np.concatenate([[0], *lengths]).cumsum()
        self.column_ids = np.unique(np.concatenate(column_ids))
        index_dtype = np.min_scalar_type(len(self.column_ids))
        for piece, ids in zip(self.pieces, column_ids, strict=True):
            piece[column_key] = np.searchsorted(self.column_ids, ids).astype(
                index_dtype
            )[piece[column_key]]

    def pop(self, name: str) -> np.ndarray:
        """Remove and concatenate the named array of every piece, freeing each once it is copied."""
        dtype = np.result_type(*{piece[name].dtype for piece in self.pieces})
        combined = np.empty(self.bounds[-1], dtype)
        end = 0
        for piece in self.pieces:
            start, end = end, end + len(piece[name])
            combined[start:end] = piece.pop(name)
            release_memory()
        return combined


def _sort_by_row(
    entries: Columns, row_key: str, column_key: str
) -> tuple[np.ndarray, ...]:
    """Sort the entries by row and column, one array at a time, and encode column ids as indices.

    Returns the row ids, row lengths and column ids.
    """
    column_ids, entries[column_key] = factorize_ids(entries[column_key])
    row_ids, sort_key = factorize_ids(entries.pop(row_key))
    sort_key = sort_key.astype(np.int64)
    lengths = np.bincount(sort_key, minlength=len(row_ids))
    sort_key *= len(column_ids)
    sort_key += entries[column_key]
    order = stable_argsort(sort_key)
    del sort_key
    for name in entries:
        entries[name] = entries[name][order]
    return row_ids, lengths, column_ids
