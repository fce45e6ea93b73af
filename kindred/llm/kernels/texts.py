"""Chunking and tokenization of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.kernels.arrays import run_starts

# Target number of bytes processed at a time, regardless of batch size.
CHUNK_BYTES = 2 << 20
# Overhead added to each row's size so that row indices within a chunk fit in 15 bits.
ROW_BYTES = 128


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens stored as parallel arrays of text indices and vocabulary indices."""

    text: np.ndarray
    word: np.ndarray
    vocabulary: pa.Array


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``CHUNK_BYTES``, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving word order. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
    )
    is_nonempty = word_idx != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        text_idx[is_nonempty], word_idx[is_nonempty], encoded.dictionary
    )
