"""Word-level and character-level features for text quality scoring."""

from __future__ import annotations

import operator
import string

import numpy as np
import pyarrow as pa
import zstandard

from kindred.kernels.arrays import matrix_to_lists

# The fraction of bytes in each class is a feature: uppercase letters, lowercase letters, digits,
# non-ASCII bytes, symbols that are rare in prose, and each individual punctuation mark.
BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    rb"#$%&*+<=>@[\]^_`{|}~",
    *(char.encode() for char in string.punctuation),
)
N_WORD_FEATURES = 6


class ContentFeatures:
    """Compute a float feature vector for each text. Null text is treated as empty."""

    def __init__(self):
        self._kinds = np.array(
            [[b in kind for kind in BYTE_KINDS] for b in range(256)], float
        )
        self._compressor = zstandard.ZstdCompressor(level=1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        counts = np.array(
            [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
        )
        fractions = (
            counts @ self._kinds / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        features = np.column_stack(
            [np.sqrt(fractions), [self._of_words(text) for text in encoded]]
        )
        return matrix_to_lists(features.astype(np.float32))

    def _of_words(self, text: bytes) -> tuple[float, ...]:
        if not (words := text.split()):
            return (0.0,) * N_WORD_FEATURES
        n_distinct = len(set(words))
        return (
            n_distinct / len(words),
            np.log1p(n_distinct) / np.log1p(len(words)),
            n_distinct**-0.5,
            sum(map(operator.eq, words, words[1:])) / len(words),
            np.log(len(text) / len(words)),
            min(len(self._compressor.compress(text)) / len(text), 1.0),
        )
