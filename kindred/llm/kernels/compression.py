"""Measure the compressed size of texts under multiple zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from kindred.kernels.arrays import matrix_to_lists

LEVEL = 7
# Compress in blocks of this size; otherwise a long text would act as its own dictionary.
BLOCK_BYTES = 4096
# zstandard stores a block raw unless compression saves several bytes, so short texts would tie
# across dictionaries. This padding forces compression and costs the same under each dictionary.
PADDING = bytes(64)
# Translation table for UTF-8 bytes that maps every non-letter ASCII character to a space.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256))


def extract_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's lower-cased words, dropping language-neutral ASCII non-letters."""
    encoded = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    return (text.translate(LETTERS_ONLY).split() for text in encoded)


class CompressedSizes:
    """Compute the compressed size of each normalised text under each raw-content dictionary."""

    def __init__(self, contents: Sequence[bytes]):
        self._compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=LEVEL)
            self._compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = [b" ".join([b"", *words, b""]) for words in extract_words(texts)]
        sizes = np.zeros((len(normalised), len(self._compressors)), np.int64)
        for column, compressor in enumerate(self._compressors):
            sizes[:, column] = [
                sum(
                    len(
                        compressor.compress(text[start : start + BLOCK_BYTES] + PADDING)
                    )
                    for start in range(0, len(text), BLOCK_BYTES)
                )
                for text in normalised
            ]
        return matrix_to_lists(sizes)
