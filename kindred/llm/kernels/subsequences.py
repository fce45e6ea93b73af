"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between terms and landmarks.

The kernel is normalised and then squared so that weak similarities don't accumulate.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.kernels.arrays import iter_groups
from kindred.llm.kernels.texts import TokenizedTexts, split_words

# Subsequences have three characters and skip up to MAX_GAP; each skip multiplies a weight by DECAY.
MAX_GAP = 3
DECAY = 0.8
FEATURE_BITS = 22
# Longer words are split into overlapping terms of at most this length.
MAX_TERM_CHARS = 16
TERMS_PER_BLOCK = 256

GAP_WEIGHTS = (DECAY ** np.arange(MAX_GAP + 1)).astype(np.float32)
# Odd multipliers used to hash the first, second and third character of a subsequence.
HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")


class LandmarkKernel:
    """Evaluates the kernel using an inverted index from hashed subsequences to landmarks."""

    def __init__(self, landmarks: np.ndarray):
        blocks = [
            (indices[term_idx], *rest) for indices, term_idx, *rest in _embed(landmarks)
        ]
        landmark_idx, features, values = map(np.concatenate, zip(*blocks, strict=True))
        order = np.argsort(features)
        self._landmark = landmark_idx[order]
        self._weight = values[order]
        self._size = len(landmarks)
        self._count = np.bincount(features, minlength=1 << FEATURE_BITS).astype(
            np.int16
        )
        self._end = np.cumsum(self._count, dtype=np.int32)

    def project(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the term-by-landmark kernel matrix multiplied by ``weights``."""
        projections = np.zeros((len(terms), *weights.shape[1:]), np.float32)
        weights = weights.astype(np.float32)
        for indices, term_idx, features, values in _embed(terms):
            counts = self._count.take(features)
            matched = np.flatnonzero(counts)
            counts = counts.take(matched).astype(np.intp)
            posting_idx = np.repeat(
                self._end.take(features.take(matched)) - np.cumsum(counts), counts
            )
            posting_idx += np.arange(len(posting_idx))
            flat_idx = np.repeat(term_idx.take(matched) * self._size, counts)
            flat_idx += self._landmark.take(posting_idx)
            products = np.repeat(values.take(matched), counts)
            products *= self._weight.take(posting_idx)
            cosines = np.zeros(len(indices) * self._size, np.float32)
            np.add.at(cosines, flat_idx, products)
            projections[indices] = (
                np.square(cosines).reshape(len(indices), -1) @ weights
            )
        return projections


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-cased terms, in no particular order.

    A word with internal punctuation yields both its parts and their concatenation. A run of three
    or more single-character words also yields the word that they spell.
    """
    words = split_words(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    lengths = pc.utf8_length(trimmed).to_numpy()
    is_simple = pc.utf8_is_alnum(trimmed).to_numpy(zero_copy_only=False) & (
        lengths <= MAX_TERM_CHARS
    )
    is_simple = is_simple[words.word]
    lengths = lengths[words.word]

    complex_idx = np.flatnonzero(~is_simple & (lengths > 0))
    tokens = list(
        zip(
            words.text[complex_idx],
            trimmed.take(words.word[complex_idx]).to_pylist(),
            strict=True,
        )
    )
    is_char_pair = (
        (lengths[1:] == 1) & (lengths[:-1] == 1) & (words.text[1:] == words.text[:-1])
    )
    runs = np.flatnonzero(np.diff(is_char_pair, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, last in runs[runs[:, 1] - runs[:, 0] > 1]:
        letters = (
            trimmed[word_idx].as_py() for word_idx in words.word[first : last + 1]
        )
        tokens.append((words.text[first], "".join(letters)))
    variants = [
        (text_idx, term)
        for text_idx, token in tokens
        for term in _token_variants(token)
    ]

    all_terms = pa.concat_arrays(
        [trimmed, pa.array([term for _, term in variants], trimmed.type)]
    )
    encoded = all_terms.dictionary_encode()
    term_idx = np.concatenate(
        [words.word[is_simple], np.arange(len(trimmed), len(all_terms))]
    )
    return TokenizedTexts(
        np.concatenate(
            [words.text[is_simple], np.int32([text_idx for text_idx, _ in variants])]
        ),
        encoded.indices.to_numpy()[term_idx],
        encoded.dictionary.cast(pa.string()),
    )


def to_fixed_width_strings(terms: pa.Array) -> np.ndarray:
    """Convert terms to the fixed-width NumPy strings that the kernel expects."""
    return terms.to_numpy(zero_copy_only=False).astype(f"U{MAX_TERM_CHARS}")


def _token_variants(token: str) -> Iterator[str]:
    parts = ALPHANUMERIC_PATTERN.findall(token)
    stride = MAX_TERM_CHARS // 2
    for word in dict.fromkeys([*parts, "".join(parts)]) if parts else ():
        for start in range(0, max(len(word) - stride, 1), stride):
            yield word[start : start + MAX_TERM_CHARS]


def _embed(
    terms: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and sparse (COO) unit vectors of each block of equal-length terms."""
    code_points = terms.view(np.uint32).reshape(len(terms), terms.itemsize // 4)
    for length, group_indices in iter_groups(np.strings.str_len(terms)):
        positions, gaps = _subsequences(length + 2)
        for start in range(0, len(group_indices) if length else 0, TERMS_PER_BLOCK):
            indices = group_indices[start : start + TERMS_PER_BLOCK]
            # Pad both ends with a space so that subsequences capture term boundaries.
            padded = np.full((len(indices), length + 2), ord(" "), np.uint32)
            padded[:, 1:-1] = code_points[indices, :length]
            hashes = np.zeros((len(indices), len(gaps)), np.uint32)
            for multiplier, char_idx in zip(
                np.uint32(HASH_MULTIPLIERS), positions, strict=True
            ):
                mixed = padded * multiplier
                hashes += ((mixed ^ mixed >> 15) * multiplier).take(char_idx, axis=1)
            entries = np.sort(hashes >> (32 - FEATURE_BITS) << 8 | gaps, axis=1).ravel()
            features = entries >> 8
            is_first = np.diff(features, prepend=np.uint32(0)) != 0
            is_first[:: len(gaps)] = True
            first_idx = np.flatnonzero(is_first)
            values = np.bincount(
                np.cumsum(is_first) - 1, GAP_WEIGHTS.take(entries & 255)
            )
            term_idx = first_idx // len(gaps)
            values /= np.sqrt(np.bincount(term_idx, values * values))[term_idx]
            yield indices, term_idx, features[first_idx].astype(np.intp), values.astype(
                np.float32
            )


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each subsequence's three character positions and number of skipped characters."""
    positions = [
        p for p in combinations(range(length), 3) if p[2] - p[0] - 2 <= MAX_GAP
    ]
    positions = np.array(positions, np.intp).reshape(-1, 3).T
    return positions, (positions[2] - positions[0] - 2).astype(np.uint32)
