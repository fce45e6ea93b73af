"""Match word n-grams from benchmark items against texts with a single Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa

# Words consist of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Translation table for UTF-8 bytes: lower-cases A-Z and maps word separators to spaces.
NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


class WindowScanner:
    """Finds the word n-grams of all benchmark items in a single pass over each text."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = _tokenize(text.encode())
            width = min(window_words, len(words))
            for start in range(len(words) - width + 1 if words else 0):
                ids_by_ngram[_to_search_string(words[start : start + width])].add(
                    item_id
                )
        self._widths = np.array([ngram.count(" ") - 1 for ngram in ids_by_ngram])
        self._item_ids = [tuple(ids - {None}) for ids in ids_by_ngram.values()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(ids_by_ngram):
            self._automaton.add_word(ngram, ngram_id)
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array([self._scan(text) for text in encoded], FINDINGS_TYPE)

    def _scan(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        words = _tokenize(text)
        matches = (
            list(self._automaton.iter(_to_search_string(words)))
            if self._item_ids
            else []
        )
        if not matches:
            return len(words), [], []
        end_offsets, ngram_ids = np.array(matches).T
        end_words = (
            np.searchsorted(np.cumsum([len(word) + 1 for word in words]), end_offsets)
            + 1
        )
        start_counts = np.bincount(
            end_words - self._widths[ngram_ids], minlength=len(words) + 1
        )
        is_matched = (
            np.cumsum(start_counts - np.bincount(end_words, minlength=len(words) + 1))
            > 0
        )
        runs = (
            np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).tolist()
        )
        word_spans = [
            word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        spans = [
            (first, end, word_spans[first][0], word_spans[end - 1][1])
            for first, end in runs
        ]
        item_ids = {
            item_id
            for ngram_id in set(ngram_ids.tolist())
            for item_id in self._item_ids[ngram_id]
        }
        return len(words), spans, sorted(item_ids)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(NORMALISATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
