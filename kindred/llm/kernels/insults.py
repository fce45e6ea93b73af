"""A subsequence-kernel SVM that scores a sentence by its most toxic term.

Labels are per sentence, so this is multiple-instance learning (Andrews et al., 2002): every term in
a clean sentence must be classified as clean, and one term in a toxic sentence (the witness) as
toxic. The kernel uses a Nystroem approximation with a few hundred landmark terms.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.kernels.arrays import run_starts
from kindred.llm.kernels.linear import fit_svm, sigmoid
from kindred.llm.kernels.memory import release_memory
from kindred.llm.kernels.subsequences import (
    LandmarkKernel,
    to_fixed_width_strings,
    split_terms,
)
from kindred.llm.kernels.texts import iter_text_chunks

TRAINING_PASSES = 3
# Number of highest-margin clean terms added to the training set in each pass.
N_HARD_NEGATIVES = 1500
SVM_COST = 10.0
# Augment the training set with this many misspelled witnesses, generated by character insertion.
N_MISSPELLINGS = 1500
MISSPELLING_COST = 0.5
# A text's features are its top term margins, clipped below at MARGIN_FLOOR.
N_TOP_TERMS = 3
MARGIN_FLOOR = -1.0
# Maximum number of term margins cached per task.
TERM_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class TermClassifier:
    """Fitted SVM, where a term's margin is ``kernel_values @ coefficients + bias``."""

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float


class TextScorer:
    """Score texts by classifying every term and applying ``calibration`` to the top margins."""

    def __init__(self, model: TermClassifier, calibration: np.ndarray | None = None):
        self._machine = model
        self._calibration = calibration
        self._kernel = LandmarkKernel(model.landmarks)
        self._known = pa.array([], pa.string())
        self._known_margins = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        logits = self.describe(texts) @ self._calibration[:-1] + self._calibration[-1]
        return pa.array(sigmoid(logits))

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: top margins capped at 1, and ``clip(max_margin - 1, 0, 1)``."""
        terms = split_terms(texts)
        margins = self.margins(terms.vocabulary)[terms.word]
        text_idx = terms.text[margins > MARGIN_FLOOR]
        margins = margins[margins > MARGIN_FLOOR]
        order = np.lexsort([-margins, text_idx])
        text_idx = text_idx[order]
        margins = margins[order]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_margins = np.full((len(texts), N_TOP_TERMS), MARGIN_FLOOR)
        is_top = rank < N_TOP_TERMS
        top_margins[text_idx[is_top], rank[is_top]] = margins[is_top]
        return np.column_stack(
            [np.minimum(top_margins, 1), np.clip(top_margins[:, 0] - 1, 0, 1)]
        )

    def margins(self, terms: pa.Array) -> np.ndarray:
        """Return the margins of the given distinct terms, reusing cached values."""
        indices = pc.index_in(terms, self._known).fill_null(-1).to_numpy().copy()
        misses = terms.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        computed = self._kernel.project(
            to_fixed_width_strings(misses), self._machine.coefficients
        )
        margins = np.concatenate([self._known_margins, computed + self._machine.bias])
        if len(margins) <= TERM_CACHE_SIZE:
            self._known, self._known_margins = (
                pa.concat_arrays([self._known, misses]),
                margins,
            )
        return margins[indices]


def fit_sentences(
    clean: pa.Array, toxic: pa.Array, initial_witnesses: pa.Array, n_landmarks: int
) -> TermClassifier:
    """Fit on clean and toxic sentences, starting from a candidate witness per toxic sentence."""
    clean_terms, counts = _count_terms(clean)
    toxic_terms = split_terms(toxic)
    seed_terms = split_terms(initial_witnesses)
    release_memory()
    witnesses = to_fixed_width_strings(seed_terms.vocabulary)[seed_terms.word]
    if not len(witnesses) or not len(clean_terms):
        return TermClassifier(np.array(["_"]), np.zeros(1), MARGIN_FLOOR)

    rng = np.random.default_rng(0)
    negative_idx = rng.permutation(len(clean_terms))[:N_HARD_NEGATIVES]
    model = _fit_terms(
        witnesses, clean_terms[negative_idx], counts[negative_idx], n_landmarks, rng
    )
    for _ in range(TRAINING_PASSES - 1):
        margins = LandmarkKernel(model.landmarks).project(
            clean_terms, model.coefficients
        )
        negative_idx = np.union1d(negative_idx, np.argsort(-margins)[:N_HARD_NEGATIVES])
        negative_idx = negative_idx[np.argsort(-margins[negative_idx])]
        margins = TextScorer(model).margins(toxic_terms.vocabulary)
        order = np.lexsort([-margins[toxic_terms.word], toxic_terms.text])
        witness_idx = toxic_terms.word[order[run_starts(toxic_terms.text[order])]]
        witnesses = to_fixed_width_strings(toxic_terms.vocabulary)[witness_idx]
        model = _fit_terms(
            witnesses, clean_terms[negative_idx], counts[negative_idx], n_landmarks, rng
        )
    return model


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter()
    for terms in (split_terms(texts[chunk]) for chunk in iter_text_chunks(texts)):
        term_idx, chunk_counts = np.unique(terms.word, return_counts=True)
        chunk_terms = terms.vocabulary.take(term_idx).to_pylist()
        counts.update(dict(zip(chunk_terms, chunk_counts.tolist(), strict=True)))
    return np.array(list(counts), str), np.array(list(counts.values()))


def _fit_terms(
    witnesses: np.ndarray,
    clean: np.ndarray,
    clean_counts: np.ndarray,
    n_landmarks: int,
    rng: np.random.Generator,
) -> TermClassifier:
    """Fit the SVM, using the most frequent witnesses and the first clean terms as landmarks."""
    toxic, counts = np.unique(witnesses, return_counts=True)
    toxic_landmarks = toxic[
        np.argsort(-counts, kind="stable")[: (n_landmarks + 1) // 2]
    ]
    landmarks = np.concatenate(
        [toxic_landmarks, clean[: n_landmarks - len(toxic_landmarks)]]
    )
    kernel = LandmarkKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.project(landmarks, np.eye(len(landmarks)))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    alphabet = sorted(set("".join(landmarks)))
    sampled_witnesses = rng.choice(witnesses, N_MISSPELLINGS)
    misspellings = [_misspell(term, alphabet, rng) for term in sampled_witnesses]
    examples = np.concatenate([toxic, misspellings, clean])
    costs = [
        SVM_COST * np.sqrt(counts),
        [MISSPELLING_COST] * N_MISSPELLINGS,
        SVM_COST * np.sqrt(clean_counts),
    ]
    labels = np.arange(len(examples)) < len(toxic) + N_MISSPELLINGS
    weights = fit_svm(
        kernel.project(examples, whitening), labels, np.concatenate(costs)
    )
    return TermClassifier(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _misspell(term: str, alphabet: list[str], rng: np.random.Generator) -> str:
    """Misspell a term by repeating one of its characters or inserting a random one."""
    pos = rng.integers(1, max(len(term), 2))
    should_repeat = rng.random() < 0.25
    insertion = (
        term[pos - 1] * rng.integers(1, 3) if should_repeat else rng.choice(alphabet)
    )
    return term[:pos] + insertion + term[pos:]
