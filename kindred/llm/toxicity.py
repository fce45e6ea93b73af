"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

The kernel compares words by their common character subsequences, allowing gaps, so an insult is
still detected when characters are inserted or it is spelled out letter by letter. The SVM is fitted
on labelled sentences from a bounded sample. Every word of every text is then scored in a single
pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.columns import apply_text_udf
from kindred.llm.kernels.insults import (
    N_TOP_TERMS,
    TermClassifier,
    TextScorer,
    fit_sentences,
)
from kindred.llm.kernels.linear import calibrate
from kindred.llm.kernels.memory import release_memory
from kindred.llm.kernels.subsequences import ALPHANUMERIC_PATTERN
from kindred.llm.kernels.texts import iter_text_chunks
from kindred.llm.sampling import labelled_sample

TOXICITY_THRESHOLD = 0.7
N_LANDMARKS = 384
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 8 << 20

SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")
# A word is a toxicity cue if it, or a prefix of one of these lengths, is at least CUE_LIFT times
# as frequent in toxic documents as in clean ones.
STEM_LENGTHS = (4, 5, 6, 7)
CUE_LIFT = 15
# Calibration uses the most toxic term's margin at full scale. The other features are scaled down
# so that they contribute only when informative.
MARGIN_SCALES = np.array([1.0] + [0.02] * N_TOP_TERMS)


@dataclass(frozen=True)
class ToxicityModel:
    """A term classifier and the calibration weights that map a text's top margins to log-odds."""

    machine: TermClassifier
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``sample_rows`` texts and ``sample_bytes`` bytes per class.

    ``labels`` has ``doc_id, label`` (1 for toxic). Texts may be single sentences or documents.
    Every sentence in a clean document is labelled clean. In a toxic document, sentences containing
    a cue word are labelled toxic and the rest are excluded.

    Null ids, texts and labels are ignored, as are ids with conflicting labels. Duplicates and
    near-duplicates count once. If either class has no examples, the model scores every text 0.5.
    """
    labels = labels.select("doc_id", F.col("label").cast("boolean").alias("label"))
    model = _fit_sample(
        labelled_sample(docs, labels, sample_rows, sample_bytes), n_landmarks
    )
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the text is toxic.

    The score depends only on the full, untruncated text, so identical texts and duplicate rows get
    the same score. Null and empty texts score the same as texts with no potentially toxic words.
    Empty input produces empty output.
    """
    return docs.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_toxicity_score(model) < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return apply_text_udf(
        partial(TextScorer, model.machine, model.calibration), "double"
    )


def _fit_sample(sample: list[tuple[bool, str]], n_landmarks: int) -> ToxicityModel:
    clean, toxic = (
        _deduplicate_sentences([text for y, text in sample if y == label])
        for label in (0, 1)
    )
    sentence_cues = _find_sentence_cues(clean, toxic)
    inputs = (
        [sentence for doc in clean for sentence in doc],
        list(sentence_cues),
        list(sentence_cues.values()),
    )
    classifier = fit_sentences(
        *(pa.array(texts, pa.string()) for texts in inputs), n_landmarks
    )
    if not clean or not sentence_cues:
        return ToxicityModel(classifier, np.zeros(len(MARGIN_SCALES) + 1))

    scorer = TextScorer(classifier)
    texts = pa.array(["\n".join(doc) for doc in clean + toxic])
    margins = np.concatenate(
        [scorer.describe(texts[chunk]) for chunk in iter_text_chunks(texts)]
    )
    weights = calibrate(margins * MARGIN_SCALES, np.arange(len(texts)) >= len(clean))
    return ToxicityModel(classifier, weights * np.append(MARGIN_SCALES, 1))


def _deduplicate_sentences(texts: Sequence[str]) -> list[list[str]]:
    """Return each text's previously unseen sentences, dropping texts that are mostly duplicated."""
    seen, documents = {""}, []
    for text in texts:
        sentences = dict.fromkeys(SENTENCE_END.split(text))
        unseen = [sentence for sentence in sentences if sentence not in seen]
        seen.update(unseen)
        if 2 * sum(map(len, unseen)) > sum(map(len, sentences)):
            documents.append(unseen)
    return documents


def _find_sentence_cues(
    clean: list[list[str]], toxic: list[list[str]]
) -> dict[str, str]:
    """Map each toxic sentence to its highest-scoring cue word.

    In single-sentence documents, any positive score is accepted regardless of the threshold.
    """
    scores = _word_log_likelihood_ratios(_word_counts(clean), _word_counts(toxic))
    # The first bound corrects for multiple comparisons: few words should exceed it by chance.
    threshold = min(math.log(len(scores) + 1), 0.75 * max(scores.values(), default=0))
    sentence_cues = {}
    for sentences in toxic:
        for sentence in sentences:
            cue = max(
                ALPHANUMERIC_PATTERN.findall(sentence.lower()),
                key=scores.get,
                default=None,
            )
            if cue and (
                scores[cue] > threshold or len(sentences) == 1 and scores[cue] > 0
            ):
                sentence_cues[sentence] = cue
    return sentence_cues


def _word_counts(documents: list[list[str]]) -> Counter:
    counts = Counter()
    for sentences in documents:
        counts.update(
            {
                word
                for text in sentences
                for word in ALPHANUMERIC_PATTERN.findall(text.lower())
            }
        )
    return counts


def _word_log_likelihood_ratios(
    clean_counts: Counter, toxic_counts: Counter
) -> dict[str, float]:
    """Score each word in toxic documents by the highest log-likelihood ratio of the word or its stems."""
    scores = dict.fromkeys(toxic_counts, 0.0)
    if not clean_counts or not toxic_counts:
        return scores
    toxic_rate = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    for length in (*STEM_LENGTHS, None):
        toxic_stems, clean_stems = Counter(), Counter()
        for stem_counts, word_counts in (
            (toxic_stems, toxic_counts),
            (clean_stems, clean_counts),
        ):
            for word, count in word_counts.items():
                stem_counts[word[:length]] += count
        for word in toxic_counts:
            n_toxic = toxic_stems[word[:length]]
            n_clean = clean_stems[word[:length]]
            if n_toxic * (1 - toxic_rate) >= CUE_LIFT * n_clean * toxic_rate:
                ratio = n_toxic * math.log(n_toxic / (n_toxic + n_clean) / toxic_rate)
                ratio += n_clean and n_clean * math.log(
                    n_clean / (n_toxic + n_clean) / (1 - toxic_rate)
                )
                scores[word] = max(scores[word], ratio)
    return scores
