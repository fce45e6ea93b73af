"""Tests for the subsequence kernel and the toxicity classifier, using synthetic sentences."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kindred.llm.kernels.subsequences import DECAY, MAX_GAP, LandmarkKernel
from kindred.llm.sampling import labelled_sample
from kindred.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

INSULTS = ("nincompoop", "blockhead", "dimwit")
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(numbered, table):
    rng, sentences = random.Random(0), []
    for n in range(300):
        words = generate_text(n, 8).split()
        if n % 5 == 0:
            words.insert(rng.randrange(8), rng.choice(INSULTS))
        sentences.append(" ".join(words))
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (5, 1),
    ]
    return fit_toxicity(numbered(sentences), table(labels, LABELS_SCHEMA))


def test_kernel_matches_reference_implementation():
    def vectorize(term):
        padded, weights = f" {term} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_GAP:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    terms = np.array(
        ["a", "aaaa", "banana", "bxanana", "ananas", "éß😀x", "abcdefghijklmnop"]
    )
    expected = [
        [
            sum(w * vectorize(b).get(key, 0) for key, w in vectorize(a).items()) ** 2
            for b in terms[1:]
        ]
        for a in terms
    ]
    actual = LandmarkKernel(terms[1:]).project(terms, np.eye(len(terms) - 1))
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_detects_obfuscated_insults_anywhere_in_text(model, numbered):
    obfuscated = [
        "DIMWIT!",
        "d i m w i t",
        "d.i.m.w.i.t",
        "block-head",
        "nincomxpoop",
        "blo0ckhead",
    ]
    obfuscated += ["dimmwit", "kale,blockhead"]
    toxic = [
        f"{generate_text(n, 20)} {word} {generate_text(n, 5)}"
        for n, word in enumerate(obfuscated, 1000)
    ]
    toxic.append(f"{generate_text(7, 100_000)} dimwit")
    clean = [generate_text(n, 200) for n in range(2000, 2050)]
    scored = score_toxicity(numbered(toxic + clean), model)
    assert "Exchange" not in get_physical_plan(scored)
    flagged_ids = {
        row.doc_id for row in scored.collect() if row.toxicity >= TOXICITY_THRESHOLD
    }
    assert flagged_ids == set(range(len(toxic)))
    assert {
        row.text for row in drop_toxic(numbered(toxic + clean), model).collect()
    } == set(clean)


def test_scores_edge_case_rows_and_empty_input(model, odd_docs, no_docs):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.toxicity < 0.5 for row in rows
    )
    assert len({row.toxicity for row in rows if not row.text}) == 1
    assert_preserves_conflicting_columns(rows, "Toxicity")
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (1, 0), (2, 0)]], ids=["none", "one class"]
)
def test_flags_nothing_when_training_data_lacks_a_class(odd_docs, table, labels):
    scored = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, table(labels, LABELS_SCHEMA))
    )
    assert {row.toxicity for row in scored.collect()} == {0.5}


def test_sample_respects_row_and_size_limits_per_label(numbered, table):
    docs = numbered(["x" * (100 if n % 2 else 1) for n in range(400)])
    sample = labelled_sample(
        docs, table([(n, n % 2) for n in range(400)], LABELS_SCHEMA), 30, 1050
    )
    assert Counter(sample) == {(0, "x"): 30, (1, "x" * 100): 10}
