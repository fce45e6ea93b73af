"""Tests for I-Match fingerprints: the lexicon's IDF band, signature equality and similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kindred.llm.fingerprints import (
    SLICE_SHIFT,
    SLICES,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from kindred.operators import skew
from kindred.storage import scratch
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    assert_no_python_udfs,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("broadcast_rows", [10**6, 0], ids=["broadcast", "salted"])
def test_signatures_match_iff_term_sets_match(
    numbered, table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(skew, "ROWS_PER_CELL", 20)
    rng = random.Random(0)
    mid_idf_terms = [f"é{n}" for n in range(10)]
    texts = [
        ", ".join(["THE", f"own{n}", *rng.choices(mid_idf_terms, k=3)]).title()
        for n in range(80)
    ]
    terms = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for doc_terms in terms for term in doc_terms)
    lexicon = build_lexicon(
        numbered(texts), idf_band=(0.5, 3.0), shares=(1, 0.7, 0.7, 0.3)
    )

    vocabulary = table([(term,) for term in doc_freqs], "word string")
    vocabulary = vocabulary.withColumn("term", F.xxhash64("word"))
    codes = dict(
        vocabulary.join(lexicon.terms.rows, "term").select("word", "code").collect()
    )
    assert set(codes) == {
        t for t, n in doc_freqs.items() if 0.5 <= math.log(80 / n) <= 3
    }
    subsets = [
        {term for term, code in codes.items() if code >> bit & 1} for bit in range(4)
    ]
    assert subsets[0] == set(mid_idf_terms) and subsets[1] != subsets[2]
    subsets += [
        {t for t, code in codes.items() if code >> SLICE_SHIFT == n}
        for n in range(SLICES)
    ]

    fingerprints = fingerprint_documents(numbered(texts), lexicon)
    assert_no_python_udfs(fingerprints)
    signatures = [row.fingerprint.split(":") for row in sorted(fingerprints.collect())]
    for i, j in combinations(range(len(texts)), 2):
        for subset, left, right in zip(
            subsets, signatures[i], signatures[j], strict=True
        ):
            assert (left == right) == (terms[i] & subset == terms[j] & subset)


def test_similarity_decreases_as_texts_diverge(numbered):
    lexicon = build_lexicon(numbered([generate_text(n, 300) for n in range(200)]))
    words = generate_text(0, 300).split()
    others = generate_text(1, 300).split()
    variants = [
        [*reversed(words), "typo", "ba"],
        words[:-5],
        words[:200] + others[:100],
        others,
    ]
    fingerprints = fingerprint_documents(
        numbered(list(map(" ".join, [words, *variants]))), lexicon
    )
    original = F.lit(fingerprints.filter("doc_id = 0").first().fingerprint)
    scores = fingerprints.select(
        "doc_id", fingerprint_similarity(F.col("fingerprint"), original)
    )
    _, reordered, trimmed, spliced, unrelated = (
        score for _, score in sorted(scores.collect())
    )
    assert 1 == reordered > trimmed > spliced > unrelated == 0


@pytest.mark.parametrize("n_words", [20, 200, 1_000])
def test_half_overlapping_texts_are_similar_at_any_length(numbered, n_words):
    step = n_words // 2
    texts = [
        " ".join(f"w{n * step + word}" for word in range(n_words)) for n in range(101)
    ]
    fingerprints = fingerprint_documents(
        numbered(texts), build_lexicon(numbered(texts))
    )
    next_docs = fingerprints.selectExpr(
        "doc_id - 1 AS doc_id", "fingerprint AS following"
    )
    score = fingerprint_similarity(F.col("fingerprint"), F.col("following"))
    assert (
        fingerprints.join(next_docs, "doc_id")
        .filter((score > 0) & (score < 0.5))
        .count()
        >= 90
    )


def compute_similarity_to_first(docs):
    fingerprints = fingerprint_documents(docs, build_lexicon(docs))
    first = F.lit(fingerprints.filter("doc_id = 0").first().fingerprint)
    scores = fingerprints.select(
        "doc_id", fingerprint_similarity(F.col("fingerprint"), first)
    )
    return [score for _, score in sorted(scores.collect())]


def make_near_duplicates(words):
    # Synthetic test data: each copy has a different word replaced.
    return [
        " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(len(words))
    ]


def test_near_duplicates_stay_similar_when_a_third_of_corpus(numbered):
    words = generate_text(0, 100).split()
    others = [generate_text(n, 100) for n in range(1, 201)]
    spliced = " ".join(words[:50] + others[0].split()[:50])
    texts = [" ".join(words), spliced, *make_near_duplicates(words), *others]
    _, spliced_score, *scores = compute_similarity_to_first(numbered(texts))
    assert min(scores[:100]) > 0.6 > spliced_score > max(scores[100:])


def test_near_duplicates_with_only_common_terms_stay_similar(numbered):
    words = [f"common{n}" for n in range(100)]
    others = [" ".join([*words[n % 2 :: 2], generate_text(n, 100)]) for n in range(200)]
    _, *scores = compute_similarity_to_first(
        numbered([" ".join(words), *make_near_duplicates(words), *others])
    )
    assert all(0.5 < score < 1 for score in scores[:100]) and max(scores[100:]) == 0


@pytest.mark.parametrize("n_slices", [0, 1, 5])
def test_terms_beyond_the_last_slice_add_no_signature(numbered, n_slices):
    docs = numbered([generate_text(n, n) for n in range(60)])
    fingerprints = fingerprint_documents(
        docs, build_lexicon(docs, shares=(1, 0.5), n_slices=n_slices)
    )
    assert {len(row.fingerprint.split(":")) for row in fingerprints.collect()} == {
        2 + n_slices
    }


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = fingerprint_documents(
        odd_docs, build_lexicon(odd_docs, idf_band=(0.5, 2))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert sorted(Counter(row.fingerprint for row in rows).values()) == [
        1,
        1,
        1,
        1,
        1,
        3,
        5,
    ]
    assert_preserves_conflicting_columns(rows)
    assert fingerprint_documents(no_docs, build_lexicon(no_docs)).collect() == []
