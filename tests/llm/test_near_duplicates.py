"""Tests that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from kindred.llm import near_duplicates, prefix_join
from kindred.llm.kernels import texts as text_kernels
from kindred.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kindred.operators import skew
from kindred.storage import scratch
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
)
from tests.support import assert_same_rows


def cluster_brute_force(docs, width, threshold_percent):
    shingle_sets = []
    for _, text, *_ in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    groups = [{n} for n in range(len(docs))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min({docs[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (d[0], len(s), gid, len(g))
        for d, s, gid, g in zip(docs, shingle_sets, group_ids, groups, strict=True)
    ]


def make_near_duplicate_clusters(seed):
    """Generate texts through successive small edits, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    vocabulary = [f"w{n}" for n in range(25)] + ["W1", "É", "é"]
    shared_passage = rng.choices(vocabulary, k=60)
    for length in (1, 3, 6, 12, 25, 50, 90, 200):
        cluster = [
            rng.choices(vocabulary, k=length) + shared_passage * (length in (3, 25))
        ]
        for _ in range(45):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 30)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    vocabulary, k=rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 70)])
def test_groups_match_brute_force(numbered, width, percent):
    texts = make_near_duplicate_clusters(seed=width)
    result = near_duplicate_groups(numbered(texts), width, percent)
    assert_same_rows(
        result, cluster_brute_force(list(enumerate(texts)), width, percent)
    )


def test_full_join_alone_matches_brute_force_on_large_data_code_paths(
    numbered, monkeypatch
):
    monkeypatch.setattr(prefix_join, "FIRST_TRIES", 0)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_CELL", 20)
    monkeypatch.setattr(near_duplicates, "BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(text_kernels, "CHUNK_BYTES", 5_000)
    texts = make_near_duplicate_clusters(seed=9)
    result = near_duplicate_groups(numbered(texts), 4, 85)
    assert_same_rows(result, cluster_brute_force(list(enumerate(texts)), 4, 85))


def test_threshold_is_inclusive_and_large_clusters_scale_linearly(
    numbered, monkeypatch
):
    words = [f"w{n}" for n in range(200)]
    cluster = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(600)
    ]
    at_threshold = [" ".join(f"a{n}" for n in range(size)) for size in (17, 20)]
    below_threshold = [" ".join(f"b{n}" for n in range(size)) for size in (16, 19)]
    verify = prefix_join._verified
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return verify(candidates, *args)

    monkeypatch.setattr(prefix_join, "_verified", count_and_verify)
    rows = near_duplicate_groups(
        numbered(at_threshold + below_threshold + cluster), 1, 85
    ).collect()
    assert Counter(row.component_id for row in rows) == {0: 2, 2: 1, 3: 1, 4: 600}
    assert sum(candidate_counts) <= 3 * len(cluster)


def test_prefix_grows_only_while_cost_decreases(table):
    shingle_counts = {1: [50] * 400, 2: [2] * 81 + [10_000] * 319, 3: [50] * 10}
    rows = [
        (node, len(counts), *entry)
        for node, counts in shingle_counts.items()
        for entry in enumerate(counts)
    ]
    shared_shingles = table(
        rows, "node bigint, size bigint, shingle bigint, count bigint"
    )
    prefixes = (
        prefix_join.adaptive_prefixes(shared_shingles, 80)
        .groupBy("node", "matches")
        .count()
    )
    assert_same_rows(prefixes, [(1, 8, 88), (2, 1, 81), (3, 1, 3)])


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        near_duplicate_groups(odd_docs),
        cluster_brute_force(make_edge_case_documents(), 5, 80),
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs).collect()
    expected = [
        row for n, row in enumerate(make_edge_case_documents()) if n not in (4, 5)
    ]
    assert_same_rows([row[:4] for row in deduplicated], expected)
    assert_preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
