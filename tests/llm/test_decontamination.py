"""Tests of the matching automaton against brute-force n-gram search. Questions are synthetic."""

import random
import re

import pytest

from kindred.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(text, items, ngram_size):
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        width = min(ngram_size, len(item := tokenize(item)))
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in ngrams:
                hits.update(range(start, start + width))
                matched_ids.add(item_id)
    spans = [
        (n, min(set(range(n, len(words) + 1)) - hits))
        for n in sorted(hits)
        if n - 1 not in hits
    ]
    return len(words), len(hits), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 150], ids=["one pass", "several passes"]
)
def test_overlaps_match_brute_force(numbered, table, automaton_bytes):
    rng = random.Random(4)

    def make_random_text(n_words):
        words = rng.choices(["a", "A", "ab", "b", "É", "é", "😀1", "x y"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ", ", "\n\x00"]) for word in words)

    items = [(n, make_random_text(rng.randint(2, 9))) for n in range(14)]
    items += [
        items[0],
        (99, items[1][1]),
        (None, make_random_text(3)),
        (20, None),
        (21, "?!"),
    ]
    texts = [make_random_text(rng.randint(0, 60)) for _ in range(150)]
    result = find_contamination(
        numbered(texts), table(items, ITEMS_SCHEMA), ["text"], 4, automaton_bytes
    )
    rows = result.collect()
    assert 30 < sum(row.n_hit > 0 for row in rows) < len(rows) == len(texts)
    for row in rows:
        word_spans = [span[:2] for span in row.spans]
        assert (
            row.n_words,
            row.n_hit,
            word_spans,
            row.item_ids,
        ) == find_overlaps_brute_force(row.text, items, 4)
        for word_start, word_end, char_start, char_end in row.spans:
            assert (
                tokenize(row.text[char_start:char_end])
                == tokenize(row.text)[word_start:word_end]
            )


def test_locates_questions_and_answers_in_original_text(numbered, table):
    benchmark = table(
        [("q1", "Which moon is greenest?", "Old Verdigris")],
        "item_id string, q string, a string",
    )
    text = "😀 É... WHICH  moon,\nis greenest?! Not bold Verdigris but old-verdigris"
    result = find_contamination(numbered([text]), benchmark, fields=["q", "a"])
    assert "Exchange" not in get_physical_plan(result)
    passages = [text[span.start : span.end] for span in result.first().spans]
    assert passages == ["WHICH  moon,\nis greenest", "old-verdigris"]


def test_handles_edge_case_rows(odd_docs, no_docs, table):
    benchmark = table(
        [(1, generate_text(1, 40)), (2, generate_text(4, 60_000)[-100:])], ITEMS_SCHEMA
    )
    rows = find_contamination(odd_docs, benchmark).collect()
    assert sorted(row.doc_id for row in rows if row.n_hit) == [4, 4, 5, 2**62]
    assert all(row.n_words == len(tokenize(row.text)) for row in rows)
    assert_preserves_conflicting_columns(rows, "spans")

    clean_rows = drop_contaminated(odd_docs, benchmark).collect()
    assert len(clean_rows) == len(make_edge_case_documents()) - 4
    assert_preserves_conflicting_columns(clean_rows)
    assert drop_contaminated(odd_docs, table([], ITEMS_SCHEMA)).count() == len(
        make_edge_case_documents()
    )
    assert drop_contaminated(no_docs, benchmark).collect() == []
