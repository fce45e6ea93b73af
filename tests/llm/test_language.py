"""Tests for compression-based language identification, using synthetic languages."""

import pytest

from kindred.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_preserves_conflicting_columns,
    make_edge_case_documents,
    generate_text,
)

SYLLABLES = {
    "xx": "ba do fi gu ka le mo nu pi ra so te",
    "yy": "sch ü en ig ach or tz ei um ver st ö",
    "zz": "ко ли ны ст ра же ю по ве ми да ть",
}


@pytest.fixture(scope="module")
def dictionaries(table):
    rows = [
        (100 * lang_index + n, generate_text(n, 300, syllables), lang, "a")
        for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
        for n in range(30)
    ]
    return fit_dictionaries(
        table([*rows, (999, "unnamed", None, "a")], DOCS_SCHEMA), 16_000
    )


def test_identifies_unseen_texts_of_any_length_and_case(dictionaries, table):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 16_000)
    rows = [
        (0, convert_case(generate_text(n, n, syllables)), lang, "a")
        for lang, syllables in SYLLABLES.items()
        for n in (31, 200, 20_000)
        for convert_case in (str, str.upper)
    ]
    rows.append(
        (
            1,
            generate_text(50, 1_000) + generate_text(51, 9_000, SYLLABLES["yy"]),
            "yy",
            "a",
        )
    )
    for row in identify_language(table(rows, DOCS_SCHEMA), dictionaries).collect():
        assert row.language == row.lang
        assert (0.9 if len(row.text) > 500 else 0.5) < row.confidence <= 1


def test_short_texts_do_not_tie(dictionaries, table):
    rows = [
        (n, generate_text(1_000 + n, 4, syllables), lang, "a")
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    predictions = identify_language(table(rows, DOCS_SCHEMA), dictionaries).collect()
    assert sum(row.language == row.lang for row in predictions) >= 0.85 * len(rows)


def test_dictionary_samples_all_parts_of_training_texts(table):
    parts = [" ".join(letter + vowel for vowel in "aeiou") for letter in "bmz"]
    rows = [
        (n, " ".join(generate_text(n, 48, part) for part in parts), "xx", "a")
        for n in range(100)
    ]
    words = fit_dictionaries(table(rows, DOCS_SCHEMA), 8_000)["xx"].split()
    for letter in b"bmz":
        assert sum(word[0] == letter for word in words) > 0.2 * len(words)


def test_narrow_margins_and_ties_are_rejected(dictionaries, numbered):
    greek = numbered([generate_text(1, 200, "θα το λο γι κη ψυ χη")])
    assert identify_language(greek, dictionaries).first().language == "und"
    identical_dictionaries = dict.fromkeys("ba", dictionaries["xx"])
    tie = identify_language(
        numbered([generate_text(40, 50)]), identical_dictionaries
    ).first()
    assert (tie.closest_language, tie.margin, tie.confidence, tie.language) == (
        "a",
        0,
        0.5,
        "und",
    )


def test_handles_edge_case_rows(odd_docs):
    rows = identify_language(odd_docs, fit_dictionaries(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.closest_language in ("xx", "yy")) == (row.confidence > 0) == has_letter
        )
    assert_preserves_conflicting_columns(rows, "margin")


def test_handles_empty_input_and_no_dictionaries(dictionaries, odd_docs, no_docs):
    assert identify_language(no_docs, dictionaries).collect() == []
    rows = identify_language(odd_docs, fit_dictionaries(no_docs)).collect()
    assert {(row.closest_language, row.confidence) for row in rows} == {("und", 0)}
