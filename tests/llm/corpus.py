"""Test documents and assertion helpers for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "lot",
        "lane",
        "offset",
        "shard",
        "position",
        "label",
        "key",
        "row_id",
    ),
    *(
        "found",
        "spans",
        "terms",
        "codes",
        "key_0",
        "count",
        "Toxicity",
        "margin",
        "page",
        "a.b",
    ),
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ba do fi gu ka le mo nu pi ra so te"
) -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    duplicate_text = generate_text(1, 40)
    return [
        (1, None, "xx", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "xx", None),
        (4, duplicate_text, "xx", "b"),
        (4, duplicate_text, "xx", "b"),
        (5, duplicate_text, "xx", "a"),
        (5, generate_text(2, 40), "yy", "b"),
        (None, generate_text(3, 40), "xx", "É"),
        (None, None, None, None),
        (-(2**62), "É😀  x\x00y 12 ß İ", "yy", "É"),
        (2**62, generate_text(4, 60_000), "xx", None),
        (8, "z" * 50_000, "yy", "b"),
        (9, "?!", "xx", "a"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_preserves_conflicting_columns(rows: list, *overwritten: str) -> None:
    """Assert that all conflicting columns except those in ``overwritten`` are unchanged."""
    preserved = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert rows and all(row[name] == "mine" for row in rows for name in preserved)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "InArrow", "InPandas")
    )
