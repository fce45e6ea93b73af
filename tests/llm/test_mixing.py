"""Tests for curriculum mixing: per-source targets, schedule-based positions and edge cases."""

from collections import Counter

import numpy as np
import pytest

from kindred.llm.mixing import cyclic_schedules, mix_sources
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    assert_no_python_udfs,
    make_edge_case_documents,
)

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def test_samples_each_source_according_to_its_schedule(table):
    doc_counts = {"falling": 600, "late": 500, "small": 20, "unscheduled": 80}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    docs = table(
        [(n, "word " * (1 + n % 4), source) for n, source in enumerate(sources)],
        "doc_id bigint, text string, source string",
    )
    schedules = {
        "falling": [4.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "small": [1.0],
        "absent": [9.0],
    }
    schedules_df = table(list(schedules.items()), SCHEDULES_SCHEMA)
    mixed = mix_sources(docs, schedules_df, budget=1.3, max_epochs=2)
    rows = mixed.collect()
    assert_no_python_udfs(mixed)

    # The small source is capped at 100 words of the 3,900 budget; the others split the rest 2:1.
    targets = {"falling": 3800 * 2 / 3, "late": 3800 / 3, "small": 100}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: row.copies for row in rows
    }
    grid = np.linspace(0, 1, 2001)
    for source, target in targets.items():
        knots = schedules[source]
        weights = np.interp(
            (grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(knots)), knots
        )
        cumulative_target = np.append(0, np.cumsum(weights)) / weights.sum() * target
        source_rows = [row for row in rows if row.source == source]
        midpoints = np.cumsum([row.size for row in source_rows]) - [
            row.size / 2 for row in source_rows
        ]
        expected = np.interp(
            [row.position for row in source_rows], grid, cumulative_target
        )
        assert midpoints == pytest.approx(expected, abs=0.01)
        assert sum(row.size for row in source_rows) == pytest.approx(target, abs=2)
    assert (
        mix_sources(
            docs.repartition(5), schedules_df, budget=1.3, max_epochs=2
        ).collect()
        == rows
    )


def test_handles_edge_case_rows(odd_docs):
    schedules = cyclic_schedules(odd_docs, [[3], [1], [2]])
    assert dict(schedules.collect()) == {"a": [3], "b": [1], "É": [2], None: [3]}
    rows = mix_sources(
        odd_docs, schedules, budget=5, max_epochs=2, keep_unused=True
    ).collect()
    non_blank_docs = [
        row[:2] for row in make_edge_case_documents() if (row[1] or "").strip()
    ]
    assert Counter(row[:2] for row in rows[:-4]) == Counter(non_blank_docs * 2)
    assert [(row.size, row.copies, row.position) for row in rows[-4:]] == [
        (0, 0, None)
    ] * 4
    assert_preserves_conflicting_columns(rows, "size", "position")


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs, cyclic_schedules(no_docs, [[1]])).collect() == []


def test_rejects_negative_weight(odd_docs, table):
    with pytest.raises(ValueError, match="schedule"):
        mix_sources(odd_docs, table([("a", [1.0, -1.0])], SCHEDULES_SCHEMA))
