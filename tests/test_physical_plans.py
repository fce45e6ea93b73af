"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kindred.operators.ranking import top_k_by_similarity
from kindred.operators.ratings import get_rated_pairs
from kindred.plans import slope_one
from kindred.plans.common import read_events, read_vectors
from kindred.sources.tables import read_table
from kindred.sources.text import read_ratings
from kindred.storage import scratch
from kindred.storage.scratch import (
    MAX_BROADCAST_ROWS,
    StagedTable,
    broadcast_if_small,
    write_parquet,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_filters(spark, datasets, plan_of):
    plan = plan_of(get_rated_pairs(read_events(spark, datasets["odd"])))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)


def test_vectors_are_assembled_in_one_shuffle(spark, datasets, plan_of):
    assert plan_of(read_vectors(spark, datasets["odd"])).count(") Exchange") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, datasets, plan_of):
    edges = read_table(spark, datasets["odd"], "similarity_edges")
    assert "row_number(), 10, Partial" in plan_of(top_k_by_similarity(edges, 10))


def test_line_number_join_is_eliminated_when_unused(spark, tmp_path, plan_of):
    (tmp_path / "part-0").write_text("1|2|3")
    assert "Join" not in plan_of(read_ratings(spark, str(tmp_path)).drop("line_no"))


def test_table_is_broadcast_only_within_row_limit(spark, plan_of):
    df = spark.range(10**9)
    small = StagedTable(df.withColumn("value", F.lit(1)), MAX_BROADCAST_ROWS, {}, None)
    large = replace(small, n_rows=MAX_BROADCAST_ROWS + 1)
    assert "Broadcast" in plan_of(df.join(broadcast_if_small(small), "id"))
    assert "Broadcast" not in plan_of(df.join(broadcast_if_small(large), "id"))


@pytest.mark.parametrize("job", [slope_one.slope_one_job])
def test_job_has_no_cross_joins_or_row_udfs(spark, datasets, plan_of, monkeypatch, job):
    staged_dfs = []

    def record_and_write(df, path, **metrics):
        staged_dfs.append(df)
        return write_parquet(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_parquet", record_and_write)
    job(spark, datasets["odd"])
    assert len(staged_dfs) > 3
    for df in staged_dfs:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(df)
        )
