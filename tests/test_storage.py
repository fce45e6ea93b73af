"""Tests for staged tables, versioned outputs and incremental batch tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kindred.storage import scratch, tables
from kindred.storage.files import Folder
from kindred.storage.outputs import Output, content_checksum
from kindred.storage.scratch import scratch_scope, shared_folder, stage
from kindred.storage.tables import BatchTable, EventLog, MergedTable, UpsertTable
from tests.support import assert_same_rows, get_output_row_counts

SCHEMA = "key bigint, value bigint"


def test_staged_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        staged = stage(spark.range(5), total=F.sum("id"))
        staging_dir = Path(staged.folder.path)
        assert (staged.n_rows, staged.figures) == (5, {"total": 10})
        assert str(staging_dir.parent) == spark.conf.get("spark.checkpoint.dir")
        stage(staged.rows).drop()
        assert staging_dir.exists()
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_task_retry_does_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    staged = stage(
        spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert staged.n_rows == staged.rows.count() == 100


def test_failed_publish_preserves_current_version(spark, tmp_path):
    def write_and_fail(path):
        spark.range(7).write.parquet(path)
        raise OSError("stopped")

    Output(spark, str(tmp_path)).publish(spark.range(2))
    with pytest.raises(OSError):
        Output(spark, str(tmp_path)).publish_files(write_and_fail)
    output = Output(spark, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current"), [(0,), (1,)])
    assert len(output.unused_folders()) == 1
    assert_same_rows(output.publish(spark.range(5, 6)), [(5,)])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current"), [(5,)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(5,)]
    )
    assert_same_rows(output.read(before=1), [(0,), (1,)])


@pytest.mark.parametrize("renames_done", [0, 1])
def test_crash_between_renames_preserves_all_versions(
    spark, tmp_path, monkeypatch, renames_done
):
    rename = Folder.rename
    allowed_renames = iter(range(renames_done))
    Output(spark, str(tmp_path)).publish(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "rename", lambda *args: (next(allowed_renames), rename(*args))
        )
        Output(spark, str(tmp_path)).publish(spark.range(2))
    output = Output(spark, str(tmp_path))
    assert output.read().count() == 2
    output.publish(spark.range(3))
    assert [output.read(before=version).count() for version in (1, 2, 3)] == [1, 2, 3]
    assert spark.read.parquet(f"{tmp_path}/current").count() == 3


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).publish(spark.range(1))


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(scratch, "FIGURES_WAIT_SECONDS", 0)
    staged = stage(spark.range(5), total=F.sum("id"))
    assert (staged.n_rows, staged.figures) == (5, {"total": 10})


def test_key_lookup_skips_unrelated_parquet_pages(spark, table, tmp_path):
    totals = MergedTable(spark, str(tmp_path), SCHEMA, ["key"], F.sum)
    unsorted_df = spark.range(0, 10**6, 1, 2).selectExpr(
        "id * 7919 % 1000000 AS key", "id AS value"
    )
    totals.append(0, unsorted_df)
    result_df = totals.read(
        matching=table([(5,), (400_000,), (999_000,)], "key bigint")
    )
    assert len(result_df.collect()) == 3
    assert (
        sum(get_output_row_counts(result_df, "Scan parquet"))
        <= 2 * 3 * tables.PAGE_ROWS + 3
    )


def test_publish_rejects_concurrent_writer(spark, tmp_path):
    first = Output(spark, str(tmp_path))
    second = Output(spark, str(tmp_path))
    first.publish(spark.range(1))
    with pytest.raises(FileExistsError):
        second.publish(spark.range(2))


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    for batch_id in (3, 5, 5, 3):
        BatchTable(spark, str(tmp_path)).append(
            batch_id, spark.range(batch_id, batch_id + 1)
        )
    batch_table = BatchTable(spark, str(tmp_path))
    assert_same_rows(batch_table.read(), [(3,), (5,)])
    assert_same_rows(batch_table.read(before=5), [(3,)])
    with pytest.raises(ValueError, match="older"):
        batch_table.append(4, spark.range(1))


def test_compaction_preserves_totals(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    totals = MergedTable(spark, str(tmp_path), SCHEMA, ["key"], F.sum)
    for batch_id in range(6):
        totals.merge(batch_id, table([(batch_id % 3, 1), (9, 1), (9, 1)], SCHEMA))
        assert len(totals.folders()) <= 3
    assert_same_rows(totals.read(), [(0, 2), (1, 2), (2, 2), (9, 12)])
    assert_same_rows(totals.read_touched(4), [(1, 2), (9, 10)])
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(totals.read_touched(4), [(1, 2), (9, 10)])


def test_upsert_table_inserts_updates_and_deletes_rows(spark, table, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    upsert_table.upsert(0, table([(1, 10), (2, 20), (3, 30)], SCHEMA))
    upsert_table.replace(
        1, upsert_table.read(), table([(1, 10), (2, None), (4, 40)], SCHEMA)
    )
    assert_same_rows(upsert_table.read(), [(1, 10), (2, None), (4, 40)])


def test_event_log_deduplicates_within_and_across_batches(spark, table, tmp_path):
    log = EventLog(spark, str(tmp_path), "key")
    assert_same_rows(
        log.admit(0, table([(1, 0), (1, 0), (5, 0)], SCHEMA)), [(1, 0), (5, 0)]
    )
    assert_same_rows(log.admit(1, table([], SCHEMA)), [])
    assert_same_rows(log.admit(2, table([(1, 0), (3, 0)], SCHEMA)), [(3, 0)])


def test_checksum_depends_on_which_column_is_null(table):
    schema = "user_id bigint, item_id bigint"
    assert content_checksum(table([(7, None)], schema)) != content_checksum(
        table([(None, 7)], schema)
    )
