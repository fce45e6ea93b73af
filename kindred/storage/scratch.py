"""Scratch tables in the cluster's shared checkpoint folder.

Results that are read more than once are written as Parquet under ``spark.checkpoint.dir``. Unlike
cached data, they survive executor loss, support column pruning, and give the planner accurate sizes
for choosing a join strategy. Row counts and other metrics are collected during the write.
"""

from __future__ import annotations

import tempfile
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kindred.session import run_concurrently
from kindred.storage.files import ManagedFolder

# Broadcast threshold for a table with a few numeric columns. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

# Observed metrics arrive as listener events, which can be dropped under load. After this timeout
# they are recomputed from the written files.
FIGURES_WAIT_SECONDS = 30

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    figures: dict[str, Any]
    folder: ManagedFolder | None

    def renamed(self, *names: str) -> StagedTable:
        """Return the same table with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*names))

    def drop(self) -> None:
        """Delete the table's files, unless an earlier step wrote them and may still need them."""
        if self.folder is not None:
            self.folder.remove()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kindred-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for a job with no output path. It is deleted on application exit."""
    folder = ManagedFolder(spark, shared_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def stage(rows: DataFrame, **figures: Column) -> StagedTable:
    """Write a DataFrame to a scratch table, computing the given aggregates during the write.

    A DataFrame that is already marked as staged is not written again.
    """
    spark = rows.sparkSession
    if rows in _row_counts:
        metrics = rows.agg(*_alias_metrics(figures)).first().asDict() if figures else {}
        return StagedTable(rows, _row_counts[rows], metrics, None)
    folder = _new_scratch_folder(spark)
    metrics = write_parquet(rows, folder.path, **figures)
    folder.remove_at_exit()
    n_rows = metrics.pop("n_rows")
    staged_df = mark_staged(spark.read.schema(rows.schema).parquet(folder.path), n_rows)
    return StagedTable(staged_df, n_rows, metrics, folder)


def stage_result(build: Callable[[], DataFrame], **figures: Column) -> StagedTable:
    """Stage the result of ``build`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, build().select("*"), **figures)


def stage_all(*tables: DataFrame) -> list[StagedTable]:
    """Stage independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(stage, df) for df in tables]
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and return a DataFrame that reads the staged files."""
    return stage(rows).rows


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return [staged.rows for staged in stage_all(*tables)]


def is_small(table: StagedTable) -> bool:
    """Return whether a narrow table's row count is within the broadcast threshold."""
    return table.n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: StagedTable) -> DataFrame:
    """Return a narrow lookup table's DataFrame, with a broadcast hint if it is small enough.

    Otherwise the join shuffles. Use ``lookup_join`` if the other side may have skewed keys.
    """
    return F.broadcast(table.rows) if is_small(table) else table.rows


def write_scratch_files(spark: SparkSession, write: Callable[[str], None]) -> str:
    """Call ``write`` to populate a new scratch folder in any format, and return its path."""
    folder = _new_scratch_folder(spark)
    write(folder.path)
    folder.remove_at_exit()
    return folder.path


def mark_staged(rows: DataFrame, n_rows: int) -> DataFrame:
    """Mark ``rows`` as a plain file scan so that ``stage`` does not rewrite it."""
    _row_counts[rows] = n_rows
    return rows


def write_parquet(
    rows: DataFrame,
    path: str,
    options: Mapping[str, int] | None = None,
    **figures: Column,
) -> dict[str, Any]:
    """Write a new Parquet folder; return ``n_rows`` and the values of the given aggregates."""
    observation = Observation()
    aggregates = _alias_metrics({"n_rows": F.count("*"), **figures})
    rows.observe(observation, *aggregates).write.options(**options or {}).parquet(path)
    deadline = time.monotonic() + FIGURES_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return observation.get
        time.sleep(0.002)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.agg(*aggregates).first().asDict()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Also works as a decorator.

    Tables created outside any scope are kept until the application exits.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, shared_folder(spark), "scratch")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def _alias_metrics(figures: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in figures.items()]
