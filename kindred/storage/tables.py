"""Incremental Parquet tables with exactly-once batch writes.

Each batch is committed with its id as the table version, so replaying a batch after a failure is
detected and is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kindred.storage.outputs import Output, Part
from kindred.storage.scratch import StagedTable, broadcast_if_small, stage

# Number of parts that triggers compaction.
MAX_PARTS = 12
# Rows per Parquet page in keyed tables, which are sorted so that scans can skip pages.
PAGE_ROWS = 2_000
# Maximum number of keys listed in a pushdown filter; above this, a range filter is used.
MAX_IN_LIST_KEYS = 256

# An associative aggregate function that takes a column name, such as ``F.sum``.
MergeAggregate = Callable[[str], Column]


def latest_by(order: str) -> MergeAggregate:
    """Return an aggregate that takes the value from the row with the greatest ``order``."""
    return lambda name: F.max_by(name, order)


class BatchTable(Output):
    """An append-only table with one version per batch."""

    def append(self, batch_id: int, rows: DataFrame, **notes: Any) -> None:
        """Append a batch unless it is already committed. Batch ids must be increasing."""
        if batch_id in self.versions:
            return
        if self.versions and batch_id < self.versions[-1]:
            raise ValueError(
                f"batch {batch_id} is older than stored batch {self.versions[-1]}"
            )
        self._commit(
            batch_id, [*self._compacted_parts(), self._write(rows)], rows.schema, notes
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows appended by the given batch."""
        if batch_id not in self.versions:
            raise KeyError(f"{self.path} has no batch {batch_id}")
        return self._scan(self._parts(batch_id + 1)[-1:])

    def notes_of(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata committed with the given batch."""
        return self._manifest(batch_id + 1)["notes"]

    def _location(self, part: Part) -> str:
        return f"{self.path}/{part.name}"

    def _compacted_parts(self) -> list[Part]:
        """Compact the newest parts, adding older ones while each is no larger than the total."""
        parts = [part for part in self._parts() if part.n_rows]
        if len(parts) < MAX_PARTS:
            return parts
        start = len(parts) - 2
        while start > 0 and parts[start - 1].n_rows <= sum(
            p.n_rows for p in parts[start:]
        ):
            start -= 1
        return [*parts[:start], self._write(self._fold(self._scan(parts[start:])))]

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows


class EventLog(BatchTable):
    """An append-only event table that deduplicates redelivered events."""

    def __init__(self, spark: SparkSession, path: str, event_id: str):
        super().__init__(spark, path)
        self._event_id = event_id

    def admit(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Append and return events not in earlier batches. Rows sharing an id must be identical."""
        if batch_id not in self.versions:
            self.append(batch_id, self.unseen(events))
        return self.read_batch(batch_id)

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that are not yet in the log."""
        if not self.versions:
            return events.distinct()
        # Ids increase in arrival order, so a range filter lets the scan skip most of the log.
        min_id, max_id = events.agg(
            F.min(self._event_id), F.max(self._event_id)
        ).first()
        seen = self.read().filter(F.col(self._event_id).between(min_id, max_id))
        return (
            events.distinct().join(seen, self._event_id, "anti").select(events.columns)
        )


class MergedTable(BatchTable):
    """A keyed merge-on-read table that ingests batches without rewriting existing data.

    Each batch is stored with one row per key. Rows that share a key across batches are merged on
    read and during compaction. Files are sorted by the first key column, so a lookup of a few keys
    skips unrelated pages. Rows are filtered before they are merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        folds: MergeAggregate | Mapping[str, MergeAggregate],
    ):
        """``folds`` is one aggregate for all non-key columns, or a mapping by column name."""
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]
        aggregates = (
            folds if isinstance(folds, Mapping) else dict.fromkeys(self.values, folds)
        )
        self._folds = [aggregates[name](name).alias(name) for name in self.values]

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Aggregate a batch to one row per key and append it."""
        self.append(batch_id, self._fold(rows))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key, optionally limited to the distinct key values in ``matching``."""
        parts = self._parts(before)
        rows = self._scan(parts)
        if parts and matching is not None:
            rows = self._matching(parts, stage(matching), matching.columns)
        return self._fold(rows) if len(parts) > 1 else rows

    def read_unfolded(self, before: int) -> DataFrame:
        """Return the unmerged rows of earlier batches, which may contain duplicate keys."""
        return super().read(before)

    def read_touched(self, batch_id: int) -> DataFrame:
        """Return the merged rows for the keys in a batch, as of that batch."""
        batch = self.read_batch(batch_id)
        prior_parts = self._parts(batch_id)
        if not prior_parts:
            return batch
        return self._fold(
            batch.unionByName(self._matching(prior_parts, stage(batch), self.keys))
        )

    def _matching(
        self, parts: Sequence[Part], lookup: StagedTable, on: list[str]
    ) -> DataFrame:
        rows, sort_key = self._scan(parts), self.keys[0]
        n_pages = sum(part.n_rows for part in parts) // PAGE_ROWS
        if sort_key in on and n_pages > len(parts):
            rows = rows.filter(
                _build_pushdown_filter(
                    lookup.rows, sort_key, min(n_pages, MAX_IN_LIST_KEYS)
                )
            )
        return rows.join(broadcast_if_small(lookup), on, "semi").select(rows.columns)

    def _write(self, rows: DataFrame, options: Mapping[str, int] | None = None) -> Part:
        write_options = {"parquet.page.row.count.limit": PAGE_ROWS, **(options or {})}
        return super()._write(rows.sortWithinPartitions(self.keys[0]), write_options)

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.keys).agg(*self._folds)


class UpsertTable:
    """A keyed table in which each batch inserts, updates or deletes rows by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        change_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._changes = MergedTable(
            spark, path, change_schema, keys, latest_by("_batch")
        )
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names

    @property
    def versions(self) -> list[int]:
        """The ids of the committed batches."""
        return self._changes.versions

    def upsert(
        self, batch_id: int, rows: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Upsert the rows, writing tombstones for those that match ``delete_if``."""
        deleted = F.lit(False) if delete_if is None else delete_if
        metadata_cols = [
            F.lit(batch_id).cast("long").alias("_batch"),
            deleted.alias("_deleted"),
        ]
        self._changes.append(batch_id, rows.select(*self._columns, *metadata_cols))

    def replace(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        values = F.struct(*[name for name in self._columns if name not in self._keys])
        old = old.select(*self._keys, values.alias("old"))
        new = new.select(*self._keys, values.alias("new"))
        changes = old.join(new, self._keys, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        changes = changes.select(
            *self._keys, "new.*", F.col("new").isNull().alias("_deleted")
        )
        self.upsert(batch_id, changes, F.col("_deleted"))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. See ``MergedTable.read``."""
        rows = self._changes.read(before, matching)
        return rows.filter(~F.col("_deleted")).select(self._columns)


def _build_pushdown_filter(lookup: DataFrame, key: str, max_values: int) -> Column:
    """Build a predicate that covers all lookup values of ``key`` and allows Parquet page skipping."""
    values = [row[0] for row in lookup.select(key).distinct().take(max_values + 1)]
    if len(values) > max_values:
        return F.col(key).between(*lookup.agg(F.min(key), F.max(key)).first())
    return _build_balanced_or(
        [F.col(key) == value for value in values] or [F.lit(False)]
    )


def _build_balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree. With an IN list, the page index would use only its min and max."""
    mid = len(conditions) // 2
    return (
        _build_balanced_or(conditions[:mid]) | _build_balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
