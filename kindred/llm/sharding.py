"""Size-balanced sharding using a versioned map of fixed virtual slots.

Each record is hashed into one of a few thousand slots, and a small map assigns slots to shards. When
the corpus or the shard count changes, only the map is updated: a few slots are reassigned, and all
other records stay in their current shards.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.columns import pack_rows, row_key, text_or_empty, unpack_rows
from kindred.llm.lanes import lane_totals, with_lanes, with_offsets
from kindred.sources.tables import small_table
from kindred.storage.files import Folder
from kindred.storage.scratch import stage

SLOTS = 8192
# Bytes per record in addition to its text.
RECORD_OVERHEAD_BYTES = 16
# Rebalance only if a shard deviates from the mean size by more than this fraction, to keep maps stable.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """A single version of the slot-to-shard mapping."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    # Hashes of texts whose duplicates would overflow a shard and are distributed by row key instead.
    split_texts: list[int]


class SlotMapStore:
    """Store for immutable slot map versions, with one JSON file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"slots-(\d+)\.json", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def load(self, version: int) -> SlotMap:
        return SlotMap(
            **json.loads(self._folder.read_text(f"slots-{version:06d}.json"))
        )

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None

    def save(self, slot_map: SlotMap) -> None:
        self._folder.create_text(
            f"slots-{slot_map.version:06d}.json", json.dumps(asdict(slot_map))
        )


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    map_folder: str,
    n_slots: int = SLOTS,
    position: Column | None = None,
) -> DataFrame:
    """Create or rebalance the slot map in ``map_folder`` and use it to assign shards.

    A new version is saved only if the map has changed. See ``assign_shards`` for the output columns.
    """
    store = SlotMapStore(docs.sparkSession, map_folder)
    previous = store.latest()
    slot_map = balance_slots(docs, n_shards, n_slots, previous)
    if slot_map != previous:
        store.save(slot_map)
    return assign_shards(docs, slot_map, position)


def balance_slots(
    docs: DataFrame,
    n_shards: int,
    n_slots: int = SLOTS,
    previous: SlotMap | None = None,
) -> SlotMap:
    """Build a slot map that balances ``docs`` across shards by byte size.

    If ``previous`` is given, start from its assignments and keep its slot count.
    """
    assignments = previous.shard_of_slot if previous else [None] * n_slots
    if not 1 <= n_shards <= len(assignments):
        raise ValueError(
            f"the number of shards must be between 1 and {len(assignments)}"
        )
    records = stage(
        pack_rows(docs, **_record_columns()).drop("row"), total=F.sum("size")
    )
    mean_load = (records.figures["total"] or 0) / n_shards
    # Safe to collect: fewer than n_shards texts can exceed the mean shard size.
    skewed_texts = (
        records.rows.groupBy("text_hash")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .filter((F.col("size") > mean_load) & (F.col("copies") > 1))
    )
    previous_splits = previous.split_texts if previous else []
    split_texts = sorted(
        {*previous_splits, *(row.text_hash for row in skewed_texts.collect())}
    )
    bytes_by_slot = dict(
        records.rows.groupBy(_slot(len(assignments), split_texts)).sum("size").collect()
    )
    records.drop()

    sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(assignments))]
    version = previous.version if previous else 0
    updated = SlotMap(
        version, n_shards, rebalance(assignments, sizes, n_shards), split_texts
    )
    return updated if updated == previous else replace(updated, version=version + 1)


def rebalance(
    assignments: Sequence[int | None], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Move slots from overloaded or removed shards to the least loaded and return each slot's shard."""
    assignments = [
        shard if shard is not None and shard < n_shards else None
        for shard in assignments
    ]
    loads = Counter()
    for shard, size in zip(assignments, sizes, strict=True):
        loads[shard] += size
    mean_load = sum(sizes) / n_shards
    largest_first = sorted(range(len(sizes)), key=lambda slot: -sizes[slot])

    if any(
        abs(loads[shard] - mean_load) > TOLERANCE * mean_load
        for shard in range(n_shards)
    ):
        for slot in largest_first:
            if (
                assignments[slot] is not None
                and 0 < sizes[slot] <= loads[assignments[slot]] - mean_load
            ):
                loads[assignments[slot]] -= sizes[slot]
                assignments[slot] = None

    def assign_slots(
        slots: list[int], weights: Sequence[int], initial_loads: Counter
    ) -> None:
        load_heap = sorted((initial_loads[shard], shard) for shard in range(n_shards))
        for slot in slots:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + weights[slot], assignments[slot]))

    unassigned = [slot for slot in largest_first if assignments[slot] is None]
    assign_slots([slot for slot in unassigned if sizes[slot]], sizes, loads)
    # Balance empty slots by slot count so that future records are also distributed evenly.
    assign_slots(
        [slot for slot in unassigned if not sizes[slot]],
        [1] * len(sizes),
        Counter(assignments),
    )
    return assignments


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, position: Column | None = None
) -> DataFrame:
    """Add ``size, virtual_slot, shard, place, map_version`` to every row.

    ``place`` is a contiguous, zero-based row index within each shard. Rows are ordered by
    ``position``, a value from 0 to 1 such as a curriculum position, with null treated as 0. If it is
    omitted or tied, the order is pseudorandom but deterministic. Identical texts share a shard
    unless they would overflow it.

    Null text is treated as empty, and null ids are hashed like any other. Duplicate rows each get
    their own index, and records are never split. Empty input produces empty output.
    """
    n_slots = len(slot_map.shard_of_slot)
    shard_lookup = small_table(
        docs.sparkSession,
        list(enumerate(slot_map.shard_of_slot)),
        "virtual_slot int, shard int",
    )
    sort_key = row_key()
    if position is not None:
        clamped_position = F.least(
            F.greatest(position, F.lit(0.0)), F.lit(1 - 2.0**-53)
        )
        sort_key = ((clamped_position - 0.5) * 2.0**64).cast("bigint")
    records = with_lanes(
        pack_rows(docs, **_record_columns(), lot=sort_key)
        .withColumn("virtual_slot", _slot(n_slots, slot_map.split_texts))
        .join(F.broadcast(shard_lookup), "virtual_slot")
    )
    totals = lane_totals(records, "shard", F.lit(1))
    indexed = with_offsets(records, totals, "shard", F.lit(1), "key")
    indexed = indexed.withColumns(
        {"place": F.col("offset"), "map_version": F.lit(slot_map.version)}
    )
    return unpack_rows(indexed, "size", "virtual_slot", "shard", "place", "map_version")


def stored_position(docs: DataFrame) -> Column | None:
    """Return each row's relative position (0 to 1) in a sorted Parquet table written by Spark.

    Return None if the rows are not read directly from Parquet files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        part_number = F.regexp_extract(
            metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("bigint")
        file_index = F.coalesce(part_number, F.lit(0))
        row_index = metadata["row_index"]
        bounds = docs.agg(F.max(file_index) + 1, F.max(row_index) + 1)
    except AnalysisException:
        return None
    n_files, max_file_rows = bounds.first()
    return (file_index + row_index / (max_file_rows or 1)) / (n_files or 1)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted across files in name order."""
    ordered = sharded.repartitionByRange("shard", "place").sortWithinPartitions(
        "shard", "place"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _record_columns() -> dict[str, Column]:
    return {
        "size": F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES,
        "text_hash": F.xxhash64(text_or_empty()),
        "key": row_key(),
    }


def _slot(n_slots: int, split_texts: list[int]) -> Column:
    key = F.when(F.col("text_hash").isin(split_texts), F.col("key")).otherwise(
        F.col("text_hash")
    )
    return F.pmod(key, F.lit(n_slots)).cast("int")
