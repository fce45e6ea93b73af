"""Partition the cross product of two tables into tiles of bounded size, one per task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.hashing import explode_salts, hash_salt
from kindred.kernels.arrays import (
    Columns,
    bundle,
    from_pieces,
    piece_by_piece,
    table_of,
    unbundle,
)
from kindred.session import task_count

# Number of values per tile from each table.
TILE_SIZE = 4_000_000
# Chunk size: the number of values from each table that a Python worker unpacks at a time.
PIECE_SIZE = 250_000
# Up to this many tiles, scan tasks batch and replicate rows without repartitioning first.
MAX_TILES_IN_SCAN = 256
MAX_REPLICAS_PER_TASK = 4


@dataclass(frozen=True)
class TileGrid:
    """A grid of left-table shards by right-table blocks, with one tile per shard and block.

    Rows are shuffled to their tiles in batches with one array per column, because a shuffle costs
    far more per row than per byte. Each tile processes its shard in chunks, identified by the
    ``piece`` column, and all rows for a key are in the same chunk.
    """

    n_shards: int
    n_blocks: int
    n_pieces: int = 1
    n_block_pieces: int = 1

    @classmethod
    def fit(
        cls, spark: SparkSession, n_left: int, n_right: int, tile_size: int = TILE_SIZE
    ) -> TileGrid:
        """Return the smallest grid that respects ``tile_size`` and has a tile for every core."""
        n_shards, n_blocks = (
            max(1, math.ceil(size / tile_size)) for size in (n_left, n_right)
        )
        min_tiles = task_count(spark, n_left + n_right, 2 * tile_size)
        while n_shards * n_blocks < min_tiles:
            # Each block also emits a list per left key, so blocks cost more to split than shards.
            if 3 * n_left / n_shards > n_right / n_blocks:
                n_shards *= 2
            else:
                n_blocks *= 2
        chunk_counts = count_chunks(n_left / n_shards), count_chunks(n_right / n_blocks)
        return cls(n_shards, n_blocks, *chunk_counts)

    @property
    def n_tiles(self) -> int:
        return self.n_shards * self.n_blocks

    def shards(self, df: DataFrame, key: str) -> DataFrame:
        """Batch left rows, assign a ``piece`` and replicate to each ``tile`` of the key's shard."""
        batches = self._bundled(df, self._left_slice(key), self.n_blocks)
        return self._with_piece(batches, F.col("slice"), F.col("copy"))

    def blocks(
        self, df: DataFrame, key: str, chunk_key: str | None = None
    ) -> DataFrame:
        """Batch right rows, assign a ``piece`` and replicate to each ``tile`` of the key's block.

        Rows with the same ``chunk_key`` share a chunk. If it is omitted, each block is one chunk.
        """
        chunk = hash_salt(self.n_block_pieces, chunk_key) if chunk_key else F.lit(0)
        slice_id = chunk * self.n_blocks + hash_salt(self.n_blocks, key)
        batches = self._bundled(df, slice_id, self.n_shards)
        batches = batches.withColumn("piece", F.floor(F.col("slice") / self.n_blocks))
        return _with_tile(
            batches, F.col("copy") * self.n_blocks + F.col("slice") % self.n_blocks
        )

    def crossings(self, df: DataFrame, left_key: str, right_key: str) -> DataFrame:
        """Batch rows that have both keys and therefore map to one ``piece`` of one ``tile``."""
        slice_id = self._left_slice(left_key) * self.n_blocks + hash_salt(
            self.n_blocks, right_key
        )
        left_slice = F.floor(F.col("slice") / self.n_blocks)
        block = F.col("slice") % self.n_blocks
        return self._with_piece(
            self._bundled(df, slice_id, 1), left_slice.cast("int"), block
        )

    def apply(
        self,
        left: DataFrame,
        right: DataFrame,
        kernel: Callable[[Columns, Any], pa.Table],
        schema: str,
        prepare: Callable[[Iterator[Columns]], Any] = next,
    ) -> DataFrame:
        """Run ``kernel`` on each left chunk and the ``prepare`` result for its tile's right chunks.

        The default ``prepare`` assumes single-chunk blocks and returns that chunk's columns.
        """
        load_block = partial(from_pieces, prepare=prepare)

        def run_kernel(left_batches: pa.Table, block: Any) -> pa.Table:
            return (
                pa.table({}) if block is None else kernel(unbundle(left_batches), block)
            )

        return stream_tiles(left, right, self.n_tiles, run_kernel, schema, load_block)

    def _left_slice(self, key: str) -> Column:
        return hash_salt(self.n_shards * self.n_pieces, key)

    def _with_piece(
        self, batches: DataFrame, left_slice: Column, block: Column
    ) -> DataFrame:
        batches = batches.withColumn("piece", F.floor(left_slice / self.n_shards))
        return _with_tile(batches, left_slice % self.n_shards * self.n_blocks + block)

    def _bundled(self, df: DataFrame, slice_id: Column, n_replicas: int) -> DataFrame:
        array_fields = [f"`{name}` array<{dtype}>" for name, dtype in df.dtypes]
        sliced = df.select(slice_id.alias("slice"), *df.columns)
        if self.n_tiles > MAX_TILES_IN_SCAN:
            # A scan task has too few rows per slice to batch, and too many in total to replicate.
            salt = hash_salt(math.ceil(n_replicas / MAX_REPLICAS_PER_TASK), *df.columns)
            sliced = sliced.repartition(
                self.n_tiles // MAX_REPLICAS_PER_TASK, "slice", salt
            )
        batches = sliced.mapInArrow(bundle, ", ".join(["slice int", *array_fields]))
        return batches.withColumn("copy", explode_salts(n_replicas))


def count_chunks(n_values: float) -> int:
    """Return the number of chunks needed to pass ``n_values`` of a tile to a Python worker."""
    return max(1, math.ceil(n_values / PIECE_SIZE))


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by zero-based ``tile`` and run ``kernel`` on each tile with left rows."""

    def run_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return kernel(left_rows, right_rows) if left_rows.num_rows else pa.table({})

    left, right = (
        side.repartitionById(n_tiles, "tile").groupBy("tile") for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(run_kernel, schema)


def stream_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table, Any], pa.Table],
    schema: str,
    prepare: Callable[[Iterable[pa.RecordBatch]], Any] = table_of,
) -> DataFrame:
    """Like ``map_tiles``, but stream left rows to ``kernel`` one chunk (``piece``) at a time.

    The Python worker holds only the current chunk and the result of ``prepare`` on the right rows.
    The remaining chunks stay in Spark's sorter, which can spill them to disk.
    """

    def pack_side(
        df: DataFrame, side: str, sort_key: Column, *drop_cols: str
    ) -> DataFrame:
        payload = F.struct(*df.drop("tile", *drop_cols).columns)
        return df.select("tile", sort_key.alias("piece"), payload.alias(side))

    right = pack_side(
        right, "right", -1 - (F.col("piece") if "piece" in right.columns else F.lit(0))
    )
    left = pack_side(left, "left", F.col("piece"), "piece")
    combined = left.unionByName(right, allowMissingColumns=True)
    tiles = combined.repartitionById(n_tiles, "tile").sortWithinPartitions("piece")
    return tiles.mapInArrow(
        partial(piece_by_piece, prepare=prepare, kernel=kernel), schema
    )


def _with_tile(batches: DataFrame, tile: Column) -> DataFrame:
    return batches.withColumn("tile", tile).drop("slice", "copy")
