"""File stream sources and helpers for replaying stored tables through the streaming jobs."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kindred.session import task_count
from kindred.sources.tables import SCHEMAS, read_table, table_path
from kindred.sources.text import LINE_SCHEMA
from kindred.storage.files import Folder
from kindred.storage.scratch import write_scratch_files

# Default number of micro-batches when replaying a stored table.
REPLAY_BATCHES = 3
ROWS_PER_FILE = 4_000_000
MIN_ROWS_PER_FILE = 25_000


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files that land in a folder as ``file_name, raw_line`` rows."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        **_batch_limit_options(files_per_batch)
    )
    return reader.text(folder).select("_metadata.file_name", "raw_line")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **_batch_limit_options(files_per_batch)
    )
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches for a backfill.

    A table with at least ``n_batches`` files is streamed in place. Otherwise it is first split
    into more files in a scratch folder.
    """
    df = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        folder = write_scratch_files(spark, _build_replay_writer(df, n_batches).parquet)
        n_files = _set_mtimes_by_name(Folder(spark, folder))
    return stream_table(spark, folder, name, max(1, math.ceil(n_files / n_batches)))


def replay_lines(lines: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a DataFrame of lines as a text file stream in several micro-batches."""
    folder = write_lines_to_scratch(lines, n_batches)
    n_files = _set_mtimes_by_name(Folder(lines.sparkSession, folder))
    return stream_lines(
        lines.sparkSession, folder, max(1, math.ceil(n_files / n_batches))
    )


def write_lines_to_scratch(lines: DataFrame, n_batches: int = 1) -> str:
    """Write the ``raw_line`` column to text files in a scratch folder, one line per row.

    Embedded line breaks and byte-order marks are replaced so the reader does not interpret them.
    """
    sanitized = lines.select(F.regexp_replace("raw_line", "[\r\n\ufeff]", "\ufffd"))
    return write_scratch_files(
        lines.sparkSession, _build_replay_writer(sanitized, n_batches).text
    )


def _build_replay_writer(df: DataFrame, n_batches: int) -> DataFrameWriter:
    """Build a writer that produces enough files per batch to use all cores, without a shuffle."""
    rows_per_batch = df.count() / n_batches
    files_per_batch = task_count(
        df.sparkSession, rows_per_batch, ROWS_PER_FILE, MIN_ROWS_PER_FILE
    )
    return df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    )


def _set_mtimes_by_name(folder: Folder) -> int:
    """Set part file modification times in name order and return the file count.

    File streams read the oldest files first, so this makes them read in name order.
    """
    file_names = [name for name in folder.names() if name.startswith("part-")]
    now_millis = int(time.time() * 1000)
    for index, name in enumerate(file_names):
        folder.set_modified(name, now_millis - len(file_names) + index)
    return len(file_names)


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
