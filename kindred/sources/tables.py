"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, "
        "rated_at timestamp, arrived_at timestamp"
    ),
    "rating_lines": "line_no bigint, file_name string, raw_line string",
    "holdout_ratings": "user_id bigint, item_id bigint, rating double",
    "feature_lines": "line_no bigint, block_name string, raw_line string",
    "feature_updates": (
        "update_id bigint, user_id bigint, block_no int, vals array<double>, computed_at timestamp"
    ),
    "similarity_lines": "line_no bigint, sim_source string, raw_line string",
    "similarity_edges": "user_1 bigint, user_2 bigint, sim double, sim_source string",
    "basket_lines": (
        "line_id bigint, basket_id bigint, user_id bigint, item_id bigint, quantity int, "
        "unit_price decimal(9,2), bought_at timestamp"
    ),
    "impressions": (
        "impression_id bigint, user_id bigint, item_id bigint, channel string, slot_no int, "
        "shown_at timestamp"
    ),
    "item_catalog": "item_id bigint, class_id bigint, item_name string, on_sale boolean",
    "projection_axes": "table_no bigint, axis array<double>",
}

# A Parquet table path or a DataFrame.
TableSource = str | DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table with its declared schema."""
    return resolve_table(spark, table_path(data_dir, name), name)


def resolve_table(spark: SparkSession, source: TableSource, name: str) -> DataFrame:
    """Resolve a job input to a DataFrame. A path is read with the named table's schema."""
    return (
        spark.read.schema(SCHEMAS[name]).parquet(source)
        if isinstance(source, str)
        else source
    )


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, such as model parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
