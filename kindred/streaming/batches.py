"""Helpers for splitting historical data into backfill batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.times import utc_midnight, utc_month


def split_by_month(rows: DataFrame, time_col: str) -> dict[int, DataFrame]:
    """Split rows into one batch per UTC calendar month, keyed by a YYYYMM label such as 202503."""
    batches = {}
    for (year_month,) in rows.select(utc_month(time_col)).distinct().collect():
        year, month = divmod(year_month, 100)
        start = utc_midnight(year, month, 1)
        end = utc_midnight(year + month // 12, month % 12 + 1, 1)
        batches[year_month] = rows.filter(
            (F.col(time_col) >= start) & (F.col(time_col) < end)
        )
    return batches


def split_by_id_range(
    rows: DataFrame, id_col: str, n_batches: int
) -> dict[int, DataFrame]:
    """Split rows into batches by ascending, equal-width ranges of an integer column."""
    min_id, max_id = rows.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return {}
    step = (max_id - min_id) // n_batches + 1
    return {
        label: rows.filter(
            F.col(id_col).between(start_id, min(start_id + step - 1, max_id))
        )
        for label, start_id in enumerate(range(min_id, max_id + 1, step))
    }
