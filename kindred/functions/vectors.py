"""Arithmetic on ``array<double>`` columns of a known width, and hand-over to Spark ML.

The sums are spelled out position by position: unlike ``aggregate`` and ``zip_with``, plain
arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without loss of precision."""
    return f"double('{float(value)!r}')"


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal in a single JVM call."""
    return F.expr(f"array({', '.join(map(double_sql, values))})")


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two array columns."""
    return _sum_terms(f"{left}[{i}] * {right}[{i}]" for i in range(width))


def dot_constant(vector_col: str, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and constant weights."""
    return _sum_terms(
        f"{vector_col}[{i}] * {double_sql(w)}" for i, w in enumerate(weights)
    )


def euclidean_distance(left: str, right: str, width: int) -> Column:
    """Compute the Euclidean distance between two array columns."""
    return F.sqrt(
        _sum_terms(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(width))
    )


def mean_vector(vector_col: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise mean of an array column."""
    return F.expr(
        f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(width))})"
    )


def sparse_ml_vector(size_col: str, indices_col: str, values_col: str) -> Column:
    """Build a Spark ML vector; the sparse counterpart of ``pyspark.ml.functions.array_to_vector``.

    Indices must be ascending, and both the indices and the size must fit in 32 bits. A JSON round
    trip is the only way to build a sparse vector without leaving the JVM.
    """
    udt_struct = F.struct(
        F.lit(0).alias("type"),
        F.col(size_col).cast("int").alias("size"),
        F.col(indices_col).cast("array<int>").alias("indices"),
        F.col(values_col).alias("values"),
    )
    vector_json = F.to_json(F.struct(udt_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _sum_terms(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(terms) or "0D")
