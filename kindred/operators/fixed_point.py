"""Solve ``value = base + propagate(value)`` over a table of IDs, for an affine ``propagate``."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.vectors import double_sql
from kindred.storage.scratch import stage

# Number of recent iterations that Anderson acceleration combines into the next estimate.
HISTORY_SIZE = 8
MAX_ITERATIONS = 500
# Relative changes below this threshold are treated as floating-point noise.
NOISE_FLOOR = 1e-12


def solve_fixed_point(
    initial_df: DataFrame, propagate: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate until no value changes by more than ``tolerance``, and return ``id, value``.

    ``initial_df`` has ``id``, ``base`` and any columns that ``propagate`` needs. ``propagate``
    receives these plus the current ``value`` and returns (ID, term) rows, which are summed per ID.

    Each iteration is a full pass over the data, so Anderson acceleration is used to converge
    faster: an iteration starts from the combination of recent results with the smallest residual.
    The weights need only a few dot products, which are computed while the iteration is staged.
    """
    # History columns shift by one lag per iteration, so all iterations reuse the generated code.
    history_cols = [
        f"{name}_{lag}" for lag in range(HISTORY_SIZE) for name in ("result", "change")
    ]
    latest_exprs = ["base + coalesce(total, 0)", "base + coalesce(total, 0) - value"]
    shift_exprs = [
        f"{old} AS {new}"
        for old, new in zip(latest_exprs + history_cols, history_cols, strict=False)
    ]
    dot_products = F.array(
        *[F.expr(f"sum(change_0 * change_{lag})") for lag in range(HISTORY_SIZE)]
    )
    max_residual = F.expr(
        f"coalesce(max(abs(change_0) - abs(result_0) * {NOISE_FLOOR}), 0)"
    )

    state = stage(initial_df)
    df = state.rows.selectExpr(
        "*", "base AS value", *[f"0D AS {name}" for name in history_cols]
    )
    gram_matrix = np.zeros((HISTORY_SIZE, HISTORY_SIZE))
    for iteration in range(1, MAX_ITERATIONS + 1):
        terms = propagate(df.select(*initial_df.columns, "value")).toDF("id", "term")
        totals = terms.groupBy("id").agg(F.sum("term").alias("total")).hint("merge")
        df = df.join(totals, "id", "left").selectExpr(*initial_df.columns, *shift_exprs)
        previous_state = state
        state = stage(df, dots=dot_products, worst=max_residual)
        previous_state.drop()
        if state.figures["worst"] <= tolerance:
            return state.rows.selectExpr("id", "result_0 AS value")
        gram_matrix = np.roll(gram_matrix, 1, axis=(0, 1))
        gram_matrix[0, :] = gram_matrix[:, 0] = list(state.figures["dots"])
        weights = enumerate(_solve_mixing_weights(gram_matrix[:iteration, :iteration]))
        estimate_expr = " + ".join(
            f"{double_sql(weight)} * result_{lag}" for lag, weight in weights
        )
        df = state.rows.selectExpr("*", f"{estimate_expr} AS value")
    raise RuntimeError(f"no convergence within {MAX_ITERATIONS} steps")


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the L2 norm of the combined residuals."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()
