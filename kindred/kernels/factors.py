"""Alternating least squares (ALS) steps for one shard of users or one block of items.

A shard's ratings arrive in bundles. Sums over all users or all items are stored in rows whose
``item_id`` is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kindred.kernels.arrays import (
    Columns,
    search_sorted,
    iter_groups,
    lists_to_matrix,
    matrix_to_lists,
    stable_argsort,
    iter_slices,
    unbundle,
)
from kindred.kernels.leaders import TopKAccumulator
from kindred.kernels.scoring import BATCH_CELLS, RESULT, rule_out

# Ratings per batch of normal equations. Each user's or item's system counts as rank extra ratings.
BATCH_RATINGS = 1 << 15
# Number of user fits under Huber loss, each weighted by the residuals of the previous fit.
REWEIGHTING_ITERATIONS = 2


class Objective(NamedTuple):
    """The loss function that the factors minimise.

    Explicit feedback uses the squared error of the ratings. Implicit feedback (Hu, Koren and
    Volinsky, 2008) uses the squared error against a preference of 1 for rated pairs and 0 for all
    others, with rated pairs weighted by 1 plus the rating. Both apply L2 regularisation to each
    vector, scaled by ``penalty`` times its number of ratings. For residuals above ``usual_error``,
    the loss of an explicit rating grows only linearly (Huber loss).
    """

    rank: int
    penalty: float
    implicit: bool
    usual_error: float | None = None


def fit_users(ratings: pa.Table, items: pa.Table, goal: Objective) -> pa.Table:
    """Solve for a shard's user factors given the item factors, returning ``user_id, factors``."""
    user_ids, _, factors, _ = _solve_users(unbundle(ratings), items, goal)
    return pa.table({"user_id": user_ids, "factors": matrix_to_lists(factors)})


def item_equations(ratings: pa.Table, items: pa.Table, goal: Objective) -> pa.Table:
    """Fit a shard's users and return its partial item normal equations as ``item_id, values``."""
    rows = unbundle(ratings)
    _, user_idx, factors, weights = _solve_users(rows, items, goal)
    item_ids, item_idx = np.unique(rows["item_id"], return_inverse=True)
    equations = np.zeros((len(item_ids) + 1, goal.rank, goal.rank + 1))
    for batch_idx, batch_equations in _build_normal_equations(
        item_idx, user_idx, rows["rating"], weights, factors, goal
    ):
        equations[batch_idx] = batch_equations
    equations[-1, :, :-1] = factors.T @ factors * goal.implicit
    return _with_common_row(
        item_ids, matrix_to_lists(equations.reshape(len(equations), -1))
    )


def fit_items(partial_equations: pa.Table, goal: Objective) -> pa.Table:
    """Sum and solve a block's normal equations, returning item factors as ``item_id, values``."""
    item_rows, common = _split_common(partial_equations)
    if not item_rows.num_rows:
        return item_rows.select(["item_id", "values"])
    item_ids, item_idx = np.unique(item_rows["item_id"].to_numpy(), return_inverse=True)
    equations = np.tile(common, (len(item_ids), 1))
    for idx, values in zip(item_idx, lists_to_matrix(item_rows["values"]), strict=True):
        equations[idx] += values
    factors = _solve(equations.reshape(len(item_ids), goal.rank, -1))
    gram = np.pad(factors.T @ factors * goal.implicit, ((0, 0), (0, 1))).reshape(1, -1)
    return _with_common_row(
        item_ids, pa.concat_arrays([matrix_to_lists(factors), matrix_to_lists(gram)])
    )


def best_items(users: Columns, items: Columns, k: int) -> pa.Table:
    """Return each user's top-k items by dot product, excluding ``rater, rated_item`` pairs."""
    if not len(users["user_id"]):
        return RESULT.empty_table()
    user_order = np.argsort(users["user_id"])
    item_order = np.argsort(items["item_id"])
    user_ids = users["user_id"][user_order]
    item_ids = items["item_id"][item_order]
    user_idx, user_found = search_sorted(user_ids, users["rater"])
    item_idx, item_found = search_sorted(item_ids, users["rated_item"])
    excluded_cells = np.sort(
        (user_idx * len(item_ids) + item_idx)[user_found & item_found]
    )
    user_factors = users["factors"][user_order]
    item_factors_t = items["factors"][item_order].T.copy()
    top_k = TopKAccumulator(np.full(len(user_ids), -np.inf), k)
    batch_size = max(1, BATCH_CELLS // len(item_ids))
    for start in range(0, len(user_ids), batch_size):
        batch_idx = np.arange(start, min(start + batch_size, len(user_ids)))
        scores = user_factors[batch_idx] @ item_factors_t
        rule_out(scores, batch_idx * len(item_ids), excluded_cells)
        top_k.offer_matrix(batch_idx, item_ids, scores)
    top_user_idx, top_item_ids, top_scores = top_k.settle()
    return pa.table([user_ids[top_user_idx], top_item_ids, top_scores], schema=RESULT)


def _solve_users(
    rows: Columns, items: pa.Table, goal: Objective
) -> tuple[np.ndarray, ...]:
    """Return the shard's user ids, each rating's user index, user factors and rating weights."""
    items, common = _split_common(items)
    item_idx = np.searchsorted(items["item_id"].to_numpy(), rows["item_id"])
    user_ids, user_idx = np.unique(rows["user_id"], return_inverse=True)
    user_factors = np.zeros((len(user_ids), goal.rank))
    item_factors = lists_to_matrix(items["values"])

    def compute_weights() -> np.ndarray:
        if goal.usual_error is None:
            return np.ones(len(user_idx))
        factor_pairs = (
            (user_factors[user_idx[chunk]], item_factors[item_idx[chunk]])
            for chunk in iter_slices(len(user_idx))
        )
        predictions = np.concatenate(
            [np.einsum("ij,ij->i", *pair) for pair in factor_pairs]
        )
        errors = np.abs(rows["rating"] - predictions)
        return goal.usual_error / np.maximum(errors, goal.usual_error)

    for _ in range(1 if goal.usual_error is None else REWEIGHTING_ITERATIONS):
        for batch_idx, equations in _build_normal_equations(
            user_idx, item_idx, rows["rating"], compute_weights(), item_factors, goal
        ):
            user_factors[batch_idx] = _solve(equations + common.reshape(goal.rank, -1))
    return user_ids, user_idx, user_factors, compute_weights()


def _build_normal_equations(
    target_idx: np.ndarray,
    fixed_idx: np.ndarray,
    ratings: np.ndarray,
    weights: np.ndarray,
    fixed_factors: np.ndarray,
    goal: Objective,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield target (user or item) indices and their normal equations, batched by rating count.

    Each system is an augmented matrix with the right-hand side as its last column.
    """
    order = stable_argsort(target_idx)
    counts = np.bincount(target_idx)
    starts = np.cumsum(counts) - counts

    def sum_outer_products(entry_idx: np.ndarray) -> np.ndarray:
        factors = fixed_factors[fixed_idx[entry_idx]]
        observed = ratings[entry_idx, None]
        sides = (
            [factors * observed, 1 + observed] if goal.implicit else [factors, observed]
        )
        return (factors * weights[entry_idx, None]).transpose(0, 2, 1) @ np.concatenate(
            sides, axis=2
        )

    for n_ratings, targets in iter_groups(counts):
        n_batches = min(
            len(targets), 1 + len(targets) * (n_ratings + goal.rank) // BATCH_RATINGS
        )
        offset_chunks = np.array_split(
            np.arange(n_ratings), 1 + n_ratings // BATCH_RATINGS
        )
        for batch_idx in np.array_split(targets, n_batches):
            equations = sum(
                sum_outer_products(order[starts[batch_idx, None] + offsets])
                for offsets in offset_chunks
            )
            yield batch_idx, equations + goal.penalty * n_ratings * np.eye(
                goal.rank, goal.rank + 1
            )


def _solve(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[:, :, :-1], equations[:, :, -1:])[:, :, 0]


def _split_common(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted per-item rows and the sum of the shared rows (null ``item_id``)."""
    common = lists_to_matrix(table.filter(table["item_id"].is_null())["values"]).sum(
        axis=0
    )
    return table.filter(table["item_id"].is_valid()).sort_by("item_id"), common


def _with_common_row(ids: np.ndarray, values: pa.Array) -> pa.Table:
    item_id = pa.concat_arrays([pa.array(ids), pa.nulls(1, pa.int64())])
    return pa.table({"item_id": item_id, "values": values})
