"""Brute-force reference implementations used to verify the Spark implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np


def slope_one_scores(ratings: Iterable[tuple], drop_zero: bool) -> list[tuple]:
    """Return ``(user, item, score)`` for every unrated item that Slope One can score."""
    by_user = defaultdict(dict)
    differences = defaultdict(list)
    for user, item, rating in ratings:
        by_user[user][item] = rating
    for user_ratings in by_user.values():
        for i, j in permutations(user_ratings, 2):
            differences[i, j].append(user_ratings[i] - user_ratings[j])
    predictions = defaultdict(list)
    for (i, j), pair_diffs in differences.items():
        for user, user_ratings in by_user.items():
            if (
                j in user_ratings
                and i not in user_ratings
                and (sum(pair_diffs) or not drop_zero)
            ):
                predictions[user, i] += [
                    user_ratings[j] + difference for difference in pair_diffs
                ]
    return [(*pair, sum(scores) / len(scores)) for pair, scores in predictions.items()]


def jaccard_pairs(sets: Mapping[int, set], threshold: float) -> list[tuple]:
    """Return ``(user_1, user_2, n_shared, sim)`` for the ordered pairs above the threshold."""
    pairs = [
        (a, b, sets[a] & sets[b], sets[a] | sets[b]) for a, b in permutations(sets, 2)
    ]
    sims = [
        (a, b, len(shared), len(shared) / len(union)) for a, b, shared, union in pairs
    ]
    return [pair for pair in sims if pair[-1] > threshold]


def pairs_within_distance(
    queries: Mapping, targets: Mapping, threshold: float
) -> list[tuple]:
    """Return ``(user_1, user_2, distance)`` for distinct users closer than the threshold."""
    pairs = [
        (a, b, math.dist(queries[a], targets[b]))
        for a in queries
        for b in targets
        if a != b
    ]
    return [pair for pair in pairs if pair[-1] < threshold]


def connected_components(nodes: Iterable[int], edges: Iterable[tuple]) -> list[tuple]:
    """Return ``(node, lowest node in its component, component size)`` for each node."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def modularity(edges: Iterable[tuple], community: Mapping[int, int]) -> float:
    """Return the weighted modularity, using the maximum edge weight for each pair of nodes."""
    weights, volumes = defaultdict(float), Counter()
    for a, b, sim in edges:
        weights[min(a, b), max(a, b)] = max(sim, weights[min(a, b), max(a, b)])
    for (a, b), weight in weights.items():
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    total = volumes.total()
    return 2 * internal / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def page_ranks(edges: Sequence[tuple]) -> list[tuple]:
    """Return ``(user, rank)`` pairs by solving the PageRank linear system directly."""
    users = sorted({user for edge in edges for user in edge[:2]})
    user_index = {user: n for n, user in enumerate(users)}
    transitions = np.zeros((len(users), len(users)))
    for a, b, sim in edges:
        transitions[user_index[b], user_index[a]] = sim
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(users)) - 0.85 * transitions / transitions.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.ones(len(users)))
    return list(zip(users, (ranks / ranks.sum()).tolist(), strict=True))


def k_core(ratings: Sequence[tuple], min_ratings: int) -> list[tuple]:
    """Return the ratings left after iteratively removing users and items with too few ratings."""
    while True:
        users, items = (Counter(row[column] for row in ratings) for column in (0, 1))
        filtered = [
            row for row in ratings if min(users[row[0]], items[row[1]]) >= min_ratings
        ]
        if len(filtered) == len(ratings):
            return filtered
        ratings = filtered


def min_max_scale(values: Mapping) -> dict:
    """Scale the values linearly to the range 3 to 5."""
    low = min(values.values())
    high = max(values.values())
    return {
        key: 3 + 2 * (value - low) / (high - low or 1) for key, value in values.items()
    }


def standardize(vectors: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the z-scores of each feature, or 0 for constant features."""
    matrix = np.array(vectors)
    varies = np.ptp(matrix, axis=0) > 0
    return (
        (matrix - matrix.mean(axis=0))
        * varies
        / np.where(varies, matrix.std(axis=0), 1)
    )


def area_under_curve(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return ROC AUC, the probability that a positive outscores a negative; ties count half."""
    is_positive, score = map(np.array, zip(*labelled_scores, strict=True))
    return float(
        (np.sign(score[is_positive, None] - score[~is_positive]).mean() + 1) / 2
    )
