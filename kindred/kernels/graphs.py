"""Graph algorithms that run locally on one partition of a graph's edges."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kindred.kernels.arrays import concat_batches


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each node the ``label`` and ``lot`` of its connected component's root.

    The root is the node with the smallest ``lot`` (priority value).
    """
    if not (edges := concat_batches(batches)):
        return
    endpoints = np.concatenate([edges["low"], edges["high"]])
    nodes, first_idx, endpoint_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priorities = np.concatenate([edges["low_lot"], edges["high_lot"]])[first_idx]
    # From here on, nodes are indexed in priority order.
    order = np.argsort(priorities, kind="stable")
    low, high = np.argsort(order)[endpoint_idx].reshape(2, -1)
    root = np.arange(len(nodes))
    while len(low):
        # Union-find: attach roots to their smallest linked root, compress paths, drop inner edges.
        np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_cross_edge = root[low] != root[high]
        low = root[low[is_cross_edge]]
        high = root[high[is_cross_edge]]
    columns = [nodes[order], nodes[order[root]], priorities[order[root]]]
    yield pa.record_batch(columns, names=["node", "label", "lot"])


def move_nodes(
    batches: Iterator[pa.RecordBatch], total_volume: float
) -> Iterator[pa.RecordBatch]:
    """Move each node to the community with the highest modularity gain until convergence.

    Each row links a ``node`` to a ``target`` community, via an ``other`` node if that node is also
    in this partition and can move. Returns ``node, label`` for the nodes that changed community.
    """
    adjacency = defaultdict(list)
    initial_labels = {}
    node_volume = {}
    community_volume = {}
    for batch in batches:
        node, community, target = (
            _values(batch[name]) for name in ("node", "own", "target")
        )
        edges = zip(
            _values(batch["other"]), target, _values(batch["weight"]), strict=True
        )
        for source, edge in zip(node, edges, strict=True):
            adjacency[source].append(edge)
        initial_labels.update(zip(node, community, strict=True))
        node_volume.update(zip(node, _values(batch["node_volume"]), strict=True))
        community_volume.update(
            zip(community, _values(batch["own_volume"]), strict=True)
        )
        community_volume.update(
            zip(target, _values(batch["target_volume"]), strict=True)
        )
    labels = dict(initial_labels)
    queue = deque(initial_labels)
    queued = set(initial_labels)
    while queue:
        node = queue.popleft()
        queued.remove(node)
        community = labels[node]
        community_volume[community] -= node_volume[node]
        link_weights = defaultdict(int, {community: 0})
        for neighbour, target, weight in adjacency[node]:
            link_weights[labels.get(neighbour, target)] += weight
        labels[node] = max(
            link_weights,
            key=lambda c: link_weights[c] * int(total_volume)
            - node_volume[node] * community_volume[c],
        )
        community_volume[labels[node]] += node_volume[node]
        for neighbour, _, _ in adjacency[node] if labels[node] != community else ():
            if neighbour in labels and neighbour not in queued:
                queued.add(neighbour)
                queue.append(neighbour)
    moved = np.int64(
        [pair for pair in labels.items() if pair[1] != initial_labels[pair[0]]]
    ).reshape(-1, 2)
    yield pa.record_batch([moved[:, 0], moved[:, 1]], names=["node", "label"])


def follow_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cascade k-core removals and yield the users and items that are certain to be pruned.

    ``user_spare`` and ``item_spare`` hold the number of pairs each can lose without being removed.
    """
    if not (pairs := concat_batches(batches)):
        return
    user_ids, user_idx = np.unique(pairs["user_id"], return_inverse=True)
    item_ids, item_idx = np.unique(pairs["item_id"], return_inverse=True)
    node_idx = np.concatenate([user_idx, len(user_ids) + item_idx])
    degree_slack = np.zeros(len(user_ids) + len(item_ids), np.int64)
    degree_slack[node_idx] = np.concatenate([pairs["user_spare"], pairs["item_spare"]])
    # Users and items share one index space; adjacency lists each node's neighbours in CSR layout.
    order = np.argsort(node_idx, kind="stable")
    adjacency = np.roll(node_idx, len(user_idx))[order]
    offsets = np.searchsorted(node_idx[order], np.arange(len(degree_slack) + 1))
    to_remove = np.flatnonzero(degree_slack < 0).tolist()
    while to_remove:
        node = to_remove.pop()
        neighbours = adjacency[offsets[node] : offsets[node + 1]]
        degree_slack[neighbours] -= 1
        to_remove += neighbours[degree_slack[neighbours] == -1].tolist()
    removed = np.flatnonzero(degree_slack < 0)
    columns = [removed < len(user_ids), np.concatenate([user_ids, item_ids])[removed]]
    yield pa.record_batch(columns, names=["is_user", "id"])


def _values(column: pa.Array) -> list[int | None]:
    """Convert an integer column to a list via NumPy, which is much faster than ``to_pylist``."""
    values = column.fill_null(0).to_numpy().astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()
