"""Connected components by iterative graph contraction.

Each iteration labels the components within every edge partition, picks each node's lowest-hash
label across partitions, and merges nodes that share a label. Ordering labels by hash rather than
id means that even a long chain of ascending ids shrinks by a constant factor per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.graph.edges import to_undirected, distinct_users
from kindred.kernels.graphs import label_components
from kindred.operators.skew import Join, lookup_join
from kindred.session import task_count
from kindred.storage.scratch import StagedTable, materialize, stage

LINK_COLUMNS = ["low", "high"]
LINKS_PER_TASK = 2_000_000
MIN_LINKS_PER_TASK = 10_000


def mutual_components(edges: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size``, connecting only mutual neighbours."""
    pairs = materialize(to_undirected(edges))
    labels = component_labels(pairs.dropna().select(*LINK_COLUMNS))
    users = distinct_users(pairs).select("user_id", F.col("user_id").alias("label"))
    return assign_group_ids(relabel(users, labels), "component")


def component_labels(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, join: Join = lookup_join
) -> StagedTable:
    """Map each ``low, high`` endpoint to its component's lowest-hash node, as ``node, label``."""
    spark = edges.sparkSession
    remaining = stage(edges)
    label_history = []
    hash_cols = {f"{endpoint}_lot": F.xxhash64(endpoint) for endpoint in LINK_COLUMNS}
    while True:
        n_tasks = task_count(
            spark, remaining.n_rows, links_per_task, MIN_LINKS_PER_TASK
        )
        df = remaining.rows
        partitioned_df = (
            df.coalesce(1) if n_tasks == 1 else df.repartition(n_tasks, *LINK_COLUMNS)
        )
        labels = stage(
            partitioned_df.withColumns(hash_cols)
            .mapInArrow(label_components, "node bigint, label bigint, lot bigint")
            .groupBy("node")
            .agg(F.min_by("label", "lot").alias("label"))
        )
        if n_tasks == 1:
            break
        label_history.append(labels)
        contracted_edges = relabel_links(remaining.rows, labels, join).filter(
            F.col("low") != F.col("high")
        )
        previous = remaining
        remaining = stage(contracted_edges.distinct())
        previous.drop()
    for earlier_labels in reversed(label_history):
        labels = stage(relabel(earlier_labels.rows, labels, join=join))
    return labels


def relabel_links(
    edges: DataFrame, labels: StagedTable, join: Join = lookup_join
) -> DataFrame:
    """Replace each endpoint with its label, if any, and reorder so that ``low <= high``."""
    columns = edges.columns
    for endpoint in LINK_COLUMNS:
        edges = relabel(edges, labels, endpoint, join)
    return edges.withColumns(
        {"low": F.least(*LINK_COLUMNS), "high": F.greatest(*LINK_COLUMNS)}
    ).select(columns)


def relabel(
    df: DataFrame, labels: StagedTable, column: str = "label", join: Join = lookup_join
) -> DataFrame:
    """Replace a column's values with their labels, leaving unmatched values unchanged."""
    joined_df = join(df, labels.renamed(column, "new_label"), column, "left")
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        df.columns
    )


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Map ``user_id, label`` to ``user_id, <prefix>_id, <prefix>_size``.

    Each group's id is its lowest user id.
    """
    members = materialize(members)
    groups = members.groupBy("label").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup_join(members, stage(groups), "label").drop("label")
