"""Weighted PageRank on the neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.hashing import explode_salts, hash_salt
from kindred.operators.fixed_point import solve_fixed_point
from kindred.session import task_count
from kindred.storage.scratch import broadcast_if_small, materialize, stage

DAMPING = 0.85
# Each user's adjacency list is salted into bundles of up to roughly this many outgoing edges.
EDGES_PER_BUNDLE = 1_000
BUNDLES_PER_TASK = 500_000


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    rel_error: float = 0.001,
    edges_per_bundle: int = EDGES_PER_BUNDLE,
) -> DataFrame:
    """Compute PageRank as ``user_id, influence``, with relative error at most ``rel_error``.

    Dangling nodes use the normal teleport distribution, so ranks are proportional to the solution
    of ``x = 1 + damping * inflow(x)``. If an iteration changes no value by more than e, every value
    is within relative error e of its limit; normalizing by the total at most doubles that error.
    """
    edges = materialize(edges)
    users = stage(
        edges.selectExpr("stack(2, user_1, sim, user_2, NULL) AS (id, sim)")
        .groupBy("id")
        .agg(
            F.lit(1.0).alias("base"),
            F.sum("sim").alias("total_sim"),
            F.ceil(F.count("sim") / edges_per_bundle).alias("n_bundles"),
        )
    )
    weighted_edge = F.struct(
        "user_2", (F.col("sim") / F.col("total_sim") * damping).alias("share")
    )
    adjacency_lists = stage(
        edges.withColumnRenamed("user_1", "id")
        .join(broadcast_if_small(users), "id")
        .withColumn("bundle", hash_salt(F.col("n_bundles"), "user_2"))
        .repartition("id", "bundle")
        .groupBy("id", "bundle")
        .agg(F.collect_list(weighted_edge).alias("links"))
    )
    # Partition and cache the edges once so that each iteration shuffles only the ranks.
    # If an executor is lost, its partitions are recomputed from the staged table.
    n_tasks = task_count(edges.sparkSession, adjacency_lists.n_rows, BUNDLES_PER_TASK)
    graph = adjacency_lists.rows.repartition(n_tasks, "id", "bundle").persist()

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        salted_ranks = ranks.filter("n_bundles > 0").withColumn(
            "bundle", explode_salts(F.col("n_bundles"))
        )
        salted_ranks = salted_ranks.repartition(n_tasks, "id", "bundle").hint(
            "shuffle_hash"
        )
        out_edges = graph.join(salted_ranks, ["id", "bundle"]).selectExpr(
            "value", "inline(links)"
        )
        return out_edges.selectExpr("user_2 AS id", "value * share AS value")

    def propagate_two_hops(ranks: DataFrame) -> DataFrame:
        """Propagate ranks two hops per iteration to halve the number of tables written."""
        base_ranks = users.rows.selectExpr("id", "base AS value", "n_bundles")
        contributions = base_ranks.unionByName(
            propagate_ranks(ranks), allowMissingColumns=True
        ).groupBy("id")
        return propagate_ranks(
            contributions.agg(
                *[F.sum(name).alias(name) for name in ("value", "n_bundles")]
            )
        )

    try:
        ranks = solve_fixed_point(
            users.rows, propagate_two_hops, tolerance=rel_error / (2 + 2 * rel_error)
        )
    finally:
        graph.unpersist()
    total = ranks.agg(F.sum("value")).first()[0]
    return ranks.select(
        F.col("id").alias("user_id"), (F.col("value") / total).alias("influence")
    )
