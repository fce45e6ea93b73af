"""Top-k two-hop neighbours for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import rank_key
from kindred.operators.blending import EDGE_KEY
from kindred.operators.ranking import LIST_LENGTH, prune_list_candidates, top_k
from kindred.operators.skew import fan_out_join
from kindred.storage.scratch import broadcast_if_small, materialize, stage

# Users with an out-degree above this threshold are treated as hubs.
LONG_LIST = 100


def second_hop(
    edges: DataFrame, k: int = LIST_LENGTH, long_list: int = LONG_LIST
) -> DataFrame:
    """Return ``user_1, user_2, sim, n_paths, rank`` for the top k users exactly two hops away.

    ``sim`` is the maximum similarity product over all paths. A hub generates in-degree times
    out-degree paths, but only its highest-ranked edges can reach a non-hub user's top k. The search
    therefore uses only those edges, then counts all paths for the selected pairs.
    """
    edges = materialize(edges)
    hubs = stage(edges.groupBy("user_1").count().filter(F.col("count") > long_list))
    if not hubs.n_rows:
        return _top_k_endpoints(edges, edges, k)
    hub_edges = materialize(edges.join(broadcast_if_small(hubs), "user_1", "semi"))
    non_hub_edges = materialize(edges.join(broadcast_if_small(hubs), "user_1", "anti"))
    # Keep enough edges to leave k candidates after excluding the user and their direct neighbours.
    min_sim = edges.agg(F.min("sim")).first()[0]
    top_hub_edges = materialize(
        prune_list_candidates(hub_edges, k + long_list + 1, min_sim)
    )
    top_pairs = _top_k_endpoints(
        non_hub_edges, non_hub_edges.union(top_hub_edges), k
    ).drop("n_paths")
    pairs_with_counts = (
        top_pairs.join(
            non_hub_edges.select("user_1", F.col("user_2").alias("via")), "user_1"
        )
        .join(edges.select(*EDGE_KEY).toDF("via", "user_2"), ["via", "user_2"])
        .groupBy(*top_pairs.columns)
        .agg(F.count("*").alias("n_paths"))
    )
    return _top_k_endpoints(hub_edges, edges, k).unionByName(pairs_with_counts)


def _top_k_endpoints(
    first_edges: DataFrame, second_edges: DataFrame, k: int
) -> DataFrame:
    paths = fan_out_join(
        first_edges.toDF("user_1", "via", "first_sim"),
        second_edges.toDF("via", "user_2", "second_sim"),
        "via",
    )
    path_scores = paths.select(
        *EDGE_KEY, (F.col("first_sim") * F.col("second_sim")).alias("sim")
    )
    # Union in direct edges with a null score so the aggregation flags them, avoiding an anti-join.
    endpoints = (
        path_scores.filter(F.col("user_1") != F.col("user_2"))
        .union(first_edges.select(*EDGE_KEY, F.lit(None)))
        .groupBy(*EDGE_KEY)
        .agg(
            F.max("sim").alias("sim"),
            F.count("*").alias("n_paths"),
            F.bool_or(F.col("sim").isNull()).alias("is_direct"),
        )
    )
    candidates = endpoints.filter(~F.col("is_direct")).drop("is_direct")
    return top_k(candidates, ["user_1"], [rank_key("sim").desc(), "user_2"], k)
