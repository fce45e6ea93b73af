"""Exact Jaccard similarity self-join with adaptive prefix filtering and connected components.

Shingles are sorted globally by ascending frequency. Two similar sets must then share a shingle
within short prefixes, and extending both prefixes by one guarantees one more match. A longer prefix
produces more join rows but leaves fewer candidate pairs to verify, so each set uses the prefix
length with the lowest estimated cost (Wang, Li and Feng, 2012).

A large cluster of near-duplicates would still produce a quadratic number of pairs. To avoid this,
each set is first compared with pivots: the most representative sets containing its prefix shingles.
This connects most of a cluster in linear work, and the full join then only compares sets in
different components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.graph.components import component_labels, relabel
from kindred.llm.kernels.shingles import BITMAP_WORDS
from kindred.operators.skew import FanOut, salted_join
from kindred.storage.scratch import StagedTable, broadcast_if_small, materialize, stage

MAX_MATCHES = 8
# Cost per shingle of verifying a candidate pair, relative to one row of the prefix join.
VERIFY_COST = 0.05
# Number of pivots each set is compared with before the full join.
FIRST_TRIES = 2

POSTING_COLUMNS = ["node", "size", "rest", "matches"]


def min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of shingles a set of this size shares with any similar set."""
    return F.ceil(size * percent / 100)


def similar_set_labels(sets: DataFrame, percent: int) -> StagedTable:
    """Return component labels (``node, label``) for sets that are similar to at least one other.

    ``sets`` must contain distinct sets, with columns ``node, size, shingles, bitmap``. Two sets
    share a label if they are connected in the similarity graph.
    """
    entries = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    counts = materialize(entries.groupBy("shingle").count().filter(F.col("count") > 1))
    shared_shingles = salted_join(entries, counts, "shingle", counts=counts)
    postings = materialize(adaptive_prefixes(shared_shingles, percent))

    edges = materialize(
        _verified(_initial_candidates(postings, counts, percent), sets, percent)
    )
    labelled_postings = relabel(
        postings.withColumn("label", F.col("node")), component_labels(edges)
    )
    remaining_candidates = _unconnected_candidates(
        labelled_postings, counts, sets, percent
    )
    return component_labels(edges.union(_verified(remaining_candidates, sets, percent)))


def adaptive_prefixes(shared_shingles: DataFrame, percent: int) -> DataFrame:
    """Choose the lowest-cost prefix for each set and return one posting per prefix shingle.

    ``shared_shingles`` holds each set's shingles whose frequency (``count``) is at least two.
    Shingles unique to one set sort first but cannot match, so they only consume prefix positions.

    ``matches`` is the guaranteed prefix overlap with any similar set that requires as many matches.
    ``rest`` is the number of shingles from this position to the end of the set. ``typicality`` is
    high when the set's shingles occur in many other sets.
    """
    sorted_sets = shared_shingles.groupBy("node", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"),
        (F.sum(1 - 1 / F.col("count")) / F.col("size")).alias("typicality"),
    )
    overlap = min_overlap(F.col("size"), percent)
    slack = (F.size("shared") - overlap).cast("int")

    def estimate_cost(matches: Column) -> Column:
        prefix = F.slice("shared", 1, slack + matches)
        join_rows = F.aggregate(prefix, F.lit(0.0), lambda acc, x: acc + x["count"] - 1)
        # Each candidate accounts for at least ``matches`` join rows.
        verify_cost = join_rows / matches * F.col("size") * VERIFY_COST
        return F.struct(
            (join_rows + verify_cost).alias("cost"), matches.alias("matches")
        )

    match_options = F.sequence(
        F.lit(1), F.least(overlap, F.lit(MAX_MATCHES)).cast("int")
    )
    prefix = F.slice("shared.shingle", 1, slack + F.col("matches"))
    return (
        sorted_sets.filter(slack >= 0)
        .withColumn(
            "matches", F.array_min(F.transform(match_options, estimate_cost))["matches"]
        )
        .withColumn("n_shared", F.size("shared"))
        .select("*", F.posexplode(prefix).alias("place", "shingle"))
        .withColumn("rest", F.col("n_shared") - F.col("place"))
        .select("shingle", *POSTING_COLUMNS, "typicality")
    )


def _initial_candidates(
    postings: DataFrame, counts: DataFrame, percent: int
) -> DataFrame:
    """Return each set's top candidates among the pivots (highest typicality per prefix shingle)."""
    pivots = postings.groupBy("shingle").agg(
        F.max(F.struct("typicality", *POSTING_COLUMNS)).alias("best")
    )
    pivots = _add_other_prefix(materialize(pivots.select("shingle", "best.*")))
    candidates = _filter_candidate_pairs(
        salted_join(postings, pivots, "shingle", counts=counts), percent
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("n_met"), "other_node")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= FIRST_TRIES)


def _unconnected_candidates(
    postings: DataFrame, counts: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all cross-component candidates without self-joining a shingle's largest component."""
    cross_component_shingles = materialize(
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("main"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
    )
    postings = materialize(
        salted_join(postings, cross_component_shingles, "shingle", counts=counts)
        .join(sets.select("node", "bitmap"), "node")
        .withColumn("is_main", F.col("label") == F.col("main"))
        .select("shingle", *POSTING_COLUMNS, "label", "is_main", "bitmap")
    )
    minor_postings = postings.filter(~F.col("is_main"))
    left, right, join_keys = FanOut.measure(
        minor_postings, _add_other_prefix(postings), "shingle"
    ).dealt()
    # The Hamming distance between bitmaps is a lower bound on the sets' symmetric difference size.
    hamming_sql = " + ".join(
        f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    prefix_matches = left.join(right, join_keys).filter(
        (F.col("label") != F.col("other_label"))
        & (F.col("other_is_main") | (F.col("node") < F.col("other_node")))
        & (
            F.expr(hamming_sql)
            <= F.col("size") + F.col("other_size") - 2 * _min_pair_overlap(percent)
        )
    )
    # A pair's orientation can vary by shingle, so normalise it before aggregating the matches.
    ordered_pair = {
        "node": F.least("node", "other_node"),
        "other_node": F.greatest("node", "other_node"),
    }
    return _filter_candidate_pairs(prefix_matches.withColumns(ordered_pair), percent)


def _filter_candidate_pairs(prefix_matches: DataFrame, percent: int) -> DataFrame:
    """Apply count and positional filters, keeping pairs that can still reach the minimum overlap."""
    min_matches = F.least("matches", "other_matches")
    slack = F.least("rest", "other_rest") - _min_pair_overlap(percent)
    return (
        prefix_matches.filter(
            (F.col("node") != F.col("other_node")) & (slack + min_matches > 0)
        )
        .groupBy("node", "other_node", min_matches.alias("needed"))
        .agg(F.count("*").alias("n_met"), F.max(slack).alias("room"))
        .filter((F.col("n_met") >= F.col("needed")) & (F.col("room") >= 0))
    )


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs (``low, high``) whose exact Jaccard similarity meets the threshold."""
    node_cols = ["node", "other_node"]
    pairs = materialize(candidates.select(node_cols))
    node_counts = stage(
        pairs.unpivot([], node_cols, "end", "id").groupBy("end", "id").count()
    )
    for node_col in node_cols:
        counts = (
            broadcast_if_small(node_counts)
            .filter(F.col("end") == node_col)
            .select("id", "count")
        )
        paired_sets = sets.join(counts, F.col("node") == F.col("id"), "left_semi")
        lookup = paired_sets.select(
            F.col("node").alias(node_col), F.col("shingles").alias(f"{node_col}_set")
        )
        pairs = salted_join(pairs, lookup, node_col, counts=counts)
    overlap = F.size(F.array_intersect("node_set", "other_node_set")).cast("bigint")
    total_size = F.size("node_set").cast("bigint") + F.size("other_node_set")
    similar_pairs = pairs.filter((100 + percent) * overlap >= percent * total_size)
    return similar_pairs.select(
        F.least(*node_cols).alias("low"), F.greatest(*node_cols).alias("high")
    )


def _min_pair_overlap(percent: int) -> Column:
    """Return the minimum overlap for two sets of known sizes to meet the similarity threshold."""
    return F.ceil((F.col("size") + F.col("other_size")) * percent / (100 + percent))


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.toDF(
        *[c if c == "shingle" else f"other_{c}" for c in postings.columns]
    )
