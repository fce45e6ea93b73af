"""Queries for recall methods other than Slope One, plus recommendation blending and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.exports import export_lists
from kindred.jobs.recall import neighbour_recall, saved_neighbour_recall
from kindred.jobs.till import till_recall
from kindred.jobs.tuning import tune_merge_weight
from kindred.operators import (
    activity,
    evaluation,
    item_based,
    sequences,
    serving,
    slope_one,
    till,
    user_based,
)
from kindred.operators.lookalikes import lookalikes
from kindred.operators.popularity import recommend_popular
from kindred.operators.ratings import (
    USER_ITEM_KEY,
    cluster_by_user,
    find_hot_items,
    get_rated_pairs,
)
from kindred.plans.common import (
    DISTANCE_RANK_EXPR,
    EDGES_CTE,
    EVENTS_CTE,
    HOT_ITEMS_CTE,
    ITEM_RANK_EXPR,
    DISTANCES_CTE,
    RATING_LINES_CTE,
    ITEM_SETS_CTE,
    IMPRESSIONS_CTE,
    SIMILAR_USERS_CTE,
    TOTALS_CTE,
    VECTORS_CTE,
    read_edges,
    read_events,
    read_latest_ratings,
    read_totals,
    read_vectors,
    rescaled_sql,
    triples_sql,
)
from kindred.plans.features import (
    PURCHASES_CTE,
    RANK_BLOCKS_SQL,
    SHARE_BLOCKS_SQL,
    STATISTIC_BLOCKS_SQL,
)
from kindred.plans.ratings import IMPLICIT_RATINGS_SQL
from kindred.plans.similarity import ITEM_LISTS, RESCALED_MERGED_EDGES_SQL
from kindred.plans.slope_one import (
    LISTS_FROM_FEED_SQL,
    PRUNED_LISTS_SQL,
    slope_one_pruned_top10,
)
from kindred.session import run_concurrently
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, materialize_all, new_work_folder

TOP_TEN_UNRATED_SELECT = f"""
SELECT *, {ITEM_RANK_EXPR} AS rank FROM scores ANTI JOIN totals USING (user_id, item_id)
QUALIFY rank <= 10"""

TARGETS_CTE = """
targets AS (
    SELECT user_id, item_id FROM holdout_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND rating > 0
    EXCEPT SELECT user_id, item_id FROM rating_events WHERE isfinite(rating))"""


def _neighbour_scores_sql(edges_table: str) -> str:
    return f"""
scores AS (
    SELECT user_1 AS user_id, item_id, sum(sim * rating) AS score, count(*) AS n_supporters
    FROM {edges_table} JOIN totals ON totals.user_id = user_2 WHERE rating > 0
    GROUP BY user_1, item_id)"""


def neighbour_recall_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute user similarity from raw rating lines and export user-based recommendations."""
    output = output or new_work_folder(spark, "neighbour-lists")
    lines = read_table(spark, data_dir, "rating_lines")
    return neighbour_recall(spark, lines, output)


NEIGHBOUR_RECALL_SQL = f"""
WITH {RATING_LINES_CTE},
totals AS (SELECT user_id, item_id, sum(rating) AS rating FROM good GROUP BY ALL),
{ITEM_SETS_CTE}, {SIMILAR_USERS_CTE}, {_neighbour_scores_sql("rating_lists")}
SELECT * EXCLUDE (n_supporters) FROM ({TOP_TEN_UNRATED_SELECT})
"""


def saved_similarity_recall_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate recommendations from raw rating lines and precomputed user similarities."""
    output = output or new_work_folder(spark, "neighbour-lists")
    ratings = read_table(spark, data_dir, "rating_lines")
    similarities = read_table(spark, data_dir, "similarity_lines")
    return saved_neighbour_recall(spark, ratings, similarities, output)


SAVED_NEIGHBOUR_RECALL_SQL = f"""
WITH totals AS (
    WITH {RATING_LINES_CTE} SELECT user_id, item_id, sum(rating) AS rating FROM good GROUP BY ALL),
saved AS (
    WITH {triples_sql("similarity_lines", "user_1", "user_2", "sim")}
    SELECT user_1, user_2, max(sim) AS sim FROM good
    WHERE user_1 <> user_2 AND sim > 0 GROUP BY ALL),
{_neighbour_scores_sql("saved")}
{TOP_TEN_UNRATED_SELECT}
"""


def till_recall_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export recommendations using ratings, features and merged neighbours from basket lines."""
    output = output or new_work_folder(spark, "neighbour-lists")
    return till_recall(spark, read_table(spark, data_dir, "basket_lines"), output)


TILL_RECALL_SQL = f"""
WITH totals AS ({IMPLICIT_RATINGS_SQL}), {ITEM_SETS_CTE}, {SIMILAR_USERS_CTE},
vectors AS (
    SELECT user_id,
           [count_min, count_mean, count_max, sessions_rank, price_min, price_mean, price_max,
            money_rank, size_min, size_mean, size_max, money_1, money_2, money_3, money_4,
            order_days_ratio, hour_1, hour_2, hour_3, hour_4] AS features
    FROM ({STATISTIC_BLOCKS_SQL}) JOIN ({RANK_BLOCKS_SQL}) USING (user_id)
    JOIN ({SHARE_BLOCKS_SQL}) USING (user_id)),
{DISTANCES_CTE},
sides AS (
    SELECT 'rating' AS side, user_1, user_2, sim FROM rating_lists
    UNION ALL SELECT 'feature', user_1, user_2, sim FROM near QUALIFY {DISTANCE_RANK_EXPR} <= 10),
merged AS (
    SELECT user_1, user_2, avg(scaled) AS sim
    FROM (SELECT *, {rescaled_sql("sim", "PARTITION BY side")} AS scaled FROM sides)
    GROUP BY user_1, user_2),
{_neighbour_scores_sql("merged")}
SELECT * EXCLUDE (n_supporters) FROM ({TOP_TEN_UNRATED_SELECT})
"""


def merge_weight_tuning_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate five rating/feature similarity weights on holdout data and write the best result."""
    output = output or new_work_folder(spark, "neighbours")
    tables = ("similarity_edges", "rating_events", "holdout_ratings")
    return tune_merge_weight(
        spark, *[read_table(spark, data_dir, name) for name in tables], output
    )


MERGE_WEIGHT_TRIALS_SQL = f"""
WITH {TOTALS_CTE}, {TARGETS_CTE},
weights(rating_pct) AS (VALUES (0), (25), (50), (75), (100)),
sides AS (
    SELECT rating_pct, user_1, user_2, unnest([rating_score, feature_score]) AS score,
           unnest([rating_pct, 100 - rating_pct]) AS weight
    FROM ({RESCALED_MERGED_EDGES_SQL}), weights),
edges AS (
    SELECT rating_pct, user_1, user_2, sum(weight * score) / sum(weight) AS sim
    FROM sides WHERE score IS NOT NULL AND weight > 0 GROUP BY ALL),
scores AS (
    SELECT rating_pct, user_1 AS user_id, item_id, sum(sim * rating) AS score
    FROM edges JOIN totals ON totals.user_id = user_2 WHERE rating > 0
    GROUP BY rating_pct, user_1, item_id),
lists AS (
    SELECT * FROM scores ANTI JOIN totals USING (user_id, item_id)
    QUALIFY row_number() OVER (
        PARTITION BY rating_pct, user_id ORDER BY round(score, 9) DESC, item_id) <= 10),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY user_id) AS part FROM targets)
SELECT rating_pct, count(DISTINCT user_id) AS n_served, count(part) AS n_hits,
       coalesce(sum(part), 0) / (SELECT nullif(count(DISTINCT user_id), 0) FROM targets)
           AS recall_at_10,
       row_number() OVER (ORDER BY n_hits DESC, abs(rating_pct - 50), rating_pct) = 1 AS chosen
FROM weights LEFT JOIN lists USING (rating_pct) LEFT JOIN shares USING (user_id, item_id)
GROUP BY rating_pct
"""


def user_cf_recommendations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export user-based collaborative filtering recommendations from stored neighbours."""
    output = output or new_work_folder(spark, "neighbour-lists")
    recs = user_based.from_neighbours(
        read_edges(spark, data_dir), read_totals(spark, data_dir)
    )
    return export_lists(recs, output)


USER_CF_SQL = f"WITH {TOTALS_CTE}, {EDGES_CTE}, {_neighbour_scores_sql('edges')} {TOP_TEN_UNRATED_SELECT}"


def diversified_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate user-based recommendations with at most two items per user and product class."""
    edges = read_edges(spark, data_dir)
    totals = read_totals(spark, data_dir)
    catalog = read_table(spark, data_dir, "item_catalog")
    return user_based.varied_from_neighbours(edges, totals, catalog)


DIVERSIFIED_LISTS_SQL = f"""
WITH {TOTALS_CTE}, {EDGES_CTE}, {_neighbour_scores_sql("edges")},
varied AS (
    SELECT user_id, item_id, class_id, score
    FROM scores ANTI JOIN totals USING (user_id, item_id) LEFT JOIN item_catalog USING (item_id)
    QUALIFY class_id IS NULL OR row_number() OVER (
        PARTITION BY user_id, class_id ORDER BY round(score, 9) DESC, item_id) <= 2)
SELECT *, {ITEM_RANK_EXPR} AS rank FROM varied QUALIFY rank <= 10
"""


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items to users with features but no ratings, from the nearest users with ratings."""
    return user_based.for_new_users(
        read_vectors(spark, data_dir), read_totals(spark, data_dir)
    )


COLD_START_SQL = f"""
WITH {TOTALS_CTE}, {VECTORS_CTE}, {DISTANCES_CTE},
guides AS (
    SELECT * FROM near
    WHERE user_1 NOT IN (SELECT user_id FROM totals) AND user_2 IN (SELECT user_id FROM totals)
    QUALIFY {DISTANCE_RANK_EXPR} <= 10),
{_neighbour_scores_sql("guides")}
SELECT * EXCLUDE (n_supporters) FROM ({TOP_TEN_UNRATED_SELECT})
"""


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the items most similar to each user's positively rated items (item-based CF)."""
    return item_based.recommend_from_similar_items(read_totals(spark, data_dir))


ITEM_CF_SQL = f"""
WITH {TOTALS_CTE}, {ITEM_LISTS},
scores AS (
    SELECT user_id, item_j AS item_id, sum(sim * rating) AS score
    FROM totals JOIN item_lists ON item_i = totals.item_id WHERE rating > 0
    GROUP BY user_id, item_j)
{TOP_TEN_UNRATED_SELECT}
"""


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items by three-step random walk probability on the user-item graph."""
    return item_based.recommend_from_random_walks(read_totals(spark, data_dir))


RANDOM_WALK_SQL = f"""
WITH {TOTALS_CTE}, {ITEM_SETS_CTE},
steps AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users FROM item_sets),
to_users AS (
    SELECT a.user_id, b.user_id AS via, sum(1 / a.set_size / a.n_users) AS chance
    FROM steps a JOIN steps b USING (item_id) GROUP BY ALL),
scores AS (
    SELECT t.user_id, item_id, sum(chance / set_size) AS score
    FROM to_users t JOIN steps ON steps.user_id = via GROUP BY ALL)
{TOP_TEN_UNRATED_SELECT}
"""


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent transitions from each item, for next-item recommendations."""
    return sequences.rank_next_items(read_events(spark, data_dir))


NEXT_ITEMS_SQL = f"""
WITH {EVENTS_CTE},
steps AS (
    SELECT item_id,
           lead(item_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), item_id) AS next_item
    FROM used WHERE rating > 0 AND rated_at IS NOT NULL GROUP BY user_id, item_id),
shares AS (
    SELECT item_id, next_item, count(*) AS n_users,
           count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
    FROM steps WHERE next_item IS NOT NULL GROUP BY item_id, next_item)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, next_item)::INT AS rank
FROM shares WHERE n_users >= 2 QUALIFY rank <= 10
"""


def repeat_purchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's repeat purchases, which all other recall methods exclude."""
    return till.recommend_repeat_purchases(read_table(spark, data_dir, "basket_lines"))


REPEAT_PURCHASES_SQL = f"""
WITH {PURCHASES_CTE},
days AS (SELECT DISTINCT user_id, item_id, timezone('UTC', bought_at)::DATE AS d FROM purchases),
scores AS (
    SELECT user_id, item_id, count(*) AS n_days,
           sum(pow(2, (d - (SELECT max(d) FROM days)) / 30)) AS score
    FROM days GROUP BY user_id, item_id HAVING n_days > 1)
SELECT *, {ITEM_RANK_EXPR} AS rank FROM scores QUALIFY rank <= 10
"""


def popular_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most popular items each known user has not rated, as a fallback."""
    pairs = get_rated_pairs(read_events(spark, data_dir))
    return recommend_popular(_read_known_users(spark, data_dir), pairs)


POPULAR_SQL = f"""
WITH {TOTALS_CTE}, {HOT_ITEMS_CTE},
users AS (SELECT user_id FROM rating_events UNION SELECT user_id FROM feature_updates)
SELECT user_id, item_id, n_raters,
       row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank
FROM (SELECT user_id, item_id, n_raters, rank AS place FROM users, hot WHERE user_id IS NOT NULL)
ANTI JOIN totals USING (user_id, item_id) QUALIFY rank <= 10
"""


def recall_blend_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Blend Slope One and user CF with a popularity fallback; publish on-sale items per user."""
    output = output or new_work_folder(spark, "serving-lists")
    totals = materialize(read_totals(spark, data_dir))
    slope_one_recs, user_cf_recs, popular_recs = run_concurrently(
        spark,
        lambda: slope_one_pruned_top10(spark, data_dir),
        lambda: user_based.from_neighbours(read_edges(spark, data_dir), totals),
        lambda: recommend_popular(_read_known_users(spark, data_dir), totals),
    )
    recs_by_source = {"slope_one": slope_one_recs, "user_cf": user_cf_recs}
    recs = serving.blend_lists(
        recs_by_source, popular_recs, read_table(spark, data_dir, "item_catalog")
    )
    return Output(spark, output).publish(recs)


BLENDED_LISTS_SQL = f"""
WITH sources AS (
    SELECT 'slope_one' AS source, user_id, item_id, score FROM ({PRUNED_LISTS_SQL})
    UNION ALL SELECT 'user_cf', user_id, item_id, score FROM ({USER_CF_SQL})),
merged AS (
    SELECT user_id, item_id, avg(scaled) AS score, if(count(*) = 2, 'both', min(source)) AS origin
    FROM (SELECT *, {rescaled_sql("score", "PARTITION BY source")} AS scaled FROM sources)
    GROUP BY user_id, item_id),
candidates AS (
    SELECT *, 0 AS place FROM merged
    UNION ALL SELECT user_id, item_id, NULL, 'popular', rank
    FROM ({POPULAR_SQL}) ANTI JOIN merged USING (user_id, item_id))
SELECT user_id, item_id, score, origin,
       row_number() OVER (
           PARTITION BY user_id ORDER BY place, round(score, 9) DESC, item_id)::INT AS rank
FROM candidates JOIN item_catalog USING (item_id) WHERE on_sale QUALIFY rank <= 10
"""


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product class, find non-customers with features similar to its top customers."""
    catalog = read_table(spark, data_dir, "item_catalog")
    return lookalikes(
        read_vectors(spark, data_dir), read_totals(spark, data_dir), catalog
    )


LOOKALIKE_AUDIENCE_SQL = f"""
WITH {TOTALS_CTE}, {VECTORS_CTE}, {DISTANCES_CTE},
customers AS (
    SELECT class_id, user_id, round(sum(rating), 9) AS total
    FROM totals JOIN item_catalog USING (item_id) WHERE class_id IS NOT NULL GROUP BY ALL),
models AS (
    SELECT * FROM customers SEMI JOIN vectors USING (user_id) WHERE total > 0
    QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY total DESC, user_id) <= 20),
prospects AS (
    SELECT class_id, user_1 AS user_id, user_2 AS like_user, distance
    FROM near JOIN models ON models.user_id = user_2
    QUALIFY row_number() OVER (
        PARTITION BY class_id, user_1 ORDER BY round(distance, 9), user_2) = 1)
SELECT *, row_number() OVER (
    PARTITION BY class_id ORDER BY round(distance, 9), user_id)::INT AS rank
FROM prospects ANTI JOIN customers USING (class_id, user_id) QUALIFY rank <= 100
"""


def recall_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for four recall methods on holdout positives unseen in training."""
    totals, latest = read_totals(spark, data_dir), read_latest_ratings(spark, data_dir)
    totals, latest = materialize_all(cluster_by_user(totals), cluster_by_user(latest))
    methods = {
        "slope_one": lambda: slope_one.recommend(latest, slope_one.train(latest)),
        "user_cf": lambda: user_based.from_neighbours(
            read_edges(spark, data_dir), totals, by_user=True
        ),
        "item_cf": lambda: item_based.recommend_from_similar_items(totals),
        "popular": lambda: recommend_popular(
            _read_known_users(spark, data_dir), totals
        ),
    }
    recs_by_method = dict(
        zip(methods, run_concurrently(spark, *methods.values()), strict=True)
    )
    positives = evaluation.get_holdout_positives(
        read_table(spark, data_dir, "holdout_ratings")
    )
    return evaluation.compute_ranking_metrics(
        recs_by_method, positives.join(totals, USER_ITEM_KEY, "anti")
    )


RANKING_METRICS_SQL = f"""
WITH lists AS (
    SELECT 'slope_one' AS method, user_id, item_id, rank FROM ({LISTS_FROM_FEED_SQL})
    UNION ALL SELECT 'user_cf', user_id, item_id, rank FROM ({USER_CF_SQL})
    UNION ALL SELECT 'item_cf', user_id, item_id, rank FROM ({ITEM_CF_SQL})
    UNION ALL SELECT 'popular', user_id, item_id, rank FROM ({POPULAR_SQL})),
{TARGETS_CTE},
users AS (
    SELECT user_id, n_targets,
           list_sum(list_transform(range(least(n_targets, 10)), lambda r: 1 / log2(r + 2))) AS best
    FROM (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id)),
hits AS (
    SELECT method, user_id, count(*) AS n, sum(1 / log2(rank + 1)) AS gain
    FROM lists JOIN targets USING (user_id, item_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users,
       avg(coalesce(n, 0) / 10) FILTER (user_id IS NOT NULL) AS precision_at_10,
       avg(coalesce(n, 0) / n_targets) AS recall_at_10,
       count(n) / nullif(count(user_id), 0) AS hit_rate,
       avg(coalesce(gain, 0) / best) AS ndcg_at_10
FROM (VALUES ('slope_one'), ('user_cf'), ('item_cf'), ('popular')) m(method)
LEFT JOIN users ON true LEFT JOIN hits USING (method, user_id) GROUP BY method
"""


def recall_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage and hot-item share of user-based recommendations per product class."""
    edges, totals = materialize_all(
        read_edges(spark, data_dir), read_totals(spark, data_dir)
    )
    recs = user_based.from_neighbours(edges, totals)
    catalog = read_table(spark, data_dir, "item_catalog")
    return evaluation.compute_catalog_coverage(recs, find_hot_items(totals), catalog)


CATALOG_COVERAGE_SQL = f"""
WITH lists AS ({USER_CF_SQL}), {TOTALS_CTE}, {HOT_ITEMS_CTE}
SELECT class_id, count(DISTINCT c.item_id) AS n_items, count(DISTINCT l.item_id) AS n_reached,
       n_reached / n_items AS coverage, count(user_id) AS n_slots,
       count(DISTINCT user_id) AS n_users, count(hot.item_id) / nullif(n_slots, 0) AS hot_share
FROM item_catalog c LEFT JOIN lists l ON l.item_id = c.item_id
LEFT JOIN hot ON hot.item_id = l.item_id
WHERE class_id IS NOT NULL GROUP BY class_id
"""


def slot_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hit rate per channel and slot, to help choose how many items to recommend."""
    impressions = read_table(spark, data_dir, "impressions")
    return activity.compute_slot_hit_rates(impressions, read_events(spark, data_dir))


SLOT_HIT_RATES_SQL = f"""
WITH {IMPRESSIONS_CTE}
SELECT coalesce(channel, 'unknown') AS channel, slot_no, count(*) AS n_shown,
       count(*) FILTER (hit) AS n_hits, n_hits / n_shown AS hit_rate
FROM shown GROUP BY 1, 2
"""


def _read_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users_with_features = read_table(spark, data_dir, "feature_updates").select(
        "user_id"
    )
    return (
        read_events(spark, data_dir)
        .select("user_id")
        .union(users_with_features)
        .dropna()
    )
