"""Queries that load, clean and transform ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.jobs import exports, loading
from kindred.operators import profiling, ratings, till
from kindred.operators.blending import rescale
from kindred.operators.ids import build_id_dictionary
from kindred.plans.common import (
    EVENTS_CTE,
    FIELDS_EXPR,
    HOT_ITEMS_CTE,
    RATING_LINES_CTE,
    ITEM_SETS_CTE,
    TOTALS_CTE,
    is_id_sql,
    is_number_sql,
    read_events,
    read_totals,
    rescaled_sql,
)
from kindred.sources.streams import write_lines_to_scratch
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, new_work_folder


def ratings_load_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage rating lines as text files and load them into a table of totals per user and item."""
    output = output or new_work_folder(spark, "ratings")
    staging_dir = write_lines_to_scratch(read_table(spark, data_dir, "rating_lines"))
    return loading.load_ratings(spark, staging_dir, output)


SUMMED_LINES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, item_id, sum(rating) AS rating, count(*) AS n_lines FROM good GROUP BY ALL
"""


def rating_line_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rating lines with their file name, line number and rejection reason."""
    output = output or new_work_folder(spark, "rating-rejects")
    lines = read_table(spark, data_dir, "rating_lines")
    return loading.check_ratings(spark, lines, output)


RATING_LINE_REJECTS_SQL = f"""
SELECT line_no, file_name, raw_line,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN len(f) < 3 THEN 'few_fields'
            WHEN NOT {is_id_sql("f[1]")} THEN 'bad_user'
            WHEN NOT {is_id_sql("f[2]")} THEN 'bad_item'
            WHEN NOT {is_number_sql("f[3]")} THEN 'bad_rating' END AS reason
FROM (SELECT *, {FIELDS_EXPR} AS f FROM rating_lines)
WHERE reason IS NOT NULL
"""


def ratings_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rating events per user and item, as input for similarity computation."""
    return read_totals(spark, data_dir)


SUMMED_EVENTS_SQL = f"WITH {TOTALS_CTE} SELECT * FROM totals"


def ratings_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and item, as training data for Slope One."""
    return ratings.get_latest_events(read_events(spark, data_dir))


RATINGS_LAST_WINS_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, arg_max(rating, event_id) AS rating, max(event_id) AS event_id,
       count(*) - 1 AS n_replaced
FROM used GROUP BY ALL
"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 items by rater count, with each item's share of all raters."""
    pairs = materialize(ratings.get_rated_pairs(read_events(spark, data_dir)))
    n_users = pairs.select("user_id").distinct().count()
    rater_share = F.try_divide("n_raters", F.lit(n_users)).alias("rater_share")
    return ratings.find_hot_items(pairs).select(
        "item_id", "n_raters", rater_share, "rank"
    )


HOT_ITEMS_SQL = f"""
WITH {TOTALS_CTE}, {HOT_ITEMS_CTE}
SELECT item_id, n_raters, n_raters / (SELECT count(DISTINCT user_id) FROM used) AS rater_share, rank
FROM hot
"""


def ratings_without_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude hot items from the rating totals to reduce skew when computing user similarity."""
    return ratings.exclude_hot_items(read_totals(spark, data_dir))


RATINGS_WITHOUT_HOT_ITEMS_SQL = f"""
WITH {TOTALS_CTE}, {HOT_ITEMS_CTE}
SELECT * FROM totals WHERE item_id NOT IN (SELECT item_id FROM hot)
"""


def user_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse rating vector per user, excluding hot items and zero totals."""
    return ratings.build_sparse_vectors(read_totals(spark, data_dir))


USER_SPARSE_VECTORS_SQL = f"""
WITH {TOTALS_CTE}, {ITEM_SETS_CTE}
SELECT user_id, (SELECT max(item_id) + 1 FROM totals) AS vector_size,
       list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS ratings
FROM item_sets GROUP BY user_id
"""


def ratings_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the rating totals to the range [3, 5]."""
    return rescale(read_totals(spark, data_dir), "rating")


RATINGS_RESCALED_SQL = f"""
WITH {TOTALS_CTE}
SELECT *, {rescaled_sql("rating")} AS scaled FROM totals
"""


def dense_id_dictionary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish contiguous IDs for users and items, assigned in order of first appearance."""
    output = output or new_work_folder(spark, "id-dictionary")
    id_mapping = build_id_dictionary(read_events(spark, data_dir))
    return Output(spark, output).publish(id_mapping)


DENSE_ID_DICTIONARY_SQL = """
SELECT kind, raw_id, row_number() OVER (PARTITION BY kind ORDER BY min(event_id)) - 1 AS dense_id
FROM (SELECT 'user' AS kind, user_id AS raw_id, event_id FROM rating_events
      UNION ALL SELECT 'item', item_id, event_id FROM rating_events)
WHERE raw_id IS NOT NULL GROUP BY kind, raw_id
"""


def ratings_time_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export a temporal train/test split, holding out the latest 20% of each user's ratings."""
    output = output or new_work_folder(spark, "time-split")
    split = ratings.split_by_time(read_events(spark, data_dir))
    return exports.export_splits(split, output)


RATINGS_TIME_SPLIT_SQL = f"""
WITH {EVENTS_CTE},
placed AS (
    SELECT user_id, item_id, sum(rating) AS rating, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (
               PARTITION BY user_id ORDER BY min(rated_at) NULLS FIRST, item_id) AS place
    FROM used GROUP BY user_id, item_id)
SELECT user_id, item_id, rating, if(place > n - n // 5, 'test', 'train') AS split FROM placed
"""


def implicit_ratings_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Derive implicit ratings from net purchase quantities and export them."""
    output = output or new_work_folder(spark, "implicit-ratings")
    implicit_ratings = till.implicit_ratings(
        read_table(spark, data_dir, "basket_lines")
    )
    return exports.export_ratings(implicit_ratings, output)


IMPLICIT_RATINGS_SQL = """
SELECT user_id, item_id, sum(quantity)::DOUBLE AS rating,
       count(DISTINCT basket_id) FILTER (quantity > 0) AS n_baskets
FROM (SELECT DISTINCT * FROM basket_lines)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL HAVING rating > 0
"""


def hot_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matrix size and self-join cost after excluding 0, 10, 100 and 1000 hot items."""
    return profiling.sweep_hot_item_cutoffs(
        ratings.get_rated_pairs(read_events(spark, data_dir))
    )


HOT_CUTOFF_SWEEP_SQL = f"""
WITH {TOTALS_CTE},
cutoffs(hot_n) AS (VALUES (0), (10), (100), (1000)),
places AS (
    SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
    FROM totals GROUP BY item_id),
kept AS (
    SELECT hot_n, user_id, item_id,
           count(*) OVER (PARTITION BY hot_n, item_id) - 1 AS other_users,
           count(*) OVER (PARTITION BY hot_n, user_id) - 1 AS other_items
    FROM totals JOIN places USING (item_id) JOIN cutoffs ON place > hot_n)
SELECT hot_n, count(user_id) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       coalesce(sum(other_users), 0)::BIGINT AS user_pair_work,
       coalesce(sum(other_items), 0)::BIGINT AS item_pair_work
FROM cutoffs LEFT JOIN kept USING (hot_n) GROUP BY hot_n
"""


def approx_item_raters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish daily cardinality sketches per item and estimate distinct raters from them alone."""
    output = output or new_work_folder(spark, "rater-sketches")
    sketches = profiling.build_daily_rater_sketches(read_events(spark, data_dir))
    published_sketches = Output(spark, output).publish(sketches)
    return profiling.estimate_raters(published_sketches)
