"""Queries for Slope One training, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import recall
from kindred.operators import slope_one
from kindred.operators.evaluation import compute_list_overlap, evaluate_slope_one
from kindred.operators.ratings import USER_ITEM_KEY
from kindred.plans.common import (
    EVENTS_CTE,
    ITEM_RANK_EXPR,
    LATEST_RATINGS_CTE,
    RATING_LINES_CTE,
    read_latest_ratings,
)
from kindred.sources.tables import read_table
from kindred.storage.scratch import materialize, new_work_folder

DEVIATIONS_CTE = """
all_pairs AS (
    SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS freq,
           sum(a.rating - b.rating) AS sum_diff, sum_diff / freq AS dev
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id),
deviations AS (SELECT * FROM all_pairs WHERE round(dev, 9) <> 0)"""

FEED_MODEL_CTE = f"{EVENTS_CTE},{LATEST_RATINGS_CTE},{DEVIATIONS_CTE}"

LINE_MODEL_CTE = f"""{RATING_LINES_CTE},
latest AS (
    SELECT user_id, item_id, arg_max(rating, line_no) AS rating
    FROM good WHERE len(f) = 3 GROUP BY ALL),{DEVIATIONS_CTE}"""

WEIGHTED_MEAN_EXPR = "sum(sum_diff + rating * freq) / sum(freq)"

TOP_TEN_SELECT = f"SELECT *, {ITEM_RANK_EXPR} AS rank FROM scores QUALIFY rank <= 10"


def _scores_sql(model: str) -> str:
    return f"""
scores AS (
    SELECT * FROM (
        SELECT user_id, item_i AS item_id, {WEIGHTED_MEAN_EXPR} AS score
        FROM latest JOIN {model} ON item_j = latest.item_id GROUP BY user_id, item_i)
    ANTI JOIN latest USING (user_id, item_id))"""


def slope_one_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute and write the top 10 recommendations per user from raw rating lines."""
    output = output or new_work_folder(spark, "slope-one-lists")
    lines = read_table(spark, data_dir, "rating_lines")
    return recall.slope_one_recall(spark, lines, output)


LISTS_FROM_LINES_SQL = (
    f"WITH {LINE_MODEL_CTE}, {_scores_sql('deviations')} {TOP_TEN_SELECT}"
)


def slope_one_train_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train the model from raw rating lines and save it."""
    output = output or new_work_folder(spark, "slope-one-model")
    lines = read_table(spark, data_dir, "rating_lines")
    return recall.train_slope_one(spark, lines, output)


DEVIATIONS_FROM_LINES_SQL = (
    f"WITH {LINE_MODEL_CTE} SELECT item_i, item_j, freq, dev FROM deviations"
)


def slope_one_resumable_scoring(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score all users in three batches across two runs, resuming from the output folder alone."""
    output = output or new_work_folder(spark, "slope-one-run")
    initial_run = recall.ScoringRun(spark, output)
    initial_run.begin(read_latest_ratings(spark, data_dir), n_batches=3)
    initial_run.advance(max_batches=2)
    resumed_run = recall.ScoringRun(spark, output)
    resumed_run.advance()
    return resumed_run.lists()


LISTS_FROM_FEED_SQL = (
    f"WITH {FEED_MODEL_CTE}, {_scores_sql('deviations')} {TOP_TEN_SELECT}"
)


def slope_one_textbook_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend items using standard Slope One, which keeps zero-deviation pairs."""
    ratings = materialize(read_latest_ratings(spark, data_dir))
    return slope_one.recommend(ratings, slope_one.train(ratings, drop_zero=False))


TEXTBOOK_LISTS_SQL = (
    f"WITH {FEED_MODEL_CTE}, {_scores_sql('all_pairs')} {TOP_TEN_SELECT}"
)


def slope_one_zero_pair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user overlap of recommendations with and without zero-deviation pairs."""
    ratings = materialize(read_latest_ratings(spark, data_dir))
    model = materialize(slope_one.train(ratings, drop_zero=False))
    models = {"keep_zero": model, "drop_zero": model.filter(slope_one.has_deviation())}
    return compute_list_overlap(
        {
            name: slope_one.recommend(ratings, variant)
            for name, variant in models.items()
        }
    )


ZERO_PAIR_IMPACT_SQL = f"""
WITH kept AS ({TEXTBOOK_LISTS_SQL}), dropped AS ({LISTS_FROM_FEED_SQL})
SELECT user_id, count(kept.rank) AS n_keep_zero, count(dropped.rank) AS n_drop_zero,
       count(kept.rank + dropped.rank) AS n_both, n_both / count(*) AS overlap
FROM kept FULL JOIN dropped USING (user_id, item_id) GROUP BY user_id
"""


def slope_one_pruned_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend using a pruned model: at least 3 co-ratings per pair, top 50 neighbors per item."""
    ratings = materialize(read_latest_ratings(spark, data_dir))
    return slope_one.recommend(
        ratings, slope_one.train(ratings), min_freq=3, partners=50
    )


PRUNED_LISTS_SQL = f"""
WITH {FEED_MODEL_CTE},
pruned AS (
    SELECT * FROM deviations WHERE freq >= 3
    QUALIFY row_number() OVER (PARTITION BY item_j ORDER BY freq DESC, item_i) <= 50),
{_scores_sql("pruned")}
{TOP_TEN_SELECT}
"""


def slope_one_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per item by predicted rating, excluding users who have rated it."""
    ratings = materialize(read_latest_ratings(spark, data_dir))
    return slope_one.rank_item_audiences(ratings, slope_one.train(ratings))


ITEM_AUDIENCE_SQL = f"""
WITH {FEED_MODEL_CTE}, {_scores_sql("deviations")}
SELECT item_id, user_id, score,
       row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, user_id)::INT AS rank
FROM scores QUALIFY rank <= 10
"""


def slope_one_pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each holdout pair, with its support and top supporting item."""
    ratings = materialize(read_latest_ratings(spark, data_dir))
    requests = (
        read_table(spark, data_dir, "holdout_ratings")
        .select(*USER_ITEM_KEY)
        .dropna()
        .distinct()
    )
    return slope_one.predict(requests, ratings, slope_one.train(ratings))


PAIR_PREDICTIONS_SQL = f"""
WITH {FEED_MODEL_CTE},
requests AS (
    SELECT DISTINCT user_id, item_id FROM holdout_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT r.user_id, r.item_id, {WEIGHTED_MEAN_EXPR} AS score, coalesce(sum(freq), 0)::BIGINT AS support,
       first(item_j ORDER BY freq DESC NULLS LAST, item_j) AS because_item
FROM requests r LEFT JOIN latest l USING (user_id)
LEFT JOIN deviations ON item_i = r.item_id AND item_j = l.item_id
GROUP BY r.user_id, r.item_id
"""


def slope_one_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate prediction error and coverage on the holdout ratings.

    Compares Slope One with and without zero-deviation pairs against a user-mean baseline.
    """
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return evaluate_slope_one(read_latest_ratings(spark, data_dir), holdout)


HOLDOUT_ERROR_SQL = f"""
WITH {FEED_MODEL_CTE},
wanted AS (
    SELECT user_id, item_id AS item_i, avg(rating) AS actual
    FROM holdout_ratings ANTI JOIN latest USING (user_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL),
known AS (
    SELECT user_id, item_i, actual, item_id AS item_j, rating
    FROM wanted JOIN latest USING (user_id)),
misses AS (
    SELECT 'keep_zero' AS method, {WEIGHTED_MEAN_EXPR} - actual AS miss
    FROM known JOIN all_pairs USING (item_i, item_j) GROUP BY user_id, item_i, actual
    UNION ALL SELECT 'drop_zero', {WEIGHTED_MEAN_EXPR} - actual
    FROM known JOIN deviations USING (item_i, item_j) GROUP BY user_id, item_i, actual
    UNION ALL SELECT 'user_mean', avg(rating) - actual FROM known GROUP BY user_id, item_i, actual)
SELECT method, (SELECT count(*) FROM wanted) AS n_pairs, count(miss) AS n_scored,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (VALUES ('keep_zero'), ('drop_zero'), ('user_mean')) m(method) LEFT JOIN misses USING (method)
GROUP BY method
"""
