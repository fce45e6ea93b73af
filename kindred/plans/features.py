"""Queries that build, validate and reshape user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.jobs import exports, loading
from kindred.operators import features, profiling, till
from kindred.plans.common import (
    VECTOR_ASSEMBLY_CTE,
    BLOCKS_CTE,
    FIELDS_EXPR,
    UPDATES_CTE,
    VECTORS_CTE,
    is_id_sql,
    is_number_sql,
    read_vectors,
)
from kindred.sources.blocks import ACTIVE_BLOCKS
from kindred.sources.parsing import parse_feature_lines
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import materialize, new_work_folder

VALIDATED_LINES_CTE = f"""{BLOCKS_CTE},
checked AS (
    SELECT line_no, block_no, try_cast(f[1] AS BIGINT) AS user_id,
           list_transform(f[2:], lambda v: try_cast(v AS DOUBLE)) AS vals,
           {is_id_sql("f[1]")} AND len(f) = width + 1
               AND len(list_filter(f[2:], lambda v: {is_number_sql("v")})) = width AS is_good
    FROM (SELECT *, {FIELDS_EXPR} AS f FROM feature_lines) JOIN blocks USING (block_name))"""

LINE_VECTORS_CTE = f"""{VALIDATED_LINES_CTE},
newest AS (
    SELECT user_id, block_no, arg_max(vals, line_no) AS vals
    FROM checked WHERE is_good GROUP BY ALL),{VECTOR_ASSEMBLY_CTE}"""

POSITIONS_CTE = """
positions AS (
    SELECT *, row_number() OVER (ORDER BY block_no, place)::INT AS feature_idx
    FROM (SELECT block_no, unnest(range(1, width + 1)) AS place FROM blocks))"""

PURCHASES_CTE = """
purchases AS (
    SELECT DISTINCT *, quantity::DECIMAL(20, 0) * unit_price AS amount FROM basket_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND unit_price IS NOT NULL
      AND quantity > 0)"""

BASKETS_CTE = f"""{PURCHASES_CTE},
baskets AS (
    SELECT user_id, sum(amount) AS worth, timezone('UTC', min(bought_at)) AS t
    FROM purchases GROUP BY user_id, basket_id)"""


def feature_assembly_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assemble and write one vector per user from the raw lines of the eight feature blocks."""
    output = output or new_work_folder(spark, "user-vectors")
    lines = read_table(spark, data_dir, "feature_lines")
    return loading.assemble_features(spark, lines, output)


ASSEMBLED_VECTORS_SQL = f"WITH {LINE_VECTORS_CTE} SELECT * FROM vectors"


def feature_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, missing users and duplicate users per feature block."""
    parsed = parse_feature_lines(
        read_table(spark, data_dir, "feature_lines"), ACTIVE_BLOCKS
    )
    return profiling.audit_feature_blocks(parsed, ACTIVE_BLOCKS)


FEATURE_BLOCK_AUDIT_SQL = f"""
WITH {VALIDATED_LINES_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY block_no, user_id, is_good) AS n_own FROM checked)
SELECT block_name, count(line_no) AS n_lines, count(line_no) FILTER (NOT is_good) AS n_malformed,
       count(DISTINCT user_id) FILTER (is_good) AS n_users,
       count(DISTINCT user_id) FILTER (is_good AND n_own > 1) AS n_repeated,
       (SELECT count(DISTINCT user_id) FROM checked WHERE is_good) - n_users AS n_missing
FROM blocks LEFT JOIN counted USING (block_no) GROUP BY block_name
"""


def indexed_features(
    spark: SparkSession, data_dir: str, *, max_user_id: int | None = None
) -> DataFrame:
    """Explode user vectors into (user, feature index, value) rows, the same shape as ratings."""
    return features.index_features(read_vectors(spark, data_dir), max_user_id)


INDEXED_FEATURES_SQL = f"""
WITH {VECTORS_CTE}
SELECT user_id, generate_subscripts(features, 1)::INT AS feature_idx,
       unnest(features) AS feature_value
FROM vectors
"""


def user_features_standardized(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert features to z-scores, mean-impute missing blocks and write the scaling statistics."""
    output = output or new_work_folder(spark, "feature-scaling")
    updates = features.filter_valid_updates(
        read_table(spark, data_dir, "feature_updates")
    )
    latest_blocks = features.get_latest_blocks(updates)
    vectors = materialize(features.assemble_vectors(latest_blocks, missing="null"))
    scaling_stats = features.ScalingStats.fit(vectors)
    Output(spark, output).publish(scaling_stats.to_table(spark))
    return features.index_features(scaling_stats.apply(vectors)).select(
        "user_id",
        "feature_idx",
        F.coalesce("feature_value", F.lit(0.0)).alias("z"),
        F.col("feature_value").isNull().alias("imputed"),
    )


STANDARDIZED_FEATURES_SQL = f"""
WITH {UPDATES_CTE}, {POSITIONS_CTE},
cells AS (
    SELECT u.user_id, feature_idx, vals[place] AS v
    FROM (SELECT DISTINCT user_id FROM newest) u JOIN positions p ON true
    LEFT JOIN newest n ON n.user_id = u.user_id AND n.block_no = p.block_no)
SELECT user_id, feature_idx,
       if(v IS NULL OR min(v) OVER w = max(v) OVER w, 0,
          (v - avg(v) OVER w) / stddev_pop(v) OVER w) AS z,
       v IS NULL AS imputed
FROM cells WINDOW w AS (PARTITION BY feature_idx)
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per feature to help choose scaling and a distance threshold."""
    return profiling.compute_feature_quantiles(read_vectors(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's drift since it was first computed, to help decide when to refit."""
    return profiling.compute_feature_drift(
        read_table(spark, data_dir, "feature_updates")
    )


FEATURE_DRIFT_SQL = f"""
WITH {UPDATES_CTE}, {POSITIONS_CTE},
ends AS (
    SELECT feature_idx, first(vals[place] ORDER BY computed_at, update_id) AS a,
           last(vals[place] ORDER BY computed_at, update_id) AS b
    FROM usable JOIN positions USING (block_no) GROUP BY user_id, feature_idx)
SELECT feature_idx, count(*) AS n_users, count(*) FILTER (a <> b) AS n_changed,
       avg(a) AS first_mean, avg(b) AS last_mean,
       if(min(a) < max(a), avg(b - a) / stddev_pop(a), NULL) AS shift
FROM ends GROUP BY feature_idx
"""


def statistic_blocks_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the three min/mean/max feature blocks from point-of-sale lines."""
    output = output or new_work_folder(spark, "blocks")
    users = till.statistic_blocks(read_table(spark, data_dir, "basket_lines"))
    return exports.export_blocks(users, output, till.STATISTIC_BLOCKS)


STATISTIC_BLOCKS_SQL = f"""
WITH {PURCHASES_CTE},
counts AS (
    SELECT user_id, min(n)::DOUBLE AS count_min, avg(n) AS count_mean, max(n)::DOUBLE AS count_max
    FROM (SELECT user_id, item_id, sum(quantity) AS n FROM purchases GROUP BY ALL) GROUP BY ALL),
prices AS (
    SELECT user_id, min(unit_price)::DOUBLE AS price_min, avg(unit_price) AS price_mean,
           max(unit_price)::DOUBLE AS price_max
    FROM purchases GROUP BY ALL),
sizes AS (
    SELECT user_id, min(n)::DOUBLE AS size_min, avg(n) AS size_mean, max(n)::DOUBLE AS size_max
    FROM (SELECT user_id, basket_id, count(*) AS n FROM purchases GROUP BY ALL) GROUP BY ALL)
SELECT * FROM counts JOIN prices USING (user_id) JOIN sizes USING (user_id)
"""


def rank_blocks_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the two percent-rank feature blocks: session count and total spend."""
    output = output or new_work_folder(spark, "blocks")
    users = till.rank_blocks(read_table(spark, data_dir, "basket_lines"))
    return exports.export_blocks(users, output, till.RANK_BLOCKS)


RANK_BLOCKS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT *, percent_rank() OVER (ORDER BY n_sessions) AS sessions_rank,
       percent_rank() OVER (ORDER BY total_money) AS money_rank
FROM (SELECT user_id, count(DISTINCT basket_id) AS n_sessions,
             sum(amount)::DECIMAL(30, 2) AS total_money
      FROM purchases GROUP BY user_id)
"""


def share_blocks_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the three share feature blocks: basket value bands, purchase days and time of day."""
    output = output or new_work_folder(spark, "blocks")
    users = till.share_blocks(read_table(spark, data_dir, "basket_lines"))
    return exports.export_blocks(users, output, till.SHARE_BLOCKS)


SHARE_BLOCKS_SQL = f"""
WITH {BASKETS_CTE}
SELECT user_id,
       avg((worth < 50)::INT) AS money_1, avg((worth >= 50 AND worth < 100)::INT) AS money_2,
       avg((worth >= 100 AND worth < 200)::INT) AS money_3, avg((worth >= 200)::INT) AS money_4,
       count(DISTINCT t::DATE) / (SELECT max(t::DATE) - min(t::DATE) + 1 FROM baskets)
           AS order_days_ratio,
       avg((hour(t) // 6 = 0)::INT) AS hour_1, avg((hour(t) // 6 = 1)::INT) AS hour_2,
       avg((hour(t) // 6 = 2)::INT) AS hour_3, avg((hour(t) // 6 = 3)::INT) AS hour_4
FROM baskets GROUP BY user_id
"""


def calendar_blocks_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write two optional feature blocks: basket shares by weekday and by workday vs. weekend."""
    output = output or new_work_folder(spark, "blocks")
    users = till.build_calendar_blocks(read_table(spark, data_dir, "basket_lines"))
    return exports.export_blocks(users, output, till.CALENDAR_BLOCKS)


CALENDAR_BLOCKS_SQL = f"""
WITH {BASKETS_CTE}
SELECT user_id, [{", ".join(f"avg((isodow(t) = {n})::INT)" for n in range(1, 8))}] AS day_shares,
       avg((isodow(t) <= 5)::INT) AS workday_share, avg((isodow(t) > 5)::INT) AS weekend_share
FROM baskets GROUP BY user_id
"""


def class_blocks_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write two optional feature blocks: distinct product class count and share per class."""
    output = output or new_work_folder(spark, "blocks")
    catalog = read_table(spark, data_dir, "item_catalog")
    users = till.build_class_blocks(
        read_table(spark, data_dir, "basket_lines"), catalog
    )
    return exports.export_blocks(users, output, till.CLASS_BLOCKS)


CLASS_BLOCKS_SQL = f"""
WITH {PURCHASES_CTE},
classed AS (SELECT * FROM item_catalog WHERE class_id IS NOT NULL),
shares AS (
    SELECT user_id, c.class_id, avg((classed.class_id = c.class_id)::INT) AS part
    FROM purchases JOIN classed USING (item_id), (SELECT DISTINCT class_id FROM classed) c
    GROUP BY ALL)
SELECT user_id, count(*) FILTER (part > 0) AS n_classes,
       list(part ORDER BY class_id) AS class_shares
FROM shares GROUP BY user_id
"""
