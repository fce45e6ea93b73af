"""Queries that write, search and audit locality-sensitive hashing (LSH) signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import profiling, signatures
from kindred.operators.nearest import nearest_users
from kindred.operators.ratings import build_item_sets
from kindred.plans.common import (
    DISTANCE_RANK_EXPR,
    MINHASH_CTE,
    DISTANCES_CTE,
    PROJECTIONS_CTE,
    ITEM_SETS_CTE,
    SIMILAR_USERS_CTE,
    TOTALS_CTE,
    VECTORS_CTE,
    read_totals,
    read_vectors,
)
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output
from kindred.storage.scratch import new_work_folder

MINHASH_MATCHES_CTE = f"""{TOTALS_CTE}, {ITEM_SETS_CTE}, {SIMILAR_USERS_CTE}, {MINHASH_CTE},
agreements AS (
    SELECT alike.*, a.table_no FROM alike
    JOIN minhashes a ON a.user_id = user_1
    JOIN minhashes b ON b.user_id = user_2 AND b.table_no = a.table_no
    WHERE a.hash_value = b.hash_value)"""


def minhash_signatures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write five MinHash values per user as an LSH index for item set similarity."""
    output = output or new_work_folder(spark, "minhash-signatures")
    return Output(spark, output).publish(_build_minhash_signatures(spark, data_dir))


MINHASH_SIGNATURES_SQL = (
    f"WITH {TOTALS_CTE}, {ITEM_SETS_CTE}, {MINHASH_CTE} SELECT * FROM minhashes"
)


def projection_signatures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each user's random-projection buckets as an LSH index for feature vector similarity."""
    output = output or new_work_folder(spark, "projection-signatures")
    return Output(spark, output).publish(_build_projection_signatures(spark, data_dir))


PROJECTION_SIGNATURES_SQL = (
    f"WITH {VECTORS_CTE}, {PROJECTIONS_CTE} SELECT * FROM projections"
)


def minhash_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs that share a MinHash value and exceed the Jaccard similarity threshold."""
    pairs = signatures.find_sets_sharing_minhash(
        build_item_sets(read_totals(spark, data_dir))
    ).user_pairs()
    return pairs.select(
        "user_1", "user_2", (1 - F.col("sim")).alias("distance"), "n_tables"
    )


MINHASH_PAIRS_SQL = f"""
WITH {MINHASH_MATCHES_CTE}
SELECT user_1, user_2, 1 - sim AS distance, count(*)::INT AS n_tables FROM agreements GROUP BY ALL
"""


def minhash_bucket_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten most similar users among those who share one of five MinHash values."""
    return signatures.find_sets_sharing_minhash(
        build_item_sets(read_totals(spark, data_dir))
    ).neighbours()


MINHASH_NEIGHBOURS_SQL = f"""
WITH {MINHASH_MATCHES_CTE}
SELECT *, row_number() OVER (PARTITION BY user_1 ORDER BY sim DESC, user_2)::INT AS rank
FROM (SELECT user_1, user_2, n_shared, sim, count(*)::INT AS n_tables FROM agreements GROUP BY ALL)
QUALIFY rank <= 10
"""


def projection_bucket_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten nearest neighbours that share a bucket on a stored projection axis."""
    axes = _read_axes(spark, data_dir)
    return nearest_users(
        signatures.with_bucket_tags(read_vectors(spark, data_dir), axes)
    )


BUCKET_NEIGHBOURS_SQL = f"""
WITH {VECTORS_CTE}, {DISTANCES_CTE}, {PROJECTIONS_CTE},
sharing AS (
    SELECT DISTINCT near.* FROM near
    JOIN projections a ON a.user_id = user_1
    JOIN projections b ON b.user_id = user_2 AND b.table_no = a.table_no
    WHERE floor(a.projection / 2) = floor(b.projection / 2))
SELECT *, {DISTANCE_RANK_EXPR} AS rank FROM sharing QUALIFY rank <= 10
"""


def minhash_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall of similar user pairs using one to five MinHash tables."""
    return profiling.compute_minhash_recall(
        build_item_sets(read_totals(spark, data_dir))
    )


MINHASH_RECALL_SQL = f"""
WITH {MINHASH_MATCHES_CTE},
report AS (
    SELECT n_tables::INT AS n_tables, (SELECT count(*) FROM alike WHERE user_1 < user_2) AS n_true,
           (SELECT count(DISTINCT (user_1, user_2)) FROM agreements
            WHERE user_1 < user_2 AND table_no < t.n_tables) AS n_found
    FROM range(1, 6) t(n_tables))
SELECT *, n_found / nullif(n_true, 0) AS recall FROM report
"""


def projection_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall of the exact nearest neighbours using the first n stored axes, for each n."""
    return profiling.compute_projection_recall(
        read_vectors(spark, data_dir), _read_axes(spark, data_dir)
    )


PROJECTION_RECALL_SQL = f"""
WITH {VECTORS_CTE}, {DISTANCES_CTE}, {PROJECTIONS_CTE},
nearest AS (SELECT * FROM near QUALIFY {DISTANCE_RANK_EXPR} <= 10),
sharing AS (
    SELECT min(a.table_no) AS first_table FROM nearest
    JOIN projections a ON a.user_id = user_1
    JOIN projections b ON b.user_id = user_2 AND b.table_no = a.table_no
    WHERE floor(a.projection / 2) = floor(b.projection / 2) GROUP BY user_1, user_2),
report AS (
    SELECT row_number() OVER (ORDER BY table_no)::INT AS n_tables,
           (SELECT count(*) FROM nearest) AS n_true,
           (SELECT count(*) FROM sharing WHERE first_table <= table_no) AS n_found
    FROM axes)
SELECT *, n_found / nullif(n_true, 0) AS recall FROM report
"""


def lsh_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bucket sizes of every hash table, to detect skew before a search."""
    families = {
        "minhash": _build_minhash_signatures(spark, data_dir).select(
            "table_no", "hash_value"
        ),
        "projection": _build_projection_signatures(spark, data_dir).select(
            "table_no", "bucket"
        ),
    }
    return profiling.compute_bucket_load(families)


BUCKET_LOAD_SQL = f"""
WITH {TOTALS_CTE}, {ITEM_SETS_CTE}, {MINHASH_CTE}, {VECTORS_CTE}, {PROJECTIONS_CTE},
buckets AS (
    SELECT 'minhash' AS family, table_no::BIGINT AS table_no, count(*) AS n
    FROM minhashes GROUP BY table_no, hash_value
    UNION ALL SELECT 'projection', table_no, count(*)
    FROM projections WHERE bucket IS NOT NULL GROUP BY table_no, bucket)
SELECT family, table_no, sum(n)::BIGINT AS n_users, count(*) AS n_buckets,
       count(*) FILTER (n = 1) AS n_alone, max(n) AS max_size,
       sum(n * (n - 1) // 2)::BIGINT AS n_pairs
FROM buckets GROUP BY ALL
"""


def _read_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    return signatures.filter_valid_axes(read_table(spark, data_dir, "projection_axes"))


def _build_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return signatures.minhash_signatures(build_item_sets(read_totals(spark, data_dir)))


def _build_projection_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return signatures.projection_signatures(
        read_vectors(spark, data_dir), _read_axes(spark, data_dir)
    )
