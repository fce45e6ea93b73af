"""Input readers shared across queries, and their equivalent SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.functions.hashing import MINHASH_PRIME, minhash_coefficients
from kindred.graph.edges import clean_edges
from kindred.operators.features import build_current_vectors
from kindred.operators.ratings import get_latest_ratings, sum_event_ratings
from kindred.sources.blocks import ACTIVE_BLOCKS
from kindred.sources.tables import read_table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rating events."""
    return read_table(spark, data_dir, "rating_events")


def read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating events and sum the ratings per user and item."""
    return sum_event_ratings(read_events(spark, data_dir))


def read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating events and keep the latest rating per user and item."""
    return get_latest_ratings(read_events(spark, data_dir))


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current feature vector of each user who has every feature block."""
    return build_current_vectors(read_table(spark, data_dir, "feature_updates"))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the edges of the stored similarity graph."""
    return clean_edges(read_table(spark, data_dir, "similarity_edges"))


# Each fragment below defines one or more CTEs for a WITH clause.

EVENTS_CTE = """
used AS (
    SELECT DISTINCT * FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

TOTALS_CTE = f"""{EVENTS_CTE},
totals AS (SELECT user_id, item_id, sum(rating) AS rating FROM used GROUP BY ALL)"""

LATEST_RATINGS_CTE = """
latest AS (SELECT user_id, item_id, arg_max(rating, event_id) AS rating FROM used GROUP BY ALL)"""

HOT_ITEMS_CTE = """
hot AS (
    SELECT item_id, count(*) AS n_raters,
           row_number() OVER (ORDER BY count(*) DESC, item_id)::INT AS rank
    FROM totals GROUP BY item_id QUALIFY rank <= 100)"""

ITEM_SETS_CTE = f"""{HOT_ITEMS_CTE},
item_sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS set_size FROM totals
    WHERE round(rating, 9) <> 0 AND item_id NOT IN (SELECT item_id FROM hot))"""

SIMILAR_USERS_CTE = """
alike AS (
    SELECT a.user_id AS user_1, b.user_id AS user_2, count(*) AS n_shared,
           count(*) / (a.set_size + b.set_size - count(*)) AS sim
    FROM item_sets a JOIN item_sets b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.set_size, b.set_size HAVING sim > 0.5),
rating_lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_1 ORDER BY sim DESC, user_2)::INT AS rank
    FROM alike QUALIFY rank <= 10)"""

MINHASH_CTE = f"""
coefficients(table_no, a, b) AS (
    VALUES {", ".join(str((no, *pair)) for no, pair in enumerate(minhash_coefficients()))}),
minhashes AS (
    SELECT user_id, table_no,
           min((((1 + item_id::HUGEINT) * a + b) % {MINHASH_PRIME} + {MINHASH_PRIME})
               % {MINHASH_PRIME})::BIGINT AS hash_value
    FROM item_sets, coefficients GROUP BY ALL)"""

BLOCKS_CTE = f"""
blocks(block_no, block_name, width) AS (
    VALUES {", ".join(str((no, *block)) for no, block in enumerate(ACTIVE_BLOCKS, start=1))})"""

UPDATES_CTE = f"""{BLOCKS_CTE},
usable AS (
    SELECT u.* FROM feature_updates u JOIN blocks USING (block_no)
    WHERE user_id IS NOT NULL AND len(vals) = width
      AND len(list_filter(vals, lambda v: isfinite(v))) = width),
newest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY user_id, block_no ORDER BY computed_at DESC, update_id DESC) = 1)"""

VECTOR_ASSEMBLY_CTE = """
vectors AS (
    SELECT user_id, flatten(list(vals ORDER BY block_no)) AS features
    FROM newest GROUP BY user_id HAVING count(*) = 8)"""

VECTORS_CTE = f"{UPDATES_CTE},{VECTOR_ASSEMBLY_CTE}"

DISTANCES_CTE = """
near AS (
    SELECT a.user_id AS user_1, b.user_id AS user_2,
           list_distance(a.features, b.features) AS distance, 1 / (1 + distance) AS sim
    FROM vectors a JOIN vectors b
      ON b.features[7] BETWEEN a.features[7] - 10 AND a.features[7] + 10
    WHERE a.user_id <> b.user_id AND distance < 10)"""

PROJECTIONS_CTE = """
axes AS (
    SELECT * FROM projection_axes
    WHERE len(axis) = 20 AND len(list_filter(axis, lambda v: isfinite(v))) = 20),
projections AS (
    SELECT user_id, table_no, list_dot_product(features, axis) AS projection,
           try_cast(floor(projection / 2) AS BIGINT) AS bucket
    FROM vectors, axes)"""

EDGES_CTE = """
edges AS (
    SELECT user_1, user_2, max(sim) AS sim FROM similarity_edges
    WHERE user_1 <> user_2 AND isfinite(sim) AND sim > 0 GROUP BY ALL)"""

IMPRESSIONS_CTE = f"""{EVENTS_CTE},
shown AS (
    SELECT *, EXISTS (
        SELECT 1 FROM used
        WHERE used.user_id = i.user_id AND used.item_id = i.item_id AND rating > 0
          AND rated_at >= shown_at AND rated_at < shown_at + INTERVAL 168 HOURS) AS hit
    FROM (SELECT DISTINCT * FROM impressions WHERE user_id IS NOT NULL) i)"""

# The fragments below are SQL expressions.

FIELDS_EXPR = (
    "list_transform(string_split(raw_line, '|'), lambda field: trim(field, ' '))"
)

ITEM_RANK_EXPR = "row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT"

DISTANCE_RANK_EXPR = (
    "row_number() OVER (PARTITION BY user_1 ORDER BY round(distance, 9), user_2)::INT"
)


def is_id_sql(field: str) -> str:
    """Return a SQL predicate that checks whether a trimmed field is a valid id."""
    return f"regexp_full_match({field}, '[0-9]{{1,18}}')"


def is_number_sql(field: str) -> str:
    """Return a SQL predicate that checks whether a trimmed field is a finite number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_finite = f"coalesce(isfinite(try_cast({field} AS DOUBLE)), false)"
    return f"(regexp_full_match({field}, '{pattern}') AND {is_finite})"


def rescaled_sql(value: str, window: str = "") -> str:
    """Return a SQL expression that min-max scales ``value`` to [3, 5] within a window."""
    min_expr, max_expr = (
        f"{agg_fn}({value}) OVER ({window})" for agg_fn in ("min", "max")
    )
    return f"coalesce(3 + 2 * ({value} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 3)"


def triples_sql(
    table: str, first_id_col: str, second_id_col: str, value_col: str
) -> str:
    """Return the ``good`` CTE, which keeps and parses a table's valid ``id|id|number`` lines."""
    return f"""
good AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS {first_id_col}, try_cast(f[2] AS BIGINT) AS {second_id_col},
           try_cast(f[3] AS DOUBLE) AS {value_col}
    FROM (SELECT *, {FIELDS_EXPR} AS f FROM {table})
    WHERE {is_id_sql("f[1]")} AND {is_id_sql("f[2]")} AND {is_number_sql("f[3]")})"""


RATING_LINES_CTE = triples_sql("rating_lines", "user_id", "item_id", "rating")
