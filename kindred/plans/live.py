"""Queries that build a table incrementally, through a batch backfill or a streaming replay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.times import utc_midnight
from kindred.operators import slope_one
from kindred.operators.ratings import (
    find_hot_items,
    build_item_sets,
    get_rated_pairs,
    sum_event_ratings,
)
from kindred.operators.set_similarity import find_similar_sets
from kindred.plans.common import (
    EDGES_CTE,
    EVENTS_CTE,
    HOT_ITEMS_CTE,
    MINHASH_CTE,
    IMPRESSIONS_CTE,
    TOTALS_CTE,
    UPDATES_CTE,
    VECTORS_CTE,
    read_edges,
    read_events,
)
from kindred.plans.similarity import RATING_NEIGHBOURS_SQL
from kindred.plans.slope_one import FEED_MODEL_CTE
from kindred.session import run_concurrently
from kindred.sources.streams import REPLAY_BATCHES, replay_lines, replay_table
from kindred.sources.tables import read_table
from kindred.storage.outputs import Output, content_checksum
from kindred.storage.scratch import new_work_folder
from kindred.streaming.activity import HitRates, UserSessions, WeeklyHotItems
from kindred.streaming.batches import split_by_id_range, split_by_month
from kindred.streaming.features import FeatureHistory, LiveVectors
from kindred.streaming.neighbours import (
    NeighbourCandidates,
    NeighbourLists,
    diff_neighbour_lists,
)
from kindred.streaming.ratings import MinHashIndex, RatingLedger, RatingTotals
from kindred.streaming.slope_one import LiveSlopeOne

# As-of timestamps of the stored Slope One model and the stored neighbour lists.
MODEL_AS_OF = utc_midnight(2025, 3, 1)
NEIGHBOURS_AS_OF = utc_midnight(2025, 3, 15)

ON_TIME_EXPR = "epoch_us(arrived_at) - epoch_us(rated_at) <= 24 * 3600e6"


def _as_of_sql(query: str, cutoff: datetime) -> str:
    """Rewrite a query to read only the rating events that arrived before the cutoff."""
    snapshot_sql = (
        f"(SELECT * FROM rating_events WHERE arrived_at < TIMESTAMPTZ '{cutoff}')"
    )
    return query.replace("rating_events", snapshot_sql)


def ratings_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert monthly batches into the ratings table, handling late and duplicate events."""
    output = output or new_work_folder(spark, "rating-ledger")
    table = RatingLedger(spark, output)
    return table.backfill(split_by_month(read_events(spark, data_dir), "arrived_at"))


RATING_LEDGER_SQL = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, sum(rating) AS rating_sum, count(*) AS n_events,
       first(rating ORDER BY rated_at DESC NULLS LAST, event_id DESC) AS last_rating,
       max(rated_at) AS last_rated_at
FROM used GROUP BY ALL
"""


def item_deviations_incremental(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update a stored Slope One model and return its new and previous values."""
    output = output or new_work_folder(spark, "live-slope-one")
    events = read_events(spark, data_dir)
    before_cutoff = F.col("arrived_at") < MODEL_AS_OF
    model = LiveSlopeOne(spark, output)
    updated = model.backfill(
        {0: events.filter(before_cutoff), 1: events.filter(~before_cutoff)}
    )
    old = model.read_until(0).withColumnsRenamed(
        {"freq": "old_freq", "sum_diff": "old_sum_diff"}
    )
    return updated.join(old, slope_one.ITEM_PAIR_KEY, "left")


PAIR_SUMS_SQL = f"""
WITH {FEED_MODEL_CTE}
SELECT item_i, item_j, freq, sum_diff FROM all_pairs WHERE item_i < item_j
"""

UPDATED_MODEL_SQL = f"""
SELECT n.*, o.freq AS old_freq, o.sum_diff AS old_sum_diff
FROM ({PAIR_SUMS_SQL}) n LEFT JOIN ({_as_of_sql(PAIR_SUMS_SQL, MODEL_AS_OF)}) o USING (item_i, item_j)
"""


def rating_neighbours_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored neighbour lists and return the changes to apply to the serving store."""
    output = output or new_work_folder(spark, "live-neighbours")

    def find_neighbours(events: DataFrame) -> DataFrame:
        return find_similar_sets(
            build_item_sets(sum_event_ratings(events))
        ).neighbours()

    events = read_events(spark, data_dir)
    old_events = events.filter(F.col("arrived_at") < NEIGHBOURS_AS_OF)
    checksum = content_checksum(old_events)
    table = NeighbourLists(spark, output)
    old = Output(spark, f"{output}/old").publish_once(
        lambda: find_neighbours(old_events), source=checksum
    )
    if not table.changes.versions:
        table.refresh(lambda: old, checksum)
    return diff_neighbour_lists(
        old, table.refresh(lambda: find_neighbours(events), content_checksum(events))
    )


NEIGHBOUR_CHANGES_SQL = f"""
WITH o AS ({_as_of_sql(RATING_NEIGHBOURS_SQL, NEIGHBOURS_AS_OF)}), n AS ({RATING_NEIGHBOURS_SQL})
SELECT user_1, user_2,
       CASE WHEN o.sim IS NULL THEN 'insert' WHEN n.sim IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       o.sim AS old_sim, n.sim AS new_sim
FROM o FULL JOIN n USING (user_1, user_2) WHERE o.sim IS DISTINCT FROM n.sim
"""


def feature_history_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge batches of feature updates into an SCD Type 2 history of each feature block."""
    output = output or new_work_folder(spark, "feature-history")
    updates = read_table(spark, data_dir, "feature_updates")
    history = FeatureHistory(spark, output)
    return history.backfill(split_by_id_range(updates, "update_id", REPLAY_BATCHES))


FEATURE_HISTORY_SQL = f"""
WITH {UPDATES_CTE},
readings AS (
    SELECT user_id, block_no, computed_at, arg_max(vals, update_id) AS vals
    FROM usable GROUP BY ALL),
changes AS (
    SELECT * FROM readings QUALIFY vals IS DISTINCT FROM
        lag(vals) OVER (PARTITION BY user_id, block_no ORDER BY computed_at))
SELECT user_id, block_no, computed_at AS valid_from,
       lead(computed_at) OVER (PARTITION BY user_id, block_no ORDER BY computed_at) AS valid_to,
       vals
FROM changes
"""


def stream_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain rating totals from a stream of text files."""
    files = replay_lines(read_table(spark, data_dir, "rating_lines"))
    return RatingTotals(spark, new_work_folder(spark, "rating-totals")).catch_up(files)


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 100 items by distinct raters for each seven-day sliding window."""
    feed = replay_table(spark, data_dir, "rating_events")
    return WeeklyHotItems(spark, new_work_folder(spark, "weekly-hot-items")).catch_up(
        feed
    )


WEEKLY_HOT_ITEMS_SQL = f"""
WITH {EVENTS_CTE}
SELECT *,
       row_number() OVER (PARTITION BY window_start ORDER BY n_raters DESC, item_id)::INT AS rank
FROM (SELECT timezone('UTC', rated_at)::DATE - back::INT AS window_start, item_id,
             count(DISTINCT user_id) AS n_raters
      FROM used, range(7) days(back) WHERE {ON_TIME_EXPR} GROUP BY ALL)
QUALIFY rank <= 100
"""


def stream_item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Slope One model as new ratings arrive and replace earlier ones."""
    feed = replay_table(spark, data_dir, "rating_events")
    model = LiveSlopeOne(spark, new_work_folder(spark, "live-slope-one")).catch_up(feed)
    return slope_one.deviations(model.filter(slope_one.has_deviation()))


FEED_DEVIATIONS_SQL = f"""
WITH {FEED_MODEL_CTE}
SELECT item_i, item_j, freq, dev FROM deviations WHERE item_i < item_j
"""


def stream_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble streamed feature blocks, emitting a user's vector once all eight have arrived."""
    feed = replay_table(spark, data_dir, "feature_updates")
    return LiveVectors(spark, new_work_folder(spark, "live-vectors")).catch_up(feed)


DATED_VECTORS_SQL = f"""
WITH {VECTORS_CTE},
times AS (
    SELECT user_id, max(earliest) AS complete_at, max(latest) AS updated_at
    FROM (SELECT user_id, min(computed_at) AS earliest, max(computed_at) AS latest
          FROM usable GROUP BY user_id, block_no)
    GROUP BY user_id)
SELECT * FROM vectors JOIN times USING (user_id)
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's rating events, splitting on gaps of more than 30 minutes."""
    feed = replay_table(spark, data_dir, "rating_events")
    return UserSessions(spark, new_work_folder(spark, "user-sessions")).catch_up(feed)


USER_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(epoch_us(rated_at) - epoch_us(
        lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) > 30 * 60e6, true) AS opens
    FROM (SELECT DISTINCT * FROM rating_events WHERE user_id IS NOT NULL AND {ON_TIME_EXPR}))
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_events,
       count(DISTINCT item_id) AS n_items
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit FROM marked)
GROUP BY user_id, visit
"""


def stream_impression_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join impressions to subsequent ratings to compute the hit rate per channel and day."""
    impressions, events = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "impressions"),
        lambda: replay_table(spark, data_dir, "rating_events"),
    )
    hit_rates = HitRates(spark, new_work_folder(spark, "hit-rates"))
    return hit_rates.catch_up(HitRates.feed(impressions, events))


HIT_RATES_SQL = f"""
WITH {IMPRESSIONS_CTE}
SELECT timezone('UTC', shown_at)::DATE AS shown_on, coalesce(channel, 'unknown') AS channel,
       count(*) AS n_shown, count(*) FILTER (hit) AS n_hits, n_hits / n_shown AS hit_rate
FROM shown GROUP BY 1, 2
"""


def stream_neighbour_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's candidates: unrated items that two or more neighbours rated positively."""
    work_dir = new_work_folder(spark, "neighbour-candidates")
    candidates = NeighbourCandidates(spark, work_dir, read_edges(spark, data_dir))
    return candidates.catch_up(replay_table(spark, data_dir, "rating_events"))


NEIGHBOUR_CANDIDATES_SQL = f"""
WITH {EVENTS_CTE}, {EDGES_CTE}
SELECT * FROM (
    SELECT user_1 AS user_id, item_id, sum(sim * rating) AS score,
           count(DISTINCT user_2) AS n_supporters
    FROM edges JOIN used ON used.user_id = user_2 WHERE rating > 0
    GROUP BY user_1, item_id HAVING n_supporters >= 2)
ANTI JOIN used USING (user_id, item_id)
"""


def stream_minhash_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the user MinHash index for lookups between batch runs."""
    hot_items = find_hot_items(get_rated_pairs(read_events(spark, data_dir)))
    index = MinHashIndex(spark, new_work_folder(spark, "minhash-index"), hot_items)
    return index.catch_up(replay_table(spark, data_dir, "rating_events"))


MINHASH_INDEX_SQL = f"""
WITH {TOTALS_CTE}, {HOT_ITEMS_CTE},
item_sets AS (SELECT * FROM used ANTI JOIN hot USING (item_id) WHERE rating > 0),
{MINHASH_CTE}
SELECT * FROM minhashes
"""
