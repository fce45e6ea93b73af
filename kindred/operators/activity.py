"""Event-time operators: sessionisation, hit attribution and feature block version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.times import DAY, HOUR, MINUTE, period_index
from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE
# Attribution window: an impression is a hit if a positive rating follows within this time.
HIT_WINDOW = 7 * DAY
# Allowed lateness: events delayed longer than this are too late for the event-time jobs.
MAX_DELAY = 24 * HOUR

# The key of a marker from build_like_markers, and the aggregates that merge markers sharing a key.
LIKE_MARKER_KEY = [*USER_ITEM_KEY, "period"]
LIKE_MARKER_AGGREGATES = {"last": F.max, "next_first": F.min}


def is_on_time() -> Column:
    """Return true if an event has a timestamp and arrived within ``MAX_DELAY``, otherwise false."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("rated_at")
    return F.coalesce(delay <= MAX_DELAY, F.lit(False))


def sessionize_events(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Split each user's events into sessions wherever inactivity exceeds ``gap``.

    ``events`` has ``event_id, user_id, item_id, micros``, one row per event. Returns
    ``user_id, started, ended, n_events, n_items``.
    """
    is_same_session = F.col("micros") - F.col("before") <= gap
    session_start = F.when(is_same_session, None).otherwise(F.col("micros"))
    ordered = (
        OrderedGroups.of(events, ["user_id"], ["micros", "event_id"])
        .previous("before", F.col("micros"))
        .previous("last_opening", session_start)
    )
    return ordered.rows.groupBy(
        "user_id", F.coalesce(session_start, "last_opening").alias("started")
    ).agg(
        F.max("micros").alias("ended"),
        F.count("*").alias("n_events"),
        F.count_distinct("item_id").alias("n_items"),
    )


def build_like_markers(events: DataFrame) -> DataFrame:
    """Aggregate ratings to ``user_id, item_id, period, last, next_first`` for hit attribution.

    Periods are as long as the hit window. An impression is a hit if and only if the last positive
    rating in its period is at or after it, or the first in the next period is within the window.
    """
    micros = F.unix_micros("rated_at")
    is_current_period = F.col("back") == 0
    markers = (
        events.filter(
            is_valid_rating() & (F.col("rating") > 0) & F.col("rated_at").isNotNull()
        )
        .withColumn("back", F.explode(F.lit([0, 1])))
        .select(
            *USER_ITEM_KEY,
            (period_index(micros, HIT_WINDOW) - F.col("back")).alias("period"),
            F.when(is_current_period, micros).alias("last"),
            F.when(~is_current_period, micros).alias("next_first"),
        )
    )
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in LIKE_MARKER_AGGREGATES.items()
    ]
    return markers.groupBy(LIKE_MARKER_KEY).agg(*aggregates)


def hit_period() -> Column:
    """Return the period used to join an impression to its like marker."""
    return period_index(F.unix_micros("shown_at"), HIT_WINDOW)


def label_hits(impressions: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``hit``. Each impression joins at most one marker, however often its item was rated."""
    shown_micros = F.unix_micros("shown_at")
    is_hit = (F.col("last") >= shown_micros) | (
        F.col("next_first") < shown_micros + HIT_WINDOW
    )
    return (
        impressions.withColumn("period", hit_period())
        .join(materialize(markers), LIKE_MARKER_KEY, "left")
        .select(*impressions.columns, F.coalesce(is_hit, F.lit(False)).alias("hit"))
    )


def channel_or_unknown() -> Column:
    """Return an impression's ``channel``, or 'unknown' if it is null."""
    return F.coalesce("channel", F.lit("unknown")).alias("channel")


def compute_slot_hit_rates(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``channel, slot_no, n_shown, n_hits, hit_rate`` for signed-in impressions."""
    labeled = label_hits(
        impressions.dropna(subset="user_id").distinct(), build_like_markers(events)
    )
    return labeled.groupBy(channel_or_unknown(), "slot_no").agg(
        F.count("*").alias("n_shown"),
        F.count_if("hit").alias("n_hits"),
        F.avg(F.col("hit").cast("double")).alias("hit_rate"),
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a feature block is unchanged.

    ``snapshots`` has one row of ``vals`` per user, block and ``computed_at``. Returns
    ``user_id, block_no, valid_from, valid_to, vals``.
    """
    block_key = ["user_id", "block_no"]
    is_change = ~F.col("vals").eqNullSafe(F.col("before"))
    versions = (
        OrderedGroups.of(
            snapshots.select(*block_key, "computed_at", "vals"),
            block_key,
            ["computed_at"],
        )
        .previous("before", F.col("vals"))
        .following("valid_to", F.when(is_change, F.col("computed_at")))
    )
    valid_from = F.col("computed_at").alias("valid_from")
    return versions.rows.filter(is_change).select(
        *block_key, valid_from, "valid_to", "vals"
    )
