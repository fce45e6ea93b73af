"""Incrementally maintained weekly hot items, user sessions and hit rates.

Late rows are identified from their own two timestamps rather than a watermark, so results don't
depend on batch boundaries. State is kept in the stored tables. Each batch shuffles only the keys
it affects and, where possible, scans only the affected time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.times import utc_date
from kindred.operators.activity import (
    LIKE_MARKER_AGGREGATES,
    LIKE_MARKER_KEY,
    SESSION_GAP,
    sessionize_events,
    hit_period,
    is_on_time,
    build_like_markers,
    channel_or_unknown,
    label_hits,
)
from kindred.operators.ranking import top_k
from kindred.operators.ratings import HOT_ITEM_COUNT, USER_ITEM_KEY, is_valid_rating
from kindred.session import run_concurrently
from kindred.storage.scratch import broadcast_if_small, materialize, stage
from kindred.storage.tables import BatchTable, EventLog, MergedTable, UpsertTable
from kindred.streaming.live_table import LiveTable

WINDOW_DAYS = 7


class WeeklyHotItems(LiveTable):
    """Top items per seven-day window, sliding daily: ``window_start, item_id, n_raters, rank``."""

    def __init__(self, spark: SparkSession, folder: str, hot_n: int = HOT_ITEM_COUNT):
        super().__init__(spark, folder)
        self.hot_n = hot_n
        counts_schema = "start int, item_id bigint, n_raters bigint"
        self.days = BatchTable(spark, f"{self.folder}/days")
        self.late = BatchTable(spark, f"{self.folder}/late")
        self.counts = MergedTable(
            spark, f"{self.folder}/counts", counts_schema, ["start", "item_id"], F.sum
        )
        self.result = UpsertTable(
            spark,
            f"{self.folder}/lists",
            f"{counts_schema}, rank int",
            ["start", "rank"],
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.filter(is_valid_rating())

    def update(self, batch_id: int, batch: DataFrame) -> None:
        day = F.unix_date(utc_date("rated_at")).alias("day")
        on_time = batch.filter(is_on_time()).select(*USER_ITEM_KEY, day)
        (start_day, end_day), _, _ = run_concurrently(
            self.spark,
            lambda: on_time.agg(
                F.min("day") - WINDOW_DAYS, F.max("day") + WINDOW_DAYS
            ).first(),
            lambda: self.days.append(batch_id, on_time.distinct()),
            lambda: self.late.append(batch_id, batch.filter(~is_on_time())),
        )
        batch_days = self.days.read_batch(batch_id)
        prior_days = self.days.read(before=batch_id).filter(
            F.col("day").between(start_day, end_day)
        )
        self.counts.append(
            batch_id,
            _get_new_raters(
                batch_days, prior_days.join(batch_days, USER_ITEM_KEY, "semi")
            ),
        )

        counts = self.counts.read().filter(F.col("start").between(start_day, end_day))
        order = [F.desc("n_raters"), "item_id"]
        self.result.upsert(batch_id, top_k(counts, ["start"], order, self.hot_n))

    def read(self) -> DataFrame:
        start = F.date_from_unix_date("start").alias("window_start")
        return self.result.read().select(start, "item_id", "n_raters", "rank")


def _get_new_raters(batch_days: DataFrame, prior_days: DataFrame) -> DataFrame:
    """Count the batch's raters per window and item, excluding those counted by earlier batches."""

    def collect_window_starts(condition: Column) -> Column:
        days = F.collect_set(F.when(condition, F.col("day")))
        return F.flatten(
            F.transform(days, lambda day: F.sequence(day - WINDOW_DAYS + 1, day))
        )

    days = batch_days.withColumn("is_new", F.lit(True)).union(
        prior_days.withColumn("is_new", F.lit(False))
    )
    return (
        days.groupBy(*USER_ITEM_KEY)
        .agg(
            F.array_except(
                collect_window_starts(F.col("is_new")),
                collect_window_starts(~F.col("is_new")),
            ).alias("starts")
        )
        .select(F.explode("starts").alias("start"), "item_id")
        .groupBy("start", "item_id")
        .agg(F.count("*").alias("n_raters"))
    )


class UserSessions(LiveTable):
    """User sessions, including open ones: ``user_id, started_at, ended_at, n_events, n_items``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, started bigint, ended bigint, n_events bigint, n_items bigint"
        self.events = EventLog(spark, f"{self.folder}/events", "event_id")
        # Keying by end time lets a batch skip sessions that ended long before it.
        self.result = UpsertTable(
            spark, f"{self.folder}/sessions", schema, ["user_id", "ended"]
        )

    def prepare(self, rows: DataFrame) -> DataFrame:
        on_time = rows.filter(F.col("user_id").isNotNull() & is_on_time())
        return on_time.select(
            "event_id", *USER_ITEM_KEY, F.unix_micros("rated_at").alias("micros")
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        """Recompute each user's sessions, starting at the first one a new event could affect."""
        new_events = self.events.admit(batch_id, batch)
        if not self.result.versions:
            self.result.upsert(batch_id, sessionize_events(new_events))
            return
        since = (F.min("micros") - SESSION_GAP).alias("since")
        cutoffs = materialize(new_events.groupBy("user_id").agg(since))
        affected_sessions = materialize(
            _filter_rows_since(self.result.read(), "ended", cutoffs)
        )
        start_times = affected_sessions.select("user_id", "started").union(cutoffs)
        start_times = start_times.groupBy("user_id").agg(
            F.min("started").alias("since")
        )
        sessions = sessionize_events(
            _filter_rows_since(self.events.read(), "micros", start_times)
        )
        self.result.replace(batch_id, affected_sessions, sessions)

    def read(self) -> DataFrame:
        return self.result.read().select(
            "user_id",
            F.timestamp_micros("started").alias("started_at"),
            F.timestamp_micros("ended").alias("ended_at"),
            "n_events",
            "n_items",
        )


def _filter_rows_since(rows: DataFrame, time_col: str, cutoffs: DataFrame) -> DataFrame:
    """Keep each given user's rows at or after their ``since``. The minimum bounds the scan."""
    staged = stage(cutoffs, earliest=F.min("since"))
    recent = rows.filter(F.col(time_col) >= staged.figures["earliest"])
    joined = recent.join(broadcast_if_small(staged), "user_id")
    return joined.filter(F.col(time_col) >= F.col("since")).drop("since")


class HitRates(LiveTable):
    """Daily hit rates per channel: ``shown_on, channel, n_shown, n_hits, hit_rate``.

    Results don't depend on whether impressions or ratings arrive first.
    """

    serial = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        markers_schema = "user_id bigint, item_id bigint, period bigint, last bigint, next_first bigint"
        counts_schema = "shown_on date, channel string, n_shown bigint, n_hits bigint"
        self.shown = EventLog(spark, f"{self.folder}/shown", "impression_id")
        self.marks = MergedTable(
            spark,
            f"{self.folder}/marks",
            markers_schema,
            LIKE_MARKER_KEY,
            LIKE_MARKER_AGGREGATES,
        )
        self.hits = BatchTable(
            spark, f"{self.folder}/hits", "impression_id bigint, period bigint"
        )
        self.result = MergedTable(
            spark,
            f"{self.folder}/counts",
            counts_schema,
            ["shown_on", "channel"],
            F.sum,
        )

    @staticmethod
    def feed(impressions: DataFrame, events: DataFrame) -> DataFrame:
        """Union impressions and rating events into this table's input stream."""
        shown = impressions.select(
            "impression_id", *USER_ITEM_KEY, "channel", "shown_at"
        )
        rated = events.select(*USER_ITEM_KEY, "rating", "rated_at")
        return shown.unionByName(rated, allowMissingColumns=True).dropna(
            subset="user_id"
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        impressions = batch.filter(F.col("impression_id").isNotNull()).select(
            "impression_id",
            *USER_ITEM_KEY,
            "shown_at",
            channel_or_unknown(),
            hit_period().alias("period"),
        )
        new_impressions, _ = run_concurrently(
            self.spark,
            lambda: self.shown.admit(batch_id, impressions),
            lambda: self.marks.append(batch_id, build_like_markers(batch)),
        )
        candidates = materialize(
            new_impressions.unionByName(self._still_waiting(batch_id))
        )
        markers = self.marks.read(
            matching=candidates.select(LIKE_MARKER_KEY).distinct()
        )
        self.hits.append(batch_id, label_hits(candidates, markers).filter("hit"))

        increments = new_impressions.unionByName(
            self.hits.read_batch(batch_id), allowMissingColumns=True
        )
        counts = increments.groupBy(
            utc_date("shown_at").alias("shown_on"), "channel"
        ).agg(
            F.count_if(F.col("hit").isNull()).alias("n_shown"),
            F.count("hit").alias("n_hits"),
        )
        self.result.append(batch_id, counts)

    def read(self) -> DataFrame:
        return self.result.read().withColumn(
            "hit_rate", F.col("n_hits") / F.col("n_shown")
        )

    def _still_waiting(self, batch_id: int) -> DataFrame:
        """Return earlier impressions that have no hit yet and match the batch's like markers."""
        markers = self.marks.read_batch(batch_id)
        in_period_range = F.col("period").between(
            *markers.agg(F.min("period"), F.max("period")).first()
        )
        return (
            self.shown.read(before=batch_id)
            .filter(in_period_range)
            .join(markers, LIKE_MARKER_KEY, "semi")
            .join(
                self.hits.read(before=batch_id).filter(in_period_range),
                "impression_id",
                "anti",
            )
        )
