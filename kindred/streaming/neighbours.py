"""Incrementally maintained neighbour lists and the recommendation candidates derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.blending import EDGE_KEY
from kindred.operators.ratings import USER_ITEM_KEY, is_valid_rating
from kindred.operators.skew import fan_out_join, lookup_join, salted
from kindred.session import task_count
from kindred.storage.scratch import (
    StagedTable,
    mark_staged,
    is_small,
    materialize,
    scratch_scope,
    stage,
)
from kindred.storage.tables import BatchTable, EventLog, MergedTable, UpsertTable
from kindred.streaming.live_table import LiveTable

# Minimum number of a user's neighbours who must like an item for it to become a candidate.
MIN_SUPPORTERS = 2
# Small enough for a task to aggregate in memory.
VOTES_PER_TASK = 1_000_000
# Scans of the keys per lookup: to collect them, to compute their range, and to join on them.
PASSES_PER_LOOKUP = 3

ROUTE_KEY = ["rater", "user_id"]
VOTE_KEY = ["hub", "item_id", "user_id", "hub_sim"]


def diff_neighbour_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``user_1, user_2, change, old_sim, new_sim`` for each edge that has changed."""
    old = old.select(*EDGE_KEY, F.col("sim").alias("old_sim"))
    new = new.select(*EDGE_KEY, F.col("sim").alias("new_sim"))
    change_type = (
        F.when(F.col("old_sim").isNull(), "insert")
        .when(F.col("new_sim").isNull(), "delete")
        .when(F.col("old_sim") != F.col("new_sim"), "update")
        .alias("change")
    )
    joined = old.join(new, EDGE_KEY, "full").select(
        *EDGE_KEY, change_type, "old_sim", "new_sim"
    )
    return joined.dropna(subset="change")


class NeighbourLists:
    """A stored ``user_1, user_2, sim`` table with a changelog for a serving store.

    New ratings can move an item across the hot-item threshold and change the item sets of inactive
    users, so each refresh requires a full snapshot of the lists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "user_1 bigint, user_2 bigint, sim double"
        self.changes = BatchTable(spark, f"{folder}/changes")
        self.result = UpsertTable(spark, f"{folder}/lists", schema, EDGE_KEY)

    def refresh(self, search: Callable[[], DataFrame], source: str) -> DataFrame:
        """Log and apply the diff against the output of ``search``, and return the updated lists.

        ``source`` identifies the search input. If it matches the last refresh, the search is skipped.
        """
        self._apply_logged_changes()
        if self.changes.notes().get("source") != source:
            with scratch_scope():
                changes = diff_neighbour_lists(self.result.read(), search())
                self.changes.append(len(self.changes.versions), changes, source=source)
            self._apply_logged_changes()
        return self.result.read()

    def _apply_logged_changes(self) -> None:
        for version in set(self.changes.versions) - set(self.result.versions):
            updates = self.changes.read_batch(version).select(
                *EDGE_KEY, F.col("new_sim").alias("sim")
            )
            self.result.upsert(version, updates, delete_if=F.col("sim").isNull())


class NeighbourCandidates(LiveTable):
    """Unrated items liked by several neighbours: ``user_id, item_id, score, n_supporters``.

    Events are pre-aggregated per rater and item before fanning out to the rater's followers. A
    user's own rating removes the candidate, regardless of arrival order.

    A user's hub is their most followed neighbour. A single supporter never qualifies an item, so
    the hub's likes are not fanned out to that user but looked up for items that others support.
    """

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        """``edges`` has one ``sim`` per ``user_1, user_2``. Later runs reuse the first run's edges."""
        super().__init__(spark, folder)
        key_schema = "user_id bigint, item_id bigint"
        hub_schema = "hub bigint, hub_sim double"
        votes_schema = f"{key_schema}, score double, n_supporters bigint"
        routes_schema = f"rater bigint, user_id bigint, sim double, {hub_schema}"
        self.routes = MergedTable(
            spark, f"{self.folder}/routes", routes_schema, ROUTE_KEY, F.max
        )
        self.events = EventLog(spark, f"{self.folder}/events", "event_id")
        self.gains = MergedTable(
            spark,
            f"{self.folder}/gains",
            f"{key_schema}, gain double",
            USER_ITEM_KEY,
            F.sum,
        )
        self.votes = MergedTable(
            spark,
            f"{self.folder}/votes",
            f"{votes_schema}, {hub_schema}, n_own bigint",
            VOTE_KEY,
            F.sum,
        )
        self.result = UpsertTable(
            spark, f"{self.folder}/candidates", votes_schema, USER_ITEM_KEY
        )
        if not self.routes.versions:
            with scratch_scope():
                self.routes.append(0, _build_routes(materialize(edges)))

    def prepare(self, rows: DataFrame) -> DataFrame:
        return rows.filter(is_valid_rating()).select(
            "event_id", *USER_ITEM_KEY, "rating"
        )

    def update(self, batch_id: int, batch: DataFrame) -> None:
        events = self.events.admit(batch_id, batch)
        self.gains.merge(
            batch_id, events.withColumn("gain", F.greatest("rating", F.lit(0.0)))
        )
        batch_gains = stage(self.gains.read_batch(batch_id))
        self.votes.merge(batch_id, self._new_votes(batch_id, batch_gains))

        batch_votes = stage(self.votes.read_batch(batch_id))
        n_prior_votes = stage(self.votes.read_unfolded(batch_id)).n_rows
        if (
            is_small(batch_gains)
            and is_small(batch_votes)
            and batch_votes.n_rows < n_prior_votes
        ):
            changed = self._totals_by_lookup(batch_id, batch_gains)
        else:
            changed = self._totals_in_one_pass(batch_id)
        candidates = changed.filter(F.col("n_supporters") >= MIN_SUPPORTERS)
        self.result.upsert(batch_id, candidates, delete_if=F.col("n_own") > 0)

    def _new_votes(self, batch_id: int, batch_gains: StagedTable) -> DataFrame:
        """Compute the batch's vote deltas. Only a rater's first like of an item adds a supporter."""
        gains = self._with_earlier_gain(batch_id, batch_gains).withColumnRenamed(
            "user_id", "rater"
        )
        routes = self.routes.read()
        if _should_filter_by_keys(batch_gains, stage(routes)):
            routes = self.routes.read(matching=gains.select("rater").distinct())
        is_own = F.col("sim").isNull()
        is_liked = F.col("gain") > 0
        is_new_supporter = is_liked & ~is_own & F.col("earlier").isNull()
        votes = fan_out_join(routes, gains, "rater").filter(is_own | is_liked)
        return votes.select(
            *VOTE_KEY,
            (F.col("sim") * F.col("gain")).alias("score"),
            is_new_supporter.cast("int").alias("n_supporters"),
            is_own.cast("int").alias("n_own"),
        )

    def _with_earlier_gain(self, batch_id: int, batch_gains: StagedTable) -> DataFrame:
        """Add the prior gain as ``earlier``, which is null unless the user already liked the item."""
        stored = stage(self.gains.read_unfolded(batch_id))
        if not stored.n_rows:
            return batch_gains.rows.withColumn("earlier", F.lit(None).cast("double"))
        keys = (
            _keys(batch_gains, "user_id")
            if _should_filter_by_keys(batch_gains, stored)
            else None
        )
        prior_gains = self.gains.read(before=batch_id, matching=keys).filter(
            F.col("gain") > 0
        )
        return materialize(
            batch_gains.rows.join(
                prior_gains.toDF(*USER_ITEM_KEY, "earlier"), USER_ITEM_KEY, "left"
            )
        )

    def _totals_by_lookup(self, batch_id: int, batch_gains: StagedTable) -> DataFrame:
        """Compute a small batch's changed totals by broadcast-joining its keys to stored votes."""
        hub_affected_votes = self.votes.read(matching=_keys(batch_gains, "hub"))
        votes = self.votes.read_touched(batch_id).unionByName(hub_affected_votes)
        votes = materialize(votes.dropDuplicates(VOTE_KEY))
        hub_keys = votes.select(F.col("hub").alias("user_id"), "item_id").distinct()
        hub_likes = self.gains.read(matching=hub_keys).filter(F.col("gain") > 0)
        hub_likes = stage(
            hub_likes.select(F.struct(*USER_ITEM_KEY).alias("pair"), "gain")
        )
        votes = votes.withColumn(
            "pair", F.struct(F.col("hub").alias("user_id"), "item_id")
        )
        return lookup_join(votes, hub_likes, "pair", "left").withColumns(
            _build_hub_vote_columns()
        )

    def _totals_in_one_pass(self, batch_id: int) -> DataFrame:
        """Compute changed totals for a batch that is large, or no smaller than all prior data.

        Each key lookup would shuffle all stored votes. Instead, a single shuffle by hub and item
        is used to aggregate the votes, detect changes, and add the hub's vote.
        """
        votes, n_votes = _read_rows_through_batch(self.votes, batch_id)
        gains, n_gains = _read_rows_through_batch(self.gains, batch_id)
        hub_likes = gains.filter(F.col("gain") > 0).withColumnRenamed("user_id", "hub")
        follower_counts = (
            self.routes.read().filter(F.isnull("sim")).groupBy("hub").count()
        )
        votes, hub_likes, salted_keys = salted(
            votes, hub_likes, "hub", follower_counts, by=["user_id"]
        )
        join_keys = [*salted_keys, "item_id"]
        n_tasks = task_count(self.spark, n_votes + n_gains, VOTES_PER_TASK)
        votes, hub_likes = (
            side.repartition(n_tasks, *join_keys) for side in (votes, hub_likes)
        )
        votes = votes.groupBy(*join_keys, "user_id", "hub_sim").agg(
            *[F.sum(name).alias(name) for name in self.votes.values],
            F.bool_or("is_new").alias("has_new_vote"),
        )
        hub_likes = hub_likes.groupBy(*join_keys).agg(
            F.sum("gain").alias("gain"), F.bool_or("is_new").alias("has_new_gain")
        )
        totals = votes.join(
            hub_likes.hint("shuffle_hash"), join_keys, "left"
        ).withColumns(_build_hub_vote_columns())
        return totals.filter(F.col("has_new_vote") | F.col("has_new_gain"))


def _should_filter_by_keys(batch: StagedTable, stored: StagedTable) -> bool:
    """Return whether filtering by the batch's keys could skip more rows than the lookup reads."""
    return stored.n_rows > PASSES_PER_LOOKUP * batch.n_rows


def _keys(gains: StagedTable, user_alias: str) -> DataFrame:
    """Select a stored batch's user-item keys without restaging them, aliasing ``user_id``."""
    return mark_staged(
        gains.rows.select(F.col("user_id").alias(user_alias), "item_id"), gains.n_rows
    )


def _read_rows_through_batch(
    table: MergedTable, batch_id: int
) -> tuple[DataFrame, int]:
    """Return the unmerged rows through a batch and their count. ``is_new`` flags that batch."""
    new = stage(table.read_batch(batch_id))
    prior = stage(table.read_unfolded(batch_id))
    flagged = [
        staged.rows.withColumn("is_new", F.lit(staged is new))
        for staged in (new, prior)
    ]
    return flagged[0].unionByName(flagged[1]), new.n_rows + prior.n_rows


def _build_hub_vote_columns() -> dict[str, Column]:
    """Build columns that add the hub's vote. ``gain`` is null unless the hub likes the item."""
    return {
        "score": F.col("score")
        + F.coalesce(F.col("hub_sim") * F.col("gain"), F.lit(0.0)),
        "n_supporters": F.col("n_supporters") + F.col("gain").isNotNull().cast("int"),
    }


def _build_routes(edges: DataFrame) -> DataFrame:
    """Build rater-to-follower routes for non-hub edges, plus self-routes with a null ``sim``."""
    follower_counts = stage(edges.groupBy("user_2").count())
    most_followed = F.max(F.struct("count", "user_2", "sim"))
    hubs = stage(
        lookup_join(edges, follower_counts, "user_2")
        .groupBy("user_1")
        .agg(
            most_followed["user_2"].alias("hub"), most_followed["sim"].alias("hub_sim")
        )
    )
    non_hub_edges = lookup_join(edges, hubs, "user_1").filter(
        F.col("user_2") != F.col("hub")
    )
    self_edges = hubs.rows.withColumn("user_2", F.col("user_1"))
    routes = non_hub_edges.unionByName(self_edges, allowMissingColumns=True)
    return routes.selectExpr(
        "user_2 AS rater", "user_1 AS user_id", "sim", "hub", "hub_sim"
    )
