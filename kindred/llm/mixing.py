"""Mix data sources using a curriculum of weights that change during training.

A schedule is a piecewise linear function, given as a source's weights at evenly spaced knots from
the start of training (position 0) to the end (position 1). Its integral up to a position is the
source's cumulative demand, and the full integral determines its share of the word budget. Each
source's documents are shuffled and assigned cumulative offsets, and each document is placed at the
position where cumulative demand reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.columns import pack_rows, unpack_rows, word_count
from kindred.llm.lanes import lane_totals, with_lanes, with_offsets
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import materialize, stage


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    keep_unused: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Build the training stream: one row per document and epoch, range-sorted by ``position``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``size`` may supply token counts instead of
    the default word counts. ``schedules`` has one ``source, schedule`` row per source. A total of
    ``budget`` times the corpus size is allocated in proportion to the schedules' integrals. Each
    source is capped at ``max_epochs`` times its size, and any excess is redistributed by weight.

    Adds ``size, source_size, target, copies, epoch, position``. Documents are never split, so a
    source misses its target by at most half a document. With ``keep_unused``, unselected documents
    are appended at the end, with zero copies and a null epoch and position.

    A null source is treated like any other. Sources without a schedule and texts without words
    (null or empty) aren't selected. Null ids, duplicate ids and duplicate rows count as separate
    documents. Ties in position are broken by a row hash, so the order is deterministic. Empty input
    gives empty output.
    """
    size = word_count() if size is None else F.coalesce(size.cast("bigint"), F.lit(0))
    sort_key = F.xxhash64(
        F.lit(seed), "doc_id", "text" if "text" in docs.columns else size
    )
    packed = with_lanes(
        pack_rows(docs, source_key=_source_key(), size=size, lot=sort_key)
    )

    lane_stats = materialize(lane_totals(packed, "source_key", F.col("size")))
    source_sizes = lane_stats.groupBy("source_key").agg(
        F.sum("lane_total").alias("source_size")
    )
    lane_stats = lane_stats.join(
        _compute_source_targets(source_sizes, schedules, budget, max_epochs),
        "source_key",
    )
    docs_with_offsets = with_offsets(packed, lane_stats, "source_key", F.col("size"))

    # Include a copy of a document if its midpoint falls within the source's target.
    midpoint = F.col("offset") + F.col("size") / 2
    copies = F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    copies = F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    samples = docs_with_offsets.withColumn("copies", copies).withColumn(
        "epoch", F.explode_outer(epochs)
    )
    if not keep_unused:
        samples = samples.filter(F.col("epoch").isNotNull())

    target_fraction = F.try_divide(
        midpoint + F.col("epoch") * F.col("source_size"), F.col("target")
    )
    order_cols = [F.asc_nulls_last("position"), "lot"]
    stream = (
        samples.withColumn("area", target_fraction * F.element_at("areas", -1))
        .withColumn(
            "position",
            _invert_integral(F.col("area"), F.col("schedule"), F.col("areas")),
        )
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    return unpack_rows(
        stream, "size", "source_size", "target", "copies", "epoch", "position"
    )


def cyclic_schedules(docs: DataFrame, cycle: Sequence[Sequence[float]]) -> DataFrame:
    """Return ``source, schedule``, assigned round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", F.col("source").isNull())
    )
    ranked = OrderedGroups.of(sources, [], ["is_null", "source"]).total_before(
        "rank", F.lit(1)
    )
    schedules = F.array(
        *[F.array(*[F.lit(float(w)) for w in schedule]) for schedule in cycle]
    )
    schedule_idx = (F.col("rank") % len(cycle)).cast("int")
    return ranked.rows.select("source", schedules[schedule_idx].alias("schedule"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``schedule`` and cumulative ``areas``."""
    raw_schedule = F.col("schedule").cast("array<double>")
    knots = F.when(
        F.size(raw_schedule) == 1, F.concat(raw_schedule, raw_schedule)
    ).when(F.size(raw_schedule) > 1, raw_schedule)
    source_schedules = schedules.groupBy(_source_key().alias("source_key")).agg(
        F.max(knots).alias("schedule"), F.count_distinct(knots).alias("n_schedules")
    )
    is_valid = F.forall("schedule", lambda w: w.isNotNull() & (w >= 0) & (w < math.inf))
    sources = stage(
        source_sizes.join(source_schedules, "source_key", "left")
        .withColumn("schedule", F.coalesce("schedule", F.array(F.lit(0.0), F.lit(0.0))))
        .withColumn("areas", _running_integral(F.col("schedule")))
        .withColumn("weight", F.element_at("areas", -1) / (F.size("areas") - 1)),
        total=F.sum("source_size"),
        n_invalid=F.count_if(~is_valid | (F.col("n_schedules") > 1)),
    )
    if sources.figures["n_invalid"]:
        raise ValueError(
            "a source takes one schedule, of finite weights that aren't negative"
        )

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.rows.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        words_per_weight = (
            budget * sources.figures["total"] - (capped_words or 0)
        ) / uncapped_weight
    target = F.least(cap.cast("double"), weight * words_per_weight).alias("target")
    return sources.rows.select("source_key", "source_size", target, "schedule", "areas")


def _running_integral(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral at each knot, assuming unit spacing."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        F.array(F.lit(0.0)),
        lambda areas, i: F.array_append(
            areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )


def _invert_integral(area: Column, schedule: Column, areas: Column) -> Column:
    """Return the first position at which the schedule's integral reaches a positive ``area``."""
    segment = F.size(F.filter(areas, lambda knot_area: knot_area < area)) - 1
    remainder = area - areas[segment]
    start = schedule[segment]
    end = schedule[segment + 1]
    # Solve start * x + (end - start) * x^2 / 2 = remainder, in a form that handles flat segments.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * remainder, F.lit(0.0)))
    return F.when(
        area > 0, (segment + 2 * remainder / (start + root)) / (F.size(schedule) - 1)
    )
