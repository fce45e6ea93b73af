"""Check that a partial load followed by an incremental run matches a single full run."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from kindred.plans import live
from kindred.plans.common import read_events
from kindred.sources.streams import replay_table
from kindred.sources.tables import table_path
from kindred.storage.scratch import new_work_folder
from kindred.streaming.ratings import RatingLedger
from kindred.streaming.slope_one import LiveSlopeOne
from tests.support import assert_matches_sql

# Select the first run's rows by their position in arrival order, scaled to [0, 1].
SPLIT_PREDICATES = {
    "early": lambda position: position < 0.85,
    "scattered": lambda position: np.arange(len(position)) % 2 == 0,
}


def write_feed_subset(spark, data_dir, predicate):
    folder = Path(new_work_folder(spark, "part"))
    for name, id_col in (
        ("rating_events", "event_id"),
        ("feature_updates", "update_id"),
    ):
        rows = pq.read_table(table_path(data_dir, name)).sort_by(id_col)
        subset = rows.filter(predicate(np.linspace(0, 1, len(rows))))
        pq.write_table(subset, folder / f"{name}.parquet")
    return str(folder)


def make_two_run_query(query, split):
    def run(spark, data_dir):
        output = new_work_folder(spark, "output")
        query(
            spark,
            write_feed_subset(spark, data_dir, SPLIT_PREDICATES[split]),
            output=output,
        )
        return query(spark, data_dir, output=output)

    return run


def backfill_and_then_stream(spark, data_dir):
    folder = new_work_folder(spark, "model")
    events = read_events(
        spark, write_feed_subset(spark, data_dir, lambda position: position < 0.5)
    )
    LiveSlopeOne(spark, folder).backfill({0: events})
    stream_dir = write_feed_subset(spark, data_dir, lambda position: position > 0.4)
    return LiveSlopeOne(spark, folder).catch_up(
        replay_table(spark, stream_dir, "rating_events", 2)
    )


def stopped_backfill_and_then_more_rows(spark, data_dir):
    folder = new_work_folder(spark, "ledger")
    events = read_events(spark, data_dir)
    failing_ledger = RatingLedger(spark, folder)
    failing_ledger.result.merge = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        failing_ledger.backfill({0: events.filter("event_id % 2 = 0")})
    ledger = RatingLedger(spark, folder)
    for _ in range(2):
        ledger.backfill({0: events})
    assert ledger.result.versions == [0, 1]
    n_invalid = events.distinct().count() - ledger.events.read().count()
    assert ledger.rejects.read().count() == n_invalid > 0
    return ledger.read()


CASES = {
    "ledger": (
        make_two_run_query(live.ratings_upsert, "early"),
        live.RATING_LEDGER_SQL,
    ),
    "history": (
        make_two_run_query(live.feature_history_merge, "early"),
        live.FEATURE_HISTORY_SQL,
    ),
    "model": (
        make_two_run_query(live.item_deviations_incremental, "early"),
        live.UPDATED_MODEL_SQL,
    ),
    "model with late old rows": (
        make_two_run_query(live.item_deviations_incremental, "scattered"),
        live.UPDATED_MODEL_SQL,
    ),
    "neighbours": (
        make_two_run_query(live.rating_neighbours_refresh, "scattered"),
        live.NEIGHBOUR_CHANGES_SQL,
    ),
    "backfill and stream": (backfill_and_then_stream, live.PAIR_SUMS_SQL),
    "stopped backfill": (stopped_backfill_and_then_more_rows, live.RATING_LEDGER_SQL),
}


@pytest.mark.parametrize(
    ("outcome", "sql"),
    [
        pytest.param((query, "sf0.001"), sql, id=name)
        for name, (query, sql) in CASES.items()
    ],
    indirect=["outcome"],
)
def test_incremental_runs_process_each_row_exactly_once(outcome, sql):
    assert len(outcome.table)
    assert_matches_sql(outcome.table, sql, outcome.data_dir)
