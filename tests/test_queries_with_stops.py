"""Check that streaming results are independent of micro-batch contents and restarts.

Each feed is split randomly into three files so that duplicates and late rows span batches. During
the second batch, a failure is injected after every commit and the run restarts from persisted
state only.
"""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kindred.operators import slope_one
from kindred.operators.ratings import find_hot_items, get_rated_pairs
from kindred.plans import live, ratings
from kindred.plans.common import read_edges, read_events
from kindred.sources.streams import replay_lines, stream_table
from kindred.sources.tables import read_table, table_path
from kindred.storage.scratch import new_work_folder
from kindred.storage.tables import BatchTable
from kindred.streaming.activity import HitRates, UserSessions, WeeklyHotItems
from kindred.streaming.features import FeatureHistory, LiveVectors
from kindred.streaming.neighbours import NeighbourCandidates
from kindred.streaming.ratings import MinHashIndex, RatingLedger, RatingTotals
from kindred.streaming.slope_one import LiveSlopeOne
from tests.support import assert_matches_sql

STOP_MESSAGE = "stopped by the test"


def make_shuffled_stream(spark, data_dir, table_name):
    rows = pq.read_table(table_path(data_dir, table_name))
    folder = Path(new_work_folder(spark, table_name))
    permutation = np.random.default_rng(3).permutation(len(rows))
    for file_idx, row_indices in enumerate(np.array_split(permutation, 3)):
        pq.write_table(rows.take(row_indices), folder / f"{file_idx}.parquet")
    return stream_table(spark, str(folder), table_name, files_per_batch=1)


def stop_after_second_batch(batch_table):
    original_append = batch_table.append

    def append_and_fail(batch_id, rows):
        is_new = batch_id not in batch_table.versions
        original_append(batch_id, rows)
        if is_new and batch_id == 1:
            raise RuntimeError(STOP_MESSAGE)

    batch_table.append = append_and_fail


def run_with_restarts(table_class, stream, *args):
    folder = new_work_folder(stream.sparkSession, "live")
    for n_restarts in range(10):
        table = table_class(stream.sparkSession, folder, *args)
        for attribute in [*vars(table).values(), *vars(table.result).values()]:
            if isinstance(attribute, BatchTable):
                stop_after_second_batch(attribute)
        try:
            table.catch_up(stream)
        except StreamingQueryException as error:
            assert STOP_MESSAGE in str(error)
        else:
            assert n_restarts > 0 and table.result.versions == [0, 1, 2]
            return table
    raise AssertionError("the runs made no progress")


def make_events_query(table_class):
    def query(spark, data_dir):
        return run_with_restarts(
            table_class, make_shuffled_stream(spark, data_dir, "rating_events")
        ).read()

    return query


def make_updates_query(table_class):
    def query(spark, data_dir):
        table = run_with_restarts(
            table_class, make_shuffled_stream(spark, data_dir, "feature_updates")
        )
        reasons = {row.reason for row in table.rejects.read().collect()}
        assert reasons == {"no_user", "inactive_block", "wrong_width", "bad_value"}
        return table.read()

    return query


def rating_totals(spark, data_dir):
    table = run_with_restarts(
        RatingTotals, replay_lines(read_table(spark, data_dir, "rating_lines"))
    )
    assert (
        table.rejects.read().count()
        == ratings.rating_line_rejects(spark, data_dir).count()
    )
    return table.read()


def deviations(spark, data_dir):
    model = make_events_query(LiveSlopeOne)(spark, data_dir)
    return slope_one.deviations(model.filter(slope_one.has_deviation()))


def hit_rates(spark, data_dir):
    streams = [
        make_shuffled_stream(spark, data_dir, name)
        for name in ("impressions", "rating_events")
    ]
    return run_with_restarts(HitRates, HitRates.feed(*streams)).read()


def candidates(spark, data_dir):
    stream = make_shuffled_stream(spark, data_dir, "rating_events")
    return run_with_restarts(
        NeighbourCandidates, stream, read_edges(spark, data_dir)
    ).read()


def minhash_index(spark, data_dir):
    hot_items = find_hot_items(get_rated_pairs(read_events(spark, data_dir)))
    return run_with_restarts(
        MinHashIndex, make_shuffled_stream(spark, data_dir, "rating_events"), hot_items
    ).read()


CASES = {
    "rating totals": (rating_totals, ratings.SUMMED_LINES_SQL),
    "rating ledger": (make_events_query(RatingLedger), live.RATING_LEDGER_SQL),
    "hot items": (make_events_query(WeeklyHotItems), live.WEEKLY_HOT_ITEMS_SQL),
    "sessions": (make_events_query(UserSessions), live.USER_SESSIONS_SQL),
    "deviations": (deviations, live.FEED_DEVIATIONS_SQL),
    "vectors": (make_updates_query(LiveVectors), live.DATED_VECTORS_SQL),
    "feature history": (make_updates_query(FeatureHistory), live.FEATURE_HISTORY_SQL),
    "hit rates": (hit_rates, live.HIT_RATES_SQL),
    "candidates": (candidates, live.NEIGHBOUR_CANDIDATES_SQL),
    "minhash index": (minhash_index, live.MINHASH_INDEX_SQL),
}


@pytest.mark.parametrize(
    ("outcome", "sql"),
    [
        pytest.param((query, "odd"), sql, id=name)
        for name, (query, sql) in CASES.items()
    ],
    indirect=["outcome"],
)
def test_results_are_unaffected_by_restarts_and_out_of_order_rows(outcome, sql):
    assert_matches_sql(outcome.table, sql, outcome.data_dir)
