"""Tests for the side outputs that queries write in addition to their returned rows."""

from kindred.plans import models, ratings
from kindred.plans.common import EVENTS_CTE, read_events
from kindred.plans.live import ON_TIME_EXPR
from kindred.streaming.activity import WeeklyHotItems
from tests.support import assert_same_rows, to_tuples, run_sql


def test_written_train_test_splits_match_returned_rows(spark, datasets, tmp_path):
    split = ratings.ratings_time_split(spark, datasets["odd"], output=str(tmp_path))
    for name in ("train", "test"):
        written = spark.read.csv(
            f"{tmp_path}/{name}/current", "u long, i long, r double", sep="|"
        )
        assert not written.isEmpty()
        assert_same_rows(written, split.filter(split["split"] == name).drop("split"))


def test_hit_report_matches_returned_recommendations(spark, datasets, tmp_path):
    recs_df = models.factor_recommendations(
        spark, datasets["sf0.001"], output=str(tmp_path)
    )
    positives_sql = "SELECT user_id, item_id FROM holdout_ratings WHERE isfinite(rating) AND rating > 0"
    hits = {row[:2] for row in to_tuples(recs_df)} & set(
        to_tuples(run_sql(positives_sql, datasets["sf0.001"]))
    )
    [report] = spark.read.parquet(f"{tmp_path}/_hits/current").collect()
    assert report.model_hits == len(hits) > 0 and report.popularity_hits > 0


def test_late_ratings_are_written_to_side_output(spark, datasets, tmp_path):
    table = WeeklyHotItems(spark, str(tmp_path))
    table.backfill({0: read_events(spark, datasets["odd"])})
    late_sql = f"WITH {EVENTS_CTE} SELECT event_id FROM used WHERE NOT coalesce({ON_TIME_EXPR}, false)"
    assert not table.late.read().isEmpty()
    assert_same_rows(
        table.late.read().select("event_id"), run_sql(late_sql, datasets["odd"])
    )
