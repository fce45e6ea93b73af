"""End-to-end job tests covering input and output files, reruns, restarts and the CLI."""

from pathlib import Path

import pytest

from kindred import cli
from kindred.jobs import feeds, loading, recall, similarity, till
from kindred.sources.blocks import FeatureBlock
from kindred.sources.tables import table_path
from kindred.storage.outputs import Output
from tests import brute_force
from tests.support import assert_same_rows, rank_top_k, to_tuples

# The last line is deliberately malformed.
RATING_LINES = [
    "1|1|9",
    "1|2|4",
    "2|1|3",
    "2|2|3",
    "2|3|5",
    "3|2|2",
    "3|3|3",
    "01|1|4",
    "4|1|x",
]


def write_input_dir(path, lines):
    path.mkdir(parents=True)
    (path / "part-0").write_text("\n".join(lines[:3]))
    (path / "part-1").write_text("\n".join(lines[3:]))
    return str(path)


def read_published_lines(spark, output):
    return sorted(row.value for row in spark.read.text(f"{output}/current").collect())


@pytest.fixture
def ratings(tmp_path):
    return write_input_dir(tmp_path / "ratings", RATING_LINES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_slope_one_writes_text_and_replaces_it_on_rerun(
    spark, ratings, output, tmp_path
):
    recommendations = recall.slope_one_recall(spark, ratings, output)
    assert_same_rows(recommendations, [(1, 3, 17 / 3, 1), (3, 1, 1.0, 1)])
    assert read_published_lines(spark, output) == [f"1|3|{17 / 3}", "3|1|1.0"]
    rejects = Output(spark, f"{output}/_rejects/ratings").read()
    assert_same_rows(rejects, [(9, "part-1", "4|1|x", "bad_rating")])

    model_dir = str(tmp_path / "model")
    recall.train_slope_one(spark, ratings, model_dir)
    recall.slope_one_recall(
        spark, write_input_dir(tmp_path / "new", ["4|1|5"]), output, model=model_dir
    )
    assert read_published_lines(spark, output) == ["4|3|7.0"]


def test_downstream_jobs_read_upstream_output(spark, ratings, output, tmp_path):
    rating_sim_dir, feature_sim_dir, merged_dir = (
        str(tmp_path / name) for name in "abc"
    )
    write_input_dir(tmp_path / "features" / "x", ["1|9", "2|0", "3|0", "4|0", "1|0"])
    write_input_dir(tmp_path / "features" / "y", ["1|0", "2|3", "3|4"])
    blocks = [FeatureBlock("x", 1), FeatureBlock("y", 1)]

    similarity.rating_similarity(
        spark, ratings, rating_sim_dir, k=1, hot_n=0, search="exact"
    )
    assert read_published_lines(spark, rating_sim_dir) == [
        f"{e}|{2 / 3}" for e in ("1|2", "2|1", "3|2")
    ]
    similarity.feature_similarity(
        spark, f"{tmp_path}/features", feature_sim_dir, k=1, blocks=blocks
    )
    assert read_published_lines(spark, feature_sim_dir) == [
        "1|2|0.25",
        "2|3|0.5",
        "3|2|0.5",
    ]
    assert_same_rows(
        Output(spark, f"{feature_sim_dir}/_incomplete_users").read(), [(4, ["y"])]
    )

    similarity.merge_similarities(spark, rating_sim_dir, feature_sim_dir, merged_dir)
    recommendations = recall.saved_neighbour_recall(spark, ratings, merged_dir, output)
    assert_same_rows(
        recommendations, [(1, 3, 5 * 11 / 24, 1, 1), (3, 1, 3 * 7 / 12, 1, 1)]
    )


def test_neighbour_recall_reuses_stages_only_if_input_is_unchanged(
    spark, ratings, output, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(recall, "from_neighbours", lambda *_: 1 / 0)
        recall.neighbour_recall(spark, ratings, output, hot_n=0)
    recommendations = recall.neighbour_recall(spark, ratings, output, hot_n=0)
    assert_same_rows(recommendations, [(1, 3, 10 / 3, 1), (3, 1, 2.0, 1)])
    assert Output(spark, f"{output}/_stages/neighbours").versions == [0]
    assert Output(spark, f"{output}/_stages/ratings").versions == [0]

    Path(ratings, "part-2").write_text("2|3|1")
    recommendations = recall.neighbour_recall(spark, ratings, output, hot_n=0)
    assert_same_rows(recommendations, [(1, 3, 4.0, 1), (3, 1, 2.0, 1)])


def test_scoring_skips_completed_batches(spark, table, output):
    rows = [
        (user, (user + n) % 7, user * n % 5) for user in range(20) for n in range(3)
    ]
    initial_run = recall.ScoringRun(spark, output)
    initial_run.begin(
        table(rows, "user_id bigint, item_id bigint, rating double"), n_batches=2, k=2
    )
    initial_run.advance(max_batches=1)

    resumed_run = recall.ScoringRun(spark, output)
    assert (
        0
        < resumed_run.share_done()
        == len({row[0] for row in to_tuples(resumed_run.lists())}) / 20
        < 1
    )
    resumed_run.advance()
    assert resumed_run.share_done() == 1
    assert_same_rows(
        resumed_run.lists(), rank_top_k(brute_force.slope_one_scores(rows, True), 2)
    )

    resumed_run.begin(
        table(rows, "user_id bigint, item_id bigint, rating double"), n_batches=2, k=2
    )
    assert resumed_run.share_done() == 1
    resumed_run.begin(
        table(rows[9:], "user_id bigint, item_id bigint, rating double"),
        n_batches=1,
        k=2,
    )
    resumed_run.advance()
    assert_same_rows(
        resumed_run.lists(), rank_top_k(brute_force.slope_one_scores(rows[9:], True), 2)
    )


def test_inputs_derived_from_basket_lines_load_without_rejects(
    spark, datasets, output, tmp_path
):
    basket_lines_path = table_path(datasets["odd"], "basket_lines")
    derived = till.derive_ratings(spark, basket_lines_path, f"{tmp_path}/ratings")
    loaded = loading.load_ratings(spark, f"{tmp_path}/ratings", output)
    rejects = (
        Output(spark, f"{tmp_path}/ratings/_rejects/ratings").read().drop("reason")
    )
    assert {row.item_id for row in rejects.collect()} == {-8}
    assert_same_rows(loaded.union(rejects).drop("n_lines"), derived.drop("n_baskets"))

    user_features = till.derive_features(
        spark, basket_lines_path, f"{tmp_path}/features"
    )
    vectors = loading.assemble_features(spark, f"{tmp_path}/features", output)
    assert_same_rows(
        vectors.selectExpr("user_id", "features[1]", "features[7]", "features[19]"),
        user_features.select("user_id", "count_mean", "money_rank", "hour_4"),
    )
    for name in ("ratings", "features"):
        assert Output(spark, f"{output}/_rejects/{name}").read().isEmpty()


def test_each_run_ingests_only_new_files(spark, ratings, output):
    feeds.catch_up(spark, "rating-totals", ratings, output)
    Path(ratings, "part-2").write_text("1|1|0.5")
    totals = feeds.catch_up(spark, "rating-totals", ratings, output)
    assert_same_rows(totals.filter("user_id = 1"), [(1, 1, 13.5, 3), (1, 2, 4.0, 1)])


def test_query_saves_model_alongside_result(spark, datasets, output):
    cli.query(spark, "user_features_standardized", datasets["odd"], output)
    assert Output(spark, output).read().columns == [
        "user_id",
        "feature_idx",
        "z",
        "imputed",
    ]
    assert Output(spark, f"{output}/_stored").read().count() == 20


def test_cli_runs_job(spark, ratings, output, capsys, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    cli.main(["slope-one-recall", "--ratings", ratings, "--output", output, "--k", "1"])
    assert capsys.readouterr().out.strip() == f"{output}/current"
    assert read_published_lines(spark, output) == [f"1|3|{17 / 3}", "3|1|1.0"]
    cli.main(
        ["slope-one-recall", "--ratings", ratings, "--output", output, "--no-drop-zero"]
    )
    assert read_published_lines(spark, output) == [f"1|3|{17 / 3}", f"3|1|{5 / 3}"]


def test_training_can_keep_zero_deviation_pairs(spark, ratings, output):
    assert recall.train_slope_one(spark, ratings, output).count() == 4
    assert recall.train_slope_one(spark, ratings, output, drop_zero=False).count() == 6


def test_user_similarity_rescales_to_custom_range(spark, ratings, output, tmp_path):
    write_input_dir(tmp_path / "features" / "x", ["1|0", "2|3", "3|4", "4|?"])
    settings = {
        "k": 1,
        "hot_n": 0,
        "blocks": [FeatureBlock("x", 1)],
        "low": 10.0,
        "high": 20.0,
    }
    similarity.user_similarity(
        spark, ratings, f"{tmp_path}/features", output, **settings
    )
    assert read_published_lines(spark, output) == [
        "1|2|10.0",
        "2|1|10.0",
        "2|3|20.0",
        "3|2|15.0",
    ]
    rejects = spark.read.parquet(f"{output}/_rejects/features/current")
    assert [row.raw_line for row in rejects.collect()] == ["4|?"]


@pytest.mark.parametrize("search", ["fast", "lsh"])
def test_more_hash_tables_improve_recall(spark, output, tmp_path, monkeypatch, search):
    lines = [f"{u}|{u // 2 * 100 + u % 2 + n}|1" for u in range(60) for n in range(4)]
    ratings_dir = write_input_dir(tmp_path / "pairs", lines)
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    command = f"rating-similarity --ratings {ratings_dir} --output {output} --hot-n 0 --search {search}"
    cli.main([*command.split(), "--n-tables", "1"])
    assert 0 < len(read_published_lines(spark, output)) < 60
    cli.main([*command.split(), "--n-tables", "25"])
    assert len(read_published_lines(spark, output)) == 60


def test_feature_jobs_respect_bucket_length_and_user_limit(spark, output, tmp_path):
    write_input_dir(tmp_path / "x", ["1|1", "2|4", "30001|7"])
    features_dir = str(tmp_path)
    blocks = [FeatureBlock("x", 1)]
    for bucket_length, n_edges in ((2.0, 0), (8.0, 6)):
        settings = {
            "search": "lsh",
            "blocks": blocks,
            "n_tables": 2,
            "bucket_length": bucket_length,
        }
        assert (
            similarity.feature_similarity(
                spark, features_dir, output, **settings
            ).count()
            == n_edges
        )
    assert loading.list_features(spark, features_dir, output, blocks).count() == 3
    limited = loading.list_features(
        spark, features_dir, output, blocks, limit_users=True
    )
    assert_same_rows(limited, [(1, 1, 1.0), (2, 1, 4.0)])


def test_rejects_unknown_search_method(spark, ratings, output):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "rating-similarity",
                "--ratings",
                ratings,
                "--output",
                output,
                "--search",
                "?",
            ]
        )
    with pytest.raises(ValueError, match="search"):
        similarity.rating_similarity(spark, ratings, output, search="?")
