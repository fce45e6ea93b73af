"""Command-line interface: ``kindred JOB --option value ...``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs import feeds, loading, recall, similarity, till, tuning
from kindred.plans.catalog import discover_queries
from kindred.session import session_builder
from kindred.storage.outputs import Output
from kindred.storage.scratch import scratch_scope

QueryName = Literal[*discover_queries()]


def query(spark: SparkSession, name: QueryName, tables: str, output: str) -> DataFrame:
    """Run a named query on a directory of input tables and publish the result as Parquet.

    Additional artifacts, such as models or text exports, are written to ``_stored``.
    """
    query_fn = discover_queries()[name]
    if "output" in inspect.signature(query_fn).parameters:
        query_fn = partial(query_fn, output=f"{output}/_stored")
    return Output(spark, output).publish(query_fn(spark, tables))


JOBS = (
    similarity.user_similarity,
    similarity.rating_similarity,
    similarity.feature_similarity,
    similarity.merge_similarities,
    recall.slope_one_recall,
    recall.train_slope_one,
    recall.neighbour_recall,
    recall.saved_neighbour_recall,
    loading.load_ratings,
    loading.check_ratings,
    loading.assemble_features,
    loading.list_features,
    till.derive_ratings,
    till.derive_features,
    till.till_recall,
    tuning.tune_merge_weight,
    feeds.catch_up,
    query,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job and print its output paths."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    spark = session_builder(f"kindred {job.__name__}").getOrCreate()
    with scratch_scope():
        job(spark, **options)
    print(*Output(spark, options["output"]).folders() or [options["output"]])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kindred")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        is_choice = get_origin(parameter.annotation) is Literal
        choices = get_args(parameter.annotation) if is_choice else None
        if default is parameter.empty:
            subparser.add_argument(flag, required=True, choices=choices)
        elif default is None:
            subparser.add_argument(flag, type=get_args(parameter.annotation)[0])
        elif isinstance(default, bool):
            subparser.add_argument(
                flag, default=default, action=argparse.BooleanOptionalAction
            )
        elif isinstance(default, int | float | str):
            kwargs = {
                "type": type(default),
                "choices": choices,
                "help": f"default: {default}",
            }
            subparser.add_argument(flag, default=default, **kwargs)
