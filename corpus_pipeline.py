"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's full output, and the corpus table directory.
All stages except the last preserve the input columns. Edge cases follow the corresponding operators
in ``kindred.llm``: documents with no words pass all three filters but are excluded from the mix,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.columns import pack_rows, unpack_rows
from kindred.llm.decontamination import drop_contaminated
from kindred.llm.mixing import cyclic_schedules, mix_sources
from kindred.llm.near_duplicates import drop_near_duplicates
from kindred.llm.queries import (
    CURRICULUM,
    MIX_BUDGET,
    MIX_EPOCHS,
    N_SHARDS,
    toxicity_model,
)
from kindred.llm.sharding import shard_documents, stored_position, write_shards
from kindred.llm.tables import read_corpus_table
from kindred.llm.toxicity import drop_toxic
from kindred.session import session_builder
from kindred.storage.outputs import Output
from kindred.storage.scratch import new_work_folder, scratch_scope, stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights, in curriculum order."""
    packed_df = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_rows(
        mix_sources(
            packed_df, cyclic_schedules(docs, CURRICULUM), MIX_BUDGET, MIX_EPOCHS
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position, preserving the mix order within each shard."""
    slot_map_dir = new_work_folder(spark, "slot-maps")
    return shard_documents(docs, N_SHARDS, slot_map_dir, position=stored_position(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        staged = stage_result(partial(stage_fn, spark, docs, sf_dir))
        if previous is not None:
            previous.drop()
        docs, previous = staged.rows, staged
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and publish one subdirectory per shard under ``OUTPUT/current``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    options = parser.parse_args(arguments)
    builder = session_builder("corpus pipeline")
    # Document lengths vary widely, so a row limit alone doesn't bound the size of an Arrow batch.
    spark = builder.config(
        "spark.sql.execution.arrow.maxBytesPerBatch", "16m"
    ).getOrCreate()
    with scratch_scope():
        sharded = run(spark, options.tables)
        Output(spark, options.output).publish_files(partial(write_shards, sharded))


if __name__ == "__main__":
    main()
