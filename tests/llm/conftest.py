"""Document DataFrame fixtures shared across test modules."""

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(
        table(make_edge_case_documents(), DOCS_SCHEMA)
    ).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(table):
    return table([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def numbered(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "doc_id bigint, text string")
