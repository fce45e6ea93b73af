"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.kernels.memory import release_memory
from kindred.llm.kernels.texts import iter_text_chunks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named string column with nulls replaced by the empty string."""
    return F.coalesce(name, F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text gives 0."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add the given columns."""
    return docs.select(
        F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()]
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns nested by ``pack_rows``, followed by ``extra_cols``."""
    cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in cols], *extra_cols)


def apply_text_udf(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Column:
    """Apply a Python function to chunks of ``text``. ``prepare`` builds it once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in filter(len, batches):
            kernel = kernel or prepare()
            yield pa.concat_arrays(
                [kernel(texts[chunk]) for chunk in iter_text_chunks(texts)]
            )
        kernel = texts = None
        release_memory()

    return F.arrow_udf(apply, result_type)("text")
