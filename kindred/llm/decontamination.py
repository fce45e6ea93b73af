"""Detect benchmark contamination in a corpus to keep test data out of the training set.

Questions and answers are normalised and split into sliding word windows (n-grams), which are
indexed in one Aho-Corasick automaton. Each text is scanned once, without a shuffle, and matches are
mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.columns import apply_text_udf, pack_rows, unpack_rows
from kindred.llm.kernels.windows import WindowScanner
from kindred.operators.windows import OrderedGroups
from kindred.storage.scratch import materialize, stage

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. The automaton uses about 600x this much memory per task.
AUTOMATON_BYTES = 1 << 20

SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Scan for benchmark matches and add ``n_words, n_hit, spans, item_ids`` to every row.

    ``benchmark`` contains ``item_id`` and the text ``fields``, e.g. a question and an answer. ASCII
    letters are lower-cased, and non-alphanumeric ASCII characters delimit words. A field shorter
    than the window size forms a single window. ``n_hit`` counts the words covered by any matching
    window. ``spans`` are the maximal runs of those words, as zero-based, half-open word and code
    point ranges. ``item_ids`` lists the items with a matching window, as sorted strings.

    A benchmark larger than ``automaton_bytes`` is split into parts, each requiring one pass over
    the corpus. Splitting does not affect the result.

    Null and empty texts have no words in either input. Texts are never truncated. An item with a
    null id produces matches but is omitted from ``item_ids``, and duplicate items count once. Each
    row of ``docs`` is scanned independently, regardless of id. An empty benchmark matches nothing.
    """
    df = pack_rows(docs, text=F.col("text"))
    staged = None
    for items in _split_benchmark(benchmark, fields, automaton_bytes):
        findings = apply_text_udf(
            partial(WindowScanner, items, window_words), FINDINGS_SCHEMA
        )
        if "found" not in df.columns:
            df = df.withColumn("found", findings)
            continue
        # Stage each pass so that a task never holds multiple automata in memory.
        previous, staged = staged, stage(df.drop("text"))
        if previous:
            previous.drop()
        df = staged.rows.withColumn("text", F.col("row.text")).withColumn(
            "more", findings
        )
        df = df.withColumn(
            "found", _merge_findings(F.col("found"), F.col("more"))
        ).drop("more")
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    df = df.select("row", "found.*").withColumn("n_hit", n_hit)
    return unpack_rows(df, "n_words", "n_hit", "spans", "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_contamination`` and return the rest unchanged."""
    scanned_df = find_contamination(
        pack_rows(docs, text=F.col("text")), benchmark, **options
    )
    return unpack_rows(scanned_df.filter(F.size("spans") == 0))


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield batches of ``(item_id, text)``, each exceeding ``max_bytes`` by at most one item."""
    texts = F.explode(F.array(*fields)).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts).filter(
        F.col("text") != ""
    )
    size = F.octet_length("text")
    items = stage(items.distinct(), n_bytes=F.sum(size))
    if (items.figures["n_bytes"] or 0) <= max_bytes:
        yield [tuple(row) for row in items.rows.collect()]
        return
    offsets = OrderedGroups.of(items.rows, [], ["item_id", "text"]).total_before(
        "offset", size
    )
    parts = materialize(
        offsets.rows.withColumn("part", F.floor(F.col("offset") / max_bytes))
    )
    for part in range(-(-items.figures["n_bytes"] // max_bytes)):
        if (
            rows := parts.filter(F.col("part") == part)
            .select("item_id", "text")
            .collect()
        ):
            yield [tuple(row) for row in rows]


def _merge_findings(left: Column, right: Column) -> Column:
    """Combine the findings of two passes, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        merged = merged.withField("end", F.greatest(last.end, span.end))
        return F.when(
            span.first_word <= last.end_word,
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged),
        ).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left.spans, right.spans))
    return F.struct(
        left.n_words.alias("n_words"),
        F.aggregate(spans, F.array().cast(SPANS_SCHEMA), merge_span).alias("spans"),
        F.sort_array(F.array_union(left.item_ids, right.item_ids)).alias("item_ids"),
    )
