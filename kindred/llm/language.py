"""Compression-based language identification.

Each language's dictionary is raw sample text, which zstandard treats as if it preceded the input.
A text is assigned the language whose dictionary gives the smallest compressed size, unless the
margin over the second-best language is too small.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched, chain, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.columns import apply_text_udf, text_or_empty
from kindred.llm.kernels.compression import CompressedSizes, extract_words
from kindred.llm.sampling import labelled_sample

UNDETERMINED = "und"
# Minimum relative reduction in compressed size compared with the second-best language.
MIN_MARGIN = 0.02
DICTIONARY_BYTES = 96 << 10
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 2 << 20
# Words per phrase. Dictionaries take phrases from the sampled documents in round-robin order.
PHRASE_WORDS = 12


def fit_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from a sample capped at ``sample_rows`` and ``sample_bytes``.

    Rows with a null id, text or language, and ids with conflicting language labels, are excluded.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    samples = defaultdict(list)
    for language, text in labelled_sample(docs, labels, sample_rows, sample_bytes):
        samples[language].append(text)
    return {
        language: _build_dictionary(samples[language], dictionary_bytes)
        for language in sorted(samples)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``encoded_sizes, closest_language, margin, confidence, language``, without a shuffle.

    Sizes are ordered by language name. ``margin`` is the closest language's relative size reduction
    over the second best. ``language`` is the closest language, or 'und' if the margin is below
    ``min_margin``. ``confidence`` ranges from 0 to 1 and grows with the gap to all other languages.

    Texts are never truncated. Ties resolve to the first language by name, with a margin of 0. Null
    texts and texts without letters get 'und' with a confidence of 0, as do all texts if there are
    no dictionaries. Each row is classified by its text alone. Empty input gives empty output.
    """
    languages = sorted(dictionaries)
    sizes = F.lit(None).cast("array<bigint>")
    if languages:
        ordered_dictionaries = [dictionaries[language] for language in languages]
        compressed_sizes = apply_text_udf(
            partial(CompressedSizes, ordered_dictionaries), "array<bigint>"
        )
        sizes = F.when(text_or_empty().rlike(r"\p{L}"), compressed_sizes)
    min_size = F.array_min("encoded_sizes")
    second_size = F.get(F.sort_array("encoded_sizes"), 1)
    closest_idx = F.array_position("encoded_sizes", min_size).cast("int") - 1
    closest = F.get(F.lit(languages).cast("array<string>"), closest_idx)
    margin = F.when(min_size.isNull(), 0.0).otherwise(
        F.coalesce(1 - min_size / second_size, F.lit(1.0))
    )
    # Random differences between compressed sizes scale with the square root of the size.
    softmax_denominator = F.aggregate(
        "encoded_sizes",
        F.lit(0.0),
        lambda acc, size: acc + F.exp(2 * (min_size - size) / F.sqrt(min_size)),
    )
    prediction_cols = {
        "closest_language": F.coalesce(closest, F.lit(UNDETERMINED)),
        "margin": margin,
        "confidence": F.coalesce(1 / softmax_denominator, F.lit(0.0)),
        "language": F.coalesce(
            F.when(margin >= min_margin, closest), F.lit(UNDETERMINED)
        ),
    }
    return docs.withColumn("encoded_sizes", sizes).withColumns(prediction_cols)


def _build_dictionary(texts: Sequence[str], max_bytes: int) -> bytes:
    """Interleave distinct phrases from all texts, dropping repetitive ones unless none would remain."""
    rounds = zip_longest(*map(_shuffled_phrases, extract_words(pa.array(texts))))
    phrases = dict.fromkeys(filter(None, chain.from_iterable(rounds)))
    diverse_phrases = [
        phrase for phrase in phrases if 2 * len(set(phrase)) > len(phrase)
    ] or phrases
    return b" ".join([b"", *chain.from_iterable(diverse_phrases), b""])[:max_bytes]


def _shuffled_phrases(words: Sequence[bytes]) -> list[tuple[bytes, ...]]:
    """Return a text's phrases sorted by hash, so that any prefix samples the whole text."""
    return sorted(
        batched(words, PHRASE_WORDS), key=lambda phrase: zlib.crc32(b" ".join(phrase))
    )
