"""I-Match fingerprints with randomised lexicons.

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band: common
terms carry little information, and the rarest are mostly noise. A signature is the hash of a text's
sorted distinct terms within one random subset of the lexicon. An edit only changes the signatures
whose subsets contain an edited term, so fewer signatures match as texts diverge.

A few large, independently sampled subsets detect near-duplicates. Many small subsets, called
slices, measure partial overlap. Slices are disjoint, so one pass over the sorted terms covers all.

A large duplicate cluster inflates the frequency of its own terms, so frequent terms are recounted
without the texts they dominate. Texts dominated by terms that remain common after the recount fall
back to those terms for their signatures.

Based on Chowdhury et al. (2002), and Kolcz, Chowdhury and Alspector (2004).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.columns import pack_rows, text_or_empty
from kindred.operators.skew import lookup_join
from kindred.storage.scratch import StagedTable, stage

# Bounds on ln(documents / documents containing the term): from 1 in 20 to 1 in 8,000.
IDF_BAND = (3.0, 9.0)
# Frequent terms dominate a text if their ratio to its other terms exceeds this threshold.
FREQUENT_PER_OTHER = 4
# Fraction of the lexicon in each large subset. The full lexicon gives the classic I-Match
# signature; the other subsets tolerate a few edited words.
SUBSET_SHARES = (1.0, *[2 / 3] * 3, *[1 / 4] * 4)
# Each slice takes this fraction of the remaining terms. Slice sizes decay geometrically, so both
# short and long texts have a dozen or more slices containing just one or two of their terms.
SLICE_SHARE = 0.08
SLICES = 64
# Bit offset of the slice index within a term's code.
SLICE_SHIFT = 56
MAX_SUBSETS = 16
MAX_SLICES = 127
SEPARATOR = ":"
REPLACED_COLUMNS = ("text", "n_terms", "fingerprint")


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables mapping each ``term`` hash to its ``code``.

    A code is the hash with the slice index in the high bits and subset flags in the low bits.
    ``common`` is the secondary lexicon of overly frequent terms, with their ``count``.
    """

    terms: StagedTable
    common: StagedTable
    n_subsets: int
    n_slices: int


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    shares: Sequence[float] = SUBSET_SHARES,
    n_slices: int = SLICES,
    seed: int = 0,
) -> Lexicon:
    """Select the terms within the IDF band and randomly assign them to subsets and slices.

    A term is a lower-cased run of letters and digits. Every row counts as a document, but terms
    that are too frequent only because of large duplicate or near-duplicate clusters are kept.
    """
    if not (1 <= len(shares) <= MAX_SUBSETS and 0 <= n_slices <= MAX_SLICES):
        raise ValueError(
            f"give 1 to {MAX_SUBSETS} subsets and at most {MAX_SLICES} slices"
        )

    def uniform_hash(salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "term"), F.lit(1 << 32)) / (
            1 << 32
        )

    doc_freqs = (
        docs.select(F.explode(_extract_terms()).alias("term"))
        .groupBy(_term_hash())
        .count()
    )
    idf = F.log(F.lit(float(docs.count())) / F.col("count"))
    doc_freqs = stage(doc_freqs.filter(idf <= idf_band[1])).rows
    frequent = doc_freqs.filter(idf < idf_band[0])
    frequent = stage(_flag_common_terms(docs, frequent, math.exp(-idf_band[0]))).rows
    # Terms outside every slice get the sentinel index n_slices.
    slice_idx = F.least(
        F.floor(F.log(1 - SLICE_SHARE, 1 - uniform_hash(-1))), F.lit(n_slices)
    )
    hash_bits = F.col("term").bitwiseAND((1 << SLICE_SHIFT) - (1 << len(shares)))
    code = F.shiftleft(slice_idx, SLICE_SHIFT).bitwiseOR(hash_bits)
    for subset, share in enumerate(shares):
        code = code.bitwiseOR(
            F.shiftleft((uniform_hash(subset) < share).cast("bigint"), subset)
        )
    terms = doc_freqs.filter(idf >= idf_band[0]).select("term")
    terms = terms.union(frequent.filter(~F.col("is_common")).select("term")).withColumn(
        "code", code
    )
    common = frequent.filter("is_common").select("term", code.alias("code"), "count")
    return Lexicon(stage(terms), stage(common), len(shares), n_slices)


def fingerprint_documents(
    docs: DataFrame, lexicon: Lexicon, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace ``text`` with ``n_terms`` (the lexicon term count) and ``fingerprint`` in every row.

    A fingerprint contains one hexadecimal signature per subset and slice, left empty if the text
    has no terms in it. Terms are grouped by ``keys``, which avoids a shuffle if the input is
    already partitioned by one of them.

    For a text dominated by common terms, the rarest of them also contribute to the signatures.
    Fewer are used for each other term it has, so no single edit switches it between lexicons.

    Identical texts have identical fingerprints, and texts are never truncated. If a text has no
    lexicon terms, its first signature hashes all its terms so that such texts don't all match.
    Null text is treated as empty. Duplicate rows and rows with null or duplicate keys are
    preserved. Empty input produces empty output.
    """
    group_keys = {f"key_{i}": F.col(key) for i, key in enumerate(keys)}
    group_keys["text_hash"] = F.xxhash64("text")
    packed_df = pack_rows(docs, **group_keys, terms=_extract_terms())
    # Attach the remaining columns to each text's first term only.
    header = F.struct(
        F.col("row").dropFields("text").alias("row"),
        _unordered_hash("terms").alias("all_terms"),
        F.size("terms").alias("n_all"),
    )
    terms = (
        packed_df.select(*group_keys, header.alias("header"), "terms")
        .select(
            *group_keys, "header", F.posexplode_outer("terms").alias("place", "term")
        )
        .withColumn("is_first", F.coalesce(F.col("place") == 0, F.lit(True)))
        .select(
            *group_keys,
            F.when(F.col("is_first"), F.col("header")).alias("header"),
            _term_hash(),
        )
    )
    combined_lexicon = replace(
        lexicon.terms,
        rows=lexicon.terms.rows.unionByName(
            lexicon.common.rows, allowMissingColumns=True
        ),
        n_rows=lexicon.terms.n_rows + lexicon.common.n_rows,
    )
    is_common = F.col("count").isNotNull()
    n_fallback = F.greatest(
        _excess_frequent_terms(F.size("common"), F.col("headers")[0]["n_all"]), F.lit(0)
    )
    fallback_codes = F.when(
        n_fallback > 0, F.slice(F.sort_array("common")["code"], 1, n_fallback)
    )
    grouped_df = (
        lookup_join(terms, combined_lexicon, "term", "left")
        .filter(F.col("code").isNotNull() | F.col("header").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.collect_list("header").alias("headers"),
            F.array_distinct(F.collect_list(F.when(~is_common, F.col("code")))).alias(
                "codes"
            ),
            F.collect_set(F.when(is_common, F.struct("count", "code"))).alias("common"),
        )
        .select(
            *group_keys,
            "headers",
            F.size("codes").alias("n_in_band"),
            F.sort_array(F.concat("codes", fallback_codes.otherwise(F.array()))).alias(
                "codes"
            ),
        )
        .withColumn("starts", _slice_starts(F.col("codes")))
    )

    def hash_subset(codes: Column, subset: Column) -> Column:
        signature = F.when(F.size(codes) > 0, F.hex(F.xxhash64(codes))).otherwise("")
        use_all_terms = (subset == 0) & (F.col("n_in_band") == 0)
        return F.when(use_all_terms, F.hex("all_terms")).otherwise(signature)

    subsets = F.array(
        *[
            _filter_to_subset(F.col("codes"), subset)
            for subset in range(lexicon.n_subsets)
        ]
    )
    slices = _slice_signatures(F.col("codes"), F.col("starts"), lexicon.n_slices)
    fingerprint = F.concat(
        F.array_join(F.transform(subsets, hash_subset), SEPARATOR), slices
    )
    # Select the keys from the grouping columns so Spark knows the partitioning is preserved.
    columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in REPLACED_COLUMNS
    }
    columns |= {key: F.col(f"key_{i}") for i, key in enumerate(keys)}
    new_columns = {"n_terms": F.col("n_in_band"), "fingerprint": fingerprint}
    df = grouped_df.select(
        *group_keys, F.inline("headers"), "n_in_band", "codes", "starts"
    )
    df = df.withColumns(new_columns)
    return df.select(
        *[column.alias(name) for name, column in columns.items()], *new_columns
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty in both fingerprints."""
    matches = F.array_compact(
        F.zip_with(
            F.split(left, SEPARATOR),
            F.split(right, SEPARATOR),
            lambda a, b: F.when((a != "") | (b != ""), a == b),
        )
    )
    return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))


def _flag_common_terms(
    docs: DataFrame, frequent: DataFrame, max_doc_fraction: float
) -> DataFrame:
    """Add ``is_common``: whether a term stays frequent in texts not dominated by frequent terms."""
    # The broadcast list is at most 1 / max_doc_fraction times the average text's term count.
    frequent_list = F.broadcast(frequent.agg(F.collect_list("term").alias("frequent")))
    frequent_in_doc = F.array_intersect("frequent", "terms")
    is_eligible = _excess_frequent_terms(F.size(frequent_in_doc), F.size("terms")) <= 0
    # Append a null sentinel term to each eligible text, so its count is the number of such texts.
    terms_to_count = F.when(
        is_eligible, F.concat(frequent_in_doc, F.array(F.lit(None)))
    )
    doc_freqs = (
        docs.select(
            F.transform(_extract_terms(), lambda term: F.xxhash64(term)).alias("terms")
        )
        .crossJoin(frequent_list)
        .select(F.explode(terms_to_count).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("in_others"))
    )
    doc_freqs = stage(doc_freqs, n_texts=F.max("in_others"))
    max_count = max_doc_fraction * (doc_freqs.figures["n_texts"] or 0)
    is_common = (F.coalesce("in_others", F.lit(0)) > max_count).alias("is_common")
    return frequent.join(doc_freqs.rows, "term", "left").select(
        "term", "count", is_common
    )


def _excess_frequent_terms(n_frequent: Column, n_total: Column) -> Column:
    """Count a text's frequent terms in excess of ``FREQUENT_PER_OTHER`` per other term."""
    return n_frequent - FREQUENT_PER_OTHER * (n_total - n_frequent)


def _extract_terms() -> Column:
    tokens = F.split(F.lower(text_or_empty()), r"[^\p{L}\p{N}]+")
    return F.array_remove(F.array_distinct(tokens), "")


def _term_hash() -> Column:
    return F.xxhash64("term").alias("term")


def _unordered_hash(terms: str) -> Column:
    return F.aggregate(
        terms, F.lit(0).cast("bigint"), lambda acc, t: acc.bitwiseXOR(F.xxhash64(t))
    )


def _slice_at(codes: Column, index: Column) -> Column:
    """Return the slice of the code at a zero-based index, or -1 if out of bounds."""
    return F.coalesce(
        F.shiftright(F.get(codes, index), SLICE_SHIFT).cast("int"), F.lit(-1)
    )


def _slice_starts(codes: Column) -> Column:
    """Return the indices in the sorted codes at which a new slice starts."""
    indices = F.transform(codes, lambda _, i: i)
    return F.filter(indices, lambda i: _slice_at(codes, i) != _slice_at(codes, i - 1))


def _slice_signatures(codes: Column, starts: Column, n_slices: int) -> Column:
    """Encode each slice as a separator followed by a 32-bit hash of its codes, if it has any."""

    def encode_slice(start: Column, run_idx: Column) -> Column:
        end = F.coalesce(F.get(starts, run_idx + 1), F.size(codes))
        current = _slice_at(codes, start)
        previous = _slice_at(codes, start - 1)
        signature = F.shiftrightunsigned(
            F.xxhash64(F.slice(codes, start + 1, end - start)), 32
        )
        separators = F.repeat(
            F.lit(SEPARATOR), F.least(current, F.lit(n_slices - 1)) - previous
        )
        return F.concat(
            separators, F.when(current < n_slices, F.hex(signature)).otherwise("")
        )

    padding = F.repeat(
        F.lit(SEPARATOR), n_slices - 1 - _slice_at(codes, F.size(codes) - 1)
    )
    return F.concat(F.array_join(F.transform(starts, encode_slice), ""), padding)


def _filter_to_subset(codes: Column, subset: int) -> Column:
    return F.filter(codes, lambda code: code.bitwiseAND(1 << subset) != 0)
