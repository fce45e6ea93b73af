"""Build sets of 64-bit word shingle hashes and count private shingles (those unique to one text).

Shingles are shuffled in packed rows: each chunk of texts emits one row per shingle bucket, and each
bucket returns one row per chunk. A packed shingle takes six bytes. Once a task has seen a shingle
in multiple texts of a chunk, it doesn't emit that shingle again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from kindred.kernels.arrays import (
    search_sorted,
    group_into_lists,
    matrix_to_lists,
    run_starts,
    stable_argsort,
)
from kindred.llm.kernels.memory import releasing
from kindred.llm.kernels.texts import iter_text_chunks, split_words

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITMAP_WORDS = 8
# Sentinel owner for a shingle that occurs in multiple texts of a chunk.
MULTIPLE_OWNERS = -1
# Approximate maximum number of shared shingles cached per task.
SHINGLE_CACHE_SIZE = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as arrays of text indices and hashes, sorted by both."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that one with fewer than `width` words forms a single shingle.
    word_idx = np.arange(len(words.word))
    positions = word_idx + words.text.astype(np.int64) * width
    padded = np.zeros(len(word_idx) + len(texts) * width, np.uint64)
    padded[positions] = word_hashes[words.word]
    n_words = np.bincount(words.text, minlength=len(texts))
    last_start = np.cumsum(n_words) - np.minimum(n_words, width)
    is_start = word_idx <= last_start[words.text]
    owners = words.text[is_start]
    positions = positions[is_start]

    hashes = padded[positions]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> 31) * MULTIPLIER + padded[positions + offset]
    for start, end in pairwise([*run_starts(owners).tolist(), len(owners)]):
        hashes[start:end].sort()
    is_first = np.ones(len(owners), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[is_first], hashes[is_first]


def describe_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's ``shingles``, their 128-bit ``digest`` and their XOR parity ``bitmap``."""
    owners, hashes = shingle_sets(texts, width)
    shingles = group_into_lists(owners, hashes.view(np.int64), len(texts))
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b])
        for a, b in pairwise(shingles.offsets.tolist())
    ]
    bitmaps = np.zeros((len(texts), BITMAP_WORDS), np.uint64)
    flat_idx = owners * BITMAP_WORDS + (hashes >> 6).astype(np.int64) % BITMAP_WORDS
    np.bitwise_xor.at(bitmaps.ravel(), flat_idx, np.uint64(1) << (hashes & 63))
    columns = [
        shingles,
        pa.array(digests, pa.binary()),
        matrix_to_lists(bitmaps.view(np.int64)),
    ]
    return pa.StructArray.from_arrays(columns, ["shingles", "digest", "bitmap"])


@releasing
def deal_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition the shingles of ``row_id, text`` batches into one row per chunk and bucket.

    One row per chunk also holds ``roll``, a manifest of the chunk's row ids and shingle counts.
    """
    # Route all of a task's manifests to one bucket, so a retry with different chunk boundaries
    # can't drop or duplicate any.
    manifest_bucket = TaskContext.get().partitionId() % n_buckets
    shared_keys = np.zeros(0, np.uint64)
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        owners, hashes = shingle_sets(rows["text"], width)
        sizes = np.bincount(owners, minlength=len(rows))
        manifest = pa.StructArray.from_arrays(
            [rows["row_id"], sizes], ["row_id", "size"]
        )
        chunk_id = xxhash.xxh3_128_digest(repr(rows["row_id"].to_pylist()).encode())

        keys = ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )
        order = np.argsort(keys)
        keys = keys[order]
        starts = run_starts(keys)
        owners = np.where(
            np.diff(starts, append=len(keys)) > 1,
            MULTIPLE_OWNERS,
            owners[order[starts]],
        )
        keys = keys[starts]
        if len(shared_keys):
            _, is_cached = search_sorted(shared_keys, keys)
            keys = keys[~is_cached]
            owners = owners[~is_cached]
        if len(shared_keys) < SHINGLE_CACHE_SIZE:
            shared_keys = np.sort(
                np.append(shared_keys, keys[owners == MULTIPLE_OWNERS])
            )

        key_buckets = (keys >> 32).astype(np.int32)
        keys = keys.astype(np.int32)
        buckets = np.union1d(
            key_buckets[run_starts(key_buckets)], np.int32([manifest_bucket])
        )
        offsets = np.append(np.searchsorted(key_buckets, buckets), len(key_buckets))
        manifest_offsets = np.append(0, (buckets >= manifest_bucket) * len(rows))
        yield pa.record_batch(
            {
                "bucket": buckets,
                "chunk": pa.repeat(chunk_id, len(buckets)),
                "keys": pa.ListArray.from_arrays(offsets, keys),
                "holders": pa.ListArray.from_arrays(offsets, owners.astype(np.int16)),
                "roll": pa.ListArray.from_arrays(manifest_offsets, manifest),
            }
        )


@releasing
def find_private(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the keys in one bucket that are unique to one text, and yield their owners per chunk."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    rows = pa.concat_batches(batches)
    keys, owners = (rows[name].flatten().to_numpy() for name in ("keys", "holders"))
    order = stable_argsort(keys.view(np.uint32))
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_private = owners != MULTIPLE_OWNERS
    is_private[order[duplicate_idx]] = is_private[order[duplicate_idx + 1]] = False
    offsets = np.searchsorted(np.flatnonzero(is_private), rows["keys"].offsets)
    private_owners = pa.ListArray.from_arrays(offsets, owners[is_private])
    yield pa.record_batch(
        {"chunk": rows["chunk"], "holders": private_owners, "roll": rows["roll"]}
    )


def count_private(answers: pa.Table) -> pa.Table:
    """Count private shingles per text in one chunk, returning ``row_id, size, n_private``."""
    row_id, size = pc.list_flatten(answers["roll"]).flatten()
    n_private = np.bincount(
        pc.list_flatten(answers["holders"]).to_numpy(), minlength=len(size)
    )
    return pa.table(
        {"row_id": row_id, "size": size, "n_private": n_private[: len(size)]}
    )
