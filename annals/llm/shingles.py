"""Word shingle sets as 64-bit hashes, and a prefilter for documents that share many shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from annals.llm.arrays import (
    as_blobs,
    from_blobs,
    lengths_to_offsets,
    release_memory,
    slice_text_batches,
)
from annals.operators.groups import aggregate_by_keys

SLICE_BYTES = 2**22

# Target number of shingles per hash bucket, and a minimum bucket count to maintain parallelism.
_BUCKET_SHINGLES = 2**21
_MIN_BUCKETS = 64

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has one
    shingle. A text that is null or contains no words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.zeros(len(word_hashes) + len(texts) * width, np.uint64)
    padded[np.arange(len(word_hashes)) + text_indices * width] = word_hashes
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= _MULTIPLIER
        hashes += padded[position : position + len(hashes)]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + width)[:-1]
    stops = starts + np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hash_sets = [
        _distinct(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return np.concatenate(hash_sets), lengths_to_offsets(
        [len(hash_set) for hash_set in hash_sets]
    )


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]


def _singleton_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur exactly once."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_boundary[1:] & is_boundary[:-1]
    return is_singleton


def count_private_shingles(
    documents: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``private``, a lower bound on the number of shingles found in no other row, per ``doc_id`` that has any.

    This is a count grouped by shingle, packed into a few bytes each because there are about as many shingles as words.
    A shingle duplicated within a task's slice is shuffled once, without a ``doc_id``, so common shingles cause no skew.
    Within a bucket, shingles are compared on 32 bits of their hash. A collision only lowers the bound.

    Args:
        total_shingles: Number of shingles across all rows, used to choose the bucket count.
    """
    num_buckets = max(_MIN_BUCKETS, total_shingles // _BUCKET_SHINGLES)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], width)
            bucket_ids = ((hashes >> np.uint64(32)) % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[order]
            hashes = hashes[order]
            bucket_ids = bucket_ids[order]
            is_singleton = _singleton_mask(hashes)
            duplicate_indices = np.flatnonzero(~is_singleton)
            duplicate_indices = np.sort(
                duplicate_indices[
                    np.unique(hashes[duplicate_indices], return_index=True)[1]
                ]
            )

            used_buckets = np.unique(bucket_ids)
            singleton_offsets = np.append(
                np.searchsorted(bucket_ids[is_singleton], used_buckets),
                is_singleton.sum(),
            )
            duplicate_offsets = np.append(
                np.searchsorted(bucket_ids[duplicate_indices], used_buckets),
                len(duplicate_indices),
            )
            # Delta-encode the IDs: consecutive differences are small and compress well in the shuffle.
            deltas = np.diff(doc_ids[is_singleton], prepend=0)
            bucket_starts = singleton_offsets[:-1][np.diff(singleton_offsets) > 0]
            deltas[bucket_starts] = doc_ids[is_singleton][bucket_starts]
            yield pa.record_batch(
                {
                    "bucket": used_buckets.astype(np.int64),
                    "owned": as_blobs(
                        hashes[is_singleton].astype(np.uint32), singleton_offsets
                    ),
                    "owner_steps": as_blobs(deltas, singleton_offsets),
                    "repeated": as_blobs(
                        hashes[duplicate_indices].astype(np.uint32), duplicate_offsets
                    ),
                }
            )

    def count_singletons(bucket: pa.Table) -> pa.Table:
        release_memory()
        deltas, offsets = from_blobs(bucket["owner_steps"], np.int64)
        prefix_sums = lengths_to_offsets(deltas)
        doc_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        shingles = np.concatenate(
            [from_blobs(bucket[name], np.uint32)[0] for name in ("owned", "repeated")]
        )
        unique_doc_ids, counts = np.unique(
            doc_ids[_singleton_mask(shingles)[: len(doc_ids)]], return_counts=True
        )
        return pa.table({"doc_id": unique_doc_ids, "private": counts})

    bucketed = documents.mapInArrow(
        bucket_shingles,
        "bucket bigint, owned binary, owner_steps binary, repeated binary",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_singletons, "doc_id bigint, private bigint"
    )
    return aggregate_by_keys(partial_counts, ["doc_id"], private="sum(private)")
