"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Documents longer than a sequence are split into pieces. Spark hash-partitions the pieces into pools of bounded size,
and each pool is packed into windows of nearly equal length, starting with the minimum window count and increasing it
until every window fits the capacity. See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).
If padding exceeds the caller's limit, a few windows are split up to fill the largest gaps in the others.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from annals.llm.arrays import (
    as_blobs,
    from_blobs,
    lengths_to_offsets,
    release_memory,
    slice_text_batches,
)
from annals.llm.tokenizing import BatchTokenizer
from annals.operators.groups import aggregate_by_keys

_PIECE_SCHEMA = "doc_id bigint, copy_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
_PIECE_KEYS = ["doc_id", "copy_id", "start"]
_BATCH_BYTES = 2**24
_CHUNK_BYTES = 2**20

# A window's total length and the indices of its items.
Window = tuple[int, list[int]]


class Part(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at offset ``skip``."""

    item: int
    skip: int
    length: int


def difference(lengths: Sequence[int], count: int) -> list[Window]:
    """Partition one or more items into at most ``count`` windows of nearly equal length.

    Each item starts as its own partial partition. The two partitions with the largest imbalance (longest window
    minus shortest) are merged repeatedly, pairing the short windows of one with the long windows of the other.
    Each partition is a heap of its non-empty windows, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, longest, windows), (_, _, other_longest, other_windows) = (
            heapq.heappop(partitions) for _ in range(2)
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The longest windows on each side pair with empty windows. The rest are paired in opposite order.
        n_pairs = len(windows) + len(other_windows) - count
        ascending = [heapq.heappop(windows) for _ in range(n_pairs)]
        descending = [heapq.heappop(other_windows) for _ in range(n_pairs)][::-1]
        merged = [
            (a + b, items_a + items_b)
            for (a, items_a), (b, items_b) in zip(ascending, descending, strict=True)
        ]
        for window in merged + other_windows:
            heapq.heappush(windows, window)
        longest = max(longest, other_longest, *(length for length, _ in merged))
        shortest = windows[0][0] if len(windows) == count else 0
        heapq.heappush(partitions, (shortest - longest, partition_id, longest, windows))
    return partitions[0][3]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity`` tokens. No item may be longer than ``capacity``."""
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    short_items = [item for item, length in enumerate(lengths) if length < capacity]
    sizes = [lengths[item] for item in short_items]
    n_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    while short_items:
        windows = difference(sizes, n_windows)
        overflows = [length - capacity for length, _ in windows if length > capacity]
        if not overflows:
            return full_windows + [
                [short_items[index] for index in indices] for _, indices in windows
            ]
        # Balanced windows shrink in proportion to the window count. A few outliers need only one extra window each.
        n_windows += min(-(-n_windows * max(overflows) // capacity), len(overflows))
    return full_windows


def reduce_padding(
    windows: list[list[Part]], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Redistribute the emptiest windows into the others' largest gaps to lower the padding ratio to ``max_padding``."""

    def count_tokens(window: list[Part]) -> int:
        return sum(part.length for part in window)

    n_tokens, windows = sum(map(count_tokens, windows)), sorted(
        windows, key=count_tokens
    )
    n_removed = 0
    while (
        slots := (len(windows) - n_removed) * capacity
    ) - n_tokens > max_padding * slots and slots - capacity >= n_tokens:
        n_removed += 1
    unassigned = [part for window in windows[:n_removed] for part in window]
    for window in windows[n_removed:]:
        while unassigned and (gap := capacity - count_tokens(window)):
            item, skip, length = unassigned.pop()
            window.append(Part(item, skip, min(length, gap)))
            if length > gap:
                unassigned.append(Part(item, skip + gap, length - gap))
    return windows[n_removed:]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[tuple]:
    """Yield small chunks of documents with their token ids and offsets."""
    tokenizer = None
    for batch in slice_text_batches(batches, _BATCH_BYTES):
        tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
        chunks = list(slice_text_batches([batch], _CHUNK_BYTES))
        for chunk, encoded in zip(
            chunks, tokenizer.encode([chunk["text"] for chunk in chunks]), strict=True
        ):
            yield chunk, *encoded


def _split_into_pieces(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it into pieces of at most ``capacity`` tokens."""
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(batch)), piece_counts)
    start = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    ) * capacity
    length = np.minimum(doc_lengths[doc_index] - start, capacity)
    doc_keys = batch.select(["doc_id", "copy_id"]).take(doc_index)
    columns = [
        *doc_keys.columns,
        start,
        length,
        as_blobs(ids, lengths_to_offsets(length)),
        doc_lengths[doc_index],
    ]
    return pa.record_batch(
        columns, [*doc_keys.column_names, "start", "length", "ids", "doc_tokens"]
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
    pool_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one sequence.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates, and a null
    ``doc_id`` stays null. Other columns are ignored, and empty input produces no pieces.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        capacity: Maximum number of tokens per sequence.
        max_padding: Padding ratio above which documents are split to fill gaps. Set to 1 to disable this.
        pool_bytes: Approximate bytes of text per pool. Larger pools leave less padding.

    Returns:
        One row per piece: ``doc_id``; ``copy_id``, an arbitrary number distinguishing rows with that id; ``start`` and
        ``length`` within the document's tokens; the token ``ids`` as little-endian 32-bit integers; ``doc_tokens``;
        ``sequence_id``; and ``offset`` within that sequence. The first three columns form a unique key.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        copy_counts = Counter()
        for chunk, tokens, offsets in _tokenize_batches(batches, tokenizer_json):
            # Number duplicate rows within a task to spread them across pools, regardless of input order.
            copy_ids = []
            for row_key in zip(
                chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist(), strict=True
            ):
                copy_ids.append(row_key[1] + (copy_counts[row_key] << 32))
                copy_counts[row_key] += 1
            keyed_chunk = chunk.append_column("copy_id", pa.array(copy_ids))
            yield _split_into_pieces(
                keyed_chunk, tokens.astype(id_dtype), offsets, capacity, end_id
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        release_memory()
        pool = pool.sort_by([(name, "ascending") for name in _PIECE_KEYS])
        # Duplicates given the same copy_id by different tasks land in the same pool, so resolve the collisions here.
        keys = zip(*pool.select(_PIECE_KEYS).to_pydict().values(), strict=True)
        copy_ids = np.array(
            [
                key[1] + index
                for key, duplicates in groupby(keys)
                for index, _ in enumerate(duplicates)
            ]
        )
        lengths = pool["length"].to_pylist()
        windows = [
            [Part(item, 0, lengths[item]) for item in items]
            for items in pack_windows(lengths, capacity)
        ]
        assignments = [
            (*part, window_index, offset)
            for window_index, parts in enumerate(
                reduce_padding(windows, capacity, max_padding)
            )
            for part, offset in zip(
                parts,
                accumulate((part.length for part in parts), initial=0),
                strict=False,
            )
        ]
        item, skip, length, window, offset = np.array(sorted(assignments)).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(item),
                "copy_id": copy_ids[item],
                "start": pool["start"].to_numpy()[item] + skip,
                "length": length,
                "ids": as_blobs(
                    from_blobs(pool["ids"], id_dtype)[0].astype("<u4"),
                    lengths_to_offsets(length),
                ),
                "doc_tokens": pool["doc_tokens"].take(item),
                "sequence_id": window * n_pools + pool["pool"][0].as_py(),
                "offset": offset,
            }
        )

    texts = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "text", "xxhash64(text) >>> 2 AS text_hash"
    )
    # Count each text as at least 256 bytes to also bound the number of pieces per pool.
    (total_bytes,) = texts.selectExpr(
        "coalesce(sum(greatest(octet_length(text), 256)), 0)"
    ).first()
    n_pools = total_bytes // pool_bytes + 1
    pool_id = F.pmod(F.xxhash64(*_PIECE_KEYS), F.lit(n_pools))
    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "pool", pool_id
    )
    return pieces.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id``, ``ids``, ``n_tokens`` and ``piece_offsets``.

    Each sequence is padded to ``capacity``, unless its length is a power of two and it can be batched as is.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, ids)))"
    sequences = aggregate_by_keys(
        pieces, ["sequence_id"], pieces=sorted_pieces_expr, n_tokens="sum(length)"
    )
    pad_length_expr = (
        f"CAST(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens) AS int)"
    )
    padding_expr = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
    )
    ids_expr = f"concat(reduce(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece)), {padding_expr}) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_expr, "n_tokens", "pieces.offset AS piece_offsets"
    )
