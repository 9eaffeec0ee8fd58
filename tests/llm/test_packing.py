import random
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from annals.llm import jobs, packing
from annals.llm.packing import (
    assemble_sequences,
    difference,
    pack_windows,
    pack_documents,
)
from annals.llm.tokenizing import BatchTokenizer
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

FRAGMENTS = [*" " * 6, *"\n\t\x1c\x85\u00a0\u2003\u3000\u1680", *"aé1.'s¡—の😀\x00"]
FRAGMENTS += ["'ll", "the", "<|endoftext|>", *",;:!?", "Zz.", "a,\n", "'ll?", "@."]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(jobs.get_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(segments, capacity):
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = []
    for sequence in group_by(
        sorted(segments, key=lambda segment: segment.offset),
        lambda segment: segment.sequence_id,
    ).values():
        *offsets, length = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [
            segment.offset for segment in sequence
        ] == offsets and length <= capacity
        lengths.append(length)
    return lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_tokenizer_matches_full_text_encoding(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    column = pa.array(["skipped", *texts], pa.string())
    chunks = batch_tokenizer.encode(
        [column[i : i + 2] for i in range(1, len(column), 2)]
    )
    encoded = [
        ids[start:stop].tolist()
        for ids, offsets in chunks
        for start, stop in pairwise(offsets)
    ]
    assert encoded == [reference_token_ids(reference_tokenizer, text) for text in texts]


@pytest.mark.parametrize("count", [1, 2, 5, 30, 70])
def test_differencing_matches_reference_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    partitions = [[length] + [0] * (count - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [
                a + b
                for a, b in zip(sorted(left), sorted(right, reverse=True), strict=True)
            ]
        )
    assert sorted(load for load, _ in difference(lengths, count)) == sorted(
        filter(None, partitions[0])
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


def test_window_count_increases_when_capacity_is_exceeded():
    assert [len(pack_windows([4] * 5, capacity)) for capacity in (12, 10)] == [2, 3]


def test_window_count_search_converges_in_few_attempts(monkeypatch):
    rng, attempts = random.Random(1), []
    lengths = [int(rng.lognormvariate(6.9, 0.6)) % 2047 + 1 for _ in range(1500)]
    monkeypatch.setattr(
        packing,
        "difference",
        lambda sizes, count: attempts.append(count) or difference(sizes, count),
    )
    assert sum(lengths) >= 0.9 * 2048 * len(pack_windows(lengths, 2048))
    assert 1 < len(attempts) <= 6


def test_single_overflow_adds_only_one_window():
    assert len(pack_windows([45] * 19 + [55] * 20 + [30, 30], 100)) == 21


def test_sample_documents_are_packed_losslessly_with_little_padding(
    spark, corpus_dir, vocabulary
):
    tokenizer = Tokenizer.from_file(vocabulary)
    segments = jobs.packed_pieces(spark, corpus_dir).collect()
    by_document = group_by(sorted(segments), lambda segment: segment.doc_id)
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids, doc_segments = np.array(
            [*reference_token_ids(tokenizer, text), 1], "<u4"
        ), by_document.pop(doc_id)
        bounds = pairwise(
            [0, *(segment.start for segment in doc_segments[1:]), len(ids)]
        )
        assert [segment[1:5] for segment in doc_segments] == [
            (a, b - a, zlib.crc32(ids[a:b]), len(ids)) for a, b in bounds
        ]
    lengths = get_validated_sequence_lengths(segments, 2048)
    assert not by_document and sum(lengths) >= 0.99 * 2048 * len(lengths)
    assert len(
        {segment.doc_id for segment in segments if segment.start % 2048}
    ) < 0.05 * len({s.doc_id for s in segments})


def test_max_padding_controls_document_splitting(spark, vocabulary):
    df = documents(spark, [(n, " a" * 5) for n in range(20)])
    for max_padding, expected_sequences in [(1, 20), (0.2, 15), (0, 12)]:
        segments = pack_documents(
            df, vocabulary, capacity=10, max_padding=max_padding
        ).collect()
        assert len(get_validated_sequence_lengths(segments, 10)) == expected_sequences


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_text(n, n)) for n in range(60)),
        (None, "no id"),
        *[(7, "again")] * 30,
    ]
    pack = partial(
        pack_documents, tokenizer_path=vocabulary, capacity=48, pool_bytes=20_000
    )
    packed_df = pack(documents(spark, rows, ["start", "ids", "pool"]))
    segments = packed_df.collect()
    get_validated_sequence_lengths(segments, 48)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=70_000).collect()
    }
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [70_000] * (48 - row.n_tokens)
        )
    unpacked = Counter(
        (segment.doc_id, segment.start + n, token)
        for segment in segments
        for n, token in enumerate(
            np.frombuffer(
                sequences[segment.sequence_id].ids,
                "<u4",
                count=segment.length,
                offset=4 * segment.offset,
            )
        )
    )
    expected = (
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*reference_token_ids(tokenizer, text), 1])
    )
    assert unpacked == Counter(expected)

    distinct_rows = rows[:-29]
    assert_same_rows(
        pack(documents(spark, distinct_rows[::-1]).coalesce(1)),
        rows_of(pack(documents(spark, distinct_rows))),
    )


def test_empty_table(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(documents(spark, []), vocabulary)
    ).isEmpty()
