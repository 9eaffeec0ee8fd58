"""Variable-length grams and approximate word matching by merging posting lists from an inverted index.

See Li, Wang and Yang, "VGRAM: Improving Performance of Approximate Queries on String Collections Using
Variable-Length Grams" (VLDB 2007). All operations are vectorized over batches of concatenated words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from annals.llm.arrays import from_blobs, lengths_to_offsets

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# After probing this many long posting lists, verifying a candidate is cheaper than probing more.
_LONG_LISTS_PROBED = 2

# Approximate total number of candidate characters per merge batch.
_CANDIDATE_LETTERS = 2**21


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * _MULTIPLIER + values.astype(np.uint64)


def _expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


class EncodedWords:
    """Non-empty words stored as a flat array of code ``points``, with per-word ``starts`` and ``lengths``."""

    def __init__(self, words: pa.Array | pa.ChunkedArray) -> None:
        text = from_blobs(words, np.uint8)[0].tobytes().decode()
        self.points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def stretches(self, max_width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width, the substring hash at every position, and whether each substring fits within its word."""
        word_idx, pos = _expand_runs(self.lengths)
        remaining = self.lengths[word_idx] - pos
        hashes = np.zeros(len(pos), np.uint64)
        padded = np.concatenate([self.points, np.zeros(max_width, np.uint32)])
        for width in range(1, max_width + 1):
            hashes = _mix_hashes(hashes, padded[width - 1 :][: len(pos)] + 1)
            yield width, hashes, remaining >= width

    def hashes(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Hash the given substrings, producing the same values as ``stretches``."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(widths.max(initial=0)):
            active = np.flatnonzero(widths > offset)
            hashes[active] = _mix_hashes(
                hashes[active], self.points[starts[active] + offset] + 1
            )
        return hashes

    def shared_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return common prefix and suffix lengths for word pairs. The ``right`` word must not be the longer one."""
        lengths = self.lengths[right]
        pair_idx, pos = _expand_runs(lengths)
        offsets = lengths_to_offsets(lengths)[:-1]
        right_chars = self.points[self.starts[right][pair_idx] + pos]
        prefix_idx = self.starts[left][pair_idx] + pos
        suffix_idx = prefix_idx + (self.lengths[left] - lengths)[pair_idx]
        prefix_len = np.minimum.reduceat(
            np.where(self.points[prefix_idx] != right_chars, pos, lengths[pair_idx]),
            offsets,
        )
        last_mismatch = np.maximum.reduceat(
            np.where(self.points[suffix_idx] != right_chars, pos, -1), offsets
        )
        return prefix_len, lengths - 1 - last_mismatch


@dataclass(frozen=True)
class GramDictionary:
    """Grams of ``shortest`` to ``longest`` characters, pruned by frequency: only ``frequent`` grams are extended.

    ``frequent`` holds sorted hashes. The gram at each position is the longest dictionary match, so it depends only on
    its own characters, and an edit affects only the grams that overlap it.
    """

    frequent: np.ndarray
    shortest: int
    longest: int

    def decompose(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the widths of the grams starting at each position and of those extending back from each word's end."""
        widths = np.zeros(len(words.points), np.uint8)
        suffix_widths = np.zeros(len(words.lengths), np.uint8)
        ends = words.starts + words.lengths
        can_extend = np.ones(len(widths), bool)
        can_extend_suffix = np.ones(len(suffix_widths), bool)
        for width, hashes, in_bounds in words.stretches(self.longest):
            can_extend &= in_bounds
            can_extend_suffix &= words.lengths >= width
            widths += can_extend
            suffix_widths += can_extend_suffix
            if self.shortest <= width < self.longest:
                can_extend[can_extend] = self._is_frequent(hashes[can_extend])
                can_extend_suffix[can_extend_suffix] = self._is_frequent(
                    hashes[ends[can_extend_suffix] - width]
                )
        return widths, suffix_widths

    def _is_frequent(self, hashes: np.ndarray) -> np.ndarray:
        return _find_sorted_indices(self.frequent, hashes) >= 0


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


class PositionalGrams:
    """Positional grams for a batch of words, each with its ``word`` index, position (``place``) and ``width``.

    Width is capped at half of ``size``, the length of the shorter word in a pair, so some gram survives any one edit.
    Grams get shorter towards the end of a word. Prefixes of the first gram are added so the same holds at the start.

    Attributes:
        counts: Number of grams per word.
        affected: Maximum number of grams per word that one edit can affect, i.e. that overlap a single character.
    """

    def __init__(
        self, words: EncodedWords, widths: np.ndarray, size: np.ndarray
    ) -> None:
        widths = np.minimum(widths, np.repeat(size // 2, words.lengths))
        prefix_counts = np.maximum(widths[words.starts] - 1, 0)
        self.counts = words.lengths + prefix_counts
        self.word, gram_idx = _expand_runs(self.counts)
        self.place = np.maximum(gram_idx - prefix_counts[self.word], 0)
        starts = words.starts[self.word] + self.place
        self.width = np.where(
            gram_idx < prefix_counts[self.word], gram_idx + 1, widths[starts]
        )
        self.hashes = words.hashes(starts, self.width)

        num_bins = len(words.points) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(starts + self.width, minlength=num_bins)
        )
        self.affected = np.maximum.reduceat(coverage, words.starts)


class GramIndex:
    """An inverted index of positional grams over shards of words.

    Each word has a ``shard``, gram ``widths`` and a ``size``, the length of the words indexed in that shard. Words of
    that length are indexed. Words one character longer are used only as queries.
    """

    def __init__(
        self,
        words: EncodedWords,
        widths: np.ndarray,
        shard: np.ndarray,
        size: np.ndarray,
    ) -> None:
        self._letters = words
        self._size = size
        self._is_longer = words.lengths > size
        self._grams = grams = PositionalGrams(words, widths, size)
        gram_keys = _mix_hashes(
            _mix_hashes(grams.hashes, shard[grams.word]), size[grams.word]
        )
        query_only = self._is_longer[grams.word]

        list_keys, list_ids = np.unique(
            _mix_hashes(gram_keys, grams.place), return_inverse=True
        )
        self._entries = np.sort(
            list_ids[~query_only] * len(size) + grams.word[~query_only]
        )
        # Deleting a character from a longer word shifts the following grams left by one. Posting list -1 is empty.
        shifted_ids = np.full(len(list_ids), -1)
        shifted_ids[query_only] = _find_sorted_indices(
            list_keys, _mix_hashes(gram_keys[query_only], grams.place[query_only] - 1)
        )
        self._list_lengths = np.bincount(
            list_ids[~query_only], minlength=len(list_keys) + 1
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)[:-1]

        probe_lists = np.stack([list_ids, shifted_ids], axis=1)
        costs = self._list_lengths[probe_lists].sum(axis=1)
        cost_order = np.argsort(grams.word * (2 * len(size) + 1) + costs)
        self._asked = probe_lists[cost_order]
        self._costs = lengths_to_offsets(costs[cost_order])
        self._first_gram = lengths_to_offsets(grams.counts)[:-1]

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the unique word pairs at edit distance 1 within each shard, with their common prefix lengths."""
        for left, right in self.candidates():
            prefix_len, suffix_len = self._letters.shared_ends(left, right)
            is_match = prefix_len + suffix_len >= self._letters.lengths[left] - 1
            yield left[is_match], right[is_match], prefix_len[is_match]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs where the second word is missing no more of the first word's grams than one edit can affect.

        Such a word must appear in at least one of any ``affected + 1`` posting lists. Only the shortest
        ``affected + 1`` lists are therefore merged, and the results are probed against the longer ones.
        """
        merge_counts = self._grams.affected + 1
        cumulative_cost = lengths_to_offsets(
            (
                self._costs[self._first_gram + merge_counts]
                - self._costs[self._first_gram]
            )
            * self._size
        )
        _, batch_starts = np.unique(
            cumulative_cost[:-1] // _CANDIDATE_LETTERS, return_index=True
        )
        for query_ids in np.split(np.arange(len(merge_counts)), batch_starts[1:]):
            left, right, hits = self._merge(query_ids, merge_counts[query_ids])
            for probe_idx in range(_LONG_LISTS_PROBED):
                has_list = merge_counts[left] + probe_idx < self._grams.counts[left]
                gram_idx = (self._first_gram + merge_counts)[left[has_list]] + probe_idx
                hits[has_list] -= ~self._is_listed(
                    self._asked[gram_idx], right[has_list]
                )
                left = left[hits > 0]
                right = right[hits > 0]
                hits = hits[hits > 0]
            if len(left):
                yield left, right

    def _merge(
        self, query_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each query word's first ``counts`` posting lists, returning query ids, candidate ids and hit counts."""
        query_idx, rank = _expand_runs(counts)
        list_ids = self._asked[self._first_gram[query_ids[query_idx]] + rank].ravel()
        list_idx, pos = _expand_runs(self._list_lengths[list_ids])
        left = query_ids[query_idx[list_idx // 2]]
        right = self._entries[self._list_starts[list_ids[list_idx]] + pos] % len(
            self._size
        )
        is_candidate = self._is_longer[left] | (right < left)
        pairs, hits = np.unique(
            left[is_candidate] * len(self._size) + right[is_candidate],
            return_counts=True,
        )
        return *np.divmod(pairs, len(self._size)), hits

    def _is_listed(self, list_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        entries = list_ids * len(self._size) + word_ids[:, None]
        return (
            (_find_sorted_indices(self._entries, entries.ravel()) >= 0)
            .reshape(entries.shape)
            .any(axis=1)
        )
