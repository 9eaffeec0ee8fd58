"""Encode batches of texts as token IDs."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from annals.llm.arrays import as_blobs, from_blobs, lengths_to_offsets, release_memory

_SPACE = ord(" ")

# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]

# Common trailing characters, split off so that each word and punctuation combination is not a new distinct word.
_ENDINGS = ".,;:!?\n"
_IS_ENDING = np.isin(np.arange(256), list(_ENDINGS.encode()))

# Each word's token IDs are cached across batches until the cache reaches this size.
_CACHE_BYTES = 2**24

_WORDS_PER_TEXT = 256
_TEXTS_PER_CALL = 64


class BatchTokenizer:
    """Produces the same token IDs as ``tokenizers``, without added special tokens, truncation or padding.

    In a plain byte-level BPE, tokens never cross the space before a word or the boundary from a letter to punctuation.
    For these tokenizers each distinct word is encoded only once, which is several times faster. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(
        self, chunks: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a flat array of token IDs and per-text offsets for each chunk of a batch. Null text has no tokens.

        Larger batches benefit more from word deduplication, and smaller chunks use less memory.
        """
        chunks = [texts.fill_null("") for texts in chunks]
        if self._token_bytes is None:
            yield from (self._encode(texts.to_pylist()) for texts in chunks)
            return

        words, text_offsets_by_chunk = zip(*map(_split_words, chunks), strict=True)
        chunk_offsets = lengths_to_offsets(list(map(len, words)))
        words = pa.chunked_array(words).dictionary_encode()
        distinct_words = (
            words.chunk(0).dictionary if words.num_chunks else pa.array([], pa.binary())
        )
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        release_memory()
        ids_by_word = self._ids_of(distinct_words)
        for text_offsets, (start, stop) in zip(
            text_offsets_by_chunk, pairwise(chunk_offsets), strict=True
        ):
            ids, word_offsets = from_blobs(
                ids_by_word.take(word_indices[start:stop]), np.uint32
            )
            yield ids, word_offsets[text_offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token IDs of each distinct word, encoding only cache misses."""
        indices = (
            pc.index_in(distinct_words, self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(misses))
        starts = range(0, len(misses), _WORDS_PER_TEXT * _TEXTS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *(
                    self._encode_words(misses.slice(start, starts.step))
                    for start in starts
                ),
            ]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as a blob. Words are encoded together, then split using token byte lengths."""
        content, starts = from_blobs(words, np.uint8)
        # A text's first word may lack the leading space that would stop it from merging with the previous word.
        is_text_start = ~np.isin(starts, _find_word_starts(content))
        is_text_start[::_WORDS_PER_TEXT] = is_text_start[-1] = True
        joined = content.tobytes()
        ids, _ = self._encode(
            [
                joined[start:stop].decode()
                for start, stop in pairwise(starts[is_text_start].tolist())
            ]
        )
        return as_blobs(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets of spaces that definitely start a word, and of ``_ENDINGS`` after an ASCII letter."""
    spaces = np.flatnonzero(content[:-1] == _SPACE)
    next_bytes = content[spaces + 1]
    before_endings = np.flatnonzero(_IS_ENDING[content[1:]])
    lowercased = content[before_endings] | 0x20
    leading_spaces = spaces[
        (next_bytes > _SPACE) & ~np.isin(next_bytes, _WIDE_SPACE_LEADS)
    ]
    return np.concatenate(
        [
            leading_spaces,
            before_endings[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1,
        ]
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping each leading space. Return the words and each text's offset into them."""
    content, text_starts = from_blobs(texts, np.uint8)
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[_find_word_starts(content)] = is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start)
    return as_blobs(content, word_starts), np.searchsorted(word_starts, text_starts)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by token ID, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & {" ", *_ENDINGS}
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    lookup_table = np.zeros(max(lengths) + 1, np.int64)
    lookup_table[list(lengths)] = list(lengths.values())
    return lookup_table
