"""Count tokens under a unigram model, using dynamic programming over a trie of the corpus's distinct pre-tokens.

A unigram tokenizer picks the segmentation that maximizes the sum of its pieces' log-probabilities. Pieces never cross
the boundary of a *pre-token*: a word with its leading spaces, or a run of line breaks and tabs. The best segmentation
of a prefix is also independent of what follows. Distinct pre-tokens are therefore sorted into tries, where each node is
scored once and reused by all its descendants. Documents then only need to look up their pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import slice_text_batches
from annals.llm.frames import stored
from annals.llm.text import WHITE_SPACE, split_words
from annals.operators.groups import aggregate_by_keys
from annals.session import tidying_up

WORD_START = "▁"

# Scores are natural logs stored as fixed-point integers (millionths), so sums are exact in any order.
_SCORE_SCALE = 10**6

# Target bytes of text per trie and per task.
_TRIE_BYTES = 2**19
_TASK_BYTES = 2**21

# Maximum trie depth. The remainder of a longer pre-token is scored without storing nodes.
_TRIE_DEPTH = 4096

# Estimated broadcast size of a word's row, and its priority: occurrences per byte, in a few hundred log-scale buckets.
_ROW_BYTES = "(octet_length(word) + 72L)"
_PRIORITY_EXPR = f"ceil(log(1.1, occurrences / {_ROW_BYTES}))"


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities for each piece and for unknown characters, which fall back to one token per byte."""

    pieces: Mapping[str, float]
    unknown_score: float

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model. As in SentencePiece, unknown characters score 10 below the rarest piece.

        BPE models store ranks instead of log-probabilities, so their scores are derived from Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(scores) + 1)]
        return cls(
            dict(zip(map(model.id_to_piece, normal_ids), scores, strict=True)),
            min(scores) - 10,
        )

    def pre_tokens(self, text: Column) -> Column:
        """Prepend SentencePiece's dummy prefix space and split the text at boundaries that no piece can span."""
        mergeable_chars = {
            char for piece in self.pieces if len(piece) > 1 for char in piece
        }
        separators = "".join(
            f"\\x{ord(space):02x}"
            for space in WHITE_SPACE.replace(" ", "")
            if space not in mergeable_chars
        )
        pattern = f" +[^ {separators}]*|[^ {separators}]+" + (
            f"|[{separators}]+" if separators else ""
        )
        prefixed = F.concat(
            F.lit(" "),
            F.replace(F.nullif(text, F.lit("")), F.lit(WORD_START), F.lit(" ")),
        )
        return F.regexp_extract_all(prefixed, F.lit(pattern), 0)


class _Scorer:
    """Viterbi scorer for pre-tokens. Each trie node holds a prefix's (best score, negated token count, children)."""

    def __init__(self, model: UnigramModel) -> None:
        self._unknown_score = round(model.unknown_score * _SCORE_SCALE)
        self._longest = max(map(len, model.pieces), default=1)
        # Map every piece suffix to its score, or None if it is not itself a piece, so lookups stop at the first miss.
        self._endings = {
            piece[start:]: None
            for piece in model.pieces
            for start in range(1, len(piece))
        }
        self._endings |= {
            piece: round(score * _SCORE_SCALE) for piece, score in model.pieces.items()
        }

    def split(self, pre_tokens: list[str]) -> Iterator[tuple[int, int]]:
        """Insert pre-tokens into a shared trie and yield the token count and score of each."""
        root = (0, 0, {})
        for word in pre_tokens:
            escaped = word[:_TRIE_DEPTH].replace(" ", WORD_START)
            path = [root]
            for char in escaped:
                children = path[-1][2]
                if char not in children:
                    children[char] = (*self._forward(escaped, path), {})
                path.append(children[char])
            # Lookback is bounded by the longest piece, so earlier scores can be discarded.
            for start in range(_TRIE_DEPTH, len(word), _TRIE_DEPTH):
                path = path[-self._longest :]
                escaped = word[start + 1 - len(path) : start + _TRIE_DEPTH].replace(
                    " ", WORD_START
                )
                while len(path) <= len(escaped):
                    path.append(self._forward(escaped, path))
            yield -path[-1][1], path[-1][0]

    def _forward(self, word: str, path: list[tuple]) -> tuple[int, int]:
        """Score the best segmentation of the path's prefix plus one character. Ties go to the fewest tokens."""
        end, best = len(path), (-math.inf, 0)
        if self._endings.get(word[end - 1]) is None:
            best = (
                path[-1][0] + self._unknown_score,
                path[-1][1] - len(word[end - 1].encode()),
            )
        for start in range(end - 1, -1, -1):
            suffix = word[start:end]
            if suffix not in self._endings:
                break
            if (score := self._endings[suffix]) is not None:
                best = max(best, (path[start][0] + score, path[start][1] - 1))
        return best


def build_lexicon(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct pre-token as ``word``, with its ``occurrences``, token count (``tokens``) and ``score``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in slice_text_batches(batches, _TRIE_BYTES):
            token_counts, scores = zip(
                *scorer.split(batch["text"].to_pylist()), strict=True
            )
            columns = [*batch.columns, pa.array(token_counts), pa.array(scores)]
            yield pa.record_batch(columns, ["word", "occurrences", "tokens", "score"])

    pre_tokens = documents.select(
        F.explode(model.pre_tokens(F.col("text"))).alias("text")
    )
    word_counts = stored(
        aggregate_by_keys(pre_tokens, ["text"], occurrences="count(*)"),
        "distinct-words",
    )
    (total_bytes,) = word_counts.selectExpr(
        "coalesce(sum(octet_length(text)), 0)"
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // _TASK_BYTES, min(total_bytes // _TRIE_BYTES + 1, parallelism)
    )
    # Sort so that words with a common prefix end up in the same trie.
    sorted_words = word_counts.repartitionByRange(
        num_partitions, "text"
    ).sortWithinPartitions("text")
    return sorted_words.mapInArrow(
        score_batches, "word string, occurrences bigint, tokens bigint, score bigint"
    )


@tidying_up
def count_tokens(
    documents: DataFrame, model: UnigramModel, broadcast_bytes: int = 20 * 2**20
) -> DataFrame:
    """Return ``n_words``, ``n_tokens`` and ``log_prob`` (the tokens' total log-probability) per ``doc_id``.

    Tokenization matches SentencePiece with byte fallback and no normalization (so all whitespace counts), provided
    that no piece has a space after another character. Words are split on whitespace and, as in SentencePiece, the
    word-start marker is treated as a space. Null or empty text yields zeros, and long words are never truncated. Ties
    between segmentations go to the fewest tokens. Rows with the same ``doc_id``, including null, are summed. Other
    columns are ignored, and empty input returns no rows.

    Args:
        broadcast_bytes: Size limit for broadcasting the most frequent words, which avoids shuffling most of the corpus
            and its hot keys, including long ones. Other words use a regular join. Does not affect the result.
    """
    lexicon = stored(
        build_lexicon(documents, model).withColumn(
            "words", F.size(split_words("word"))
        ),
        "lexicon",
    )
    frequent = F.broadcast(_select_frequent_words(lexicon, broadcast_bytes))

    pre_tokens = documents.select(
        "doc_id", F.explode(model.pre_tokens(F.col("text"))).alias("word")
    )
    scored = pre_tokens.join(frequent, "word").union(
        pre_tokens.join(frequent, "word", "left_anti").join(lexicon, "word")
    )
    zero_counts = documents.selectExpr(
        "doc_id", "0 AS words", "0 AS tokens", "0 AS score"
    )
    return aggregate_by_keys(
        scored.select(zero_counts.columns).union(zero_counts),
        ["doc_id"],
        n_words="sum(words)",
        n_tokens="sum(tokens)",
        log_prob=f"sum(score) / {_SCORE_SCALE}",
    )


def _select_frequent_words(lexicon: DataFrame, max_bytes: int) -> DataFrame:
    """Select the lexicon rows with the most occurrences per byte, up to a total size of ``max_bytes``."""
    buckets = aggregate_by_keys(
        lexicon.selectExpr("word", f"{_PRIORITY_EXPR} AS worth"),
        ["worth"],
        size=f"sum({_ROW_BYTES})",
    )
    total_bytes = 0
    for priority, bucket_bytes in sorted(buckets.collect(), reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            return lexicon.where(f"{_PRIORITY_EXPR} > {priority}")
    return lexicon
