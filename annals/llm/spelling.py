"""Group spelling variants (words at edit distance 1) using an inverted index of variable-length grams.

1. Spark counts the substrings of the distinct words. Frequent substrings form the gram dictionary: a gram is extended
   for as long as it is frequent, which keeps posting lists short.
2. Each word is decomposed into these grams, one per position.
3. The index is sharded by word length and by prefix or suffix gram. A single edit cannot affect both grams, so
   matching words always share a shard. Oversized shards are split on longer prefixes and suffixes, losing no pairs.
4. Each task merges the posting lists of its shards. Each word has a bound on the number of grams one edit can affect,
   and only candidates within that bound are verified character by character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import (
    as_blobs,
    from_blobs,
    lengths_to_offsets,
    release_memory,
    slice_text_batches,
)
from annals.llm.frames import stored
from annals.llm.grams import GramDictionary, GramIndex, EncodedWords
from annals.llm.text import ascii_lower, or_empty
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import tidying_up

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_SLICE_BYTES = 2**20

# Target shard size in characters. Weights are clamped so a shard fits 64 to 16,384 words, whatever their length.
_SHARD_LETTERS = 2**18
_WEIGHT = "least(greatest(size, 16), 4096)"

_ENTRY_COLUMNS = ["word", "n", "widths", "size"]


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per maximal run of ``letters`` in each text, with A-Z lowercased."""
    matches = F.regexp_extract_all(or_empty("text"), F.lit(f"[{letters}]+"), 0)
    exploded = documents.select("doc_id", F.explode(matches).alias("word"))
    return exploded.withColumn("word", ascii_lower(exploded.word))


def build_gram_dictionary(
    words: DataFrame,
    min_width: int = 2,
    max_width: int = 6,
    frequent_above: int = 200,
    max_grams: int = 2**18,
) -> GramDictionary:
    """Build a gram dictionary from the substring frequencies of distinct words.

    The dictionary is sent to every task, so only the ``max_grams`` most frequent grams are extended. These settings
    affect performance only, not which word pairs are found.
    """
    if not 1 <= min_width <= max_width < 256:
        raise ValueError("grams take from 1 to 255 letters")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            for width, hashes, in_bounds in EncodedWords(batch["text"]).stretches(
                max_width - 1
            ):
                if width >= min_width:
                    grams, counts = np.unique(hashes[in_bounds], return_counts=True)
                    yield pa.record_batch(
                        {"gram": grams.view(np.int64), "count": counts}
                    )

    partial_counts = words.selectExpr("word AS text").mapInArrow(
        count_grams, "gram bigint, count bigint"
    )
    frequent_grams = aggregate_by_keys(
        partial_counts, ["gram"], count="sum(count)"
    ).where(f"count > {frequent_above}")
    top_grams = (
        frequent_grams.orderBy(F.desc("count"), "gram").limit(max_grams).toArrow()
    )
    return GramDictionary(
        np.sort(top_grams["gram"].to_numpy().view(np.uint64)), min_width, max_width
    )


def _with_gram_widths(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Add each word's gram ``widths`` (one byte per position) and the widths of its ``first`` and ``last`` grams."""

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoded = EncodedWords(batch["text"])
            widths, last_widths = dictionary.decompose(encoded)
            edge_widths = widths[encoded.starts].astype(np.int32), last_widths.astype(
                np.int32
            )
            columns = [
                *batch.columns,
                as_blobs(widths, lengths_to_offsets(encoded.lengths)),
                *edge_widths,
            ]
            yield pa.record_batch(columns, ["word", "n", "widths", "first", "last"])

    texts = words.selectExpr("word AS text", "CAST(n AS bigint)")
    return texts.mapInArrow(
        decompose, "word string, n bigint, widths binary, first int, last int"
    )


def _split_shards(entries: DataFrame, prefix_step: str, suffix_step: str) -> DataFrame:
    """Assign each entry to two shards, extending its prefix by ``prefix_step`` or its suffix by ``suffix_step``.

    Words in a ``shard`` share their first ``head`` and last ``tail`` characters. A pair present in both new shards
    belongs to the prefix shard, so the suffix shard keeps only pairs that differ ``before`` the end of that prefix.
    """
    stack_args = f"0, head + {prefix_step}, tail, before, 1, head, tail + {suffix_step}, least(before, head + {prefix_step})"
    stacked = entries.selectExpr(
        *_ENTRY_COLUMNS,
        "shard",
        f"stack(2, {stack_args}) AS (side, new_head, new_tail, new_before)",
    )
    return stacked.where("new_head < new_before").selectExpr(
        *_ENTRY_COLUMNS,
        "xxhash64(shard, side, left(word, new_head), right(word, new_tail)) AS shard",
        "new_head AS head",
        "new_tail AS tail",
        "new_before AS before",
    )


def _assign_shards(decomposed: DataFrame, max_weight: int) -> DataFrame:
    """Assign each word to shards of bounded weight, with ``size`` set to both its length and its length minus one."""
    sized = decomposed.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    ).where("size > 0")
    length_shards = sized.selectExpr(
        "*", "bigint(size) AS shard", "0 AS head", "0 AS tail", "size + 1 AS before"
    )
    entries = _split_shards(
        length_shards,
        "least(first, shiftright(size, 1))",
        "least(last, shiftright(size, 1))",
    )
    assigned = entries.limit(0)
    remaining_length = "size - head - tail"
    while True:
        weights = aggregate_by_keys(
            entries.where(f"{remaining_length} > 1"),
            ["shard"],
            weight=f"sum({_WEIGHT})",
        )
        oversized = stored(
            weights.where(f"weight > {max_weight}").select("shard"), "crowded-shards"
        )
        if oversized.isEmpty():
            return assigned.unionByName(entries)
        assigned = assigned.unionByName(entries.join(oversized, "shard", "left_anti"))
        steps = (
            f"shiftright({remaining_length}, 1)",
            f"shiftright({remaining_length} + 1, 1)",
        )
        entries = stored(
            _split_shards(entries.join(oversized, "shard", "left_semi"), *steps),
            "divided-shards",
        )


@tidying_up
def near_words(
    words: DataFrame,
    dictionary: GramDictionary | None = None,
    shard_letters: int = _SHARD_LETTERS,
) -> DataFrame:
    """Return one row per pair of words that differ by a single code point insertion, deletion or substitution.

    Args:
        words: Materialized DataFrame with each distinct, non-empty ``word`` and its count ``n``.
        dictionary: Gram dictionary, built from ``words`` by default. Does not affect the result.
        shard_letters: Approximate number of characters a task indexes at a time. Does not affect the result.

    Returns:
        Columns ``word``, ``n``, ``other`` and ``other_n``, where ``other`` is never longer than ``word``.
    """

    def find_pairs(entries: pa.Table) -> pa.Table:
        release_memory()
        shard, size, before = (
            entries[name].to_numpy().astype(np.int64)
            for name in ("shard", "size", "before")
        )
        index = GramIndex(
            EncodedWords(entries["word"]),
            from_blobs(entries["widths"], np.uint8)[0],
            shard,
            size,
        )
        matches = [
            np.stack([left, right])[:, prefix_len < before[left]]
            for left, right, prefix_len in index.near_pairs()
        ]
        pair_indices = np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)
        columns = [
            entries[name].take(indices)
            for indices in pair_indices
            for name in ("word", "n")
        ]
        return pa.table(columns, ["word", "n", "other", "other_n"])

    decomposed = stored(
        _with_gram_widths(words, dictionary or build_gram_dictionary(words)),
        "decomposed-words",
    )
    # Each word has four entries, or more if an oversized shard is split.
    (total_letters,) = words.selectExpr(
        "coalesce(sum(4L * greatest(length(word), 8)), 0)"
    ).first()
    num_parts = total_letters // shard_letters + 1
    entries = _assign_shards(decomposed, shard_letters).selectExpr(
        *_ENTRY_COLUMNS, "shard", "before", f"pmod(shard, {num_parts}) AS part"
    )
    partitioned = entries.repartition(
        max(num_parts // 2, words.sparkSession.sparkContext.defaultParallelism), "part"
    )
    return partitioned.groupBy("part").applyInArrow(
        find_pairs, "word string, n bigint, other string, other_n bigint"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``word``'s ``form`` chain to its ``root`` by pointer jumping, doubling the hops each iteration."""
    resolved = forms.limit(0).selectExpr("word", "form AS root")
    pending = forms.selectExpr("word", "form AS root")
    while not pending.isEmpty():
        pointers = resolved.union(pending).toDF("root", "further")
        joined = stored(lookup_join(pending, pointers, ["root"]), "variant-roots")
        resolved = resolved.union(
            joined.where("further IS NULL").select("word", "root")
        )
        pending = joined.where("further IS NOT NULL").selectExpr(
            "word", "further AS root"
        )
    return resolved


@tidying_up
def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    **search,
) -> DataFrame:
    """Count words and map each spelling variant to its more frequent form.

    A word's ``form`` is the most frequent of its ``near_words``, provided that is at least ``dominance`` times as
    frequent. Ties go to the first in code point order. Its ``root`` is the last word in the chain of forms.

    Each row is one occurrence of its ``word``, so duplicate rows are counted. Null and empty words are dropped, words
    are compared in full regardless of length, other columns are ignored, and empty input returns no rows.

    Args:
        min_length: Words with fewer code points are dropped.
        min_count: Words with fewer occurrences are dropped.
        search: Additional keyword arguments passed to ``near_words``.

    Returns:
        One row per ``word``, with ``form`` (null if none), ``root`` (the word itself if it has no form), ``n``,
        ``n_near`` (the number of words at edit distance 1) and ``form_n``.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    eligible = occurrences.select("word").where(F.length("word") >= max(min_length, 1))
    words = stored(
        aggregate_by_keys(eligible, ["word"], n="count(*)").where(f"n >= {min_count}"),
        "word-counts",
    )

    symmetric_pairs = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    neighbours = (
        near_words(words, **search)
        .selectExpr(symmetric_pairs)
        .unionByName(words, allowMissingColumns=True)
    )
    most_frequent = (
        "min(struct(-other_n, other, other_n)) FILTER (WHERE other IS NOT NULL)"
    )
    candidates = aggregate_by_keys(
        neighbours, ["word", "n"], n_near="count(other)", best=most_frequent
    )
    selected = candidates.selectExpr(
        "word",
        "n",
        "n_near",
        f"if(best.other_n >= {dominance} * n, best, NULL) AS best",
    )
    forms = stored(
        selected.selectExpr(
            "* EXCEPT (best)", "best.other AS form", "best.other_n AS form_n"
        ),
        "word-forms",
    )
    with_roots = forms.join(
        _resolve_roots(forms.where("form IS NOT NULL")), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
