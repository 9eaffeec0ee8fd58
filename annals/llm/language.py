"""Language identification with hyperdimensional profiles.

Each letter is assigned a random bipolar (+1/-1) vector. An n-gram is encoded by binding its letter vectors, each
rotated by its position. A text's profile bundles its n-gram vectors, and a language's prototype bundles those of
all its training texts. The predicted language is the one whose prototype has the highest cosine similarity. See
Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).

Each n-gram is weighted by the square root of its count, so a frequently repeated word cannot dominate a profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.columns import with_struct_fields
from annals.llm.arrays import release_memory, slice_text_batches
from annals.operators.groups import aggregate_by_keys

UNDETERMINED = "und"

# A trigram is packed into one integer, 21 bits per code point.
_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SPACE = ord(" ")

# These limits bound the size of a task's matrices, regardless of text length or alphabet size.
_TEXT_BATCH_SIZE = 64
_CHARACTERS_AT_ONCE = 2**18
_GRAMS_AT_ONCE = 1024
_COUNT_BATCH_BYTES = 2**22

# Cap the model size, because all language prototypes are sent to every task.
_MAX_MODEL_BYTES = 64 * 2**20


def _extract_trigrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all trigrams and the index of each one's source text, in chunks of bounded size.

    Letters are lowercased. Each run of other characters, and each end of a text, is treated as a single space.
    """
    joined = "".join(f" {text} " for text in texts)
    end_offsets = np.cumsum([len(text) + 2 for text in texts])
    letters = text_ids = np.empty(0, np.int64)
    for start in range(0, len(joined), _CHARACTERS_AT_ONCE):
        code_points = np.frombuffer(
            joined[start : start + _CHARACTERS_AT_ONCE].encode("utf-32-le"), np.int32
        )
        char_map = np.bincount(code_points)
        for code_point in np.flatnonzero(char_map):
            char_map[code_point] = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
            )
        chars_per_text = np.diff(
            np.clip(end_offsets, start, start + len(code_points)), prepend=start
        )
        # Carry over the end of the previous chunk to include trigrams that span the boundary.
        letters = np.concatenate([letters[1 - _NGRAM_SIZE :], char_map[code_points]])
        text_ids = np.concatenate(
            [
                text_ids[1 - _NGRAM_SIZE :],
                np.repeat(np.arange(len(texts)), chars_per_text),
            ]
        )
        is_space = letters == _SPACE
        keep_mask = np.concatenate(
            [[True], ~(is_space[1:] & is_space[:-1]) | (text_ids[1:] != text_ids[:-1])]
        )
        letters = letters[keep_mask]
        text_ids = text_ids[keep_mask]
        is_same_text = text_ids[:-2] == text_ids[2:]
        grams = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        yield grams[is_same_text], text_ids[2:][is_same_text]


class HypervectorEncoder:
    """Encodes trigrams and texts as hypervectors. Vectors are stored as bits, so binding is XOR."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self._dimensions = dimensions
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def _letter(self, code_point: int) -> np.ndarray:
        """Return a letter's vector rotated for each trigram position. Deterministic for a given seed and letter."""
        if code_point not in self._rotations:
            bits = np.random.default_rng([self._seed, code_point]).integers(
                2, size=self._dimensions, dtype=np.uint8
            )
            self._rotations[code_point] = np.packbits(
                [np.roll(bits, pos) for pos in range(_NGRAM_SIZE)], axis=1
            )
        return self._rotations[code_point]

    def _bind(self, grams: np.ndarray) -> np.ndarray:
        bound = 0
        for pos in range(_NGRAM_SIZE):
            code_points, inverse = np.unique(
                grams >> pos * _LETTER_BITS & 2**_LETTER_BITS - 1, return_inverse=True
            )
            bound = (
                bound
                ^ np.stack(
                    [
                        self._letter(code_point)[pos]
                        for code_point in code_points.tolist()
                    ]
                )[inverse]
            )
        return np.unpackbits(bound, axis=1, count=self._dimensions)

    def bundle(
        self, rows: int, row: np.ndarray, gram: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        """Build one profile per row from the counts of distinct (row, trigram) pairs."""
        encoded = pa.array(gram).dictionary_encode()
        grams = encoded.dictionary.to_numpy()
        column = encoded.indices.to_numpy()
        profiles = np.zeros((rows, self._dimensions))
        for start in range(0, len(grams), _GRAMS_AT_ONCE):
            bits = self._bind(grams[start : start + _GRAMS_AT_ONCE]).astype(np.float32)
            in_batch = (column >= start) & (column < start + len(bits))
            weights = np.zeros((rows, len(bits)), np.float32)
            # Integer weights sum exactly, so a profile does not depend on the other texts in its batch.
            weights[row[in_batch], column[in_batch] - start] = np.rint(
                4 * np.sqrt(count[in_batch])
            )
            profiles += weights.sum(axis=1, keepdims=True) - 2 * (weights @ bits)
        return profiles

    def profiles(self, texts: Sequence[str]) -> np.ndarray:
        counts = _sum_counts(
            [_count(*chunk) for chunk in _extract_trigrams(texts)], "row", "gram"
        )
        return self.bundle(
            len(texts), *(counts[name].to_numpy() for name in ("row", "gram", "count"))
        )


def _count(grams: np.ndarray, rows: np.ndarray) -> pa.Table:
    """Count the occurrences of each (row, trigram) pair in one chunk."""
    encoded = pa.array(grams).dictionary_encode()
    pairs = encoded.indices.to_numpy() * _TEXT_BATCH_SIZE + rows.astype(np.int32)
    pairs, counts = np.unique(pairs, return_counts=True)
    gram_indices, row = np.divmod(pairs, _TEXT_BATCH_SIZE)
    return pa.table(
        {
            "row": row,
            "gram": encoded.dictionary.to_numpy()[gram_indices],
            "count": counts,
        }
    )


def _sum_counts(counts: list[pa.Table], *keys: str) -> pa.Table:
    if len(counts) == 1:
        return counts[0]
    sums = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"})


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: sorted language labels and a unit-length prototype for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties resolve to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())

        @F.arrow_udf("lang_pred string, score double")
        def nearest_prototype(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = HypervectorEncoder(self.prototypes.shape[1], self.seed)
            for texts in batches:
                label_ids = np.full(len(texts), len(self.languages))
                scores = np.zeros(len(texts))
                for start in range(
                    0, len(texts) if self.languages else 0, _TEXT_BATCH_SIZE
                ):
                    profiles = encoder.profiles(
                        texts.slice(start, _TEXT_BATCH_SIZE).fill_null("").to_pylist()
                    )
                    norms = np.linalg.norm(profiles, axis=1)
                    nonzero = np.flatnonzero(norms)
                    cosines = (
                        np.einsum("td,ld->tl", profiles[nonzero], self.prototypes)
                        / norms[nonzero, None]
                    )
                    label_ids[start + nonzero] = cosines.argmax(axis=1)
                    scores[start + nonzero] = cosines.max(axis=1).clip(0, 1)
                release_memory()
                yield pa.StructArray.from_arrays(
                    [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
                )

        return nearest_prototype(text)


def train_language_model(
    labelled: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Train one prototype per ``lang`` from every labelled ``text``. Duplicate rows are counted each time.

    Trigrams are counted and bundled on the executors; only the final prototypes are collected to the driver.
    Languages whose texts contain no letters are omitted, and empty input produces a model with no languages.

    Raises:
        ValueError: There are too many distinct labels for their prototypes to be sent to every task.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _COUNT_BATCH_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                chunk_counts = [
                    pc.value_counts(grams).flatten()
                    for grams, _ in _extract_trigrams(texts)
                ]
                counts = _sum_counts(
                    [pa.table(arrays, ["gram", "count"]) for arrays in chunk_counts],
                    "gram",
                )
                yield from counts.add_column(
                    0, "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    def bundle_bucket(counts: pa.Table) -> pa.Table:
        grams = counts["gram"].to_numpy()
        row = np.zeros(len(counts), int)
        vector = HypervectorEncoder(dimensions, seed).bundle(
            1, row, grams, counts["count"].to_numpy()
        )
        return pa.table({"lang": counts["lang"][:1], "vector": list(vector)})

    texts = labelled.select("lang", "text").dropna()
    counts = texts.mapInArrow(count_trigrams, "lang string, gram bigint, count bigint")
    totals = aggregate_by_keys(counts, ["lang", "gram"], count="sum(count)").selectExpr(
        "*", "pmod(hash(gram), 64) AS share"
    )
    partial_vectors = totals.groupBy("lang", "share").applyInArrow(
        bundle_bucket, "lang string, vector array<double>"
    )
    sum_expr = f"reduce(collect_list(vector), array_repeat(0D, {dimensions}), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    max_languages = _MAX_MODEL_BYTES // (8 * dimensions)
    prototype_rows = (
        aggregate_by_keys(partial_vectors, ["lang"], vector=sum_expr)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(prototype_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    prototypes = np.array([row.vector for row in prototype_rows]).reshape(
        -1, dimensions
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(tuple(row.lang for row in prototype_rows), prototypes, seed)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each row's full ``text``, replacing existing columns with those names."""
    return with_struct_fields(
        documents.drop("lang_pred", "score"), model.predict("text")
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the unchanged rows whose text is in one of ``languages`` (default: all the model's languages).

    With 2,048 dimensions, a text that shares no trigrams with a language typically scores within 0.022 of zero,
    so the default ``min_score`` only rejects texts that resemble none of the languages.

    If the model has no languages, every text that contains a letter is kept.

    Raises:
        ValueError: One of ``languages`` is not in the model, so all texts in that language would be dropped.
    """
    if unknown := set(languages or ()) - set(model.languages):
        raise ValueError(f"the model has not learned {sorted(unknown)}")
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    allowed = list(model.languages if languages is None else languages)
    predictions = F.array(model.predict("text"))
    return documents.where(
        F.exists(
            predictions,
            lambda pred: pred.lang_pred.isin(allowed) & (pred.score >= min_score),
        )
    )
