import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from annals.llm import jobs, language
from annals.llm.language import (
    HypervectorEncoder,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows

LABELLED_SCHEMA = "text string, lang string"

# Training data for two synthetic languages.
TRAINING_ROWS = [
    ("tika tiko kiti toki " * 5, "tik"),
    ("mumbä lumbö bulum " * 5, "mum"),
    ("zzz", None),
    (None, "none"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, ("1 2 3", "digits")],
            ["gram", "count"],
            LABELLED_SCHEMA,
        )
    )


def count_trigrams(text):
    padded = (
        " "
        + " ".join("".join(c.lower()[0] if c.isalpha() else " " for c in text).split())
        + " "
    )
    return Counter(zip(padded, padded[1:], padded[2:], strict=False))


def reference_bundle(counts, dimensions, seed):
    @cache
    def char_vector(character, shift):
        bits = np.random.default_rng([seed, ord(character)]).integers(
            2, size=dimensions, dtype=np.uint8
        )
        return np.roll(np.where(bits, -1, 1), shift)

    profile = np.zeros(dimensions)
    for (a, b, c), count in counts.items():
        profile += (
            round(4 * count**0.5)
            * char_vector(a, 2)
            * char_vector(b, 1)
            * char_vector(c, 0)
        )
    return profile


def reference_profile(text, dimensions, seed):
    return reference_bundle(count_trigrams(text), dimensions, seed)


@pytest.mark.parametrize("stretch", [1, 7, 2**18])
def test_profiles_match_reference_regardless_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", stretch)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 5)
    texts = [*EDGE_CASE_TEXTS[1:-1], "İstanbul, THE the -- the!", "b"]
    assert (
        HypervectorEncoder(100, seed=3).profiles(texts)
        == [reference_profile(text, 100, 3) for text in texts]
    ).all()


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, corpus_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.96 * len(
        held_out
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_predictions_match_reference_without_label_leakage(spark, data_root, tmp_path):
    sample = read_table_rows(
        f"{data_root}/sf0.001", "documents", "doc_id", "text", "lang"
    )[:60]
    held_out = {n for n, *_ in sample if zlib.crc32(b"%d" % n) % 4 == 2}
    rows = [
        (n, text, "leaked" if n in held_out else lang, None, None)
        for n, text, lang in sample
    ]
    documents(spark, rows, schema=jobs.SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def unit_profile(counts):
        profile = reference_bundle(counts, 2048, 0)
        return profile / np.linalg.norm(profile)

    training = group_by(
        (row for row in sample if row[0] not in held_out), lambda row: row[2]
    )
    prototypes = {
        lang: unit_profile(sum((count_trigrams(r[1]) for r in group), Counter()))
        for lang, group in training.items()
    }
    predictions = {
        row.doc_id: row
        for row in jobs.document_languages(spark, str(tmp_path)).collect()
    }
    for n, text, _ in sample:
        vector = unit_profile(count_trigrams(text)) if count_trigrams(text) else None
        score, lang = (
            (0, "und")
            if vector is None
            else max(
                (vector @ prototype, lang) for lang, prototype in prototypes.items()
            )
        )
        assert predictions[n] == (n, n in held_out, lang, pytest.approx(max(score, 0)))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("mum", "tik")


def test_handles_edge_case_rows(spark, model):
    padded_text = "1 " * 300_000 + "kiti toki"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "TIKO"),
        (20, "bulum"),
        (20, "bulum"),
        (21, padded_text),
    ]
    result_df = identify_languages(
        documents(spark, rows, ["score", "lang_pred"]), model
    )
    assert result_df.columns == ["doc_id", "text", "lang_pred", "score"]
    results = rows_of(result_df)
    assert len(results) == len(rows)
    for _, text, lang, score in results:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert lang != "und" or score == 0
    assert {text: lang for _, text, lang, _ in results}.items() >= {
        "TIKO": "tik",
        "bulum": "mum",
        padded_text: "tik",
    }.items()


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = train_language_model(
        documents(
            spark, [("same words", "b"), ("same words", "a")], schema=LABELLED_SCHEMA
        )
    )
    (row,) = identify_languages(
        documents(spark, [(1, "same words")]), tied_model
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1))


def test_empty_tables(spark, model):
    empty_model = train_language_model(documents(spark, [], schema=LABELLED_SCHEMA))
    assert rows_of(
        identify_languages(documents(spark, [(1, "tika")]), empty_model)
    ) == [(1, "tika", "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_returns_matching_rows_unchanged(spark, model):
    df = documents(
        spark,
        [(1, "tika toki"), (2, "bulum"), (3, "qqq xyzzy wxv"), (4, None), (5, "42")],
        ["score"],
    )
    assert_same_rows(
        filter_by_language(df, model), [(1, "tika toki", "x"), (2, "bulum", "x")]
    )
    assert_same_rows(filter_by_language(df, model, ["mum"]), [(2, "bulum", "x")])


def test_filter_with_empty_model_keeps_all_texts_with_letters(spark):
    empty_model = train_language_model(
        documents(spark, [("no label", None)], schema=LABELLED_SCHEMA)
    )
    df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    expected = [
        (n, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if any(map(str.isalpha, text or ""))
    ]
    assert_same_rows(filter_by_language(df, empty_model), expected)
    with pytest.raises(ValueError, match="not learned"):
        filter_by_language(df, empty_model, ["tik"])


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "_MAX_MODEL_BYTES", 8 * 64)
    with pytest.raises(ValueError, match="distinct values"):
        train_language_model(
            documents(spark, TRAINING_ROWS, schema=LABELLED_SCHEMA), dimensions=64
        )
