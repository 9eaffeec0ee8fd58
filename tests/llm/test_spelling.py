import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from annals.llm import jobs, spelling
from annals.llm.grams import GramDictionary, GramIndex, PositionalGrams, EncodedWords
from annals.llm.spelling import (
    group_variants,
    build_gram_dictionary,
    extract_words,
    near_words,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def generate_similar_words(seed, count, alphabet="aab😀", max_length=11):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def make_words_df(spark, words):
    return documents(
        spark, [(word, 1) for word in words], schema="word string, n bigint"
    )


def dictionary_of(*frequent_grams, max_length=6):
    encoded = EncodedWords(pa.array(frequent_grams))
    return GramDictionary(
        np.sort(encoded.hashes(encoded.starts, encoded.lengths)), 2, max_length
    )


def extract_grams(word, dictionary, size):
    encoded = EncodedWords(pa.array([word]))
    grams = PositionalGrams(encoded, dictionary.decompose(encoded)[0], np.array([size]))
    return [
        (pos, word[pos:][:width]) for pos, width in zip(grams.place, grams.width)
    ], grams.affected[0]


def test_extends_only_frequent_grams(spark):
    dictionary = build_gram_dictionary(
        make_words_df(spark, ["nation", "motion", "potion", "lotus"]), frequent_above=2
    )
    assert np.array_equal(
        dictionary.frequent,
        dictionary_of("ot", "ti", "io", "on", "tio", "ion", "tion").frequent,
    )
    grams, max_affected = extract_grams("stationary", dictionary, 10)
    assert [gram for _, gram in grams] == [
        "s",
        "st",
        "ta",
        "at",
        "tiona",
        "iona",
        "ona",
        "na",
        "ar",
        "ry",
        "y",
    ]
    assert max_affected == 5 and extract_grams("strawberry", dictionary, 10)[1] == 2
    assert (
        len(
            build_gram_dictionary(
                make_words_df(spark, generate_similar_words(1, 300)),
                frequent_above=0,
                max_grams=7,
            ).frequent
        )
        == 7
    )


def test_single_edit_respects_affected_bound_and_preserves_at_least_one_gram():
    dictionary = dictionary_of("aa", "ab", "aaa", "aab", "aaba")
    for word in generate_similar_words(2, 300):
        variants = [
            word[:n] + letter + word[n + 1 :]
            for n in range(len(word))
            for letter in ("", "a", "b")
        ]
        for variant in filter(None, variants):
            (grams, max_affected), (variant_grams, _) = (
                extract_grams(w, dictionary, len(variant)) for w in (word, variant)
            )
            shift = len(word) - len(variant)
            unmatched = [
                gram
                for pos, gram in grams
                if not {(pos, gram), (pos - shift, gram)} & set(variant_grams)
            ]
            assert len(unmatched) <= max_affected < len(grams)


def test_gram_index_prunes_candidates_without_missing_near_pairs():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abcdef", k=8)) for _ in range(5000)})
    encoded = EncodedWords(pa.array(words))
    index = GramIndex(
        encoded,
        dictionary_of("ab", "cd").decompose(encoded)[0],
        encoded.lengths * 0,
        encoded.lengths,
    )
    near_pair_count = (
        sum(map(len, plain.find_spelling_neighbours(set(words)).values())) // 2
    )
    assert sum(len(left) for left, *_ in index.near_pairs()) == near_pair_count
    assert (
        near_pair_count
        < sum(len(left) for left, _ in index.candidates())
        < len(words) ** 2 / 200
    )


@pytest.mark.parametrize(
    ("frequent_above", "shard_letters"), [(3, 2**18), (10**6, 2**18), (30, 200)]
)
def test_near_words_match_all_pairs_comparison(spark, frequent_above, shard_letters):
    words = generate_similar_words(4, 700)
    words_df = make_words_df(spark, words)
    result_df = near_words(
        words_df,
        build_gram_dictionary(words_df, frequent_above=frequent_above),
        shard_letters,
    )
    candidates = (
        pair for pair in combinations(words, 2) if abs(len(pair[0]) - len(pair[1])) < 2
    )
    expected = [pair for pair in candidates if edit_distance(*pair) == 1]
    assert (
        sorted(
            tuple(sorted(pair)) for pair in rows_of(result_df.select("word", "other"))
        )
        == expected
    )


def test_shard_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    words = [
        "prefixed" + "".join(middle) + "suffixed"
        for middle in product("abcd", repeat=5)
    ]
    words_df = make_words_df(spark, words)
    sharded_df = spelling._assign_shards(
        spelling._with_gram_widths(words_df, build_gram_dictionary(words_df)), 21 * 100
    )
    assert max(size for _, size in rows_of(sharded_df.groupBy("shard").count())) <= 100


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(5)
    occurrences = [
        word
        for word in generate_similar_words(6, 400, "abé")
        for _ in range(rng.choice([1, 2, 2, 4, 4, 9, 40]))
    ]
    chain = ["zzzzz" + "y" * n for n in range(9)]
    occurrences += [word for n, word in enumerate(chain) for _ in range(2 << n)] + [
        None,
        "",
    ] * 3
    conflicting_columns = ["n", "form", "root", "other", "size", "shard"]
    words_df = documents(
        spark, [(word,) for word in occurrences], conflicting_columns, "word string"
    )
    expected = list(
        plain.find_spelling_variants(occurrences, min_length=0, min_count=2)
    )
    assert (chain[0], chain[1], chain[-1], 2, 1, 4) in expected
    assert_same_rows(group_variants(words_df, min_length=0, min_count=2), expected)


def test_long_words_are_compared_without_truncation(spark):
    long_word = "".join(random.Random(7).choices("abcdé", k=100_000))
    texts = [long_word] * 6 + [
        long_word[:70_000] + long_word[70_001:],
        "x" + long_word[1:-1] + "x",
        "a" * 9000,
        "a" * 9001,
    ] * 3
    variants_df = group_variants(
        extract_words(documents(spark, list(enumerate(texts + EDGE_CASE_TEXTS))))
    )
    expected = [
        (100_000, None, 1),
        (99_999, 100_000, 1),
        (100_000, None, 0),
        (9000, None, 1),
        (9001, None, 1),
    ]
    assert_same_rows(
        variants_df.selectExpr("length(word)", "length(form)", "n_near"), expected
    )


def test_lowercases_only_ascii_letters(spark):
    words_df = extract_words(
        documents(spark, [(None, "ÉCOLE naïve×X-ray_ΑΒ9z"), (2, None)], ["word"])
    )
    assert_same_rows(
        words_df, [(None, word) for word in ("École", "naïve×x", "ray", "z")]
    )


def test_sample_documents_match_reference(spark, corpus_dir):
    occurrences = [
        token
        for (text,) in read_table_rows(corpus_dir, "documents", "text")
        for token in plain.extract_alphabetic_tokens(text)
    ]
    assert_same_rows(
        jobs.document_spellings(spark, corpus_dir),
        plain.find_spelling_variants(occurrences),
    )


def test_empty_table(spark):
    assert group_variants(extract_words(documents(spark, []))).isEmpty()
