import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, cycle

import pytest

from annals.llm import jobs
from annals.llm.frames import with_global_windows
from annals.llm.mixing import MixConfig, plan_mix
from annals.operators.groups import MAX_GROUP_ROWS, running_sum
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, get_final_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)

SOURCES = ["hot"] * 6 + ["", "Z", "\uffff", "😀", None, None]


def make_documents_with_source(spark, rows):
    conflicting_columns = ["size", "rank", "target", "row", "turns"]
    return documents(
        spark, rows, conflicting_columns, "doc_id bigint, text string, source string"
    )


def generate_rows():
    rng = random.Random(1)
    rows = [
        (n, generate_text(n, rng.randrange(30)), rng.choice(SOURCES))
        for n in range(100, 400)
    ]
    rows += [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    return [*rows, (20, None, "silent"), (None, "no id", "Z")]


def reference_targets(rows, config):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(config.weights),
        )
    )
    targets, remaining_budget = {}, config.budget * sizes.total()
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if shares[source] > config.max_passes * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for source in capped_sources:
            targets[source] = config.max_passes * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return sizes, targets


def assert_sample_matches_recipe(sample, rows, config, tolerance):
    sizes, targets = reference_targets(rows, config)
    assert Counter((row.doc_id, row.size) for row in sample) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    assert sum(row.taken for row in sample) <= config.budget * sizes.total()
    for source, group in group_by(sample, lambda row: row.source).items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        assert all(0 <= row.taken <= config.max_passes * row.size for row in group)
        assert abs(sum(row.taken for row in group) - targets[source]) <= tolerance
        passes = [row.taken // row.size for row in group if row.size] or [0]
        assert max(passes) - min(passes) <= 1


def test_sample_sources_meet_their_targets(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text", "source")
    assert_sample_matches_recipe(
        jobs.source_mix(spark, corpus_dir).collect(),
        rows,
        jobs.MIX_CONFIG,
        tolerance=20,
    )


@pytest.mark.parametrize(
    ("changes", "tolerance"),
    [
        ({"cut_documents": True}, 8),
        ({"budget": 0.4}, 45),
        ({"budget": 5}, 0),
        ({"budget": 0}, 0),
    ],
)
def test_edge_case_sources_meet_their_targets(spark, changes, tolerance):
    rows = generate_rows()
    config = replace(jobs.MIX_CONFIG, **changes)
    assert_sample_matches_recipe(
        plan_mix(make_documents_with_source(spark, rows), config).taken().collect(),
        rows,
        config,
        tolerance,
    )


def test_mix_is_independent_of_partitioning(spark, configured):
    rows = generate_rows()
    expected = rows_of(
        plan_mix(make_documents_with_source(spark, rows), jobs.MIX_CONFIG).schedule
    )
    with configured({MAX_GROUP_ROWS: "20"}):
        assert_same_rows(
            plan_mix(
                make_documents_with_source(spark, rows[::-1]), jobs.MIX_CONFIG
            ).schedule,
            expected,
        )


def test_schedule_matches_reference_sort_by_finish_time(spark):
    rows = generate_rows()
    df = make_documents_with_source(spark, generate_rows())
    mix, (sizes, targets), entries = (
        plan_mix(df, jobs.MIX_CONFIG),
        reference_targets(rows, jobs.MIX_CONFIG),
        [],
    )
    for source, group in group_by(
        mix.documents.where("size > 0").collect(), lambda row: row.source
    ).items():
        assert group[0].target == pytest.approx(targets[source])
        queue = (
            sorted(group, key=lambda row: row.shuffle_key) * jobs.MIX_CONFIG.max_passes
        )
        for row, running_size in zip(
            queue, accumulate(row.size for row in queue), strict=True
        ):
            entries.append(
                (
                    running_size / row.target,
                    source is None,
                    source,
                    running_size,
                    row.doc_id,
                    row.size,
                )
            )
    ordered = [entry[-2:] for entry in sorted(entries)]
    end_offsets = zip(ordered, accumulate(size for _, size in ordered), strict=True)
    expected = [
        (doc_id, end - size)
        for (doc_id, size), end in end_offsets
        if end <= jobs.MIX_CONFIG.budget * sizes.total()
    ]
    assert_same_rows(mix.schedule.select("doc_id", "offset"), expected)
    assert_same_rows(
        mix.apply(df, offset_column="rank").select("doc_id", "rank"), expected
    )


@pytest.mark.parametrize("limit", [15, 10_000])
def test_global_running_sum_is_exact_with_and_without_chunking(
    spark, configured, limit
):
    with configured({MAX_GROUP_ROWS: limit}):
        result_df = with_global_windows(
            spark.range(100), ["id DESC"], 100, total=running_sum("id")
        )
    assert_same_rows(result_df, [(n, sum(range(n, 100))) for n in range(100)])
    assert ("_piece" in get_final_plan(result_df)) == (limit == 15)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    rows = [(n, "five words in each one", "ab"[n % 2]) for n in range(200)]
    entries = (
        plan_mix(
            make_documents_with_source(spark, rows), MixConfig({"a": 3}, budget=0.5)
        )
        .schedule.orderBy("offset")
        .collect()
    )
    assert [entry.offset for entry in entries] == list(range(0, 500, 5))
    assert all(
        abs(count - 0.75 * n) <= 1
        for n, count in enumerate(accumulate(e.source == "a" for e in entries), 1)
    )
    assert [entry.doc_id for entry in entries if entry.source == "a"] != sorted(
        e.doc_id for e in entries if e.source == "a"
    )


def test_apply_repeats_rows_by_sample_count(spark):
    rows = [
        *generate_rows(),
        *[(30, "said twice", "odd")] * 2,
        (30, "same id", None),
        (31, EDGE_CASE_TEXTS[-1], "long"),
    ]
    df = make_documents_with_source(spark, rows)
    mix = plan_mix(df, jobs.MIX_CONFIG)
    actual, expected = Counter(), Counter()
    for doc_id, text, source, *extra_values in rows_of(mix.apply(df)):
        assert (doc_id, text, source) in rows and set(extra_values) == {"x"}
        actual[doc_id, source] += len(split_words(text))
    for row in mix.taken().collect():
        expected[row.doc_id, row.source] += row.taken
    assert actual == expected and actual[30, "odd"] == 8


def test_empty_table(spark):
    assert (
        plan_mix(make_documents_with_source(spark, []), jobs.MIX_CONFIG)
        .taken()
        .isEmpty()
    )


def test_rejects_non_positive_weight():
    with pytest.raises(ValueError):
        MixConfig({"a": 0})
