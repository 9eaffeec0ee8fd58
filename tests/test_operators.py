"""Tests for window scans, interval joins and connected components on skewed data."""

import random
import re
from datetime import timedelta

import pytest

from annals.functions.dates import utc_midnight
from annals.operators import groups, spans
from annals.operators.components import connected_components
from annals.operators.groups import MAX_GROUP_ROWS, SkewSafeWindow
from annals.operators.joins import lookup_join, filter_by_keys
from annals.operators.spans import join_as_of, overlap_join
from annals.session import create_small_df
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, get_final_plan, rows_of


@pytest.mark.parametrize("limit", [15, 10_000])
def test_window_scans_are_exact_with_and_without_group_splitting(
    spark, configured, limit
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 9 + [None, None, str(n % 9)]),
            n,
            rng.choice([None] * 9 + [n % 13]),
        )
        for n in range(240)
    ]
    df = create_small_df(spark, rows + rows[::3], "key string, n int, value int")
    with configured({MAX_GROUP_ROWS: limit}):
        window = SkewSafeWindow.of(df, "key")
    result_df = window.scan(
        df,
        ["n DESC"],
        distinct=True,
        place=groups.row_number(),
        before=groups.lag("value"),
        after=groups.lead("n"),
        peak=groups.preceding_max("value"),
        known=groups.last_non_null("value"),
        recent=groups.collect_preceding("n", 14),
        then={"rises": groups.running_sum("if(value > peak, 1, 0)")},
    )

    expected = []
    for group in group_by(reversed(rows), lambda row: row[0]).values():
        numbers, values, new_max_count = (
            [n for _, n, _ in group],
            [value for *_, value in group],
            0,
        )
        for i, row in enumerate(group):
            prev_max = max(
                (value for value in values[:i] if value is not None), default=None
            )
            last_non_null = next(
                (value for value in values[i::-1] if value is not None), None
            )
            new_max_count += None not in (prev_max, values[i]) and values[i] > prev_max
            expected.append(
                (
                    *row,
                    i + 1,
                    [None, *values][i],
                    [*numbers, None][i + 1],
                    prev_max,
                    last_non_null,
                    numbers[:i][-14:],
                    new_max_count,
                )
            )
    assert (window.crowded is not None) == (limit == 15)
    assert_same_rows(result_df, expected, recent=tuple)


def generate_intervals(rng, count):
    """Generate intervals from microseconds to years long, including open-ended, empty, reversed and pre-1970 ones."""
    steps = [
        timedelta(microseconds=1),
        timedelta(milliseconds=1),
        timedelta(minutes=9),
        timedelta(days=400),
    ]
    timestamps = [
        utc_midnight(1969, 12, 31) + step * n for step in steps for n in range(6)
    ]
    return [
        (
            rng.choice(["hot", "hot", "b", None]),
            n,
            rng.choice(timestamps),
            rng.choice([None, *timestamps]),
        )
        for n in range(count)
    ]


def test_overlap_join_returns_each_pair_once_using_equi_join(spark, monkeypatch):
    monkeypatch.setattr(spans, "_STARTS_AT_ONCE", 3)
    rng = random.Random(2)
    left = generate_intervals(rng, 120)
    right = generate_intervals(rng, 120)
    pairs_df = overlap_join(
        create_small_df(
            spark, left, "key string, a int, a_from timestamp, a_to timestamp"
        ),
        create_small_df(
            spark, right, "key string, b int, b_from timestamp, b_to timestamp"
        ),
        ["key"],
        ("a_from", "a_to"),
        ("b_from", "b_to"),
    )
    expected = [
        (a, b)
        for a_key, a, a_from, a_to in left
        for b_key, b, b_from, b_to in right
        if a_key
        and a_key == b_key
        and all(end is None or max(a_from, b_from) < end for end in (a_to, b_to))
    ]
    assert_same_rows(pairs_df.select("a", "b"), expected)
    assert re.search(
        r"Join \[key#\d+, _cell.*\], Inner(, Build\w+(, false)?)?$",
        get_final_plan(pairs_df),
        re.MULTILINE,
    )


@pytest.mark.parametrize("count", [25, 150])
def test_as_of_join_selects_latest_overlapping_version(spark, count):
    rng = random.Random(count)
    versions = [
        (key, n, start, end, f"{n:03}")
        for key, n, start, end in generate_intervals(rng, count)
    ]
    facts = [(key, n, ts) for key, n, ts, _ in generate_intervals(rng, 300)]
    joined_df = join_as_of(
        create_small_df(spark, facts, "key string, fact int, at timestamp"),
        ["fact"],
        "at",
        create_small_df(
            spark,
            versions,
            "key string, version int, valid_from timestamp, valid_to timestamp, payload string",
        ),
        "key",
    )

    def get_version_as_of(key, ts):
        valid_versions = [
            (start, n)
            for k, n, start, end, _ in versions
            if key and k == key and start <= ts and (not end or ts < end)
        ]
        return max(valid_versions, default=(None, None))

    assert_same_rows(
        joined_df,
        [(key, fact, ts, *get_version_as_of(key, ts)) for key, fact, ts in facts],
    )


def test_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [("a", "A"), (None, "null")], "key string, label string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]),
        [("a", 1, "A"), (None, 2, "null"), ("b", 3, None)],
    )


@pytest.mark.parametrize(
    "wanted", [[], [None, "[5]"], [f"[{n}]" for n in range(0, 3000, 7)]]
)
def test_filter_by_keys_returns_all_matches_for_sparse_keys(spark, wanted):
    df = create_small_df(
        spark, [(None,), *((f"[{n}]",) for n in range(3000))], "key string"
    )
    keys = [(key,) for key in wanted]
    assert_same_rows(
        filter_by_keys(df, create_small_df(spark, keys * 2, "key string")), keys
    )


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_connected_components_of_long_chain_and_star_graph(
    spark, configured, batch_rows
):
    rng = random.Random(3)
    chain = rng.sample(range(-50, 70), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, n) for n in range(1000, 1100)),
        (5000, 5000),
        (2000, 1000),
    ]
    edges_df = create_small_df(
        spark, rng.sample(edges, len(edges)), "a bigint, b bigint"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components = rows_of(connected_components(edges_df))
    assert sorted(components) == [(n, -50) for n in range(-49, 70)] + [
        (n, 1000) for n in [*range(1001, 1100), 2000]
    ]
