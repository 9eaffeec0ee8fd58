"""Compare sketch estimates with exact results and evaluate models on held-out data."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from annals.functions.dates import utc_midnight
from annals.models.corrections import predict_grant_correction
from annals.models.purposes import classify_call_purpose
from annals.models.registrations import (
    PARAM_GRID,
    select_best_params,
    forecast_daily,
    forecast_daily_registrations,
)
from annals.reports import sketches
from tests.brute_force import basics as b
from tests.brute_force.audits import grant_hash
from tests.brute_force.reports import grant, get_current_grants
from tests.helpers import rows_of, write_tables


@pytest.fixture(scope="module")
def large(data_root):
    return b.Tables(f"{data_root}/sf0.1")


@pytest.fixture(scope="module", params=["odd", "large"])
def any_size(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_distinct_beneficiaries(spark, any_size):
    rows = [
        (row.reg_date, grant(row).person)
        for row in any_size.grant_history
        if row.is_current and row.reg_date
    ]
    periods = [
        (period, person)
        for day, person in rows
        for period in [
            ("month", day.replace(day=1)),
            ("year", date(day.year, 1, 1)),
            ("all", None),
        ]
        if person is not None
    ]
    exact = b.group_by(periods, lambda pair: pair[0])
    estimates = rows_of(sketches.approx_distinct_beneficiaries(spark, any_size.folder))
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for grain, start, row_count, estimate in estimates:
        distinct_count = len(set(exact[grain, start]))
        assert row_count == len(exact[grain, start]) and is_close(
            estimate, distinct_count, distinct_count
        )


def test_amount_quantiles(spark, any_size):
    grants_with_amount = [
        g for g in get_current_grants(any_size) if g.amount is not None
    ]
    exact = b.group_by(
        grants_with_amount, lambda g: (g.instrument, g.awarded and g.awarded.year)
    )
    estimates = rows_of(sketches.approx_amount_quantiles(spark, any_size.folder))
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for instrument, year, count, *quantiles in estimates:
        amounts = sorted(g.amount for g in exact[instrument, year])
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_extract_overlap(spark, any_size):
    successful_extracts = [
        extract for extract in any_size.runs(b.GRANTS) if extract.fetch_error is None
    ]
    hashes = {
        e.extract_id: set(map(grant_hash, any_size.of("grant_records", e))) - {None}
        for e in successful_extracts
    }
    estimates = rows_of(sketches.approx_extract_overlap(spark, any_size.folder))
    assert Counter(row[:2] for row in estimates) == Counter(
        combinations(filter(hashes.get, hashes), 2)
    )
    for earlier_id, later_id, earlier_size, later_size, overlap_size in estimates:
        earlier = hashes[earlier_id]
        later = hashes[later_id]
        assert is_close(earlier_size, len(earlier), len(earlier)) and is_close(
            later_size, len(later), len(later)
        )
        assert is_close(overlap_size, len(earlier & later), len(earlier | later))
        assert 0 <= overlap_size <= min(earlier_size, later_size)


def test_correction_labels_and_held_out_auc(spark, any_size):
    labels = {
        first.natural_key: any(
            r.row_hash != first.row_hash
            and r.valid_from <= first.valid_from + timedelta(30)
            for r in rest
        )
        for first, *rest in b.group_versions_by_key(any_size.grant_history)
        if first.valid_from >= utc_midnight(2025, 1, 1)
    }
    scored = rows_of(predict_grant_correction(spark, any_size.folder))
    assert sorted(row[:2] for row in scored) == sorted(labels.items())
    assert all(0 <= risk <= 1 for *_, risk in scored)
    negatives, positives = (
        sorted(risk for _, label, risk in scored if label == outcome)
        for outcome in (False, True)
    )
    if min(len(negatives), len(positives)) >= 100:
        u_statistic = (
            sum(
                bisect_left(negatives, risk) + bisect_right(negatives, risk)
                for risk in positives
            )
            / 2
        )
        assert u_statistic / (len(negatives) * len(positives)) >= 0.7


def test_retraining_in_same_directory_is_deterministic(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    first, second = (
        sorted(rows_of(predict_grant_correction(spark, data_dir, str(tmp_path))))
        for _ in range(2)
    )
    assert first == second


def test_purpose_classifier_held_out_accuracy(spark, large):
    labelled = [
        row
        for row in classify_call_purpose(spark, large.folder).collect()
        if row.purpose is not None
    ]
    assert (
        sum(row.purpose == row.predicted_purpose for row in labelled) / len(labelled)
        >= 0.75
    )
    assert all(0 <= row.confidence <= 1 for row in labelled)


def version(key, year, **fields):
    return (
        f"[{key}]",
        "hash",
        utc_midnight(year, 1, 1),
        None,
        True,
        utc_midnight(year, 1, 1),
        date(year, 1, 1),
        json.dumps(fields),
    )


def test_purpose_classifier_uses_only_title_and_ignores_case(spark, tmp_path):
    calls = [
        (2024, "sheep farms", "Farming"),
        (2024, "school books", "Schools"),
        (2024, 5, ""),
    ]
    calls += [
        (2025, "SHEEP 2025", "Schools"),
        (2025, "sheep 2025", "Unseen"),
        (2024, None, None),
    ]
    history = [
        version(n, year, descripcion=title, descripcionFinalidad=purpose)
        for n, (year, title, purpose) in enumerate(calls)
    ]
    upper, lower, untitled = sorted(
        rows_of(
            classify_call_purpose(spark, write_tables(tmp_path, call_history=history))
        )
    )
    assert upper[2:] == lower[2:] and upper[2] == "Farming"
    assert untitled[2] in ("Farming", "Schools", "")


def test_models_return_defaults_with_insufficient_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        call_history=[version(1, 2025)],
        grant_history=[version(1, 2024), version(2, 2025)],
    )
    assert rows_of(classify_call_purpose(spark, data_dir)) == [
        ("[1]", None, None, None)
    ]
    assert rows_of(predict_grant_correction(spark, data_dir)) == [("[2]", False, 0.5)]


def test_forecast_outperforms_recent_mean_baseline(spark, large):
    counts = Counter(
        (grant(first).level, first.reg_date)
        for first, *_ in b.group_versions_by_key(large.grant_history)
    )
    forecast = rows_of(forecast_daily_registrations(spark, large.folder))
    assert all(actual == counts[level, day] for level, day, actual, _ in forecast)
    means = {
        level: sum(counts[level, date(2025, 2, day)] for day in range(1, 29)) / 28
        for level, *_ in forecast
    }
    error = sum(abs(actual - predicted) for *_, actual, predicted in forecast)
    assert error <= 0.7 * sum(
        abs(actual - means[level]) for level, _, actual, _ in forecast
    )


def test_forecast_does_not_leak_future_data(spark):
    first_day = date(2025, 3, 1)
    past = [
        ("fading", first_day - timedelta(days_ago), days_ago)
        for days_ago in range(150, 180)
    ]
    future = [("fading", first_day, 1000), ("new", first_day, 5)]
    without_future, with_future = (
        rows_of(
            forecast_daily(
                spark.createDataFrame(rows, "series string, day date, n bigint"),
                "series",
                first_day,
                28,
            )
        )
        for rows in (past, past + future)
    )
    assert (
        [row[3] for row in without_future]
        == [row[3] for row in with_future]
        == [0] * 28
    )
    assert with_future[0] == ("fading", first_day, 1000, 0)


def make_daily_counts_df(spark, count_fn):
    rows = [
        ("all", date(2025, 3, 1) - timedelta(days_ago), count_fn(days_ago))
        for days_ago in range(1, 7 * 160 + 1)
    ]
    return spark.createDataFrame(rows, "series string, day date, n bigint")


def test_oldest_training_days_affect_forecast(spark):
    def forecast(oldest_count):
        counts_df = make_daily_counts_df(
            spark, lambda days_ago: oldest_count if days_ago > 1100 else 10
        )
        return [
            row.predicted
            for row in forecast_daily(
                counts_df, "series", date(2025, 3, 1), 7, half_life=52
            ).collect()
        ]

    assert forecast(oldest_count=10) == pytest.approx([10] * 7) and forecast(
        oldest_count=500
    ) != pytest.approx([10] * 7, abs=0.1)


def test_backtests_select_shortest_half_life_after_level_shift(spark):
    # The level shift occurs well before every backtest, so giving older data less weight improves the fit.
    counts_df = make_daily_counts_df(
        spark, lambda days_ago: 100 if days_ago < 700 else 10
    )
    assert select_best_params(
        counts_df, "series", date(2025, 3, 1), 28
    ).half_life == min(PARAM_GRID.half_life)
