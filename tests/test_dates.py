from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from annals.functions.dates import (
    split_date_ranges,
    due_window_sql,
    get_lookback_range,
    utc_midnight,
    utc_date_sql,
    filter_date_range,
    get_year_ranges,
)
from annals.session import create_small_df
from tests.brute_force.basics import get_scheduled_window
from tests.helpers import assert_same_rows, rows_of

DATE_RANGES = st.builds(
    lambda start, length: (start, start + timedelta(length)),
    st.dates(date(1900, 1, 1), date(2200, 1, 1)),
    st.integers(-3, 150),
)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        DATE_RANGES | st.tuples(st.none(), st.dates()),
        min_size=1,
        max_size=12,
        unique=True,
    ),
    st.integers(1, 160),
)
def test_split_date_ranges_assigns_each_day_to_one_chunk_by_offset(
    spark, ranges, chunk_days
):
    chunks_df = split_date_ranges(
        create_small_df(spark, ranges, "first date, last date"),
        "first",
        "last",
        chunk_days,
    )
    days_df = chunks_df.selectExpr(
        "first", "last", "chunk_no", "explode(sequence(chunk_start, chunk_end))"
    )
    expected = [
        (start, end, offset // chunk_days, start + timedelta(offset))
        for start, end in ranges
        for offset in range((end - start).days + 1 if start else 0)
    ]
    assert_same_rows(days_df, expected)


def test_lookback_ranges_end_on_previous_day():
    assert get_lookback_range("daily", date(2025, 3, 1)) == (
        date(2025, 2, 28),
        date(2025, 2, 28),
    )
    assert get_lookback_range("annual", date(2025, 1, 1)) == (
        date(2024, 1, 2),
        date(2024, 12, 31),
    )


def test_year_ranges_end_on_previous_day():
    full_year = (date(2024, 1, 1), date(2024, 12, 31))
    assert get_year_ranges(2024, date(2025, 2, 1)) == [
        full_year,
        (date(2025, 1, 1), date(2025, 1, 31)),
    ]
    assert get_year_ranges(2024, date(2025, 1, 1)) == [full_year]


def test_selects_widest_due_window(spark):
    days_df = spark.range(730).selectExpr("DATE '2024-01-01' + int(id) AS day")
    assert all(
        window == get_scheduled_window(day)
        for day, window in rows_of(days_df.selectExpr("day", due_window_sql("day")))
    )


def test_adjacent_date_ranges_have_no_overlaps_or_gaps(spark):
    microsecond = timedelta(microseconds=1)
    timestamps = [
        utc_midnight(2025, 3, day) + offset
        for day in (1, 2, 3)
        for offset in (-microsecond, 0 * microsecond)
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp").selectExpr(
        "at", f"{utc_date_sql('at')} AS day"
    )
    for column in ("at", "day"):
        for day in (date(2025, 3, 1), date(2025, 3, 2)):
            assert rows_of(filter_date_range(df, column, day, day)) == [
                (ts, day) for ts in timestamps if ts.date() == day
            ]
