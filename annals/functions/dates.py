"""Date helpers, lookback windows and the sync schedule.

Date ranges are inclusive at both ends. Dates are in UTC, regardless of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

# Length in days of each lookback window, narrowest first. Every window ends yesterday.
WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30, "annual": 365}

# Maximum number of days per request, since the source fails on long ranges.
REQUEST_DAYS = 7

# The annual window is due on the first day of these months.
ANNUAL_MONTHS = (1, 5, 9)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_sql(timestamp: datetime) -> str:
    """Format a datetime as a constant SQL timestamp expression."""
    return f"timestamp_micros({to_micros(timestamp)})"


def date_sql(day: date | None) -> str:
    """Format a date as a SQL literal, or ``None`` as a typed null."""
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)"


def utc_date_sql(timestamp_expr: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"


def start_of_day(day: str) -> str:
    """Build a SQL expression for midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def due_window_sql(day: str) -> str:
    """Build a SQL expression that picks the widest window due on a date, since it covers the narrower ones."""
    return f"""
        CASE
            WHEN day({day}) = 1 AND month({day}) IN {ANNUAL_MONTHS} THEN 'annual'
            WHEN weekday({day}) = 0 THEN 'monthly'
            ELSE 'weekly'
        END"""


def get_lookback_range(window: str, as_of: date) -> tuple[date, date]:
    """Return the start and end dates of the named lookback window."""
    return as_of - timedelta(WINDOW_DAYS[window]), as_of - timedelta(1)


def get_year_ranges(first_year: int, as_of: date) -> list[tuple[date, date]]:
    """Return one date range per calendar year, from ``first_year`` through the day before ``as_of``."""
    yesterday = as_of - timedelta(1)
    years = range(first_year, yesterday.year + 1)
    return [(date(year, 1, 1), min(date(year, 12, 31), yesterday)) for year in years]


def split_date_ranges(
    ranges_df: DataFrame, start_col: str, end_col: str, chunk_days: int = REQUEST_DAYS
) -> DataFrame:
    """Split each row's date range into chunks of up to ``chunk_days`` days, beginning at its start date.

    Adds ``chunk_no``, ``chunk_start`` and ``chunk_end``. Every date in a range belongs to exactly one chunk.
    Ranges that are reversed or have a null bound produce no rows.
    """
    if chunk_days < 1:
        raise ValueError("a chunk must hold at least one day")
    return (
        ranges_df.where(f"{start_col} <= {end_col}")
        .selectExpr(
            "*",
            f"explode(sequence(0, int(datediff({end_col}, {start_col}) DIV {chunk_days}))) AS chunk_no",
        )
        .selectExpr(
            "*",
            f"date_add({start_col}, chunk_no * {chunk_days}) AS chunk_start",
            f"least(date_add({start_col}, chunk_no * {chunk_days} + {chunk_days - 1}), {end_col}) AS chunk_end",
        )
    )


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter a date or timestamp column to an inclusive date range. The predicate is pushed down to the scan."""
    bounds = [date_sql(start_date), date_sql(end_date + timedelta(1))]
    start, stop = (
        map(start_of_day, bounds) if dict(df.dtypes)[column] == "timestamp" else bounds
    )
    return df.where(f"`{column}` >= {start} AND `{column}` < {stop}")
