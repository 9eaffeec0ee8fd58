"""Forecast daily grant registration counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import date_sql
from annals.operators.groups import aggregate_by_keys
from annals.operators.versions import get_first_versions
from annals.reports.views import grant_fields
from annals.session import materialize, tidying_up
from annals.sources.tables import read_table


class ForecastParams(NamedTuple):
    """Hyperparameters for fitting a series.

    Attributes:
        half_life: Half-life of the exponentially decaying sample weights, in weeks.
        doubling: Doubling time of the trend's slope, in weeks. 0 gives a linear trend.
        pooled: Whether all series share one weekday profile.
        typical: Scale factor applied to the fitted mean, since spikes push the mean above a typical day.
    """

    half_life: float
    doubling: float
    pooled: bool
    typical: float


# Candidate values for each hyperparameter, evaluated by backtesting.
PARAM_GRID = ForecastParams(
    (4, 8, 13, 26, 52, 104), (0, 26, 52, 104), (False, True), (1, 0.95, 0.9, 0.85, 0.8)
)

_FIT_KEYS = ["origin", "half_life", "doubling"]


def _trend_axis_sql(week_sql: str) -> str:
    return f"if(doubling = 0, {week_sql}, pow(2, try_divide({week_sql}, doubling)))"


def _explode_grid(df: DataFrame, **grid: Sequence) -> DataFrame:
    for name, values in grid.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def _compute_forecasts(
    counts: DataFrame,
    series_col: str,
    origins: Sequence[date],
    days: int,
    param_grid: ForecastParams,
) -> DataFrame:
    """Forecast from each origin with every parameter combination. All fits reduce to sums in one aggregation."""
    weighted = _explode_grid(
        counts,
        origin=origins,
        half_life=param_grid.half_life,
        doubling=param_grid.doubling,
    ).selectExpr(
        "*",
        "datediff(day, origin) AS ahead",
        "floor(ahead / 7) AS week",
        "if(week < 0, n * pow(2, week / half_life), 0) AS weighed",
    )
    # Add-one smoothing prevents zeros in the weekday profile of a sparse series.
    profile_sql = f"array({', '.join(f'1 + sum(if(pmod(ahead, 7) = {day_offset}, weighed, 0))' for day_offset in range(7))})"
    sums = aggregate_by_keys(
        weighted,
        [series_col, *_FIT_KEYS],
        first_week="min(week)",
        total="sum(weighed)",
        moment=f"sum(weighed * {_trend_axis_sql('least(week, 0)')})",
        own_profile=profile_sql,
        actuals=f"map_from_entries(collect_list(if(ahead >= 0 AND ahead < {days}, struct(ahead, n), NULL)))",
    ).join(
        aggregate_by_keys(weighted, _FIT_KEYS, shared_profile=profile_sql), _FIT_KEYS
    )

    def weighted_moment_sql(power: int) -> str:
        term = f"pow(2, week / half_life) * pow({_trend_axis_sql('week')}, {power})"
        return f"aggregate(sequence(first_week, -1), 0D, (all, week) -> all + {term})"

    fitted = sums.where("first_week < 0").selectExpr(
        "*",
        f"{weighted_moment_sql(0)} AS weight",
        f"{weighted_moment_sql(1)} / weight AS middle",
        f"{weighted_moment_sql(2)} - weight * middle * middle AS spread",
        "if(first_week = -1, 0, (moment - total * middle) / spread) AS slope",
    )
    weekly_total_sql = f"greatest(total / weight + slope * ({_trend_axis_sql('ahead DIV 7')} - middle), 0)"
    weekday_share_sql = (
        "profile[ahead % 7] / aggregate(profile, 0D, (all, one) -> all + one)"
    )
    horizon = _explode_grid(
        fitted, pooled=param_grid.pooled, typical=param_grid.typical, ahead=range(days)
    )
    return horizon.selectExpr(
        "*", "if(pooled, shared_profile, own_profile) AS profile"
    ).selectExpr(
        series_col,
        "origin + ahead AS forecast_date",
        "coalesce(actuals[ahead], 0) AS actual",
        f"typical * {weekly_total_sql} * {weekday_share_sql} AS predicted",
        *ForecastParams._fields,
    )


def select_best_params(
    counts: DataFrame,
    series_col: str,
    first_day: date,
    days: int,
    half_life: float | None = None,
    num_backtests: int = 13,
) -> ForecastParams:
    """Return the parameters with the lowest total absolute error in backtests.

    Backtests cover the last ``num_backtests`` periods of ``days`` days before ``first_day``. Later data is not used.
    """
    param_grid = PARAM_GRID._replace(half_life=[half_life]) if half_life else PARAM_GRID
    origins = [
        first_day - timedelta(days * periods_back)
        for periods_back in range(1, num_backtests + 1)
    ]
    forecasts = _compute_forecasts(
        counts.where(f"day < {date_sql(first_day)}"),
        series_col,
        origins,
        days,
        param_grid,
    )
    errors = aggregate_by_keys(
        forecasts,
        ForecastParams._fields,
        error="round(sum(abs(actual - predicted)), 3)",
    )
    best_params = errors.orderBy("error", *ForecastParams._fields).drop("error").first()
    return ForecastParams(*(best_params or (values[0] for values in param_grid)))


def forecast_daily(
    counts: DataFrame,
    series_col: str,
    first_day: date,
    days: int,
    half_life: float | None = None,
) -> DataFrame:
    """Forecast each series for ``days`` days starting at ``first_day``, using all its earlier counts.

    ``counts`` has the series column, a ``day`` and its count ``n``; missing days count as 0. The forecast is a
    weighted least-squares trend fitted to the weekly totals and distributed over the week by the weekday profile.
    Any ``ForecastParams`` that the caller does not specify are selected by backtesting.
    """
    best_param_grid = ForecastParams(
        *(
            [value]
            for value in select_best_params(
                counts, series_col, first_day, days, half_life
            )
        )
    )
    return _compute_forecasts(
        counts, series_col, [first_day], days, best_param_grid
    ).drop(*ForecastParams._fields)


@tidying_up
def forecast_daily_registrations(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    days: int = 28,
    half_life: float | None = None,
) -> DataFrame:
    """Forecast daily grant registrations per level of government, to plan fetch time under the rate limit."""
    grants = get_first_versions(
        read_table(spark, data_dir, "grant_history"), **grant_fields("agency_level")
    )
    registrations = grants.selectExpr("agency_level", "reg_date AS day").dropna()
    counts = materialize(
        aggregate_by_keys(registrations, registrations.columns, n="count(*)"),
        "daily-registrations",
    )
    return forecast_daily(counts, "agency_level", first_day, days, half_life)
