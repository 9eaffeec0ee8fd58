"""Target health reports based on the run log and error log.

Each report is available as a transformation on log rows, which also accepts ``Target.log.events()``, and as
a job that reads a directory of tables. Events may be duplicated or out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.entities import DATED_ENTITIES, in_entities_sql
from annals.functions.dates import date_sql, due_window_sql, utc_date_sql
from annals.operators.groups import (
    SkewSafeWindow,
    first_per_group,
    row_number,
    aggregate_by_keys,
    collect_preceding,
)
from annals.operators.joins import lookup_join
from annals.runs import FULL
from annals.sinks.target import Target
from annals.sources.tables import read_table

_RUN_KEYS = ("table_name", "run_id")
_SERIES_KEYS = ("table_name", "run_type")

# Scheduled lookback windows for dated entities. Each one covers those listed before it.
_SCHEDULED_WINDOWS = "array('weekly', 'monthly', 'annual')"


def get_run_states(events: DataFrame) -> DataFrame:
    """Return each run's state from its latest event, flagging unsuccessful runs not superseded by a success."""
    precedence = "array_position(array('started', 'failed', 'success'), event)"
    runs = aggregate_by_keys(
        events.where(f"{precedence} > 0"),
        _RUN_KEYS,
        latest=f"max_by(struct(run_type, event, occurred_at, error), struct(occurred_at, {precedence}))",
        started_at="min(occurred_at) FILTER (WHERE event = 'started')",
    ).selectExpr(*_RUN_KEYS, "started_at", "latest.*")
    latest_successes = aggregate_by_keys(
        runs, _SERIES_KEYS, last_success="max(run_id) FILTER (WHERE event = 'success')"
    )
    return lookup_join(runs, latest_successes, _SERIES_KEYS).selectExpr(
        *_RUN_KEYS,
        "run_type",
        "if(event = 'started', 'unfinished', event) AS status",
        "started_at",
        "if(event = 'started', NULL, occurred_at) AS ended_at",
        "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS duration_seconds",
        "error",
        "event <> 'success' AND coalesce(last_success < run_id, true) AS needs_rerun",
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's state from the event log, and flag unsuccessful runs that still need a rerun."""
    return get_run_states(read_table(spark, data_dir, "sync_runs"))


def get_latest_successes(events: DataFrame) -> DataFrame:
    """Return the latest successful run for each table that has one."""
    latest = first_per_group(
        events.where("event = 'success'"),
        ["table_name"],
        "occurred_at DESC, run_id DESC",
    )
    return latest.selectExpr(
        "table_name", "occurred_at AS last_synced_at", "run_id AS last_run_id"
    )


def last_success_state(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild a target's last-success markers, one per synced table, from the event log."""
    log = Target.open(spark, target_dir).log
    log.upsert_markers(get_latest_successes(read_table(spark, data_dir, "sync_runs")))
    return log.markers()


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event of each table's most recent run."""
    order_by = "run_id DESC, occurred_at DESC, event = 'started', event DESC"
    return first_per_group(events, ["table_name"], order_by).selectExpr(
        "table_name", "* EXCEPT (table_name)"
    )


def last_run_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each table's most recent run, regardless of outcome."""
    return get_latest_events(read_table(spark, data_dir, "sync_runs"))


def rank_errors(errors: DataFrame, events: DataFrame) -> DataFrame:
    """Rank each table's rejected records newest first, and report how long each lookup has been failing."""
    context_keys = ["table_name", "context"]
    ranked = SkewSafeWindow.of(errors, "table_name").scan(
        errors, ["error_id DESC"], recency_rank=row_number()
    )
    failure_stats = aggregate_by_keys(
        errors,
        context_keys,
        failing_runs="count(DISTINCT run_id)",
        first_failed_at="min(occurred_at)",
    )
    run_types = aggregate_by_keys(
        events.where("event = 'started'"), _RUN_KEYS, run_type="max(run_type)"
    )
    return lookup_join(
        lookup_join(ranked, failure_stats, context_keys), run_types, _RUN_KEYS
    ).select(
        "error_id",
        "table_name",
        "recency_rank",
        "run_id",
        "run_type",
        "context",
        "content",
        *failure_stats.columns[2:],
    )


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's rejected records newest first, identifying lookups that fail in multiple runs."""
    return rank_errors(
        read_table(spark, data_dir, "sync_errors"),
        read_table(spark, data_dir, "sync_runs"),
    )


def find_missed_runs(events: DataFrame) -> DataFrame:
    """Find the days each table missed a scheduled run, and the next success with an equal or wider window."""
    first_day, last_day = events.selectExpr(
        utc_date_sql("min(occurred_at)"), utc_date_sql("max(occurred_at)")
    ).first()
    due_type_sql = f"if({in_entities_sql('table_name', DATED_ENTITIES)}, {due_window_sql('day')}, '{FULL}')"
    scheduled_runs = (
        events.select("table_name")
        .distinct()
        .selectExpr(
            "table_name",
            f"explode(sequence({date_sql(first_day)}, {date_sql(last_day)})) AS day",
        )
        .where(f"day > {date_sql(first_day)}")
        .selectExpr("*", f"{due_type_sql} AS due_type")
    )
    covered_windows = f"slice({_SCHEDULED_WINDOWS}, 1, array_position({_SCHEDULED_WINDOWS}, run_type))"
    successes = events.where("event = 'success'").selectExpr(
        "table_name",
        f"{utc_date_sql('occurred_at')} AS day",
        f"explode(if(run_type = '{FULL}', array(run_type), {covered_windows})) AS due_type",
        "occurred_at",
    )
    # One row per day bounds each window partition by the log's date range. A day with no success is a missed run.
    daily_status = aggregate_by_keys(
        scheduled_runs.unionByName(successes, allowMissingColumns=True),
        ["table_name", "due_type", "day"],
        succeeded_at="min(occurred_at)",
    )
    window_spec = "PARTITION BY table_name, due_type ORDER BY day DESC"
    return (
        daily_status.selectExpr(
            "*", f"min(succeeded_at) OVER ({window_spec}) AS next_success_at"
        )
        .where("succeeded_at IS NULL")
        .selectExpr("table_name", "day AS due_day", "due_type", "next_success_at")
    )


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the run log against the daily schedule."""
    return find_missed_runs(read_table(spark, data_dir, "sync_runs"))


def find_abnormal_runs(
    events: DataFrame, lookback: int = 14, min_runs: int = 3, factor: float = 2.0
) -> DataFrame:
    """Find successful runs whose fetched row count is over ``factor`` times above or below the trailing median."""
    successes = events.where("event = 'success' AND rows_fetched IS NOT NULL").select(
        *_RUN_KEYS, "run_type", "rows_fetched", "rows_soft_deleted"
    )
    with_prior_counts = SkewSafeWindow.of(successes, *_SERIES_KEYS).scan(
        successes,
        ["run_id"],
        distinct=True,
        before=collect_preceding("double(rows_fetched)", lookback),
    )
    middle_sum_sql = "sort_array(before)[(size(before) - 1) DIV 2] + sort_array(before)[size(before) DIV 2]"
    classified = with_prior_counts.where(f"size(before) >= {min_runs}").selectExpr(
        *successes.columns,
        f"({middle_sum_sql}) / 2 AS usual_fetched",
        f"""CASE
                WHEN rows_fetched < usual_fetched / {factor} THEN 'low'
                WHEN rows_fetched > usual_fetched * {factor} THEN 'high'
            END AS direction""",
    )
    return classified.where("direction IS NOT NULL")


def detect_abnormal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs with anomalous row counts, which indicate a silently truncated or duplicated scan."""
    return find_abnormal_runs(read_table(spark, data_dir, "sync_runs"))
