"""Streaming job that monitors the run log for failures and timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.groups import aggregate_by_keys
from annals.session import cached, new_work_folder
from annals.sinks.table import Table
from annals.sources.tables import stream_table
from annals.streaming.runner import run_available_now, foreach_batch

_RUN_KEYS = ["table_name", "run_id"]


def monitor_runs(
    events: DataFrame, location: str, job_timeout: str = "6 hours"
) -> DataStreamWriter:
    """Maintain the ``alerts`` table of runs that failed or did not succeed within ``job_timeout``.

    Timeouts are measured against the maximum event time in the log. Any event can advance it, and a late event can
    clear an alert. Each micro-batch contains only updated runs, so the small ``watched`` table tracks the runs that
    have not succeeded on time, and alerts are recomputed from it.
    """
    alerts, watched = (
        Table(events.sparkSession, f"{location}/{name}")
        for name in ("alerts", "watched")
    )
    runs = aggregate_by_keys(
        events,
        _RUN_KEYS,
        started_at="min(if(event = 'started', occurred_at, NULL))",
        succeeded_at="min(if(event = 'success', occurred_at, NULL))",
        failure="min(if(event = 'failed', struct(occurred_at, error), NULL))",
        last_event="max(unix_micros(occurred_at))",
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        head = watched.head()
        with cached(
            batch.selectExpr("*", f"started_at + INTERVAL {job_timeout} AS deadline")
        ) as updated_runs:
            (max_event_time,) = updated_runs.selectExpr(
                f"greatest(max(last_event), {head.note.get('clock', 0)}L)"
            ).first()
            alert_candidates = updated_runs.where(
                "failure IS NOT NULL OR coalesce(succeeded_at > deadline, true)"
            )
            if head.number:
                alert_candidates = alert_candidates.unionByName(
                    watched.read(head).join(updated_runs, _RUN_KEYS, "left_anti")
                )
            watched.replace(alert_candidates, clock=max_event_time)
        active_alerts = watched.read().where(
            f"failure IS NOT NULL OR unix_micros(deadline) < {max_event_time}"
        )
        alerts.replace(
            active_alerts.selectExpr(
                *_RUN_KEYS,
                "if(failure IS NULL, 'timed_out', 'failed') AS alert",
                "started_at",
                "coalesce(failure.occurred_at, deadline) AS alert_at",
                "failure.error",
            )
        )

    return foreach_batch(runs, location, process_batch).outputMode("update")


def stream_run_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process all available run log events and return the active alerts."""
    location = location or new_work_folder(spark, "run-monitor")
    run_available_now(
        monitor_runs(stream_table(spark, data_dir, "sync_runs"), location)
    )
    return Table(spark, f"{location}/alerts").read()
