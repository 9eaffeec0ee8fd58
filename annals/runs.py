"""Data models for runs and their outcomes. A run applies one extract of one entity."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from annals.functions.dates import to_micros
from annals.session import create_small_df

FULL = "full"
BACKFILL = "backfill"


@dataclass(frozen=True)
class Run:
    """One row of the ``extracts`` table.

    Attributes:
        run_type: ``full``, ``backfill`` or the name of a lookback window.
        run_ts: The timezone-aware timestamp used throughout the run. It must increase within an entity.
        window_start: First registration date that was fetched; ``None`` for a full run.
        window_end: Last registration date that was fetched.
        fetch_error: Set if the fetch was interrupted, leaving the extract incomplete.
        attempt_id: The id under which this attempt is logged, if not derived from ``run_ts``.
    """

    extract_id: int
    entity: str
    run_type: str
    run_ts: datetime
    window_start: date | None = None
    window_end: date | None = None
    fetch_error: str | None = None
    attempt_id: int | None = field(default=None, compare=False)

    @property
    def run_id(self) -> int:
        return self.attempt_id or to_micros(self.run_ts)


class Counters(NamedTuple):
    """Metrics for a successful run. ``fetched`` and ``skipped`` count records; the others count keys."""

    fetched: int = 0
    inserted: int = 0
    updated: int = 0
    touched: int = 0
    soft_deleted: int = 0
    skipped: int = 0

    def logged(self) -> dict[str, int]:
        """Return the counters keyed by run log column name. ``rows_inserted`` counts all new versions."""
        return {
            "rows_fetched": self.fetched,
            "rows_inserted": self.inserted + self.updated,
            "rows_soft_deleted": self.soft_deleted,
            "rows_skipped": self.skipped,
        }


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run: counters if it succeeded, or an error if it failed."""

    run: Run
    counters: Counters | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "failed" if self.counters is None else "success"


def outcomes_to_df(spark: SparkSession, outcomes: Iterable[RunOutcome]) -> DataFrame:
    """Return one row per run with its status and counters. Counters are null for failed runs."""
    counter_schema = ", ".join(f"{name} bigint" for name in Counters._fields)
    null_counters = [None] * len(Counters._fields)
    rows = [
        (
            o.run.extract_id,
            o.run.run_ts.date(),
            o.run.entity,
            o.run.run_type,
            o.status,
            *(o.counters or null_counters),
        )
        for o in outcomes
    ]
    return create_small_df(
        spark,
        rows,
        f"extract_id bigint, run_day date, entity string, run_type string, status string, {counter_schema}",
    )
