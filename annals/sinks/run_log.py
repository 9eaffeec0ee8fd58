"""A target's run event log, and the sync markers that record each table's last successful run.

Each event is its own single-line JSON file, written separately from the data. Events therefore survive a failure
that discards the run's data, entities can log concurrently, and logging an event is idempotent.

Each attempt at a run is logged under its own ID. The run's final outcome (``verdict``), either success or rejection
of its extract, is keyed by the run timestamp regardless of which attempt produced it.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import to_micros
from annals.operators.groups import first_per_group
from annals.runs import Counters, RunOutcome, Run
from annals.schemas import SCHEMAS
from annals.session import create_small_df
from annals.sinks.files import Folder, escape_file_name
from annals.sinks.table import Table

MARKER_SCHEMA = "table_name string, last_synced_at timestamp, last_run_id bigint"

_COUNTERS_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in Counters._fields)}>"

logger = logging.getLogger(__name__)


class RunLog:
    """An append-only log of ``started``, ``success`` and ``failed`` events."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._rebuilt_markers = Table(spark, f"{location}/rebuilt_state")
        self._last_id = 0
        self._id_lock = threading.Lock()

    def started(self, run: Run, force_new_id: bool = False) -> Run:
        """Log the start of an attempt and return the run with that attempt's ID.

        The first attempt uses the run timestamp as its ID unless ``force_new_id`` is set. Others use the current time.
        """
        attempt = replace(run, attempt_id=self._next_id() if force_new_id else None)
        while not self._append(attempt, "started"):
            attempt = replace(run, attempt_id=self._next_id())
        return attempt

    def failed(self, attempt: Run, error: str) -> None:
        """Log a retryable failure, unless the run already has a final outcome."""
        if not self.verdict(attempt):
            self._append(attempt, "failed", error=error)

    def refused(self, attempt: Run, error: str) -> None:
        """Log a non-retryable failure."""
        self._append(attempt, "failed", is_verdict=True, error=error)

    def succeeded(self, attempt: Run, counters: Counters) -> None:
        """Log the success of an attempt whose data has been committed."""
        self._append(
            attempt,
            "success",
            is_verdict=True,
            **counters.logged(),
            counters=counters._asdict(),
        )

    def verdict(self, run: Run) -> RunOutcome | None:
        """Return the run's final outcome, or ``None`` if it has none yet."""
        event = self._folder.read(_outcome_file(run))
        if event is None:
            return None
        return RunOutcome(
            run,
            Counters(**event["counters"]) if "counters" in event else None,
            event.get("error"),
        )

    def applied_extracts(
        self, extract_ids: Collection[int]
    ) -> dict[tuple[str, int], Counters]:
        """Return counters for the given extracts that were successfully applied, keyed by entity and extract ID."""
        success_df = self.attempts().where(
            (F.col("event") == "success") & F.col("extract_id").isin(*extract_ids)
        )
        return {
            (row.table_name, row.extract_id): Counters(*row.counters)
            for row in success_df.collect()
        }

    def mark(self, table_name: str, synced_at: datetime, run_id: int) -> None:
        """Upsert one table's sync marker."""
        marker = {
            "table_name": table_name,
            "last_synced_at": synced_at.isoformat(),
            "last_run_id": run_id,
        }
        self._folder.put(_marker_file(table_name), marker)

    def marked_run(self, table_name: str) -> int | None:
        marker = self._folder.read(_marker_file(table_name))
        return marker["last_run_id"] if marker else None

    def upsert_markers(self, markers_df: DataFrame) -> None:
        """Upsert sync markers in bulk, keeping the latest for each table."""
        self._rebuilt_markers.replace(
            _get_latest_markers(self.markers().unionByName(markers_df))
        )

    def markers(self) -> DataFrame:
        """Return the latest sync marker for each table that has had a successful run."""
        state_df = self._read("sync_state", MARKER_SCHEMA)
        rebuilt_head = self._rebuilt_markers.head()
        return (
            _get_latest_markers(
                state_df.unionByName(self._rebuilt_markers.read(rebuilt_head))
            )
            if rebuilt_head.number
            else state_df
        )

    def events(self) -> DataFrame:
        """Return all events, using the ``sync_runs`` schema."""
        return self._read("sync_runs", SCHEMAS["sync_runs"])

    def attempts(self) -> DataFrame:
        """Return all events with their ``extract_id`` and, for successes, the full ``counters``."""
        return self._read(
            "sync_runs",
            f"{SCHEMAS['sync_runs']}, extract_id bigint, counters {_COUNTERS_TYPE}",
        )

    def stream(self) -> DataFrame:
        """Return the event log as a streaming DataFrame."""
        return self._spark.readStream.schema(SCHEMAS["sync_runs"]).json(
            self._folder.path("sync_runs")
        )

    def _next_id(self) -> int:
        with self._id_lock:
            self._last_id = max(self._last_id + 1, to_micros(datetime.now(UTC)))
            return self._last_id

    def _append(
        self, run: Run, event: str, is_verdict: bool = False, **details
    ) -> bool:
        base_fields = {
            "run_id": run.run_id,
            "table_name": run.entity,
            "run_type": run.run_type,
            "event": event,
        }
        record = (
            base_fields
            | {
                "occurred_at": datetime.now(UTC).isoformat(),
                "extract_id": run.extract_id,
            }
            | details
        )
        path = (
            _outcome_file(run)
            if is_verdict
            else f"sync_runs/{run.run_id}-{escape_file_name(run.entity)}-{event}.json"
        )
        if is_new := self._folder.create(path, record):
            logger.info(
                "%s run %d (%s) %s %s",
                run.entity,
                run.run_id,
                run.run_type,
                event,
                details or "",
            )
        return is_new

    def _read(self, name: str, schema: str) -> DataFrame:
        if not self._folder.exists(name):
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).json(
            self._folder.path(name), mode="FAILFAST"
        )


def _get_latest_markers(markers_df: DataFrame) -> DataFrame:
    return first_per_group(
        markers_df, ["table_name"], "last_synced_at DESC, last_run_id DESC"
    )


def _outcome_file(run: Run) -> str:
    return (
        f"sync_runs/{to_micros(run.run_ts)}-{escape_file_name(run.entity)}-verdict.json"
    )


def _marker_file(table_name: str) -> str:
    return f"sync_state/{escape_file_name(table_name)}.json"
