"""Stage and validate an entity's extracts before modifying its history."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from annals.entities import Entity
from annals.functions.columns import bigint_array_sql
from annals.operators.groups import SkewSafeWindow, row_number
from annals.operators.reconcile import UNREAD, SyncRun
from annals.runs import Counters, Run
from annals.session import page_read_settings
from annals.sinks.files import scratch_folder
from annals.sources.base import REJECTED
from annals.sources.details import DetailSource
from annals.sources.pages import PaginatedSource
from annals.sources.tables import LandingZone


class ExtractStats(NamedTuple):
    """Counts of an extract's valid, rejected and faulty rows, with one example fault."""

    fetched: int
    skipped: int
    faults: int
    example: str


class Batch(ExitStack):
    """The staged records of one or more consecutive runs of an entity.

    Records are fingerprinted once, on first use, and written to a Parquet staging table in the shared working
    folder. Later steps read only the columns they need, and losing an executor does not trigger
    recomputation. The table is deleted when the ``with`` block exits.
    """

    def __init__(
        self, entity: Entity, runs: Sequence[Run], stage: Callable[[], DataFrame]
    ) -> None:
        super().__init__()
        if len({run.extract_id for run in runs}) < len(runs):
            raise ValueError("a batch can hold an extract only once")
        self.entity = entity
        self.runs = runs
        self._stage = stage

    @classmethod
    def landed(cls, landing: LandingZone, entity: Entity, runs: Sequence[Run]) -> Batch:
        """Create a batch from landed extracts. Records from failed fetches are never read."""
        fetched_runs = [run for run in runs if run.fetch_error is None]
        return cls(
            entity,
            runs,
            lambda: entity.source.stage(
                lambda name: landing.rows(name, fetched_runs), entity.rules
            ),
        )

    @cached_property
    def _staged(self) -> tuple[DataFrame, dict[Run, ExtractStats]]:
        """The staged rows, with their run index in ``place``, and the per-run stats collected during the write."""
        run_index_sql = f"array_position({bigint_array_sql(run.extract_id for run in self.runs)}, extract_id) - 1"
        df = self._stage().selectExpr(
            "* EXCEPT (extract_id)", f"{run_index_sql} AS place"
        )
        stats_exprs = [
            _extract_stats_sql(f"place = {run_index}")
            for run_index in range(len(self.runs))
        ]
        observation = Observation()
        folder = self.enter_context(scratch_folder(df.sparkSession, "staged"))
        with (
            page_read_settings(df.sparkSession)
            if isinstance(self.entity.source, PaginatedSource)
            else nullcontext()
        ):
            df.observe(
                observation,
                F.expr(f"to_json(array({', '.join(stats_exprs)})) AS tallies"),
            ).write.parquet(folder)
        run_stats = [
            ExtractStats(**stats) for stats in json.loads(observation.get["tallies"])
        ]
        return df.sparkSession.read.schema(df.schema).parquet(folder), dict(
            zip(self.runs, run_stats, strict=True)
        )

    def tally(self, run: Run) -> ExtractStats:
        return self._staged[1][run]

    def error(self, run: Run) -> str | None:
        """Return the reason a run must fail, or ``None`` if its extract is valid."""
        if run.fetch_error is not None:
            return f"the fetch broke off: {run.fetch_error}"
        stats = self.tally(run)
        return (
            f"extract {run.extract_id} has {stats.faults} faults, such as {stats.example}"
            if stats.faults
            else None
        )

    @cached_property
    def sound_runs(self) -> list[Run]:
        return [run for run in self.runs if self.error(run) is None]

    def sightings(self, only_vouching: bool = False) -> list[SyncRun]:
        """Return a ``SyncRun`` for each valid run.

        With ``only_vouching``, return only runs that saw every row that remains current in their scope.
        This holds for any scoped run that protects no keys from deletion.
        """
        protects_rejects = (
            isinstance(self.entity.source, DetailSource)
            and self.entity.source.protect_rejects
        )
        sync_runs = {run: self.entity.sighting(run) for run in self.sound_runs}
        if not only_vouching:
            return list(sync_runs.values())
        return [
            sync_run
            for run, sync_run in sync_runs.items()
            if sync_run.scope and not (protects_rejects and self.tally(run).skipped)
        ]

    def counters(self, change_counts: Sequence[Sequence[int]]) -> dict[Run, Counters]:
        """Build the counters for each valid run from its extract stats and reconciliation ``change_counts``."""
        return {
            run: Counters(self.tally(run).fetched, *counts, self.tally(run).skipped)
            for run, counts in zip(self.sound_runs, change_counts, strict=True)
        }

    def _of_sound_runs(self) -> DataFrame:
        run_no = f"int(array_position({bigint_array_sql(map(self.runs.index, self.sound_runs))}, place)) - 1"
        return (
            self._staged[0]
            .selectExpr("* EXCEPT (place)", f"{run_no} AS run_no")
            .where("run_no >= 0")
        )

    def records(self) -> DataFrame:
        """Return the records of the valid runs in the format ``reconcile`` expects.

        A rejected record with a key protects that key from deletion, but any valid record from the same run takes precedence.
        """
        return (
            self._of_sound_runs()
            .selectExpr(
                "* EXCEPT (row_hash, arrival)",
                f"coalesce(row_hash, '{UNREAD}') AS row_hash",
                "struct(problem IS NULL, arrival) AS arrival",
            )
            .drop("problem", "reject")
        )

    def rejects(
        self, run_ids: Sequence[int], first_error_ids: Sequence[int]
    ) -> DataFrame | None:
        """Return the rejected responses of the valid runs as error log rows, or ``None`` if there are none.

        For each valid run, ``run_ids`` gives the id it is logged under and ``first_error_ids`` the id of its first error.
        """
        max_rejects = max(
            (self.tally(run).skipped for run in self.sound_runs), default=0
        )
        if not max_rejects:
            return None
        rejected_df = self._of_sound_runs().where(f"problem = '{REJECTED}'")
        numbered_df = SkewSafeWindow.of(
            rejected_df, "run_no", at_most=max_rejects
        ).scan(rejected_df, ["arrival"], place=row_number())
        return numbered_df.selectExpr(
            f"{bigint_array_sql(first_error_ids)}[run_no] + place - 1 AS error_id",
            f"{bigint_array_sql(run_ids)}[run_no] AS run_id",
            f"'{self.entity.name}' AS table_name",
            f"'{self.entity.name} ' || reject.context AS context",
            "reject.content",
            "current_timestamp() AS occurred_at",
        )


def _extract_stats_sql(run_filter: str) -> str:
    is_fault = f"{run_filter} AND problem <> '{REJECTED}'"
    return f"""named_struct(
        'fetched', count_if({run_filter} AND problem IS NULL),
        'skipped', count_if({run_filter} AND problem = '{REJECTED}'),
        'faults', count_if({is_fault}),
        'example', coalesce(min(if({is_fault}, problem, NULL)), ''))"""
