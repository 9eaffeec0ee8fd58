"""Version arbitrary DataFrames, for tables that are not among the register's entities."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.entities import Entity
from annals.functions import typed
from annals.functions.fingerprints import RecordRules, fingerprint
from annals.operators.groups import aggregate_by_keys
from annals.plans.batch import Batch
from annals.plans.policies import resolve_entity
from annals.plans.sync import apply_batch, log_if_stale, split_finished
from annals.runs import FULL, RunOutcome, Run
from annals.sinks.target import Target
from annals.sources.base import LandingReader, stage_records, append_faults
from annals.sources.records import stage_typed


@dataclass(frozen=True)
class _DataFrameSource:
    """A source that treats the caller's DataFrame as a landed table containing a single extract."""

    extract_id: int
    newest_by: str | None
    table: str = "rows"

    def stage(self, read_landed: LandingReader, rules: RecordRules) -> DataFrame:
        df = read_landed(self.table)
        extract_id = F.lit(self.extract_id).cast("bigint")
        # Break remaining ties by content hash so the resulting history is deterministic.
        order_column = typed.column(self.newest_by) if self.newest_by else F.lit(0)
        arrival = F.struct(order_column, F.xxhash64(F.to_json(F.struct("*"))))
        if set(df.columns) - {self.newest_by} == {"payload"}:
            payloads_df = df.select(
                "payload", extract_id.alias("extract_id"), arrival.alias("arrival")
            )
            staged_df = stage_records(
                payloads_df, fingerprint("payload", rules), "arrival"
            )
        else:
            staged_df = stage_typed(df, df.columns, rules, extract_id, arrival)
        if self.newest_by:
            return staged_df
        keys_df = aggregate_by_keys(
            staged_df,
            ["extract_id", "natural_key"],
            differ="min(row_hash) <> max(row_hash)",
        )
        return append_faults(
            staged_df,
            keys_df.where("differ AND natural_key IS NOT NULL"),
            "conflicting_key",
        )


def sync_frame(
    target: Target,
    run: Run,
    df: DataFrame,
    rules: RecordRules,
    newest_by: str | None = None,
) -> RunOutcome:
    """Apply a DataFrame as a single run to the history named ``run.entity``, with full run logging.

    Args:
        run: A ``full`` run closes every missing key. Other runs close missing keys whose registration date is
            within the run's window, and close none if there is no window or the rules define no date field.
        df: Either JSON strings in a single ``payload`` column, or arbitrary typed columns, including nested ones.
        newest_by: The column used to deduplicate each key, keeping the record with the highest value. If omitted,
            records that share a key must match, or the run fails. For typed rows, this column is included
            in change detection like any other, unless the rules ignore it.
    """
    source = _DataFrameSource(run.extract_id, newest_by)
    first_year = None if run.run_type == FULL else MINYEAR
    entity = resolve_entity(target, Entity(run.entity, source, rules, first_year))
    finished, pending = split_finished(target, entity, [run])
    if not pending:
        return log_if_stale(target, finished[0])
    with Batch(
        entity, pending, lambda: source.stage(lambda _: df, entity.rules)
    ) as batch:
        return apply_batch(target, batch)[0]
