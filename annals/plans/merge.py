"""Reconcile a staged batch with a stored history while minimizing payload I/O.

Changes are classified using only keys, hashes and dates. Payloads are then read for new versions,
and copied in partitions where a row is closed. Updating an unchanged row's last-seen time requires no payload I/O.

Most entities are small catalogs, where stage scheduling takes longer than the work itself. They go through the same steps,
each in a single task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.operators.joins import to_single_partition, lookup_join
from annals.operators.reconcile import (
    OPENS_VERSION,
    SyncRun,
    count_changes,
    classify_changes,
    align_content_schema,
    last_covering_run_sql,
    build_new_versions,
    select_affected_rows,
    reconcile,
    extract_versions,
)
from annals.plans.batch import Batch
from annals.plans.policies import check_policy
from annals.runs import Counters, Run
from annals.session import is_small, materialize, working_scope
from annals.sinks.history import HistoryTable, current_parts, parts_with_touches
from annals.sinks.table import Commit, StagedWrite

_IS_SEEN_AGAIN = "change IS NULL AND is_current AND synced_at IS NOT NULL"

# A stored row must be rewritten if it is being closed, or if it was imported with a last-seen time later than the run.
_NEEDS_REWRITE = "change IS NULL AND (NOT is_current OR stored_at > synced_at)"

# Registration date as days since the epoch, with a sentinel value for NULL.
_REG_EPOCH_DAY = f"coalesce(unix_date(reg_date), {-(2**31)})"


@dataclass(frozen=True)
class PreparedMerge:
    """A batch that has been reconciled and written, but not yet published."""

    base: Commit
    draft: StagedWrite
    replacing: set[str]
    rows_per_key: int
    vouching: list[SyncRun]
    counters: dict[Run, Counters]


@dataclass(frozen=True)
class _ChangeSet:
    """The changes to write for a batch.

    Attributes:
        rows: The ``classify_changes`` rows that open a version, plus stored rows that need a rewrite or a last-seen update.
        counts: The result of ``count_changes`` over all rows.
        days: The distinct registration days of those stored rows. The number of calendar days bounds this list's size.
    """

    rows: DataFrame
    counts: list[list[int]]
    rewritten_parts: set[str]
    touched_parts: set[str]
    days: list[int]


def prepare_merge(history: HistoryTable, batch: Batch) -> PreparedMerge | None:
    """Reconcile a batch's valid runs, if any, with the history rows they can affect.

    Raises:
        PolicyConflictError: The batch's fingerprints cannot be compared with the stored ones.
    """
    if not batch.sound_runs:
        return None
    base_commit = history.head()
    check_policy(batch.entity, base_commit.note.get("policy"))
    records_df = (
        align_content_schema(batch.records(), StructType.fromJson(base_commit.schema))
        if base_commit.parts
        else batch.records()
    )
    sync_runs = batch.sightings()
    rows_per_key = history.rows_per_key(base_commit)

    if not current_parts(base_commit):
        staged_write, counts = _write_first_versions(history, records_df, sync_runs)
        return PreparedMerge(
            base_commit, staged_write, set(), rows_per_key, [], batch.counters(counts)
        )

    covering_runs = batch.sightings(only_vouching=True)
    with working_scope(history.spark):
        changes = _find_changes(
            history.spans(base_commit),
            records_df,
            sync_runs,
            covering_runs,
            rows_per_key,
        )
        staged_write = _write_changes(
            history, base_commit, changes, records_df, covering_runs, rows_per_key
        )
    return PreparedMerge(
        base_commit,
        staged_write,
        changes.rewritten_parts,
        rows_per_key,
        covering_runs,
        batch.counters(changes.counts),
    )


def _write_first_versions(
    history: HistoryTable, records_df: DataFrame, runs: Sequence[SyncRun]
) -> tuple[StagedWrite, list[list[int]]]:
    # Collect the counters in the write tasks. This saves a pass and, unlike in earlier stages, never double-counts.
    observation = Observation()
    if is_small(records_df):
        reconciled_df = reconcile(None, records_df.coalesce(1), runs)
    else:
        reconciled_df = history.by_part(reconcile(None, records_df, runs))
    staged_write = history.write(
        extract_versions(reconciled_df.observe(observation, count_changes(len(runs)))),
        arranged=True,
    )
    return staged_write, observation.get["change_counts"]


def _find_changes(
    spans_df: DataFrame,
    records_df: DataFrame,
    runs: Sequence[SyncRun],
    covering_runs: Sequence[SyncRun],
    rows_per_key: int,
) -> _ChangeSet:
    if use_single_task := is_small(spans_df, records_df):
        spans_df = spans_df.coalesce(1)
        records_df = records_df.coalesce(1)
    spans_df = select_affected_rows(
        spans_df, records_df, runs, one_task=use_single_task
    )
    needs_touch = f"{_IS_SEEN_AGAIN} AND synced_at IS DISTINCT FROM {last_covering_run_sql(covering_runs)}"
    observation = Observation()
    summary = F.struct(
        count_changes(len(runs)),
        F.expr(f"collect_set(if({_NEEDS_REWRITE}, part, NULL)) AS rewritten"),
        F.expr(f"collect_set(if({needs_touch}, part, NULL)) AS touched"),
        F.expr(
            f"collect_set(if({_NEEDS_REWRITE} OR {needs_touch}, {_REG_EPOCH_DAY}, NULL)) AS days"
        ),
    )
    classified_df = classify_changes(spans_df, records_df, runs, rows_per_key).observe(
        observation, F.to_json(summary).alias("summary")
    )
    changes_df = materialize(
        classified_df.where(f"{OPENS_VERSION} OR {_NEEDS_REWRITE} OR {needs_touch}"),
        "changes",
    )
    counts, rewritten_parts, touched_parts, days = json.loads(
        observation.get["summary"]
    ).values()
    return _ChangeSet(
        changes_df,
        counts,
        set(rewritten_parts),
        set(touched_parts) - set(rewritten_parts),
        days,
    )


def _write_changes(
    history: HistoryTable,
    base_commit: Commit,
    changes: _ChangeSet,
    records_df: DataFrame,
    covering_runs: Sequence[SyncRun],
    rows_per_key: int,
) -> StagedWrite:
    has_new_versions = any(
        inserted or updated for inserted, updated, *_ in changes.counts
    )
    if not (has_new_versions or changes.rewritten_parts or changes.touched_parts):
        return StagedWrite("", base_commit.schema, [])
    stored_df = history.read(base_commit, changes.rewritten_parts)
    changes_df = changes.rows
    passthrough_dfs = []
    # Joining the last-seen updates (touches) may shuffle, and a single task would have to sort every shuffle partition.
    is_plain_scan = changes.rewritten_parts.isdisjoint(parts_with_touches(base_commit))
    if use_single_task := is_plain_scan and is_small(stored_df, records_df, changes_df):
        stored_df = stored_df.coalesce(1)
        records_df = records_df.coalesce(1)
        changes_df = to_single_partition(changes_df)
    elif changes.rewritten_parts:
        # Rows from a partition's unaffected days go straight from the scan to the writer.
        has_changes = f"{_REG_EPOCH_DAY} IN ({', '.join(map(str, changes.days))})"
        last_seen = F.expr(
            f"coalesce({last_covering_run_sql(covering_runs)}, synced_at)"
        )
        passthrough_dfs.append(
            stored_df.where(f"NOT {has_changes}").withColumn("synced_at", last_seen)
        )
        stored_df = stored_df.where(has_changes)

    new_version_dfs = (
        [build_new_versions(changes_df.where(OPENS_VERSION), records_df)]
        if has_new_versions
        else []
    )
    merged_df = _union_all(
        [
            *new_version_dfs,
            (
                _update_stored_rows(stored_df, changes_df, covering_runs, rows_per_key)
                if changes.rewritten_parts
                else stored_df
            ),
        ]
    )
    if not use_single_task and (has_new_versions or changes.rewritten_parts):
        merged_df = _union_all([history.by_part(merged_df), *passthrough_dfs])
    output_df = history.placed(merged_df)
    if changes.touched_parts:
        touches_df = changes.rows.where(
            f"change IS NULL AND part IN ({', '.join(map(repr, changes.touched_parts))})"
        )
        output_df = _union_all([output_df, history.placed_touches(touches_df)])
    return history.write_placed(output_df.coalesce(1) if use_single_task else output_df)


def _update_stored_rows(
    stored_df: DataFrame,
    changes_df: DataFrame,
    covering_runs: Sequence[SyncRun],
    rows_per_key: int,
) -> DataFrame:
    """Apply the runs' updates to ``valid_to``, ``is_current`` and ``synced_at`` on the stored current rows."""
    join_keys = ["natural_key", "row_hash", "reg_date"]
    updates_df = changes_df.where("change IS NULL").selectExpr(
        *join_keys, "struct(valid_to, is_current, synced_at) AS _fate"
    )
    last_seen = (
        f"if(_fate IS NULL, {last_covering_run_sql(covering_runs)}, _fate.synced_at)"
    )
    update_exprs = {
        "valid_to": "_fate.valid_to",
        "is_current": "_fate.is_current",
        "synced_at": last_seen,
    }
    updated_columns = {
        name: F.expr(f"coalesce({expr}, {name})") for name, expr in update_exprs.items()
    }
    return (
        lookup_join(
            stored_df,
            updates_df if rows_per_key == 1 else updates_df.distinct(),
            join_keys,
        )
        .withColumns(updated_columns)
        .drop("_fate")
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
