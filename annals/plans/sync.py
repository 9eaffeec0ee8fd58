"""Apply runs to a target and record them in the run log.

A run goes through these steps, in this order:

1. ``started`` is logged.
2. Its extract is staged and validated. If validation fails, the run logs ``failed`` and ends.
3. The reconciled rows and the rejected records are written, but are not yet visible to readers.
4. A single commit publishes the new history, with a receipt listing the runs it contains.
5. The rejected records are published, ``success`` is logged and the table's run marker is advanced.

An interruption before step 4 leaves the history unchanged. After an interruption between 4 and 5, the next sync
finalizes the runs from the receipt. Either way it is safe to resubmit the same runs: those that succeeded or
were rejected are skipped, and the others are retried under a new attempt id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import asdict
from datetime import UTC, datetime
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from annals.entities import Entity
from annals.functions.dates import from_micros, to_micros
from annals.operators.reconcile import MAX_RUNS_PER_PASS, empty_history
from annals.plans.batch import Batch
from annals.plans.merge import PreparedMerge, prepare_merge
from annals.plans.policies import resolve_entity
from annals.runs import Counters, RunOutcome, Run
from annals.session import working_scope
from annals.sinks.table import StagedWrite
from annals.sinks.target import Target
from annals.sources.tables import LandingZone

# Maximum number of entities with concurrent Spark jobs. Most are far too small to saturate a cluster alone.
MAX_PARALLEL_ENTITIES = 12

STALE_RUN_MESSAGE = "a later run has already been applied"


@contextmanager
def logged(
    target: Target, runs: Sequence[Run], fresh_ids: bool = False
) -> Iterator[list[Run]]:
    """Log the start of an attempt for each run, and its failure if the block raises."""
    attempts = [target.log.started(run, fresh_ids) for run in runs]
    try:
        yield attempts
    except Exception as exc:
        for attempt in attempts:
            target.log.failed(attempt, f"{type(exc).__name__}: {exc}")
        raise


def apply_batch(
    target: Target,
    batch: Batch,
    merge_future: Future[PreparedMerge | None] | None = None,
) -> list[RunOutcome]:
    """Apply the runs of a batch in one commit. A run with an invalid extract fails and changes nothing.

    Any other error, such as a full disk, is logged as a failure of all the batch's runs and re-raised.

    Args:
        merge_future: The batch's ``prepare_merge`` call, if already submitted. Its exceptions are handled as above.
    """
    history = target.history(batch.entity.name)
    with logged(target, batch.runs) as attempts:
        merge = merge_future.result() if merge_future else prepare_merge(history, batch)
        for attempt in attempts:
            if error := batch.error(attempt):
                target.log.refused(attempt, error)
        if merge:
            commit(
                target,
                batch,
                merge,
                [attempt for attempt in attempts if attempt in merge.counters],
            )
        elif not history.head().number:
            history.append(empty_history(batch.records()))
    finalize_latest_runs(target, batch.entity)
    return [
        RunOutcome(attempt, merge and merge.counters.get(attempt), batch.error(attempt))
        for attempt in attempts
    ]


def commit(
    target: Target, batch: Batch, merge: PreparedMerge, attempts: Sequence[Run]
) -> None:
    """Publish a prepared merge, with a receipt of its run attempts for ``finalize_latest_runs``."""
    # Attempt ids derived from the current time can be close together, so their error ids must be reserved.
    first_error_ids = [
        (
            target.errors.reserve(run.run_id, batch.tally(run).skipped)
            if run.attempt_id
            else run.run_id
        )
        for run in attempts
    ]
    with working_scope(target.spark):
        rejects = batch.rejects([run.run_id for run in attempts], first_error_ids)
        staged_rejects = (
            None if rejects is None else asdict(target.errors.write(rejects))
        )
    runs = [
        (r.extract_id, r.run_type, to_micros(r.run_ts), r.attempt_id, merge.counters[r])
        for r in attempts
    ]
    metadata = {
        "receipt": {"runs": runs, "rejects": staged_rejects},
        "policy": batch.entity.rules.policy(),
    }
    history = target.history(batch.entity.name)
    history.publish(
        merge.draft,
        merge.base,
        merge.replacing,
        merge.rows_per_key,
        merge.vouching,
        **metadata,
    )


def finalize_latest_runs(target: Target, entity: Entity) -> datetime | None:
    """Complete any pending post-commit steps for a history's latest runs, and return the last run's timestamp."""
    receipt = target.history(entity.name).head().note.get("receipt")
    if receipt is None:
        return None
    counters_by_run = {
        Run(
            extract_id,
            entity.name,
            run_type,
            from_micros(run_micros),
            attempt_id=attempt_id,
        ): Counters(*counts)
        for extract_id, run_type, run_micros, attempt_id, counts in receipt["runs"]
    }
    *_, last_run = counters_by_run
    if target.log.marked_run(entity.name) != last_run.run_id:
        if receipt["rejects"]:
            target.errors.publish(StagedWrite(**receipt["rejects"]))
        for run, counters in counters_by_run.items():
            target.log.succeeded(run, counters)
        target.log.mark(entity.name, datetime.now(UTC), last_run.run_id)
    return last_run.run_ts


def split_finished(
    target: Target, entity: Entity, runs: Sequence[Run]
) -> tuple[list[RunOutcome], list[Run]]:
    """Return the outcomes of finished runs, and the runs that are still pending.

    Runs must be applied in timestamp order, so a stale run, superseded by a later one, is reported as failed.
    """
    high_watermark = finalize_latest_runs(target, entity)
    outcomes = {run: target.log.verdict(run) for run in runs}
    pending = [
        run
        for run, outcome in outcomes.items()
        if not outcome and not (high_watermark and run.run_ts <= high_watermark)
    ]
    return [
        outcomes[run] or RunOutcome(run, error=STALE_RUN_MESSAGE)
        for run in runs
        if run not in pending
    ], pending


def log_if_stale(target: Target, outcome: RunOutcome) -> RunOutcome:
    """Log the failure of a stale run, unless it is already logged."""
    if outcome.error == STALE_RUN_MESSAGE and not target.log.verdict(outcome.run):
        target.log.refused(target.log.started(outcome.run), STALE_RUN_MESSAGE)
    return outcome


def sync(
    target: Target,
    landing: LandingZone,
    entity: Entity,
    runs: Sequence[Run],
    commit_per_run: bool = False,
) -> list[RunOutcome]:
    """Bring an entity's history up to date with landed runs, given oldest first.

    By default the pending runs are applied in one pass and one commit, with the same result as applying
    them sequentially. With ``commit_per_run`` each gets its own commit, so an interruption loses only
    the run in progress; this suits the long-running chunks of a backfill.
    """
    entity = resolve_entity(target, landing.delivered(entity))
    finished, pending = split_finished(target, entity, runs)
    outcomes = [log_if_stale(target, outcome) for outcome in finished]
    # With no pending runs, apply one empty batch so that the table is still created.
    for batch_runs in list(
        batched(pending, 1 if commit_per_run else MAX_RUNS_PER_PASS)
    ) or [()]:
        with Batch.landed(landing, entity, batch_runs) as batch:
            outcomes += apply_batch(target, batch)
    return sorted(outcomes, key=lambda outcome: outcome.run.run_ts)


def sync_all(
    target: Target,
    landing: LandingZone,
    entities: Iterable[Entity],
    runs: Sequence[Run],
    commit_per_run: bool = False,
) -> list[RunOutcome]:
    """Run ``sync`` for several entities in parallel, passing each the runs that belong to it."""

    def sync_entity(entity: Entity) -> list[RunOutcome]:
        return sync(
            target,
            landing,
            entity,
            [run for run in runs if run.entity == entity.name],
            commit_per_run,
        )

    outcomes = [
        outcome
        for results in run_in_parallel(target.spark, sync_entity, entities)
        for outcome in results
    ]
    return sorted(outcomes, key=lambda outcome: outcome.run.run_ts)


@contextmanager
def under_way[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> Iterator[list[Future[R]]]:
    """Submit independent Spark jobs to a thread pool and yield their futures. Unstarted jobs are cancelled on exit."""
    with ThreadPoolExecutor(MAX_PARALLEL_ENTITIES) as pool:
        try:
            yield [
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(job), item
                )
                for item in items
            ]
        finally:
            pool.shutdown(cancel_futures=True)


def run_in_parallel[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` on each item in parallel and return the results. An exception cancels any unstarted jobs."""
    with under_way(spark, job, items) as futures:
        return [future.result() for future in futures]
