"""Jobs that sync landed extracts into a target and return the stored result, one per entity type.

Every job reads the tables in ``data_dir``. ``target_dir`` is the target to update; if omitted,
a new target is created under the session's shared working folder. If new extracts are older than those the
target has already applied, the job logs them as failed, applies the rest, and raises ``StaleRunsError``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from annals import entities
from annals.entities import Entity
from annals.functions.fields import identifier, money, text, with_fields
from annals.functions.redaction import Redaction
from annals.operators.reconcile import METADATA_COLUMNS
from annals.operators.versions import union_with_label
from annals.plans.sync import STALE_RUN_MESSAGE, sync_all
from annals.runs import BACKFILL, Run
from annals.sinks.target import Target
from annals.sources.tables import LandingZone

# Fields that the source rewrites even when the grant has not changed.
NOISY_GRANT_FIELDS = ("urlBR", "observaciones")

# Redacts the grant beneficiary. The secret is public and only intended for testing the policy.
TEST_REDACTION = Redaction(
    drop=("urlBR",),
    blank=("idPersona",),
    pseudonymize=("beneficiario",),
    secret="mirror-test-secret",
)


class StaleRunsError(RuntimeError):
    """Some extracts are older than those the target has already applied and have been logged as failed."""


def _apply_pending_runs(
    target: Target,
    landing: LandingZone,
    selected_entities: Sequence[Entity],
    runs: list[Run],
    one_by_one: bool,
) -> None:
    """Apply runs with no logged outcome. Raise on stale runs so an incomplete history is not treated as up to date."""
    outcomes = sync_all(
        target,
        landing,
        selected_entities,
        [run for run in runs if not target.log.verdict(run)],
        one_by_one,
    )
    if stale_extract_ids := [
        outcome.run.extract_id
        for outcome in outcomes
        if outcome.error == STALE_RUN_MESSAGE
    ]:
        raise StaleRunsError(
            f"extracts {stale_extract_ids} were not applied, since {STALE_RUN_MESSAGE}; fetch them anew"
        )


def bootstrap_history(target: Target, entity: Entity, seed_df: DataFrame) -> None:
    """Initialize an entity's table from an external history, unless the target already has one."""
    history = target.history(entity.name)
    if not history.head().number:
        history.replace(seed_df)


def _sync_target(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    *selected_entities: Entity,
) -> Target:
    landing = LandingZone(spark, data_dir)
    target = Target.open(spark, target_dir)
    _apply_pending_runs(
        target,
        landing,
        selected_entities,
        landing.runs(*(entity.name for entity in selected_entities)),
        one_by_one=False,
    )
    return target


def _sync_and_read_history(
    spark: SparkSession, data_dir: str, target_dir: str | None, entity: Entity
) -> DataFrame:
    return _sync_target(spark, data_dir, target_dir, entity).history(entity.name).read()


def _sync_and_read_histories(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    selected_entities: Sequence[Entity],
) -> DataFrame:
    target = _sync_target(spark, data_dir, target_dir, *selected_entities)
    return union_with_label(
        {
            entity.name: target.history(entity.name).read()
            for entity in selected_entities
        }
    )


def _sync_onto_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    entity: Entity,
    seed_table: str,
    backfill: bool,
) -> DataFrame:
    """Apply either the backfill runs (one at a time) or the window runs to a stored history."""
    landing = LandingZone(spark, data_dir)
    target = Target.open(spark, target_dir)
    bootstrap_history(target, entity, landing.table(seed_table))
    runs = [
        run
        for run in landing.runs(entity.name)
        if (run.run_type == BACKFILL) == backfill
    ]
    _apply_pending_runs(target, landing, [entity], runs, one_by_one=backfill)
    return target.history(entity.name).read()


def sync_grants_window(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored grant history from the rolling-window extracts.

    Detects updates and late-arriving records regardless of their date, and deletions within each window.
    """
    return _sync_onto_history(
        spark, data_dir, target_dir, entities.GRANTS, "grant_history", backfill=False
    )


def backfill_grants_by_year(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the stored grant history, committing each year separately.

    This catches corrections and withdrawals too old for any rolling window to cover.
    """
    return _sync_onto_history(
        spark, data_dir, target_dir, entities.GRANTS, "grant_history", backfill=True
    )


def sync_call_details(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored call history with the details of the calls listed in each window.

    Malformed responses go to the error log, and their calls are treated as missing.
    """
    return _sync_onto_history(
        spark, data_dir, target_dir, entities.CALLS, "call_history", backfill=False
    )


def sync_details_protecting_rejects(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync call details without treating a malformed response as a deletion."""
    calls_entity = replace(
        entities.CALLS, source=replace(entities.CALLS.source, protect_rejects=True)
    )
    return _sync_and_read_history(spark, data_dir, target_dir, calls_entity)


def sync_state_aid_pages(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync state aid directly from raw result pages, rejecting any extract with missing pages."""
    return _sync_and_read_history(spark, data_dir, target_dir, entities.STATE_AID)


def sync_minimis_typed(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync small-aid awards, which land as typed columns.

    The table stores all source columns, or full JSON records if it already has any. The result shows beneficiaries and amounts.
    """
    output_fields = {
        "id_persona": identifier("idPersona"),
        "beneficiario": text("beneficiario"),
        "ayuda_equivalente": money("ayudaEquivalente"),
    }
    history_df = _sync_and_read_history(spark, data_dir, target_dir, entities.SMALL_AID)
    if "payload" in history_df.columns:
        history_df = with_fields(history_df, "payload", **output_fields)
    return history_df.select(*METADATA_COLUMNS, *output_fields)


def sync_party_grants(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync grants to political groups using upserts only, since deletions cannot be detected."""
    return _sync_and_read_history(spark, data_dir, target_dir, entities.PARTY_GRANTS)


def sync_call_listing(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync the call listing into its own table, independently of the expensive detail lookups."""
    return _sync_and_read_history(spark, data_dir, target_dir, entities.CALL_LISTING)


def sync_sanctions(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the sanctions list. It has no id, so deduplicate on a three-field composite key, keeping the last record."""
    return _sync_and_read_history(spark, data_dir, target_dir, entities.SANCTIONS)


def sync_large_beneficiaries(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the yearly totals of large beneficiaries, for the years that each run found valid."""
    return _sync_and_read_history(
        spark, data_dir, target_dir, entities.LARGE_BENEFICIARIES
    )


def sync_catalogs(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the ten plain catalogs against their full extracts. Each tree is stored as a single record."""
    return _sync_and_read_histories(
        spark, data_dir, target_dir, entities.PLAIN_CATALOGS
    )


def sync_swept_catalogs(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the catalogs that are fetched once per parameter value, combining all values for each catalog."""
    return _sync_and_read_histories(
        spark, data_dir, target_dir, entities.SWEPT_CATALOGS
    )


def sync_plan_details(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile the two strategic plan detail tables, tagging each response with the requested id."""
    return _sync_and_read_histories(spark, data_dir, target_dir, entities.PLAN_DETAILS)


def sync_ignoring_fields(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    ignored_fields: Sequence[str] = NOISY_GRANT_FIELDS,
) -> DataFrame:
    """Sync grants, excluding ``ignored_fields`` from change detection. Each version keeps their first-seen values."""
    return _sync_and_read_history(
        spark,
        data_dir,
        target_dir,
        entities.GRANTS.with_rules(ignored_fields=tuple(ignored_fields)),
    )


def sync_grants_redacted(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    redaction: Redaction = TEST_REDACTION,
) -> DataFrame:
    """Redact grants before syncing them, so the target never stores a beneficiary's identity.

    The result includes each version's ``pseudonym``, so grants can still be grouped by beneficiary.
    """
    if target_dir and redaction.secret == TEST_REDACTION.secret:
        raise ValueError("a lasting target needs a redaction with a secret of its own")
    history_df = _sync_and_read_history(
        spark, data_dir, target_dir, entities.GRANTS.with_rules(redaction=redaction)
    )
    return with_fields(history_df, "payload", pseudonym=text("beneficiario"))


def write_run_log(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync all grant extracts and return the resulting run event log."""
    return _sync_target(spark, data_dir, target_dir, entities.GRANTS).log.events()


def write_error_log(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sync the entities that are looked up by key and return their rejected responses."""
    errors_df = _sync_target(
        spark, data_dir, target_dir, *entities.DETAIL_ENTITIES
    ).errors.read()
    return errors_df.select("run_id", "error_id", "table_name", "context", "content")
