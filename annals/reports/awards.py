"""A single typed table of the current awards in all four registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.entities import CALLS, GRANTS, PARTY_GRANTS, SMALL_AID, STATE_AID, Entity
from annals.operators.groups import first_per_group
from annals.operators.joins import lookup_join
from annals.operators.versions import union_with_label
from annals.plans import entity_syncs
from annals.plans.sync import run_in_parallel
from annals.reports.views import get_latest_calls_by_code, grant_fields
from annals.schemas import SCHEMAS
from annals.session import create_small_df, working_scope
from annals.sinks.table import TableNotFoundError, Table
from annals.sinks.target import Target, is_target

REGISTERS = (GRANTS, STATE_AID, SMALL_AID, PARTY_GRANTS)

# Maps each award column to its source expression when small aid is stored in typed columns.
_AWARD_COLUMNS = {
    "call_code": "numero_convocatoria",
    "person_id": "id_persona",
    "beneficiary": "beneficiario",
    "award_date": "fecha_concesion",
    "instrument": "instrumento",
    "amount": "CAST(NULL AS decimal(18,2))",
    "aid_equivalent": "ayuda_equivalente",
}

_SYNC_JOBS = (
    entity_syncs.sync_grants_window,
    entity_syncs.sync_state_aid_pages,
    entity_syncs.sync_minimis_typed,
    entity_syncs.sync_party_grants,
    entity_syncs.sync_call_details,
)


def _read_register(target: Target, entity: Entity) -> DataFrame:
    history = target.history(entity.name)
    current = history.current()
    if "payload" in current.columns:
        return history.latest(**grant_fields(*_AWARD_COLUMNS)).select(
            "natural_key", *_AWARD_COLUMNS
        )
    latest = first_per_group(current, ["natural_key"], "valid_from DESC, row_hash DESC")
    return latest.selectExpr(
        "natural_key", *(f"{expr} AS {name}" for name, expr in _AWARD_COLUMNS.items())
    )


def read_current_awards(target: Target) -> DataFrame:
    """Return the current awards in a target's ``REGISTERS``, enriched with their call's purpose and government level.

    Registers that have never been synced are skipped. If calls have not been synced, ``has_call`` is always false.
    """
    synced_tables = target.table_names()
    registers = {
        entity.name: _read_register(target, entity)
        for entity in REGISTERS
        if entity.name in synced_tables
    }
    if not registers:
        raise TableNotFoundError(f"{target.location} holds none of the registers")
    empty_calls = create_small_df(target.spark, [], SCHEMAS["call_history"])
    call_details = (
        target.history(CALLS.name).current()
        if CALLS.name in synced_tables
        else empty_calls
    )
    calls = get_latest_calls_by_code(
        call_details, "purpose", "agency_level"
    ).selectExpr(
        "call_code", "true AS has_call", "purpose AS call_purpose", "agency_level"
    )
    return lookup_join(
        union_with_label(registers, "register"), calls, ["call_code"]
    ).fillna({"has_call": False})


def publish_awards(target: Target) -> DataFrame:
    """Atomically overwrite the target's ``reports/awards`` table, partitioned by register, and return it."""
    table = Table(target.spark, f"{target.location}/reports/awards", part="register")
    with working_scope(target.spark):
        table.replace(read_current_awards(target))
    return table.read()


def publish_award_table(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the current awards table for analysts from a target's histories, regardless of how they were loaded.

    Uses ``target_dir`` if given, or ``data_dir`` if it is a target. Otherwise, a new target is synced first.
    """
    if target_dir or is_target(spark, data_dir):
        return publish_awards(Target.existing(spark, target_dir or data_dir))
    target = Target.open(spark)
    run_in_parallel(
        spark, lambda job: job(spark, data_dir, target.location), _SYNC_JOBS
    )
    return publish_awards(target)
