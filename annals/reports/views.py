"""The current state of the register as typed, flat tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from annals.functions.dates import (
    REQUEST_DAYS,
    WINDOW_DAYS,
    date_sql,
    get_lookback_range,
    filter_date_range,
)
from annals.functions.fields import (
    Field,
    day,
    flag,
    identifier,
    money,
    text,
    text_array,
    with_fields,
)
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.versions import NEWEST_FIRST, get_current_rows
from annals.runs import BACKFILL
from annals.sources.tables import read_current, read_table

# Maps consumer-facing column names to source fields.
GRANT_FIELDS = {
    "grant_id": identifier("id"),
    "person_id": identifier("idPersona"),
    "call_code": text("numeroConvocatoria"),
    "beneficiary": text("beneficiario"),
    "instrument": text("instrumento"),
    "agency_level": text("nivel1"),
    "amount": money("importe"),
    "aid_equivalent": money("ayudaEquivalente"),
    "award_date": day("fechaConcesion"),
    "has_project": flag("tieneProyecto"),
}
CALL_FIELDS = {
    "call_code": text("codigoConvocatoria"),
    "title": text("descripcion"),
    "purpose": text("descripcionFinalidad"),
    "agency_level": text("organo.nivel1"),
    "budget": money("presupuestoTotal"),
    "is_open": flag("abierto"),
}

# Array fields of a call whose elements each have a description.
CALL_ATTRIBUTES = (
    "instrumentos",
    "tiposBeneficiarios",
    "sectores",
    "regiones",
    "fondos",
    "documentos",
)


def grant_fields(*names: str) -> dict[str, Field]:
    """Return the named ``GRANT_FIELDS`` as keyword arguments for ``with_fields``."""
    return {name: GRANT_FIELDS[name] for name in names}


def call_fields(*names: str) -> dict[str, Field]:
    """Return the named ``CALL_FIELDS`` as keyword arguments for ``with_fields``."""
    return {name: CALL_FIELDS[name] for name in names}


def total(amount: str) -> str:
    """Return a SQL expression for the exact sum of a monetary amount, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS decimal(38,2))"


def read_current_grants(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Return one row per current grant, with its ``natural_key`` and the named ``GRANT_FIELDS``."""
    grants = read_current(spark, data_dir, "grant_history", **grant_fields(*names))
    return grants.select("natural_key", *names)


def get_latest_calls_by_code(history: DataFrame, *names: str) -> DataFrame:
    """Return the latest current call for each non-null ``call_code``, with the named ``CALL_FIELDS``."""
    calls = with_fields(
        get_current_rows(history), "payload", **call_fields("call_code", *names)
    )
    return first_per_group(
        calls.where("call_code IS NOT NULL"), ["call_code"], NEWEST_FIRST
    )


def current_grants_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each grant as typed columns. Fields affected by schema drift are null."""
    grants = read_current(spark, data_dir, "grant_history", **GRANT_FIELDS)
    return grants.select("natural_key", "valid_from", *GRANT_FIELDS)


def current_call_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the current calls' array attributes (instruments, sectors, regions, etc.) for filtering and joining."""
    array_fields = {name: text_array(name, "descripcion") for name in CALL_ATTRIBUTES}
    calls = read_current(
        spark,
        data_dir,
        "call_history",
        **call_fields("agency_level", "budget"),
        **array_fields,
    )
    id_columns = ["natural_key", "agency_level", "budget"]
    elements = calls.unpivot(
        id_columns, list(array_fields), "array_name", "descriptions"
    ).selectExpr(*id_columns, "array_name", "explode(descriptions) AS description")
    element_counts = aggregate_by_keys(
        elements, elements.columns, occurrences="count(*)"
    )
    return element_counts.select(
        "natural_key",
        "array_name",
        "description",
        "occurrences",
        "agency_level",
        "budget",
    )


def find_keys_to_reverify(
    history: DataFrame, as_of: date, backfill_since: date
) -> DataFrame:
    """Return the current keys that each lookback window and a backfill cover on ``as_of``, with request date ranges."""
    start_dates = {name: get_lookback_range(name, as_of)[0] for name in WINDOW_DAYS} | {
        BACKFILL: backfill_since
    }
    stack_args = ", ".join(
        f"'{name}', {date_sql(start)}" for name, start in start_dates.items()
    )
    candidates = filter_date_range(
        history.where("is_current"),
        "reg_date",
        min(start_dates.values()),
        as_of - timedelta(1),
    )
    return (
        candidates.select("natural_key", "reg_date")
        .distinct()
        .selectExpr(
            "*", f"stack({len(start_dates)}, {stack_args}) AS (run_type, first_day)"
        )
        .where("reg_date >= first_day")
        .selectExpr(
            "run_type",
            "natural_key",
            "reg_date",
            f"reg_date - datediff(reg_date, first_day) % {REQUEST_DAYS} AS chunk_start",
            f"least(chunk_start + {REQUEST_DAYS}, {date_sql(as_of)}) AS chunk_upper_bound",
        )
    )


def lookback_slices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 4, 24),
    backfill_since: date = date(2020, 1, 1),
) -> DataFrame:
    """Select the stored grants that each lookback window, or an explicit range, would re-verify."""
    return find_keys_to_reverify(
        read_table(spark, data_dir, "grant_history"), as_of, backfill_since
    )
