"""Tests for the analyst-facing award table published from a sync target."""

import pytest

from annals.cli import main
from annals.entities import SMALL_AID
from annals.plans.entity_syncs import sync_minimis_typed
from annals.plans.maintenance import migrate_small_aid
from annals.reports.awards import publish_award_table
from annals.sinks.table import TableNotFoundError
from tests.brute_force import basics as b
from tests.brute_force import syncs
from tests.helpers import assert_same_rows


def reference_awards(tables):
    simulator = syncs.SyncSimulator(
        tables,
        concesiones_busqueda=tables.grant_history,
        convocatorias=tables.call_history,
    )
    for entity in b.INCREMENTAL_ENTITIES:
        simulator.rows(
            entity,
            lambda extract: extract.entity not in (b.GRANTS, b.CALLS)
            or not syncs.is_backfill(extract),
        )
    details = [
        b.parse_json_fields(row.payload)
        for row in sorted(b.current(simulator.histories[b.CALLS]), key=b.age)
    ]
    calls_by_code = {}
    for call in details:
        if (code := b.as_text(call.get("codigoConvocatoria"))) is not None:
            level = b.as_object(call.get("organo")).get("nivel1")
            calls_by_code[code] = (
                True,
                b.as_text(call.get("descripcionFinalidad")),
                b.as_text(level),
            )
    columns = [
        ("numeroConvocatoria", b.as_text, "numero_convocatoria"),
        ("idPersona", b.as_id, "id_persona"),
        ("beneficiario", b.as_text, "beneficiario"),
        ("fechaConcesion", b.as_date, "fecha_concesion"),
        ("instrumento", b.as_text, "instrumento"),
        ("importe", b.as_money, "none"),
        ("ayudaEquivalente", b.as_money, "ayuda_equivalente"),
    ]
    for register in b.INCREMENTAL_ENTITIES[:4]:
        for row in b.current(simulator.histories[register]):
            if register == SMALL_AID.name:
                values = [
                    getattr(row.payload, typed_column, None)
                    for *_, typed_column in columns
                ]
            else:
                values = [
                    parse(b.parse_json_fields(row.payload).get(field))
                    for field, parse, _ in columns
                ]
            yield register, row.natural_key, *values, *calls_by_code.get(
                values[0], (False, None, None)
            )


def test_publish_award_table_matches_brute_force_and_is_idempotent(spark, tables):
    expected = list(reference_awards(tables))
    published_df = publish_award_table(spark, tables.folder)
    assert_same_rows(published_df, expected)
    location = published_df.inputFiles()[0].partition("/reports/")[0]
    assert_same_rows(
        publish_award_table(spark, "nothing has landed here", location), expected
    )


def test_publish_award_table_supports_partially_populated_target(spark, sample, target):
    with pytest.raises(TableNotFoundError):
        publish_award_table(spark, sample.folder, target.location)
    sync_minimis_typed(spark, sample.folder, target.location)
    migrate_small_aid(spark, target.location)
    assert (
        main(["run", "reports.awards.publish_award_table", "--data", target.location])
        == 0
    )
    expected = [
        (*row[:-3], False, None, None)
        for row in reference_awards(sample)
        if row[0] == SMALL_AID.name
    ]
    assert_same_rows(publish_award_table(spark, target.location), expected)
