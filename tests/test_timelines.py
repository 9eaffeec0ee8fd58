"""Scenario tests that check successive sync runs against manually calculated counters."""

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest

from annals import entities
from annals.functions.dates import get_lookback_range, utc_midnight
from annals.operators.reconcile import MAX_RUNS_PER_PASS
from annals.plans.sync import sync
from annals.runs import Counters
from annals.sources.tables import LandingZone
from tests.helpers import write_tables

TODAY = date(2025, 6, 1)
FETCHED_AT = utc_midnight(2025, 6, 1)


@pytest.fixture
def play(spark, target, tmp_path):
    """Provide a function that syncs one extract per (run type, rows by table) step and returns each run's counters."""

    def run_scenario(entity, *steps):
        tables = {"extracts": []}
        for extract_id, (run_type, rows_by_table) in enumerate(steps):
            window = (
                (None, None)
                if run_type == "full"
                else get_lookback_range(run_type, TODAY)
            )
            run_ts = FETCHED_AT + timedelta(hours=extract_id)
            tables["extracts"].append(
                (extract_id, entity.name, run_type, run_ts, *window, None)
            )
            for table_name, rows in rows_by_table.items():
                table_rows = tables.setdefault(table_name, [])
                table_rows += [
                    (record_id, extract_id, run_ts, *row)
                    for record_id, row in enumerate(rows, len(table_rows))
                ]
        landing = LandingZone(spark, write_tables(tmp_path / "landing", **tables))
        return [
            result.counters for result in sync(target, landing, entity, landing.runs())
        ]

    return run_scenario


def record(age, **more):
    """Build a record registered ``age`` days ago, with the key and date fields of all incremental entities."""
    keys = dict.fromkeys(
        ["id", "idConcesion", "numeroConvocatoria", "codigoConvocatoria"], str(age)
    )
    return (
        keys
        | dict.fromkeys(["fechaAlta", "fechaRecepcion"], str(TODAY - timedelta(age)))
        | more
    )


def make_listing_tables(*records):
    return {"listing_records": [(None, json.dumps(payload)) for payload in records]}


def test_wider_lookback_window_inserts_older_records_and_touches_existing_ones(play):
    ages = [1, 5, 20, 100]
    windows = enumerate(["daily", "weekly", "monthly", "annual"], 1)
    counters = play(
        entities.CALL_LISTING,
        *(
            (window, make_listing_tables(*map(record, ages[:n])))
            for n, window in windows
        )
    )
    assert counters == [
        Counters(fetched=n + 1, inserted=1, touched=n) for n in range(4)
    ]


def test_record_outside_window_is_not_deleted_and_is_updated_by_wider_window(play):
    assert play(
        entities.CALL_LISTING,
        ("monthly", make_listing_tables(record(1), record(20))),
        ("weekly", make_listing_tables()),
        ("monthly", make_listing_tables(record(20, descripcion="corrected"))),
    ) == [
        Counters(fetched=2, inserted=2),
        Counters(soft_deleted=1),
        Counters(fetched=1, updated=1),
    ]


def test_records_without_a_registration_date_are_never_deleted(play):
    counters = play(
        entities.PARTY_GRANTS,
        ("daily", make_listing_tables(record(1))),
        ("annual", make_listing_tables()),
    )
    assert counters == [Counters(fetched=1, inserted=1), Counters()]


def test_type_change_creates_a_version_but_reordering_does_not(play):
    payloads = [
        {"id": 1, "children": [1, 2]},
        {"children": [2, 1], "id": 1},
        {"id": 1, "children": ["1", 2]},
    ]
    counters = play(
        entities.REGIONS,
        *(
            ("full", {"catalog_records": [(json.dumps(payload),)]})
            for payload in payloads
        )
    )
    assert counters == [
        Counters(1, inserted=1),
        Counters(1, touched=1),
        Counters(1, updated=1),
    ]


def test_same_id_is_versioned_separately_per_sweep_value(play, target):
    central_row = ("C", '{"id":1}')
    local_row = ("L", '{"id":1}')
    steps = [
        ("full", {"listing_records": rows})
        for rows in ([central_row], [central_row, local_row])
    ]
    assert play(entities.AGENCIES, *steps)[1] == Counters(
        fetched=2, inserted=1, touched=1
    )
    assert sorted(
        row.natural_key for row in target.history("organos").read().collect()
    ) == ['["C",1]', '["L",1]']


def test_syncs_only_years_listed_in_source_catalog(play):
    listing_tables = make_listing_tables(
        *({"idPersona": 1, "ejercicio": year} for year in (2023, 2024))
    )
    steps = [
        (
            "full",
            listing_tables
            | {"catalog_records": [(json.dumps({"id": year}),) for year in years]},
        )
        for years in ([2023], [2023, 2024], [2024])
    ]
    assert play(entities.LARGE_BENEFICIARIES, *steps) == [
        Counters(fetched=1, inserted=1),
        Counters(fetched=2, inserted=1, touched=1),
        Counters(fetched=1, touched=1, soft_deleted=1),
    ]


def test_extract_with_missing_page_deletes_nothing(play):
    first_page, second_page = (
        (1, page_no, 2, json.dumps([record(page_no + 1)])) for page_no in range(2)
    )
    # The truncated page is synthetic test data.
    truncated_page = (1, 1, 2, '[{"idCon')
    attempts = [
        [first_page, second_page],
        [first_page],
        [first_page, second_page, truncated_page],
        [first_page, truncated_page, second_page],
    ]
    counters = play(
        entities.STATE_AID, *(("weekly", {"aid_pages": pages}) for pages in attempts)
    )
    assert counters == [
        Counters(fetched=2, inserted=2),
        None,
        None,
        Counters(fetched=2, touched=2),
    ]


@pytest.mark.parametrize(("protect", "deleted"), [(False, 1), (True, 0)])
def test_error_page_soft_deletes_record_unless_rejects_are_protected(
    play, protect, deleted
):
    entity = replace(
        entities.CALLS, source=replace(entities.CALLS.source, protect_rejects=protect)
    )
    # The error page is synthetic test data.
    responses = [json.dumps(record(1)), "<html>"]
    counters = play(
        entity,
        *(
            (
                "daily",
                make_listing_tables(record(1)) | {"detail_responses": [("1", body)]},
            )
            for body in responses
        )
    )
    assert counters == [
        Counters(fetched=1, inserted=1),
        Counters(soft_deleted=deleted, skipped=1),
    ]


def test_backlog_exceeding_max_runs_per_pass_is_synced_in_multiple_passes(play, target):
    days = range(MAX_RUNS_PER_PASS + 3)
    steps = [
        ("full", {"catalog_records": [(json.dumps({"id": 1, "edition": day // 3}),)]})
        for day in days
    ]
    expected = [
        Counters(1, touched=1) if day % 3 else Counters(1, updated=1)
        for day in days[1:]
    ]
    assert play(entities.REGIONS, *steps) == [Counters(1, inserted=1), *expected]
    assert target.history("regiones").head().number == 2
