"""Brute-force reference implementations of the reports on the SCD2 history tables."""

from collections import Counter, namedtuple
from datetime import date, timedelta
from itertools import pairwise

from tests.brute_force import basics as b
from tests.brute_force.audits import events, histories

Grant = namedtuple(
    "Grant",
    "id person call beneficiary instrument level amount aid awarded has_project",
)
Call = namedtuple("Call", "code budget is_open")


def grant(row):
    get_field = b.parse_json_fields(row.payload).get
    return Grant(
        *map(b.as_id, (get_field("id"), get_field("idPersona"))),
        *map(
            b.as_text,
            (
                get_field("numeroConvocatoria"),
                get_field("beneficiario"),
                get_field("instrumento"),
                get_field("nivel1"),
            ),
        ),
        *map(b.as_money, (get_field("importe"), get_field("ayudaEquivalente"))),
        b.as_date(get_field("fechaConcesion")),
        b.as_flag(get_field("tieneProyecto")),
    )


def call(row):
    get_field = b.parse_json_fields(row.payload).get
    return Call(
        b.as_text(get_field("codigoConvocatoria")),
        b.as_money(get_field("presupuestoTotal")),
        b.as_flag(get_field("abierto")),
    )


def get_current_grants(tables):
    return [grant(row) for row in b.current(tables.grant_history)]


def extract_descriptions(row, array_field):
    elements = b.as_array(b.parse_json_fields(row.payload).get(array_field))
    return [
        text
        for e in elements
        if (text := b.as_text(b.as_object(e).get("descripcion"))) is not None
    ]


def current_grants_typed(tables):
    return [
        (row.natural_key, row.valid_from, *grant(row))
        for row in b.current(tables.grant_history)
    ]


def current_call_attributes(tables):
    for row in b.current(tables.call_history):
        level = b.as_text(
            b.as_object(b.parse_json_fields(row.payload).get("organo")).get("nivel1")
        )
        for array_field in (
            "instrumentos",
            "tiposBeneficiarios",
            "sectores",
            "regiones",
            "fondos",
            "documentos",
        ):
            for description, count in Counter(
                extract_descriptions(row, array_field)
            ).items():
                yield row.natural_key, array_field, description, count, level, call(
                    row
                ).budget


def lookback_slices(tables):
    as_of = date(2025, 4, 24)
    window_starts = {
        name: as_of - timedelta(days) for name, days in b.WINDOW_DAYS.items()
    } | {"backfill": date(2020, 1, 1)}
    for key, reg_date in {
        (row.natural_key, row.reg_date)
        for row in tables.grant_history
        if row.is_current
    }:
        for name, start in window_starts.items():
            if reg_date and start <= reg_date < as_of:
                chunk_start = start + timedelta((reg_date - start).days // 7 * 7)
                yield name, key, reg_date, chunk_start, min(
                    chunk_start + timedelta(7), as_of
                )


def get_snapshot(tables, as_of):
    return {
        row.natural_key: row
        for row in b.get_latest_records(
            row for row in tables.grant_history if b.is_valid_at(row, as_of)
        )
    }


def snapshot_as_of(tables):
    return [
        (*row[:4], *row[6:])
        for row in get_snapshot(tables, b.utc_midnight(2024, 10, 1)).values()
    ]


def snapshot_diff(tables):
    before = get_snapshot(tables, b.utc_midnight(2024, 10, 1))
    after = get_snapshot(tables, b.utc_midnight(2025, 4, 1))
    for key in before | after:
        old, new = before.get(key), after.get(key)
        if not (old and new and old.row_hash == new.row_hash):
            old_amount = old and grant(old).amount
            new_amount = new and grant(new).amount
            yield (
                key,
                "added" if not old else "changed" if new else "removed",
                old_amount,
                new_amount,
                b.sum_amounts([new_amount]) - b.sum_amounts([old_amount]),
            )


def change_feed(tables):
    return [
        (row.natural_key, *event, row.row_hash)
        for row, *event in events(tables.grant_history)
    ]


def field_changes(tables):
    for entity, history in histories(tables):
        for versions in b.group_versions_by_key(history):
            for version_no, pair in enumerate(pairwise(versions), 2):
                old, new = (
                    {
                        k: b.canonical(v)
                        for k, v in b.parse_json_fields(row.payload).items()
                    }
                    for row in pair
                )
                for field in old | new:
                    if old.get(field) != new.get(field):
                        yield (
                            entity,
                            pair[1].natural_key,
                            version_no,
                            field,
                            pair[1].valid_from,
                            old.get(field),
                            new.get(field),
                        )


def group_call_versions_by_code(tables):
    return b.group_by(
        (row for row in set(tables.call_history) if call(row).code is not None),
        lambda row: call(row).code,
    )


def grants_with_call_version(tables):
    calls_by_code = group_call_versions_by_code(tables)
    for versions in b.group_versions_by_key(tables.grant_history):
        for version_no, row in enumerate(versions, 1):
            code = grant(row).call
            call_version = max(
                (c for c in calls_by_code[code] if b.is_valid_at(c, row.valid_from)),
                key=b.age,
                default=None,
            )
            details = (
                (call_version.valid_from, *call(call_version)[1:])
                if call_version
                else (None, None, None)
            )
            yield row.natural_key, version_no, row.valid_from, code, *details


def grant_call_timeline(tables):
    calls_by_code = group_call_versions_by_code(tables)
    for row in set(tables.grant_history):
        for call_version in calls_by_code[grant(row).call]:
            start = max(row.valid_from, call_version.valid_from)
            end = min(filter(None, (row.valid_to, call_version.valid_to)), default=None)
            if end is None or start < end:
                yield row.natural_key, grant(row).call, start, end, grant(
                    row
                ).amount, call(call_version).budget


def monthly_restated_totals(tables):
    versions = [(row, grant(row)) for row in set(tables.grant_history)]
    for year, year_versions in b.group_by(
        versions, lambda version: version[1].awarded and version[1].awarded.year
    ).items():
        previous_total = None
        for as_of in (
            b.utc_midnight(2024 + month // 12, month % 12 + 1, 1)
            for month in range(1, 16)
        ):
            amounts = [
                g.amount for row, g in year_versions if b.is_valid_at(row, as_of)
            ]
            total = b.sum_amounts(amounts)
            yield as_of.date(), year, len(amounts), total, (
                None if previous_total is None else total - previous_total
            )
            previous_total = total


def refresh_call_totals(tables):
    grants = [
        grant(row)
        for row in set(tables.grant_history)
        if b.is_valid_at(row, b.utc_midnight(2025, 4, 29))
    ]
    for code, call_grants in b.group_by(
        (g for g in grants if g.call is not None), lambda g: g.call
    ).items():
        yield code, len(call_grants), b.sum_amounts(g.amount for g in call_grants)


def tally(grants):
    return (
        len(grants),
        len({g.person for g in grants} - {None}),
        b.sum_amounts(g.amount for g in grants),
    )


def call_budget_use(tables):
    budgets = {
        call(row).code: call(row).budget
        for row in sorted(b.current(tables.call_history), key=b.age)
    }
    grants_by_call = b.group_by(get_current_grants(tables), lambda g: g.call)
    for code in (budgets.keys() | grants_by_call.keys()) - {None}:
        budget = budgets.get(code)
        totals = tally(grants_by_call[code])
        yield (
            code,
            code in budgets,
            budget,
            *totals,
            float(totals[2]) / float(budget) if budget and budget > 0 else None,
        )


def top_beneficiaries(tables):
    valid_grants = [
        g
        for g in get_current_grants(tables)
        if None not in (g.person, g.awarded, g.aid)
    ]
    for group_key, grants in b.group_by(
        valid_grants, lambda g: (g.awarded.year, g.level)
    ).items():
        grants_by_person = b.group_by(grants, lambda g: g.person)
        totals = sorted(
            (-b.sum_amounts(g.aid for g in group), person)
            for person, group in grants_by_person.items()
        )
        for rank, (negated_total, person) in enumerate(totals[:20], 1):
            name = min(
                {g.beneficiary for g in grants_by_person[person]} - {None}, default=None
            )
            yield *group_key, rank, person, name, -negated_total, len(
                grants_by_person[person]
            )


def agency_rollup(tables):
    rows = b.current(tables.grant_history)
    agency_grants = [
        (
            tuple(
                b.as_text(b.parse_json_fields(row.payload).get(f"nivel{n}"))
                for n in "123"
            ),
            grant(row),
        )
        for row in rows
    ]
    for depth in range(4):
        keyed_grants = [(levels[:depth], g) for levels, g in agency_grants]
        for levels, group in b.group_by(keyed_grants, lambda pair: pair[0]).items():
            yield depth, *levels, *[None] * (3 - depth), *tally([g for _, g in group])


def get_latest_minimis_awards(tables):
    latest = {
        row.id_concesion: row
        for row in sorted(tables.minimis_rows, key=lambda row: row.record_id)
    }
    return [
        row
        for row in latest.values()
        if None not in (row.id_concesion, row.id_persona, row.fecha_concesion)
    ]


def cross_register_totals(tables):
    valid_grants = [
        g for g in get_current_grants(tables) if None not in (g.person, g.awarded)
    ]
    grants = b.group_by(valid_grants, lambda g: (g.person, g.awarded.year))
    minimis_awards = b.group_by(
        get_latest_minimis_awards(tables),
        lambda row: (row.id_persona, row.fecha_concesion.year),
    )
    for key in grants.keys() | minimis_awards.keys():
        grant_aid = [g.aid for g in grants[key]]
        minimis_aid = [row.ayuda_equivalente for row in minimis_awards[key]]
        yield *key, len(grant_aid), b.sum_amounts(grant_aid), len(
            minimis_aid
        ), b.sum_amounts(minimis_aid)


def minimis_rolling_totals(tables):
    for person, awards in b.group_by(
        get_latest_minimis_awards(tables), lambda row: row.id_persona
    ).items():
        for row in awards:
            aid = [
                a.ayuda_equivalente
                for a in awards
                if 0 <= (row.fecha_concesion - a.fecha_concesion).days < 1095
            ]
            yield row.id_concesion, person, row.fecha_concesion, len(
                aid
            ), b.sum_amounts(aid), b.sum_amounts(aid) > 300000


def grants_during_ban(tables):
    sanctions = [
        b.parse_json_fields(r.payload)
        for e in tables.latest_whole("sanciones_busqueda")
        for r in tables.of("listing_records", e)
    ]
    bans = {
        (
            b.as_tax_id(sanction.get("sancionado")),
            b.as_date(sanction.get("inicioInhabilitacion")),
            b.as_date(sanction.get("finInhabilitacion")),
        )
        for sanction in sanctions
    }
    for row in b.current(tables.grant_history):
        g = grant(row)
        tax_id = b.as_tax_id(g.beneficiary)
        ban_starts = [
            start
            for banned_id, start, end in bans
            if banned_id == tax_id and b.within(g.awarded, start, end or date.max)
        ]
        if tax_id and ban_starts:
            yield row.natural_key, tax_id, g.awarded, g.amount, len(ban_starts), min(
                ban_starts
            )


def nodes(tree, parent_path=()):
    """Flatten a tree into one (path, description, descendant count) tuple per node."""
    node_id = b.as_id(b.as_object(tree).get("id"))
    if node_id is None:
        return []
    descendants = [
        node
        for child in b.as_array(tree.get("children"))
        for node in nodes(child, (*parent_path, node_id))
    ]
    return [
        ((*parent_path, node_id), b.as_text(tree.get("descripcion")), len(descendants)),
        *descendants,
    ]


def flatten_catalog_trees(tables):
    flattened_rows = set()
    for extract in tables.runs("organos", "regiones"):
        for row in tables.of(
            "listing_records" if extract.entity == "organos" else "catalog_records",
            extract,
        ):
            for path, *attributes in nodes(b.parse_json(row.payload)):
                hierarchy = (
                    "/".join(map(str, path)),
                    path[-1],
                    (None, *path)[-2],
                    len(path) - 1,
                )
                flattened_rows.add(
                    (
                        extract.extract_id,
                        extract.entity,
                        getattr(row, "sweep_value", None),
                        *hierarchy,
                        *attributes,
                    )
                )
    return flattened_rows


def region_budget_rollup(tables):
    roots = [
        row
        for extract in tables.latest_whole("regiones")
        for row in tables.of("catalog_records", extract)
    ]
    regions = [node for row in roots for node in nodes(b.parse_json(row.payload))]
    calls = [
        (set(extract_descriptions(row, "regiones")), call(row).budget)
        for row in b.current(tables.call_history)
    ]
    for region_id in {path[-1] for path, *_ in regions}:
        region_names = {name for path, name, _ in regions if path[-1] == region_id}
        subtree_names = {name for path, name, _ in regions if region_id in path}
        budgets = [budget for names, budget in calls if names & subtree_names]
        yield region_id, sum(bool(names & region_names) for names, _ in calls), len(
            budgets
        ), b.sum_amounts(budgets)


def beneficiary_identity_clusters(tables):
    beneficiaries = [
        (g.person, g.beneficiary) for g in map(grant, tables.grant_history)
    ]
    beneficiaries += [(row.id_persona, row.beneficiario) for row in tables.minimis_rows]
    clusters = {}
    for person, name in beneficiaries:
        if person is not None:
            tax_id = b.as_tax_id(name) or person
            merged = clusters.get(person, {person}) | clusters.get(tax_id, {tax_id})
            clusters.update(dict.fromkeys(merged, merged))
    for member, cluster in clusters.items():
        person_ids = [node for node in cluster if isinstance(node, int)]
        if isinstance(member, int):
            yield member, min(person_ids), len(person_ids), len(cluster) - len(
                person_ids
            )
