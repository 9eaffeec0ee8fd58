"""Brute-force reference implementations of the sync jobs, applied one run and one key at a time."""

import hmac
from collections import Counter, defaultdict, namedtuple
from dataclasses import astuple, dataclass
from datetime import date, timedelta

from tests.brute_force import basics as b

Record = namedtuple("Record", "key hash reg_date payload")

KEYED_BY = {
    b.GRANTS: ("grant_records", ("id",), "fechaAlta"),
    "partidospoliticos_busqueda": ("listing_records", ("id",), None),
    "convocatorias_busqueda": (
        "listing_records",
        ("numeroConvocatoria",),
        "fechaRecepcion",
    ),
    "sanciones_busqueda": (
        "listing_records",
        ("numeroConvocatoria", "sancionado", "fechaSancion"),
        None,
    ),
    "planesestrategicos_busqueda": ("listing_records", ("id",), None),
    **dict.fromkeys(b.CATALOGS, ("catalog_records", ("id",), None)),
}


class InvalidExtractError(Exception):
    pass


@dataclass
class Version:
    natural_key: str
    row_hash: str
    valid_from: object
    valid_to: object
    is_current: bool
    synced_at: object
    reg_date: object
    payload: object


def require(value):
    if value is None:
        raise InvalidExtractError
    return value


def record(parsed, payload, key_fields, date_field=None):
    key = require(b.build_natural_key(parsed, *key_fields))
    return Record(
        key,
        b.hash_record(parsed),
        date_field and require(b.as_date(parsed.get(date_field))),
        payload,
    )


def get_latest_pages(pages):
    latest = {
        (page.extract_id, page.request_id, page.page_no): page
        for page in sorted(pages, key=lambda p: p.page_id)
    }
    return sorted(latest.values(), key=lambda page: page.page_id)


def parse_page_records(tables, extract):
    pages = get_latest_pages(tables.of("aid_pages", extract))
    for request_pages in b.group_by(pages, lambda page: page.request_id).values():
        if set(range(max(page.total_pages or 0 for page in request_pages))) - {
            page.page_no for page in request_pages
        }:
            raise InvalidExtractError
    elements = [
        element for page in pages for element in require(b.parse_json(page.body, list))
    ]
    return [
        record(element, b.canonical(element), ["idConcesion"], "fechaAlta")
        for element in elements
    ]


def listed_key(entity, payload):
    if entity == b.CALLS:
        return b.as_text(b.parse_json_fields(payload).get("numeroConvocatoria"))
    plan_id = b.as_id(b.parse_json_fields(payload).get("id"))
    return None if plan_id is None else str(plan_id)


def parse_detail_records(tables, extract):
    listing_keys = {
        require(listed_key(extract.entity, row.payload))
        for row in tables.of("listing_records", extract)
    }
    records, rejects = [], []
    for response in tables.of("detail_responses", extract):
        if response.request_key not in listing_keys or response.body is None:
            continue
        parsed = b.parse_json(response.body)
        if parsed is None:
            rejects.append(response)
        elif extract.entity == b.CALLS:
            records.append(
                record(parsed, response.body, ["codigoConvocatoria"], "fechaRecepcion")
            )
        else:
            parsed["idPES"] = int(response.request_key)
            records.append(record(parsed, b.canonical(parsed), ["idPES"]))
    return records, rejects


def read_batch(tables, extract):
    """Return an extract's records in ingestion order, along with its rejected responses."""
    entity = extract.entity
    if extract.fetch_error is not None:
        raise InvalidExtractError
    if entity in (b.CALLS, *b.PLANS):
        return parse_detail_records(tables, extract)
    if entity == "ayudasestado_busqueda":
        return parse_page_records(tables, extract), []
    if entity == "minimis_busqueda":
        rows = tables.of("minimis_rows", extract)
        return [
            Record(
                b.canonical([r.id_concesion]), repr(r[3:]), require(r.fecha_registro), r
            )
            for r in rows
        ], []
    if entity in b.SWEEP_PARAMS:
        sweep_param, sweep_values = b.SWEEP_PARAMS[entity]
        rows = [
            row
            for row in tables.of("listing_records", extract)
            if row.sweep_value in set(sweep_values)
        ]
        tagged_payloads = [
            require(b.parse_json(row.payload)) | {sweep_param: row.sweep_value}
            for row in rows
        ]
        return [
            record(parsed, b.canonical(parsed), [sweep_param, "id"])
            for parsed in tagged_payloads
        ], []
    if entity == "grandesbeneficiarios_busqueda":
        years = {
            require(b.build_natural_key(b.parse_json(row.payload), "id"))
            for row in tables.of("catalog_records", extract)
        }
        payloads = [row.payload for row in tables.of("listing_records", extract)]
        records = [
            record(b.parse_json(payload), payload, ["idPersona", "ejercicio"])
            for payload in payloads
        ]
        return [
            r
            for r in records
            if b.build_natural_key(b.parse_json(r.payload), "ejercicio") in years
        ], []
    table, key_fields, date_field = KEYED_BY[entity]
    return [
        record(b.parse_json(row.payload), row.payload, key_fields, date_field)
        for row in tables.of(table, extract)
    ], []


def apply_scd2_merge(history, records, run_ts, in_delete_scope, insert_versions=True):
    """Merge records into an SCD2 history in place and return inserted, updated, touched and soft-deleted counts."""
    counts = Counter()
    latest_by_key = {record.key: record for record in records}
    current_by_key = b.group_by(
        (row for row in history if row.is_current), lambda row: row.natural_key
    )
    for key, rows in current_by_key.items():
        for row in rows:
            if key in latest_by_key and latest_by_key[key].hash == row.row_hash:
                row.synced_at = run_ts
            elif key in latest_by_key or in_delete_scope(row):
                row.valid_to, row.is_current = run_ts, False
                counts["soft_deleted"] += key not in latest_by_key
    for key, latest in latest_by_key.items():
        if any(row.is_current for row in current_by_key[key]):
            counts["touched"] += 1
        elif insert_versions:
            counts["updated" if current_by_key[key] else "inserted"] += 1
            history.append(
                Version(
                    key,
                    latest.hash,
                    run_ts,
                    None,
                    True,
                    run_ts,
                    latest.reg_date,
                    latest.payload,
                )
            )
    return [counts[name] for name in ("inserted", "updated", "touched", "soft_deleted")]


class SyncSimulator:
    def __init__(
        self, tables, change=lambda record: record, protect=False, **initial_histories
    ):
        self.tables = tables
        self.change = change
        self.protect = protect
        self.histories = defaultdict(
            list,
            {
                name: [Version(*row) for row in rows]
                for name, rows in initial_histories.items()
            },
        )
        self.errors = []

    def run(self, extract, insert_versions=True):
        """Sync one extract and return the run's six counters, or ``None`` if it fails."""
        try:
            records, rejects = read_batch(self.tables, extract)
        except InvalidExtractError:
            return None
        protected_keys = {
            b.canonical([response.request_key]) for response in rejects if self.protect
        }

        def in_delete_scope(row):
            in_window = b.within(row.reg_date, extract.window_start, extract.window_end)
            return (
                extract.entity in b.FULL_LOAD_ENTITIES or in_window
            ) and row.natural_key not in protected_keys

        history = self.histories[extract.entity]
        merge_counts = apply_scd2_merge(
            history,
            map(self.change, records),
            extract.run_ts,
            in_delete_scope,
            insert_versions,
        )
        run_id = b.to_epoch_micros(extract.run_ts)
        key_param = "numConv" if extract.entity == b.CALLS else "idPES"
        for index, response in enumerate(rejects):
            context = f"{extract.entity} {key_param}={response.request_key}"
            self.errors.append(
                (run_id, run_id + index, extract.entity, context, response.body[:200])
            )
        return len(records), *merge_counts, len(rejects)

    def rows(self, entity, extract_filter=lambda extract: True):
        for extract in filter(extract_filter, self.tables.runs(entity)):
            self.run(extract)
        return [astuple(version) for version in self.histories[entity]]

    def stacked(self, entities):
        return [(entity, *row) for entity in entities for row in self.rows(entity)]


def is_backfill(extract):
    return extract.run_type == "backfill"


def sync_grants_window(tables):
    return SyncSimulator(tables, concesiones_busqueda=tables.grant_history).rows(
        b.GRANTS, lambda e: not is_backfill(e)
    )


def backfill_grants_by_year(tables):
    return SyncSimulator(tables, concesiones_busqueda=tables.grant_history).rows(
        b.GRANTS, is_backfill
    )


def sync_call_details(tables):
    return SyncSimulator(tables, convocatorias=tables.call_history).rows(
        b.CALLS, lambda e: not is_backfill(e)
    )


def sync_details_protecting_rejects(tables):
    return SyncSimulator(tables, protect=True).rows(b.CALLS)


def sync_state_aid_pages(tables):
    return SyncSimulator(tables).rows("ayudasestado_busqueda")


def sync_minimis_typed(tables):
    rows = SyncSimulator(tables).rows("minimis_busqueda")
    return [
        (*metadata, row.id_persona, row.beneficiario, row.ayuda_equivalente)
        for *metadata, row in rows
    ]


def build_minimis_record(column_values):
    """Build the JSON record from the 14 source columns of a typed row."""
    field_names = """
        idConcesion numeroConvocatoria idConvocatoria idPersona codigoConcesion convocante reglamento sectorProducto
        instrumento fechaConcesion fechaRegistro beneficiario sectorActividad ayudaEquivalente"""
    *other_values, amount = (
        value.isoformat() if isinstance(value, date) else value
        for value in column_values
    )
    json_amount = (
        None if amount is None else int(amount) if amount % 1 == 0 else float(amount)
    )
    return dict(zip(field_names.split(), [*other_values, json_amount], strict=True))


def small_aid_records(tables):
    for key, _, *metadata, row in SyncSimulator(tables).rows("minimis_busqueda"):
        yield key, b.hash_record(build_minimis_record(row[3:])), *metadata, b.canonical(
            build_minimis_record(row[3:])
        )


def sync_party_grants(tables):
    return SyncSimulator(tables).rows("partidospoliticos_busqueda")


def sync_call_listing(tables):
    return SyncSimulator(tables).rows("convocatorias_busqueda")


def sync_sanctions(tables):
    return SyncSimulator(tables).rows("sanciones_busqueda")


def sync_large_beneficiaries(tables):
    return SyncSimulator(tables).rows("grandesbeneficiarios_busqueda")


def sync_catalogs(tables):
    return SyncSimulator(tables).stacked([*b.CATALOGS, "planesestrategicos_busqueda"])


def sync_swept_catalogs(tables):
    return SyncSimulator(tables).stacked(b.SWEEP_PARAMS)


def sync_plan_details(tables):
    return SyncSimulator(tables).stacked(b.PLANS)


def sync_ignoring_fields(tables):
    def rehash_tracked_fields(record):
        tracked_fields = {
            name: value
            for name, value in b.parse_json(record.payload).items()
            if name not in ("urlBR", "observaciones")
        }
        return record._replace(hash=b.hash_record(tracked_fields))

    return SyncSimulator(tables, rehash_tracked_fields).rows(b.GRANTS)


def sync_grants_redacted(tables):
    def redact_record(record):
        fields = {
            name: value
            for name, value in b.parse_json(record.payload).items()
            if name != "urlBR"
        }
        name = b.as_text(fields.get("beneficiario"))
        fields |= dict.fromkeys(fields.keys() & {"idPersona", "beneficiario"})
        if name is not None:
            # Dummy secret, for testing only.
            fields["beneficiario"] = hmac.new(
                b"mirror-test-secret", name.encode(), "sha256"
            ).hexdigest()
        return record._replace(hash=b.hash_record(fields), payload=b.canonical(fields))

    return [
        (*row, b.parse_json(row[-1]).get("beneficiario"))
        for row in SyncSimulator(tables, redact_record).rows(b.GRANTS)
    ]


def stream_extract_sync(tables):
    return SyncSimulator(tables).rows(b.GRANTS)


def write_run_log(tables):
    simulator = SyncSimulator(tables)
    for extract in tables.runs(b.GRANTS):
        run_metadata = (
            b.to_epoch_micros(extract.run_ts),
            extract.entity,
            extract.run_type,
        )
        yield *run_metadata, "started", None, None, None, None, None, None
        if counters := simulator.run(extract):
            fetched, inserted, updated, _, deleted, skipped = counters
            yield *run_metadata, "success", None, fetched, inserted + updated, deleted, skipped, None
        else:
            yield *run_metadata, "failed", None, None, None, None, None, "some reason"


def write_error_log(tables):
    simulator = SyncSimulator(tables)
    simulator.stacked([b.CALLS, *b.PLANS])
    return simulator.errors


def load(simulator, run_date, run_types, stop_at_failure):
    for extract in simulator.tables.runs(
        *b.FULL_LOAD_ENTITIES, *b.INCREMENTAL_ENTITIES
    ):
        if extract.run_ts.date() == run_date and extract.run_type in run_types:
            counters = simulator.run(extract)
            status = "success" if counters else "failed"
            yield extract.extract_id, run_date, extract.entity, extract.run_type, status, *(
                counters or [None] * 6
            )
            if stop_at_failure and not counters:
                return


def bootstrap_full_load(tables, simulator=None):
    runs = load(
        simulator or SyncSimulator(tables),
        date(2025, 4, 29),
        ("full", "backfill"),
        stop_at_failure=False,
    )
    return [(extract_id, *rest) for extract_id, _, *rest in runs]


def daily_delta_load(tables):
    simulator = SyncSimulator(tables)
    bootstrap_full_load(tables, simulator)
    for run_date in (date(2025, 4, 30) + timedelta(n) for n in range(6)):
        yield from load(
            simulator,
            run_date,
            ("full", b.get_scheduled_window(run_date)),
            stop_at_failure=True,
        )


def resolve_command(command):
    since, until = (
        b.as_date(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
        for text in (command.since_text, command.until_text)
    )
    window = command.window_name
    yesterday = command.as_of - timedelta(1)
    if (command.since_text is not None and not since) or (
        command.until_text is not None and not until
    ):
        return "bad_date", None, None, None
    if command.entity in b.FULL_LOAD_ENTITIES:
        return "ok", "full", None, None
    error_conditions = {
        "unknown_entity": command.entity not in b.INCREMENTAL_ENTITIES,
        "window_and_since": window is not None and since,
        "until_before_since": since and until and until < since,
        "unknown_window": window is not None and window not in b.WINDOW_DAYS,
        "range_required": window is None and not since,
    }
    for error_code, applies in error_conditions.items():
        if applies:
            return error_code, None, None, None
    if since:
        return "ok", "backfill", since, until or yesterday
    return "ok", window, command.as_of - timedelta(b.WINDOW_DAYS[window]), yesterday


def resolve_sync_commands(tables):
    return [
        (command.command_id, *resolve_command(command))
        for command in tables.sync_commands
    ]


def plan_request_chunks(tables):
    for command in tables.sync_commands:
        _, _, start, end = resolve_command(command)
        for chunk_no, offset in enumerate(
            range(0, (end - start).days + 1, 7) if start else ()
        ):
            chunk_end = min(start + timedelta(offset + 6), end)
            request_end = (
                chunk_end
                if command.entity.startswith(b.CALLS)
                else chunk_end + timedelta(1)
            )
            yield command.command_id, chunk_no, command.entity, start + timedelta(
                offset
            ), chunk_end, request_end


def repair_duplicate_current(tables):
    return [
        *{row for row in tables.grant_history if row.is_current},
        *(row for row in tables.grant_history if not row.is_current),
    ]


def rehash_and_compact_history(tables):
    def rehash(row):
        parsed = b.parse_json(row.payload)
        return (
            row.row_hash
            if parsed is None
            else b.hash_record({k: v for k, v in parsed.items() if k != "abierto"})
        )

    for versions in b.group_versions_by_key(tables.call_history):
        contiguous_groups = []
        for previous, row in zip([None, *versions], versions, strict=False):
            if not (
                previous
                and rehash(previous) == rehash(row)
                and previous.valid_to == row.valid_from
            ):
                contiguous_groups.append([])
            contiguous_groups[-1].append(row)
        for version_no, rows in enumerate(contiguous_groups, 1):
            end_state = {
                "valid_to": rows[-1].valid_to,
                "is_current": rows[-1].is_current,
            }
            merged = rows[0]._replace(
                row_hash=rehash(rows[0]),
                synced_at=max(r.synced_at for r in rows),
                **end_state,
            )
            yield *merged, version_no, len(rows)


def export_history_database(tables):
    return tables.grant_history
