"""Generate a small register dataset covering a wide range of edge cases and data quality problems.

All names, tax ids, error pages and malformed payloads are synthetic. Keys are drawn from small
pools to produce key collisions, updates, deletions and reinsertions.
"""

import json
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from tests.brute_force import basics as b

NON_OBJECTS = [
    "<html>\n" + "😀 error " * 40,
    '{"id":1,"a":',
    '{"id":1} x',
    '{"id":1}]',
    '{"id":NaN}',
    "{'id':1}",
]
NON_OBJECTS += [
    '[{"id":1}]',
    '{"id":1},{"id":2}',
    "",
    "null",
    "503",
    '"text"',
    '{"id":1,}',
    '{"id":"\x01"}',
]
EDGE_CASE_VALUES = [
    None,
    "",
    " 7",
    "007",
    1.0,
    1e3,
    -2,
    True,
    [2, 1],
    {"a": None},
    "2025-02-30",
    "x\x1f\n",
    2**64,
    "２",
]
AMOUNTS = [
    0,
    10,
    10.0,
    1200.5,
    "1200.50",
    -3.005,
    "-0.125",
    1e-5,
    1e17,
    999999.995,
    "1e3",
    "12.",
    200000,
]
NAMES = [
    "A1 ONE",
    "a1 one",
    "  B2 TWO",
    "B2",
    "***3** THREE",
    "ç4 FOUR",
    "C5\tFIVE",
    "D6 SIX",
    "E7 😀",
    " ",
    "F8*",
]
DAYS = [
    date(2020, 12, 31),
    date(2023, 1, 1),
    date(2024, 4, 28),
    date(2024, 12, 31),
    date(2025, 3, 3),
    date(2025, 4, 10),
]
DAYS += [
    date(2025, 4, 23),
    date(2025, 4, 24),
    date(2025, 4, 27),
    date(2025, 4, 28),
    date(2025, 4, 30),
]
TIMESTAMPS = [
    b.utc_midnight(2024, 1, 9),
    b.utc_midnight(2024, 3, 31) + timedelta(hours=1, minutes=30),
    b.utc_midnight(2024, 10, 1),
]
TIMESTAMPS += [
    b.utc_midnight(2024, 10, 1) + timedelta(microseconds=1),
    b.utc_midnight(2024, 10, 20),
    b.utc_midnight(2025, 3, 1),
]
TIMESTAMPS += [
    b.utc_midnight(2025, 3, 4),
    b.utc_midnight(2025, 4, 1),
    b.utc_midnight(2025, 4, 27) + timedelta(hours=23),
]
CODES = ["100", "101", "102", "103", 'q"\x1f', ""]
REGIONS = ["North", "South", "north", "Isles", "Coast"]


class EdgeCaseTableBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.numbers = count(1)
        self.tables = defaultdict(list)

    def chance(self, probability):
        return self.random.random() < probability

    def or_null(self, value, null_probability=0.1):
        return None if self.chance(null_probability) else value

    def drifted(self, record, spared=()):
        """Simulate schema drift by randomly dropping fields or changing their types, except those in `spared`."""
        retained = {
            name: value
            for name, value in record.items()
            if name in spared or not self.chance(0.04)
        }
        return {
            k: (
                self.pick(EDGE_CASE_VALUES)
                if k not in spared and self.chance(0.08)
                else v
            )
            for k, v in retained.items()
        }

    def text(self, record):
        """Serialise a record to JSON with random ordering and formatting, occasionally adding a duplicate key."""
        members = self.random.sample(list(record.items()), len(record))
        shuffled = {
            k: self.random.sample(v, len(v)) if isinstance(v, list) else v
            for k, v in members
        }
        payload = json.dumps(
            shuffled, ensure_ascii=self.chance(0.5), indent=self.pick([None, None, 1])
        )
        return (
            f'{{"{members[0][0]}":"overridden",{payload[1:]}'
            if members and self.chance(0.1)
            else payload
        )

    def day_text(self, day):
        return (
            f"{day.year}-{day.month}-{day.day}" if self.chance(0.2) else day.isoformat()
        )

    def tree(self, depth):
        children = [
            self.tree(depth - 1) if self.chance(0.9) else 5
            for _ in range(self.pick([0, 1, 2]) if depth else 0)
        ]
        return self.drifted(
            {
                "id": self.pick(range(12)),
                "descripcion": self.pick(REGIONS),
                "children": children,
            }
        )

    def new_record(self, index):
        """Build a record with the fields of every entity, so that all entities can share one record pool."""
        day = self.day_text(
            self.pick(DAYS) if self.chance(0.2) else DAYS[index % len(DAYS)]
        )
        key = {0: None, 1: "2", 3: 2.0}.get(index, index)
        levels = {f"nivel{n}": self.pick(["CITY", "STATE", "city"]) for n in "123"}
        stable_fields = {
            "id": key,
            "idConcesion": key,
            "fechaAlta": day,
            "fechaRecepcion": day,
        }
        stable_fields |= {
            "numeroConvocatoria": self.pick(CODES),
            "codigoConvocatoria": CODES[index % len(CODES)],
        }
        stable_fields |= {
            "sancionado": self.pick(NAMES),
            "fechaSancion": self.or_null(day),
        }
        stable_fields |= {
            "idPersona": self.pick([*range(20), "3", None]),
            "ejercicio": self.pick([2, 4, 5, "2", 2.0]),
        }
        drift_fields = {
            name: self.pick(AMOUNTS)
            for name in ("importe", "ayudaEquivalente", "presupuestoTotal")
        }
        drift_fields |= {
            name: self.day_text(self.pick(DAYS))
            for name in ("fechaConcesion", "finInhabilitacion")
        }
        drift_fields |= {
            name: self.chance(0.5) for name in ("abierto", "mrr", "tieneProyecto")
        }
        drift_fields |= {
            name: [self.tree(0) for _ in range(self.pick(range(4)))]
            for name in ("regiones", "fondos")
        }
        drift_fields |= {
            "inicioInhabilitacion": self.day_text(self.pick(DAYS[:5])),
            "instrumento": self.pick(["LOAN", "GIFT"]),
        }
        drift_fields |= {
            "beneficiario": self.pick(NAMES),
            "descripcion": self.pick(REGIONS),
            "urlBR": "https://a.example",
        }
        drift_fields |= {
            "children": [self.tree(3), self.tree(1)],
            "organo": self.drifted(levels | {"urlBR": "nested"}),
        }
        return self.drifted(stable_fields | levels | drift_fields, spared=stable_fields)

    def fill(self):
        self.pool = []
        for index in range(14):
            record = self.new_record(index)
            variants = [
                record | {"urlBR": "https://b.example"},
                record | {"abierto": "changed"},
            ]
            self.pool += [record, record, record, *variants, self.new_record(index)]
        self.add_extracts()
        self.add_history("grant_history", "id")
        self.add_history("call_history", "codigoConvocatoria")
        self.add_logs()
        self.add_commands()
        for table in ("grant_records", "grant_history", "call_history", "sync_runs"):
            self.tables[table] += [
                row for row in self.tables[table] if self.chance(0.15)
            ]
        for rows in self.tables.values():
            self.random.shuffle(rows)
        return self.tables

    def add_extracts(self):
        first_day = date(2025, 4, 29)
        years = [
            (date(year, 1, 1), min(date(year, 12, 31), first_day - timedelta(1)))
            for year in (2023, 2024, 2025)
        ]
        schedule = [
            (first_day, entity, "full", None, None)
            for entity in (*b.FULL_LOAD_ENTITIES, "unknown")
        ]
        schedule += [
            (first_day, entity, "backfill", *year)
            for entity in b.INCREMENTAL_ENTITIES
            for year in years
        ]
        for day in (
            date(2025, 4, 30),
            date(2025, 5, 1),
            date(2025, 5, 2),
            date(2025, 5, 5),
        ):
            schedule += [
                (day, entity, "full", None, None) for entity in b.FULL_LOAD_ENTITIES[7:]
            ]
            for entity, window in [
                *(
                    (entity, b.get_scheduled_window(day))
                    for entity in b.INCREMENTAL_ENTITIES
                ),
                (b.GRANTS, "daily"),
            ]:
                schedule.append(
                    (
                        day,
                        entity,
                        window,
                        day - timedelta(b.WINDOW_DAYS[window]),
                        day - timedelta(1),
                    )
                )
        for index, (day, entity, run_type, start, end) in enumerate(schedule):
            extract_id = index * 7919 % 1000 + 2**33
            started_at = b.utc_midnight(day.year, day.month, day.day) + timedelta(
                minutes=index, microseconds=index
            )
            error = self.pick(["timed out", ""]) if self.chance(0.03) else None
            self.tables["extracts"].append(
                (
                    extract_id,
                    entity,
                    run_type,
                    started_at,
                    self.or_null(start, 0.05),
                    end,
                    error,
                )
            )
            if not self.chance(0.08):
                self.land(
                    extract_id,
                    entity,
                    started_at,
                    is_spoilt=self.chance(0.3 if day.day in (29, 5) else 0.02),
                )

    def land(self, extract_id, entity, started_at, is_spoilt):
        def add_row(table, *values):
            fetched_at = started_at + timedelta(
                hours=self.pick([0, 0, 0, 1, 6, 7]), minutes=self.pick([0, 0, 4])
            )
            self.tables[table].append(
                (next(self.numbers), extract_id, fetched_at, *values)
            )

        records = self.random.sample(self.pool, 14)
        if entity in b.PLANS:
            records = [
                record for record in records if b.as_id(record["id"]) is not None
            ]
        payloads = [self.text(record) for record in records]
        if is_spoilt:
            payloads.append(
                self.pick(
                    [
                        self.pick(NON_OBJECTS),
                        "{}",
                        self.text(records[0] | {"fechaAlta": "2025-04-31"}),
                    ]
                )
            )

        if entity == b.GRANTS:
            for payload in payloads:
                start = self.pick(DAYS[-4:])
                add_row(
                    "grant_records",
                    start,
                    start + timedelta(self.pick([1, 3])),
                    self.or_null(self.pick(CODES)),
                    payload,
                )
        elif entity == "ayudasestado_busqueda":
            for page in range(6):
                if self.chance(0.2):
                    add_row(
                        "aid_pages",
                        page // 3,
                        page % 3,
                        self.or_null(9, 0.5),
                        self.pick([None, "[1,", "[] []", "{}"]),
                    )
                if not (is_spoilt and self.chance(0.2)):
                    add_row(
                        "aid_pages",
                        page // 3,
                        page % 3,
                        self.pick([3, 3, 1, None]),
                        f"[{','.join(payloads[page::6])}]",
                    )
        elif entity == "minimis_busqueda":
            for index in self.random.choices(range(12), k=10):
                reg_date = self.or_null(DAYS[index % len(DAYS)], 0.2 * is_spoilt)
                award_date = self.or_null(
                    date(2020, 1, 1) + timedelta([0, 1094, 1095, 1095][index % 4]), 0.03
                )
                ids = index or None, "100", 1, self.or_null(index % 3 + 18, 0.03)
                labels = "code", self.pick(["", "", "", "", None]), "rule", None, "LOAN"
                aid_amount = self.or_null(Decimal(150000 + index // 8), 0.03)
                add_row(
                    "minimis_rows",
                    *ids,
                    *labels,
                    award_date,
                    reg_date,
                    NAMES[index % len(NAMES)],
                    "farms",
                    aid_amount,
                )
        elif entity in b.CATALOGS:
            for payload in payloads:
                add_row("catalog_records", payload)
        else:
            for payload in payloads:
                add_row(
                    "listing_records",
                    self.pick(["C", "C", "C", "A", "G", "c", None]),
                    payload,
                )
            for year in (
                self.random.sample([2, 4, 5, "2"], 3)
                if entity == "grandesbeneficiarios_busqueda"
                else ()
            ):
                add_row(
                    "catalog_records",
                    (
                        "[]"
                        if is_spoilt and self.chance(0.2)
                        else json.dumps({"id": year})
                    ),
                )
            for record in (
                self.random.sample(self.pool, 9)
                if entity in (b.CALLS, *b.PLANS)
                else ()
            ):
                request_key = (
                    record["codigoConvocatoria"]
                    if entity == b.CALLS
                    else str(record["id"])
                )
                add_row(
                    "detail_responses",
                    request_key,
                    self.or_null(
                        self.pick(NON_OBJECTS)
                        if self.chance(0.3)
                        else self.text(record)
                    ),
                )

    def add_history(self, table, key_field):
        versions = {}
        for _ in range(70):
            record = (
                self.drifted(self.pick(self.pool))
                if self.chance(0.2)
                else self.pick(self.pool)
            )
            key = self.or_null(b.build_natural_key(record, key_field), 0.05) or "[99]"
            index = self.pick(range(len(TIMESTAMPS)))
            valid_to = self.or_null(
                self.pick(
                    [*TIMESTAMPS[index + 1 : index + 3] * 3, self.pick(TIMESTAMPS)]
                ),
                0.3,
            )
            payload = self.pick(NON_OBJECTS) if self.chance(0.08) else self.text(record)
            reg_date = self.or_null(
                self.pick(DAYS)
                if self.chance(0.2)
                else b.as_date(record.get("fechaAlta"))
            )
            is_current = (valid_to is None) != self.chance(0.1)
            row = (
                key,
                b.hash_record(record),
                TIMESTAMPS[index],
                valid_to,
                is_current,
                self.pick(TIMESTAMPS),
                reg_date,
                payload,
            )
            versions[key, index, payload] = row
        self.tables[table] = list(versions.values())

    def add_logs(self):
        for run_id in self.random.sample(range(1, 1000), 150):
            table = self.pick([b.GRANTS, b.CALLS, "sectores"])
            run = (
                run_id,
                table,
                self.pick(
                    ["full", "weekly", "weekly", "weekly", "monthly", "annual", "daily"]
                ),
            )
            start = self.pick(TIMESTAMPS[2:]) + timedelta(
                days=self.pick([0, 0, -1, -2, 5])
            )
            end = start + timedelta(
                hours=self.pick([0, 1, 6, 7]), microseconds=self.pick([0, 0, 250])
            )
            fetched_count = self.or_null(
                self.pick([100, 100, 101, 49, 50, 200, 203, 0])
            )
            candidates = [
                (0.9, "started", start, None, None, None, None, None),
                (0.75, "success", end, fetched_count, 1, self.or_null(2), 0, None),
                (0.2, "failed", end, None, None, None, None, self.or_null("broke")),
                (0.05, "paused", end, None, None, None, None, None),
            ]
            self.tables["sync_runs"] += [
                (*run, *event)
                for probability, *event in candidates
                if self.chance(probability)
            ]
            for _ in range(self.pick([0, 0, 1, 2])):
                error_fields = (
                    f"numConv={self.pick(CODES)}",
                    self.pick(NON_OBJECTS)[:200],
                    end,
                )
                self.tables["sync_errors"].append(
                    (next(self.numbers), run_id, table, *error_fields)
                )

    def add_commands(self):
        dates = [None] * 5 + [
            "2024-02-29",
            "2025-01-01",
            "2025-04-28",
            "2026-01-01",
            "2025-02-29",
            "2025-1-1",
            "",
        ]
        for command_id in range(300):
            entity = self.pick(
                [
                    *b.INCREMENTAL_ENTITIES,
                    *b.INCREMENTAL_ENTITIES,
                    "sectores",
                    "Sectores",
                    "",
                    None,
                ]
            )
            window = self.pick([*[None] * 5, *b.WINDOW_DAYS, "Weekly", ""])
            since = "2025-01-01\n" if self.chance(0.02) else self.pick(dates)
            self.tables["sync_commands"].append(
                (command_id, entity, self.pick(DAYS), window, since, self.pick(dates))
            )


def generate_edge_case_tables(seed):
    """Return the generated rows for every table, keyed by table name."""
    return EdgeCaseTableBuilder(seed).fill()
