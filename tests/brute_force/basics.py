"""Shared helpers for loading tables as lists of rows and for parsing and canonicalizing JSON."""

import hashlib
import json
import re
from collections import defaultdict, namedtuple
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ZERO = Decimal("0.00")
WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30, "annual": 365}

GRANTS = "concesiones_busqueda"
CALLS = "convocatorias"
PLANS = ("planesestrategicos", "planesestrategicos_vigencia")
CATALOGS = (
    "sectores",
    "actividades",
    "finalidades",
    "beneficiarios",
    "instrumentos",
    "objetivos",
    "convocatorias_ultimas",
    "regiones",
    "grandesbeneficiarios_anios",
)
SWEEP_PARAMS = {
    "organos": ("idAdmon", "CALO"),
    "organos_agrupacion": ("idAdmon", "CALO"),
    "reglamentos": ("ambito", "CAMSPG"),
}
INCREMENTAL_ENTITIES = (
    GRANTS,
    "ayudasestado_busqueda",
    "minimis_busqueda",
    "partidospoliticos_busqueda",
    "convocatorias_busqueda",
    CALLS,
)
FULL_LOAD_ENTITIES = (
    *CATALOGS,
    *SWEEP_PARAMS,
    *PLANS,
    "sanciones_busqueda",
    "grandesbeneficiarios_busqueda",
    "planesestrategicos_busqueda",
)


class Tables:
    """Lazily loads each Parquet table in a directory as an attribute holding its rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        vars(self)[name] = [row_type(**values) for values in table.to_pylist()]
        return vars(self)[name]

    def of(self, table, extract):
        """Return the rows of ``table`` that belong to ``extract``, in ingestion order."""
        return sorted(
            (
                row
                for row in getattr(self, table)
                if row.extract_id == extract.extract_id
            ),
            key=lambda row: row[0],
        )

    def runs(self, *entities):
        return sorted(
            (e for e in self.extracts if e.entity in entities), key=lambda e: e.run_ts
        )

    def latest_whole(self, entity):
        return [e for e in self.runs(entity) if e.fetch_error is None][-1:]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def utc_midnight(year, month, day):
    return datetime(year, month, day, tzinfo=UTC)


def to_epoch_micros(ts):
    return (ts - utc_midnight(1970, 1, 1)) // timedelta(microseconds=1)


def within(day, start, end):
    return None not in (day, start, end) and start <= day <= end


def get_scheduled_window(day):
    if (day.month, day.day) in ((1, 1), (5, 1), (9, 1)):
        return "annual"
    return "monthly" if day.weekday() == 0 else "weekly"


def parse_json(text, expected_type=dict):
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def parse_json_fields(text):
    return parse_json(text) or {}


def canonical(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(name)}:{canonical(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(sorted(map(canonical, value))) + "]"
    return json.dumps(value, ensure_ascii=False)


def hash_record(record):
    return (
        hashlib.sha256(canonical(record).encode()).hexdigest()
        if isinstance(record, dict)
        else None
    )


def build_natural_key(record, *key_fields):
    if not isinstance(record, dict) or not all(name in record for name in key_fields):
        return None
    return "[" + ",".join(canonical(record[name]) for name in key_fields) + "]"


def as_text(value):
    return value if isinstance(value, str) else None


def as_flag(value):
    return value if isinstance(value, bool) else None


def as_object(value):
    return value if isinstance(value, dict) else {}


def as_array(value):
    return value if isinstance(value, list) else []


def as_id(value):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_money(value):
    if type(value) not in (int, float) and not re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", as_text(value) or ""
    ):
        return None
    amount = Decimal(str(value))
    return (
        amount.quantize(ZERO, ROUND_HALF_UP)
        if abs(amount) < Decimal("9999999999999999.995")
        else None
    )


def as_date(value, pattern="[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"):
    try:
        return (
            date(*map(int, value.split("-")))
            if re.fullmatch(pattern, as_text(value) or "")
            else None
        )
    except ValueError:
        return None


def as_tax_id(name):
    token = (as_text(name) or "").lstrip(" ").split(" ")[0]
    return (
        None
        if not token or "*" in token
        else re.sub("[a-z]", lambda match: match[0].upper(), token)
    )


def sum_amounts(amounts):
    return sum((amount for amount in amounts if amount is not None), ZERO)


def age(version):
    return version.valid_from, version.payload


def get_latest_records(rows):
    return [
        max(versions, key=age)
        for versions in group_by(rows, lambda row: row.natural_key).values()
    ]


def current(history):
    return get_latest_records(row for row in history if row.is_current)


def group_versions_by_key(history):
    """Return each key's distinct versions, oldest first."""
    return [
        sorted(versions, key=age)
        for versions in group_by(set(history), lambda row: row.natural_key).values()
    ]


def is_valid_at(row, ts):
    return row.valid_from <= ts and (row.valid_to is None or row.valid_to > ts)
