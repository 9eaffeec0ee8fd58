"""Compute the natural key, content hash and registration date of schemaless JSON records."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions import fields
from annals.functions.batched import batched_udf
from annals.functions.canonical import (
    to_canonical_json,
    to_compact_json,
    decode,
    digest,
)
from annals.functions.columns import with_columns_evaluated_once, with_struct_fields
from annals.functions.flat_records import FlatRecords
from annals.functions.redaction import Redaction

NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"
BAD_DATE = "bad_date"

# `rewritten` holds the record's JSON when it differs from the input: tagged, redacted or extracted from a page.
FINGERPRINT = "struct<natural_key:string,row_hash:string,reg_date:date,problem:string,rewritten:string>"

_DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def _parse_date(value: Any) -> date | None:
    match = _DATE.fullmatch(value) if isinstance(value, str) else None
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


@dataclass(frozen=True)
class RecordRules:
    """Rules for identifying and comparing an entity's records.

    Attributes:
        key_fields: Fields whose values, serialized as a JSON array, form the natural key.
        date_field: Registration date field. If set, it is required in every record.
        ignored_fields: Top-level fields that are stored but excluded from change detection.
        redaction: Applied before hashing, so changes to a removed field do not create a new version.
    """

    key_fields: tuple[str, ...] = ()
    date_field: str | None = None
    ignored_fields: tuple[str, ...] = ()
    redaction: Redaction | None = None

    def __post_init__(self) -> None:
        excluded_fields = set(self.ignored_fields) | (
            self.redaction.fields if self.redaction else set()
        )
        conflicting_fields = excluded_fields & {*self.key_fields, self.date_field}
        if conflicting_fields:
            raise ValueError(
                f"key and date fields cannot be ignored or redacted: {sorted(conflicting_fields)}"
            )

    def policy(self) -> dict[str, Any]:
        """Return the rules to persist with a history table, whose keys and hashes are only valid under them."""
        return {
            "key_fields": list(self.key_fields),
            "ignored_fields": sorted(set(self.ignored_fields)),
            "redacted_fields": sorted(self.redaction.fields) if self.redaction else [],
            "treatments": self.redaction.treatments() if self.redaction else {},
            "secret_mark": self.redaction and self.redaction.secret_mark,
        }

    def key(self, record: dict) -> bytes | None:
        """Return the natural key of a parsed record, or ``None`` if a key field is missing."""
        try:
            return b"[%b]" % b",".join(
                [to_canonical_json(record[name]) for name in self.key_fields]
            )
        except KeyError:
            return None

    def describe(self, record: Any, rewrite: bool) -> tuple:
        """Compute the ``FINGERPRINT`` of a parsed record. The record is mutated and should not be reused."""
        if not isinstance(record, dict):
            return None, None, None, NOT_OBJECT, None
        if self.redaction:
            self.redaction.apply(record)
        rewritten = to_compact_json(record) if rewrite or self.redaction else None
        reg_date = _parse_date(record.get(self.date_field))
        key = self.key(record)
        error_code = (
            MISSING_KEY
            if key is None
            else BAD_DATE if self.date_field and reg_date is None else None
        )
        for name in self.ignored_fields:
            record.pop(name, None)
        is_canonical = rewritten and b"[" not in rewritten and not self.ignored_fields
        return (
            key,
            digest(rewritten if is_canonical else to_canonical_json(record)),
            reg_date,
            error_code,
            rewritten,
        )

    def describe_flat(self, payloads: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the row indices and ``FINGERPRINT`` structs of the valid flat records in a batch."""
        flat_records = FlatRecords(payloads)
        nulls = pa.nulls(len(flat_records.rows), pa.string())
        key_parts = [flat_records.value(name) for name in self.key_fields] or [
            nulls.fill_null("")
        ]
        keys = pc.binary_join_element_wise(
            "[", pc.binary_join_element_wise(*key_parts, ","), "]", ""
        )
        raw_dates = (
            flat_records.value(self.date_field) if self.date_field else nulls
        ).dictionary_encode()
        dates = pa.array(
            [
                _parse_date(decode(raw_date, str))
                for raw_date in raw_dates.dictionary.to_pylist()
            ],
            pa.date32(),
        )
        columns = {
            "natural_key": keys,
            "row_hash": pa.array(
                list(map(digest, flat_records.canonical(self.ignored_fields))),
                pa.string(),
            ),
            "reg_date": dates.take(raw_dates.indices),
            "problem": nulls,
            "rewritten": nulls,
        }
        is_valid = pc.and_(
            keys.is_valid(), pc.or_(columns["reg_date"].is_valid(), not self.date_field)
        )
        fingerprints = pa.record_batch(columns).to_struct_array()
        return flat_records.rows[
            is_valid.to_numpy(zero_copy_only=False)
        ], fingerprints.filter(is_valid)


def fingerprint(payload: Column | str, rules: RecordRules = RecordRules()) -> Column:
    """Compute the ``FINGERPRINT`` of each record in a JSON string column."""
    return _get_fingerprint_udf(SparkSession.active().sparkContext, rules)(payload)


@lru_cache(maxsize=64)
def _get_fingerprint_udf(
    _context: SparkContext, rules: RecordRules
) -> Callable[..., Column]:
    """Return the fingerprint UDF, cached per SparkContext because pickling it takes longer than a small sync."""

    def fingerprint_record(text: str | None) -> tuple:
        return rules.describe(decode(text), rewrite=False)

    return batched_udf(
        fingerprint_record,
        FINGERPRINT,
        None if rules.redaction else rules.describe_flat,
    )


def fingerprint_and_value(
    payload: Column | str, rules: RecordRules, field: str
) -> Column:
    """Compute a record's ``FINGERPRINT``, plus a ``value`` that encodes ``field`` as a single-field natural key."""
    single_field_rules = RecordRules((field,))

    def fingerprint_with_value(text: str | None) -> tuple:
        record = decode(text)
        value = single_field_rules.key(record or {})
        return *rules.describe(record, rewrite=False), value

    return batched_udf(
        fingerprint_with_value, FINGERPRINT.replace(">", ",value:string>")
    )(payload)


def tagged_fingerprint(
    payload: Column | str, rules: RecordRules, field: str, tag: Column | str
) -> Column:
    """Compute a record's ``FINGERPRINT`` after setting a field that the source omits from its response."""

    def fingerprint_tagged(text: str | None, value: str | int) -> tuple:
        record = decode(text)
        return rules.describe(
            None if record is None else record | {field: value}, rewrite=True
        )

    return batched_udf(fingerprint_tagged, FINGERPRINT)(payload, tag)


def page_fingerprints(
    body: Column | str, rules: RecordRules, keep_text: bool
) -> Column:
    """Compute the ``FINGERPRINT`` of each record in a result page, or null if the page is not a JSON array."""

    def fingerprint_page(text: str | None) -> list[tuple] | None:
        page = decode(text, list)
        return (
            None
            if page is None
            else [rules.describe(record, keep_text) for record in page]
        )

    return batched_udf(fingerprint_page, f"array<{FINGERPRINT}>")(body)


def canonical_form(payload: Column | str) -> Column:
    """Return a record's canonical JSON, whose SHA-256 is its ``row_hash``, or null if it is not an object."""

    def canonicalize(text: str | None) -> bytes | None:
        record = decode(text)
        return None if record is None else to_canonical_json(record)

    def canonicalize_flat(payloads: pa.Array) -> tuple[np.ndarray, pa.Array]:
        flat_records = FlatRecords(payloads)
        return flat_records.rows, pa.array(flat_records.canonical(), pa.string())

    return batched_udf(canonicalize, "string", canonicalize_flat)(payload)


def natural_key_from_value(value: Column | str) -> Column:
    """Build a single-field natural key from a string or integer column."""
    # Spark escapes the same characters as canonical JSON, but uses uppercase hex digits.
    parts = F.regexp_extract_all(
        F.to_json(F.array(value)), F.lit(r"\\u....|\\.|[^\\]+"), 0
    )
    return F.array_join(
        F.transform(
            parts, lambda p: F.when(p.startswith("\\u"), F.lower(p)).otherwise(p)
        ),
        "",
    )


def with_natural_key(
    rows: DataFrame, key_field: str, **field_specs: fields.Field
) -> DataFrame:
    """Replace ``payload`` with its ``natural_key`` and the requested fields, for jobs that do not need a hash.

    Nearly all keys are integers and are built in the JVM. Only the remaining records fall back to Python.
    """

    def extract_key(text: str | None) -> bytes | None:
        return None if text is None else rules.key(decode(text) or {})

    rules = RecordRules((key_field,))
    parsed_df = fields.with_fields(
        rows, "payload", _integer=fields.integer(key_field), **field_specs
    )
    # Null out unneeded payloads first so they are not buffered while Python processes the batch.
    fallback_df = with_columns_evaluated_once(
        parsed_df, _other="if(_integer IS NULL, payload, NULL)"
    ).drop("payload")
    key = F.coalesce(
        F.expr("'[' || _integer || ']'"), batched_udf(extract_key, "string")("_other")
    )
    return with_struct_fields(fallback_df, F.struct(key.alias("natural_key"))).drop(
        "_integer", "_other"
    )
