"""Sources that land one record per row: plain scans, parameter sweeps and typed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions import typed
from annals.functions.columns import with_struct_fields
from annals.functions.fingerprints import (
    BAD_DATE,
    RecordRules,
    fingerprint,
    fingerprint_and_value,
    tagged_fingerprint,
)
from annals.operators.joins import lookup_join
from annals.operators.reconcile import METADATA_COLUMNS
from annals.sources.base import LandingReader, stage_records, append_faults


@dataclass(frozen=True)
class Records:
    """A source with one JSON record per landing row."""

    table: str

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        return stage_records(
            read_landing(self.table), fingerprint("payload", rules), "record_id"
        )


@dataclass(frozen=True)
class ParameterSweepSource:
    """A catalog that must be fetched once per parameter value.

    Responses do not include the value, so each record is tagged with it. All values are staged as one batch,
    because reconciling one value on its own would close the rows of the others.
    """

    parameter: str
    values: tuple[str, ...]
    table: str = "listing_records"

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        listing = read_landing(self.table)
        filtered = listing.where(listing.sweep_value.isin(*self.values))
        return stage_records(
            filtered,
            tagged_fingerprint("payload", rules, self.parameter, "sweep_value"),
            "record_id",
        )


@dataclass(frozen=True)
class CatalogSweepSource:
    """A listing filtered to records whose ``field`` matches an id in a catalog fetched in the same run.

    ``catalog`` is the endpoint that lists the ids, and ``parameter`` is the request parameter used to send them.
    """

    field: str
    catalog: str
    parameter: str
    table: str = "listing_records"

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        catalog = with_struct_fields(
            read_landing("catalog_records"),
            fingerprint("payload", RecordRules(("id",))),
        )
        valid_ids = catalog.selectExpr(
            "extract_id", "natural_key AS value", "true AS is_valid"
        ).distinct()
        records = stage_records(
            read_landing(self.table),
            fingerprint_and_value("payload", rules, self.field),
            "record_id",
            "value",
        )
        filtered = lookup_join(records, valid_ids, ["extract_id", "value"]).where(
            "is_valid OR problem IS NOT NULL"
        )
        return append_faults(
            filtered.drop("value", "is_valid"),
            catalog.where("problem IS NOT NULL"),
            "bad_catalog",
        )


@dataclass(frozen=True)
class TypedRowSource:
    """A source with one record per landing row, already in typed columns. Staging uses no Python UDFs."""

    table: str

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        df = read_landing(self.table)
        return stage_typed(
            df, content_columns(df), rules, F.col("extract_id"), F.col("record_id")
        )


@dataclass(frozen=True)
class RowToJsonSource:
    """A source that serializes each typed row back to its original JSON record."""

    table: str

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        df = read_landing(self.table)
        records = df.withColumn(
            "payload", typed.to_record_json(df.schema, content_columns(df))
        )
        return stage_records(
            records.select("extract_id", "record_id", "payload"),
            fingerprint("payload", rules),
            "record_id",
        )


def content_columns(df: DataFrame) -> list[str]:
    """Return the source columns of a typed landing table, excluding ingestion metadata."""
    return [
        name
        for name in df.columns
        if name not in ("record_id", "extract_id", "fetched_at")
    ]


def stage_typed(
    df: DataFrame,
    content_cols: Sequence[str],
    rules: RecordRules,
    extract_id: Column,
    arrival: Column,
) -> DataFrame:
    """Stage typed rows, using ``content_cols`` as the record content."""
    if rules.redaction:
        raise ValueError(
            "redaction applies to JSON records; drop or replace typed columns with a select"
        )
    if conflicting_cols := set(content_cols) & set(METADATA_COLUMNS):
        raise ValueError(
            f"rename the columns that a history needs for itself: {sorted(conflicting_cols)}"
        )
    reg_date = (
        typed.column(rules.date_field) if rules.date_field else F.lit(None)
    ).try_cast("date")
    return df.select(
        extract_id.alias("extract_id"),
        arrival.alias("arrival"),
        typed.natural_key(df.schema, rules.key_fields).alias("natural_key"),
        typed.row_hash(df.schema, set(content_cols) - set(rules.ignored_fields)).alias(
            "row_hash"
        ),
        reg_date.alias("reg_date"),
        F.when(reg_date.isNull() & bool(rules.date_field), BAD_DATE).alias("problem"),
        F.struct(*map(typed.column, content_cols)).alias("content"),
    )
