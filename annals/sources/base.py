"""The staged batch format that every source produces for a sync.

A staged batch has one row per record, with these columns:

``extract_id``
    The extract the record belongs to.
``arrival``
    Arrival order within the extract. For duplicate keys, the latest record takes precedence.
``natural_key``, ``row_hash``, ``reg_date``
    The record's fingerprint.
``problem``
    Null for a valid record. ``rejected`` marks a response that is skipped and has a ``reject`` struct for
    the error log. Any other value fails the run, because missing records would be treated as deletions.
``content``
    A struct of the data stored in the history: ``payload`` for JSON, or the source columns for typed rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame

from annals.functions.columns import with_struct_fields
from annals.functions.fingerprints import RecordRules

REJECTED = "rejected"

# Reads a landing table by name, filtered to the extracts being staged.
LandingReader = Callable[[str], DataFrame]


class Source(Protocol):
    """A strategy for fetching an entity's records. Its result pages land in ``table``."""

    table: str

    def stage(self, read_landing: LandingReader, rules: RecordRules) -> DataFrame:
        """Build the staged batch from the landing tables."""


def stage_records(
    df: DataFrame, fingerprint: Column, arrival: str, *extra_exprs: str
) -> DataFrame:
    """Stage landing rows whose record is in ``payload``, adding the SQL expressions in ``extra_exprs``.

    Invalid payloads are set to null, because the redaction policy cannot have been applied to them.
    """
    return with_struct_fields(df, fingerprint).selectExpr(
        "extract_id",
        f"{arrival} AS arrival",
        "natural_key",
        "row_hash",
        "reg_date",
        "problem",
        "struct(if(row_hash IS NULL, NULL, coalesce(rewritten, payload)) AS payload) AS content",
        *extra_exprs,
    )


def append_faults(batch: DataFrame, invalid_rows: DataFrame, problem: str) -> DataFrame:
    """Append one error row to the staged batch for each of ``invalid_rows``, causing its extract to fail."""
    return batch.unionByName(
        invalid_rows.selectExpr("extract_id", f"'{problem}' AS problem"),
        allowMissingColumns=True,
    )
