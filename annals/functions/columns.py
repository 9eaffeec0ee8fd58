"""Small helpers for building columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst inlines a projected expression into every filter and join condition that references it. It
    cannot inline generator output, so the struct is wrapped in a single-row generator.
    """
    return rows.select("*", F.inline(F.array(struct)))


def with_columns_evaluated_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add a column for each expensive SQL expression, evaluated once per row. See ``with_struct_fields``."""
    fields_sql = ", ".join(f"{sql} AS `{name}`" for name, sql in columns.items())
    computed_df = rows.selectExpr("*", f"struct({fields_sql}) AS _computed")
    return computed_df.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")


def bigint_array_sql(numbers: Iterable[int]) -> str:
    """Format integers as a SQL ``array<bigint>`` literal, which may be empty."""
    return (
        f"CAST(array({', '.join(f'{number}L' for number in numbers)}) AS array<bigint>)"
    )
