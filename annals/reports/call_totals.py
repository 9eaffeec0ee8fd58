"""Grant totals and budget utilization per call."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from annals.functions.dates import from_micros, timestamp_sql, to_micros, utc_midnight
from annals.operators.groups import aggregate_by_keys
from annals.operators.versions import deduplicate_versions, valid_at_sql
from annals.reports.views import (
    get_latest_calls_by_code,
    read_current_grants,
    grant_fields,
    total,
)
from annals.session import new_work_folder
from annals.sinks.keyed import KeyedTable
from annals.sources.tables import read_table

_SUM_AGGREGATES = {
    "grant_count": "sum(grant_count)",
    "total_amount": total("total_amount"),
}
_IS_ZERO_TOTAL = "grant_count = 0 AND total_amount = 0"


class CallTotals(KeyedTable):
    """A persisted table of each call's grant count and total amount, maintained incrementally from deltas."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, ["call_code"])

    def add(self, grants: DataFrame, step: int) -> None:
        """Add or subtract grants according to their ``sign`` (1 or -1). Calls with no remaining grants are deleted."""
        deltas = grants.selectExpr(
            "call_code", "bigint(sign) AS grant_count", "sign * amount AS total_amount"
        )
        self.upsert(
            aggregate_by_keys(deltas, ["call_code"], **_SUM_AGGREGATES),
            step,
            delete_if=_IS_ZERO_TOTAL,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Sum the rows for each call, since upserted rows are deltas rather than replacements."""
        return aggregate_by_keys(
            df, ["call_code"], **_SUM_AGGREGATES, _step="max(_step)"
        ).selectExpr("*", f"{_IS_ZERO_TOTAL} AS _deleted")

    def refresh(self, history: DataFrame, as_of: datetime) -> None:
        """Refresh the totals to ``as_of``, reading only the versions opened or closed since the last refresh.

        The timestamp is stored with the totals, which makes the refresh idempotent.
        """
        if self.has(to_micros(as_of)):
            return
        is_active = valid_at_sql(timestamp_sql(as_of))
        is_changed, sign = is_active, "1"
        if (last_step := self.step()) is not None:
            since = timestamp_sql(from_micros(last_step))
            was_opened = f"valid_from > {since} AND {is_active}"
            was_closed = f"{valid_at_sql(since)} AND valid_to <= {timestamp_sql(as_of)}"
            is_changed = f"({was_opened}) OR ({was_closed})"
            sign = f"if({is_active}, 1, -1)"
        versions = deduplicate_versions(
            history.where(is_changed), **grant_fields("call_code", "amount")
        )
        self.add(
            versions.where("call_code IS NOT NULL").selectExpr("*", f"{sign} AS sign"),
            to_micros(as_of),
        )


def refresh_call_totals(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    timestamps: Sequence[datetime] = (
        utc_midnight(2025, 3, 1),
        utc_midnight(2025, 4, 1),
        utc_midnight(2025, 4, 29),
    ),
) -> DataFrame:
    """Refresh the per-call totals stored at ``table_dir`` to each timestamp in order, and return them."""
    totals = CallTotals(spark, table_dir or new_work_folder(spark, "call-totals"))
    for as_of in timestamps:
        totals.refresh(read_table(spark, data_dir, "grant_history"), as_of)
    return totals.read()


def call_budget_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each call's budget with the amount granted under it, including totals for grants with no matching call."""
    grants = read_current_grants(
        spark, data_dir, "call_code", "person_id", "amount"
    ).where("call_code IS NOT NULL")
    # Spark plans the distinct count by call and person first, which spreads a skewed call across all tasks.
    grant_totals = aggregate_by_keys(
        grants,
        ["call_code"],
        grants="count(*)",
        persons="count(DISTINCT person_id)",
        amount=total("amount"),
    )
    budgets = get_latest_calls_by_code(
        read_table(spark, data_dir, "call_history"), "budget"
    )
    return budgets.join(grant_totals, "call_code", "full").selectExpr(
        "call_code",
        "natural_key IS NOT NULL AS has_call",
        "budget",
        "coalesce(grants, 0) AS grant_count",
        "coalesce(persons, 0) AS beneficiaries",
        "coalesce(amount, 0) AS granted",
        "if(budget > 0, double(granted) / double(budget), NULL) AS used_share",
    )
