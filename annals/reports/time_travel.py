"""Time travel queries: point-in-time snapshots of the mirror and its change history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.audits.histories import read_histories
from annals.functions.dates import date_sql, timestamp_sql, start_of_day, utc_midnight
from annals.functions.fields import with_fields
from annals.functions.structure import field_differences
from annals.operators.groups import lag, aggregate_by_keys
from annals.operators.spans import join_as_of, overlap_join
from annals.operators.versions import (
    VERSION_ORDER,
    change_events,
    deduplicate_versions,
    valid_at_sql,
    key_columns,
    number_versions,
    numbered_without_payloads,
    get_rows_as_of,
)
from annals.reports.views import GRANT_FIELDS, call_fields, grant_fields, total
from annals.session import tidying_up
from annals.sources.tables import read_table


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = utc_midnight(2024, 10, 1)
) -> DataFrame:
    """Return a snapshot of the grant table as of the given timestamp."""
    return get_rows_as_of(read_table(spark, data_dir, "grant_history"), as_of).drop(
        "is_current", "synced_at"
    )


def compute_net_changes(
    history: DataFrame, old_ts: datetime, new_ts: datetime
) -> DataFrame:
    """Return the keys that differ between two timestamps, with ``change_type``, ``old_payload`` and ``new_payload``."""
    valid_at_old = valid_at_sql(timestamp_sql(old_ts))
    valid_at_new = valid_at_sql(timestamp_sql(new_ts))
    version_expr = "struct(valid_from, payload, row_hash)"
    version_pairs = aggregate_by_keys(
        history.where(f"{valid_at_old} OR {valid_at_new}"),
        ["natural_key"],
        old=f"max({version_expr}) FILTER (WHERE {valid_at_old})",
        new=f"max({version_expr}) FILTER (WHERE {valid_at_new})",
    )
    return version_pairs.where("old.row_hash IS DISTINCT FROM new.row_hash").selectExpr(
        "natural_key",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.payload AS old_payload",
        "new.payload AS new_payload",
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_ts: datetime = utc_midnight(2024, 10, 1),
    new_ts: datetime = utc_midnight(2025, 4, 1),
) -> DataFrame:
    """Return the net changes to grants between two timestamps, with their amount deltas."""
    changes = compute_net_changes(
        read_table(spark, data_dir, "grant_history"), old_ts, new_ts
    )
    changes = with_fields(changes, "old_payload", old_amount=GRANT_FIELDS["amount"])
    changes = with_fields(changes, "new_payload", new_amount=GRANT_FIELDS["amount"])
    return changes.selectExpr(
        "* EXCEPT (old_payload, new_payload)",
        "coalesce(new_amount, 0) - coalesce(old_amount, 0) AS amount_delta",
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive insert, update, delete and reinsert events from the grant history."""
    events = change_events(read_table(spark, data_dir, "grant_history"))
    return events.select(
        "natural_key", "version_no", "change_type", "changed_at", "row_hash"
    )


def find_changed_fields(history: DataFrame) -> DataFrame:
    """Return one row per version and top-level field that differs from the previous version."""
    later_versions = number_versions(history, previous_payload=lag("payload")).where(
        "version_no > 1"
    )
    differences = later_versions.select(
        "*", F.inline(field_differences("previous_payload", "payload"))
    )
    return differences.selectExpr(
        *key_columns(history),
        "version_no",
        "field_name",
        "valid_from AS changed_at",
        "old_value",
        "new_value",
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that changed in each new version of a grant or call, without requiring a payload schema."""
    return find_changed_fields(read_histories(spark, data_dir))


@tidying_up
def grants_with_call_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grant version to the call version in effect as of the grant version's ``valid_from``."""
    history = read_table(spark, data_dir, "grant_history").select(
        "natural_key", *VERSION_ORDER
    )
    grants = numbered_without_payloads(history, grant_fields("call_code"))
    fields = call_fields("call_code", "budget", "is_open")
    calls = with_fields(
        read_table(spark, data_dir, "call_history"), "payload", **fields
    )
    joined = join_as_of(
        grants.select("natural_key", "version_no", "valid_from", "call_code"),
        ["natural_key", "version_no"],
        "valid_from",
        calls.where("call_code IS NOT NULL").select(
            *VERSION_ORDER, "valid_to", *fields
        ),
        "call_code",
    )
    return joined.withColumnRenamed("version_valid_from", "call_valid_from")


def grant_call_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the grant and call histories into one timeline, with a new span whenever either changes."""
    grants = deduplicate_versions(
        read_table(spark, data_dir, "grant_history"),
        **grant_fields("call_code", "amount"),
    )
    calls = deduplicate_versions(
        read_table(spark, data_dir, "call_history"),
        **call_fields("call_code", "budget"),
    )
    call_spans = calls.selectExpr(
        "call_code", "valid_from AS call_from", "valid_to AS call_to", "budget"
    )
    pairs = overlap_join(
        grants,
        call_spans,
        ["call_code"],
        ("valid_from", "valid_to"),
        ("call_from", "call_to"),
    )
    return pairs.selectExpr(
        "natural_key",
        "call_code",
        "greatest(valid_from, call_from) AS span_from",
        "least(valid_to, call_to) AS span_to",
        "amount",
        "budget",
    )


def monthly_restated_totals(
    spark: SparkSession,
    data_dir: str,
    first_report: date = date(2024, 2, 1),
    last_report: date = date(2025, 4, 1),
) -> DataFrame:
    """Show how each award year's grant count and total were restated from one monthly report to the next."""
    versions = deduplicate_versions(
        read_table(spark, data_dir, "grant_history"),
        **grant_fields("award_date", "amount"),
    )
    # Versions open and close at run timestamps, so many share a span. Pre-aggregate before exploding by report date.
    span_totals = aggregate_by_keys(
        versions.selectExpr("*", "year(award_date) AS award_year"),
        ["award_year", "valid_from", "valid_to"],
        grants="count(*)",
        amount="sum(amount)",
    )
    report_dates = (
        f"sequence({date_sql(first_report)}, {date_sql(last_report)}, INTERVAL 1 MONTH)"
    )
    valid_at_report = valid_at_sql(start_of_day("report_date"))
    totals = aggregate_by_keys(
        span_totals.selectExpr("*", f"explode({report_dates}) AS report_date"),
        ["report_date", "award_year"],
        grant_count=f"sum(if({valid_at_report}, grants, 0))",
        total_amount=total(f"if({valid_at_report}, amount, 0)"),
    )
    previous_total = (
        "lag(total_amount) OVER (PARTITION BY award_year ORDER BY report_date)"
    )
    return totals.selectExpr(
        "*", f"CAST(total_amount - {previous_total} AS decimal(38,2)) AS amount_change"
    )
