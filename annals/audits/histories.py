"""Integrity, freshness and lineage checks for history tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from annals.entities import CALLS, GRANTS, in_entities_sql
from annals.functions import fields
from annals.functions.dates import (
    WINDOW_DAYS,
    date_sql,
    get_lookback_range,
    start_of_day,
    utc_date_sql,
)
from annals.functions.fingerprints import RecordRules, fingerprint
from annals.operators.groups import (
    SkewSafeWindow,
    preceding_max,
    lead,
    aggregate_by_keys,
)
from annals.operators.joins import lookup_join
from annals.operators.spans import overlap_join
from annals.operators.versions import (
    change_events,
    deduplicate_versions,
    key_columns,
    number_versions,
    union_with_label,
)
from annals.sources.tables import read_current, read_table

# History table name for each entity that has one among the input tables.
HISTORY_TABLES = {GRANTS: "grant_history", CALLS: "call_history"}

# The source removes a grant once this many calendar years have passed since its award.
RETENTION_YEARS = 4


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the grant and call histories, labelling each row with its ``entity``."""
    return union_with_label(
        {
            entity.name: read_table(spark, data_dir, table)
            for entity, table in HISTORY_TABLES.items()
        }
    )


def find_duplicate_current_keys(history: DataFrame) -> DataFrame:
    """Find keys with multiple current rows, flagging exact duplicates that are safe to drop."""
    metadata_cols = [name for name in history.columns if name != "payload"]
    digests = history.where("is_current").selectExpr(
        *metadata_cols, "unhex(sha2(payload, 256)) AS digest"
    )
    key_stats = aggregate_by_keys(
        aggregate_by_keys(digests, digests.columns, copies="count(*)"),
        key_columns(history),
        current_rows="sum(copies)",
        distinct_rows="count(*)",
        distinct_hashes="count(DISTINCT row_hash)",
        is_repairable="count(*) = 1",
    )
    return key_stats.where("current_rows > 1")


def find_duplicate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants and calls with multiple current rows, which inflate counts and cause join fan-out."""
    return find_duplicate_current_keys(read_histories(spark, data_dir))


def find_version_violations(history: DataFrame, rules: RecordRules) -> DataFrame:
    """Return one row per version and violation: a bad validity interval, wrong current flag or payload mismatch."""
    checks = {
        "overlap": "earlier_end > unix_micros(valid_from)",
        "empty_span": "valid_to <= valid_from",
        "wrong_flag": "is_current <> (valid_to IS NULL)",
        "stale_hash": "row_hash IS DISTINCT FROM actual.row_hash",
        "wrong_key": "natural_key IS DISTINCT FROM actual.natural_key",
        "wrong_reg_date": "reg_date IS DISTINCT FROM actual.reg_date",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{violation}', NULL)"
        for violation, condition in checks.items()
    )
    versions = number_versions(
        history,
        earlier_end=preceding_max(f"coalesce(unix_micros(valid_to), {2**63 - 1})"),
    )
    return versions.withColumn("actual", fingerprint("payload", rules)).selectExpr(
        "natural_key",
        "version_no",
        f"explode(array_compact(array({violations_sql}))) AS fault",
        "valid_from",
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all integrity violations in the grant and call histories. Valid histories produce no rows."""
    return union_with_label(
        {
            entity.name: find_version_violations(
                read_table(spark, data_dir, table), entity.rules
            )
            for entity, table in HISTORY_TABLES.items()
        }
    )


def freshness_and_retention(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 29)
) -> DataFrame:
    """Count current grants that are stale or can no longer be verified, by registration month.

    A grant is unverified if it has not been synced for a month, beyond the window if only a backfill would
    fetch it again, and past retention if the source should already have removed it.
    """
    month_ago = start_of_day(date_sql(as_of - timedelta(WINDOW_DAYS["monthly"])))
    annual_start, _ = get_lookback_range("annual", as_of)
    grants = read_current(
        spark, data_dir, "grant_history", award_date=fields.day("fechaConcesion")
    )
    return aggregate_by_keys(
        grants.selectExpr("*", "trunc(reg_date, 'month') AS reg_month"),
        ["reg_month"],
        current_keys="count(*)",
        oldest_synced_at="min(synced_at)",
        unverified_keys=f"count_if(synced_at < {month_ago})",
        beyond_window_keys=f"count_if(reg_date < {date_sql(annual_start)})",
        past_retention_keys=f"count_if(year(award_date) < {as_of.year - RETENTION_YEARS})",
    )


def compute_change_lags(history: DataFrame) -> DataFrame:
    """Count changes by type and by the narrowest lookback window that would have captured them.

    Inserts from the initial load are excluded because they do not reflect when records arrive.
    """
    (initial_load_date,) = history.selectExpr(utc_date_sql("min(valid_from)")).first()
    window_cases_sql = " ".join(
        f"WHEN lag <= {days} THEN '{name}'" for name, days in WINDOW_DAYS.items()
    )
    events = (
        change_events(history)
        .where(
            f"change_type <> 'insert' OR {utc_date_sql('changed_at')} <> {date_sql(initial_load_date)}"
        )
        .selectExpr(
            "change_type", f"datediff({utc_date_sql('changed_at')}, reg_date) AS lag"
        )
        .selectExpr(
            "*",
            f"CASE WHEN lag IS NULL THEN 'unknown' {window_cases_sql} ELSE 'backfill' END AS narrowest_window",
        )
    )
    lag_stats = aggregate_by_keys(
        events,
        ["change_type", "narrowest_window"],
        changes="count(*)",
        mean_lag_days="avg(lag)",
    )
    return lag_stats.selectExpr(
        "*", "changes / sum(changes) OVER (PARTITION BY change_type) AS type_share"
    )


def change_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from grant registration to insert, update or delete, to help tune lookback windows."""
    return compute_change_lags(read_table(spark, data_dir, "grant_history"))


def run_lineage(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Count the versions that each run opened and closed.

    Each timestamp is attributed to the table's latest run that started at or before it. Timestamps before
    the first run are counted in a row with a null ``run_id``.
    """
    run_keys = ["table_name", "run_id"]
    start_events = events.where("event = 'started'").selectExpr(
        *run_keys, "run_type", "occurred_at AS started_at"
    )
    runs = SkewSafeWindow.of(start_events, "table_name").scan(
        start_events,
        ["started_at", "run_id"],
        distinct=True,
        next_start=lead("started_at"),
    )
    version_boundaries = deduplicate_versions(histories).selectExpr(
        "entity AS table_name",
        "stack(2, valid_from, true, valid_to, false) AS (instant, opens)",
    )
    boundary_counts = aggregate_by_keys(
        version_boundaries.where("instant IS NOT NULL"),
        ["table_name", "instant"],
        opened="count_if(opens)",
        closed="count_if(NOT opens)",
    )
    attributed = overlap_join(
        boundary_counts,
        runs.select(*run_keys, "started_at", "next_start"),
        ["table_name"],
        ("instant", None),
        ("started_at", "next_start"),
        keep_unmatched=True,
    )
    counts = aggregate_by_keys(
        attributed, ["table_name", "instant", "opened", "closed"], run_id="max(run_id)"
    )
    lineage = aggregate_by_keys(
        counts.unionByName(start_events, allowMissingColumns=True),
        run_keys,
        run_type="max(run_type)",
        versions_opened="coalesce(sum(opened), 0)",
        versions_closed="coalesce(sum(closed), 0)",
    )
    successes = (
        events.where("event = 'success'")
        .selectExpr(*run_keys, "true AS succeeded")
        .distinct()
    )
    return lookup_join(lineage, successes, run_keys).selectExpr(
        *run_keys,
        "run_type",
        "succeeded IS NOT NULL AS has_success",
        "versions_opened",
        "versions_closed",
    )


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stored versions to runs, exposing data written by runs that never logged success."""
    events = read_table(spark, data_dir, "sync_runs").where(
        in_entities_sql("table_name", HISTORY_TABLES)
    )
    return run_lineage(read_histories(spark, data_dir), events)
