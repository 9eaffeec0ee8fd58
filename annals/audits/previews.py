"""Read-only comparisons of landed grant extracts against the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.audits.extracts import fingerprint_grants
from annals.entities import GRANTS
from annals.functions import fields
from annals.functions.columns import with_columns_evaluated_once
from annals.functions.dates import split_date_ranges
from annals.functions.fingerprints import with_natural_key
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.operators.reconcile import Scope, change_type_sql
from annals.session import materialize, tidying_up
from annals.sources.tables import LandingZone, read_current


def classify_changes(stored: DataFrame, batch: DataFrame, scope: Scope) -> DataFrame:
    """Classify the change a batch would make to each key. Both inputs must have one row per ``natural_key``."""
    existing = stored.selectExpr("natural_key", "row_hash AS old_hash", "reg_date")
    incoming = batch.selectExpr("natural_key", "row_hash AS new_hash")
    change_sql = change_type_sql("old_hash", "reg_date", "new_hash", scope)
    changes = with_columns_evaluated_once(
        existing.join(incoming, "natural_key", "full"), change_type=change_sql
    ).where("change_type IS NOT NULL")
    return changes.select("natural_key", "change_type", "old_hash", "new_hash")


def classify_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-key changes that the latest complete grant extract would make to the stored history."""
    landing = LandingZone(spark, data_dir)
    latest_runs = landing.latest_whole_runs(GRANTS.name)
    records = fingerprint_grants(landing.rows("grant_records", latest_runs))
    batch = aggregate_by_keys(
        records.where("natural_key IS NOT NULL"),
        ["natural_key"],
        row_hash="max_by(row_hash, record_id)",
    )
    scope = GRANTS.sighting(latest_runs[0]).scope if latest_runs else Scope()
    return classify_changes(
        read_current(spark, data_dir, "grant_history"), batch, scope
    )


def _explode_date_ranges(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each range into one row per ``reg_date``, so dates can be matched to ranges with an equi-join."""
    return ranges.where(f"{start_col} <= {end_col}").selectExpr(
        "*", f"explode(sequence({start_col}, {end_col})) AS reg_date"
    )


@tidying_up
def dry_run_diff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes each grant extract would make alone. A high ``deleted_share`` indicates a truncated fetch."""
    landing = LandingZone(spark, data_dir)
    windows = landing.extracts(GRANTS.name).select(
        "extract_id", "window_start", "window_end"
    )
    current = read_current(spark, data_dir, "grant_history")
    stored = materialize(
        current.selectExpr("natural_key", "row_hash AS old_hash", "reg_date"),
        "current-hashes",
    )

    deduplicated = aggregate_by_keys(
        fingerprint_grants(landing.table("grant_records")),
        ["extract_id", "natural_key"],
        copies="count(*)",
        new_hash="max_by(row_hash, record_id)",
    )
    joined = lookup_join(
        deduplicated.join(stored, "natural_key", "left"),
        windows,
        ["extract_id"],
        "inner",
    )
    batch_stats = aggregate_by_keys(
        with_columns_evaluated_once(
            joined, change=change_type_sql("old_hash", "reg_date", "new_hash")
        ),
        ["extract_id"],
        fetched="sum(if(natural_key IS NULL, 0, copies))",
        unusable="sum(if(natural_key IS NULL, copies, 0))",
        inserted="count_if(natural_key IS NOT NULL AND change = 'inserted')",
        updated="count_if(change = 'updated')",
        touched="count_if(change = 'touched')",
        still_there="count_if(reg_date BETWEEN window_start AND window_end)",
    )
    daily_counts = aggregate_by_keys(stored, ["reg_date"], keys="count(*)")
    window_days = _explode_date_ranges(windows, "window_start", "window_end")
    scope_counts = aggregate_by_keys(
        window_days.join(daily_counts, "reg_date"), ["extract_id"], in_scope="sum(keys)"
    )

    counts = (
        windows.select("extract_id")
        .join(batch_stats, "extract_id", "left")
        .join(scope_counts, "extract_id", "left")
    )
    return counts.fillna(0).selectExpr(
        "* EXCEPT (still_there)",
        "in_scope - still_there AS soft_deleted",
        "try_divide(soft_deleted, in_scope) AS deleted_share",
    )


def _count_keys_per_range(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the distinct ``keys`` in each date range, also matching on ``extract_id`` if ``df`` has it.

    Keys with the same set of dates (almost always a single date) are pre-aggregated before the join to ranges.
    """
    shared_cols = [name for name in df.columns if name in ranges.columns]
    key_dates = aggregate_by_keys(
        df, [*shared_cols, "natural_key"], days="sort_array(collect_set(reg_date))"
    )
    date_set_counts = aggregate_by_keys(
        key_dates, [*shared_cols, "days"], keys="count(*)"
    ).selectExpr("*", "explode(days) AS reg_date")
    joined = date_set_counts.join(
        _explode_date_ranges(ranges, "range_start", "range_end"),
        [*shared_cols, "reg_date"],
    )
    return aggregate_by_keys(
        joined.drop("reg_date").distinct(), ranges.columns, keys="sum(keys)"
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, range_days: int = 28
) -> DataFrame:
    """Compare source and mirror key counts over ranges of each extract's window, to find what to re-sync.

    Daily counts may differ because of records registered at midnight; this evens out over longer ranges.
    """
    landing = LandingZone(spark, data_dir)
    windows = landing.extracts(GRANTS.name).where("fetch_error IS NULL")
    ranges = split_date_ranges(
        windows, "window_start", "window_end", range_days
    ).selectExpr("extract_id", "chunk_start AS range_start", "chunk_end AS range_end")
    fetched = with_natural_key(
        landing.table("grant_records"),
        "id",
        reg_date=fields.day(GRANTS.rules.date_field),
    )
    source_keys = fetched.where("natural_key IS NOT NULL").select(
        "extract_id", "natural_key", "reg_date"
    )
    stored_keys = (
        landing.table("grant_history")
        .where("is_current")
        .select("natural_key", "reg_date")
    )
    counts = ranges
    for count_col, df in {
        "source_keys": source_keys,
        "stored_keys": stored_keys,
    }.items():
        counts = counts.join(
            _count_keys_per_range(df, ranges).withColumnRenamed("keys", count_col),
            ranges.columns,
            "left",
        )
    return counts.fillna(0).selectExpr("*", "source_keys - stored_keys AS difference")
