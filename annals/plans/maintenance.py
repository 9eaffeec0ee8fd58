"""Jobs that repair or migrate a stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.entities import CALLS, GRANTS, SMALL_AID
from annals.functions.fingerprints import RecordRules, fingerprint
from annals.operators.groups import (
    SkewSafeWindow,
    row_number,
    lag,
    running_sum,
    aggregate_by_keys,
)
from annals.operators.versions import VERSION_ORDER
from annals.plans.policies import migrate_to_records
from annals.session import materialize, tidying_up
from annals.sinks.target import Target
from annals.sources.tables import read_table


def deduplicate_current_rows(history_df: DataFrame) -> DataFrame:
    """Remove exact duplicates among current rows, leaving closed rows unchanged."""
    return (
        history_df.where("is_current")
        .distinct()
        .unionByName(history_df.where("NOT is_current"))
    )


def rehash_and_compact(
    history_df: DataFrame, ignored_fields: Sequence[str]
) -> DataFrame:
    """Recompute hashes without the ignored fields, and merge consecutive versions with the same hash.

    Versions are merged only if their validity intervals are contiguous, which preserves deletion gaps. Adds
    each resulting version's ``version_no`` and its number of original versions as ``merged_versions``.
    """
    new_hash = fingerprint(
        "payload", RecordRules(ignored_fields=tuple(ignored_fields))
    )["row_hash"]
    rehashed_df = history_df.withColumn("row_hash", F.coalesce(new_hash, "row_hash"))

    numbered_df = SkewSafeWindow.of(history_df, "natural_key").scan(
        rehashed_df,
        VERSION_ORDER,
        distinct=True,
        place=row_number(),
        previous_hash=lag("row_hash"),
        previous_end=lag("valid_to"),
        then={
            "version_no": running_sum(
                "if(row_hash = previous_hash AND valid_from = previous_end, 0, 1)"
            )
        },
    )
    merged_df = aggregate_by_keys(
        numbered_df,
        ["natural_key", "version_no", "row_hash"],
        opening="min_by(struct(valid_from, reg_date, payload), place)",
        closing="max_by(struct(valid_to, is_current), place)",
        synced_at="max(synced_at)",
        merged_versions="count(*)",
    )
    return merged_df.selectExpr(
        "natural_key",
        "row_hash",
        "opening.valid_from",
        "closing.*",
        "synced_at",
        "opening.reg_date",
        "opening.payload",
        "int(version_no) AS version_no",
        "merged_versions",
    )


def repair_duplicate_current(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the grant history without duplicate current rows, which inflate counts and joins."""
    table = Target.open(spark, target_dir).history(GRANTS.name)
    table.replace(
        deduplicate_current_rows(read_table(spark, data_dir, "grant_history"))
    )
    return table.read()


@tidying_up
def rehash_and_compact_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    ignored_fields: Sequence[str] = ("abierto",),
) -> DataFrame:
    """Publish the call history under a new fingerprint policy, so the next sync creates no spurious versions.

    The table stores the original columns and the policy, which later syncs adopt. The result also includes the version counts.
    """
    history_df = read_table(spark, data_dir, "call_history")
    migrated_df = materialize(
        rehash_and_compact(history_df, ignored_fields), "migrated"
    )
    policy = CALLS.with_rules(ignored_fields=tuple(ignored_fields)).rules.policy()
    Target.open(spark, target_dir).history(CALLS.name).replace(
        migrated_df.select(*history_df.columns), policy=policy
    )
    return migrated_df


def migrate_small_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the small-aid history of the target at ``data_dir`` to full JSON records and return it.

    The first sync from the source would also migrate it. This job allows the rewrite to be scheduled separately.
    """
    target = Target.existing(spark, data_dir)
    migrate_to_records(target, SMALL_AID)
    return target.history(SMALL_AID.name).read()
