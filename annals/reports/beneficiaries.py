"""Beneficiary reports: rankings, cross-register totals, aid ceilings, bans and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.entities import SANCTIONS
from annals.functions.columns import with_columns_evaluated_once
from annals.functions.dates import start_of_day
from annals.functions.fields import day, tax_id, text, with_fields
from annals.operators.components import connected_components
from annals.operators.groups import first_per_group, aggregate_by_keys, top_n_per_group
from annals.operators.joins import lookup_join
from annals.operators.spans import overlap_join
from annals.reports.views import read_current_grants, grant_fields, total
from annals.session import materialize, tidying_up
from annals.sources.tables import LandingZone, read_table


def top_beneficiaries(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank the top ``count`` beneficiaries by total aid for each award year and government level."""
    grants = read_current_grants(
        spark,
        data_dir,
        "person_id",
        "award_date",
        "aid_equivalent",
        "agency_level",
        "beneficiary",
    )
    valid_grants = grants.dropna(subset=["person_id", "award_date", "aid_equivalent"])
    group_keys = ["award_year", "agency_level"]
    person_totals = aggregate_by_keys(
        valid_grants.selectExpr("*", "year(award_date) AS award_year"),
        [*group_keys, "person_id"],
        beneficiary="min(beneficiary)",
        aid_total=total("aid_equivalent"),
        grant_count="count(*)",
    )
    ranked = top_n_per_group(
        person_totals, group_keys, "aid_total DESC, person_id", count, "aid_rank"
    )
    return ranked.select(
        *group_keys, "aid_rank", "person_id", "beneficiary", "aid_total", "grant_count"
    )


def get_latest_small_awards(df: DataFrame) -> DataFrame:
    """Return the latest record for each small award, dropping it if its person id or award date is null."""
    latest = first_per_group(
        df.where("id_concesion IS NOT NULL"), ["id_concesion"], "record_id DESC"
    )
    awards = latest.select(
        "id_concesion", "id_persona", "fecha_concesion", "ayuda_equivalente"
    )
    return awards.where("id_persona IS NOT NULL AND fecha_concesion IS NOT NULL")


def cross_register_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each beneficiary's yearly aid in the grant register and the small-aid register.

    An award may be listed in both, so the totals are kept separate to avoid double counting.
    """
    grants = read_current_grants(
        spark, data_dir, "person_id", "award_date", "aid_equivalent"
    ).selectExpr(
        "person_id",
        "year(award_date) AS award_year",
        "aid_equivalent AS aid",
        "true AS is_grant",
    )
    small_awards = get_latest_small_awards(
        read_table(spark, data_dir, "minimis_rows")
    ).selectExpr("id_persona", "year(fecha_concesion)", "ayuda_equivalente", "false")
    return aggregate_by_keys(
        grants.union(small_awards).dropna(subset=["person_id", "award_year"]),
        ["person_id", "award_year"],
        grant_count="count_if(is_grant)",
        grant_aid=total("if(is_grant, aid, 0)"),
        minimis_count="count_if(NOT is_grant)",
        minimis_aid=total("if(is_grant, 0, aid)"),
    )


def minimis_rolling_totals(
    spark: SparkSession, data_dir: str, ceiling: int = 300_000, period_days: int = 1095
) -> DataFrame:
    """Compute the beneficiary's rolling ``period_days`` total at each small award, and flag totals over ``ceiling``."""
    awards = get_latest_small_awards(read_table(spark, data_dir, "minimis_rows"))
    daily_keys = ["id_persona", "fecha_concesion"]
    # Pre-aggregate by day so that window partitions have at most one row per date, even for skewed keys.
    daily_totals = aggregate_by_keys(
        awards, daily_keys, awards="count(*)", aid=total("ayuda_equivalente")
    )
    # A sliding window sum is recomputed for every row. Subtracting two cumulative sums takes a single pass.
    cumulative_window = "PARTITION BY id_persona ORDER BY unix_date(fecha_concesion)"
    expired_window = f"{cumulative_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {period_days} PRECEDING"

    def rolling_sum_sql(column: str) -> str:
        return f"sum({column}) OVER ({cumulative_window}) - coalesce(sum({column}) OVER ({expired_window}), 0)"

    rolling_totals = daily_totals.selectExpr(
        *daily_keys,
        f"{rolling_sum_sql('awards')} AS rolling_count",
        f"CAST({rolling_sum_sql('aid')} AS decimal(38,2)) AS rolling_aid",
    )
    totals = lookup_join(
        awards.drop("ayuda_equivalente"), rolling_totals, daily_keys, "inner"
    )
    return totals.selectExpr("*", f"rolling_aid > {ceiling} AS over_ceiling")


def build_ban_periods(sanctions: DataFrame) -> DataFrame:
    """Split each tax id's bans into non-overlapping periods, each with a constant set of active bans.

    A period runs from ``first_day`` (inclusive) to ``next_day`` (exclusive), which is null if it is open-ended.
    """
    parsed = with_fields(
        sanctions,
        "payload",
        name=text("sancionado"),
        start=day("inicioInhabilitacion"),
        last=day("finInhabilitacion"),
    )
    bans = (
        parsed.selectExpr(f"{tax_id('name')} AS tax_id", "start", "last")
        .where("tax_id IS NOT NULL AND start <= coalesce(last, start)")
        .distinct()
    )
    # Emit a +1 start event and a -1 end event per ban. The end event's date is null for an open-ended ban.
    events = bans.selectExpr(
        "tax_id", "start", "stack(2, start, 1, last + 1, -1) AS (first_day, step)"
    )
    daily_deltas = aggregate_by_keys(
        events,
        ["tax_id", "first_day"],
        step="sum(step)",
        lifted="min(start) FILTER (WHERE step < 0)",
    )
    ascending_window = "PARTITION BY tax_id ORDER BY first_day NULLS LAST"
    lookahead_window = "PARTITION BY tax_id ORDER BY first_day DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    periods = daily_deltas.selectExpr(
        "tax_id",
        "first_day",
        f"lead(first_day) OVER ({ascending_window}) AS next_day",
        f"sum(step) OVER ({ascending_window}) AS bans",
        f"min(lifted) OVER ({lookahead_window}) AS first_ban_start",
    )
    return periods.where("bans > 0")


@tidying_up
def grants_during_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants awarded while the beneficiary was banned from aid, according to the latest sanctions list."""
    landing = LandingZone(spark, data_dir)
    latest_runs = landing.latest_whole_runs(SANCTIONS.name)
    grants = read_current_grants(spark, data_dir, "beneficiary", "award_date", "amount")
    flagged_grants = overlap_join(
        with_columns_evaluated_once(grants, tax_id=tax_id("beneficiary")).select(
            "natural_key", "tax_id", "award_date", "amount"
        ),
        build_ban_periods(landing.rows("listing_records", latest_runs)),
        ["tax_id"],
        (start_of_day("award_date"), None),
        (start_of_day("first_day"), start_of_day("next_day")),
    )
    return flagged_grants.drop("first_day", "next_day")


@tidying_up
def identity_clusters(mentions: DataFrame) -> DataFrame:
    """Cluster the ``person_id`` values that share a tax id in ``beneficiary``, directly or transitively."""
    parsed = mentions.where("person_id IS NOT NULL").selectExpr(
        "person_id", f"{tax_id('beneficiary')} AS tax_id"
    )
    pairs = materialize(parsed.distinct(), "person-tax-ids")
    # Link each person to the minimum person id for the tax id, which needs one edge per person instead of one per pair.
    valid_pairs = pairs.where("tax_id IS NOT NULL")
    min_person_ids = aggregate_by_keys(valid_pairs, ["tax_id"], holder="min(person_id)")
    edges = (
        lookup_join(valid_pairs, min_person_ids, ["tax_id"])
        .where("person_id <> holder")
        .select("person_id", "holder")
    )
    clusters = connected_components(edges).toDF("person_id", "least")

    # A tax id belongs to exactly one cluster, so attributing it to its minimum person id counts it once.
    tax_id_counts = pairs.selectExpr("person_id", "0 AS held").union(
        min_person_ids.selectExpr("holder", "1")
    )
    persons = aggregate_by_keys(tax_id_counts, ["person_id"], held="sum(held)").join(
        clusters, "person_id", "left"
    )
    members = persons.selectExpr(
        "person_id", "coalesce(least, person_id) AS cluster_id", "held"
    )
    cluster_sizes = aggregate_by_keys(
        members, ["cluster_id"], cluster_size="count(*)", tax_ids="sum(held)"
    )
    return lookup_join(members.drop("held"), cluster_sizes, ["cluster_id"])


def beneficiary_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the person ids that belong to one beneficiary, across all versions and both registers."""
    fields = grant_fields("person_id", "beneficiary")
    grants = with_fields(
        read_table(spark, data_dir, "grant_history"), "payload", **fields
    ).select(*fields)
    small_awards = read_table(spark, data_dir, "minimis_rows").select(
        "id_persona", "beneficiario"
    )
    return identity_clusters(grants.union(small_awards))
