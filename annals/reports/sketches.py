"""Approximate aggregations using bounded-size data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.audits.extracts import fingerprint_grants
from annals.entities import GRANTS
from annals.functions.fields import with_fields
from annals.operators.groups import aggregate_by_keys
from annals.reports.views import read_current_grants, grant_fields
from annals.session import new_work_folder
from annals.sinks.table import Table
from annals.sources.tables import LandingZone, read_table

# 2**16 HyperLogLog registers give a standard error of about 0.4%, in 64 KiB.
_HLL_BITS = 16

# A theta sketch of 2**15 entries has a standard error of about 0.55%, in 256 KiB.
_THETA_BITS = 15

# Approximate number of theta sketches per block in the pairwise comparison.
_SKETCHES_PER_BLOCK = 32

# A KLL sketch is exact up to this many values, and has a rank error of about 0.04% beyond that.
_KLL_SIZE = 8192


def _persist_sketches(
    sketches: DataFrame, location: str | None, label: str
) -> DataFrame:
    table = Table(
        sketches.sparkSession, location or new_work_folder(sketches.sparkSession, label)
    )
    table.replace(sketches)
    return table.read()


def approx_distinct_beneficiaries(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct beneficiaries by registration month, by year and overall.

    One sketch per month is stored at ``sketch_dir``, and these are merged for the coarser grains.
    """
    current = read_table(spark, data_dir, "grant_history").where(
        "is_current AND reg_date IS NOT NULL"
    )
    grants = with_fields(current, "payload", **grant_fields("person_id")).where(
        "person_id IS NOT NULL"
    )
    monthly_sketches = aggregate_by_keys(
        grants.selectExpr("trunc(reg_date, 'month') AS month", "person_id"),
        ["month"],
        row_count="count(*)",
        persons=f"hll_sketch_agg(person_id, {_HLL_BITS})",
    )
    periods = _persist_sketches(
        monthly_sketches, sketch_dir, "beneficiary-sketches"
    ).selectExpr(
        "*",
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (grain, period_start)",
    )
    return aggregate_by_keys(
        periods,
        ["grain", "period_start"],
        row_count="sum(row_count)",
        beneficiaries="hll_sketch_estimate(hll_union_agg(persons))",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of grant amounts per instrument and award year.

    The sketch stores integer cents, so every estimate is exactly one of the group's amounts.
    """
    grants = read_current_grants(
        spark, data_dir, "instrument", "award_date", "amount"
    ).where("amount IS NOT NULL")
    sketches = aggregate_by_keys(
        grants.selectExpr(
            "instrument",
            "year(award_date) AS award_year",
            "bigint(amount * 100) AS cents",
        ),
        ["instrument", "award_year"],
        grant_count="count(*)",
        cents=f"kll_sketch_agg_bigint(cents, {_KLL_SIZE})",
    )
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS decimal(18,2)) AS p{percentile}"
        for percentile in (50, 90, 99)
    ]
    return sketches.selectExpr("* EXCEPT (cents)", *quantile_exprs)


def approx_extract_overlap(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate the content overlap between each grant extract and every earlier one.

    The records are scanned once to build one sketch per extract at ``sketch_dir``. Sketches are cross-joined in
    blocks, so each is replicated once per block instead of once per pair.
    """
    landing = LandingZone(spark, data_dir)
    complete_extracts = landing.extracts(GRANTS.name).where("fetch_error IS NULL")
    records = fingerprint_grants(
        landing.rows_of("grant_records", complete_extracts)
    ).where("row_hash IS NOT NULL")
    extract_sketches = aggregate_by_keys(
        records, ["extract_id"], content=f"theta_sketch_agg(row_hash, {_THETA_BITS})"
    )
    sketches = _persist_sketches(extract_sketches, sketch_dir, "extract-sketches")

    last_block = sketches.count() // _SKETCHES_PER_BLOCK
    member_expr = "struct(struct(run_ts, extract_id) AS run, theta_sketch_estimate(content) AS size, content)"
    blocks = aggregate_by_keys(
        sketches.join(complete_extracts, "extract_id").selectExpr(
            "*", f"pmod(hash(extract_id), {last_block + 1}) AS block"
        ),
        ["block"],
        members=f"collect_list({member_expr})",
    )
    block_pairs = blocks.selectExpr(
        "members AS others", f"explode(sequence(0, {last_block})) AS block"
    ).join(blocks, "block")
    overlap_expr = """struct(
        earlier.run.extract_id AS earlier_id,
        later.run.extract_id AS later_id,
        earlier.size AS earlier_size,
        later.size AS later_size,
        least(theta_sketch_estimate(theta_intersection(earlier.content, later.content)), earlier.size, later.size)
            AS shared_size)"""
    pairs_expr = f"transform(members, later -> transform(filter(others, other -> other.run < later.run), earlier -> {overlap_expr}))"
    return block_pairs.selectExpr(f"inline(flatten({pairs_expr}))")
