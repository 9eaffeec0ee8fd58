"""Flatten the agency and region hierarchies and compute rollups over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.entities import AGENCIES, REGIONS, Entity
from annals.functions.fields import text, text_array
from annals.functions.structure import tree_nodes
from annals.operators.groups import aggregate_by_keys
from annals.operators.versions import union_with_label
from annals.reports.views import call_fields, grant_fields, total
from annals.sources.tables import LandingZone, read_current

_AGENCY_LEVELS = ("nivel1", "nivel2", "nivel3")


def agency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current grants over the three-level agency hierarchy, with exact distinct beneficiary counts."""
    levels = {name: text(name) for name in _AGENCY_LEVELS}
    grants = read_current(
        spark,
        data_dir,
        "grant_history",
        **levels,
        **grant_fields("person_id", "amount"),
    )
    totals = grants.rollup(*levels).agg(
        F.expr(f"{len(levels)} - bit_count(grouping_id()) AS level_no"),
        F.expr("count(*) AS grant_count"),
        F.expr("count(DISTINCT person_id) AS beneficiaries"),
        F.expr(f"{total('amount')} AS total_amount"),
    )
    return totals.where("grant_count > 0").selectExpr("level_no", "* EXCEPT (level_no)")


def flatten_trees(roots: DataFrame) -> DataFrame:
    """Explode the tree in each row's ``payload`` into one row per node."""
    return roots.select("*", F.inline(tree_nodes("payload"))).drop("payload")


def flatten_catalog_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested agency and region trees of every extract into rows with parent, depth and path."""
    landing = LandingZone(spark, data_dir)

    def read_roots(entity: Entity, table: str, sweep_expr: str) -> DataFrame:
        records = landing.rows_of(table, landing.extracts(entity.name))
        return records.selectExpr(
            "extract_id", f"{sweep_expr} AS sweep_value", "payload"
        )

    agencies = read_roots(AGENCIES, "listing_records", "sweep_value")
    regions = read_roots(REGIONS, "catalog_records", "string(NULL)")
    nodes = flatten_trees(
        union_with_label({AGENCIES.name: agencies, REGIONS.name: regions})
    )
    return nodes.selectExpr(
        "extract_id",
        "entity",
        "sweep_value",
        "array_join(path, '/') AS id_path",
        "element_at(path, -1) AS node_id",
        "try_element_at(path, -2) AS parent_id",
        "size(path) - 1 AS tree_depth",
        "description",
        "descendants",
    ).distinct()


def region_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up call budgets over the latest region tree.

    A call is counted once, with its full budget, for each region it lists and each of their ancestors.
    """
    landing = LandingZone(spark, data_dir)
    latest_runs = landing.latest_whole_runs(REGIONS.name)
    nodes = flatten_trees(landing.rows("catalog_records", latest_runs))
    ancestors = nodes.selectExpr(
        "description", "posexplode(reverse(path)) AS (height, region_id)"
    )
    region_closure = aggregate_by_keys(
        ancestors, ["description", "region_id"], is_direct="min(height) = 0"
    )

    region_names = text_array("regiones", "descripcion")
    calls = read_current(
        spark, data_dir, "call_history", names=region_names, **call_fields("budget")
    )
    call_regions = calls.selectExpr(
        "natural_key", "budget", "explode(array_distinct(names)) AS description"
    )
    # Add a row with a null call for every region, so that regions with no calls are still reported.
    pairs = call_regions.join(region_closure, "description").unionByName(
        region_closure, allowMissingColumns=True
    )
    return aggregate_by_keys(
        aggregate_by_keys(
            pairs, ["region_id", "natural_key", "budget"], is_direct="any(is_direct)"
        ),
        ["region_id"],
        direct_calls="count(natural_key) FILTER (WHERE is_direct)",
        total_calls="count(natural_key)",
        total_budget=total("budget"),
    )
