"""Data quality checks for landed extracts, run before they are merged into a history table.

The checks support both ``LandingZone`` layouts, except for those on result pages, typed rows and request
boundaries. A fetch writes none of these: it validates its own pages and stores complete records.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.entities import (
    CALLS,
    DETAIL_ENTITIES,
    ENTITIES,
    GRANTS,
    SMALL_AID,
    STATE_AID,
)
from annals.functions import fields, typed
from annals.functions.columns import with_struct_fields
from annals.functions.fingerprints import canonical_form, fingerprint, with_natural_key
from annals.functions.structure import path_differences, shape
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.operators.versions import union_with_label
from annals.session import materialize, page_read_settings
from annals.sources.base import REJECTED
from annals.sources.pages import check_request_completeness, explode_pages
from annals.sources.records import content_columns
from annals.sources.tables import LandingZone, read_table

# Fields shared by a call's listing and detail records, mapped to their paths in the detail record.
SHARED_CALL_FIELDS = {
    "id": "id",
    "mrr": "mrr",
    "descripcion": "descripcion",
    "fechaRecepcion": "fechaRecepcion",
    "nivel1": "organo.nivel1",
    "nivel2": "organo.nivel2",
    "nivel3": "organo.nivel3",
}


def _read_raw_records(landing: LandingZone, *table_names: str) -> DataFrame:
    """Union landed tables into the columns ``source_table``, ``row_id``, ``extract_id`` and ``payload``."""

    def normalize_schema(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{df.columns[0]} AS row_id", "extract_id", f"{df.columns[-1]} AS payload"
        )

    return union_with_label(
        {name: normalize_schema(landing.table(name)) for name in table_names},
        "source_table",
    )


def _materialize_page_rows(df: DataFrame) -> DataFrame:
    """Eagerly materialize rows read from result pages, so the caller's reads keep their usual batch size."""
    with page_read_settings(df.sparkSession):
        return materialize(df, "from-pages")


def fingerprint_grants(records: DataFrame) -> DataFrame:
    """Replace each landed grant's payload with its key, hash, registration date and validation error."""
    return with_struct_fields(records, fingerprint("payload", GRANTS.rules)).drop(
        "payload", "rewritten"
    )


def canonical_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the canonical text and hash of every listing, catalog and detail record."""
    records = _read_raw_records(
        LandingZone(spark, data_dir),
        "listing_records",
        "catalog_records",
        "detail_responses",
    )
    canonicalized = records.select(
        "source_table", "row_id", canonical_form("payload").alias("canonical")
    )
    return canonicalized.selectExpr("*", "sha2(canonical, 256) AS row_hash")


def typed_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key, canonical text and hash of every small-aid row from its typed columns, in the JVM."""
    df = read_table(spark, data_dir, SMALL_AID.source.table)
    content_cols = content_columns(df)
    canonicalized = df.select(
        "record_id",
        typed.natural_key(df.schema, SMALL_AID.rules.key_fields).alias("natural_key"),
        typed.canonical_row(df.schema, content_cols).alias("canonical"),
    )
    return canonicalized.selectExpr("*", "sha2(canonical, 256) AS row_hash")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed extract's run would fail, and why, for all entities. Does not need a target."""
    landing = LandingZone(spark, data_dir)
    # Entities with the same source and rules are staged together.
    names_by_config = defaultdict(list)
    for entity in map(landing.delivered, ENTITIES.values()):
        names_by_config[entity.source, entity.rules].append(entity.name)
    staged_dfs = [
        source.stage(
            partial(landing.rows_of, extracts=landing.extracts(*names)), rules
        ).select("extract_id", "problem")
        for (source, rules), names in names_by_config.items()
    ]
    validation_stats = aggregate_by_keys(
        reduce(DataFrame.union, staged_dfs),
        ["extract_id"],
        usable="count_if(problem IS NULL)",
        rejected=f"count_if(problem = '{REJECTED}')",
        faults=f"count_if(problem <> '{REJECTED}')",
        first_fault=f"min(nullif(problem, '{REJECTED}'))",
    )
    extracts = landing.extracts(*ENTITIES).select("extract_id", "entity", "fetch_error")
    extract_stats = extracts.join(
        _materialize_page_rows(validation_stats), "extract_id", "left"
    ).fillna(0)
    return extract_stats.selectExpr(
        "*", "fetch_error IS NOT NULL OR faults > 0 AS run_fails"
    )


def stage_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed grant with its validation error and a flag for whether its extract would fail."""
    records = (
        LandingZone(spark, data_dir)
        .table("grant_records")
        .select("record_id", "extract_id", "payload")
    )
    # Materialize once: both the output rows and the per-extract failure flags need the expensive fingerprints.
    staged = materialize(fingerprint_grants(records).distinct(), "staged-grants")
    failing = (
        staged.where("problem IS NOT NULL")
        .selectExpr("extract_id", "true AS run_fails")
        .distinct()
    )
    return lookup_join(
        staged, materialize(failing, "failing-extracts"), ["extract_id"]
    ).fillna({"run_fails": False})


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate grants within each extract, keeping the last record and flagging conflicting duplicates."""
    keyed = fingerprint_grants(
        LandingZone(spark, data_dir).table("grant_records")
    ).where("natural_key IS NOT NULL")
    variants = aggregate_by_keys(
        keyed,
        ["extract_id", "natural_key", "row_hash"],
        n="count(*)",
        last_id="max(record_id)",
    )
    return aggregate_by_keys(
        variants,
        ["extract_id", "natural_key"],
        copies="sum(n)",
        variants="count(*)",
        is_conflict="count(*) > 1",
        kept_record_id="max(last_id)",
        row_hash="max_by(row_hash, last_id)",
    )


def scan_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest fetch attempt of every state-aid page into keyed, fingerprinted records."""
    return _materialize_page_rows(
        explode_pages(read_table(spark, data_dir, "aid_pages"), STATE_AID.rules)
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request was fetched completely, a precondition for applying deletes."""
    return _materialize_page_rows(
        check_request_completeness(read_table(spark, data_dir, "aid_pages"))
    )


def check_request_boundaries(records: DataFrame) -> DataFrame:
    """Count the shared keys and gap days between consecutive date-range requests in each extract.

    ``outside_keys`` counts the keys a request returned that are dated outside its range.
    """
    keyed = with_natural_key(
        records, "id", reg_date=fields.day(GRANTS.rules.date_field)
    ).selectExpr(
        "extract_id",
        "struct(date_from, date_to) AS request",
        "natural_key",
        "reg_date < date_from OR reg_date >= date_to AS is_outside",
    )
    # A key has at most one row per request here, so window partitions are bounded by the extract's request count.
    request_keys = aggregate_by_keys(
        keyed, ["extract_id", "request", "natural_key"], is_outside="any(is_outside)"
    ).selectExpr(
        "*",
        "lead(request) OVER (PARTITION BY extract_id, natural_key ORDER BY request) AS seen_next_in",
    )
    request_pair_counts = aggregate_by_keys(
        request_keys,
        ["extract_id", "request", "seen_next_in"],
        keys="count(natural_key)",
        outside="count_if(is_outside AND natural_key IS NOT NULL)",
    )
    # Of the later requests that share keys with this one, only the earliest can be adjacent to it.
    requests = aggregate_by_keys(
        request_pair_counts,
        ["extract_id", "request"],
        key_count="sum(keys)",
        outside_keys="sum(outside)",
        nearest="min(seen_next_in)",
        shared="min_by(keys, seen_next_in)",
    )
    return requests.selectExpr(
        "*", "lead(request) OVER (PARTITION BY extract_id ORDER BY request) AS next"
    ).selectExpr(
        "extract_id",
        "request.*",
        "key_count",
        "outside_keys",
        "CASE WHEN next = nearest THEN shared WHEN next IS NOT NULL THEN 0 END AS shared_with_next",
        "datediff(next.date_from, request.date_to) AS gap_days",
    )


def boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check adjacent grant requests for overlaps and gaps, and count out-of-range keys at midnight boundaries."""
    return check_request_boundaries(read_table(spark, data_dir, "grant_records"))


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each key's detail lookup outcome, so failures can be retried before they are mistaken for deletes."""
    landing = LandingZone(spark, data_dir)
    extracts = landing.extracts(*(entity.name for entity in DETAIL_ENTITIES))
    key_cols = ["extract_id", "request_key"]
    responses = fields.with_fields(
        landing.rows_of("detail_responses", extracts), "body", usable=fields.is_object()
    )
    key_flags = responses.selectExpr(
        *key_cols, "true AS answered", "usable", "body IS NOT NULL AS has_body"
    )
    for source in dict.fromkeys(entity.source for entity in DETAIL_ENTITIES):
        source_extracts = landing.extracts(
            *(entity.name for entity in DETAIL_ENTITIES if entity.source == source)
        )
        listings = source.listed(landing.rows_of(source.table, source_extracts)).where(
            "request_key IS NOT NULL"
        )
        key_flags = key_flags.union(
            listings.selectExpr(*key_cols, "false", "false", "false")
        )
    coverage = aggregate_by_keys(
        key_flags,
        key_cols,
        responses="count_if(answered)",
        outcome="""CASE
                       WHEN every(answered) THEN 'unlisted'
                       WHEN NOT any(answered) THEN 'unanswered'
                       WHEN any(usable) THEN 'ok'
                       WHEN any(has_body) THEN 'malformed'
                       ELSE 'not_found'
                   END""",
    )
    return lookup_join(coverage, landing.table("extracts"), ["extract_id"]).select(
        *key_cols, "entity", "responses", "outcome"
    )


def listing_detail_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between a call's listing and detail records from the same run."""
    landing = LandingZone(spark, data_dir)
    extracts = landing.extracts(CALLS.name)
    join_keys = ["extract_id", "request_key"]

    listings = CALLS.source.listed(landing.rows_of("listing_records", extracts)).where(
        "request_key IS NOT NULL"
    )
    responses = fields.with_fields(
        landing.rows_of("detail_responses", extracts), "body", usable=fields.is_object()
    )
    latest_listings = first_per_group(listings, join_keys, "record_id DESC").select(
        *join_keys, "payload"
    )
    latest_details = first_per_group(
        responses.where("usable"), join_keys, "response_id DESC"
    ).select(*join_keys, "body")
    differences = path_differences("payload", "body", SHARED_CALL_FIELDS)
    mismatches = latest_listings.join(latest_details, join_keys).select(
        *join_keys, F.inline(differences)
    )
    return mismatches.toDF(
        "extract_id", "call_code", "field_name", "listing_value", "detail_value"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each entity's records, and when each was first and last seen."""
    landing = LandingZone(spark, data_dir)
    records = _read_raw_records(
        landing,
        "grant_records",
        "listing_records",
        "catalog_records",
        "detail_responses",
    )
    schemas = records.select(
        "source_table",
        "extract_id",
        F.explode(F.array(shape("payload"))).alias("shape"),
    )
    # Nearly all records share a few schemas, so aggregate before exploding their fields.
    schema_counts = aggregate_by_keys(
        schemas.where("shape IS NOT NULL"),
        ["source_table", "extract_id", "shape"],
        n="count(*)",
    )
    run_schemas = lookup_join(
        schema_counts,
        landing.table("extracts").select("extract_id", "entity", "run_ts"),
        ["extract_id"],
        "inner",
    )

    # The appended NULL entry represents the whole record and provides the totals.
    entries_sql = (
        "array_append(map_entries(from_json(shape, 'map<string,string>')), NULL)"
    )
    source_keys = ["source_table", "entity"]
    field_keys = [*source_keys, "field_name", "json_type"]
    field_counts = aggregate_by_keys(
        run_schemas.selectExpr(
            "*", f"inline({entries_sql}) AS (field_name, json_type)"
        ),
        field_keys,
        records="sum(n)",
        first_run_ts="min(run_ts)",
        last_run_ts="max(run_ts)",
    )
    field_counts = materialize(field_counts, "field-counts")
    totals = field_counts.where("field_name IS NULL").selectExpr(
        *source_keys, "records AS objects"
    )
    return lookup_join(
        field_counts.where("field_name IS NOT NULL"), totals, source_keys
    ).selectExpr(
        *field_keys,
        "records",
        "records / objects AS record_share",
        "first_run_ts",
        "last_run_ts",
    )
