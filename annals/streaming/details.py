"""Streaming jobs for detail lookup responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from annals.entities import CALLS
from annals.functions.fields import is_object, with_fields
from annals.functions.fingerprints import fingerprint
from annals.operators.groups import SkewSafeWindow, last_non_null
from annals.operators.joins import lookup_join, filter_by_keys
from annals.reports.views import call_fields
from annals.session import cached, new_work_folder
from annals.sinks.keyed import KeyedTable
from annals.sinks.table import Table
from annals.sources.details import REJECT_EXCERPT_LENGTH
from annals.sources.tables import read_table, stream_table
from annals.streaming.runner import run_available_now, foreach_batch

_LOOKUP_KEYS = ["extract_id", "request_key"]


def route_responses(
    responses: DataFrame, extracts: DataFrame, location: str
) -> DataStreamWriter:
    """Append responses that are JSON objects to the ``accepted`` table, and other non-null ones to ``quarantined``."""
    accepted = Table(responses.sparkSession, f"{location}/accepted")
    quarantined = Table(responses.sparkSession, f"{location}/quarantined")
    hashed_responses = responses.where("body IS NOT NULL").withColumn(
        "row_hash", fingerprint("body")["row_hash"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            lookup_join(batch, extracts.select("extract_id", "entity"), ["extract_id"])
        ) as enriched:
            accepted.append_once(enriched.where("row_hash IS NOT NULL"), batch_id)
            rejects = enriched.where("row_hash IS NULL")
            excerpt = f"left(body, {REJECT_EXCERPT_LENGTH}) AS content"
            quarantined.append_once(
                rejects.selectExpr("* EXCEPT (body, row_hash)", excerpt), batch_id
            )

    return foreach_batch(hashed_responses, location, process_batch)


def stream_quarantine_details(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split incoming responses into valid and quarantined records, so error pages do not stop ingestion."""
    location = location or new_work_folder(spark, "detail-routes")
    responses = stream_table(spark, data_dir, "detail_responses")
    run_available_now(
        route_responses(responses, read_table(spark, data_dir, "extracts"), location)
    )
    accepted, quarantined = (
        Table(spark, f"{location}/{route}")
        .read()
        .selectExpr("*", f"'{route}' AS route")
        for route in ("accepted", "quarantined")
    )
    routed = accepted.unionByName(quarantined, allowMissingColumns=True)
    return routed.select(
        "response_id", "entity", "request_key", "route", "row_hash", "content"
    )


def match_first_responses(events: DataFrame, max_delay: str) -> DataFrame:
    """Match each listing in ``events`` to the first response for its lookup key that follows within ``max_delay``.

    Scanning each key's events in reverse time order avoids a many-to-many join of listings and responses.
    """
    response_expr = "if(is_answer, struct(row_id, fetched_at, budget), NULL)"
    with_next_response = SkewSafeWindow.of(events, *_LOOKUP_KEYS).scan(
        events,
        ["fetched_at DESC", "is_answer DESC", "row_id DESC"],
        next=last_non_null(response_expr),
    )
    listings = with_next_response.where("NOT is_answer").selectExpr(
        "*",
        f"if(next.fetched_at <= fetched_at + INTERVAL {max_delay}, next, NULL) AS answer",
    )
    return listings.selectExpr(
        "row_id AS record_id",
        "extract_id",
        "request_key AS call_code",
        "fetched_at AS listed_at",
        "answer.row_id AS response_id",
        "answer.fetched_at AS answered_at",
        "answer.budget",
    )


def match_calls(
    listings: DataFrame,
    responses: DataFrame,
    extracts: DataFrame,
    location: str,
    max_delay: str = "6 hours",
) -> DataStreamWriter:
    """Maintain the ``matches`` table: one row per listed call with its response, which is null until one arrives.

    Either stream may lag by any amount, so both are stored in the ``events`` table, and a lookup key's matches
    are recomputed whenever either stream has new events for it. Only events from the affected extracts are read.
    """
    events_table = Table(
        listings.sparkSession, f"{location}/events", order=_LOOKUP_KEYS
    )
    matches = KeyedTable(listings.sparkSession, f"{location}/matches", ["record_id"])
    call_extracts = extracts.where(f"entity = '{CALLS.name}'").select("extract_id")

    listed_calls = CALLS.source.listed(
        listings.join(call_extracts, "extract_id", "left_semi")
    )
    call_responses = with_fields(
        responses.join(call_extracts, "extract_id", "left_semi"),
        "body",
        usable=is_object(),
        **call_fields("budget"),
    )
    event_cols = [*_LOOKUP_KEYS, "fetched_at"]
    response_events = call_responses.where("usable").selectExpr(
        *event_cols, "response_id AS row_id", "true AS is_answer", "budget"
    )
    events = response_events.union(
        listed_calls.where("request_key IS NOT NULL").selectExpr(
            *event_cols, "record_id", "false", "NULL"
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events_table.append_once(
            batch.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )
        stored_events = events_table.read()
        if matches.step() is not None:
            stored_events = filter_by_keys(
                stored_events,
                stored_events.where(f"batch_id = {batch_id}").select(*_LOOKUP_KEYS),
            )
        matches.upsert(match_first_responses(stored_events, max_delay), batch_id)

    return foreach_batch(events, location, process_batch)


def stream_listing_detail_join(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join listed calls to their detail responses as both arrive, keeping unmatched calls in the result."""
    location = location or new_work_folder(spark, "call-matches")
    listings, responses = (
        stream_table(spark, data_dir, name)
        for name in ("listing_records", "detail_responses")
    )
    run_available_now(
        match_calls(
            listings, responses, read_table(spark, data_dir, "extracts"), location
        )
    )
    return KeyedTable(spark, f"{location}/matches", ["record_id"]).read()
