"""Streaming jobs for grant records."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.entities import GRANTS
from annals.functions.columns import with_struct_fields
from annals.functions.fields import is_object, with_fields
from annals.functions.fingerprints import fingerprint, with_natural_key
from annals.operators.groups import aggregate_by_keys
from annals.plans.sync import sync
from annals.reports.call_totals import CallTotals
from annals.reports.views import grant_fields
from annals.session import create_small_df, new_work_folder
from annals.sinks.keyed import KeyedTable
from annals.sinks.target import Target
from annals.sources.tables import LandingZone, collect_runs, stream_table
from annals.streaming.runner import (
    Fold,
    create_checkpointed_writer,
    run_available_now,
    foreach_batch,
    deduplicate_stream,
    fold_by_key,
)
from annals.streaming.versions import VERSION_KEY, VERSION_SCHEMA, maintain_versions


def _history_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, f"{location}/history", VERSION_KEY)


def version_records(records: DataFrame, location: str) -> Iterator[DataStreamWriter]:
    """Yield two writers that maintain grant versions in the ``history`` table. Start each before requesting the next.

    The first fingerprints all records and writes them to the Parquet table ``records``, quarantining those with a
    ``problem``. The second versions the accepted records. A version's ``record_id`` references its payload in ``records``.
    """
    spark = records.sparkSession
    records_path = f"{location}/records"
    staged = with_struct_fields(records, fingerprint("payload", GRANTS.rules)).drop(
        "rewritten"
    )
    routed = staged.selectExpr(
        "*", "if(problem IS NULL, 'accepted', 'quarantined') AS route"
    )
    yield create_checkpointed_writer(routed, f"{location}/staging").format(
        "parquet"
    ).partitionBy("route").option("path", records_path)

    def read_accepted() -> DataFrame:
        return (
            spark.read.schema(routed.schema)
            .parquet(records_path)
            .where("route = 'accepted'")
        )

    accepted = (
        spark.readStream.schema(routed.schema)
        .parquet(records_path)
        .where("route = 'accepted'")
    )
    yield maintain_versions(
        accepted, read_accepted, _history_table(spark, location), location
    )


def stream_grant_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Version grants as their records arrive. A micro-batch is not a full snapshot, so deletions are never inferred."""
    location = location or new_work_folder(spark, "grant-versions")
    for writer in version_records(
        stream_table(spark, data_dir, "grant_records"), location
    ):
        run_available_now(writer)
    history = _history_table(spark, location)
    return (
        create_small_df(spark, [], VERSION_SCHEMA)
        if history.step() is None
        else history.read()
    )


def sync_announced(
    extracts: DataFrame, landing: LandingZone, target: Target
) -> DataStreamWriter:
    """Sync each grant extract when it is published. The history table tracks which extracts are already applied."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sync(target, landing, GRANTS, collect_runs(batch))

    return foreach_batch(
        extracts.where(f"entity = '{GRANTS.name}'"),
        f"{target.location}/control/announcements",
        process_batch,
    )


def stream_extract_sync(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the windowed grant sync, including deletions, whenever an extract lands rather than on a schedule."""
    target = Target.open(spark, location)
    run_available_now(
        sync_announced(
            stream_table(spark, data_dir, "extracts"),
            LandingZone(spark, data_dir),
            target,
        )
    )
    return target.history(GRANTS.name).read()


def deduplicate_contents(records: DataFrame) -> DataFrame:
    """Deduplicate the stream by natural key and row hash, keeping the first occurrence."""
    keyed = with_struct_fields(
        records.select("payload"), fingerprint("payload", GRANTS.rules)
    )
    contents = with_fields(
        keyed.where("natural_key IS NOT NULL"), "payload", **grant_fields("amount")
    )
    return deduplicate_stream(
        contents.select("natural_key", "row_hash", "reg_date", "amount"),
        "natural_key",
        "row_hash",
    )


def stream_distinct_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each distinct grant record once, so overlapping windows and pages send no duplicates downstream."""
    location = location or new_work_folder(spark, "distinct-records")
    contents = deduplicate_contents(stream_table(spark, data_dir, "grant_records"))
    run_available_now(
        create_checkpointed_writer(contents, location)
        .format("parquet")
        .option("path", f"{location}/contents")
    )
    return spark.read.schema(contents.schema).parquet(f"{location}/contents")


def _advance_state(replayed_batch: DataFrame) -> None:
    """Evaluate a replayed batch and discard the output, since streaming state advances only when a batch is computed."""
    replayed_batch.write.format("noop").mode("append").save()


def _volumes_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, f"{location}/volumes", ["extract_id", "window_start"])


def measure_volume(
    records: DataFrame, location: str, window_duration: str = "5 minutes"
) -> DataStreamWriter:
    """Maintain the ``volumes`` table of record, byte and malformed payload counts per extract and time window."""
    record_metrics = with_fields(records, "payload", usable=is_object()).selectExpr(
        "record_id",
        "extract_id",
        "fetched_at",
        "date_from",
        "usable",
        "octet_length(payload) AS bytes",
    )
    totals = aggregate_by_keys(
        deduplicate_stream(record_metrics, "record_id").withColumn(
            "window_start", F.window("fetched_at", window_duration)["start"]
        ),
        ["extract_id", "window_start"],
        records="count(*)",
        payload_bytes="sum(bytes)",
        malformed="count_if(NOT usable)",
        reached_date="max(date_from)",
    )
    volumes = _volumes_table(records.sparkSession, location)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if volumes.has(batch_id):
            _advance_state(batch)
        volumes.upsert(batch, batch_id)

    return foreach_batch(totals, location, process_batch).outputMode("update")


def stream_fetch_volume(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track the progress of long-running fetches in five-minute windows."""
    location = location or new_work_folder(spark, "fetch-volume")
    run_available_now(
        measure_volume(stream_table(spark, data_dir, "grant_records"), location)
    )
    return _volumes_table(spark, location).read()


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest event per key in each Arrow batch, so a hot key does not overload a single task."""
    for batch in batches:
        ordered = pa.Table.from_batches([batch]).sort_by(
            [("at", "ascending"), ("record_id", "ascending")]
        )
        latest = ordered.group_by("key", use_threads=False).aggregate(
            [("event", "last")]
        )
        yield from latest.rename_columns({"event_last": "event"}).to_batches()


def _get_latest_event(counted: dict | None, arrived: list[dict]) -> dict:
    return max(
        [counted, *arrived] if counted else arrived, key=itemgetter("at", "record_id")
    )


def _compute_deltas(counted: dict | None, newest: dict) -> list[dict]:
    """Return signed deltas that add a grant's latest record and retract the previously counted one."""
    if newest == counted:
        return []
    return [newest | {"sign": 1}, *([counted | {"sign": -1}] if counted else [])]


def maintain_call_totals(records: DataFrame, location: str) -> DataStreamWriter:
    """Maintain the per-call ``totals`` table, counting only the latest record of each grant.

    Spark's state store holds each grant's current contribution, so it can be retracted when a correction arrives.
    """
    totals = CallTotals(records.sparkSession, f"{location}/totals")
    keyed = with_natural_key(records, "id", **grant_fields("amount")).where(
        "natural_key IS NOT NULL"
    )
    event_expr = (
        "to_json(struct(at, record_id, call_code, string(amount) AS amount)) AS event"
    )
    events = keyed.selectExpr(
        "natural_key AS key", "unix_micros(fetched_at) AS at", "record_id", event_expr
    )
    latest_events = events.mapInArrow(
        _keep_latest_per_batch, "key string, event string"
    )
    deltas_schema = "array<struct<sign:int,call_code:string,amount:decimal(18,2)>>"
    deltas = fold_by_key(
        latest_events, Fold(_get_latest_event, _compute_deltas), deltas_schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            _advance_state(batch)
        totals.add(batch, batch_id)

    return foreach_batch(deltas.selectExpr("inline(result)"), location, process_batch)


def stream_call_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running per-call totals from a stream that includes refetched and corrected grants."""
    location = location or new_work_folder(spark, "live-call-totals")
    run_available_now(
        maintain_call_totals(stream_table(spark, data_dir, "grant_records"), location)
    )
    return CallTotals(spark, f"{location}/totals").read()
