"""Maintain version history from a stream of fetched records that may arrive out of order.

A late fetch can split a version or move its start, so computing a key's versions requires all its fetches. A record is
fetched a few dozen times over its lifetime. Spark's state store keeps these fetches per key, without payloads, so a
micro-batch needs no table reads, however scattered or late its keys are.

A key with too many fetches to keep in state is a *hot key*. Its state holds only a marker, and its versions are rebuilt
from the stored records, with the work distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.groups import (
    SkewSafeWindow,
    lead,
    lag,
    running_sum,
    aggregate_by_keys,
)
from annals.operators.joins import filter_by_keys
from annals.session import cached
from annals.sinks.keyed import KeyedTable
from annals.streaming.runner import Fold, foreach_batch, fold_by_key

VERSION_KEY = ["natural_key", "record_id"]
VERSION_SCHEMA = """
    natural_key string, record_id bigint, row_hash string, valid_from timestamp, valid_to timestamp, is_current boolean,
    synced_at timestamp, reg_date date"""

MAX_FETCHES = 256
_HOT_KEY_STATE = {"crowded": True}

_FETCH_COLUMNS = ["natural_key", "fetched_at", "record_id", "row_hash", "reg_date"]
_CHANGES_TYPE = "array<struct<record_id:bigint,row_hash:string,first:bigint,next:bigint,last:bigint,day:int>>"


def build_versions(fetches: DataFrame) -> DataFrame:
    """Build versions from each key's complete fetch history: one per hash change, in fetch order."""
    numbered_df = SkewSafeWindow.of(fetches, "natural_key").scan(
        fetches,
        ("fetched_at", "record_id"),
        distinct=True,
        previous_hash=lag("row_hash"),
        next_fetch=lead("fetched_at"),
        then={"version_no": running_sum("if(row_hash = previous_hash, 0, 1)")},
    )
    versions_df = aggregate_by_keys(
        numbered_df,
        ["natural_key", "version_no", "row_hash", "reg_date"],
        opening="min(struct(fetched_at, record_id))",
        closing="max(struct(fetched_at, record_id, next_fetch))",
    )
    return versions_df.selectExpr(
        "natural_key",
        "opening.record_id",
        "row_hash",
        "opening.fetched_at AS valid_from",
        "closing.next_fetch AS valid_to",
        "closing.next_fetch IS NULL AS is_current",
        "closing.fetched_at AS synced_at",
        "reg_date",
    )


def _collapse_hot_keys(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Collapse each key with more than ``limit`` fetches in an Arrow batch to one null event, to avoid task skew."""
    for batch in batches:
        keys, counts = pc.value_counts(batch["key"]).flatten()
        hot_keys = keys.filter(pc.greater(counts, limit))
        yield batch.filter(pc.invert(pc.is_in(batch["key"], hot_keys)))
        yield pa.record_batch(
            [hot_keys, pa.repeat("null", len(hot_keys))], schema=batch.schema
        )


def _build_key_versions(fetches: list[tuple]) -> dict[int, dict]:
    """Build one key's versions from its sorted fetches, keyed by the id of each version's first record."""
    hash_runs = [list(group) for _, group in groupby(fetches, itemgetter(2))]
    versions = {}
    for run, next_run in pairwise([*hash_runs, None]):
        valid_from, record_id, row_hash, reg_day = run[0]
        timestamps = {
            "first": valid_from,
            "last": run[-1][0],
            "next": next_run and next_run[0][0],
        }
        versions[record_id] = {
            "record_id": record_id,
            "row_hash": row_hash,
            "day": reg_day,
            **timestamps,
        }
    return versions


def _update_state(limit: int, state: dict | None, arrived: list[dict | None]) -> dict:
    """Return a key's state with the new fetches merged in. A ``None`` in ``arrived`` marks the key as hot."""
    if state == _HOT_KEY_STATE or None in arrived:
        return _HOT_KEY_STATE
    fetches = {
        *map(tuple, state["fetches"] if state else ()),
        *(tuple(fetch.values()) for fetch in arrived),
    }
    return _HOT_KEY_STATE if len(fetches) > limit else {"fetches": sorted(fetches)}


def _diff_versions(old: dict | None, new: dict) -> list[dict] | None:
    """Return the versions added or changed between two states and the ids of deleted ones, or ``None`` for a hot key."""
    if new == _HOT_KEY_STATE:
        return None
    before = _build_key_versions(old["fetches"] if old else [])
    after = _build_key_versions(new["fetches"])
    changed = [
        version
        for record_id, version in after.items()
        if before.get(record_id) != version
    ]
    return changed + [
        {"record_id": record_id} for record_id in before.keys() - after.keys()
    ]


def maintain_versions(
    fetches: DataFrame,
    read_stored: Callable[[], DataFrame],
    history: KeyedTable,
    location: str,
) -> DataStreamWriter:
    """Upsert the versions of a stream of fingerprinted records into ``history``, which follows ``VERSION_SCHEMA``.

    ``read_stored`` returns all records received so far.
    """
    event_expr = "to_json(struct(unix_micros(fetched_at), record_id, row_hash, unix_date(reg_date))) AS event"
    events_df = fetches.selectExpr("natural_key AS key", event_expr)
    collapsed_df = events_df.mapInArrow(
        partial(_collapse_hot_keys, MAX_FETCHES), events_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.toDF("natural_key", "changes")) as key_changes_df:
            hot_keys_df = key_changes_df.where("changes IS NULL").select("natural_key")
            changes_df = key_changes_df.selectExpr(
                "natural_key", "inline(changes)"
            ).selectExpr(
                *VERSION_KEY,
                "row_hash",
                "timestamp_micros(first) AS valid_from",
                "timestamp_micros(next) AS valid_to",
                "next IS NULL AS is_current",
                "timestamp_micros(last) AS synced_at",
                "date_from_unix_date(day) AS reg_date",
            )
            # count() materializes the whole batch; otherwise the state would not advance when a batch is replayed.
            if hot_keys_df.count():
                rebuilt_df = build_versions(
                    filter_by_keys(read_stored().select(_FETCH_COLUMNS), hot_keys_df)
                )
                if history.step() is not None:
                    existing_df = filter_by_keys(history.read(), hot_keys_df).select(
                        VERSION_KEY
                    )
                    rebuilt_df = rebuilt_df.join(existing_df, VERSION_KEY, "full")
                changes_df = changes_df.unionByName(rebuilt_df)
            history.upsert(changes_df, batch_id, delete_if="row_hash IS NULL")

    fold = Fold(partial(_update_state, MAX_FETCHES), _diff_versions)
    return foreach_batch(
        fold_by_key(collapsed_df, fold, _CHANGES_TYPE), location, upsert_batch
    )
