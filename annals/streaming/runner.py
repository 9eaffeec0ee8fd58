"""Shared helpers for the streaming jobs.

Each job is a function that takes a stream and a ``location`` and returns a ``DataStreamWriter``, or a chain of them,
which the caller starts with any trigger. The job's tables and checkpoint are stored under that location. Every write
commits together with its micro-batch id, so replaying a batch after a restart is idempotent.

No job uses a watermark: fetches arrive hours or days late, and late records must still be processed.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from annals.session import working_scope

# Buckets natural keys that differ only in their last digit, so a bucket holds at most eleven keys.
_KEY_BUCKET_EXPR = r"regexp_replace(key, r'[0-9]\]$', ']') AS neighbourhood"


class Fold(NamedTuple):
    """A stateful aggregation over a key's events. The state starts as ``None`` and is never mutated in place.

    Attributes:
        add: Takes a state and a list of events, in any order, and returns the new state.
        report: Takes the states before and after a micro-batch, and returns the result to emit.
    """

    add: Callable[[Any, list], Any]
    report: Callable[[Any, Any], Any]


def create_checkpointed_writer(stream: DataFrame, location: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints under the job's location."""
    return stream.writeStream.option("checkpointLocation", f"{location}/checkpoint")


def foreach_batch(
    stream: DataFrame, location: str, process: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process`` with each micro-batch and its id, cleaning up its working tables after each batch."""

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with working_scope(batch_df.sparkSession):
            process(batch_df, batch_id)

    return create_checkpointed_writer(stream, location).foreachBatch(process_in_scope)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def fold_by_key(events: DataFrame, fold: Fold, result_type: str) -> DataFrame:
    """Aggregate a stream of natural ``key`` and ``event`` rows into per-key state in Spark's state store.

    Each micro-batch emits a ``key`` and a ``result`` of type ``result_type`` for every key it contains. Events, states
    and results are serialized as JSON, and a task holds one Arrow batch of events at a time.

    Spark's overhead per state store entry far exceeds the cost of a fold. Ids are sequential and fetched by date, so
    adjacent ids tend to arrive together and are bucketed into one entry. A micro-batch looks up only its own buckets.
    """
    columns = pd.Index(["key", "result"])

    def update_bucket(
        _: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_states = dict(group_state.get[0]) if group_state.exists else {}
        old_states = {}
        new_states = {}
        for pdf in pdfs:
            events_by_key = defaultdict(list)
            for key, event in zip(pdf["key"], pdf["event"], strict=True):
                events_by_key[key].append(json.loads(event))
            for key, key_events in events_by_key.items():
                if key not in old_states:
                    old_states[key] = new_states[key] = json.loads(
                        stored_states.get(key, "null")
                    )
                new_states[key] = fold.add(new_states[key], key_events)
        group_state.update(
            (
                stored_states
                | {key: json.dumps(state) for key, state in new_states.items()},
            )
        )
        results = [
            (key, json.dumps(fold.report(old_states[key], state)))
            for key, state in new_states.items()
        ]
        yield pd.DataFrame(np.array(results, object), columns=columns, dtype=object)

    buckets = events.selectExpr("key", "event", _KEY_BUCKET_EXPR).groupBy(
        "neighbourhood"
    )
    results_df = buckets.applyInPandasWithState(
        update_bucket,
        "key string, result string",
        "states map<string,string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return results_df.selectExpr(
        "key", f"from_json(nullif(result, 'null'), '{result_type}') AS result"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate a stream on ``key_columns``.

    Spark's streaming deduplication shuffles every duplicate to the one task that holds its state. Deduplicating
    within each Arrow batch first keeps a heavily repeated row from overloading that task.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
