"""Send requests to a live upstream from the executors, with a shared rate limit and retries.

The library does not include an HTTP client. Callers supply a ``Fetcher``, which must be idempotent and
thread-safe.
"""

from __future__ import annotations

import math
import threading
import time
from collections import deque
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from annals.session import materialize, new_scoped_folder, create_small_df
from annals.sinks.files import Folder
from annals.sources.upstream import ATTEMPTS

_RESPONSE_SCHEMA = pa.schema(
    [
        ("reply_no", pa.int64()),
        ("retries", pa.int32()),
        ("error", pa.string()),
        ("body", pa.string()),
        ("total_pages", pa.int32()),
    ]
)

# Limit the size of each worker's output batches, since every response may be a large page.
_RESPONSES_PER_BATCH = 64


class Response(NamedTuple):
    """An upstream response. ``body`` is ``None`` if nothing was found; a page's body is a JSON array."""

    body: str | None
    total_pages: int | None = None


# Takes an endpoint, its parameters and a page number (None for a lookup). Raising an exception triggers a retry.
Fetcher = Callable[[str, dict[str, str], int | None], Response]


class _RateLimiter:
    """Limits a worker to one request in every ``workers``-th time slot of ``spacing`` seconds."""

    def __init__(self, worker_id: int, workers: int, spacing: float) -> None:
        self._offset = worker_id * spacing
        self._period = workers * spacing
        self._taken = 0
        self._lock = threading.Lock()

    def wait(self) -> None:
        if self._period > 0:
            with self._lock:
                slot = self._taken = max(
                    self._taken + 1,
                    math.ceil((time.time() - self._offset) / self._period),
                )
            time.sleep(max(slot * self._period + self._offset - time.time(), 0))


@dataclass(frozen=True)
class RateLimitedUpstream:
    """An ``Upstream`` for an API that allows about ten requests per second and rejects bursts even below that rate.

    Wall-clock time is divided into slots of ``spacing`` seconds, assigned to workers round-robin. A worker
    starts requests only in its own slots, so all workers share one rate limit without coordination.
    Keep speculative execution disabled: two copies of a task would use the same slots.

    Attributes:
        workers: Number of tasks sending requests, capped by the available parallelism.
        in_flight: Maximum concurrent requests across all workers. A slow response does not block the others.
        attempts: Maximum attempts per request, ``retry_wait`` seconds apart. The defaults tolerate
            an upstream outage of about two minutes.
        slice_requests: Approximate number of requests between writes, which bounds the work a failed task repeats.
    """

    fetcher: Fetcher
    workers: int = 2
    in_flight: int = 8
    spacing: float = 0.105
    attempts: int = ATTEMPTS
    retry_wait: float = 15.0
    slice_requests: int = 3000
    is_paced = True

    def hosts(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, [(0,)], "host_id bigint")

    def narrowed(
        self, days: Collection[date], endpoints: Collection[str]
    ) -> RateLimitedUpstream:
        return self

    def ask(self, requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        pending = materialize(requests, "requests")
        workers = min(
            self.workers, self.in_flight, spark.sparkContext.defaultParallelism
        )
        num_slices = pending.count() // self.slice_requests + 1
        schema = StructType([*pending.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        folder = new_scoped_folder(spark, "answers")
        worker = _Worker(
            self.fetcher,
            workers,
            self.in_flight,
            self.spacing,
            self.attempts,
            self.retry_wait,
        )
        for request_slice in _split_requests(pending, num_slices):
            request_slice.repartition(workers).mapInArrow(
                worker.work, schema
            ).write.parquet(folder, "append")
        return spark.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class _Worker:
    """The part of a ``RateLimitedUpstream`` that is serialized to each task to send its requests."""

    fetcher: Fetcher
    workers: int
    in_flight: int
    spacing: float
    attempts: int
    retry_wait: float

    def work(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiter = _RateLimiter(
            TaskContext.get().partitionId(), self.workers, self.spacing
        )
        with ThreadPoolExecutor(self.in_flight // self.workers) as pool:
            pending = deque()
            for batch in batches:
                for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    requests = chunk.select(
                        ["endpoint", "params", "page_no"]
                    ).to_pylist()
                    pending.append(
                        (
                            chunk,
                            [
                                pool.submit(self._send, limiter, **request)
                                for request in requests
                            ],
                        )
                    )
                    # Submit the next chunk before waiting on the previous one, so no time slot goes unused.
                    if len(pending) > 1:
                        yield _attach_responses(*pending.popleft())
            yield from (_attach_responses(*remaining) for remaining in pending)

    def _send(
        self,
        limiter: _RateLimiter,
        endpoint: str,
        params: list[tuple],
        page_no: int | None,
    ) -> dict:
        error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.retry_wait)
            limiter.wait()
            try:
                response = Response(*self.fetcher(endpoint, dict(params), page_no))
                return {
                    "reply_no": time.time_ns(),
                    "retries": attempt,
                    **response._asdict(),
                }
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        return {"retries": self.attempts, "error": error}


def _split_requests(requests: DataFrame, num_slices: int) -> Iterator[DataFrame]:
    """Hash-partition requests into ``num_slices`` materialized slices that can be read independently."""
    if num_slices == 1:
        yield requests
        return
    spark = requests.sparkSession
    folder = Folder(spark, new_scoped_folder(spark, "request-slices"))
    with_slice_id = requests.selectExpr(
        "*",
        f"pmod(hash(endpoint, map_entries(params), page_no), {num_slices}) AS _slice",
    )
    with_slice_id.hint("rebalance", "_slice").write.partitionBy("_slice").parquet(
        folder.location
    )
    for name in folder.names("_slice=*"):
        yield spark.read.schema(requests.schema).parquet(folder.path(name))


def _attach_responses(
    requests: pa.RecordBatch, futures: list[Future]
) -> pa.RecordBatch:
    responses = pa.RecordBatch.from_pylist(
        [future.result() for future in futures], _RESPONSE_SCHEMA
    )
    return pa.record_batch(
        [*requests.columns, *responses.columns],
        [*requests.column_names, *_RESPONSE_SCHEMA.names],
    )
