"""Spark session configuration and shared storage for intermediate data."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
_IS_PREPARED = "spark.annals.prepared"

# Config key for the input size, in bytes, below which processing the files is faster than launching another stage.
SMALL_BYTES = "spark.annals.smallBytes"
_DEFAULT_SMALL_BYTES = 4 * 2**20

# The library tracks write completion itself, so _SUCCESS files are unnecessary.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Each default applies only if the session has not already set it.
DEFAULT_SETTINGS = {
    # If a JSON record has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled JSON compresses about 5x, so a partition is too large well below the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Unlike INT96, these timestamps have statistics, so filters on the validity columns can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON compresses 10x, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
    # Listing a history table's few dozen folders sequentially is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streams retain state for late records indefinitely, so it must be stored on disk and checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any that the caller has set."""
    if spark.conf.get(_IS_PREPARED, None) is None:
        for name, value in (DEFAULT_SETTINGS | {_IS_PREPARED: "true"}).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


# Maps (session, setting) to the original value, followed by one value per active override.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block. Blocks in different threads may overlap."""
    with _overrides_lock:
        for name, value in settings.items():
            _overrides.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                value
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for name, value in settings.items():
                original_value, *active_overrides = _overrides.pop((spark, name))
                active_overrides.remove(value)
                if active_overrides:
                    _overrides[spark, name] = [original_value, *active_overrides]
                    spark.conf.set(name, active_overrides[-1])
                elif original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def page_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Reduce the Parquet batch size: at several hundred KB per result page, the default 4,096 exhausts task memory."""
    return overridden(spark, {"spark.sql.parquet.columnarReaderBatchSize": "256"})


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, use the one from ``spark-submit``."""
    builder = SparkSession.builder.appName("annals").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A load runs the same few plans for 23 entities; their compiled code should stay cached.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under ``spark.checkpoint.dir``, which every executor can access."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="annals-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


# Work folders registered for cleanup in the innermost active ``working_scope``.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def new_scoped_folder(spark: SparkSession, label: str) -> str:
    """Return a ``new_work_folder`` path, registered for cleanup with the active ``working_scope``, if any."""
    folder = new_work_folder(spark, label)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    return folder


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables created in a ``with`` block when it exits, even on error.

    Yields a function to call on any DataFrame that must outlive the block. The tables that DataFrame reads are
    retained and transferred to the enclosing scope. Targets and other outputs are never deleted.
    """
    temp_folders = []
    parent_scope_folders = _scoped_folders.get()

    def retain_inputs(df: DataFrame) -> DataFrame:
        segments = {
            segment
            for file in (df.inputFiles() if temp_folders else ())
            for segment in file.split("/")
        }
        retained_folders = [
            folder for folder in temp_folders if folder.rpartition("/")[2] in segments
        ]
        temp_folders[:] = [
            folder for folder in temp_folders if folder not in retained_folders
        ]
        if parent_scope_folders is not None:
            parent_scope_folders.extend(retained_folders)
        return df

    token = _scoped_folders.set(temp_folders)
    try:
        yield retain_inputs
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
                path, True
            )


def tidying_up[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job or operator to delete the intermediate tables that its result does not read."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        source = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, SparkSession | DataFrame)
        )
        with working_scope(
            source if isinstance(source, SparkSession) else source.sparkSession
        ) as retain_inputs:
            return retain_inputs(job(*args, **kwargs))

    return wrapper


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to an intermediate table in shared storage and read them back.

    This truncates the lineage and gives a result that has a known size and survives executor loss.
    """
    folder = new_scoped_folder(rows.sparkSession, label)
    rows.write.options(**NO_SUCCESS_FILE).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def is_small(*dfs: DataFrame) -> bool:
    """Return whether each DataFrame's total input size is known to be below ``SMALL_BYTES``, without running a job."""

    def estimate_input_bytes(rows: DataFrame) -> int:
        leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
        return sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )

    threshold_bytes = int(
        dfs[0].sparkSession.conf.get(SMALL_BYTES, str(_DEFAULT_SMALL_BYTES))
    )
    return all(estimate_input_bytes(df) < threshold_bytes for df in dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few control rows, with a size known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
