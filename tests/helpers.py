"""Test helpers for comparing results, building small inputs and inspecting query plans."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals import session
from annals.schemas import SCHEMAS


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


def rows_of(df):
    """Collect a DataFrame's rows as tuples, with timestamps as absolute instants independent of time zone."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(df, expected, **normalizers):
    """Assert rows are equal as multisets. ``normalizers`` maps column names to functions applied to both sides."""

    def normalize_row(row):
        assert len(row) == len(df.columns)
        values = (
            normalizers[name](v) if name in normalizers else v
            for name, v in zip(df.columns, row, strict=True)
        )
        return tuple(
            f"{value:.10g}" if isinstance(value, float) else value for value in values
        )

    actual_counts = Counter(map(normalize_row, rows_of(df)))
    expected_counts = Counter(map(normalize_row, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:3]}\n{len(missing)} lacking rows: {missing[:3]}"
        )


def run_and_check_working_tables(job, spark, *args):
    """Run a job and return its result, asserting that the result reads every working table the job leaves behind."""
    with session.working_scope(spark) as retain_inputs:
        result = retain_inputs(job(spark, *args))
        assert not (unused_folders := session._scoped_folders.get()), [
            Path(folder).name for folder in unused_folders
        ]
    return result


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **tables):
    """Write every table in ``SCHEMAS`` to ``folder``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df):
    """Return the names of all columns shuffled by the physical plan, including nested fields."""
    plan = df._jdf.queryExecution().executedPlan()
    column_names = set()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            column_names.update(re.findall(r"(\w+):", node.schema().catalogString()))
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return column_names


@contextmanager
def task_metrics(spark, folder):
    """Write a Spark event log for a ``with`` block. The yielded list is filled with per-task metrics on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    attempt_id = jvm.scala.Option.empty()
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_dir_uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def written_frames():
    """Capture every DataFrame written as Parquet in a ``with`` block, forcing physical planning before each write."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        get_physical_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs
