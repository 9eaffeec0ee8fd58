"""Read the tables in a data directory using their declared schemas.

Each table is stored as Parquet at ``<name>.parquet``. The directory may also be a sync target: history and log
tables without such a path are then read from the target, so every audit and report can run on a live mirror.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from annals.entities import CALLS, GRANTS, Entity
from annals.functions.dates import from_micros, filter_date_range
from annals.functions.fields import Field
from annals.operators.groups import first_per_group
from annals.operators.joins import lookup_join
from annals.operators.versions import current_fields
from annals.runs import Run
from annals.schemas import SCHEMAS
from annals.session import configure_session
from annals.sinks.files import Folder
from annals.sinks.table import TableNotFoundError
from annals.sinks.target import Target

# Map history and log table names to their counterparts in a sync target.
_HISTORY_ENTITIES = {"grant_history": GRANTS.name, "call_history": CALLS.name}
_LOG_READERS = {
    "sync_runs": lambda target: target.log.events(),
    "sync_errors": lambda target: target.errors.read(),
}

LAYOUT_FILE = "_landing/layout.json"
FETCHED_LAYOUT = {"layout": "fetched_records"}

# A fetch publishes each extract with these counts and the `delivery` that identifies the extract's records.
FETCH_COUNTS = ("pages", "lookups", "retries", "records", "rejected")
_ANNOUNCEMENT_SCHEMA = ", ".join(
    [
        SCHEMAS["extracts"],
        *(f"{name} bigint" for name in FETCH_COUNTS),
        "delivery string",
    ]
)

_FETCHED_RECORDS_SCHEMA = """
    arrival struct<reply_no: bigint, position: int>, lands_in string, asked string, payload string, delivery string,
    extract_id bigint"""
_RECORD_TABLES = {name for name, columns in SCHEMAS.items() if "fetched_at" in columns}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's Parquet path exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, name)).exists("")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    if name in _HISTORY_ENTITIES | _LOG_READERS and not has_table(
        spark, data_dir, name
    ):
        target = Target.existing(spark, data_dir)
        return (
            target.history(_HISTORY_ENTITIES[name]).read()
            if name in _HISTORY_ENTITIES
            else _LOG_READERS[name](target)
        )
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_current(
    spark: SparkSession, data_dir: str, name: str, /, **fields: Field
) -> DataFrame:
    """Read the latest current row per key from a history table, replacing the payload with ``fields``."""
    if has_table(spark, data_dir, name):
        return current_fields(read_table(spark, data_dir, name), **fields)
    return (
        Target.existing(spark, data_dir)
        .history(_HISTORY_ENTITIES[name])
        .latest(**fields)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**39
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``batch_bytes`` per micro-batch."""
    if name == "sync_runs" and not has_table(spark, data_dir, name):
        return Target.existing(spark, data_dir).log.stream()
    reader = (
        configure_session(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # The streaming file source accepts a single file only if the path is a glob.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def collect_runs(extracts: DataFrame) -> list[Run]:
    """Collect ``extracts`` to the driver as runs, oldest first. There is only one small row per run."""
    rows = extracts.selectExpr(
        "* EXCEPT (run_ts)", "unix_micros(run_ts) AS run_ts"
    ).collect()
    runs = [Run(**row.asDict() | {"run_ts": from_micros(row.run_ts)}) for row in rows]
    return sorted(runs, key=lambda run: (run.run_ts, run.extract_id))


def landed_view(fetched_records: DataFrame, name: str) -> DataFrame:
    """Return the fetched records for landing table ``name``, with the column names that sources expect."""
    table_records = fetched_records.where(f"lands_in = '{name}'").select(
        "arrival", "extract_id", "asked", "payload"
    )
    if name == "detail_responses":
        return table_records.toDF("response_id", "extract_id", "request_key", "body")
    return table_records.toDF("record_id", "extract_id", "sweep_value", "payload")


class LandingZone:
    """The directory that holds landed extracts and their records.

    Two layouts are supported. In the first, each record type has its own table, some holding pages or typed rows.
    The second is written by a fetch, is declared in ``LAYOUT_FILE``, and stores all records whole in ``fetched_records``.
    There, a record's id is its response number and position in that response, which is unique within the extract.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def is_fetched(self) -> bool:
        layout = Folder(self.spark, self.data_dir).read(LAYOUT_FILE)
        if layout not in (None, FETCHED_LAYOUT):
            raise ValueError(f"{self.data_dir} has the unknown layout {layout}")
        return layout is not None

    def delivered(self, entity: Entity) -> Entity:
        """Return the entity adapted to this landing zone's layout."""
        return entity.as_fetched() if self.is_fetched else entity

    def table(self, name: str) -> DataFrame:
        if name in _RECORD_TABLES and self.is_fetched:
            return self._fetched(name, [""])
        return read_table(self.spark, self.data_dir, name)

    def rows(self, name: str, runs: Iterable[Run]) -> DataFrame:
        """Read a table's rows for a small number of runs. The filter is pushed down to the scan."""
        if self.is_fetched:
            return self._fetched(name, [f"extract_id={run.extract_id}" for run in runs])
        extract_ids = ", ".join(f"{run.extract_id}L" for run in runs)
        return self.table(name).where(
            f"extract_id IN ({extract_ids})" if extract_ids else "false"
        )

    def announcements(self) -> DataFrame:
        """Return the extracts published by fetches so far, with their ``FETCH_COUNTS`` and ``delivery``."""
        paths = (
            [table_path(self.data_dir, "extracts")]
            if has_table(self.spark, self.data_dir, "extracts")
            else []
        )
        return (
            configure_session(self.spark)
            .read.schema(_ANNOUNCEMENT_SCHEMA)
            .parquet(*paths)
        )

    def _fetched(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read published records from the given partitions of ``fetched_records``. Empty extracts have no partition."""
        folder = Folder(self.spark, table_path(self.data_dir, "fetched_records"))
        if not folder.exists(""):
            raise TableNotFoundError(folder.location)
        reader = (
            configure_session(self.spark)
            .read.schema(_FETCHED_RECORDS_SCHEMA)
            .option("basePath", folder.location)
        )
        records = reader.parquet(*map(folder.path, filter(folder.exists, partitions)))
        join_keys = ["extract_id", "delivery"]
        return landed_view(
            lookup_join(
                records, self.announcements().select(join_keys), join_keys, "left_semi"
            ),
            name,
        )

    def rows_of(self, name: str, extracts: DataFrame) -> DataFrame:
        """Read a table's rows for any number of extracts, using a semi join."""
        df = self.table(name)
        return df.join(extracts.select("extract_id"), "extract_id", "left_semi").select(
            df.columns
        )

    def extracts(self, *entities: str) -> DataFrame:
        """Return the extracts for the given entities (all by default)."""
        extracts = self.table("extracts")
        return extracts.where(extracts.entity.isin(*entities)) if entities else extracts

    def runs(self, *entities: str, day: date | None = None) -> list[Run]:
        """Return the landed runs for the given entities (all by default), oldest first, optionally filtered by ``day``."""
        extracts = self.extracts(*entities)
        return collect_runs(
            filter_date_range(extracts, "run_ts", day, day) if day else extracts
        )

    def latest_whole_runs(self, *entities: str) -> list[Run]:
        """Return each entity's latest run without a fetch error, if any."""
        successful = self.extracts(*entities).where("fetch_error IS NULL")
        return collect_runs(
            first_per_group(successful, ["entity"], "run_ts DESC, extract_id DESC")
        )
