"""The sync target: a folder containing the history and control tables for all entities."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from annals.schemas import SCHEMAS
from annals.session import create_small_df, new_work_folder
from annals.sinks.files import Folder, escape_file_name, name_of_file
from annals.sinks.history import HistoryTable
from annals.sinks.run_log import RunLog
from annals.sinks.table import StagedWrite, TableNotFoundError, Table


class ErrorLog:
    """A table of responses rejected by successful runs, shared by all entities."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location, part="table_name")
        self._one_writer = threading.Lock()
        self._next_id = 0

    def reserve(self, min_id: int, count: int) -> int:
        """Reserve ``count`` consecutive unused error IDs, starting at or above ``min_id``, and return the first."""
        with self._one_writer:
            first_id = max(
                min_id, self._next_id, self.table.head().note.get("next_id", 0)
            )
            self._next_id = first_id + count
        return first_id

    def write(self, rejects: DataFrame) -> StagedWrite:
        """Stage rejected records without committing them, since their run may still fail."""
        return self.table.write(rejects)

    def publish(self, staged: StagedWrite) -> None:
        """Commit staged rejected records. Publishing the same write again adds no duplicates."""
        with self._one_writer:
            head = self.table.head()
            self.table.publish(
                staged, head, next_id=max(self._next_id, head.note.get("next_id", 0))
            )

    def read(self) -> DataFrame:
        """Return all logged errors, using the ``sync_errors`` schema."""
        head = self.table.head()
        return (
            self.table.read(head)
            if head.number
            else create_small_df(self.table.spark, [], SCHEMAS["sync_errors"])
        )


def is_target(spark: SparkSession, location: str) -> bool:
    return Folder(spark, location).exists("history")


class Target:
    """A replica of the source register, identified by its location. Tables are created on first use.

    Args:
        period: The registration period by which current rows are partitioned: ``month``, ``year``, or ``auto``
            for monthly partitions within reach of a lookback window and yearly partitions for older rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, period: str = "auto"
    ) -> None:
        self.spark = spark
        self.location = location
        self._period = period
        self.log = RunLog(spark, f"{location}/control")
        self.errors = ErrorLog(spark, f"{location}/control/sync_errors")

    @classmethod
    def open(cls, spark: SparkSession, location: str | None = None) -> Target:
        """Open the target at ``location``, or a new one under the session's shared work folder if omitted."""
        return cls(spark, location or new_work_folder(spark, "target"))

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Target:
        """Open an existing target. Raises if there is none, so a mistyped path is not treated as an empty target."""
        if not is_target(spark, location):
            raise TableNotFoundError(f"{location} holds neither the table nor a target")
        return cls(spark, location)

    def history(self, name: str) -> HistoryTable:
        return HistoryTable(
            self.spark,
            f"{self.location}/history/{escape_file_name(name)}",
            self._period,
        )

    def table_names(self) -> list[str]:
        """Return the names of the history tables that have at least one commit."""
        names = map(name_of_file, Folder(self.spark, self.location).names("history/*"))
        return [name for name in names if self.history(name).head().number]
