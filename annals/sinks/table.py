"""Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a folder that a job also reads destroys it. Every write is
therefore staged in a new folder under ``data/`` and becomes visible only once a numbered file under ``commits/``
references it. An interrupted write leaves orphan files that readers never open.

A table is split into named partitions (``parts``), so a job can read or replace some without affecting the rest.
Each table has one writer at a time. Commit numbers must be contiguous, so commit files must never be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.session import NO_SUCCESS_FILE, overridden, configure_session
from annals.sinks.files import Folder

# A Parquet page is the smallest unit that a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Each file has a fixed overhead, so even small partitions are worth writing from several tasks.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}


class TableNotFoundError(LookupError):
    """The table has no commits."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one had read the table."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the folders of each partition and the writer's progress metadata (``note``)."""

    number: int = 0
    schema: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    folder: str
    schema: dict
    parts: list[str]


def _commit_file(number: int) -> str:
    return f"commits/{number:010d}.json"


class Table:
    """A table identified by its location and created by its first commit.

    Args:
        part: SQL expression for each row's partition name. Rows are shuffled by it before writing, so a
            partition gets a few well-sized files rather than one per task.
        order: Columns to sort each file by, which enables data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        part: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = configure_session(spark)
        self._folder = Folder(spark, location)
        self._part = part
        self._order = order

    def head(self) -> Commit:
        """Return the latest commit, or commit 0 if there is none. Uses exponential search to avoid listing commits."""
        latest, step = 0, 1
        while self._folder.exists(_commit_file(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._folder.exists(_commit_file(latest + step))
        return self.commit(latest) if latest else Commit()

    def commit(self, number: int) -> Commit | None:
        content = self._folder.read(_commit_file(number))
        return content and Commit(**content)

    def read(
        self, commit: Commit | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table at a commit, by default the latest. If ``parts`` is given, scan only those partitions."""
        commit = commit or self.head()
        if commit.schema is None:
            raise TableNotFoundError(self._folder.location)
        paths = [
            self._folder.path(f"data/{folder}/_part={part}")
            for part, folders in commit.parts.items()
            if parts is None or part in parts
            for folder in folders
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def differing_rows(self, old: Commit, new: Commit) -> tuple[DataFrame, DataFrame]:
        """Return the rows of each commit that may be missing from the other, skipping files unchanged between them."""
        shared_folders = self._shown_alike(old, new)

        def read_changed_rows(commit: Commit) -> DataFrame:
            parts = {
                part: set(folders) - shared_folders.get(part, set())
                for part, folders in commit.parts.items()
            }
            return self.read(replace(commit, parts=parts))

        return read_changed_rows(old), read_changed_rows(new)

    def _shown_alike(self, old: Commit, new: Commit) -> dict[str, set[str]]:
        return {
            part: set(folders).intersection(new.parts.get(part, ()))
            for part, folders in old.parts.items()
        }

    def by_part(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that each task holds few table partitions and large ones are split across tasks."""
        if self._part is None:
            return rows
        return (
            rows.selectExpr("*", f"{self._part} AS _part")
            .hint("rebalance", "_part")
            .drop("_part")
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the ``_part`` partition column."""
        return rows.selectExpr("*", f"{self._part or repr('all')} AS _part")

    def write(self, rows: DataFrame, arranged: bool = False) -> StagedWrite:
        """Stage rows without committing them.

        Set ``arranged`` to skip the shuffle for rows that come from ``by_part`` or directly from this table.
        """
        return self.write_placed(self.placed(rows if arranged else self.by_part(rows)))

    def write_placed(self, rows: DataFrame) -> StagedWrite:
        write_id, writer = uuid.uuid4().hex, rows.write
        if self._order:
            writer = rows.sortWithinPartitions("_part", *self._order).write.options(
                **_SMALL_PAGE_OPTIONS
            )
        with overridden(self.spark, _SMALL_TASK_SETTINGS):
            writer.options(**NO_SUCCESS_FILE).partitionBy("_part").parquet(
                self._folder.path(f"data/{write_id}")
            )
        parts = [
            folder.removeprefix("_part=")
            for folder in self._folder.names(f"data/{write_id}/_part=*")
        ]
        return StagedWrite(
            write_id,
            StructType(
                [column for column in rows.schema if column.name != "_part"]
            ).jsonValue(),
            parts,
        )

    def publish(
        self,
        staged: StagedWrite,
        base: Commit,
        replacing: Collection[str] = (),
        **metadata,
    ) -> None:
        """Atomically drop the partitions in ``replacing``, add the staged rows and update the commit metadata.

        Raises:
            ConcurrentWriteError: ``base``, from which the staged write was computed, is no longer the latest commit.
        """
        parts = {
            part: folders
            for part, folders in base.parts.items()
            if part not in replacing
        }
        for part in staged.parts:
            parts[part] = list(dict.fromkeys([*parts.get(part, ()), staged.folder]))
        commit = Commit(base.number + 1, staged.schema, parts, base.note | metadata)
        if not self._folder.create(_commit_file(commit.number), asdict(commit)):
            raise ConcurrentWriteError(self._folder.location)

    def replace(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        base = self.head()
        self.publish(self.write(rows), base, replacing=base.parts, **metadata)

    def append(self, rows: DataFrame, **metadata) -> None:
        base = self.head()
        self.publish(self.write(rows), base, **metadata)

    def append_once(self, rows: DataFrame, step: int) -> None:
        """Append rows for an increasing ``step``, such as a micro-batch ID, unless that step is already committed."""
        if step > self.head().note.get("step", -1):
            self.append(rows, step=step)

    def unused_folders(self) -> list[str]:
        """Return folders that the latest commit does not reference: replaced partitions and interrupted writes.

        The library never deletes them, since a reader may still be using an older commit.
        """
        used = {
            f"data/{folder}/_part={part}"
            for part, folders in self.head().parts.items()
            for folder in folders
        }
        unused = []
        for write_id in self._folder.names("data/*"):
            parts = [
                f"data/{write_id}/{part}"
                for part in self._folder.names(f"data/{write_id}/_part=*")
            ]
            unused += (
                [f"data/{write_id}"]
                if used.isdisjoint(parts)
                else [part for part in parts if part not in used]
            )
        return [self._folder.path(folder) for folder in unused]
