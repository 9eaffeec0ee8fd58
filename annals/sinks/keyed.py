"""Tables maintained through small, incremental upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from annals.operators.groups import first_per_group
from annals.sinks.table import Commit, Table

# Compact the table once it has accumulated this many upserts.
_MAX_UPSERTS = 256


class KeyedTable:
    """A merge-on-read table with one row per key.

    Rewriting a large table for every small update would be too expensive, so an upsert appends only the changed rows
    without reading existing data. Readers deduplicate to the latest row per key.

    Each upsert carries an increasing ``step``, such as a micro-batch ID, that is committed with its rows.
    This makes upserts idempotent: replaying a step is a no-op.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]) -> None:
        self._table = Table(spark, location, order=keys[:1])
        self._keys = keys

    def step(self) -> int | None:
        """Return the step of the last upsert, or ``None`` if there has been none."""
        return self._table.head().note.get("step")

    def has(self, step: int) -> bool:
        """Return whether the upsert for this step has already been committed."""
        last_step = self.step()
        return last_step is not None and step <= last_step

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        head = self._table.head()
        df = self._table.read(head)
        return (
            (self._merged(df) if _count_upserts(head) > 1 else df)
            .where("NOT _deleted")
            .drop("_step", "_deleted")
        )

    def upsert(self, df: DataFrame, step: int, delete_if: str = "false") -> None:
        """Insert or replace rows, one per key. Rows matching the ``delete_if`` SQL predicate delete their key."""
        if self.has(step):
            return
        changes_df = df.selectExpr("*", f"{step}L AS _step", f"{delete_if} AS _deleted")
        if _count_upserts(self._table.head()) < _MAX_UPSERTS:
            self._table.append(changes_df, step=step)
        else:
            self._table.replace(
                self._merged(self._table.read().unionByName(changes_df)).where(
                    "NOT _deleted"
                ),
                step=step,
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest step."""
        return first_per_group(df, self._keys, "_step DESC")


def _count_upserts(commit: Commit) -> int:
    return sum(map(len, commit.parts.values()))
