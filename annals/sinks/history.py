"""Storage layout for versioned (SCD Type 2) history tables.

Most rows in a sync are unchanged. Their last-seen timestamps are stored separately from the payloads, so updating
them rewrites no payloads. A current row's ``synced_at`` is the latest of three timestamps:

- the one stored with the row;
- that of the last *covering run*, which was complete for its registration date and would have closed it if missing;
- that of a *touch record* (key, hash and timestamp), which is written only when no such run covers the row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.dates import from_micros, to_micros
from annals.functions.fields import PLAIN_TEXTS, Field, needs_python_parser, with_fields
from annals.operators.groups import aggregate_by_keys
from annals.operators.reconcile import Scope, SyncRun, last_covering_run_sql
from annals.operators.versions import current_fields
from annals.sinks.table import Commit, StagedWrite, Table

_CURRENT_PREFIX = "current-"
_CLOSED_PART = "closed"
_UNDATED = "undated"

# In partition names, the prefix marks touch records and the suffix marks records that the JVM cannot parse.
_TOUCHES_PREFIX = "touches-"
_EXTREME_SUFFIX = "-extreme"

# SQL for the length of the yyyy-MM-dd prefix that identifies a period. With `auto`, rows within reach of a lookback
# window are partitioned by month. Older rows are backfilled a year at a time, so they are partitioned by year.
PERIODS = {
    "auto": "if(year(reg_date) < year(date_from_unix_date(int(unix_seconds(synced_at) DIV 86400))) - 1, 4, 7)",
    "month": "7",
    "year": "4",
}

# Every sync adds a folder to some partitions and may add a covering run. Compact with ``tidy`` at either threshold.
_COMPACTION_FOLDER_THRESHOLD = 64
_COMPACTION_RUN_THRESHOLD = 128

# A period with at most this many folders is not worth compacting.
_MAX_FOLDERS_PER_PERIOD = 8


class HistoryTable(Table):
    """A history table that stores closed rows separately and partitions current rows by registration period.

    Closed rows are immutable, so a sync only appends to them. It rewrites only the current partitions in which it
    closes rows, which for a weekly window is a month or two of a large table. The period granularity applies to
    new writes and may be changed at any time.
    """

    def __init__(
        self, spark: SparkSession, location: str, period: str = "auto"
    ) -> None:
        period_sql = (
            f"coalesce(left(string(reg_date), {PERIODS[period]}), '{_UNDATED}')"
        )
        super().__init__(
            spark,
            location,
            part=f"if(is_current, '{_CURRENT_PREFIX}' || {period_sql}, '{_CLOSED_PART}')",
        )

    def read(
        self, commit: Commit | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a commit, resolving ``synced_at`` from touch records and covering runs.

        If the JVM is known to parse every selected payload, fields can be extracted without Python.
        """
        commit = commit or self.head()
        selected = {
            part for part in _row_parts(commit) if parts is None or part in parts
        }
        touched = selected & parts_with_touches(commit)
        if commit.schema:
            may_need_python = selected & _unscreened_parts(commit) or any(
                part.endswith(_EXTREME_SUFFIX) for part in selected
            )
            metadata = {} if may_need_python else PLAIN_TEXTS
            fields = [
                f | {"metadata": metadata} if f["name"] == "payload" else f
                for f in commit.schema["fields"]
            ]
            commit = replace(commit, schema=commit.schema | {"fields": fields})

        df = super().read(commit, selected - touched)
        if touched:
            join_keys = ["natural_key", "row_hash"]
            latest_touches_df = aggregate_by_keys(
                super().read(commit, _touch_parts(touched)),
                join_keys,
                _touched_at="max(synced_at)",
            )
            joined_df = (
                super().read(commit, touched).join(latest_touches_df, join_keys, "left")
            )
            updated_df = joined_df.withColumn(
                "synced_at", F.expr("greatest(synced_at, _touched_at)")
            )
            df = df.unionByName(updated_df.drop("_touched_at"))
        if covering_runs := _read_covering_runs(commit):
            last_seen_sql = f"greatest(synced_at, if(is_current, {last_covering_run_sql(covering_runs)}, NULL))"
            df = df.withColumn("synced_at", F.expr(last_seen_sql))
        return df

    def current(self) -> DataFrame:
        """Return the current rows without scanning the closed partitions."""
        head = self.head()
        return self.read(head, current_parts(head))

    def latest(self, **fields: Field) -> DataFrame:
        """Return the table's ``current_fields``, avoiding a shuffle when keys are unique."""
        head = self.head()
        current_df = self.read(head, current_parts(head))
        if not has_unique_keys(head):
            return current_fields(current_df, **fields)
        return with_fields(current_df, "payload", **fields).drop("payload")

    def spans(self, commit: Commit) -> DataFrame:
        """Return current rows without payloads, with their ``part`` and stored last-seen timestamp, ``stored_at``."""
        part_sql = "substring_index(substring_index(_metadata.file_path, '/_part=', -1), '/', 1) AS part"
        df = super().read(commit, current_parts(commit))
        return df.selectExpr(
            "natural_key",
            "row_hash",
            "valid_from",
            "reg_date",
            "synced_at AS stored_at",
            part_sql,
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        suffix_sql = (
            f"if({needs_python_parser('payload')}, '{_EXTREME_SUFFIX}', '')"
            if ("payload", "string") in rows.dtypes
            else "''"
        )
        return rows.selectExpr("*", f"{self._part} || {suffix_sql} AS _part")

    def placed_touches(self, spans_df: DataFrame) -> DataFrame:
        """Build touch records from ``spans`` rows with an updated ``synced_at``, to write alongside ``placed`` rows."""
        return spans_df.selectExpr(
            "natural_key",
            "row_hash",
            "synced_at",
            f"'{_TOUCHES_PREFIX}' || part AS _part",
        )

    def publish(
        self,
        staged: StagedWrite,
        base: Commit,
        replacing: Collection[str] = (),
        rows_per_key: int | None = None,
        vouching: Sequence[SyncRun] | None = None,
        **metadata,
    ) -> None:
        """Commit a staged write. Replacing a partition also drops its touch records.

        Args:
            rows_per_key: An upper bound on current rows per key, guaranteed by the writer.
            vouching: New covering runs, oldest first, that saw every row now current in their scope. ``None`` means
                the staged write contains all last-seen timestamps, so earlier covering runs are discarded too.
        """
        runs = [] if vouching is None else [*_read_covering_runs(base), *vouching]
        retained = [
            run
            for i, run in enumerate(runs)
            if not any(run.scope <= later.scope for later in runs[i + 1 :])
        ]
        metadata |= {
            "rows_per_key": rows_per_key,
            "vouching": list(map(_serialize_run, retained)),
        }
        metadata["unscreened"] = sorted(_unscreened_parts(base).difference(replacing))
        super().publish(
            staged, base, {*replacing, *_touch_parts(replacing)}, **metadata
        )

    def append(self, rows: DataFrame, **metadata) -> None:
        """Append external rows. No run covers them, so a table that relies on covering runs is rewritten."""
        if _read_covering_runs(self.head()):
            self.replace(self.read().unionByName(rows), **metadata)
        else:
            super().append(rows, **metadata)

    def rows_per_key(self, commit: Commit) -> int:
        """Return an upper bound on current rows per key, which is 1 if only syncs have written to the table."""
        return (
            1
            if has_unique_keys(commit)
            else commit.note.get("rows_per_key") or self._count_rows_per_key(commit)
        )

    def _count_rows_per_key(self, commit: Commit) -> int:
        key_counts_df = aggregate_by_keys(
            self.spans(commit), ["natural_key"], rows="count(*)"
        )
        return key_counts_df.selectExpr("coalesce(max(rows), 1)").first()[0]

    def is_untidy(self) -> bool:
        head = self.head()
        max_folders = max(map(len, head.parts.values()), default=0)
        return (
            max_folders >= _COMPACTION_FOLDER_THRESHOLD
            or len(_read_covering_runs(head)) >= _COMPACTION_RUN_THRESHOLD
        )

    def tidy(self) -> None:
        """Compact the table without changing its rows.

        Rewrites partitions that have accumulated small files or touch records into larger files, along with those
        never checked for records that need the Python parser. If an imported history no longer has duplicate keys
        among its current rows, later syncs use the cheaper merge.
        """
        base = self.head()
        rows_per_key = 1 if has_unique_keys(base) else self._count_rows_per_key(base)
        parts_to_compact = _unscreened_parts(base) | {
            part
            for part in _row_parts(base)
            if _TOUCHES_PREFIX + part in base.parts
            or len(base.parts[part])
            > (1 if _CLOSED_PART in part else _MAX_FOLDERS_PER_PERIOD)
        }
        covering_runs = (
            None if len(_read_covering_runs(base)) >= _COMPACTION_RUN_THRESHOLD else ()
        )
        if covering_runs is None:
            parts_to_compact |= current_parts(base)
        self.publish(
            self.write(self.read(base, parts_to_compact)),
            base,
            parts_to_compact,
            rows_per_key,
            covering_runs,
        )

    def _shown_alike(self, old: Commit, new: Commit) -> dict[str, set[str]]:
        """Return shared folders, except where different touch records or covering runs may change ``synced_at``."""
        changed_scopes = [
            run.scope
            for run in set(_read_covering_runs(old)) ^ set(_read_covering_runs(new))
        ]
        resynced_parts = {
            part
            for part in current_parts(old)
            if old.parts.get(_TOUCHES_PREFIX + part)
            != new.parts.get(_TOUCHES_PREFIX + part)
            or any(_overlaps(scope, part) for scope in changed_scopes)
        }
        shared_folders = super()._shown_alike(old, new)
        return {part: shared_folders[part] for part in _row_parts(old) - resynced_parts}


def current_parts(commit: Commit) -> set[str]:
    """Return the names of the partitions that hold current rows."""
    return {part for part in commit.parts if part.startswith(_CURRENT_PREFIX)}


def parts_with_touches(commit: Commit) -> set[str]:
    """Return the names of the partitions that are joined with their touch records on read."""
    return {
        part for part in _row_parts(commit) if _TOUCHES_PREFIX + part in commit.parts
    }


def has_unique_keys(commit: Commit) -> bool:
    """Return whether current rows are known to have unique keys, as when only syncs have written to the table."""
    return not commit.parts or commit.note.get("rows_per_key") == 1


def is_typed(commit: Commit) -> bool:
    """Return whether the table stores records in typed columns rather than as JSON payloads."""
    return (
        bool(commit.schema)
        and "payload" not in StructType.fromJson(commit.schema).names
    )


def _row_parts(commit: Commit) -> set[str]:
    return {part for part in commit.parts if not part.startswith(_TOUCHES_PREFIX)}


def _unscreened_parts(commit: Commit) -> set[str]:
    """Return the partitions written without isolating records that need the Python parser.

    Defaults to all data partitions if the commit does not list them.
    """
    return set(commit.note.get("unscreened", _row_parts(commit)))


def _touch_parts(parts: Collection[str]) -> set[str]:
    return {_TOUCHES_PREFIX + part for part in parts}


def _serialize_run(run: SyncRun) -> list:
    dates = () if run.scope.everything else (run.scope.first_day, run.scope.last_day)
    return [to_micros(run.at), *map(date.isoformat, dates)]


def _read_covering_runs(commit: Commit) -> list[SyncRun]:
    serialized = commit.note.get("vouching", ())
    return [
        SyncRun(from_micros(ts), Scope(not dates, *map(date.fromisoformat, dates)))
        for ts, *dates in serialized
    ]


def _overlaps(scope: Scope, part: str) -> bool:
    period = part.removeprefix(_CURRENT_PREFIX).removesuffix(_EXTREME_SUFFIX)
    return (
        scope.everything
        or str(scope.first_day)[: len(period)]
        <= period
        <= str(scope.last_day)[: len(period)]
    )
