"""Reconcile batches of records with a versioned history (slowly changing dimension, type 2).

For each key, a run has one of these outcomes:

==============  ========  ========  =======================================================
current row     in batch  hash      outcome
==============  ========  ========  =======================================================
no              yes                 ``inserted``: a new version is opened
yes             yes       same      ``touched``: only ``synced_at`` is updated
yes             yes       changed   ``updated``: the row is closed and a new version opened
yes             no                  ``soft_deleted``, but only if the batch is complete
                                    for the row's stored ``reg_date``
==============  ========  ========  =======================================================

Keys are independent of each other, so several consecutive runs can be applied in one pass. A key's
records are first deduplicated into its *trail*, an array with the latest record from each run. The
outcome for any row then depends only on the trail and the runs' scopes. Catching up on a week of runs
therefore reads, shuffles and writes the history once, not seven times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions import typed
from annals.functions.dates import date_sql, timestamp_sql
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join

# Columns present in every history table. All other columns hold record content.
METADATA_COLUMNS = (
    "natural_key",
    "row_hash",
    "valid_from",
    "valid_to",
    "is_current",
    "synced_at",
    "reg_date",
)
_SPAN_COLUMNS = ("valid_from", "valid_to", "synced_at")

# Incoming records and stored rows share a schema so both fit in one array. A null span marks an incoming record.
_NULL_SPAN = f"CAST(NULL AS struct<{', '.join(f'{name}: timestamp' for name in _SPAN_COLUMNS)}>) AS span"

CHANGE_TYPES = ("inserted", "updated", "touched", "soft_deleted")
OPENS_VERSION = "change IN ('inserted', 'updated')"

# Sentinel row_hash for a key that exists but whose content is unknown. Its stored rows are left unchanged.
UNREAD = "(unread)"

# Limits the length of a trail, and therefore the row size.
MAX_RUNS_PER_PASS = 32

# Incoming records classified as 'touched' are counted but not written as history rows.
_IS_VERSION = "change IS DISTINCT FROM 'touched'"

# Maximum number of current rows per key to collect into an array for the single-join path.
_MAX_GATHERED_ROWS = 256


@dataclass(frozen=True)
class Scope:
    """The range for which a batch is a complete snapshot, so that a missing key implies a deletion.

    The default is an arbitrary partial batch, which implies no deletions. Neither does a date range missing a bound.
    """

    everything: bool = False
    first_day: date | None = None
    last_day: date | None = None

    def __bool__(self) -> bool:
        return self.everything or bool(
            self.first_day and self.last_day and self.first_day <= self.last_day
        )

    def __le__(self, other: Scope) -> bool:
        if other.everything or not self:
            return True
        are_date_ranges = bool(other) and not self.everything
        return (
            are_date_ranges
            and other.first_day <= self.first_day
            and self.last_day <= other.last_day
        )

    def sql(self) -> str:
        """Return a SQL predicate that checks whether a row's ``reg_date`` is in scope."""
        in_range = f"coalesce(reg_date BETWEEN {date_sql(self.first_day)} AND {date_sql(self.last_day)}, false)"
        return "true" if self.everything else in_range


@dataclass(frozen=True)
class SyncRun:
    """A single sync of the source: its timestamp and the scope it covered."""

    at: datetime
    scope: Scope = Scope()


def last_covering_run_sql(runs: Sequence[SyncRun]) -> str:
    """Return SQL for the timestamp of the last run whose scope covers a row, or null if none does."""
    cases = "".join(
        f"WHEN {run.scope.sql()} THEN {timestamp_sql(run.at)} "
        for run in reversed(runs)
    )
    return f"(CASE {cases}END)" if runs else "timestamp(NULL)"


class _Timeline:
    """SQL expression builder over the run numbers of a pass and ``hashes``, the array of a trail's hashes."""

    def __init__(self, runs: Sequence[SyncRun], hashes: str = "hashes") -> None:
        if not 0 < len(runs) <= MAX_RUNS_PER_PASS:
            raise ValueError(f"a pass takes 1 to {MAX_RUNS_PER_PASS} runs")
        if any(earlier.at > later.at for earlier, later in pairwise(runs)):
            raise ValueError("runs must be given in the order of their clock values")
        self._hashes = hashes
        self.never = len(runs)
        self._instants = _array_sql(timestamp_sql(run.at) for run in runs)
        self._everything = _array_sql(str(run.scope.everything) for run in runs)
        self._first_days = _array_sql(date_sql(run.scope.first_day) for run in runs)
        self._last_days = _array_sql(date_sql(run.scope.last_day) for run in runs)

    def per_run(self, build_element: Callable[[str], str], run_no: str = "n") -> str:
        """Return SQL for an array with one element per run. Spark lambdas lack codegen, so a single run avoids one."""
        if self.never == 1:
            return f"array({build_element('0')})"
        return f"transform(sequence(0, {self.never - 1}), {run_no} -> {build_element(run_no)})"

    def instant(self, run_no: str) -> str:
        """Return SQL for a run's timestamp, or null for ``never``."""
        return f"get({self._instants}, {run_no})"

    def closing_run(self, row_hash: str, reg_date: str, since: str) -> str:
        """Return SQL for the first run at or after ``since`` that closes a current row, or ``never`` if none does."""

        def run_if_closing_sql(n: str) -> str:
            run_hash = f"{self._hashes}[{n}]"
            in_range = (
                f"{reg_date} BETWEEN {self._first_days}[{n}] AND {self._last_days}[{n}]"
            )
            closes = f"if({run_hash} IS NULL, {self._everything}[{n}] OR {in_range}, {run_hash} NOT IN ({row_hash}, '{UNREAD}'))"
            return f"if({n} >= {since} AND {closes}, {n}, NULL)"

        return f"coalesce(array_min({self.per_run(run_if_closing_sql)}), {self.never})"

    def last_confirmation(self) -> str:
        """Return SQL for the last run before ``closed_in`` whose hash matches the row's hash."""
        matching_runs = self.per_run(
            lambda n: f"if({n} < closed_in AND {self._hashes}[{n}] = row_hash, {n}, NULL)"
        )
        return f"array_max({matching_runs})"


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _winner_change_sql(closing_run: str, run_no: str) -> str:
    """Return SQL for an incoming record's change type. ``closing_run`` is -1 if the key has no current rows."""
    return f"CASE sign({closing_run} - {run_no}) WHEN 1 THEN 'touched' WHEN 0 THEN 'updated' ELSE 'inserted' END"


def change_type_sql(
    stored_hash: str, stored_date: str, new_hash: str, scope: Scope = Scope()
) -> str:
    """Return SQL for a key's ``CHANGE_TYPES`` value in one run, if any. A null hash means that side lacks the key."""
    timeline = _Timeline(
        [SyncRun(datetime.now(UTC), scope)], hashes=f"array({new_hash})"
    )
    closing_run = f"if({stored_hash} IS NULL, -1, {timeline.closing_run(stored_hash, stored_date, since='0')})"
    return f"if({new_hash} IS NULL, if({closing_run} = 0, 'soft_deleted', NULL), {_winner_change_sql(closing_run, '0')})"


def reconcile(
    current: DataFrame | None,
    records: DataFrame,
    runs: Sequence[SyncRun],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Apply consecutive runs to the current rows of a history table.

    Args:
        current: The stored current rows, or ``None`` for an empty history. A key may have several;
            each is reconciled independently, and stored hashes are not recomputed.
        records: ``natural_key``, ``row_hash``, ``reg_date``, a ``content`` struct (see ``align_content_schema``),
            ``run_no`` (an index into ``runs``) and ``arrival``. Records are deduplicated per key and run,
            keeping the greatest ``arrival``. Equal hashes must imply equal registration dates.
        runs: The runs, oldest first.
        max_rows_per_key: A known upper bound on current rows per key, which every run preserves. A single join
            is used unless it is large or unknown.

    Returns:
        The metadata columns and ``content`` of every row of ``current`` and every deduplicated record, plus
        ``run_no`` and ``change`` for incoming records, and ``deleted_in``, the run that soft-deleted a row.
        Pass the result to ``extract_versions`` for the rows to store, and aggregate it with ``count_changes``.
    """
    timeline = _Timeline(runs)
    trails = _collect_trails(
        records, len(runs), "row_hash", "reg_date", "content", _NULL_SPAN
    )
    if current is None:
        return _classify_and_close_spans(
            _add_closing_runs(trails, timeline, stored_until="-1"), timeline, "trail"
        )

    stored = _pack_stored_rows(current, records.schema["content"].dataType)
    if max_rows_per_key is not None and max_rows_per_key <= _MAX_GATHERED_ROWS:
        if max_rows_per_key > 1:
            stored_by_key = aggregate_by_keys(
                stored, ["natural_key"], rows="collect_list(stored)"
            )
            closing_run = (
                f"array_max(transform(rows, stored -> {_closing_run_sql(timeline)}))"
            )
        else:
            stored_by_key = stored.selectExpr("natural_key", "array(stored) AS rows")
            closing_run = _closing_run_sql(timeline, "rows[0]")
        joined = _add_closing_runs(
            stored_by_key.join(trails, "natural_key", "full"),
            timeline,
            f"if(rows IS NULL, -1, {closing_run})",
        )
        return _classify_and_close_spans(
            joined, timeline, "coalesce(concat(trail, rows), trail, rows)"
        )

    # Join stored rows to the hashes only, so that a skewed key can be split across tasks.
    hashes = _collect_trails(records, len(runs), "row_hash").drop("trail")
    stored = lookup_join(stored, hashes, ["natural_key"])
    closing_runs = aggregate_by_keys(
        stored.where("hashes IS NOT NULL"),
        ["natural_key"],
        until=f"max({_closing_run_sql(timeline)})",
    )
    trails = _add_closing_runs(
        trails.join(closing_runs, "natural_key", "left"),
        timeline,
        stored_until="nvl(until, -1)",
    )
    stored = stored.selectExpr(
        "*", "int(NULL) AS stored_until", "CAST(NULL AS array<int>) AS closings"
    )
    return _classify_and_close_spans(stored, timeline, "array(stored)").unionByName(
        _classify_and_close_spans(trails, timeline, "trail")
    )


def select_affected_rows(
    spans: DataFrame,
    records: DataFrame,
    runs: Sequence[SyncRun],
    one_task: bool = False,
) -> DataFrame:
    """Return the stored rows that are in any run's scope or, regardless of date, match an incoming key.

    With ``one_task``, both inputs must have a single partition. The result does too, and nothing is shuffled.
    """
    if any(run.scope.everything for run in runs):
        return spans
    in_scope = " OR ".join(run.scope.sql() for run in runs)
    keys = records.select("natural_key").distinct()
    if one_task:
        # Avoid a semi join: Spark pushes it below `coalesce`, leaving one task to sort all of its shuffle partitions.
        key_markers = keys.selectExpr(
            "natural_key", "natural_key IS NOT NULL AS _is_asked"
        )
        combined = spans.unionByName(key_markers, allowMissingColumns=True).coalesce(1)
        flagged = combined.selectExpr(
            "*", "bool_or(_is_asked) OVER (PARTITION BY natural_key) AS _has_record"
        )
        return flagged.where(
            f"_is_asked IS NULL AND (_has_record OR {in_scope})"
        ).select(spans.columns)
    return spans.where(in_scope).unionByName(
        spans.where(f"NOT ({in_scope})").join(keys, "natural_key", "left_semi")
    )


def classify_changes(
    spans: DataFrame,
    records: DataFrame,
    runs: Sequence[SyncRun],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Run ``reconcile`` on keys, hashes and dates only, to avoid reading or shuffling content.

    ``spans`` are stored current rows with ``natural_key``, ``row_hash``, ``valid_from``, ``reg_date`` and any small
    passthrough columns. In the result, their ``valid_to`` and ``synced_at`` are null unless a run sets them. Incoming
    records carry ``arrival`` instead of content, which ``build_new_versions`` uses to join back to the full record.
    """
    passthrough_sql = "".join(
        f", CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in spans.dtypes
        if name not in METADATA_COLUMNS
    )
    record_refs = records.withColumn(
        "content", F.expr(f"struct(arrival{passthrough_sql})")
    )
    open_spans = spans.selectExpr(
        "*", "timestamp(NULL) AS valid_to", "timestamp(NULL) AS synced_at"
    )
    return reconcile(open_spans, record_refs, runs, max_rows_per_key).selectExpr(
        "* EXCEPT (content)", "content.*"
    )


def build_new_versions(upserts: DataFrame, records: DataFrame) -> DataFrame:
    """Build history rows by joining the inserts and updates from ``classify_changes`` to their record content."""
    joined = upserts.join(
        records.drop("row_hash", "reg_date"), ["natural_key", "run_no", "arrival"]
    )
    return first_per_group(joined, ["natural_key", "run_no"], "run_no").selectExpr(
        *METADATA_COLUMNS, "content.*"
    )


def _closing_run_sql(timeline: _Timeline, stored_row: str = "stored") -> str:
    return timeline.closing_run(
        f"{stored_row}.row_hash", f"{stored_row}.reg_date", since="0"
    )


def _pack_stored_rows(history: DataFrame, content_schema: StructType) -> DataFrame:
    """Pack each row into ``natural_key`` and a ``stored`` struct, nesting the content to avoid name collisions."""
    existing_cols = history.columns
    if missing_cols := {
        field.name: F.lit(None).cast(field.dataType)
        for field in content_schema
        if field.name not in existing_cols
    }:
        history = history.withColumns(missing_cols)
    content_expr = (
        f"struct({', '.join(map(typed.quoted, content_schema.names))}) AS content"
    )
    span_expr = f"struct({', '.join(_SPAN_COLUMNS)}) AS span"
    return history.selectExpr(
        "natural_key",
        f"struct(row_hash, reg_date, {content_expr}, {span_expr}) AS stored",
    )


def _build_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _collect_trails(records: DataFrame, run_count: int, *columns: str) -> DataFrame:
    """Collect the given columns of each key's latest record per run into ``trail``, and their hashes into ``hashes``.

    Partial aggregation emits one row per key from each task, regardless of the number of duplicates.
    """
    record_expr = f"struct({', '.join(columns)})"
    latest_per_run = _array_sql(
        f"max_by({record_expr}, arrival) FILTER (WHERE run_no = {n})"
        for n in range(run_count)
    )
    trails = aggregate_by_keys(
        records.where("natural_key IS NOT NULL"), ["natural_key"], trail=latest_per_run
    )
    return trails.selectExpr("*", "trail.row_hash AS hashes")


def _add_closing_runs(
    trails: DataFrame, timeline: _Timeline, stored_until: str
) -> DataFrame:
    """Add the ``stored_until`` and ``closings`` columns used to classify each record in a trail.

    ``stored_until`` is SQL for the run that closes the key's last stored row, or -1 if it has none. Before that
    run, an incoming record can only be classified as ``touched``. From that run on, each record leaves a current
    version with its own hash and date, and ``closings`` holds the run that closes that version.
    """

    def record_closing_sql(i: str) -> str:
        closed_in = timeline.closing_run(
            f"hashes[{i}]", f"trail[{i}].reg_date", since=f"{i} + 1"
        )
        return (
            f"if({i} >= stored_until AND hashes[{i}] <> '{UNREAD}', {closed_in}, NULL)"
        )

    closing_runs = timeline.per_run(record_closing_sql, run_no="i")
    return trails.selectExpr("*", f"{stored_until} AS stored_until").selectExpr(
        "*", f"{closing_runs} AS closings"
    )


def _classify_and_close_spans(
    df: DataFrame, timeline: _Timeline, rows_expr: str
) -> DataFrame:
    """Classify the non-null elements of each key's ``rows_expr`` array, and end each span at its closing run.

    If the array includes the trail, the trail must come first. The array is exploded before classification
    because most elements are null in an initial load.
    """
    per_key_cols = ("natural_key", "hashes", "stored_until", "closings")
    exploded = df.selectExpr(
        *per_key_cols, f"posexplode({rows_expr}) AS (place, one)"
    ).where(f"one.row_hash <> '{UNREAD}'")
    change_expr = _winner_change_sql(
        "greatest(stored_until, array_max(slice(closings, 1, place)))", "place"
    )
    classified = exploded.selectExpr(*per_key_cols, "place", "one.*").selectExpr(
        "*",
        "if(span IS NULL, place, NULL) AS run_no",
        f"if(span IS NULL, {change_expr}, NULL) AS change",
        f"if(span IS NULL, get(closings, place), {timeline.closing_run('row_hash', 'reg_date', '0')}) AS closed_in",
        f"if(span IS NULL, {timeline.instant('place')}, span.valid_from) AS valid_from",
        "span.valid_to",
        "span.synced_at",
    )
    is_deleted = f"closed_in < {timeline.never} AND get(hashes, closed_in) IS NULL AND {_IS_VERSION}"
    return classified.selectExpr(
        "natural_key",
        "row_hash",
        "valid_from",
        f"coalesce({timeline.instant('closed_in')}, valid_to) AS valid_to",
        f"closed_in = {timeline.never} AS is_current",
        f"coalesce({timeline.instant(timeline.last_confirmation())}, synced_at) AS synced_at",
        "reg_date",
        f"if({_IS_VERSION}, content, NULL) AS content",
        "run_no",
        "change",
        f"if({is_deleted}, closed_in, NULL) AS deleted_in",
    )


def extract_versions(reconciled: DataFrame) -> DataFrame:
    """Return the history rows that replace those passed to ``reconcile``."""
    return reconciled.where(_IS_VERSION).selectExpr(*METADATA_COLUMNS, "content.*")


def count_changes(run_count: int) -> Column:
    """Build an aggregate over reconciled rows that yields one array of counts per run, in ``CHANGE_TYPES`` order."""

    def run_counts_sql(run_no: int) -> str:
        count_exprs = [
            f"count_if(run_no = {run_no} AND change = '{change}')"
            for change in CHANGE_TYPES[:3]
        ]
        return _array_sql([*count_exprs, f"count_if(deleted_in = {run_no})"])

    return F.expr(
        f"{_array_sql(map(run_counts_sql, range(run_count)))} AS change_counts"
    )


def empty_history(records: DataFrame) -> DataFrame:
    """Return an empty history DataFrame with the schema derived from ``records``."""
    return extract_versions(
        reconcile(None, records.limit(0), [SyncRun(datetime.now(UTC))])
    )


def align_content_schema(records: DataFrame, history_schema: StructType) -> DataFrame:
    """Align ``content`` with the history schema, filling missing fields with null and placing new fields last.

    Raises:
        TypeError: A column's type has changed, which would make existing files unreadable with the new schema.
    """
    content_schema = records.schema["content"].dataType
    stored_types = {
        field.name: field.dataType
        for field in history_schema
        if field.name not in METADATA_COLUMNS
    }
    mismatched_cols = [
        f.name
        for f in content_schema
        if stored_types.get(f.name, f.dataType).simpleString()
        != f.dataType.simpleString()
    ]
    if mismatched_cols:
        raise TypeError(
            f"columns {mismatched_cols} have another type in the history; cast them to it"
        )
    if content_schema.names == list(stored_types):
        return records
    columns = {name: F.lit(None).cast(dtype) for name, dtype in stored_types.items()}
    columns |= {name: F.col("content")[name] for name in content_schema.names}
    return records.withColumn("content", _build_struct(columns))
