"""Operators for reading a versioned history table.

A stored history may contain duplicate rows, multiple current rows per key, or overlapping validity intervals.
These operators return deterministic results regardless. A key's versions are ordered by ``valid_from``,
then ``payload``; rows that match on both are duplicates.

Payloads make up most of a history's size, but only affect the order as a tiebreaker between distinct rows with the same
key and ``valid_from``. Operators that return no payload therefore rank by its hash, and reread the payload only for
keys with such a tie. Small histories do not justify two passes and are ranked by the full payload directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from annals.functions.dates import timestamp_sql
from annals.functions.fields import PLAIN_TEXTS, Field, with_fields
from annals.operators.groups import (
    SkewSafeWindow,
    WindowFunction,
    any_in_group,
    first_per_group,
    lead,
    row_number,
    lag,
    aggregate_by_keys,
)
from annals.session import NO_SUCCESS_FILE, is_small, new_scoped_folder, tidying_up

VERSION_ORDER = ("valid_from", "payload")
NEWEST_FIRST = "valid_from DESC, payload DESC"


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "entity"
) -> DataFrame:
    """Union tables with the same columns, adding each table's name as the first column."""
    labelled_dfs = [
        df.selectExpr(f"'{name}' AS {label_column}", "*") for name, df in tables.items()
    ]
    # The union inherits the first table's column metadata, so a table that may contain extreme records goes first.
    labelled_dfs.sort(
        key=lambda rows: any(field.metadata == PLAIN_TEXTS for field in rows.schema)
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def key_columns(history: DataFrame) -> list[str]:
    """Return the columns that identify a record: ``natural_key``, plus ``entity`` in unioned histories."""
    return [name for name in ("entity", "natural_key") if name in history.columns]


def _project_fields(
    history: DataFrame,
    wanted: Mapping[str, Field],
    tiebreak_sql: str = "xxhash64(payload)",
) -> DataFrame:
    """Replace the payload with the requested fields and a ``tiebreak`` column."""
    return with_fields(
        history.selectExpr("*", f"{tiebreak_sql} AS tiebreak"), "payload", **wanted
    ).drop("payload")


def _resolve_ties(
    history: DataFrame,
    ranked_df: DataFrame,
    rank_by_payload: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Re-rank the keys flagged as ``_tied`` with ``rank_by_payload``, keeping the hash-based ranking for the rest.

    Tied rows are written to their own partition, so Spark knows their size and can broadcast them if they are few.
    """
    spark = history.sparkSession
    keys = key_columns(history)
    observation = Observation()
    folder = new_scoped_folder(spark, "ranked")
    observed_df = ranked_df.observe(
        observation,
        F.expr("count_if(_tied) AS tied"),
        F.expr("count_if(NOT _tied) AS untied"),
    )
    observed_df.write.options(**NO_SUCCESS_FILE).partitionBy("_tied").parquet(folder)
    counts = observation.get
    reader = spark.read.schema(ranked_df.drop("_tied").schema)
    untied_df = reader.parquet(*[f"{folder}/_tied=false"] * bool(counts["untied"]))
    if not counts["tied"]:
        return untied_df
    return untied_df.unionByName(
        rank_by_payload(
            history.join(reader.parquet(f"{folder}/_tied=true"), keys, "left_semi")
        )
    )


def _select_boundary_versions(
    history: DataFrame, wanted: Mapping[str, Field], agg_func: str, order: str
) -> DataFrame:
    """Select each key's first (``min``) or last (``max``) version. Partial aggregation reduces even hot keys to one row per task."""

    def rank_by_payload(rows: DataFrame) -> DataFrame:
        return first_per_group(
            with_fields(rows, "payload", **wanted), key_columns(rows), order
        ).drop("payload")

    if is_small(history):
        return rank_by_payload(history)
    keys = key_columns(history)
    projected_df = _project_fields(history, wanted)
    value_columns = [
        f"`{name}`" for name in projected_df.columns if name not in (*keys, "tiebreak")
    ]
    aggregated_df = aggregate_by_keys(
        projected_df,
        keys,
        _row=f"{agg_func}(struct(valid_from AS _from, tiebreak AS _digest, {', '.join(value_columns)}))",
        _rival=f"{agg_func}(struct(valid_from, ~tiebreak AS _digest))",
    )
    ranked_df = aggregated_df.selectExpr(
        *keys,
        *(f"_row.{name}" for name in value_columns),
        "_row._digest != ~_rival._digest AS _tied",
    )
    return _resolve_ties(history, ranked_df, rank_by_payload)


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the latest current row for each key, with all columns."""
    return first_per_group(
        history.where("is_current"), key_columns(history), NEWEST_FIRST
    )


def current_fields(history: DataFrame, **wanted: Field) -> DataFrame:
    """Like ``get_current_rows``, but replace the payload with the requested fields to avoid shuffling it."""
    return _select_boundary_versions(
        history.where("is_current"), wanted, "max", NEWEST_FIRST
    )


def get_first_versions(history: DataFrame, **wanted: Field) -> DataFrame:
    """Return the earliest row for each key, with the requested fields in place of the payload."""
    return _select_boundary_versions(history, wanted, "min", ", ".join(VERSION_ORDER))


def valid_at_sql(as_of_sql: str) -> str:
    """Build a SQL predicate that checks whether a row's half-open validity interval contains a timestamp."""
    return (
        f"(valid_from <= {as_of_sql} AND (valid_to IS NULL OR valid_to > {as_of_sql}))"
    )


def get_rows_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each key's latest row that was valid at ``as_of``, regardless of later changes."""
    return first_per_group(
        history.where(valid_at_sql(timestamp_sql(as_of))),
        key_columns(history),
        NEWEST_FIRST,
    )


def deduplicate_versions(history: DataFrame, **wanted: Field) -> DataFrame:
    """Return the key, validity interval and requested fields of each distinct version.

    Deduplicates on a payload hash to avoid shuffling the payloads themselves.
    """
    parsed_df = with_fields(history, "payload", **wanted)
    columns = [*key_columns(history), "valid_from", "valid_to", *wanted]
    return (
        parsed_df.selectExpr(*columns, "unhex(sha2(payload, 256)) AS digest")
        .distinct()
        .drop("digest")
    )


def _build_key_window(history: DataFrame) -> SkewSafeWindow:
    """Build a window partitioned by key. Only large histories are checked for skew, as small ones cannot overload a task."""
    keys = key_columns(history)
    return (
        SkewSafeWindow(tuple(keys))
        if is_small(history)
        else SkewSafeWindow.of(history, *keys)
    )


def _add_version_no(
    key_window: SkewSafeWindow, rows: DataFrame, order: Sequence[str], **steps
) -> DataFrame:
    numbered_df = key_window.scan(
        rows, order, distinct=True, _position=row_number(), **steps
    )
    return numbered_df.selectExpr(
        "* EXCEPT (_position)", "int(_position) AS version_no"
    )


def number_versions(history: DataFrame, **steps: WindowFunction) -> DataFrame:
    """Deduplicate versions, then add a per-key ``version_no`` and a column for each window function in ``steps``."""
    return _add_version_no(_build_key_window(history), history, VERSION_ORDER, **steps)


@tidying_up
def numbered_without_payloads(
    history: DataFrame, wanted: Mapping[str, Field], **steps: WindowFunction
) -> DataFrame:
    """Like ``number_versions``, but replace the payload with the requested fields to avoid shuffling it."""
    key_window = _build_key_window(history)
    order = ("valid_from", "tiebreak")

    def rank_by_payload(rows: DataFrame) -> DataFrame:
        return _add_version_no(
            key_window, _project_fields(rows, wanted, "payload"), order, **steps
        ).drop("tiebreak")

    if is_small(history):
        return rank_by_payload(history)
    tie_steps = {
        "_before": lag("valid_from"),
        "then": {"_tied": any_in_group("valid_from <=> _before")},
    }
    ranked_df = _add_version_no(
        key_window, _project_fields(history, wanted), order, **steps, **tie_steps
    ).drop("tiebreak", "_before")
    return _resolve_ties(history, ranked_df, rank_by_payload)


def change_events(history: DataFrame) -> DataFrame:
    """Return one row per change event of each version, with ``change_type`` and ``changed_at`` but no payload.

    The history does not record why a version was closed, so events are inferred from gaps between validity intervals:
    a closed version with no immediate successor was deleted, and a version that follows a gap was reinserted.
    """
    versions_df = numbered_without_payloads(
        history, {}, previous_end=lag("valid_to"), next_start=lead("valid_from")
    )
    change_type = "CASE WHEN version_no = 1 THEN 'insert' WHEN previous_end < valid_from THEN 'reinsert' ELSE 'update' END"
    deleted_at = "if(next_start <= valid_to, NULL, valid_to)"
    return versions_df.selectExpr(
        "* EXCEPT (previous_end, next_start)",
        f"stack(2, {change_type}, valid_from, 'delete', {deleted_at}) AS (change_type, changed_at)",
    ).where("changed_at IS NOT NULL")
