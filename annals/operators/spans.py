"""Interval and as-of joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from annals.operators.groups import (
    SkewSafeWindow,
    preceding_max,
    first_per_group,
    row_number,
    lag,
    running_sum,
    aggregate_by_keys,
)
from annals.operators.versions import VERSION_ORDER
from annals.session import materialize, tidying_up

# Ranges of start ranks are exploded in chunks of this size to limit row size.
_STARTS_AT_ONCE = 4096

# Offset added to epoch microseconds so that timestamps before 1970 are also positive.
_SHIFT = 2**60


def _bounds_sql(start: str, end: str | None) -> tuple[str, str]:
    """Return SQL for a span's inclusive bounds, in epoch microseconds offset by ``_SHIFT``."""
    lower = f"unix_micros({start}) + {_SHIFT}"
    return lower, (
        f"coalesce(unix_micros({end}) - 1, {_SHIFT}) + {_SHIFT}" if end else lower
    )


def _materialize_spans(rows: DataFrame, start: str, end: str | None) -> DataFrame:
    lower, upper = _bounds_sql(start, end)
    return materialize(
        rows.selectExpr("*", f"{lower} AS _first", f"{upper} AS _last").where(
            "_first <= _last"
        ),
        "spans",
    )


def _rank_bounds(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and span bound ``_at``, count each side's distinct start times at or before that bound."""

    def unpivot_bounds(spans: DataFrame, side: str) -> DataFrame:
        return spans.dropna(subset=keys).selectExpr(
            *keys, f"stack(2, _first, '{side}', _last, '') AS (_at, _starts)"
        )

    start_flags = {
        f"_is_{side}": f"max(int(_starts = '{side}'))" for side in ("left", "right")
    }
    bounds = aggregate_by_keys(
        unpivot_bounds(left, "left").union(unpivot_bounds(right, "right")),
        [*keys, "_at"],
        **start_flags,
    )
    running_counts = {
        "_lefts": running_sum("_is_left"),
        "_rights": running_sum("_is_right"),
    }
    return materialize(
        SkewSafeWindow.of(bounds, *keys).scan(bounds, ["_at"], **running_counts),
        "span-bounds",
    )


def _assign_buckets(
    spans: DataFrame,
    start_ranks: DataFrame,
    end_ranks: DataFrame,
    keys: Sequence[str],
    sign: int,
) -> DataFrame:
    """Assign each span to the bucket of its own start and of every start from the other side that it contains."""
    ranked = spans.join(
        start_ranks.toDF(*keys, "_first", "_own", "_from"), [*keys, "_first"], "left"
    )
    ranked = ranked.join(
        end_ranks.toDF(*keys, "_last", "_to"), [*keys, "_last"], "left"
    )
    chunk_starts = f"array_append(if(_from <= _to, sequence(_from, _to, {_STARTS_AT_ONCE}), array()), NULL)"
    other_side_buckets = f"sequence({-sign} * _stretch, {-sign} * least(_stretch + {_STARTS_AT_ONCE - 1}, _to))"
    bucketed = ranked.selectExpr(
        "*", f"explode({chunk_starts}) AS _stretch"
    ).selectExpr(
        "*",
        f"explode(if(_stretch IS NULL, array({sign} * _own), {other_side_buckets})) AS _cell",
    )
    return bucketed.drop("_first", "_last", "_own", "_from", "_to", "_stretch")


@tidying_up
def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str | None],
    right_span: tuple[str, str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join rows that have equal keys and overlapping time spans.

    A span is a pair of SQL expressions for its start and exclusive end; a null end is open-ended. If the
    left end is ``None``, left rows are treated as points in time.

    Two spans overlap if one contains the start of the other. Each key's distinct starts are ranked, up from 1
    on the left and down from -1 on the right, so the starts within a span form a contiguous range. An equi-join
    on those ranks yields only overlapping pairs, each exactly once, so the cost scales with the output size.

    With ``keep_unmatched`` every left row appears at least once, and may also appear with nulls on the
    right even though it has a match. This is intended for callers that then select a single best match.
    """
    left_df = _materialize_spans(left, *left_span)
    right_df = _materialize_spans(right, *right_span)
    bounds = _rank_bounds(left_df, right_df, keys)

    def select_ranks(*rank_exprs: str) -> DataFrame:
        return bounds.selectExpr(*keys, "_at", *rank_exprs)

    # Tie-break for equal start times: the right span is treated as containing the left span's start.
    left_buckets = _assign_buckets(
        left_df,
        select_ranks("_lefts", "_rights + 1"),
        select_ranks("_rights"),
        keys,
        sign=1,
    )
    right_buckets = _assign_buckets(
        right_df,
        select_ranks("_rights", "_lefts - _is_left + 1"),
        select_ranks("_lefts"),
        keys,
        sign=-1,
    )
    joined = left_buckets.join(
        right_buckets, [*keys, "_cell"], "left" if keep_unmatched else "inner"
    )
    return joined.select(
        *left.columns, *(name for name in right.columns if name not in keys)
    )


def _trim_overlapping_spans(window: SkewSafeWindow, versions: DataFrame) -> DataFrame:
    """Trim overlapping versions so that at most 64 per key cover any timestamp, always including the latest.

    Versions are grouped as in an interval tree, by the point in their span with the most trailing zero bits.
    All spans in a group contain that point, so newer versions cover one contiguous interval, and an older
    version can apply only before or after it. Any timestamp is covered by at most one group per bit.
    """
    lower, upper = _bounds_sql("valid_from", "valid_to")
    low_bits = "length(bin(_first ^ _last)) - 1"
    with_centre = (
        versions.selectExpr("*", f"{lower} AS _first", f"{upper} AS _last")
        .where("_first <= _last")
        .selectExpr(
            "*", f"shiftleft(shiftright(_last, {low_bits}), {low_bits}) AS _centre"
        )
    )
    with_coverage = window.split_by("_centre").scan(
        with_centre,
        ["place DESC"],
        _covered_from=lag("_first"),
        _covered_to=preceding_max("_last"),
    )
    uncovered_spans = with_coverage.selectExpr(
        *versions.columns,
        "stack(2, _first, nvl(_covered_from - 1, _last), _covered_to + 1, _last) AS (_from, _to)",
    )
    return uncovered_spans.where("_from <= _to").selectExpr(
        *versions.columns,
        f"timestamp_micros(_from - {_SHIFT}) AS wins_from",
        f"timestamp_micros(_to + 1 - {_SHIFT}) AS wins_until",
    )


@tidying_up
def join_as_of(
    facts: DataFrame,
    fact_id: Sequence[str],
    instant: str,
    versions: DataFrame,
    key: str,
) -> DataFrame:
    """Left-join each fact to the latest version with the same ``key`` that was valid at its ``instant``.

    ``versions`` has the join key, the history's ``valid_from``, ``valid_to`` and ``payload``, and the columns
    to add. The matched version's ``valid_from`` is added as ``version_valid_from``.
    """
    value_cols = [
        name
        for name in versions.columns
        if name not in (key, "valid_to", *VERSION_ORDER)
    ]
    window = SkewSafeWindow.of(versions, key)
    ranked = window.scan(
        versions, VERSION_ORDER, distinct=True, place=row_number()
    ).drop("payload")
    spans = _trim_overlapping_spans(window, ranked).selectExpr(
        key,
        "place",
        "wins_from",
        "wins_until",
        "valid_from AS version_valid_from",
        *value_cols,
    )
    matches = overlap_join(
        facts,
        spans,
        [key],
        (instant, None),
        ("wins_from", "wins_until"),
        keep_unmatched=True,
    )
    return first_per_group(matches, fact_id, "place DESC").drop(
        "place", "wins_from", "wins_until"
    )
