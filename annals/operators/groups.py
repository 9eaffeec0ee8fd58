"""Skew-safe aggregations, rankings and window functions for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.operators.joins import lookup_join
from annals.session import materialize

# Session config key: groups with more rows than this are split into chunks and processed by multiple tasks.
MAX_GROUP_ROWS = "spark.annals.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 20_000

# Target chunk size. Extra chunks are always added because hash partitioning assigns them to tasks unevenly.
_ROWS_PER_CHUNK = 500_000
_EXTRA_CHUNKS = 24

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute one column per SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle, so each input partition sends at
    most ``n`` rows per group, even for a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank_col}"
    return rows.selectExpr("*", rank_expr).where(f"{rank_col} <= {n}")


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group. See ``top_n_per_group`` for why this is skew-safe."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for evaluating a window function in chunks.

    Attributes:
        within: The chunk-local value, computed over the window ``{w}``.
        summary: The per-chunk aggregate that other chunks need. Rows in a chunk are numbered by ``_n``.
        across: The value carried into a chunk, computed from the ``{summary}`` of the chunks in window ``{w}``.
        combined: The final value, combining the ``{local}`` and ``{inherited}`` values.
    """

    within: str
    summary: str
    across: str
    combined: str


def row_number() -> WindowFunction:
    """Number the rows of each group, starting at 1."""
    return running_sum("1L")


def running_sum(value: str) -> WindowFunction:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowFunction(
        f"sum({value}) OVER ({{w}} {_CUMULATIVE_FRAME})",
        f"sum({value})",
        f"sum({{summary}}) OVER ({{w}} {_PRECEDING_FRAME})",
        "{local} + coalesce({inherited}, 0)",
    )


def preceding_max(value: str) -> WindowFunction:
    """Compute the maximum value over all preceding rows."""
    return WindowFunction(
        f"max({value}) OVER ({{w}} {_PRECEDING_FRAME})",
        f"max({value})",
        f"max({{summary}}) OVER ({{w}} {_PRECEDING_FRAME})",
        "greatest({local}, {inherited})",
    )


def last_non_null(value: str) -> WindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        f"last({value}, true) OVER ({{w}} {_CUMULATIVE_FRAME})",
        "max_by({local}, _n)",
        f"last({{summary}}, true) OVER ({{w}} {_PRECEDING_FRAME})",
        "coalesce({local}, {inherited})",
    )


def lag(value: str) -> WindowFunction:
    """Get the value from the previous row."""
    return WindowFunction(
        f"lag({value}) OVER ({{w}})",
        f"max_by({value}, _n)",
        "lag({summary}) OVER ({w})",
        "if(_n = 1, {inherited}, {local})",
    )


def lead(value: str) -> WindowFunction:
    """Get the value from the next row."""
    return WindowFunction(
        f"lead({value}) OVER ({{w}})",
        f"min_by({value}, _n)",
        "lead({summary}) OVER ({w})",
        "if(_n = _size, {inherited}, {local})",
    )


def any_in_group(condition: str) -> WindowFunction:
    """Check whether a non-null condition is true for any row in the group."""
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return WindowFunction(
        f"max({condition}) OVER ({{w}} {full_frame})",
        f"max({condition})",
        f"max({{summary}}) OVER ({{w}} {full_frame})",
        "{inherited}",
    )


def collect_preceding(value: str, n: int) -> WindowFunction:
    """Collect a non-null value from up to ``n`` preceding rows into an array."""
    frame = f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"

    def tail_sql(values: str) -> str:
        return f"reverse(slice(reverse({values}), 1, {n}))"

    return WindowFunction(
        f"collect_list({value}) OVER ({{w}} {frame})",
        tail_sql(f"max_by(array_append({{local}}, {value}), _n)"),
        f"flatten(collect_list({{summary}}) OVER ({{w}} {frame}))",
        tail_sql("concat({inherited}, {local})"),
    )


def _parse_sort_term(term: str) -> Column:
    name, _, direction = term.partition(" ")
    return F.desc(name) if direction == "DESC" else F.asc(name)


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window functions for groups that may be too large for one task.

    Regular groups use a plain window. Skewed groups are range-partitioned into chunks by sort order;
    each chunk is evaluated independently and then adjusted using one-row summaries of the other chunks.
    """

    keys: tuple[str, ...]
    crowded: DataFrame | None = None
    crowded_rows: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, *keys: str, at_most: int | None = None
    ) -> SkewSafeWindow:
        """Create a window over ``keys``, reading only the key columns to detect skewed groups.

        ``rows`` may be any superset of the rows to scan, so pass the one that is cheapest to read.
        ``at_most`` is a known upper bound on group size. Counting is skipped if it is within the skew threshold.
        """
        skew_threshold = get_max_group_rows(rows)
        if at_most is not None and at_most <= skew_threshold:
            return cls(keys)
        skewed_groups = aggregate_by_keys(rows, keys, _size="count(*)").where(
            f"_size > {skew_threshold}"
        )
        (skewed_row_count,) = skewed_groups.selectExpr("sum(_size)").first()
        if skewed_row_count is None:
            return cls(keys)
        return cls(
            keys,
            materialize(skewed_groups.drop("_size"), "crowded-groups"),
            skewed_row_count,
        )

    def split_by(self, column: str) -> SkewSafeWindow:
        """Return a copy of this window with ``column`` added to the partition keys."""
        return replace(self, keys=(*self.keys, column))

    def scan(
        self,
        rows: DataFrame,
        order: Sequence[str],
        distinct: bool = False,
        then: Mapping[str, WindowFunction] | None = None,
        **window_funcs: WindowFunction,
    ) -> DataFrame:
        """Add one column per window function.

        Args:
            order: Column names, each optionally followed by ``DESC``.
            distinct: Whether to deduplicate rows first.
            then: A second phase of window functions, which may reference columns added by the first.
        """
        phases = [window_funcs, then] if then else [window_funcs]
        regular_df = (
            rows
            if self.crowded is None
            else lookup_join(rows, self.crowded, self.crowded.columns, "left_anti")
        )
        if distinct:
            # Duplicates have the same keys, so one shuffle serves both deduplication and the window.
            regular_df = regular_df.repartition(*self.keys).distinct()
        for phase in phases:
            regular_df = regular_df.selectExpr(
                "*", *_local_window_exprs(phase, _window(self.keys, order))
            )
        if self.crowded is None:
            return regular_df

        skewed_df = lookup_join(rows, self.crowded, self.crowded.columns, "left_semi")
        skewed_df = skewed_df.distinct() if distinct else skewed_df
        return regular_df.unionByName(
            apply_chunked_windows(
                skewed_df, self.keys, order, self.crowded_rows, *phases
            )
        )


def apply_chunked_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    *phases: Mapping[str, WindowFunction],
) -> DataFrame:
    """Split all groups into chunks and apply each phase of window functions. ``row_count`` may be an estimate."""
    chunks = _split_into_chunks(rows, keys, order, row_count)
    for phase in phases:
        chunks = _scan_chunks(chunks, order, phase)
    return chunks.drop("_piece")


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the configured row count above which a group is treated as skewed."""
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def _split_into_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition groups by sort order, add the chunk ID as ``_piece``, and repartition by it."""
    num_partitions = row_count // _ROWS_PER_CHUNK + _EXTRA_CHUNKS
    partitioned = rows.repartitionByRange(
        num_partitions, *keys, *map(_parse_sort_term, order)
    )
    # Range boundaries are sampled, so materialize to keep them consistent across later reads.
    materialized = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"), "group-pieces"
    )
    chunk_id_expr = f"struct(struct({', '.join(keys)}) AS owner, _range) AS _piece"
    return materialized.selectExpr("* EXCEPT (_range)", chunk_id_expr).repartition(
        num_partitions, "_piece"
    )


def _scan_chunks(
    chunks: DataFrame, order: Sequence[str], window_funcs: Mapping[str, WindowFunction]
) -> DataFrame:
    window = _window(["_piece"], order)
    local_df = chunks.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS _n",
        *_local_window_exprs(window_funcs, window),
    )

    summary_exprs = {}
    carry_exprs = []
    combined_exprs = []
    for name, func in window_funcs.items():
        summary_exprs[f"_summary_{name}"] = func.summary.format(local=name)
        carry_sql = func.across.format(
            summary=f"_summary_{name}", w=_window(["_piece.owner"], ["_piece._range"])
        )
        carry_exprs.append(f"{carry_sql} AS _inherited_{name}")
        combined_exprs.append(
            f"{func.combined.format(local=name, inherited=f'_inherited_{name}')} AS {name}"
        )
    carry_df = aggregate_by_keys(
        local_df, ["_piece"], _size="count(*)", **summary_exprs
    ).selectExpr("_piece", "_size", *carry_exprs)
    return local_df.join(carry_df, "_piece").selectExpr(
        *chunks.columns, *combined_exprs
    )


def _window(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _local_window_exprs(
    window_funcs: Mapping[str, WindowFunction], window: str
) -> list[str]:
    return [
        f"{func.within.format(w=window)} AS {name}"
        for name, func in window_funcs.items()
    ]
