"""DataFrame helpers that keep the corpus operators' query plans bounded, balanced and resilient to executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.groups import (
    SkewSafeWindow,
    WindowFunction,
    get_max_group_rows,
    apply_chunked_windows,
    aggregate_by_keys,
)
from annals.operators.joins import lookup_join
from annals.session import materialize, overridden, configure_session

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_BYTES = 32 * 2**20

# Columns that identify a tile, together with the group keys.
TILE_KEYS = ("resident_part", "visitor_part")


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply ``configure_session`` and use smaller Arrow batches for text, unless a batch size limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "12m")
    return configure_session(spark)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and let Spark clean up the upstream shuffle files."""
    with overridden(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, label)


def fits_broadcast(rows: int, row_bytes: int) -> bool:
    """Return whether a hash table of ``rows`` rows, at most ``row_bytes`` each, is small enough to broadcast."""
    return rows * row_bytes <= _BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it ``fits_broadcast``. Otherwise a join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df.count(), row_bytes) else df


def with_global_windows(
    rows: DataFrame, order: Sequence[str], at_most: int, **window_funcs: WindowFunction
) -> DataFrame:
    """Apply window functions over an entire DataFrame of up to ``at_most`` rows. Large inputs are range-sorted."""
    single_group = rows.withColumn("_table", F.lit(0))
    if at_most <= get_max_group_rows(rows):
        return (
            SkewSafeWindow(("_table",))
            .scan(single_group, order, **window_funcs)
            .drop("_table")
        )
    return apply_chunked_windows(
        single_group, ["_table"], order, at_most, window_funcs
    ).drop("_table")


def assign_tiles(
    rows: DataFrame, keys: Sequence[str], hash_col: str, weight: str, target_weight: int
) -> DataFrame:
    """Replicate rows into tiles so that each visitor-resident pair in a group appears in exactly one tile.

    The boolean ``visitor`` column distinguishes the two sides of the join. Each side of a group is hash-partitioned
    by ``hash_col`` into parts whose ``weight`` sums to about ``target_weight``, and a tile pairs one part from each
    side. This bounds the data per task even for the largest group. Groups missing either side produce no tiles.
    """
    part_counts = aggregate_by_keys(
        rows,
        keys,
        _resident_parts=f"(sum({weight}) FILTER (WHERE NOT visitor) + {target_weight - 1}) DIV {target_weight}",
        _visitor_parts=f"(sum({weight}) FILTER (WHERE visitor) + {target_weight - 1}) DIV {target_weight}",
    )
    # Materialize the counts so Spark knows their size and can avoid shuffling the rows when there are few groups.
    tile_counts = stored(
        part_counts.where("_resident_parts > 0 AND _visitor_parts > 0"), "tile-counts"
    )
    replicated = lookup_join(rows, tile_counts, keys, "inner").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({hash_col}), if(visitor, _visitor_parts, _resident_parts)) AS _own",
        "explode(sequence(0, if(visitor, _resident_parts, _visitor_parts) - 1)) AS _other",
    )
    return replicated.selectExpr(
        *rows.columns,
        "if(visitor, _other, _own) AS resident_part",
        "if(visitor, _own, _other) AS visitor_part",
    )
