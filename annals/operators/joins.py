"""Join helpers that handle key skew and minimize the data scanned."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits on the number of key ranges pushed down to a scan, and on the prefix length used to group keys into ranges.
_MAX_RANGES = 64
_MAX_PREFIX = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, using null-safe key equality.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions. Skew handling applies only to a join that reads two shuffles directly, which is not
    the case when the lookup table was just aggregated by the same keys. Using a struct as the join key
    forces a separate shuffle of the lookup table.
    """
    join_key = f"struct({', '.join(keys)}) AS _key"
    value_cols = [f"`{name}`" for name in lookup_df.columns if name not in keys]
    return (
        df.selectExpr(join_key, "*")
        .join(lookup_df.selectExpr(join_key, *value_cols), "_key", how)
        .drop("_key")
    )


def to_single_partition(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame known to be small to one partition, so joins and aggregations need no extra stage."""
    return df.coalesce(1).hint("merge")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, which must have only key columns and be cheap to read.

    The values of the first key column are grouped by prefix into a few range predicates, which are pushed down to
    the scan. In files sorted by this column, Parquet can then skip data outside those ranges.
    """
    key_col = keys_df.columns[0]
    prefixes = keys_df.selectExpr(
        f"{key_col} AS key", f"explode(sequence(0, {_MAX_PREFIX})) AS length"
    ).dropna()
    ranges = prefixes.groupBy("length", F.expr("left(string(key), length)")).agg(
        F.min("key"), F.max("key")
    )
    # Longer prefixes produce more ranges, so this limit covers every prefix length with at most _MAX_RANGES ranges.
    range_rows = (
        ranges.orderBy("length").limit(_MAX_RANGES * (_MAX_PREFIX + 1) + 1).collect()
    )
    ranges_by_length = [
        [row[2:] for row in range_rows if row.length == length]
        for length in range(_MAX_PREFIX + 1)
    ]
    *_, finest_ranges = takewhile(
        lambda bounds: len(bounds) <= _MAX_RANGES, ranges_by_length
    )
    range_filter = reduce(
        or_,
        (df[key_col].between(*bounds) for bounds in finest_ranges),
        df[key_col].isNull(),
    )
    return lookup_join(
        df.where(range_filter), keys_df.distinct(), keys_df.columns, "left_semi"
    )
