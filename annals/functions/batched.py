"""Running a per-record helper inside Spark tasks, on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import annals

# The helpers are shipped with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(annals)

# Batches are worked off in slices, whose intermediate results stay in the processor's cache.
_SLICE_ROWS = 2000

# Takes Arrow columns. Returns the places of the rows that it can handle, and the results for those.
FastPath = Callable[..., tuple[np.ndarray, pa.Array]]


def batched_udf(
    helper: Callable, returns: str, shortcut: FastPath | None = None
) -> Callable[..., Column]:
    """Make a column function of a helper that takes and returns plain Python values.

    A ``shortcut`` gets each batch first, and the helper sees only the rows that it leaves.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def row_by_row(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(helper, *(column.to_pylist() for column in columns))), arrow_type
        )

    def with_shortcut(*columns: pa.Array) -> pa.Array:
        done, results = shortcut(*columns)
        left = np.setdiff1d(np.arange(len(columns[0])), done, assume_unique=True)
        others = row_by_row(*(column.take(left) for column in columns))
        return pa.concat_arrays([results, others]).take(
            np.argsort(np.concatenate([done, left]))
        )

    def apply(*columns: pa.Array) -> pa.Array:
        compute = with_shortcut if shortcut else row_by_row
        starts = range(0, len(columns[0]) or 1, _SLICE_ROWS)
        return pa.concat_arrays(
            [
                compute(*(column.slice(at, _SLICE_ROWS) for column in columns))
                for at in starts
            ]
        )

    apply.__name__ = helper.__name__
    return F.arrow_udf(apply, spark_type)
