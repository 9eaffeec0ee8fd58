"""Validation and deduplication of embeddings for the vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from annals.operators.groups import first_per_group

# Spark sorts NaN above infinity, so one comparison rules out both.
_FINITE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"


def deduplicate_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, with its ``embedding``, ``dimension`` and a ``usable`` flag.

    A vector is usable unless it is null, empty or all zeros, or has a null or non-finite component. For duplicate
    ids, usable rows take priority, then the first in sort order. ``extra_cols`` lists additional columns to keep.
    """
    vectors = embeddings.where("vec_id IS NOT NULL").selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "embedding",
        *extra_cols,
        "array_size(embedding) AS dimension",
        f"coalesce({_FINITE} AND exists(embedding, x -> x != 0), false) AS usable",
    )
    return first_per_group(
        vectors, ["vec_id"], ", ".join(["usable DESC", "embedding", *extra_cols])
    )
