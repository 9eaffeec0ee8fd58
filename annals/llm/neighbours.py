"""Exact nearest neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are joined in tiles of bounded size. Each tile multiplies their int8 codes to estimate every
distance to within the two vectors' quantisation errors. Only pairs that could still be in a query's top k are
recomputed in double precision, and the sorted per-tile results are combined with a heap merge. Because the error
bounds are guaranteed, the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.batched import batched_udf
from annals.llm.arrays import as_matrix, lengths_to_offsets
from annals.llm.frames import TILE_KEYS, stored, assign_tiles
from annals.llm.vectors import deduplicate_vectors

_NEIGHBOURS_TYPE = "array<struct<score: double, vec_id: bigint>>"

# Weight each vector by its dimension. The minimum weight also caps the number of rows per block.
_WEIGHT = "greatest(dimension, 64)"

# Minimum and maximum values per block. Small blocks keep all cores busy; large ones are replicated to fewer tiles.
_BLOCK_VALUES = (2**17, 2**22)
_PAIR_BATCH_SIZE = 2**20

# Maximum number of int8 products whose sum is always exact in float32.
_EXACT_TERMS = 2**24 // 127**2

# Tolerance for rounding error in distances computed from squared norms, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _QuantisedVectors:
    """Vectors stored as int8 ``codes`` with a per-vector ``scale`` and an upper bound on the quantisation ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _QuantisedVectors:
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        decoded = codes * scale[:, None]
        sq_norm = np.square(decoded).sum(axis=1)
        return cls(
            codes,
            scale,
            sq_norm,
            np.linalg.norm(vectors - decoded, axis=1)
            + _ROUNDING_TOLERANCE * np.sqrt(sq_norm),
        )

    def bounds(self, other: _QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between the original vectors of both sets."""
        # NumPy has no fast integer matrix multiplication, so use a float type that keeps the result exact.
        dtype = np.float32 if self.codes.shape[1] <= _EXACT_TERMS else np.float64
        dot_products = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * np.outer(self.scale, other.scale)
        distance = np.sqrt(
            np.maximum(self.square[:, None] + other.square - 2 * dot_products, 0)
        )
        error = self.error[:, None] + other.error
        return distance - error, distance + error


def _search_tile(tile: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the ``k`` nearest candidates for each query within a tile, ordered by distance."""
    query_rows = tile.filter(tile["visitor"])
    candidate_rows = tile.filter(pc.invert(tile["visitor"]))
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    scores = [np.empty(0)]
    neighbour_ids = [candidate_ids[:0]]
    if len(query_rows) and len(candidate_rows):
        queries = as_matrix(query_rows["embedding"])
        candidates = as_matrix(candidate_rows["embedding"])
        quantised_candidates = _QuantisedVectors.of(candidates)
        kth = min(k, len(candidate_rows)) - 1
        batch_size = max(_PAIR_BATCH_SIZE // len(candidate_rows), 1)
        for start in range(0, len(queries), batch_size):
            batch_slice = slice(start, start + batch_size)
            lower, upper = _QuantisedVectors.of(queries[batch_slice]).bounds(
                quantised_candidates
            )
            excluded = (query_ids[batch_slice, None] == candidate_ids) & skip_own
            upper[excluded] = np.inf
            shortlist_mask = (
                lower <= np.partition(upper, kth, axis=1)[:, kth, None]
            ) & ~excluded
            for query, shortlist in zip(
                queries[batch_slice], map(np.flatnonzero, shortlist_mask), strict=True
            ):
                exact_distances = np.sqrt(
                    np.square(candidates[shortlist] - query).sum(axis=1)
                )
                top_k = np.lexsort((candidate_ids[shortlist], exact_distances))[:k]
                scores.append(exact_distances[top_k])
                neighbour_ids.append(candidate_ids[shortlist[top_k]])
    pairs = pa.StructArray.from_arrays(
        [np.concatenate(scores), np.concatenate(neighbour_ids)], ["score", "vec_id"]
    )
    nearest = pa.ListArray.from_arrays(
        lengths_to_offsets([len(ids) for ids in neighbour_ids[1:]]).astype(np.int32),
        pairs,
    )
    return pa.table({"query_id": query_ids[: len(nearest)], "nearest": nearest})


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_values: int | None = None,
    fan_in: int = 256,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Only rows that ``deduplicate_vectors``
    marks as usable are included, and only vectors of the same dimension are compared. Ties go to the smaller id. If
    either input is empty, the result is empty.

    Args:
        skip_own: If true, exclude candidates with the same id as the query.
        block_values: Approximate number of values on each side of a tile. By default it scales with the candidate table.
        fan_in: Maximum number of neighbour lists that a task merges per query.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (the distance in double precision).
    """
    if k < 1 or fan_in < 2:
        raise ValueError("count must be at least 1, and fan_in at least 2")

    def search(tile: pa.Table) -> pa.Table:
        neighbours = _search_tile(tile, k, skip_own)
        return neighbours.append_column(
            "share", pa.repeat(tile["resident_part"][0], len(neighbours))
        )

    def merge_sorted(neighbour_lists: list[list[dict]]) -> list[dict]:
        return list(
            islice(
                heapq.merge(
                    *neighbour_lists, key=lambda pair: (pair["score"], pair["vec_id"])
                ),
                k,
            )
        )

    query_vectors = deduplicate_vectors(queries).withColumn("visitor", F.lit(True))
    candidate_vectors = deduplicate_vectors(candidates).withColumn(
        "visitor", F.lit(False)
    )
    vectors = stored(
        query_vectors.union(candidate_vectors).where("usable").drop("usable"),
        "search-vectors",
    )
    (n_values,) = (
        vectors.where("NOT visitor").selectExpr(f"coalesce(sum({_WEIGHT}), 0)").first()
    )
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    block_values = block_values or int(np.clip(n_values // parallelism, *_BLOCK_VALUES))
    tiled = assign_tiles(
        vectors, ["dimension"], "vec_id", _WEIGHT, block_values
    ).groupBy("dimension", *TILE_KEYS)
    top_k = tiled.applyInArrow(
        search, f"query_id bigint, nearest {_NEIGHBOURS_TYPE}, share bigint"
    )

    n_shards = -(-n_values // block_values)
    while n_shards > 1:
        grouped = top_k.groupBy("query_id", F.expr(f"share DIV {fan_in} AS share"))
        top_k = grouped.agg(
            batched_udf(merge_sorted, _NEIGHBOURS_TYPE)(
                F.collect_list("nearest")
            ).alias("nearest")
        )
        n_shards = -(-n_shards // fan_in)
    ranked = top_k.select("query_id", F.posexplode("nearest").alias("place", "pair"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "pair.vec_id", "pair.score"
    )
