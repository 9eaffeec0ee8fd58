"""Group near-duplicate embeddings by cosine similarity using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. If their
coordinates are split into blocks, at least one block contributes no more than its proportional share of that distance.
Each block is therefore range-joined within its share, and candidate pairs are verified on the full vectors. A random
rotation is applied first to spread the variance evenly across blocks.

Each range join uses a grid whose resolution increases with the number of vectors in the label. A vector is a resident
of its home cell and probes, as a visitor, the higher-numbered cells within its search radius. A pair is counted only
by the first block that finds it, so tasks can return counts and spanning forests without materializing every pair in
a near-duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from annals.llm.arrays import as_blobs, as_matrix, from_blobs, lengths_to_offsets
from annals.llm.frames import TILE_KEYS, stored, assign_tiles
from annals.llm.graph import components
from annals.llm.vectors import deduplicate_vectors
from annals.operators.components import find_component_roots
from annals.operators.groups import aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import tidying_up

# Rotated unit vectors are quantized to integers at this scale. Integer distances are exact, so all tasks
# agree on which block finds a pair first.
_SCALE = 2**15 - 1

_VECTOR_BATCH_SIZE = 512
_CELL_KEYS = ["label", "dimension", "block", "cell"]


@dataclass(frozen=True)
class _Subspaces:
    """A partition of the rotated coordinates into blocks, for vectors of a given dimension."""

    dimension: int
    width: int
    threshold: float

    @property
    def blocks(self) -> list[slice]:
        return [
            slice(i, min(i + self.width, self.dimension))
            for i in range(0, self.dimension, self.width)
        ]

    def budget(self, block: slice) -> float:
        """Return the block's share of the maximum squared distance, with a margin for quantization error."""
        radius = _SCALE * np.sqrt(2 - 2 * self.threshold) + np.sqrt(self.dimension) + 1
        return radius**2 * (block.stop - block.start) / self.dimension

    def in_range(self, block: slice, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the rotated vectors that are within the block's distance budget."""
        a, b = left[:, block], right[:, block]
        products = a @ b.T
        products -= np.square(b).sum(axis=1) / 2
        return (
            products
            >= (np.square(a).sum(axis=1)[:, None] - np.ceil(self.budget(block))) / 2
        )

    def cells(
        self, block: slice, rotated: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, cell ids and visitor flags for a grid of ``2 ** depth`` equiprobable cells."""
        points = rotated[:, block]
        budget = np.ceil(self.budget(block)) + 1
        distribution = NormalDist(0, _SCALE / np.sqrt(self.dimension))
        row = np.arange(len(points))
        sq_dist = np.zeros(len(points))
        home_cell = np.zeros_like(row)
        cell = np.zeros_like(row)
        for axis, values in enumerate(points.T):
            num_bins = 2 ** len(range(axis, depth, points.shape[1]))
            bin_edges = np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(n / num_bins) for n in range(1, num_bins)),
                    np.inf,
                ]
            )
            home_cell = (
                home_cell * num_bins
                + np.searchsorted(bin_edges, values, side="right")
                - 1
            )
            radius = np.sqrt(np.maximum(budget - sq_dist, 0))
            first_bin = (
                np.searchsorted(bin_edges, values[row] - radius, side="left") - 1
            )
            spans = (
                np.searchsorted(bin_edges, values[row] + radius, side="right")
                - first_bin
            )
            bin_idx = np.arange(spans.sum()) + np.repeat(
                first_bin - lengths_to_offsets(spans)[:-1], spans
            )
            row = np.repeat(row, spans)
            cell = np.repeat(cell, spans) * num_bins + bin_idx
            sq_dist = np.repeat(sq_dist, spans)
            sq_dist += np.square(
                values[row]
                - np.clip(values[row], bin_edges[bin_idx], bin_edges[bin_idx + 1])
            )
        at_or_after_home = cell >= home_cell[row]
        return (
            row[at_or_after_home],
            cell[at_or_after_home],
            (cell != home_cell[row])[at_or_after_home],
        )


def _group_batches_by(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group each batch by ``column`` and yield ``(value, rows)`` pairs."""
    for batch in batches:
        for value in batch[column].unique():
            yield value.as_py(), batch.filter(pc.equal(batch[column], value))


def _decode_rotated(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        from_blobs(rows["rotated"], np.int16)[0]
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _rotate(vectors: DataFrame, seed: int) -> DataFrame:
    """Add a ``rotated`` column with each vector normalized, randomly rotated and quantized."""

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {}
        for dimension, batch in _group_batches_by(batches, "dimension"):
            if dimension not in rotations:
                rotations[dimension] = np.linalg.qr(
                    np.random.default_rng(seed).normal(size=(dimension, dimension))
                )[0]
            rotated = _unit_vectors(batch) @ rotations[dimension]
            quantized = np.rint(rotated * _SCALE).astype(np.int16).ravel()
            yield batch.append_column(
                "rotated", as_blobs(quantized, np.arange(len(batch) + 1) * dimension)
            )

    return vectors.mapInArrow(
        rotate_batches, f"{vectors.schema.toDDL()}, rotated binary"
    )


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = as_matrix(rows["embedding"])
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(
    vectors: DataFrame, block_width: int, threshold: float, cell_rows: int
) -> DataFrame:
    """Assign each ``vec_id`` to its grid cells in every block, as either a resident or a ``visitor``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, dimension_batch in _group_batches_by(batches, "dimension"):
            subspaces = _Subspaces(dimension, block_width, threshold)
            for depth, batch in _group_batches_by(
                pa.table(dimension_batch).to_batches(_VECTOR_BATCH_SIZE), "depth"
            ):
                rotated = _decode_rotated(batch)
                vector_keys = batch.select(["vec_id", "label", "dimension"])
                for block_idx, block in enumerate(subspaces.blocks):
                    row, cell, is_visitor = subspaces.cells(block, rotated, depth)
                    columns = [
                        *vector_keys.take(row).columns,
                        np.full(len(row), block_idx),
                        cell,
                        is_visitor,
                    ]
                    yield pa.record_batch(columns, ["vec_id", *_CELL_KEYS, "visitor"])

    depths = aggregate_by_keys(
        vectors,
        ["label", "dimension"],
        depth=f"greatest(ceil(log2(count(*) / {cell_rows})), 0)",
    )
    vector_keys = vectors.select("vec_id", "label", "dimension")
    with_depth = lookup_join(
        vectors.select(*vector_keys.columns, "rotated"), depths, ["label", "dimension"]
    )
    return with_depth.mapInArrow(
        assign_batches,
        f"{vector_keys.schema.toDDL()}, block bigint, cell bigint, visitor boolean",
    )


def _join_tile(tile: pa.Table, block_width: int, threshold: float) -> pa.Table:
    """Return the link count and local component ``root`` for each ``vec_id`` with a match in this tile."""
    subspaces = _Subspaces(tile["dimension"][0].as_py(), block_width, threshold)
    *prev_blocks, block = subspaces.blocks[: tile["block"][0].as_py() + 1]
    ids, copies, is_visitor, in_home_cell = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "visitor", "at_home")
    )
    rotated = _decode_rotated(tile)
    unit_vectors = _unit_vectors(tile)
    residents = np.flatnonzero(~is_visitor)
    visitors = np.flatnonzero(is_visitor)
    all_rows = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    roots = all_rows
    for start in range(0, len(visitors), _VECTOR_BATCH_SIZE):
        left = visitors[start : start + _VECTOR_BATCH_SIZE]
        matches = subspaces.in_range(block, rotated[left], rotated[residents])
        # Vectors with the same home cell probe each other, so count the pair only from the smaller id.
        matches &= ~in_home_cell[left, None] | (ids[left, None] < ids[residents])
        row_mask = matches.any(axis=1)
        col_mask = matches.any(axis=0)
        left = left[row_mask]
        right = residents[col_mask]
        matches = matches[row_mask][:, col_mask]
        matches &= unit_vectors[left] @ unit_vectors[right].T >= threshold
        for prev_block in prev_blocks:
            if matches.any():
                matches &= ~subspaces.in_range(
                    prev_block, rotated[left], rotated[right]
                )
        link_counts[left] += matches @ copies[right]
        link_counts[right] += copies[left] @ matches
        left_idx, right_idx = np.nonzero(matches)
        roots = find_component_roots(
            len(tile),
            np.concatenate([left[left_idx], all_rows]),
            np.concatenate([right[right_idx], roots]),
        )
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


@tidying_up
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    block_width: int = 8,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link all vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    The result has one row per ``vec_id`` from ``deduplicate_vectors``. Vectors that are unusable or have a null label
    are never linked, nor are vectors of different dimensions. Other columns are ignored, and empty input produces
    no rows.

    Args:
        block_width: Number of coordinates per block.
        cell_rows: Target number of resident vectors per cell. Higher values slow each task; lower ones shuffle more.
        seed: Seed for the random rotation. Like ``block_width`` and ``cell_rows``, it does not affect the result.

    Returns:
        ``vec_id``; ``n_links``, the number of other vectors linked directly; ``component_id``, the minimum id in the
        connected component; and ``kept``, true for the vector with that id.
    """
    if not -1 < threshold < 1:
        raise ValueError("threshold must lie between -1 and 1")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, block_width, threshold)

    content_key = "if(usable AND label IS NOT NULL, struct(label, xxhash64(embedding), xxhash64(1, embedding)), NULL)"
    vectors = stored(
        deduplicate_vectors(embeddings, "label").selectExpr(
            "*", f"{content_key} AS content"
        ),
        "vectors",
    )
    # Collapse exact duplicates before the join, keeping one representative and a count.
    representatives = aggregate_by_keys(
        vectors.where("content IS NOT NULL"),
        ["content"],
        first="min(struct(vec_id, label, dimension, embedding))",
        copies="count(*)",
    )
    unique_vectors = stored(
        _rotate(representatives.select("content", "first.*", "copies"), seed),
        "distinct-vectors",
    )

    cell_assignments = _assign_cells(
        unique_vectors, block_width, threshold, cell_rows
    ).selectExpr(
        "vec_id",
        *_CELL_KEYS,
        "NOT visitor AS at_home",
        "explode(array_distinct(array(visitor, true))) AS visitor",
    )
    tiles = assign_tiles(
        stored(cell_assignments, "cells"), _CELL_KEYS, "vec_id", "1", 2 * cell_rows
    )
    tile_vectors = tiles.join(
        unique_vectors.select("vec_id", "embedding", "rotated", "copies"), "vec_id"
    )
    links = tile_vectors.groupBy(*_CELL_KEYS, *TILE_KEYS).applyInArrow(
        join_tile, "vec_id bigint, links bigint, root bigint"
    )
    links = stored(links, "vector-links")

    component_ids = components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    with_link_counts = unique_vectors.join(
        aggregate_by_keys(links, ["vec_id"], links="sum(links)"), "vec_id", "left"
    )
    by_content = with_link_counts.join(component_ids, "vec_id", "left").selectExpr(
        "content",
        "coalesce(links, 0) + copies - 1 AS links",
        "coalesce(component, vec_id) AS component",
    )
    return lookup_join(
        vectors.select("vec_id", "content"), by_content, ["content"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )
