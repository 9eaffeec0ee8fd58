"""Group near-duplicate documents by their word shingle sets, using an exact, size-aware similarity join.

1. Deduplicate identical sets, and prefilter documents with too few shared shingles to match anything.
2. Sort each remaining set by ascending shingle frequency. Two matching sets must share two shingles in their
   *prefixes* (prefix filtering).
3. Small (*light*) sets enumerate the two-element subsets of their prefix, which are highly selective. That is too
   expensive for large (*heavy*) sets, which scan the inverted lists of their prefix instead. The size boundary
   minimizes the estimated cost. See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
   (SIGMOD 2018).
4. Verify candidates that share a subset or an inverted list exactly. Comparisons run block against block, and each
   task returns a spanning forest, so the pairs in a near-duplicate group are never materialized as a table. Sets
   with many candidate blocks probe a few first, then skip those they have become connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import slice_text_batches
from annals.llm.frames import TILE_KEYS, broadcast_if_small, stored, assign_tiles
from annals.llm.graph import components
from annals.llm.shingles import SLICE_BYTES, count_private_shingles, shingle_sets
from annals.operators.components import find_component_roots
from annals.operators.groups import first_per_group, aggregate_by_keys
from annals.operators.joins import lookup_join
from annals.session import tidying_up

# Cost of shuffling and sorting one extra signature, in approximate inverted-list entries scanned.
_SIGNATURE_COST = 8

# Ratio between consecutive size classes in the cost model. There are at most a few hundred classes.
_SIZE_STEP = 1.05

# Target number of shingles per block, and the minimum number each set counts towards that target.
_BLOCK_SHINGLES = 2**19
_MIN_SET_WEIGHT = 512
_SHINGLE_BATCH_SIZE = 4096

# Spread probe sets over roughly this many tiles or more, unless each would hold under an eighth of a block.
_MIN_TILES = 32

_BLOCK_KEYS = ["home", "part"]
_WEIGHT = f"greatest(size, {_MIN_SET_WEIGHT})"


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold evaluated with integer arithmetic."""

    threshold: Fraction

    def least_overlap(self, size_expr: str) -> str:
        """Return SQL for a set's minimum overlap with any match, which is also that match's minimum size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(({size_expr} * {numerator} + {denominator - 1}) DIV {denominator})"

    def is_tight(self, size_expr: str, shared_expr: str) -> str:
        """Return a SQL predicate for whether a set has enough shared shingles to be the smaller of a matching pair."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{shared_expr} * {numerator + denominator}L >= {size_expr} * {2 * numerator}L"

    def forest(
        self, tile: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Compare two selections of a tile's rows, and return the lowest row index in each row's component."""
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        overlap = _intersection_sizes(
            tile["shingles"].combine_chunks(), left_rows, right_rows
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        left, right = np.nonzero(
            overlap * denominator
            >= (sizes[left_rows, None] + sizes[right_rows] - overlap) * numerator
        )
        return find_component_roots(len(tile), left_rows[left], right_rows[right])


def _intersection_sizes(
    sets: pa.ListArray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes for two selections of sets by multiplying their incidence matrices."""
    _, shingle_ids, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    row = pc.list_parent_indices(sets).to_numpy()[is_shared]
    column = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    num_columns = np.count_nonzero(frequencies > 1)
    overlap = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_batch = (column >= start) & (column < start + _SHINGLE_BATCH_SIZE)
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlap += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int64)
    return overlap


def _profile_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set ``size`` and ``digest``, selected ``text_hash`` and row count for each ``doc_id``."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], width)
            digests = pa.array(
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            )
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield with_size.append_column("digest", digests)

    row_profiles = texts.mapInArrow(
        profile_batches, "doc_id bigint, text_hash bigint, size bigint, digest binary"
    )
    profiles = aggregate_by_keys(
        row_profiles,
        ["doc_id"],
        first="min(struct(text_hash, size, digest))",
        rows="count(*)",
    )
    return profiles.select("doc_id", "first.*", "rows")


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the ``doc_id``, ``size`` and ``shingles`` of each candidate document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], width)
            sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": np.diff(offsets), "shingles": sets}
            )

    join_keys = ["doc_id", "text_hash"]
    selected = texts.join(
        broadcast_if_small(candidates.select(join_keys), row_bytes=96),
        join_keys,
        "left_semi",
    )
    return first_per_group(selected, join_keys, "doc_id").mapInArrow(
        shingle_batches, "doc_id bigint, size bigint, shingles array<bigint>"
    )


def _build_prefixes(sets: DataFrame, similarity: _JaccardThreshold) -> DataFrame:
    """Build the ``prefix`` of each set that could match another.

    The prefixes of matching sets share two shingles, and their first ``listed`` elements share one. Shingles
    unique to a set would sort first, but are omitted because they cannot contribute to an overlap.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = stored(
        aggregate_by_keys(postings, ["shingle"], holders="count(*)").where(
            "holders > 1"
        ),
        "shared-shingles",
    )
    ranked = aggregate_by_keys(
        postings.join(frequencies, "shingle"),
        ["doc_id", "size"],
        shared="sort_array(collect_list(struct(holders, shingle))).shingle",
    )
    with_length = ranked.selectExpr(
        "*",
        f"CAST(size(shared) - {similarity.least_overlap('size')} + 1 AS int) AS listed",
    )
    return with_length.where("listed > 0").selectExpr(
        "doc_id",
        "size",
        f"{similarity.is_tight('size', 'size(shared)')} AS tight",
        "listed",
        "slice(shared, 1, listed + 1) AS prefix",
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size cutoff that maximizes the savings of subset enumeration over inverted-list scans.

    Lists are scanned block by block, and sets with the same rarest shingle tend to share a block, so a list's
    length is estimated as the number of distinct rarest shingles among its sets.
    """
    size_class = f"ceil(log({_SIZE_STEP}, size)) AS size_class"
    postings = prefixes.selectExpr(
        size_class,
        "prefix[0] AS rarest",
        "explode(slice(prefix, 1, listed)) AS shingle",
    )
    lengths = aggregate_by_keys(postings, ["shingle"], length="count(DISTINCT rarest)")
    scan_savings = lookup_join(postings, lengths, ["shingle"]).selectExpr(
        "size_class", f"{_SIGNATURE_COST}D + length AS saved"
    )
    subset_costs = prefixes.selectExpr(
        size_class, f"-{_SIGNATURE_COST}D * listed * (listed + 1) / 2 AS saved"
    )
    classes = sorted(
        aggregate_by_keys(
            scan_savings.union(subset_costs), ["size_class"], saved="sum(saved)"
        ).collect()
    )
    savings = [0, *accumulate(row.saved for row in classes)]
    best_index = savings.index(max(savings))
    return int(_SIZE_STEP ** classes[best_index - 1].size_class) if best_index else 0


def _build_signatures(
    prefixes: DataFrame, similarity: _JaccardThreshold, boundary: int
) -> DataFrame:
    """Return one row per set and ``signature``, such that any two matching sets share a signature.

    A light set is also added to the inverted lists if its size allows a match with a set that enumerates no
    subsets: either a heavy set, or one so small that a single shared shingle is enough to match.
    """
    max_tiny_size = int(1 / similarity.threshold)
    is_light = f"size > {max_tiny_size} AND size <= {boundary}"
    is_indexed = f"{similarity.least_overlap('size')} <= {max_tiny_size} OR size >= {similarity.least_overlap(f'{boundary + 1}L')}"
    subsets = "flatten(transform(prefix, (a, n) -> transform(slice(prefix, 1, n), b -> xxhash64(a, b))))"
    signatures = f"concat(if({is_light}, {subsets}, array()), if({is_indexed}, slice(prefix, 1, listed), array()))"
    return prefixes.selectExpr(
        "doc_id", "size", "tight", f"explode({signatures}) AS signature"
    )


def _assign_blocks(signatures: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set that shares a signature to a size-bounded block, keyed by ``home`` and ``part``.

    A signature's ``leader`` is its ``tight`` set with the lowest id. A set's ``home`` is the most frequent leader of
    its signatures, so near-duplicates usually have the same one. Signatures with no tight set cannot yield a
    match, which prunes documents that only share a long passage.
    """
    leaders = aggregate_by_keys(
        signatures,
        ["signature"],
        leader="min(doc_id) FILTER (WHERE tight)",
        holders="count(*)",
    )
    with_leader = lookup_join(
        signatures,
        leaders.where("holders > 1 AND leader IS NOT NULL"),
        ["signature"],
        "inner",
    )
    votes = aggregate_by_keys(
        with_leader, ["doc_id", "size", "leader"], votes="count(*)"
    )
    assignments = stored(
        aggregate_by_keys(
            votes, ["doc_id", "size"], home="min(struct(-votes, leader)).leader"
        ),
        "homes",
    )
    part_counts = aggregate_by_keys(
        assignments, ["home"], parts=f"ceil(sum({_WEIGHT}) / {block_shingles})"
    )
    return lookup_join(assignments, part_counts, ["home"]).selectExpr(
        "doc_id", "size", "home", "pmod(hash(doc_id), parts) AS part"
    )


def _link_within_blocks(
    blocks: DataFrame, sets: DataFrame, similarity: _JaccardThreshold
) -> DataFrame:
    """Compare each block's sets with each other and with its pivot set (``home``), and add a component ``label``.

    Every set connected to its pivot gets the pivot's id as its label, whichever of the pivot's blocks it is in.
    """

    def label_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("guest", "descending"), ("doc_id", "ascending")])
        all_rows = np.arange(len(block))
        labels = block["doc_id"].take(similarity.forest(block, all_rows, all_rows))
        labelled = block.select(["doc_id", "size", *_BLOCK_KEYS]).append_column(
            "label", labels
        )
        return labelled.filter(pc.invert(block["guest"]))

    members = blocks.selectExpr("doc_id", *_BLOCK_KEYS, "false AS guest")
    pivots = (
        blocks.select(_BLOCK_KEYS)
        .distinct()
        .selectExpr("home AS doc_id", *_BLOCK_KEYS, "true AS guest")
    )
    grouped = members.union(pivots).join(sets, "doc_id").groupBy(_BLOCK_KEYS)
    return grouped.applyInArrow(
        label_block,
        "doc_id bigint, size bigint, home bigint, part bigint, label bigint",
    )


def _find_candidate_blocks(signatures: DataFrame, labelled: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the other blocks it still needs to be compared with.

    For each signature, sets with the most frequent label are already connected and do not probe other blocks.
    Sets with a minority label probe every block that contains the most frequent one. Between two blocks with
    minority labels, only the block with the lower key is probed.
    """
    postings = signatures.select("doc_id", "signature").join(labelled, "doc_id")
    buckets = aggregate_by_keys(
        postings,
        ["signature", *_BLOCK_KEYS, "label"],
        sets="collect_list(struct(doc_id, size))",
    )
    buckets = stored(buckets, "signature-shares")
    label_counts = aggregate_by_keys(
        buckets, ["signature", "label"], holders="sum(size(sets))"
    )
    label_stats = aggregate_by_keys(
        label_counts,
        ["signature"],
        commonest="min(struct(-holders, label)).label",
        labels="count(*)",
    )
    unresolved = lookup_join(
        buckets, label_stats.where("labels > 1"), ["signature"], "inner"
    )
    targets = aggregate_by_keys(
        unresolved, ["signature", *_BLOCK_KEYS], settled="any(label = commonest)"
    )
    minority = unresolved.where("label != commonest")
    probe_sets = aggregate_by_keys(
        minority, ["signature", *_BLOCK_KEYS], sets="flatten(collect_list(sets))"
    )
    block_pairs = probe_sets.selectExpr(
        "signature", "struct(home, part) AS origin", "sets"
    ).join(targets, "signature")
    required_pairs = block_pairs.where(
        "struct(home, part) < origin OR settled AND struct(home, part) != origin"
    )
    probes = aggregate_by_keys(
        required_pairs,
        ["origin", *_BLOCK_KEYS],
        sets="array_distinct(flatten(collect_list(sets)))",
    )
    return probes.selectExpr("inline(sets)", *_BLOCK_KEYS)


def _link_across_blocks(
    probes: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    similarity: _JaccardThreshold,
    tile_shingles: int,
) -> DataFrame:
    """Compare each block with the sets that probe it, and return edges from ``doc_id`` to ``label``."""

    def label_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["visitor"].to_numpy()
        roots = similarity.forest(
            tile, np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        )
        return pa.table({"doc_id": tile["doc_id"], "label": tile["doc_id"].take(roots)})

    sides = probes.withColumn("visitor", F.lit(True)).unionByName(
        blocks.withColumn("visitor", F.lit(False))
    )
    tiled_sets = assign_tiles(
        sides, _BLOCK_KEYS, "doc_id", _WEIGHT, tile_shingles
    ).join(sets.drop("size"), "doc_id")
    return tiled_sets.groupBy(*_BLOCK_KEYS, *TILE_KEYS).applyInArrow(
        label_tile, "doc_id bigint, label bigint"
    )


def _resolve_components(
    signatures: DataFrame,
    labelled: DataFrame,
    sets: DataFrame,
    similarity: _JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Run the remaining comparisons between ``labelled`` blocks, and map each ``doc_id`` to its ``component``.

    Documents generated from one template each have many candidate blocks, though one edge would connect them. Each
    set therefore probes one block per round, until few probes remain or a round no longer halves their number.
    A final round runs the rest.
    """
    prev_pending = cutoff = None
    while True:
        probes = stored(_find_candidate_blocks(signatures, labelled), "visits")
        num_pending, num_docs, weight = probes.selectExpr(
            "count(*)", "count(DISTINCT doc_id)", f"sum({_WEIGHT})"
        ).first()
        cutoff = cutoff or 2 * num_docs
        is_last = (
            num_pending <= cutoff
            or prev_pending is not None
            and 2 * num_pending > prev_pending
        )
        selected = (
            probes
            if is_last
            else first_per_group(
                probes, ["doc_id"], f"xxhash64(doc_id, home, part, {num_pending}L)"
            )
        )
        tile_shingles = min(
            max((weight or 0) // _MIN_TILES, block_shingles // 8, _MIN_SET_WEIGHT),
            block_shingles,
        )
        cross_edges = _link_across_blocks(
            selected, labelled.drop("label"), sets, similarity, tile_shingles
        )
        groups = components(labelled.select("doc_id", "label").union(cross_edges)).toDF(
            "doc_id", "component"
        )
        if is_last:
            return groups
        relabelled = labelled.join(groups, "doc_id", "left").withColumn(
            "label", F.coalesce("component", "doc_id")
        )
        labelled = stored(relabelled.drop("component"), "blocks")
        prev_pending = num_pending


@tidying_up
def near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Shingles come from ``shingle_sets`` and are compared by their 64-bit hashes. There are no false negatives. A text
    that is null or has no words has an empty set and matches nothing. Rows with a null ``doc_id`` are dropped. For
    duplicate ids, the text with the lowest hash is used. Other columns are ignored, and empty input returns no rows.

    Args:
        width: Words per shingle.
        boundary: Maximum size of a light set. Defaults to the lowest-cost value. Does not affect the result.
        block_shingles: Approximate number of shingles per side of a task's comparison. Does not affect the result.

    Returns:
        One row per ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    similarity = _JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    texts = documents.where("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    profiles = stored(_profile_documents(texts, width), "set-profiles")
    first_per_digest = aggregate_by_keys(
        profiles.where("size > 0"),
        ["digest"],
        first="min(struct(doc_id, text_hash, size, rows))",
    )
    distinct_sets = stored(
        first_per_digest.select("digest", "first.*"), "distinct-sets"
    )

    (total_shingles,) = profiles.selectExpr("coalesce(sum(size * rows), 0)").first()
    with_counts = distinct_sets.join(
        count_private_shingles(texts.drop("text_hash"), width, total_shingles),
        "doc_id",
        "left",
    )
    # Private shingles are counted per id, not per text, so ids with multiple rows bypass the prefilter.
    candidates = with_counts.where(
        f"rows > 1 OR size - coalesce(private, 0) >= {similarity.least_overlap('size')}"
    )
    sets = stored(
        _build_shingle_sets(
            texts, stored(candidates.select("doc_id", "text_hash"), "suspects"), width
        ),
        "shingle-sets",
    )

    prefixes = stored(_build_prefixes(sets, similarity), "prefixes")
    signatures = _build_signatures(
        prefixes,
        similarity,
        _choose_size_boundary(prefixes) if boundary is None else boundary,
    )
    labelled = stored(
        _link_within_blocks(
            _assign_blocks(signatures, block_shingles), sets, similarity
        ),
        "blocks",
    )
    groups = _resolve_components(signatures, labelled, sets, similarity, block_shingles)

    digest_components = distinct_sets.join(groups, "doc_id", "left").selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    return lookup_join(profiles, digest_components, ["digest"]).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


@tidying_up
def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows whose ``doc_id`` is not the lowest in its ``near_duplicate_groups`` group. Others are unchanged."""
    groups = near_duplicate_groups(documents, width, threshold)
    duplicates = stored(
        groups.where("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return documents.join(
        broadcast_if_small(duplicates, row_bytes=48),
        documents.doc_id == duplicates.doc_id,
        "left_anti",
    )
