"""Build a prefix trie of conversations to measure the savings from processing each shared prefix only once.

Each turn is encoded as a 16-byte big-endian id, and a conversation's key is the concatenation of its turn ids. Spark
range-partitions the distinct keys, and tasks load them into an adaptive radix tree in bounded chunks. The tree can
branch at any byte, but only prefixes that end on a turn boundary become trie nodes.

Partition boundaries ignore shared prefixes, so a system prompt that starts a third of all conversations causes no
skew. A node that spans several trees gets partial counts, which Spark sums. Each tree detects these shared nodes from
the two keys adjacent to its chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.frames import stored
from annals.llm.radix_tree import RadixTree, common_prefix_length
from annals.llm.text import or_empty
from annals.operators.groups import SkewSafeWindow, row_number, aggregate_by_keys
from annals.operators.joins import lookup_join

# Turn id layout: a 96-bit hash of the role and text, followed by the token count.
_ID_BYTES = 16
_TOKEN_BYTES = 4

# Counts that are summed across the trees that share a node.
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SUMS = {name: f"sum({name})" for name in _COUNTS}

_NODE_ID_EXPR = f"unhex(left(sha2(key, 256), {2 * _ID_BYTES})) AS node_id"

_NODE_SCHEMA = pa.schema(
    {
        "node_id": pa.binary(),
        "parent_id": pa.binary(),
        **dict.fromkeys(("conv_id", "depth", "parent_conv_id", *_COUNTS), pa.int64()),
        "is_shared": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie represented as two DataFrames.

    Attributes:
        nodes: One row per distinct prefix of turns, including the empty root. A node's members are the conversations
            that start with its prefix. ``node_id`` and ``parent_id`` depend only on that prefix. ``conv_id`` is the
            minimum member id; together with ``depth`` it also identifies the node and locates its last turn.
            ``parent_conv_id`` is the parent's ``conv_id``. ``n_convs`` and ``n_children`` count members and children.
            ``n_leaves`` and ``saved_tokens`` aggregate over the subtree, including the node itself: the leaf count,
            and the sum of each node's last-turn token count multiplied by ``n_convs - 1``.
        ends: Maps each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


@dataclass(frozen=True)
class TrieLimits:
    """Limits that bound per-task memory usage. They do not affect the result.

    Attributes:
        key_turns: Maximum turns per key. Longer conversations are split into bands of this size, one key per band.
        tree_turns: Approximate number of turns per radix tree.
        range_turns: Approximate number of turns per task.
    """

    key_turns: int = 2**13
    tree_turns: int = 2**15
    range_turns: int = 2**18


def _assign_turn_ids(turns: DataFrame, tokens: Column) -> DataFrame:
    role, text = or_empty("role"), or_empty("text")
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256).substr(
        1, 2 * (_ID_BYTES - _TOKEN_BYTES)
    )
    tokens_hex = F.lpad(
        F.hex(F.greatest(tokens.cast("int"), F.lit(0))), 2 * _TOKEN_BYTES, "0"
    )
    turn_ids = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        F.unhex(F.concat(digest, tokens_hex)).alias("turn_id"),
    )
    return turn_ids.where("conv_id IS NOT NULL")


def _keys(
    turn_ids: DataFrame, extra_conversations: DataFrame | None, key_turns: int
) -> DataFrame:
    """Build one ``key`` per ``conv_id`` and ``band``, flagging the final band with ``is_last``.

    Each key starts with an *anchor* instead of a turn id: a digest of all preceding bands, or the root for band 0.
    """
    numbered = SkewSafeWindow.of(turn_ids, "conv_id").scan(
        turn_ids, ["turn", "turn_id"], depth=row_number()
    )
    bands = aggregate_by_keys(
        numbered.selectExpr("*", f"(depth - 1) DIV {key_turns} AS band"),
        ["conv_id", "band"],
        ids="array_join(sort_array(collect_list(struct(depth, hex(turn_id) AS id))).id, '')",
    )
    if extra_conversations is not None:
        conv_ids = (
            extra_conversations.selectExpr("CAST(conv_id AS bigint)")
            .dropna()
            .distinct()
        )
        empty_conversations = conv_ids.join(
            turn_ids.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        bands = bands.union(empty_conversations.selectExpr("conv_id", "0L", "''"))
    window = "PARTITION BY conv_id ORDER BY band"
    prior_digests = f"collect_list(sha2(ids, 256)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    key_expr = f"unhex(left(sha2(array_join({prior_digests}, ''), 256), {2 * _ID_BYTES}) || ids) AS key"
    return bands.selectExpr(
        "conv_id", "band", key_expr, f"lead(band) OVER ({window}) IS NULL AS is_last"
    )


def _build_tree_nodes(
    paths: list[dict], prev_key: bytes, next_key: bytes, start_depth: int
) -> pa.RecordBatch:
    """Build the trie nodes for a chunk of sorted paths, given the adjacent keys ``prev_key`` and ``next_key``.

    When several trees share a node, each counts its own members. Only the first counts the node as a child and deducts
    the cost of processing it once. The last determines whether it is a leaf.
    """
    tree = RadixTree()
    for path in paths:
        tree.insert(path["key"], path)
    prev_shared_levels = common_prefix_length(prev_key, paths[0]["key"]) // _ID_BYTES
    next_shared_levels = common_prefix_length(paths[-1]["key"], next_key) // _ID_BYTES

    nodes, stack = [], []
    for level, turn_id, path in tree.aligned_prefixes(_ID_BYTES):
        del stack[level - 1 :]
        parent = stack[-1] if stack else None
        hasher = parent["hasher"].copy() if parent else hashlib.sha256()
        hasher.update(turn_id)
        node = (
            dict(path) if path else {"conv_id": 2**63 - 1} | dict.fromkeys(_COUNTS, 0)
        )
        node.update(
            hasher=hasher,
            node_id=hasher.digest()[:_ID_BYTES],
            parent=parent,
            depth=start_depth + level - 1,
            tokens=int.from_bytes(turn_id[-_TOKEN_BYTES:]) if parent else 0,
            is_shared=len(nodes) < prev_shared_levels,
            is_new=len(nodes) >= prev_shared_levels,
            goes_on=False,
        )
        nodes.append(node)
        stack.append(node)
    for node in stack[:next_shared_levels]:
        node["is_shared"] = node["goes_on"] = True

    for node in reversed(nodes):
        node["n_leaves"] += not (node["goes_on"] or node["n_children"])
        node["saved_tokens"] += (node["n_convs"] - node["is_new"]) * node["tokens"]
        if parent := node["parent"]:
            parent["goes_on"] = True
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += node["is_new"]
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]
    for node in nodes:
        if parent := node["parent"]:
            node["parent_id"] = parent["node_id"]
            node["parent_conv_id"] = None if parent["is_shared"] else parent["conv_id"]
    return pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA)


def _chunk_paths(
    paths: Iterable[dict], max_turns: int
) -> Iterator[tuple[list[dict], bytes, bytes]]:
    """Yield chunks of a range's sorted paths with their adjacent keys. Rows from other ranges have null counts."""
    prev_key, chunk, chunk_bytes = b"", [], 0
    for path in paths:
        is_neighbour = path["n_convs"] is None
        if chunk and (is_neighbour or chunk_bytes >= max_turns * _ID_BYTES):
            yield chunk, prev_key, path["key"]
            prev_key = chunk[-1]["key"]
            chunk = []
            chunk_bytes = 0
        if is_neighbour:
            prev_key = path["key"]
        else:
            chunk.append(path)
            chunk_bytes += len(path["key"])
    if chunk:
        yield chunk, prev_key, b""


def _build_band_nodes(
    paths: DataFrame, start_depth: int, num_partitions: int, tree_turns: int
) -> DataFrame:
    """Build the trie nodes for one band's distinct keys, starting at its anchors."""

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, range_rows in groupby(rows, itemgetter("range")):
            for chunk in _chunk_paths(range_rows, tree_turns):
                yield _build_tree_nodes(*chunk, start_depth)

    # Range bounds are sampled keys, so only the last partition can be empty. Materialize to keep the ranges stable.
    partitioned = stored(
        paths.repartitionByRange(num_partitions, "key").withColumn(
            "range", F.spark_partition_id()
        ),
        "key-ranges",
    )
    bounds = aggregate_by_keys(
        partitioned, ["range"], first="min(key)", last="max(key)"
    )
    neighbours = bounds.selectExpr(
        "stack(2, range + 1, last, range - 1, first) AS (range, key)"
    )
    with_neighbours = partitioned.unionByName(
        neighbours, allowMissingColumns=True
    ).repartitionById(num_partitions, "range")
    nodes = stored(
        with_neighbours.sortWithinPartitions("range", "key").mapInArrow(
            build_nodes, from_arrow_schema(_NODE_SCHEMA)
        ),
        "tree-nodes",
    )

    shared_nodes = aggregate_by_keys(
        nodes.where("is_shared"),
        ["node_id", "parent_id", "depth"],
        conv_id="min(conv_id)",
        **_SUMS,
    )
    shared_nodes = stored(shared_nodes, "shared-nodes")
    local_nodes = nodes.where("NOT is_shared").drop("is_shared")
    unresolved = shared_nodes.unionByName(
        local_nodes.where("parent_conv_id IS NULL").drop("parent_conv_id")
    )
    resolved = lookup_join(
        unresolved,
        shared_nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id"),
        ["parent_id"],
    )
    return local_nodes.where("parent_conv_id IS NOT NULL").unionByName(resolved)


def _attach_band(
    parent_band: DataFrame, anchor_links: DataFrame, child_band: DataFrame, depth: int
) -> DataFrame:
    """Drop the anchors of ``child_band`` at ``depth`` and reparent their children to the nodes they represent."""
    anchored = anchor_links.selectExpr("node_id AS anchor_id", _NODE_ID_EXPR).join(
        parent_band, "node_id"
    )
    parents = anchored.selectExpr(
        "anchor_id", "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    children = (
        child_band.where(f"depth = {depth + 1}")
        .withColumnRenamed("parent_id", "anchor_id")
        .drop("parent_conv_id")
    )
    return child_band.where(f"depth > {depth + 1}").unionByName(
        lookup_join(children, parents, ["anchor_id"]).drop("anchor_id")
    )


def build_prefix_trie(
    turns: DataFrame,
    extra_conversations: DataFrame | None = None,
    tokens: Column | None = None,
    limits: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a conversation prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, and are equal if their role and text match. A null role or text is
    treated as empty, and text is never truncated. Ties on ``turn`` are broken by turn id, so the order is consistent
    across conversations. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped and other
    columns are ignored. If there are no conversations, the trie is empty and has no root.

    Args:
        extra_conversations: Additional ``conv_id`` values. Those without turns belong only to the root.
        tokens: Token count of a turn, by default its text length in code points. Must depend only on role and text.
    """
    turn_ids = stored(
        _assign_turn_ids(
            turns, F.length(or_empty("text")) if tokens is None else tokens
        ),
        "turn-ids",
    )
    keys = stored(
        _keys(turn_ids, extra_conversations, limits.key_turns), "conversation-keys"
    )
    band_sizes = dict(
        aggregate_by_keys(
            keys, ["band"], turns=f"sum(length(key)) DIV {_ID_BYTES}"
        ).collect()
    ) or {0: 0}
    min_partitions = turns.sparkSession.sparkContext.defaultParallelism

    # Process the deepest band first. Anchor counts propagate upwards through each anchor's minimum conv_id.
    attached_bands, child_band = [], None
    for band in sorted(band_sizes, reverse=True):
        band_keys = keys.where(f"band = {band}")
        start_depth = band * limits.key_turns
        end_depth = (band + 1) * limits.key_turns
        paths = band_keys.selectExpr(
            "conv_id",
            "key",
            "1L AS n_convs",
            *(f"0L AS {name}" for name in _COUNTS[1:]),
        )
        if child_band is not None:
            anchor_links = band_keys.join(
                child_band.where(f"depth = {end_depth}"), "conv_id"
            )
            paths = paths.union(
                anchor_links.selectExpr("conv_id", "key", "0L", *_COUNTS[1:])
            )
        distinct_paths = aggregate_by_keys(
            paths, ["key"], conv_id="min(conv_id)", **_SUMS
        )
        nodes = _build_band_nodes(
            distinct_paths,
            start_depth,
            band_sizes[band] // limits.range_turns + min_partitions,
            limits.tree_turns,
        )
        if child_band is not None:
            attached_bands.append(
                _attach_band(nodes, anchor_links, child_band, end_depth)
            )
        child_band = nodes
    terminal_nodes = keys.where("is_last").selectExpr("conv_id", _NODE_ID_EXPR)
    return PrefixTrie(
        reduce(DataFrame.unionByName, attached_bands, child_band), terminal_nodes
    )


def compute_terminal_digests(trie: PrefixTrie, chunk_bits: int = 16) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node_id`` from the sorted, comma-separated ``conv_id`` values ending there.

    Matching digests mean two tries assign conversations to the same terminal nodes. Partial hashes cannot be merged, so
    ids are sorted and concatenated in chunks of at most ``2**chunk_bits``, which a task streams through the hasher.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_id = hasher = None
        for batch in batches:
            digests = []
            for chunk_node_id, conv_ids in zip(
                batch["node_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
            ):
                if chunk_node_id == node_id:
                    hasher.update(b"," + conv_ids)
                    continue
                if hasher:
                    digests.append(
                        {"node_id": node_id, "ends_sha256": hasher.hexdigest()}
                    )
                node_id = chunk_node_id
                hasher = hashlib.sha256(conv_ids)
            if digests:
                yield pa.RecordBatch.from_pylist(digests)
        if hasher:
            yield pa.record_batch(
                {"node_id": [node_id], "ends_sha256": [hasher.hexdigest()]}
            )

    chunks = aggregate_by_keys(
        trie.ends.selectExpr("*", f"shiftright(conv_id, {chunk_bits}) AS chunk"),
        ["node_id", "chunk"],
        ids="binary(array_join(sort_array(collect_list(conv_id)), ','))",
    )
    sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
        "node_id", "chunk"
    )
    return sorted_chunks.mapInArrow(hash_chunks, "node_id binary, ends_sha256 string")
