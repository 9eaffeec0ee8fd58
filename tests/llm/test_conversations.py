import random

import pytest
from pyspark.sql import functions as F

from annals.llm import jobs
from annals.llm.conversations import (
    TrieLimits,
    compute_terminal_digests,
    build_prefix_trie,
)
from annals.llm.radix_tree import Node256, Node48, RadixTree, Node4, Node16
from annals.operators.groups import MAX_GROUP_ROWS
from annals.session import create_small_df
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, rows_of, task_metrics
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows

TURNS_SCHEMA = jobs.SCHEMAS["conversations"]
COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def generate_branching_conversations(seed, count):
    """Generate synthetic conversations from a small set of turns, so many share a prefix or are duplicates."""
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "hé😀"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    return {
        n * 7 - 50: rng.choices(turns, [9, 2, 1, 1, 1], k=rng.randrange(8))
        for n in range(count)
    }


def make_turns_df(spark, conversations, conflicting_columns=()):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return documents(
        spark,
        random.Random(0).sample(rows, len(rows)),
        conflicting_columns,
        TURNS_SCHEMA,
    )


def test_radix_node_grows_through_all_four_layouts():
    tree, layouts = RadixTree(), {}
    for count, byte in enumerate(random.Random(1).sample(range(256), 256), 1):
        tree.insert(bytes([byte]), byte)
        layouts[type(tree.root.children)] = count
        assert [value for *_, value in tree.aligned_prefixes(1)] == sorted(
            child.value for child in tree.root.below()
        )
    assert layouts == {Node4: 4, Node16: 16, Node48: 48, Node256: 256}


def test_radix_tree_compresses_paths_and_yields_only_aligned_prefixes():
    tree = RadixTree()
    for key in (b"aaaabbXXcccc", b"aaaabbYY", b"aaaa"):
        tree.insert(key, key)
    (top,) = tree.root.below()
    (branch,) = top.below()
    assert [node.path for node in (top, branch, *branch.below())] == [
        b"aaaa",
        b"bb",
        b"XXcccc",
        b"YY",
    ]
    assert list(tree.aligned_prefixes(4)) == [
        (1, b"aaaa", b"aaaa"),
        (2, b"bbXX", None),
        (3, b"cccc", b"aaaabbXXcccc"),
        (2, b"bbYY", b"aaaabbYY"),
    ]


def test_radix_tree_yields_each_prefix_of_random_keys_once():
    rng, tree = random.Random(2), RadixTree()
    keys = [
        bytes(rng.choices(range(rng.choice([2, 60, 256])), k=2 * rng.randint(1, 4)))
        for _ in range(4000)
    ]
    for key in keys:
        tree.insert(key, key)
    prefixes = sorted({key[:end] for key in keys for end in range(2, len(key) + 1, 2)})
    key_set = set(keys)
    assert list(tree.aligned_prefixes(2)) == [
        (len(p) // 2, p[-2:], p if p in key_set else None) for p in prefixes
    ]


@pytest.mark.parametrize(
    "limits",
    [
        TrieLimits(),
        TrieLimits(tree_turns=1),
        TrieLimits(key_turns=3, tree_turns=20, range_turns=90),
    ],
)
def test_trie_matches_reference_regardless_of_partitioning(spark, limits):
    conversations = generate_branching_conversations(3, 300)
    conv_ids_df = create_small_df(
        spark,
        [(conv_id,) for conv_id in [*conversations, *conversations, None]],
        "conv_id bigint",
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations, ["key", "depth", "band", "turn_id"]),
        conv_ids_df,
        limits=limits,
    )
    digests_df = trie.nodes.join(
        compute_terminal_digests(trie, chunk_bits=5), "node_id", "left"
    )
    report_df = digests_df.selectExpr(
        *COUNT_COLUMNS, "coalesce(ends_sha256, sha2('', 256))"
    )
    assert_same_rows(report_df, plain.build_trie_nodes(conversations))

    nodes = {node.node_id: node for node in trie.nodes.collect()}
    edges = [(node, nodes[node.parent_id]) for node in nodes.values() if node.depth]
    assert all(
        (parent.conv_id, parent.depth) == (node.parent_conv_id, node.depth - 1)
        for node, parent in edges
    )
    assert {c: nodes[node_id].depth for c, node_id in rows_of(trie.ends)} == {
        c: len(t) for c, t in conversations.items()
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    # These conversations are synthetic.
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (2, -1, "", ""),
        (2, 5, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    rows += [(3, 0, "user", "again")] * 2 + [
        (10 + n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    conversations = {
        1: [("", ""), ("user", "a")],
        2: [("", ""), ("user", "a")],
        3: [("user", "again")] * 2,
    }
    conversations |= {
        10 + n: [("user", text or "")] for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    assert_same_rows(
        jobs.trie_report(documents(spark, rows, schema=TURNS_SCHEMA)),
        plain.build_trie_nodes(conversations),
    )

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    nodes_df = build_prefix_trie(
        documents(spark, tied_rows, schema=TURNS_SCHEMA), tokens=F.lit(10)
    ).nodes
    assert_same_rows(
        nodes_df.select("depth", "n_convs", "saved_tokens"),
        [(0, 2, 20), (1, 2, 20), (2, 2, 10)],
    )


def test_long_conversation_is_numbered_and_keyed_in_chunks(spark, configured):
    turns = [("user", f"made-up turn {n}") for n in range(1200)]
    conversations = {1: turns, 2: turns[:700] + [("user", "other")], 3: turns[:600]}
    with configured({MAX_GROUP_ROWS: "650"}):
        trie = build_prefix_trie(
            make_turns_df(spark, conversations), limits=TrieLimits(key_turns=600)
        )
    assert_same_rows(
        trie.nodes.select(COUNT_COLUMNS),
        [node[:-1] for node in plain.build_trie_nodes(conversations)],
    )


def test_shared_first_turn_does_not_cause_partition_skew(spark, tmp_path, configured):
    turns_df = spark.range(8000).selectExpr(
        "id DIV 2", "id % 2", "'user'", "string(id % 2 * id)"
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with task_metrics(spark, tmp_path / "log") as tasks:
            trie = build_prefix_trie(turns_df.toDF("conv_id", "turn", "role", "text"))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2400
    )
    assert rows_of(trie.nodes.where("depth = 1").select(COUNT_COLUMNS)) == [
        (0, 1, 0, 4000, 4000, 4000, 3999)
    ]


def test_sample_conversations_match_reference(spark, corpus_dir):
    rows = sorted(
        read_table_rows(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    conversations = {
        conv_id: [row[2:] for row in group]
        for conv_id, group in group_by(rows, lambda row: row[0]).items()
    }
    assert_same_rows(
        jobs.shared_openings(spark, corpus_dir), plain.build_trie_nodes(conversations)
    )


def test_empty_table(spark):
    assert jobs.trie_report(documents(spark, [], schema=TURNS_SCHEMA)).isEmpty()
