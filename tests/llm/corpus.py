"""Small synthetic text corpora for tests."""

import random
import re
import string

import pyarrow.parquet as pq

from annals.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n",
    "x",
    "12 34",
    "Ünï ÇODE\u00a0字字 😀\x0bend\u2028",
    "a\x00b",
]
EDGE_CASE_TEXTS.append("word " * 30_000)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return text.translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, word_count, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def documents(spark, rows, conflicting_columns=(), schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with an extra dummy column for each name in ``conflicting_columns``."""
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *(f"'x' AS `{name}`" for name in conflicting_columns))
        .repartition(3)
    )


def read_table_rows(folder, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
