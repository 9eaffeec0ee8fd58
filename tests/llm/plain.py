"""Pure-Python reference implementations of spelling variant detection and conversation tries."""

import hashlib
import re
from collections import Counter, defaultdict

from tests.llm.corpus import ascii_lower


def extract_alphabetic_tokens(text):
    return [ascii_lower(token) for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def find_spelling_neighbours(words):
    """Map each word to its neighbours at edit distance 1, found by wildcarding or deleting each character."""
    neighbours = defaultdict(set)
    wildcard_buckets = defaultdict(set)
    for word in words:
        for index in range(len(word)):
            wildcard_buckets[word[:index], word[index + 1 :]].add(word)
            if (deletion_variant := word[:index] + word[index + 1 :]) in words:
                neighbours[word].add(deletion_variant)
                neighbours[deletion_variant].add(word)
    for bucket in wildcard_buckets.values():
        for word in bucket:
            neighbours[word] |= bucket - {word}
    return neighbours


def find_spelling_variants(tokens, min_length=5, min_count=3):
    raw_counts = Counter(filter(None, tokens))
    counts = {
        word: n
        for word, n in raw_counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = find_spelling_neighbours(counts)
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= 2 * counts[word]:
            corrections[word] = best
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


def build_trie_nodes(conversations):
    """Yield one row per trie node, given a mapping from conversation ID to a list of (role, text) turns."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_chars = {}, {}
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        node_saved_chars = (
            (len(conv_ids_by_node[node]) - 1) * len(node[-1][1]) if node else 0
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_chars[node] = node_saved_chars + sum(
            saved_chars[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_node[node]
            if len(conversations[conv_id]) == len(node)
        )
        counts = (
            len(conv_ids_by_node[node]),
            len(children[node]),
            leaf_counts[node],
            saved_chars[node],
        )
        parent = conv_ids_by_node[node[:-1]][0] if node else None
        yield conv_ids_by_node[node][0], len(node), parent, *counts, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
