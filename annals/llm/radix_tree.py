"""An adaptive radix tree over byte strings.

A node's layout grows with its child count: 4 or 16 sorted keys, then 48 indexed slots, then 256 direct slots. Path
compression stores a shared prefix in one node instead of a chain of nodes. See Leis, Kemper and Neumann, "The Adaptive
Radix Tree: ARTful Indexing for Main-Memory Databases" (ICDE 2013).
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from typing import Any


class Node4:
    """Stores up to ``capacity`` children and their key bytes in parallel arrays, sorted by key."""

    __slots__ = ("_children", "_keys")
    capacity = 4

    def __init__(self) -> None:
        self._keys, self._children = bytearray(), []

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, byte: int) -> Node | None:
        index = self._keys.find(byte)
        return self._children[index] if index >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        index = bisect(self._keys, byte)
        self._keys.insert(index, byte)
        self._children.insert(index, child)

    def in_order(self) -> Iterable[Node]:
        return self._children


class Node16(Node4):
    __slots__ = ()
    capacity = 16


class Node48:
    """Stores up to 48 children in insertion order, with a 256-entry index from key byte to 1-based child slot."""

    __slots__ = ("_children", "_slots")
    capacity = 48

    def __init__(self) -> None:
        self._slots = bytearray(256)
        self._children = [None]

    def __len__(self) -> int:
        return len(self._children) - 1

    def find(self, byte: int) -> Node | None:
        return self._children[self._slots[byte]]

    def add(self, byte: int, child: Node) -> None:
        self._slots[byte] = len(self._children)
        self._children.append(child)

    def in_order(self) -> Iterable[Node]:
        return [self._children[slot] for slot in self._slots if slot]


class Node256:
    """Stores children in an array indexed directly by key byte."""

    __slots__ = ("_children", "_count")
    capacity = 256

    def __init__(self) -> None:
        self._children, self._count = [None] * 256, 0

    def __len__(self) -> int:
        return self._count

    def find(self, byte: int) -> Node | None:
        return self._children[byte]

    def add(self, byte: int, child: Node) -> None:
        self._children[byte] = child
        self._count += 1

    def in_order(self) -> Iterable[Node]:
        return [child for child in self._children if child is not None]


_NEXT_LAYOUT = {0: Node4, 4: Node16, 16: Node48, 48: Node256}


class Node:
    """A tree node with a compressed ``path``, the ``value`` of any key ending here, and optional ``children``."""

    __slots__ = ("children", "path", "value")

    def __init__(
        self,
        path: bytes,
        value: Any = None,
        children: Node4 | Node48 | Node256 | None = None,
    ) -> None:
        self.path = path
        self.value = value
        self.children = children

    def below(self) -> Iterable[Node]:
        return () if self.children is None else self.children.in_order()

    def adopt(self, child: Node) -> None:
        """Add a child, first growing to the next layout if the current one is full."""
        if self.children is None or len(self.children) == self.children.capacity:
            new_layout = _NEXT_LAYOUT[len(self.children or ())]()
            for existing_child in self.below():
                new_layout.add(existing_child.path[0], existing_child)
            self.children = new_layout
        self.children.add(child.path[0], child)

    def cut(self, length: int) -> None:
        """Split the path after ``length`` bytes, moving the suffix, value and children to a single new child."""
        suffix_node = Node(self.path[length:], self.value, self.children)
        self.path, self.value, self.children = self.path[:length], None, None
        self.adopt(suffix_node)


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


class RadixTree:
    """Maps keys to values other than ``None``. One key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node, depth = self.root, 0
        while depth < len(key):
            child = node.children and node.children.find(key[depth])
            if child is None:
                node.adopt(Node(key[depth:], value))
                return
            if not key.startswith(child.path, depth):
                child.cut(
                    common_prefix_length(
                        child.path, key[depth : depth + len(child.path)]
                    )
                )
            node, depth = child, depth + len(child.path)
        node.value = value

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, Any]]:
        """Yield each distinct prefix whose length is a multiple of ``width``, in sorted order, even if it ends mid-path.

        Each tuple holds the length in units of ``width``, the last ``width`` bytes, and the value (``None`` if not a key).
        """
        prefix, stack = bytearray(), [(self.root, 0)]
        while stack:
            node, start = stack.pop()
            prefix[start:] = node.path
            for count in range(start // width + 1, len(prefix) // width + 1):
                end = count * width
                yield count, bytes(prefix[end - width : end]), (
                    node.value if end == len(prefix) else None
                )
            stack += [(child, len(prefix)) for child in reversed(node.below())]
