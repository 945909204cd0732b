"""A z-fast trie over conversations: shared beginnings are stored once and found in few look-ups.

A conversation is a sequence of turns, each ``TURN`` bytes: a digest of role and text, then the number
of code points. Nodes without a choice are compacted into the edge above the next branch or end. Each
remaining node is kept in a hash table under one depth of its edge, the one divisible by the highest
power of two (the two-fattest). A binary search over such depths then finds where a new conversation
leaves the trie in about log2(turns) look-ups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

TURN = 20
_LAYOUT = np.dtype([("digest", "V16"), ("chars", ">u4")])


def prefix_digests(path: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2, ... turns of ``path``."""
    total = hashlib.md5(usedforsecurity=False)
    found = [total.digest()]
    for at in range(0, len(path), TURN):
        total.update(path[at : at + TURN])
        found.append(total.digest())
    return found


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common at their start."""
    shared = min(len(a), len(b)) // TURN
    x, y = (np.frombuffer(p, f"V{TURN}", shared) for p in (a, b))
    different = np.flatnonzero(x != y)
    return int(different[0]) if len(different) else shared


@dataclass(eq=False)
class Node:
    """The end of an edge from depth ``low`` to ``high``; ``keys`` are those of any conversation below."""

    parent: Node | None
    low: int
    high: int
    keys: list[bytes]
    chars: np.ndarray
    members: int = 0
    first: int | None = None
    ends: str | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    inner: bool = False

    def handle(self) -> bytes:
        return self.keys[fattest(self.low, self.high)]


class FastTrie:
    def __init__(self) -> None:
        keys = prefix_digests(b"")
        self.root = Node(None, -1, 0, keys, np.empty(0, np.int64))
        self.handles = {keys[0]: self.root}
        self.edges: dict[bytes, Node] = {}  # by the digest of an edge's first depth

    def exit_node(self, keys: list[bytes]) -> Node:
        """The deepest node that the whole way of ``keys`` passes through or ends at."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is None:
                high = depth - 1
            elif found.high < len(keys) and found.keys[found.high] == keys[found.high]:
                node, low = found, found.high
            else:  # it leaves inside this node's edge
                return found.parent
        return node

    def insert(self, conversations: Iterable[tuple[bytes, int, int, str]]) -> None:
        """Add different paths, each with its number of conversations, smallest id and ``ends``."""
        for path, members, first, ends in conversations:
            keys = prefix_digests(path)
            chars = np.frombuffer(path, _LAYOUT)["chars"].astype(np.int64)
            node, size = self.exit_node(keys), len(keys) - 1
            edge = self.edges.get(keys[node.high + 1]) if size > node.high else None
            if edge is not None:
                node = self._split(edge, keys)
            if size > node.high:
                node = self._add(Node(node, node.high, size, keys, chars))
            node.members, node.first, node.ends = members, first, ends

    def _add(self, node: Node) -> Node:
        self.handles[node.handle()] = node
        self.edges[node.keys[node.low + 1]] = node
        return node

    def _split(self, edge: Node, keys: list[bytes]) -> Node:
        """Cut ``edge`` where ``keys`` leaves or ends, and return the new node there."""
        low, high = edge.low + 1, min(edge.high, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if edge.keys[middle] == keys[middle]:
                low = middle
            else:
                high = middle - 1
        del self.handles[edge.handle()]
        upper = self._add(Node(edge.parent, edge.low, low, edge.keys, edge.chars))
        edge.parent, edge.low = upper, low
        self._add(edge)
        return upper

    def nodes(self, earlier: set[bytes], extended: bytes | None) -> Iterator[tuple]:
        """Expand the edges: one tuple per depth, ``(keys, depth, node, ends, children, leaves, saved,
        first conversation of the parent)``, with sums over this trie's own conversations.

        ``earlier`` are the digests of nodes that another trie counts; ``extended`` is the digest of a
        conversation that goes on in another trie.
        """
        ordered = sorted([self.root, *self.edges.values()], key=lambda node: -node.high)
        for node in ordered:
            if node.parent is not None:
                node.parent.members += node.members
                if node.parent.first is None or node.first < node.parent.first:
                    node.parent.first = node.first
        for node in ordered:
            childless = not node.inner and node.keys[node.high] != extended
            leaves, saved, children = node.leaves + childless, node.saved, node.children
            for depth in range(node.high, node.low, -1):
                own = node.keys[depth] not in earlier
                if depth:
                    saved += (node.members - own) * int(node.chars[depth - 1])
                top = node.parent if depth == node.low + 1 else node
                ends = node.ends if depth == node.high else None
                yield node.keys, depth, node, ends, children, leaves, saved, top and top.first
                children = int(own)
            if node.parent is not None:
                node.parent.leaves += leaves
                node.parent.saved += saved
                node.parent.children += children
                node.parent.inner = True
