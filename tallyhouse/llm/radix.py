"""An adaptive radix tree over byte strings.

A node keeps the bytes that all keys below it share (path compression) and its
children by their first byte.  The layout of the children grows with their
number: a sorted list of bytes up to 16, a table of 256 one-byte slots up to
48, and a list of 256 children beyond.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

FEW, SOME, NONE = 16, 48, 255


class Node:
    """Keys below share `path`; `value` belongs to the key that ends here."""

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.index: bytearray | None = bytearray()
        self.children: list = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            slot = self.index[byte]
            return None if slot == NONE else self.children[slot]
        at = bisect_left(self.index, byte)
        return self.children[at] if at < len(self.index) and self.index[at] == byte else None

    def add(self, byte: int, child: Node) -> None:
        """Adds a child, or replaces the one for that byte."""
        if self.index is None:
            self.children[byte] = child
        elif len(self.index) == 256:
            if self.index[byte] != NONE:
                self.children[self.index[byte]] = child
            elif len(self.children) < SOME:
                self.index[byte] = len(self.children)
                self.children.append(child)
            else:
                self.children = [None if slot == NONE else self.children[slot] for slot in self.index]
                self.index = None
                self.children[byte] = child
        else:
            at = bisect_left(self.index, byte)
            if at < len(self.index) and self.index[at] == byte:
                self.children[at] = child
            elif len(self.index) < FEW:
                self.index.insert(at, byte)
                self.children.insert(at, child)
            else:
                slots = bytearray([NONE]) * 256
                for slot, known in enumerate(self.index):
                    slots[known] = slot
                self.index = slots
                self.add(byte, child)

    def ordered(self) -> Iterator[tuple[int, Node]]:
        """The children in the order of their bytes."""
        if self.index is None:
            yield from ((byte, child) for byte, child in enumerate(self.children) if child)
        elif len(self.index) == 256:
            yield from ((byte, self.children[slot]) for byte, slot in enumerate(self.index) if slot != NONE)
        else:
            yield from zip(self.index, self.children)


def shared_length(a: bytes, b: bytes) -> int:
    """How many leading bytes are equal."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value) -> None:
    """Stores a value, which must not be None, under a key; the root's path stays empty."""
    node, at = root, 0
    while at < len(key):
        byte = key[at]
        child = node.child(byte)
        if child is None:
            node.add(byte, Node(key[at + 1:], value))
            return
        at += 1
        if key.startswith(child.path, at):
            at += len(child.path)
        else:
            same = shared_length(child.path, key[at:at + len(child.path)])
            upper = Node(child.path[:same])
            lower_byte, child.path = child.path[same], child.path[same + 1:]
            upper.add(lower_byte, child)
            node.add(byte, upper)
            child, at = upper, at + same
        node = child
    node.value = value
