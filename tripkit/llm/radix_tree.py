"""An adaptive radix tree over byte strings."""

from __future__ import annotations

#: The most children of each node layout; a full node moves to the next one.
LAYOUTS = (4, 16, 48, 256)


class Node:
    """A node, the path of bytes that leads to it, and the values whose keys end at it.

    Small layouts search a short list of bytes. From 48 children on, a table of 256
    places holds each byte's child, found without a search; with 256, the table itself
    is the list of children.
    """

    __slots__ = ("prefix", "values", "layout", "index", "children", "end")

    def __init__(self, prefix: bytes, end: int):
        self.prefix = prefix
        self.end = end  # bytes from the root to the end of the prefix
        self.values: list = []
        self.layout = LAYOUTS[0]
        self.index = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.children[byte]
        if self.layout == 48:
            place = self.index[byte]
            return self.children[place - 1] if place else None
        place = self.index.find(byte)
        return None if place < 0 else self.children[place]

    def put(self, byte: int, node: Node) -> None:
        """Set the child of a byte, new or not, in a larger layout if this one is full."""
        if self.layout == 256:
            self.children[byte] = node
        elif self.layout == 48:
            if not self.index[byte]:
                if len(self.children) == 48:
                    self._grow()
                    return self.put(byte, node)
                self.children.append(None)
                self.index[byte] = len(self.children)
            self.children[self.index[byte] - 1] = node
        elif (place := self.index.find(byte)) >= 0:
            self.children[place] = node
        elif len(self.children) == self.layout:
            self._grow()
            self.put(byte, node)
        else:
            self.index.append(byte)
            self.children.append(node)

    def _grow(self) -> None:
        pairs = self.sorted_children()
        self.layout = LAYOUTS[LAYOUTS.index(self.layout) + 1]
        if self.layout > 16:
            self.index = bytearray(256)
            self.children = [None] * 256 if self.layout == 256 else []
            for byte, node in pairs:
                self.put(byte, node)

    def sorted_children(self) -> list[tuple[int, Node]]:
        """The bytes that have a child, ascending, with their children."""
        if self.layout == 256:
            return [(byte, node) for byte, node in enumerate(self.children) if node]
        if self.layout == 48:
            return [(byte, self.children[place - 1]) for byte, place in enumerate(self.index) if place]
        return sorted(zip(self.index, self.children), key=lambda pair: pair[0])


def shared_length(a: bytes, b: bytes) -> int:
    """The number of leading bytes that two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value) -> None:
    """Add a value under a key. Keys may repeat and may begin with one another."""
    node, above, at = root, None, 0
    while True:
        prefix = node.prefix
        if not key.startswith(prefix, at):
            shared = shared_length(prefix, key[at:at + len(prefix)])
            upper = Node(prefix[:shared], at + shared)
            node.prefix = prefix[shared + 1:]
            upper.put(prefix[shared], node)
            above.put(key[at - 1], upper)
            node = upper
        at = node.end
        if at == len(key):
            node.values.append(value)
            return
        above, child = node, node.child(key[at])
        if child is None:
            child = Node(key[at + 1:], len(key))
            child.values.append(value)
            node.put(key[at], child)
            return
        node, at = child, at + 1
