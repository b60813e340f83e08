"""Simple tree matching: which nodes of two trees correspond.

Two nodes can match if their labels are equal and so are those of all nodes
above them; the order of siblings is kept. Of all such matchings the largest is
found, where texts that are equal count twice. Siblings are aligned by dynamic
programming, one row at a time; equal subtrees at both ends match at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

#: Label of a text; all other labels are positive.
TEXT = -1
#: Cells of a table that is kept whole; larger ones are halved, which takes memory for single rows only.
CELLS = 1_000_000


class Tree:
    """An element or a text; ``same`` is equal for equal subtrees."""

    __slots__ = ("label", "same", "size", "plain", "children")

    def __init__(self, label: int, children: Sequence[Tree] = (), text: int = 0) -> None:
        self.label, self.children = label, children
        self.same = hash((label, text, *[c.same for c in children]))
        self.size = 2 if label == TEXT else 1 + sum(c.size for c in children)
        #: A text, or an element with nothing but one.
        self.plain = label == TEXT or len(children) == 1 and children[0].label == TEXT


def build(depths: Iterable[int], labels: Iterable[int], texts: Iterable[int]) -> tuple[Tree, list[Tree]]:
    """The tree of nodes in page order, and its texts; ``depths`` start at 0 with the root."""
    open_: list[tuple[int, list[Tree]]] = []
    found: list[Tree] = []

    def close(depth: int) -> None:
        while len(open_) > depth:
            label, children = open_.pop()
            open_[-1][1].append(Tree(label, children))

    for depth, label, text in zip(depths, labels, texts):
        close(max(depth, 1))
        if label == TEXT:
            found.append(Tree(TEXT, text=text))
            open_[-1][1].append(found[-1])
        else:
            open_.append((label, []))
    close(1)
    return Tree(*open_[0]), found


#: Sizes of the best matchings below pairs of nodes, as far as they are known.
Known = dict[tuple[int, int], int]


def _weights(a: Tree, others: Sequence[Tree], columns: np.ndarray, known: Known) -> np.ndarray:
    """How large a matching of ``a`` with each of the others is."""
    labels, same, plain = columns
    alike = labels == a.label
    found = np.where(alike, 1 if a.label == TEXT else 2, 0)
    for i in np.flatnonzero(alike if not a.plain else alike & (plain == 0)):
        pair = id(a), id(others[i])
        if pair not in known:
            known[pair] = 1 + _best(a.children, others[i].children, known)
        found[i] = known[pair]
    found[same == a.same] = a.size
    return found


def _rows(a: Sequence[Tree], b: Sequence[Tree], known: Known) -> Iterator[np.ndarray]:
    """Rows of the table: the best matching of the first trees of ``a`` with the first ones of ``b``."""
    columns = np.array([[t.label, t.same, t.plain] for t in b], np.int64).reshape(-1, 3).T
    row = np.zeros(len(b) + 1, np.int64)
    yield row
    for tree in a:
        row = row.copy()
        row[1:] = np.maximum(row[1:], row[:-1] + _weights(tree, b, columns, known))
        row = np.maximum.accumulate(row)
        yield row


def _last_row(a: Sequence[Tree], b: Sequence[Tree], known: Known) -> np.ndarray:
    for row in _rows(a, b, known):
        pass
    return row


def _equal_ends(a: Sequence[Tree], b: Sequence[Tree]) -> tuple[int, int]:
    """How many trees are equal at the beginning and at the end."""
    least, head = min(len(a), len(b)), 0
    while head < least and a[head].same == b[head].same:
        head += 1
    tail = 0
    while tail < least - head and a[-1 - tail].same == b[-1 - tail].same:
        tail += 1
    return head, tail


def _best(a: Sequence[Tree], b: Sequence[Tree], known: Known) -> int:
    """The size of the best matching of two rows of siblings."""
    head, tail = _equal_ends(a, b)
    ends = sum(t.size for t in [*a[:head], *a[len(a) - tail :]])
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    return ends + int(_last_row(a, b, known)[-1]) if a and b else ends


def _aligned(a: Sequence[Tree], b: Sequence[Tree], known: Known) -> Iterator[tuple[Tree, Tree]]:
    """The pairs of siblings in the best matching."""
    head, tail = _equal_ends(a, b)
    yield from zip(a[:head], b[:head])
    yield from zip(a[len(a) - tail :], b[len(b) - tail :])
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not a or not b:
        return
    if len(a) > 1 and len(a) * len(b) > CELLS:
        half = len(a) // 2
        cut = int(np.argmax(_last_row(a[:half], b, known) + _last_row(a[half:][::-1], b[::-1], known)[::-1]))
        yield from _aligned(a[:half], b[:cut], known)
        yield from _aligned(a[half:], b[cut:], known)
        return
    table = list(_rows(a, b, known))
    i, j = len(a), len(b)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            yield a[i], b[j]


def matching(a: Tree, b: Tree) -> Iterator[tuple[Tree, Tree]]:
    """The pairs of nodes in the best matching; of equal subtrees only their roots."""
    if a.label != b.label:
        return
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(1_000_000)  # pages can be nested deeply
    try:
        todo, known = [(a, b)], {}
        while todo:
            one, other = todo.pop()
            yield one, other
            if one.same != other.same:
                todo += _aligned(one.children, other.children, known)
    finally:
        sys.setrecursionlimit(limit)


def equal_texts(a: Tree, b: Tree) -> set[int]:
    """The texts (by ``id`` of their node) of ``a`` that stand at the matching place of ``b`` too."""
    found = set()
    todo = [one for one, other in matching(a, b) if one.same == other.same]
    while todo:
        node = todo.pop()
        if node.label == TEXT:
            found.add(id(node))
        todo += node.children
    return found
