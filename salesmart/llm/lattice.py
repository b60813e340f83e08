"""Segmentations of many words at once over a vocabulary of pieces.

A double-array trie finds every piece at every position of a batch of words;
all positions walk the trie together, one byte deeper per step. The found
pieces form one lattice per word, over which the best segmentation (Viterbi)
or the summed probability of all segmentations (forward) is computed for the
whole batch, one word position per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """Child ``c`` of state ``s`` is ``t = base[s] + c`` if ``check[t] == s``; ``piece[t]`` is an id or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """A double-array trie of byte strings; zero bytes may not occur in them."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for text, number in pieces.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    size = 8 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), [-1] * size, np.full(size, -1, np.int32)
    check[0], free, wide = 0, 1, 256  # single children fill the holes that wider states leave
    todo = [(0, 0)]  # (node, state)
    while todo:
        node, state = todo.pop()
        piece[state] = ends[node]
        if not children[node]:
            continue
        if len(children[node]) == 1:
            while check[free] != -1 or free < 256:
                free += 1
            at = free - next(iter(children[node]))
        else:
            while any(check[wide + byte] != -1 for byte in children[node]):
                wide += 1
            at = wide
        base[state] = at
        for byte, child in children[node].items():
            check[at + byte] = state
            todo.append((child, at + byte))
    used = max(i for i, parent in enumerate(check) if parent != -1) + 1
    return Trie(base[:used], np.array(check[:used], np.int32), piece[:used])


@dataclass
class Lattice:
    """Pieces found in a batch: ``begin`` and ``end`` are positions in ``text``, grouped by end.

    Word ``i`` covers positions ``first[i]`` to ``last[i]``. ``steps`` cuts the
    pieces by how far into its word they end, so that each step only needs
    earlier ones.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


def find_pieces(trie: Trie, words: list[str], unknown: int) -> Lattice:
    """All pieces in all words; a character that is no piece itself counts as ``unknown``."""
    text = np.frombuffer(b"\0".join(w.replace("\0", "\1").encode("utf-8", "replace") for w in words) + b"\0", np.uint8)
    last = np.flatnonzero(text == 0)
    first = np.concatenate([[0], last[:-1] + 1])
    at = np.flatnonzero((text != 0) & ((text & 0xC0) != 0x80))  # where characters begin
    width = 1 + (text[at] >= 0xC0).astype(np.int64) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
    known = np.zeros(len(at), bool)
    begins, ends, pieces = [], [], []
    active, state = np.arange(len(at)), np.zeros(len(at), np.int32)
    depth = 0
    while len(active):
        byte = text[np.minimum(at[active] + depth, len(text) - 1)]
        following = np.minimum(trie.base[state] + byte, len(trie.check) - 1)
        going = (trie.check[following] == state) & (byte != 0)
        active, state = active[going], following[going]
        depth += 1
        found = trie.piece[state] >= 0
        begins.append(at[active[found]])
        ends.append(at[active[found]] + depth)
        pieces.append(trie.piece[state[found]])
        known[active[found & (width[active] == depth)]] = True
    begins.append(at[~known])
    ends.append(at[~known] + width[~known])
    pieces.append(np.full(int((~known).sum()), unknown, np.int32))
    begin, end, piece = np.concatenate(begins), np.concatenate(ends), np.concatenate(pieces)
    into = end - first[np.searchsorted(last, end)]
    order = np.lexsort((end, into))
    into = into[order]
    steps = np.concatenate([[0], np.flatnonzero(np.diff(into)) + 1, [len(into)]]) if len(into) else np.zeros(1, np.int64)
    return Lattice(text, first, last, begin[order], end[order], piece[order], steps)


def _groups(end: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(np.diff(end)) + 1])


def best_pieces(lattice: Lattice, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of each word's highest-scoring segmentation, word after word, and their number.

    Of equal scores the one whose last piece is longest counts.
    """
    best = np.full(len(lattice.text) + 1, -np.inf)
    best[lattice.first] = 0
    chosen = np.full(len(lattice.text) + 1, -1)
    for a, b in zip(lattice.steps[:-1], lattice.steps[1:], strict=True):
        end, begin = lattice.end[a:b], lattice.begin[a:b]
        total = best[begin] + score[lattice.piece[a:b]]
        order = np.lexsort((begin, -total, end))
        top = order[_groups(end)]  # end is sorted, so each group keeps its place
        best[end[top]], chosen[end[top]] = total[top], a + top
    at, word = lattice.last.copy(), np.arange(len(lattice.last))
    words, pieces = [], []
    while len(word := word[at[word] > lattice.first[word]]):
        edge = chosen[at[word]]
        words.append(word)
        pieces.append(lattice.piece[edge])
        at[word] = lattice.begin[edge]
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
    word, piece = np.concatenate(words)[::-1], np.concatenate(pieces)[::-1]
    return piece[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(at))


def forward(lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """Per text position and model, the summed probability of all segmentations up to it.

    ``chance`` has a row per piece and a column per model. Words must be short
    enough for a plain double (60 pieces or so).
    """
    total = np.zeros((len(lattice.text) + 1, chance.shape[1]))
    total[lattice.first] = 1
    for a, b in zip(lattice.steps[:-1], lattice.steps[1:], strict=True):
        end, begin = lattice.end[a:b], lattice.begin[a:b]
        groups = _groups(end)
        total[end[groups]] = np.add.reduceat(total[begin] * chance[lattice.piece[a:b]], groups, axis=0)
    return total


def log_forward(lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """The logarithm of what ``forward`` gives, for words of any length."""
    log_chance = np.log(chance)
    total = np.full((len(lattice.text) + 1, chance.shape[1]), -np.inf)
    total[lattice.first] = 0
    for a, b in zip(lattice.steps[:-1], lattice.steps[1:], strict=True):
        end = lattice.end[a:b]
        groups = _groups(end)
        terms = total[lattice.begin[a:b]] + log_chance[lattice.piece[a:b]]
        top = np.maximum.reduceat(terms, groups, axis=0)
        held = np.diff(np.append(groups, b - a))
        total[end[groups]] = top + np.log(np.add.reduceat(np.exp(terms - np.repeat(top, held, axis=0)), groups, axis=0))
    return total


def backward(lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """Per text position and model, the summed probability of all segmentations from it on."""
    total = np.zeros((len(lattice.text) + 1, chance.shape[1]))
    total[lattice.last] = 1
    left = lattice.last[np.searchsorted(lattice.last, lattice.end)] - lattice.begin
    order = np.lexsort((lattice.begin, left))
    left, begin, end, piece = left[order], lattice.begin[order], lattice.end[order], lattice.piece[order]
    steps = np.concatenate([[0], np.flatnonzero(np.diff(left)) + 1, [len(left)]]) if len(left) else np.zeros(1, int)
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        groups = _groups(begin[a:b])
        total[begin[a:b][groups]] = np.add.reduceat(total[end[a:b]] * chance[piece[a:b]], groups, axis=0)
    return total


def piece_shares(lattice: Lattice, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per found piece and model, how probable its use is, and the word it lies in."""
    ahead, behind = forward(lattice, chance), backward(lattice, chance)
    word = np.searchsorted(lattice.last, lattice.end)
    whole = ahead[lattice.last[word]]
    return ahead[lattice.begin] * chance[lattice.piece] * behind[lattice.end] / np.maximum(whole, 1e-300), word
