"""Work once per distinct word: a bounded per-task table of words and their values.

Running text repeats its words, so tasks that encode or score text give every
distinct word a number, compute its value once, and look the rest up. The
table is emptied when it reaches ``limit`` words, which bounds its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np


class _Numbers(dict):
    """Numbers words in order of first use and remembers the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class _Column:
    """An array that grows at its end."""

    def __init__(self) -> None:
        self.rows: np.ndarray | None = None
        self.used = 0

    def add(self, rows: np.ndarray) -> None:
        if self.rows is None:
            self.rows = np.empty((1024, *rows.shape[1:]), rows.dtype)
        need = self.used + len(rows)
        if need > len(self.rows):
            grown = np.empty((2 * need, *rows.shape[1:]), rows.dtype)
            grown[: self.used] = self.rows[: self.used]
            self.rows = grown
        self.rows[self.used : need] = rows
        self.used = need


class WordTable:
    """Maps words to runs of values; ``compute`` gets the distinct new words.

    ``compute(words)`` returns (values, lengths): the values of all words one
    after another and how many belong to each.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000) -> None:
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.values, self.starts, self.lengths = _Column(), _Column(), _Column()

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``words`` one after another, and how many each word has."""
        if len(self.numbers) > self.limit:
            self._clear()
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new or not self.values.used:
            new, self.numbers.new = self.numbers.new, []
            values, lengths = self.compute(new)
            self.starts.add(self.values.used + np.cumsum(lengths) - lengths)
            self.lengths.add(lengths)
            self.values.add(values)
        lengths = self.lengths.rows[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.values.rows[np.repeat(self.starts.rows[at] - (ends - lengths), lengths) + np.arange(total)], lengths


def in_groups(texts: Iterable[str], size: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive groups of texts of about ``size`` characters, or one longer text."""
    group: list[str] = []
    held = 0
    for text in texts:
        if group and held + len(text) > size:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def runs_of_texts(table: WordTable, words_of: Callable[[str], list[str]], texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Per text, the values of its words one after another."""
    for group in in_groups(texts):
        words: list[str] = []
        ends = []
        for text in group:
            words += words_of(text)
            ends.append(len(words))
        values, lengths = table.look_up(words)
        before = np.concatenate([[0], np.cumsum(lengths)])
        yield from np.split(values, before[ends[:-1]])
