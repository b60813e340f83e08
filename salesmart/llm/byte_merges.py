"""Byte-level BPE encoding and decoding in linear time, from a file of ranks.

A rank file fixes the result of BPE: of all neighbouring parts, those whose
union has the lowest rank merge first. Merging in that order takes time that
grows with the square of a word's length, so words are encoded differently:

* the trie of an Aho-Corasick automaton finds the longest vocabulary token at a
  place, with bytes written as Latin-1 characters;
* a row of tokens is what merging gives if every two neighbours are what
  merging gives for their own bytes. So the longest token is taken at each
  place, a shorter one if it doesn't go with the token before it, and if none
  does, the token before it is taken back. A place found to lead nowhere is
  never entered again.

Which tokens go together is worked out once per pair and remembered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.byte_tokens import SPLIT
from salesmart.llm.word_table import WordTable, runs_of_texts

#: Pairs of tokens that a process remembers at most.
REMEMBERED = 500_000
#: Rows that a task encodes at once.
HELD = 1000


def merge_in_order(ranks: dict[bytes, int], data: bytes, until: int = 1) -> list[bytes]:
    """The tokens of ``data`` by the definition of BPE: the lowest rank merges first, ties from the left.

    Merging stops when ``until`` tokens are left.
    """
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > until:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class _Paths(dict):
    """The longest token that each path of the trie begins with; a path need not end at a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __missing__(self, path: str) -> int:
        data = path.encode("latin-1")
        token = self[path] = next(self.ranks[data[:n]] for n in range(len(data), 0, -1) if data[:n] in self.ranks)
        return token


class ByteMerges:
    """Encodes and decodes with the tokens of one rank file."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.words = regex.compile(split).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.table = WordTable(self._encode_words, limit=800_000)
        self.token_at = np.full(max(self.tokens) + 1, None, object)
        for i, token in self.tokens.items():
            self.token_at[i] = token
        self.length = {i: len(token) for token, i in ranks.items()}
        self.furthest = max(self.length.values())
        self.trie = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.trie.add_word(token.decode("latin-1"), i)
        self.paths = _Paths(ranks)
        self.go_together = lru_cache(REMEMBERED)(self._go_together)
        self.halves = lru_cache(None)(self._halves)
        self.is_made = lru_cache(None)(self._is_made)
        self.shorter = lru_cache(None)(self._shorter)

    def _halves(self, token: int) -> tuple[bytes, ...]:
        """The two tokens whose merge gives ``token``; for a single byte, or what merging never gives, other than two."""
        data = self.tokens[token]
        parts = merge_in_order(self.ranks, data, until=2)
        return tuple(parts) if len(data) > 1 else ()

    def _go_together(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again.

        The merges that made them are undone, the latest first. Before each of
        them, the two parts that touch must not have had an earlier merge of their own.
        """
        ranks = self.ranks
        left, right, earliest = self.tokens[before], self.tokens[token], len(ranks)
        while ranks.get(left + right, earliest) >= earliest:
            made_left = ranks[left] if len(left) > 1 else -1
            made_right = ranks[right] if len(right) > 1 else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                left, earliest = self.halves(made_left)[1], made_left
            else:  # of equal merges the left one is the earlier, and so is one across the border
                right, earliest = self.halves(made_right)[0], made_right + 1
        return False

    def _shorter(self, token: int) -> int | None:
        """The longest token that ``token`` begins with, itself apart."""
        data = self.tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def encode_word(self, data: bytes) -> list[int]:
        """The tokens of one word; a word in the vocabulary is one token."""
        if data in self.ranks:
            return [self.ranks[data]]
        text, length, paths = data.decode("latin-1"), self.length, self.paths
        reach, furthest = self.trie.longest_prefix, self.furthest
        found: list[int] = []
        closed: set[int] = set()
        at, token = 0, None
        while at < len(data):
            if token is None:
                token = paths[text[at : at + reach(text[at : at + furthest])]]
            while token is not None:
                end = at + length[token]
                if end not in closed and (self.go_together(found[-1], token) if found else self.is_made(token)):
                    found.append(token)
                    at, token = end, None
                    break
                token = self.shorter(token)
            else:
                closed.add(at)
                token = found.pop()
                at -= length[token]
        return found

    def _is_made(self, token: int) -> bool:
        """Whether merging ever gives this token."""
        return len(self.tokens[token]) == 1 or len(self.halves(token)) == 2

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encode_word(w.encode("utf-8", "replace")) for w in words]
        return np.array([i for word in ids for i in word], np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Per text its token ids; a text's words are encoded apart, each distinct one once."""
        return runs_of_texts(self.table, self.words, texts)

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        ids = np.asarray(ids, np.int64)
        if len(ids) and ids.min() < 0:
            raise IndexError(f"token id {ids.min()} is below 0")
        return b"".join(self.token_at[ids].tolist())


@lru_cache(maxsize=2)
def byte_merges(path: str | None = None) -> ByteMerges:
    """The tokens of the rank file at ``path``, read once per process.

    Without a path, it is the multilingual 50k file in the folder that
    TOKENIZER_DIR names. Each line holds a token in base64 and its rank.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return ByteMerges({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def _bytes_of(encoder: ByteMerges, ids: pa.ListArray) -> pa.Array:
    # Row by row: a batch of Python numbers would take ten times the memory.
    return pa.array([encoder.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None for row in ids], pa.binary())


def _id_lists(encoder: ByteMerges, texts: list[str | None]) -> pa.ListArray:
    ids = list(encoder.encode([t or "" for t in texts]))
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate([np.zeros(0, np.int32), *ids])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array([t is None for t in texts], pa.bool_()))


def encode_texts(
    frame: DataFrame, text: str = "text", to: str = "token_ids", ranks: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Add the array column ``to`` with the token ids of column ``text``.

    With ``decoded``, the ids are turned back in the same pass, and a binary
    column of that name holds the bytes they stand for. Special tokens' texts
    count as ordinary text. A null text gives nulls, an empty one an empty array
    and no bytes; repeated rows stay. Columns already named like the new ones
    are replaced, all others are kept. Each task streams its rows.
    """
    new = {to: "array<int>"} | ({decoded: "binary"} if decoded else {})
    kept = frame.select(*[F.col(f"`{c}`") for c in frame.columns if c not in new or c == text])
    own = [c for c in kept.columns if c not in new]
    schema = kept.select(*[F.col(f"`{c}`") for c in own], *[F.lit(None).cast(kind).alias(c) for c, kind in new.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_merges(ranks)
        for batch in batches:
            for start in range(0, len(batch), HELD):
                rows = batch.slice(start, HELD)
                ids = _id_lists(encoder, rows.column(text).to_pylist())
                columns = [*[rows.column(c) for c in own], ids, *([_bytes_of(encoder, ids)] if decoded else [])]
                yield pa.RecordBatch.from_arrays(columns, names=[*own, *new])

    return kept.mapInArrow(run, schema)


def decode_ids(frame: DataFrame, ids: str = "token_ids", to: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add the binary column ``to`` with the bytes of the token ids in column ``ids``.

    Null gives null and an empty array no bytes. An id outside the vocabulary
    is an error. A column already named ``to`` is replaced.
    """
    kept = frame.drop(to)
    schema = kept.withColumn(to, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_merges(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _bytes_of(encoder, batch.column(ids))], names=[*batch.schema.names, to])

    return kept.mapInArrow(run, schema)
