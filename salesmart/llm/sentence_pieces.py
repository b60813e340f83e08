"""SentencePiece encoding by unigram Viterbi, and decoding.

A text gets a leading space, every space becomes the marker U+2581, and the
segmentation with the highest sum of piece scores is chosen over a double-array
trie. A character outside the vocabulary becomes the pieces of its UTF-8
bytes. Decoding joins pieces and bytes, turns markers into spaces and drops
the leading one. A text that holds U+2581 itself decodes with a space there.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.lattice import Trie, best_pieces, build_trie, find_pieces
from salesmart.llm.word_table import WordTable, runs_of_texts

MARK = "▁"
#: How far below the lowest piece score a character outside the vocabulary lies.
UNKNOWN_BELOW = 10.0
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


def model_file(path: str | None) -> str:
    """``path``, or the 32k SentencePiece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Pieces:
    """A vocabulary: piece texts by id, scores, the ids of the 256 byte pieces, and the trie."""

    texts: list[str]
    score: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    trie: Trie


def read_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file(path))
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in ids])
    score[model.unk_id()] = score[plain].min() - UNKNOWN_BELOW
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    return Pieces(texts, score, byte_ids, model.unk_id(), build_trie({texts[i].encode(): i for i in plain}))


class Encoder:
    """Encodes texts; words repeat, so each distinct one is segmented once per table."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.table = WordTable(self._segment)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        p = self.pieces
        ids, counts = best_pieces(find_pieces(p.trie, words, p.unknown), p.score)
        if not (ids == p.unknown).any():
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in np.unique(np.repeat(np.arange(len(words)), counts)[ids == p.unknown]):
            parts[i] = self._with_bytes(words[i], parts[i])
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _with_bytes(self, word: str, ids: np.ndarray) -> np.ndarray:
        """Replace each unknown character by the pieces of its bytes."""
        out: list[int] = []
        at = 0
        for i in ids:
            if i == self.pieces.unknown:
                out += self.pieces.byte_ids[list(word[at].encode("utf-8", "replace"))].tolist()
                at += 1
            else:
                out.append(int(i))
                at += len(self.pieces.texts[i])
        return np.array(out, np.int32)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Per text its piece ids; none for an empty text."""
        return runs_of_texts(self.table, lambda t: _WORDS.findall(MARK + t.replace(" ", MARK)) if t else [], texts)


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """Per id, the bytes that a piece stands for, with markers as spaces."""
    found = [text.replace(MARK, " ").encode() for text in pieces.texts]
    for byte, i in enumerate(pieces.byte_ids):
        found[i] = bytes([byte])
    return found


def decode(found: list[bytes], ids: list[int]) -> str:
    """The text of piece ids, given the bytes of all pieces."""
    return b"".join(map(found.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(
    frame: DataFrame, text: str = "text", to: str = "piece_ids", model: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Add the array column ``to`` with the piece ids of column ``text``.

    With ``decoded``, a string column of that name holds the text that the ids
    give back. A null text gives nulls, an empty one an empty array and text;
    repeated rows stay. Columns already named like the new ones are replaced.
    Each task streams its rows; the vocabulary (a file of fixed size) is read
    once on the driver and broadcast.
    """
    vocabulary = frame.sparkSession.sparkContext.broadcast(read_pieces(model))
    new = {to: "array<int>"} | ({decoded: "string"} if decoded else {})
    own = [c for c in frame.columns if c not in new]
    kept = frame.select(*[F.col(f"`{c}`") for c in own])
    schema = kept.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in new.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = Encoder(vocabulary.value), piece_bytes(vocabulary.value)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            ids = list(encoder.encode([t or "" for t in texts]))
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]) if ids else [0]
            flat = pa.array(np.concatenate(ids) if ids else [], pa.int32())
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, mask=pa.array([t is None for t in texts], pa.bool_()))]
            if decoded:
                back = [None if t is None else decode(found, i.tolist()) for t, i in zip(texts, ids, strict=True)]
                columns.append(pa.array(back, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*own, *new])

    return kept.mapInArrow(run, schema)


def decode_pieces(frame: DataFrame, ids: str = "piece_ids", to: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the string column ``to`` with the text of the piece ids in column ``ids``; null stays null."""
    vocabulary = frame.sparkSession.sparkContext.broadcast(read_pieces(model))
    kept = frame.drop(to)
    schema = kept.withColumn(to, F.lit(None).cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = piece_bytes(vocabulary.value)
        for batch in batches:
            texts = [None if i is None else decode(found, i) for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, to])

    return kept.mapInArrow(run, schema)
