"""Packing of documents into training sequences by dynamic programming.

The documents of a task form one stream of tokens in their stored order. The
stream is cut into windows of at most ``length`` tokens so that padding plus
cut penalties are least. A cut between documents is free, one after a sentence
costs a little, one inside a very long sentence more. The best earlier cut of
each position comes from a monotone queue, so the work grows with the number
of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.byte_tokens import byte_bpe, sentence_ends, token_ids

#: Penalties in tokens of padding.
AFTER_SENTENCE = 4.0
INSIDE_SENTENCE = 24.0
#: Positions open to a cut inside a sentence lie so many tokens apart.
INSIDE_STEP = 256
#: Tokens that a task holds before it packs them.
HELD = 1_000_000


def _open_cuts(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and the penalty of each."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[::INSIDE_STEP] = INSIDE_SENTENCE
    penalty[1:][closing[np.minimum(ids, len(closing) - 1)]] = AFTER_SENTENCE
    penalty[ends] = 0
    penalty[0] = 0
    at = np.flatnonzero(penalty < np.inf)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each open cut, the least cost of packing all before it, and the cut before it.

    Neighbouring open cuts must lie at most ``length`` apart.
    """
    places, prices = at.tolist(), penalty.tolist()
    cost, before = [0.0] * len(places), [0] * len(places)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # (cost + place, place, number), both rising
    for j in range(1, len(places)):
        here = places[j]
        while here - queue[0][1] > length:
            queue.popleft()
        least, _, before[j] = queue[0]
        cost[j] = least + length - here + prices[j]
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    return np.array(cost), np.array(before)


def _windows(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray, length: int, last: bool) -> list[int]:
    """Where windows end. Unless it is the last part of a stream, up to ``length`` tokens stay over.

    A sequence of a power of two tokens needs no padding: the last window is cut
    into such parts if that costs less than padding it.
    """
    at, penalty = _open_cuts(ids, ends, closing)
    cost, before = best_cuts(at, penalty, length)
    j = len(at) - 1
    if not last:
        near = np.searchsorted(at, at[-1] - length)
        j = near + int(cost[near:].argmin())
    cuts = []
    while j:
        cuts.append(int(at[j]))
        j = before[j]
    cuts.reverse()
    if last and cuts:
        begin = cuts[-2] if len(cuts) > 1 else 0
        rest = cuts[-1] - begin
        if (rest.bit_count() - 1) * INSIDE_SENTENCE < length - rest:
            parts = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
            cuts[-1:] = (begin + np.cumsum(parts)).tolist()
    return cuts


def pack_documents(
    frame: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens; one row per piece.

    A document is its token ids and ``end_id``; a null or empty text is that id
    alone. Columns: ``doc_id``; ``start``, the document's tokens before the
    piece; ``length``; ``ids``, little-endian unsigned 32-bit token ids;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence. Each token lies
    in exactly one piece. Repeated rows are packed as often as they stand there.
    Tasks pack on their own, so nothing is shuffled, and a task that runs again
    gives the same rows.
    """
    if length < INSIDE_STEP:
        raise ValueError(f"sequences of fewer than {INSIDE_STEP} tokens are not supported")
    rows = frame.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("start", "long").add("length", "long").add("ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, closing = byte_bpe(tokenizer), sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        keys: list = []  # of the documents held
        totals: list[int] = []
        parts: list[np.ndarray] = []
        cut_off = held = 0  # tokens of the first document that are packed; tokens held

        def pack(last: bool, kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence, cut_off, held
            ids = np.concatenate(parts)
            begins = np.cumsum([-cut_off, *totals])  # of the documents, in the held tokens
            cuts = _windows(ids, begins[1:], closing, length, last)
            starts = np.unique(np.concatenate([[0], cuts, np.maximum(begins[:-1], 0)]))
            starts = starts[starts < cuts[-1]]
            stops = np.append(starts[1:], cuts[-1])
            doc = np.searchsorted(begins, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right")
            data = ids.astype("<u4").tobytes()
            columns = [
                pa.array([keys[d] for d in doc], kind),
                pa.array(starts - begins[doc]),
                pa.array(stops - starts),
                pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
                pa.array(np.array(totals)[doc]),
                pa.array(sequence + window),
                pa.array(starts - np.concatenate([[0], cuts])[window]),
            ]
            sequence += len(cuts)
            first = int(np.searchsorted(begins, cuts[-1], "right")) - 1  # the first document with tokens left
            cut_off = int(cuts[-1] - begins[first]) if first < len(keys) else 0
            del keys[:first], totals[:first]
            parts[:] = [ids[cuts[-1] :]]
            held = len(parts[0])
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        kind = None
        for batch in batches:
            kind = batch.column("doc_id").type
            for key, content in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(token_ids(encoding, content), np.uint32(end_id))
                keys.append(key)
                totals.append(len(ids))
                parts.append(ids)
                held += len(ids)
                if held >= HELD:
                    yield pack(False, kind)
        if held:
            yield pack(True, kind)

    return rows.mapInArrow(run, schema)
