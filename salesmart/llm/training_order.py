"""Training order on disk: every sequence at a global slot, in shards of fixed stride.

A keyed Feistel network permutes the numbers of all sequences. It works on a
power of four; a number that lands beyond the last sequence is sent through
again until it lands within (cycle-walking), which keeps it a permutation. Slot
``s`` then lies in shard ``s // stride`` at row ``s % stride``, so a reader can
go on from any slot without an index, and any shard can be written again alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_tokens import byte_bpe, token_ids
from salesmart.llm.stored import Scratch

ROUNDS = 4


def slot_of(number: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of sequence numbers below ``count``: a permutation that ``key`` chooses."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    slot = number.astype(np.uint64)
    walking = np.ones(len(slot), bool)
    while walking.any():
        left, right = slot[walking] >> shift, slot[walking] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 4 + turn) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slot[walking] = left << shift | right
        walking = slot >= count
    return slot.astype(np.int64)


def fixed_sequences(frame: DataFrame, text: str = "text", length: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Rows (part, place, tokens): the token stream of each task, cut every ``length`` tokens.

    A text is its token ids and ``end_id``; a null text is that id alone.
    Tokens are little-endian unsigned 16-bit numbers if the vocabulary allows,
    else 32-bit; the last sequence of a task may be shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(tokenizer)
        kind = "<u2" if encoding.n_vocab <= 2**16 else "<u4"
        part, place, rest = TaskContext.get().partitionId(), 0, np.zeros(0, kind)

        def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal place
            places = range(place, place + len(parts))
            place += len(parts)
            columns = [pa.array([part] * len(parts), pa.int32()), pa.array(places, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "place", "tokens"])

        for batch in batches:
            for one in range(0, len(batch), 256):
                texts = batch.column(0).slice(one, 256).to_pylist()
                stream = np.concatenate([rest, *[np.append(token_ids(encoding, t), end_id).astype(kind) for t in texts]])
                whole = len(stream) // length * length
                rest = stream[whole:]
                if whole:
                    yield rows(list(stream[:whole].reshape(-1, length)))
        if len(rest):
            yield rows([rest])

    return frame.select(text).mapInArrow(run, "part int, place long, tokens binary")


def write_in_order(sequences: DataFrame, path: str, key: int, stride: int = 4096) -> int:
    """Write sequences (part, place, tokens) to ``path`` in training order; returns their number.

    Places count from 0 in each part. One task writes each shard, a folder
    ``shards/shard=n`` with the rows of ``stride`` slots in order. What readers
    must know is written last, to ``order``: a path without it is unfinished.
    """
    spark = sequences.sparkSession
    scratch = Scratch(spark, "sequences")
    stored = scratch.store(sequences)
    before, total = {}, 0
    for part, count in sorted(stored.groupBy("part").count().collect()):
        before[part], total = total, total + count

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([before[p] for p in batch.column("part").to_pylist()], np.int64)
            slots = slot_of(first + batch.column("place").to_numpy(), total, key)
            columns = [pa.array(slots // stride), pa.array(slots), batch.column("tokens")]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "slot", "tokens"])

    placed = stored.mapInArrow(place, "shard long, slot long, tokens binary")
    shards = max(1, -(-total // stride))
    by_shard = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
    by_shard.write.partitionBy("shard").parquet(f"{path}/shards")
    scratch.remove()
    order = spark.range(1).select(F.lit(total).cast("long").alias("sequences"), F.lit(stride).alias("stride"), F.lit(key).cast("long").alias("key"))
    order.coalesce(1).write.parquet(f"{path}/order")
    return total


def read_from(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """Sequences (slot, shard, tokens) from a slot on, as one frame; earlier shards aren't read.

    Tasks take up shards in any order; ``shards_from`` keeps to that of the slots.
    """
    stride = spark.read.parquet(f"{path}/order").first()["stride"]
    rows: Column = (F.col("shard") >= slot // stride) & (F.col("slot") >= slot)
    stored = spark.read.schema("slot long, tokens binary, shard long").parquet(f"{path}/shards")
    return stored.where(rows).select("slot", "shard", "tokens")


def shards_from(spark: SparkSession, path: str, slot: int = 0) -> Iterator[DataFrame]:
    """One frame (slot, tokens) per shard, from the one that holds ``slot`` on, each in the order of slots.

    A training run that stopped goes on with the slot after its last one. No
    frame holds more rows than the stride.
    """
    order = spark.read.parquet(f"{path}/order").first()
    for shard in range(slot // order["stride"], -(-order["sequences"] // order["stride"])):
        rows = spark.read.schema("slot long, tokens binary").parquet(f"{path}/shards/shard={shard}")
        yield rows.where(F.col("slot") >= slot).coalesce(1).sortWithinPartitions("slot")
