"""Merkle tree over the rows of a dataset, with proofs that survive any size.

Each row is a leaf. Within a group, ordered leaves are hashed in runs of
eight until one node, the group's root, is left; the groups' roots are hashed
likewise into the root of the dataset. Comparing roots tells whether two copies
are equal; a leaf with the nodes beside its way up proves that a row belongs.

A node's hash takes in its children one after another, so a copy of the hash
state is kept before each child. To see what a changed child does to its node,
hashing is taken up from the copy with the new child and those to its right;
what stands to its left is never hashed again.

Leaves are dealt in blocks of 4096 neighbours, each a subtree of its own.
What lies above the blocks is again such a tree, with one node per block, so no
task holds more than one block and the way above it, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import Scratch, if_small
from salesmart.operators.keys import number_in_order

#: Children of a node, levels of a block, and therefore the nodes it starts from.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
#: Hexadecimal characters of a digest.
WIDTH = 64

#: The way from a node to the top: at each level the digests to its left and to its right.
WAY = "array<struct<left: string, right: string>>"
#: Bytes of a way at most: 20 levels, which suffice for 10^18 rows.
WAY_BYTES = 20 * FAN * WIDTH


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 length, a colon and itself, or ``-`` if null.

    The lengths keep different rows from giving the same text.
    """
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Subtree:
    """The levels above one block's nodes, with the hash state before each child."""

    def __init__(self, nodes: list[str], whole: bool) -> None:
        """``whole``: the block is a group of its own, so its tree ends where one node is left."""
        self.levels: list[tuple[list[str], list]] = []
        while (len(nodes) > 1) if whole else (len(self.levels) < LEVELS):
            states, parents = [], []
            for i in range(0, len(nodes), FAN):
                state = hashlib.sha256()
                for child in nodes[i : i + FAN]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]

    def beside(self, at: int) -> Iterator[tuple[str, str, object]]:
        """Per level above node ``at``: the digests to the left, those to the right, and the state before it."""
        for nodes, states in self.levels:
            run = at - at % FAN
            yield "".join(nodes[run:at]), "".join(nodes[at + 1 : run + FAN]), states[at]
            at //= FAN


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Rows (tree, position, size, item) as one row per block of neighbours, items in order."""
    items = F.sort_array(F.collect_list(F.struct("position", "item")))
    block = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.first("size").alias("size"), items.alias("items"))
    return block.select("tree", "block", "size", F.col("items.item").alias("items"))


def _ways(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """For nodes (tree, position, size, item = digest): rows (tree, position, top, way)."""
    blocks = _with_ways_above(scratch, _in_blocks(nodes), lambda item: item)

    def climb(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                tree = Subtree(list(b.items), b.size <= BLOCK)
                above = [dict(s) if isinstance(s, dict) else s.asDict() for s in b.way]
                ways = [[{"left": left, "right": right} for left, right, _ in tree.beside(i)] + above for i in range(len(b.items))]
                places = range(b.block * BLOCK, b.block * BLOCK + len(ways))
                yield pd.DataFrame({"tree": b.tree, "position": places, "top": b.top or tree.top, "way": ways})

    return scratch.store(blocks.mapInPandas(climb, f"tree long, position long, top string, way {WAY}"))


def _with_ways_above(scratch: Scratch, blocks: DataFrame, digest) -> DataFrame:
    """Blocks with the top of their tree and the way from the block to it; both are empty for a lone block."""
    blocks = scratch.store(blocks)
    parts = blocks.where(F.col("size") > BLOCK)
    nothing = {"top": F.lit(None).cast("string"), "way": F.array().cast(WAY)}
    if parts.isEmpty():
        return blocks.withColumns(nothing)

    @F.pandas_udf("string")
    def top_of(items: pd.Series) -> pd.Series:
        return items.map(lambda block: Subtree(list(block), whole=False).top)

    above = parts.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), top_of(F.transform("items", digest)).alias("item")
    )
    ways = if_small(_ways(scratch, scratch.store(above)), WAY_BYTES).withColumnRenamed("position", "block")
    return parts.join(ways, ["tree", "block"]).unionByName(blocks.where(F.col("size") <= BLOCK).withColumns(nothing))


def prove_rows(
    frame: DataFrame, leaf: Column, changed: Column | None = None, row_id: str = "doc_id", group: str = "lang"
) -> DataFrame:
    """The tree of a dataset, with one row per row of ``frame``.

    ``leaf`` is the digest of a row (see ``leaf_digest``), ``changed`` that of
    the row as found elsewhere, if it may differ. Groups are ordered by value,
    null first, and rows within them by ``row_id``, null first; rows that share
    an id are ordered by their digests. An empty frame gives no rows.

    Columns: ``row_id``, ``leaf``, ``subroot`` (root of the group), ``root``,
    ``proof_sha256`` (digest of all nodes beside the row's way to the root, from
    below, left to right) and ``folded_root`` (the root that follows from
    ``changed`` and those nodes: equal to ``root`` if nothing changed).
    """
    scratch = Scratch(frame.sparkSession, "merkle")
    changed = leaf if changed is None else changed
    rows = frame.select(F.col(group).alias("group"), F.col(row_id).alias("id"), leaf.alias("leaf"), changed.alias("changed"))
    rows = number_in_order(rows, ["group", "id", "leaf", "changed"], "number", 0)

    # A group is named by the number of its first row, which also orders the groups.
    groups = scratch.store(rows.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")))
    item = F.struct("id", "leaf", "changed").alias("item")
    known = if_small(groups.select("tree", "size", F.struct("group").alias("named")))
    placed = rows.join(known, F.struct("group") == F.col("named"))
    blocks = _in_blocks(placed.select("tree", (F.col("number") - F.col("tree")).alias("position"), "size", item))
    blocks = scratch.store(_with_ways_above(scratch, blocks, lambda i: i["leaf"]))

    @F.pandas_udf("string")
    def lone_top(items: pd.Series) -> pd.Series:
        return items.map(lambda block: Subtree(list(block), whole=True).top)

    lone = F.when(F.col("top").isNull(), lone_top(F.col("items.leaf"))).otherwise(F.col("top"))
    subroots = scratch.store(blocks.where("block = 0").select("tree", lone.alias("item")))
    ordered = number_in_order(subroots, ["tree"], "position", 0)
    to_root = _ways(scratch, ordered.select(F.lit(0).cast("long").alias("tree"), "position", F.lit(subroots.count()).alias("size"), "item"))
    to_root = ordered.join(to_root.drop("tree"), "position").select("tree", F.col("item").alias("subroot"), F.col("top").alias("root"), F.col("way").alias("last"))
    blocks = blocks.join(if_small(scratch.store(to_root), WAY_BYTES), "tree").withColumn("way", F.concat("way", "last"))

    id_type = frame.schema[row_id].dataType.simpleString()
    columns = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                tree = Subtree([i["leaf"] for i in b.items], b.size <= BLOCK)
                above = [(s["left"], s["right"], hashlib.sha256(s["left"].encode())) for s in b.way]
                found = []
                for at, row in enumerate(b.items):
                    proof, node = hashlib.sha256(), row["changed"]
                    for left, right, state in (*tree.beside(at), *above):
                        proof.update((left + right).encode())
                        resumed = state.copy()
                        resumed.update((node + right).encode())
                        node = resumed.hexdigest()
                    found.append((row["id"], row["leaf"], b.subroot, b.root, proof.hexdigest(), node))
                yield pd.DataFrame(found, columns=columns)

    found = blocks.select("size", "items", "way", "subroot", "root").mapInPandas(
        fold, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return found.withColumnRenamed("id", row_id)
