"""Exact Jaccard join of documents on word n-grams, by set size.

Two documents link when their sets of n-grams (shingles) are similar enough.
Finding the links takes four steps.

1. A set with too many shingles that no other document has links with nothing.
   They are counted over all documents, on a fixed share of the hash values.
2. Of the rest, light sets are cut into subsets of about the same size by hash ranges, so
   many that two similar sets must share several. Equal subsets bring documents
   together as candidates; each set leaves out its most common ones, which
   passages shared by many documents give rise to.
3. Heavy sets, which would need thousands of subsets but are few, are brought
   together by size alone. Where heavy begins follows from the cost of both
   ways over the counted sizes.
4. Candidates of similar size are compared in blocks by scanning inverted lists of
   their shingles, which gives every link exactly.

Documents with equal sets are one node throughout, and a block passes on only
the edges that connect its documents, so groups of copies never grow into all
their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.stored import Scratch, if_small
from salesmart.llm.word_table import in_groups

#: A block holds about so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 500_000
#: Subsets beyond those needed, as a share: so many of its most common subsets a set leaves out.
SPARE = 0.5
#: Relative cost, in time and disk, of matching one subset and of shipping and scanning one shingle.
SUBSET_COST, SHINGLE_COST = 1.5, 0.5
#: The share of hash values on which shingles are counted, times the share in which similar sets may differ.
COUNTED = 1.6
#: Shingles, and documents, that a task works on at once.
HELD_SHINGLES, HELD_DOCUMENTS = 1_000_000, 60_000
#: Counted shingles in a range of hash values. Most documents occur in every range, so more ranges make more rows.
RANGE_SHINGLES = 4_000_000
#: Characters of texts whose words are held at once.
HELD_CHARS = 500_000
#: Inverted lists up to this length are scanned pair by pair, longer ones as matrix columns.
SHORT_LIST = 32
#: Pairs of documents from short lists that are held at once.
HELD_PAIRS = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingles of ``n`` words as 64-bit hashes.

    A-Z count as a-z; words end at space and U+0009 to U+000D. With fewer than
    ``n`` words the whole sequence is one shingle, without words there is none.
    """
    for group in in_groups((t or "" for t in texts), HELD_CHARS):
        split = [t.encode("utf-8", "replace").lower().split() for t in group]
        flat = [w for words in split for w in words]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, len(flat))
        total = np.full(len(flat), n, np.uint64)
        for k in range(n):
            total[: len(flat) - k or None] = _mix(total[: len(flat) - k or None] + hashes[k:]) if k < len(flat) else 0
        at = 0
        for words in split:
            size = len(words)
            if size >= n:
                yield np.unique(total[at : at + size - n + 1])
            else:
                whole = np.full(min(size, 1), size, np.uint64)
                for k in range(size):
                    whole = _mix(whole + hashes[at + k])
                yield whole
            at += size


class Sizes:
    """Classes of set sizes, and the hash ranges that cut the sets of a class into subsets.

    Similar sets lie in the same class or in neighbouring ones, so every set is
    cut by the ranges of its own class and of the next one.
    """

    def __init__(self, similar: int, of: int) -> None:
        """Sets are similar if ``of`` times their overlap is at least ``similar`` times their union."""
        self.similar, self.of = similar, of
        bounds = [1]
        while bounds[-1] < 2**40:
            bounds.append(bounds[-1] * of // similar + 1)
        self.bounds = np.array(bounds)

    def class_of(self, size: int) -> int:
        return int(np.searchsorted(self.bounds, size, "right")) - 1

    @lru_cache(maxsize=None)
    def ranges(self, number: int) -> tuple[np.ndarray, int]:
        """Where the hash ranges of a class begin, and how many subsets of a set must be looked at.

        Similar sets of at most ``top`` shingles differ in at most ``differ`` of
        them, so of ``differ + 1 + spare`` subsets they share ``spare + 1``. Each
        may then leave out ``spare`` subsets, if all sets leave out by one order.
        No range: similar sets are equal.
        """
        top = int(self.bounds[number + 1]) - 1
        differ = (self.of - self.similar) * 2 * top // (self.of + self.similar)
        if not differ:
            return np.zeros(0, np.uint64), 0
        parts = differ + 1 + math.ceil(SPARE * differ)
        return np.array([(i << 64) // parts for i in range(parts)], np.uint64), differ + 1


def subsets(shingles: np.ndarray, sizes: Sizes, heavy: int) -> np.ndarray:
    """One hash per subset of a set, by the ranges of its own class and of the next one.

    Classes from ``heavy`` on have none. The lowest 8 bits are those of the class.
    """
    out = []
    own = sizes.class_of(len(shingles))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(shingles), dtype=np.uint64)])
    for number in range(own, min(own + 2, heavy)):
        begins, _ = sizes.ranges(number)
        if len(begins):
            at = np.append(np.searchsorted(shingles, begins), len(shingles))
            place = np.arange(len(begins), dtype=np.uint64) + np.uint64(number << 40)
            out.append(_mix(_mix(sums[at[1:]] - sums[at[:-1]]) + place) & ~np.uint64(255) | np.uint64(number & 255))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def first_heavy_class(counts: dict[int, int], sizes: Sizes) -> int:
    """The class from which on comparing all sets of a size costs less than cutting them.

    ``counts`` has the number of sets by class.
    """
    heavy = max(counts, default=0) + 2
    while heavy > 1:
        number = heavy - 1
        size = int(sizes.bounds[number])
        sets = counts.get(number, 0) + counts.get(number - 1, 0)
        blocks = max(math.ceil(sets / BLOCK_DOCUMENTS), math.ceil(sets * size / BLOCK_SHINGLES))
        ranges = len(sizes.ranges(number)[0])
        if not ranges or blocks * size * SHINGLE_COST > ranges * SUBSET_COST:
            break
        heavy = number
    return heavy


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by scanning the inverted list of every shingle."""
    count = len(sets)
    shingle = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    begins = np.concatenate([[0], np.flatnonzero(np.diff(shingle)) + 1])
    length = np.diff(np.append(begins, len(shingle)))
    shared = np.zeros((count, count), np.float32)
    column = np.repeat(np.arange(len(begins)), length)
    short = (length > 1) & (length <= SHORT_LIST)
    if short.any():
        inside = short[column]
        own, col = owner[inside], column[inside]
        pairs: list[np.ndarray] = []
        last = int(length[short].max()) - 1
        for step in range(1, last + 1):
            same = col[step:] == col[:-step]
            pairs.append(own[:-step][same] * count + own[step:][same])
            if step == last or sum(map(len, pairs)) > HELD_PAIRS:
                shared += np.bincount(np.concatenate(pairs), minlength=count * count).reshape(count, count)
                pairs = []
        shared += np.triu(shared, 1).T
    long = np.flatnonzero(length > SHORT_LIST)
    for a in range(0, len(long), 4096):
        some = long[a : a + 4096]
        at = np.full(len(begins), -1)
        at[some] = np.arange(len(some))
        inside = at[column] >= 0
        matrix = np.zeros((count, len(some)), np.float32)
        matrix[owner[inside], at[column[inside]]] = 1
        shared += matrix @ matrix.T
    return shared


def links_within(ids: np.ndarray, sets: list[np.ndarray], similar: int, of: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect exactly the documents connected by links among these sets."""
    size = np.array([len(s) for s in sets], np.float64)
    linked = overlaps(sets) * float(similar + of) >= similar * (size[:, None] + size[None, :])
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key its least and its greatest owner."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if not len(first):
        return keys, owners, owners
    return keys[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of a batch one by one, so that not all are held as strings."""
    return (text.as_py() for text in batch.column("text"))


def name_sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per document the size of its set, and a name that only equal sets share."""
    for batch in batches:
        found = [(len(s), xxhash.xxh3_128_digest(s)) for s in shingle_sets(_texts(batch), words)]
        columns = [pa.array([size for size, _ in found], pa.int64()), pa.array([name for _, name in found], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "same"])


def cut_sets(batches: Iterable[pa.RecordBatch], words: int, sizes: Sizes, heavy: int) -> Iterator[pa.RecordBatch]:
    """Per node its set and the subsets of it, in batches of a bounded number of shingles."""
    for batch in batches:
        begin, held = 0, 0
        sets: list[bytes] = []
        parts: list[np.ndarray] = []
        for end, s in enumerate(shingle_sets(_texts(batch), words), 1):
            sets.append(s.tobytes())
            parts.append(subsets(s, sizes, heavy).view(np.int64) if len(s) else np.zeros(0, np.int64))
            held += len(s)
            if held > HELD_SHINGLES or end == batch.num_rows:
                ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
                cut = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))
                columns = [batch.column("node").slice(begin, end - begin), pa.array(sets, pa.binary()), cut]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingles", "subsets"])
                begin, held, sets, parts = end, 0, [], []


def deal_shingles(batches: Iterable[pa.RecordBatch], words: int, counted: int, split: int) -> Iterator[pa.RecordBatch]:
    """The shingles below ``counted`` by range of hash values, with the documents that have them.

    Every range gets the ids of its own documents only, and the place of each shingle's owner among them.
    """
    width = counted.bit_length() - split - 32
    sets: list[np.ndarray] = []
    ids: list[int] = []
    held = 0

    def flush() -> pa.RecordBatch:
        keys, low, high = _owners(np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets]))
        two = high > low
        keys, owners = np.concatenate([keys, keys[two]]), np.concatenate([low, high[two]])
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        bounds = np.searchsorted(keys, np.arange(1, 1 << split, dtype=np.uint64) << np.uint64(32))
        names = np.array(ids, np.int64)
        own = [np.unique(part, return_inverse=True) for part in np.split(owners, bounds)]
        columns = [
            [k.tobytes() for k in np.split(keys.astype(np.uint32), bounds)],
            [place.astype(np.uint16).tobytes() for _, place in own],
            [names[some].tobytes() for some, _ in own],
        ]
        columns = [pa.array(range(1 << split), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
        return pa.RecordBatch.from_arrays(columns, names=["part", "keys", "owners", "ids"])

    for batch in batches:
        for doc_id, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(_texts(batch), words), strict=True):
            # A new array: a slice would keep the whole set.
            sets.append(s[: np.searchsorted(s, np.uint64(counted))] >> np.uint64(width))
            ids.append(doc_id)
            held += len(sets[-1])
            if held > HELD_SHINGLES or len(sets) > HELD_DOCUMENTS:
                yield flush()
                sets, ids, held = [], [], 0
    if held:
        yield flush()


def count_alone(group: pd.DataFrame) -> pd.DataFrame:
    """Per document of a range its shingles that no other one has, counted in pieces of the range."""
    keys = [np.frombuffer(k, np.uint32) for k in group["keys"]]
    steps = sum(map(len, keys)) // HELD_SHINGLES + 1
    edges = (np.arange(1, steps, dtype=np.uint64) * np.uint64(2**32 // steps)).astype(np.uint32)
    bounds = [np.searchsorted(k, edges) for k in keys]  # every batch of keys is sorted
    keys = [np.split(k, at) for k, at in zip(keys, bounds)]
    owners = [np.split(np.frombuffer(o, np.uint16), at) for o, at in zip(group["owners"], bounds)]
    ids = [np.frombuffer(i, np.int64) for i in group["ids"]]
    found = []
    for step in range(steps):
        own = np.concatenate([names[o[step]] for names, o in zip(ids, owners)])
        _, low, high = _owners(np.concatenate([k[step] for k in keys]), own)
        node, alone = np.unique(low[low == high], return_counts=True)
        found.append(pd.DataFrame({"node": node, "alone": alone}))
    return pd.concat(found).groupby("node", as_index=False).sum()


def _shingles_alone(rows: DataFrame, words: int, counted: int, split: int) -> DataFrame:
    """Rows (node, alone): how many shingles below ``counted`` a document shares with no other one.

    Hash values are split into 2 to the ``split`` ranges, each counted by one task. At
    most two owners of a shingle leave a task, so common shingles cost no more than others.
    Of a shingle 32 bits are passed on; equal ones of different shingles
    only make them count as shared.
    """
    dealt = rows.where("doc_id is not null").mapInArrow(
        lambda batches: deal_shingles(batches, words, counted, split), "part int, keys binary, owners binary, ids binary"
    )
    found = dealt.groupBy("part").applyInPandas(count_alone, "node long, alone long")
    return found.groupBy("node").agg(F.sum("alone").alias("alone"))


def near_duplicates(
    frame: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, similar: int = 80, of: int = 100
) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for every row of ``frame``.

    Documents link if ``of`` times their shared shingles of ``words`` words is
    at least ``similar`` times those that either has; the component is the least
    id reachable by links. A null or empty text has no shingle and no link. Ids
    are whole numbers; rows that share an id count as linked.
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    sizes = Sizes(similar, of)
    rows = frame.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counted = min(2**64 - 1, int(COUNTED * (of - similar) / of * 2**64))

    named_sets = scratch.store(rows.mapInArrow(lambda batches: name_sets(batches, words), "doc_id long, n_shingles long, same binary"))
    filled = named_sets.where("n_shingles > 0")
    first = filled.groupBy("same").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
    first = scratch.store(first)

    # Sets that may link at all: few of their shingles are theirs alone.
    total = filled.agg(F.sum("n_shingles")).first()[0] or 0
    alone = _shingles_alone(rows, words, counted, max(3, (total * counted // 2**64 // RANGE_SHINGLES).bit_length()))
    may_link = F.coalesce("alone", F.lit(0)) * of <= F.col("size") * (of - similar)
    nodes = scratch.store(first.join(alone, "node", "left").where(may_link).select("node", "size"))

    own = F.size(F.filter(F.array(*[F.lit(int(b)) for b in sizes.bounds]), lambda b: b <= F.col("size"))) - 1
    counts = {r["number"]: r["count"] for r in nodes.groupBy(own.alias("number")).count().collect()}
    heavy = first_heavy_class(counts, sizes)

    texts = rows.join(if_small(nodes), rows["doc_id"] == nodes["node"]).select("node", "text")
    cut = texts.mapInArrow(lambda batches: cut_sets(batches, words, sizes, heavy), "node long, shingles binary, subsets array<long>")
    sets = scratch.store(cut)

    # Candidates: sets that share one of their rarest subsets, and heavy sets of neighbouring sizes.
    # Subsets that no other set has come first in that order, so only their number counts.
    beyond = [len(begins) - needed for begins, needed in map(sizes.ranges, range(heavy))]
    shared = sets.select("node", F.explode("subsets").alias("subset"))
    shared = shared.withColumn("held", F.expr("count(*) over (partition by subset)")).where("held > 1")
    shared = shared.withColumn("number", F.col("subset").bitwiseAND(F.lit(255)).cast("int"))
    common = F.expr("row_number() over (partition by node, number order by held desc, subset desc)")
    shared = shared.withColumn("common", common).where(F.col("common") > F.get(F.array(*map(F.lit, beyond)), F.col("number")))
    hub = F.expr("first(node) over (partition by subset order by node)")
    together = connected_components(shared.select("node", hub.alias("hub")).where("node <> hub"))
    classes = nodes.select("node", "size", F.explode(F.array(own, own + 1)).alias("number"))
    lists = classes.where(F.col("number") >= heavy).withColumn("component", F.lit(-1).cast("long"))
    members = scratch.store(classes.where(F.col("number") < heavy).join(together, "node").unionByName(lists))

    # Groups are compared in blocks; every two blocks of a group meet once.
    blocks = members.groupBy("number", "component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"),
        F.count("*").alias("documents"),
    )
    members = members.join(blocks.where("documents > 1"), ["number", "component"])
    g = members.select("node", "number", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    )
    places = g.withColumn("other", F.explode(others)).select(
        "node", "number", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    meeting = sets.select("node", "shingles").join(if_small(scratch.store(places)), "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = links_within(group["node"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]], similar, of)
        return pd.DataFrame({"a": a, "b": b})

    links = meeting.groupBy("number", "component", "low", "high").applyInPandas(compare, "a long, b long")
    linked = connected_components(links)

    # A node's component can be less than the node; equal sets share it.
    named = first.join(linked, "node", "left").select("same", F.coalesce("component", "node").alias("component_id"))
    result = named_sets.select("doc_id", "n_shingles", "same").where("n_shingles > 0").join(named, "same")
    result = result.select("doc_id", "n_shingles", "component_id").union(
        named_sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )
    result = result.checkpoint()
    scratch.remove()
    return result


def keep_one_of_each(frame: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``frame`` without near duplicates: the least id of each component stays."""
    found = near_duplicates(frame, doc_id, text)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return frame.join(if_small(copies), doc_id, "left_anti").select(frame.columns)
