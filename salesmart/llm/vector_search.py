"""Exact top-k search by inner product over whole-number vectors.

Vectors are dealt into shards by their id, and each shard builds one ball tree.
The queries stream past it. A query enters a node only if its bound, the highest
inner product that any vector in the ball can reach, is not below the query's
kth score so far; it visits the leaves left over in the order of their bounds.

An eighth of the shards is searched first. The kth scores found there go with
the queries to all other shards, which can then leave out most of their nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.stored import Scratch
from salesmart.session import materialize

#: Vectors in a leaf and in a shard, about, and queries whose bounds a task holds at once.
LEAF, SHARD, BLOCK = 64, 32768, 1024
#: One in so many shards is searched first.
FIRST = 8


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(math.inf)), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


class BallTree:
    """Vectors split at the median of their widest direction until leaves are small."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.arange(len(vectors))
        self.parents: list[int] = []
        self.leaves: list[tuple[int, int, int]] = []
        self.balls: list[tuple[np.ndarray, float]] = []
        todo = [(0, len(vectors), -1)]
        while todo:
            start, end, parent = todo.pop()
            part = vectors[order[start:end]]
            centre = part.mean(0)
            apart = part - centre
            distance = (apart**2).sum(1)
            node = len(self.parents)
            self.parents.append(parent)
            self.balls.append((centre, math.sqrt(distance.max())))
            if end - start <= LEAF:
                self.leaves.append((node, start, end))
                continue
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(part @ apart[distance.argmax()], half)]
            todo += [(start, start + half, node), (start + half, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]

    def leaf_bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Per query and leaf, a number that no inner product in the leaf exceeds.

        It is minus infinity where the leaf or a node above it can't reach ``least``.
        """
        length = np.sqrt((queries**2).sum(1))
        bounds = np.full((len(self.parents), len(queries)), -np.inf)
        for node, (parent, (centre, radius)) in enumerate(zip(self.parents, self.balls, strict=True)):
            entered = np.flatnonzero(bounds[parent] > -np.inf) if node else np.arange(len(queries))
            reach = queries[entered] @ centre + length[entered] * radius
            reach += 1e-9 * (np.abs(reach) + length[entered] * (radius + np.abs(centre).sum())) + 1  # for rounding
            bounds[node, entered] = np.where(reach >= least[entered], reach, -np.inf)
        return bounds[[node for node, _, _ in self.leaves]].T

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple]:
        """Per query its id and the ids and scores of its best ``k`` vectors that reach ``least``.

        Ties go to smaller ids; a query's own id doesn't count.
        """
        bounds = self.leaf_bounds(queries, least)
        for query_id, query, kth, bound in zip(query_ids, queries, least, bounds, strict=True):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            visit = np.argsort(-bound, kind="stable")[: np.count_nonzero(bound > -np.inf)]
            for at in range(0, len(visit), 8):
                leaves = [self.leaves[leaf] for leaf in visit[at : at + 8] if bound[leaf] >= kth]
                if not leaves:
                    break
                rows = np.concatenate([np.arange(start, end) for _, start, end in leaves])
                score = self.vectors[rows] @ query
                near = (score >= kth) & (self.ids[rows] != query_id)
                best_ids, best = np.concatenate([best_ids, self.ids[rows][near]]), np.concatenate([best, score[near]])
                if len(best) >= k:
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                    kth = max(kth, best[-1])
            yield query_id, best_ids, best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _search_shards(rows: DataFrame, width: int, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) from rows of shards: vectors have no ``least``, queries do."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, tree, held = None, None, []
        for batch in batches:
            for (number, asks), part in batch.groupby(["shard", "asks"]):
                if number != shard:
                    shard, tree, held = number, None, []
                ids, vectors = part["vec_id"].to_numpy(), _matrix(part["vector"], width)
                if not asks:
                    held.append((ids, vectors))
                    continue
                if held:
                    tree, held = BallTree(*map(np.concatenate, zip(*held, strict=True))), []
                for at in range(0, len(ids) if tree else 0, BLOCK):
                    some = slice(at, at + BLOCK)
                    found = list(tree.search(ids[some], vectors[some], part["least"].to_numpy()[some], k))
                    asked = np.repeat([q for q, _, _ in found], [len(near) for _, near, _ in found])
                    near, score = (np.concatenate([f[i] for f in found]) for i in (1, 2))
                    yield pd.DataFrame({"query_id": asked, "vec_id": near, "score": score.astype(np.int64)})

    return rows.mapInPandas(search, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): per query the ``k`` vectors of highest inner product.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers or
    null; null vectors take no part. Ranks begin at 1, ties go to the smaller
    id, and a query doesn't find its own id. Of rows that share an id, the
    greatest vector counts. A shorter vector counts as ending in zeros. Scores
    are exact up to 2^53.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    one_each = lambda frame: frame.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))
    vectors, queries = scratch.store(one_each(vectors)), scratch.store(one_each(queries))
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    shards = max(1, math.ceil(size["rows"] / SHARD))
    first = math.ceil(shards / FIRST)
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    found, known = None, queries.withColumn("least", F.lit(-math.inf))
    for start, end in ((0, first), (first, shards)):
        if start == end:
            continue
        rows = dealt.where(F.col("shard").between(start, end - 1)).withColumns({"asks": F.lit(False), "least": F.lit(None).cast("double")})
        asking = known.withColumns({"shard": F.explode(F.sequence(F.lit(start), F.lit(end - 1))), "asks": F.lit(True)})
        together = rows.unionByName(asking).repartition(end - start, "shard").sortWithinPartitions("shard", "asks")
        new = scratch.store(_search_shards(together, width=size["width"] or 0, k=k))
        found = new if found is None else found.unionByName(new)
        kth = _best(new, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("kth"))
        known = queries.join(kth, "vec_id", "left").select("vec_id", "vector", F.coalesce("kth", F.lit(-math.inf)).alias("least"))
    best = materialize(_best(found, k).select("query_id", "rank", "vec_id", "score"))
    scratch.remove()
    return best
