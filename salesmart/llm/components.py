"""Connected components of a graph that is too large for one machine.

Large-star and small-star steps alternate: each links nodes to the least node
in reach, until every component is a star around its least node. The number of
rounds grows with the logarithm of the longest path, and no step sees more
than one edge at a time beside the least neighbour of its node. The edges of a
node that has very many are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join
from salesmart.session import materialize

#: With so many edges at most, the least neighbours are sent to all tasks: some 20 MB.
FEW_EDGES = 400_000


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges``; the component is its least node.

    ``edges`` has two columns of whole numbers. Edges with a null, loops and
    repeated edges change nothing; nodes without an edge to another don't appear.
    """
    a, b = edges.columns
    edges = materialize(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = _state(edges)
    while state[0]:
        few = state[0] <= FEW_EDGES
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = skew_join(both.where("other > node"), least, "node", "node", "inner", null_safe=False, other_is_small=few)
        large = large.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = skew_join(large, least, "high", "high", "inner", null_safe=False, other_is_small=few)
        small = small.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(small.union(least).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
