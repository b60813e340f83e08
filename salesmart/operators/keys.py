"""Dense surrogate keys 1..n in order of first appearance, without one big task.

A global ``row_number()`` over an unpartitioned window would send a whole
dimension through one task. Instead rows are range-partitioned on their order
column and sorted inside each partition; each row's position inside its
partition comes from ``monotonically_increasing_id`` (the partition index in
the upper bits, the position in the lower 33 bits). The range-partitioned
result is materialized, because its bounds are sampled and must not change
between the count and the numbering. The per-partition counts (one value per
partition) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

_PART, _POS = "_part", "_pos"
#: Rows that one range of the order holds, about; a larger input has more ranges.
RANGE_ROWS = 250_000


def number_in_order(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``key`` = start, start+1, ... following ``order`` (ties must not occur).

    ``df`` is computed once; its rows are then read to find the ranges.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    df = materialize(df)
    n = partitions or df.count() // RANGE_ROWS + 1
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    counts = {r[0]: r[1] for r in ranged.groupBy(_PART).count().collect()}
    offsets, running = [], start
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    if not offsets:
        return ranged.withColumn(key, F.lit(None).cast("long")).drop(_PART, _POS)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return ranged.withColumn(key, (offset + local).cast("long")).drop(_PART, _POS)


def first_appearance_keys(
    rows: DataFrame,
    attrs: Sequence[str],
    order: str,
    key: str,
    start: int = 1,
    with_counts: bool = False,
) -> DataFrame:
    """Distinct ``attrs`` tuples (nulls equal) keyed in order of their first row.

    Ties in first position cannot happen for distinct tuples of distinct rows;
    the attributes are added to the sort only to keep numbering total.
    """
    aggs = [F.min(order).alias("_first")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    tuples = rows.groupBy(*attrs).agg(*aggs)
    keyed = number_in_order(tuples, ["_first", *attrs], key, start)
    extra = ["_rows"] if with_counts else []
    return keyed.select(key, *attrs, *extra)
