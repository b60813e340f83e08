"""Joins that stay safe when one key holds a large share of the rows.

Two tools:

* ``broadcast_if_small`` broadcasts a side only after measuring it: at most
  ``max_rows`` rows and ``max_bytes`` of data, read through a ``limit`` so the
  check itself is bounded.
* ``skew_join`` joins a large side to another side on one key. It broadcasts
  the other side when it is small; otherwise it finds the hot keys of the large
  side in one bounded-memory pass (``freqItems``), spreads the rows of those
  keys over ``buckets`` salt values and copies the matching rows of the other
  side once per salt value. Cold keys join as usual. The salt is a hash of the
  row and its input partition, so it is the same when a task is re-run and
  copies of one row still spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import shuffle_partitions

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_HOT_SHARE = 0.01
_SALT = "_salt"


def measured_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """(rows, bytes) of ``df``, reading at most ``max_rows + 1`` rows."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            widths.append(F.lit(16))
    width = sum(widths[1:], widths[0]) if widths else F.lit(0)
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return int(row[0]), int(row[1] or 0)


def is_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` is measured to hold at most ``max_rows`` rows and ``max_bytes``."""
    rows, size = measured_size(df, max_rows)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame | None:
    """``df`` with a broadcast hint if it is measured to be small, else None."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else None


def hot_values(df: DataFrame, column: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of ``column`` that may hold at least ``share`` of the rows.

    Never misses such a value; may add a few that hold less. At most about
    ``1 / share`` values come back, whatever the size of ``df``.
    """
    row = df.select(column).stat.freqItems([column], support=share).first()
    return [v for v in (row[0] if row else []) if v is not None]


def _equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def skew_join(
    big: DataFrame,
    other: DataFrame,
    big_key: str,
    other_key: str,
    how: str = "left",
    *,
    null_safe: bool = True,
    hot_share: float = DEFAULT_HOT_SHARE,
    buckets: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    other_is_small: bool | None = None,
    hot_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``other`` on ``big[big_key] = other[other_key]``.

    ``how`` is ``inner`` or ``left``. Both key columns are kept when their
    names differ; with equal names only ``big``'s copy stays. A caller that
    has already measured ``other`` passes ``other_is_small`` to skip the check. Hot keys are looked for in
    ``hot_from``, if given: a frame with ``big_key`` that costs less to read than a
    ``big`` that is itself a join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how}")
    same_name = big_key == other_key
    right = other.withColumnRenamed(other_key, "_other_key") if same_name else other
    rkey = "_other_key" if same_name else other_key

    def cond(lhs: DataFrame, rhs: DataFrame) -> Column:
        return (
            _equal(lhs[big_key], rhs[rkey]) if null_safe else lhs[big_key] == rhs[rkey]
        )

    def finish(joined: DataFrame) -> DataFrame:
        return joined.drop("_other_key", _SALT) if same_name else joined.drop(_SALT)

    if other_is_small is None:
        small = broadcast_if_small(right, max_broadcast_rows, max_broadcast_bytes)
    else:
        small = F.broadcast(right) if other_is_small else None
    if small is not None:
        return finish(big.join(small, cond(big, small), how))

    hot = hot_values(big if hot_from is None else hot_from, big_key, hot_share)
    n = buckets or max(2, shuffle_partitions(big.sparkSession))
    big_hot = F.col(big_key).isin(hot) if hot else F.lit(False)
    other_hot = F.col(rkey).isin(hot) if hot else F.lit(False)
    if null_safe:
        # A null key matches other nulls, so all-null keys form one hot group.
        big_hot = big_hot | F.col(big_key).isNull()
        other_hot = other_hot | F.col(rkey).isNull()
    salted_big = big.withColumn(
        _SALT,
        F.when(
            big_hot,
            F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in big.columns]), F.lit(n)),
        ).otherwise(F.lit(0).cast("long")),
    )
    salted_other = right.withColumn(
        "_salts",
        F.when(other_hot, F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).otherwise(
            F.array(F.lit(0).cast("long"))
        ),
    ).select("*", F.explode("_salts").alias("_other_salt")).drop("_salts")
    joined = salted_big.join(
        salted_other,
        cond(salted_big, salted_other) & (salted_big[_SALT] == salted_other["_other_salt"]),
        how,
    )
    return finish(joined.drop("_other_salt"))


def skew_join_many(
    big: DataFrame,
    other: DataFrame,
    keys: Sequence[tuple[str, str]],
    how: str = "left",
    **kwargs,
) -> DataFrame:
    """``skew_join`` on several key pairs, packed into one key.

    Nulls match nulls. The key is a struct where ``other`` is broadcast; where
    both sides are dealt out, it is JSON text with nulls written out, because
    frequent keys are then compared with a list of values.
    """
    small = kwargs.pop("other_is_small", None)
    if small is None:
        limits = (kwargs.get("max_broadcast_rows", DEFAULT_BROADCAST_ROWS), kwargs.get("max_broadcast_bytes", DEFAULT_BROADCAST_BYTES))
        small = is_small(other, *limits)

    def packed(names: list[str]) -> Column:
        key = F.struct(*[F.col(name).alias(f"k{i}") for i, name in enumerate(names)])
        return key if small else F.to_json(key, {"ignoreNullFields": "false"})

    packed_big = big.withColumn("_jk", packed([a for a, _ in keys]))
    if kwargs.get("hot_from") is not None:
        kwargs["hot_from"] = kwargs["hot_from"].withColumn("_jk", packed([a for a, _ in keys]))
    packed_other = other.withColumn("_jk2", packed([b for _, b in keys]))
    joined = skew_join(packed_big, packed_other, "_jk", "_jk2", how, other_is_small=small, **kwargs)
    return joined.drop("_jk", "_jk2")
