"""Paths that small inputs never take on their own: salted joins, many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.joins import hot_values, skew_join, skew_join_many
from salesmart.operators.keys import first_appearance_keys, number_in_order


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_salted_join_equals_plain_join_with_hot_and_null_keys(spark):
    # Made-up rows: key "hot" holds most of the big side, null keys match
    # each other, and the other side repeats one key to fan out.
    big = spark.createDataFrame(
        [("hot", i) for i in range(400)] + [("a", 1), ("b", 2), (None, 3), (None, 4), ("zz", 5)],
        "k string, v int",
    )
    other = spark.createDataFrame(
        [("hot", "H1"), ("hot", "H2"), ("a", "A"), (None, "N"), ("c", "C")], "k2 string, w string"
    )
    assert "hot" in hot_values(big, "k", 0.1)
    for how in ("inner", "left"):
        salted = skew_join(big, other, "k", "k2", how, max_broadcast_rows=0, buckets=7)
        plain = big.join(other, big["k"].eqNullSafe(other["k2"]), how)
        assert _rows(salted.select("k", "v", "w")) == _rows(plain.select("k", "v", "w"))
    strict = skew_join(big, other, "k", "k2", "inner", null_safe=False, max_broadcast_rows=0)
    assert strict.where(F.col("k").isNull()).count() == 0


def test_dense_numbering_ignores_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("o"))
    few = number_in_order(df.repartition(1), ["o"], "key", partitions=1)
    many = number_in_order(df.repartition(13), ["o"], "key", partitions=9)
    a = sorted((r["o"], r["key"]) for r in few.collect())
    b = sorted((r["o"], r["key"]) for r in many.collect())
    assert a == b and [k for _, k in a] == list(range(1, 5001))


def test_first_appearance_keys_are_dense_and_ordered(spark):
    rows = [("x", 3), ("y", 1), ("x", 0), ("z", 2), ("y", 5), (None, 4)]
    df = spark.createDataFrame(rows * 3, "a string, o int").repartition(5)
    keyed = first_appearance_keys(df, ["a"], "o", "k").orderBy("k").collect()
    assert [(r["k"], r["a"]) for r in keyed] == [(1, "x"), (2, "y"), (3, "z"), (4, None)]


def test_join_on_several_columns_is_the_same_without_broadcast(spark):
    # Made-up rows: one hot pair, pairs with nulls, and text that looks like a null.
    rows = [("hot", "x", i) for i in range(300)] + [("a", None, 1), (None, None, 2), ("null", None, 3), ("zz", "q", 4)]
    big = spark.createDataFrame(rows, "a string, b string, v int")
    other = spark.createDataFrame(
        [("hot", "x", "H"), ("hot", "x", "I"), ("a", None, "A"), (None, None, "N"), ("c", "d", "C")], "c string, d string, w string"
    )
    for how in ("inner", "left"):
        dealt = skew_join_many(big, other, [("a", "c"), ("b", "d")], how, max_broadcast_rows=0, buckets=5)
        sent = skew_join_many(big, other, [("a", "c"), ("b", "d")], how)
        plain = big.join(other, big["a"].eqNullSafe(other["c"]) & big["b"].eqNullSafe(other["d"]), how)
        assert _rows(dealt) == _rows(sent) == _rows(plain)
