"""Approximate answers in bounded memory, and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
states, so a hot group never needs its values in one place. Frequent products
come from the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_dmy
from salesmart.functions.text import is_missing
from salesmart.operators.joins import skew_join

# Relative standard deviation of the HyperLogLog++ estimates; five times this
# stays well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch for each key that may be reported.
COUNTERS_PER_KEY = 100


def approx_distinct_orders(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders per order year, plus one all-years row (Year null)."""
    rows = fact.where(F.col("order_id").isNotNull()).select(
        F.floor(F.col("order_date_key") / 10000).cast("int").alias("Year"), "order_id"
    )
    return rows.rollup("Year").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("orders_estimate"),
        F.grouping("Year").alias("_all"),
    ).select("Year", "orders_estimate").orderBy(F.col("Year").asc_nulls_last())


def approx_active_customers_by_month(lines: DataFrame) -> DataFrame:
    """Estimated distinct customers per order month of the raw lines."""
    od = parse_dmy("order_date")
    rows = lines.where(~is_missing("customer_id")).select(
        F.year(od).alias("Year"), F.month(od).alias("Month"), "customer_id"
    ).where(F.col("Year").isNotNull())
    return (
        rows.groupBy("Year", "Month")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD)
            .cast("double")
            .alias("customers_estimate")
        )
        .select(F.col("Year").cast("int"), F.col("Month").cast("int"), "customers_estimate")
        .orderBy("Year", "Month")
    )


def approx_sales_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    cats = products.where(F.col("category").isNotNull()).select(
        F.col("product_key").alias("_pk"), "category"
    )
    rows = skew_join(
        fact.where(F.col("product_key").isNotNull()).select("product_key", "sales"),
        cats,
        "product_key",
        "_pk",
        "inner",
        null_safe=False,
    )
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.col("category").alias("Category"))
        .agg(q.alias("_q"))
        .select(
            "Category",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
        .orderBy("Category")
    )


def approx_frequent_products(
    fact: DataFrame, must_share: float = 0.01, never_below: float = 0.005
) -> DataFrame:
    """Product keys on at least ``must_share`` of fact rows, none below ``never_below``.

    One aggregation counts the rows and keeps the counters of the most frequent
    products; keys are kept from the midpoint of both shares up.
    """
    most = math.ceil(1 / never_below)
    counted = fact.where(F.col("product_key").isNotNull()).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(product_key, {most}, {COUNTERS_PER_KEY * most})").alias("_top"),
    )
    threshold = (must_share + never_below) / 2
    return (
        counted.select("_rows", F.inline("_top"))
        .where(F.col("count") >= threshold * F.col("_rows"))
        .select(F.col("item").cast("bigint").alias("product_key"), F.col("count").cast("double").alias("est_rows"))
    )


def stratified_sample_fact(fact: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of fact rows, each kept independently (so within every region key)."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    return fact.sample(withReplacement=False, fraction=fraction, seed=seed)
