"""Approximate and sampled answers stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_dmy
from salesmart.functions.text import is_missing
from salesmart.operators import sketches as S
from salesmart.sources.exports import read_order_lines
from salesmart.sources.star import read_star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star(spark, f"{data_root}/sf0.01")


def test_distinct_orders_within_five_percent(star):
    fact = star.fact_sales.where(F.col("order_id").isNotNull())
    exact = {
        r["y"]: r["n"]
        for r in fact.groupBy(F.floor(F.col("order_date_key") / 10000).cast("int").alias("y"))
        .agg(F.count_distinct("order_id").alias("n"))
        .collect()
    }
    exact[None] = fact.select("order_id").distinct().count()
    got = {r["Year"]: r["orders_estimate"] for r in S.approx_distinct_orders(star.fact_sales).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_active_customers_within_five_percent(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/sf0.01")
    day, known = parse_dmy("order_date"), ~is_missing("customer_id")
    months = lines.where(known & day.isNotNull()).groupBy(F.year(day).alias("y"), F.month(day).alias("m"))
    exact = {(r["y"], r["m"]): r["n"] for r in months.agg(F.count_distinct("customer_id").alias("n")).collect()}
    found = S.approx_active_customers_by_month(lines).collect()
    got = {(r["Year"], r["Month"]): r["customers_estimate"] for r in found}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_have_rank_within_bound(star):
    rows = (
        star.fact_sales.join(star.dim_product, "product_key")
        .where(F.col("category").isNotNull())
        .select("category", "sales")
        .collect()
    )
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["category"], []).append(r["sales"])
    for r in S.approx_sales_quantiles(star.fact_sales, star.dim_product).collect():
        values = sorted(by_cat[r["Category"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_products_thresholds(star):
    fact = star.fact_sales.where(F.col("product_key").isNotNull())
    n = fact.count()
    exact = {r["product_key"]: r["c"] for r in fact.groupBy("product_key").agg(F.count("*").alias("c")).collect()}
    got = {r["product_key"]: r["est_rows"] for r in S.approx_frequent_products(star.fact_sales).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_sample_counts_per_region_within_bound(star):
    f = 0.01
    sample = S.stratified_sample_fact(star.fact_sales, f, seed=11)
    full = {r[0]: r[1] for r in star.fact_sales.groupBy("region_key").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("region_key").count().collect()}
    for key, n in full.items():
        k = kept.get(key, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.subtract(star.fact_sales).count() == 0
