"""Retention, product pairs, forecasts and repair on small stars made up for the tests."""

from __future__ import annotations
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.model import Star, calendar_between
from salesmart.plans import dashboard as D
from salesmart.plans.repair import repair_star
from salesmart.sources.star import canonical

FACT = (
    "order_id string, order_date_key bigint, ship_date_key bigint, customer_key bigint, "
    "product_key bigint, shipping_key bigint, region_key bigint, sales decimal(10,2)"
)


def calendar(spark, first: date, last: date):
    return canonical(calendar_between(spark.createDataFrame([(first, last)], "lo date, hi date")))


@pytest.fixture(scope="module")
def dirty_star(spark):
    """A repeated member in another case, a missing day, a repeated sale and unknown keys."""
    days = calendar(spark, date(2020, 1, 1), date(2020, 1, 5)).where(F.col("day") != 3)
    sale = ("o1", 20200101, 20200107, 1, 1, 1, 1, Decimal("5.00"))
    unknown = ("o2", 20200102, None, 9, 8, 1, None, Decimal("7.00"))
    return Star(
        dim_customer=spark.createDataFrame(
            [(1, "C-1", "robin vale", "Consumer"), (1, "C-1", "Robin Vale", "Consumer"), (1, "C-1", "Robin Vale", "Consumer")],
            "customer_key bigint, customer_id string, customer_name string, segment string",
        ),
        dim_product=spark.createDataFrame(
            [(1, "P-1", "Office", "Paper", None)],
            "product_key bigint, product_id string, category string, sub_category string, product_name string",
        ),
        dim_shipping=spark.createDataFrame([(1, "Standard")], "shipping_key bigint, ship_mode string"),
        dim_region=spark.createDataFrame(
            [(1, "US", "Austin", "Texas", None, "Central")],
            "region_key bigint, country string, city string, state string, postal_code string, region string",
        ),
        dim_date=days,
        fact_sales=spark.createDataFrame([sale, sale, sale, unknown], FACT),
    )


def test_repair_keeps_sales_and_clears_unknown_keys(spark, dirty_star, scratch):
    changes = {r[0]: tuple(r)[1:] for r in repair_star(spark, dirty_star, scratch).collect()}
    assert changes["dim_customer"] == (3, 2, 0, 0, 1)
    assert changes["dim_date"] == (4, 0, 3, 0, 7)
    assert changes["fact_sales"] == (4, 2, 0, 2, 2)
    assert spark.read.parquet(f"{scratch}/dim_customer").first()["customer_name"] == "Robin Vale"
    fact = {r["order_id"]: r for r in spark.read.parquet(f"{scratch}/fact_sales").collect()}
    assert fact["o2"]["customer_key"] is None and fact["o2"]["sales"] == Decimal("7.00")
    kept = spark.read.parquet(f"{scratch}/fact_sales_cleared_keys").first()
    assert (kept["cleared_customer_key"], kept["cleared_product_key"]) == (9, 8)


def test_dashboard_has_each_report_and_label_once(dirty_star):
    rows = [tuple(r) for r in D.dashboard_figures(dirty_star).collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    assert ("kpi_overview", "total_sales", 22.0) in rows and ("sales_by_year", "2020", 22.0) in rows
