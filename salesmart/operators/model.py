"""Dimensional model: four attribute dimensions, the calendar and the sales fact.

All builders take the cleaned flat table with its input-order column (see
``clean.load_and_clean_ordered``), which is stored, so each reads its own
columns of it.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.functions.money import cents
from salesmart.operators.joins import is_small, skew_join, skew_join_many
from salesmart.operators.keys import first_appearance_keys
from salesmart.schema import (
    CUSTOMER_ATTRS,
    MONEY_SUM,
    PRODUCT_ATTRS,
    REGION_ATTRS,
    SHIPPING_ATTRS,
    STAR_TABLES,
    star_schema,
)
from salesmart.session import in_parallel
from salesmart.sources.exports import ORDER


#: Columns that tell which export line a fact row came from.
LINEAGE = ("Source_File", "Line_No")


def conform(df: DataFrame, table: str, more: tuple[str, ...] = ()) -> DataFrame:
    """Select ``table``'s declared columns in order, cast to the declared types, and then ``more``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in star_schema(table)], *more)


def _dimension(clean: DataFrame, attrs, key: str, table: str) -> DataFrame:
    keyed = first_appearance_keys(clean, list(attrs), ORDER, key)
    return conform(keyed, table)


def dim_customer(clean: DataFrame) -> DataFrame:
    """Distinct (Customer_ID, Customer_Name, Segment) keyed 1..n by first appearance."""
    return _dimension(clean, CUSTOMER_ATTRS, "CustomerKey", "dim_customer")


def dim_product(clean: DataFrame) -> DataFrame:
    """Distinct (Product_ID, Category, Sub_Category, Product_Name) keyed by first appearance."""
    return _dimension(clean, PRODUCT_ATTRS, "ProductKey", "dim_product")


def dim_shipping(clean: DataFrame) -> DataFrame:
    """Distinct Ship_Mode texts keyed by first appearance."""
    return _dimension(clean, SHIPPING_ATTRS, "ShippingKey", "dim_shipping")


def dim_region(clean: DataFrame) -> DataFrame:
    """Distinct places (country, city, state, postal code, region) keyed by first appearance."""
    return _dimension(clean, REGION_ATTRS, "RegionKey", "dim_region")


def calendar_days(days: DataFrame, column: str = "Date") -> DataFrame:
    """Calendar attributes of a column of dates, in warehouse layout."""
    d = F.col(column)
    return days.select(
        date_key(d).alias("DateKey"),
        d.alias("Date"),
        F.dayofmonth(d).alias("Day"),
        F.month(d).alias("Month"),
        F.quarter(d).alias("Quarter"),
        F.year(d).alias("Year"),
        F.date_format(d, "MMMM").alias("Month_Name"),
        F.date_format(d, "EEEE").alias("Day_Of_Week"),
        F.dayofyear(d).alias("Day_Of_Year"),
        (F.weekday(d) >= 5).alias("Is_Weekend"),
    )


def calendar_between(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day from ``lo`` to ``hi`` inclusive of a one-row bounds frame; empty if null."""
    days = bounds.select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("Date")
    )
    return conform(calendar_days(days), "dim_date")


def dim_date(clean: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest order or ship date."""
    bounds = clean.agg(
        F.least(F.min("Order_Date"), F.min("Ship_Date")).alias("lo"),
        F.greatest(F.max("Order_Date"), F.max("Ship_Date")).alias("hi"),
    )
    return calendar_between(bounds)


def dimension_sizes(
    customers: DataFrame, products: DataFrame, shipping: DataFrame, regions: DataFrame
) -> dict[str, bool]:
    """Whether each dimension is small enough to broadcast, measured once."""
    flags = in_parallel(
        lambda: is_small(customers),
        lambda: is_small(products),
        lambda: is_small(shipping),
        lambda: is_small(regions),
    )
    return dict(zip(("customers", "products", "shipping", "regions"), flags))


def with_places(
    keyed: DataFrame,
    shipping: DataFrame,
    regions: DataFrame,
    small: dict[str, bool] | None = None,
    origin: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows of lines that have their customer and product keys: adds all other keys and the amount."""
    return sales_rows(with_place_keys(keyed, shipping, regions, small), origin)


def with_place_keys(
    lines: DataFrame, shipping: DataFrame, regions: DataFrame, small: dict[str, bool] | None = None
) -> DataFrame:
    """Lines with the keys of their ship mode and place.

    ``small`` says which dimensions may be broadcast; those not named are measured.
    """
    small = small or {}
    with_shipping = skew_join(
        lines,
        shipping.select("ShippingKey", "Ship_Mode"),
        "Ship_Mode",
        "Ship_Mode",
        other_is_small=small.get("shipping"),
    )
    return skew_join_many(
        with_shipping,
        regions.select("RegionKey", *[F.col(c).alias(f"_r_{c}") for c in REGION_ATTRS]),
        [(c, f"_r_{c}") for c in REGION_ATTRS],
        other_is_small=small.get("regions"),
    )


def sales_rows(keyed: DataFrame, origin: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of lines that have the keys of all four attribute dimensions."""
    fact = keyed.select(
        "Order_ID",
        date_key("Order_Date").alias("OrderDateKey"),
        date_key("Ship_Date").alias("ShipDateKey"),
        "CustomerKey",
        "ProductKey",
        "ShippingKey",
        "RegionKey",
        cents("Sales").alias("Sales"),
        *origin,
    )
    return conform(fact, "fact_sales", origin)


def fact_sales(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    shipping: DataFrame,
    regions: DataFrame,
    match_on: str = "id",
    how: str = "left",
    small: dict[str, bool] | None = None,
    lineage: bool = False,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """Sales fact: one row per cleaned line and matching customer and product rows.

    ``match_on="id"`` matches customers and products on their business ID
    only, as the warehouse always has: an ID stored under k tuples multiplies
    each of its lines k times, which inflates sales totals. ``"attributes"``
    matches the whole tuple and keeps exactly one fact row per line. All
    matches treat null as equal to null. Date keys are computed from the
    dates, which the calendar covers by construction. Joins on customer and
    product salt hot IDs; shipping and region joins broadcast after a size
    check. ``how="inner"`` drops lines without a customer or product match,
    which incremental loads use to add only the rows of newly keyed members.
    ``small`` maps each dimension (customers, products, shipping, regions) to
    whether it may be broadcast; by default each is measured once here.
    ``lineage`` adds the export file and line that each row came from, and
    ``more`` names other columns of the lines to keep.
    """
    origin = (*LINEAGE, *more) if lineage else more
    if small is None:
        small = dimension_sizes(customers, products, shipping, regions)
    lines = clean.select(
        "Order_ID",
        "Order_Date",
        "Ship_Date",
        *CUSTOMER_ATTRS,
        *PRODUCT_ATTRS,
        *SHIPPING_ATTRS,
        *REGION_ATTRS,
        "Sales",
        *origin,
    )
    if match_on == "id":
        with_customer = skew_join(
            lines,
            customers.select("CustomerKey", "Customer_ID"),
            "Customer_ID",
            "Customer_ID",
            how,
            other_is_small=small["customers"],
        )
        with_product = skew_join(
            with_customer,
            products.select("ProductKey", "Product_ID"),
            "Product_ID",
            "Product_ID",
            how,
            other_is_small=small["products"],
            hot_from=lines,
        )
    elif match_on == "attributes":
        with_customer = skew_join_many(
            lines,
            customers.select(
                "CustomerKey", *[F.col(c).alias(f"_c_{c}") for c in CUSTOMER_ATTRS]
            ),
            [(c, f"_c_{c}") for c in CUSTOMER_ATTRS],
            how,
            other_is_small=small["customers"],
        ).drop(*[f"_c_{c}" for c in CUSTOMER_ATTRS])
        with_product = skew_join_many(
            with_customer,
            products.select("ProductKey", *[F.col(c).alias(f"_p_{c}") for c in PRODUCT_ATTRS]),
            [(c, f"_p_{c}") for c in PRODUCT_ATTRS],
            how,
            other_is_small=small["products"],
            hot_from=lines,
        ).drop(*[f"_p_{c}" for c in PRODUCT_ATTRS])
    else:
        raise ValueError(f"match_on must be 'id' or 'attributes', not {match_on!r}")
    return with_places(with_product, shipping, regions, small, origin)


@dataclass
class Star:
    """The six star tables, by name."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_shipping: DataFrame
    dim_region: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def build_star(clean: DataFrame, match_on: str = "id", lineage: bool = False) -> Star:
    """The six star tables of stored, cleaned lines; every table reads ``clean``."""
    customers, products, shipping, regions = in_parallel(
        lambda: dim_customer(clean),
        lambda: dim_product(clean),
        lambda: dim_shipping(clean),
        lambda: dim_region(clean),
    )
    calendar = dim_date(clean)
    fact = fact_sales(clean, customers, products, shipping, regions, match_on, lineage=lineage)
    return Star(customers, products, shipping, regions, calendar, fact)


_KEYS = {
    "dim_customer": "CustomerKey",
    "dim_product": "ProductKey",
    "dim_shipping": "ShippingKey",
    "dim_region": "RegionKey",
    "dim_date": "DateKey",
}


def star_summary(star: Star) -> DataFrame:
    """One row per table: row count, largest key, and the fact's sales total."""
    parts = []
    for name in STAR_TABLES:
        df = getattr(star, name)
        key = _KEYS.get(name)
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                (F.max(key) if key else F.lit(None)).cast("bigint").alias("max_key"),
                (F.coalesce(F.sum("Sales"), F.lit(0)) if name == "fact_sales" else F.lit(None))
                .cast(MONEY_SUM)
                .alias("total_sales"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
