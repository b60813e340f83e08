"""Dashboard reports over a stored star (snake-case columns, see ``sources.star``).

Every breakdown follows one plan: the fact is first summed per foreign key
(partial aggregation on each task, so a hot key costs one row per task), the
per-key sums then join every dimension row carrying that key, and a second
aggregation groups by the reported attribute. Facts whose key is null or
unknown, and dimension rows whose attribute is null, drop out of breakdowns
but still count in the headline totals. All sums are exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_of_key
from salesmart.operators.joins import skew_join
from salesmart.schema import MONEY_SUM

DEFAULT_TARGET = 500000.0


def money(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_SUM)


def _total(c: str = "sales") -> Column:
    return money(F.coalesce(F.sum(c), F.lit(0)))


def per_key_sales(fact: DataFrame, key: str) -> DataFrame:
    """Exact sales per non-null fact key (one row per key)."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("sales").alias("_sales"))


def dimension_sales(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attrs: Sequence[str],
) -> DataFrame:
    """Sales per non-null ``attrs`` of ``dim``, over every dim row matching each fact key."""
    sums = per_key_sales(fact, fact_key)
    members = dim.select(F.col(dim_key).alias("_dkey"), *attrs)
    for a in attrs:
        members = members.where(F.col(a).isNotNull())
    joined = sums.join(members, sums[fact_key] == members["_dkey"], "inner")
    return joined.groupBy(*attrs).agg(money(F.sum("_sales")).alias("Sales"))


def _ranked(df: DataFrame, label: str) -> DataFrame:
    return df.orderBy(F.col("Sales").desc(), F.col(label).asc())


def order_date_sales(fact: DataFrame, dates: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Sales per calendar attributes of the order date (every matching calendar row)."""
    return dimension_sales(fact, dates, "order_date_key", "date_key", attrs)


# --- headline figures -------------------------------------------------------


def core_kpis(fact: DataFrame) -> DataFrame:
    """Total sales, distinct orders and sales per order over all fact rows."""
    agg = fact.agg(_total().alias("total_sales"), F.count_distinct("order_id").alias("total_orders"))
    return agg.select(
        "total_sales",
        "total_orders",
        F.when(
            F.col("total_orders") > 0,
            F.col("total_sales").cast("double") / F.col("total_orders"),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_sales"),
    )


def avg_sales_per_month(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean monthly sales over months that have joined fact rows; null if none."""
    monthly = order_date_sales(fact, dates, ["year", "month"])
    return monthly.agg(
        F.when(
            F.count(F.lit(1)) > 0, F.sum("Sales").cast("double") / F.count(F.lit(1))
        ).alias("avg_monthly_sales")
    )


def target_progress(fact: DataFrame, target_sales: float = DEFAULT_TARGET) -> DataFrame:
    """Total sales against a target: percent capped at 100 (no floor) and whether met."""
    if not target_sales > 0:
        raise ValueError("target_sales must be positive")
    total = fact.agg(_total().alias("total_sales"))
    return _progress(total, target_sales)


def _progress(total: DataFrame, target_sales: float) -> DataFrame:
    ratio = F.col("total_sales").cast("double") / F.lit(float(target_sales))
    return total.select(
        "total_sales",
        F.lit(float(target_sales)).alias("target_sales"),
        (F.least(ratio, F.lit(1.0)) * 100.0).alias("progress_percent"),
        (F.col("total_sales").cast("double") >= F.lit(float(target_sales))).alias("target_met"),
    )


def kpi_overview(
    fact: DataFrame, dates: DataFrame, target_sales: float = DEFAULT_TARGET
) -> DataFrame:
    """Core KPIs, average monthly sales and target progress in one row.

    The two one-row results are stacked and folded with one aggregation, so no
    join between them is needed.
    """
    kpis = core_kpis(fact)
    monthly = avg_sales_per_month(fact, dates)
    stacked = kpis.unionByName(monthly, allowMissingColumns=True)
    folded = stacked.agg(
        F.max("total_sales").alias("total_sales"),
        F.max("total_orders").alias("total_orders"),
        F.max("avg_sales").alias("avg_sales"),
        F.max("avg_monthly_sales").alias("avg_monthly_sales"),
    )
    return _with_progress(folded, target_sales)


def _with_progress(df: DataFrame, target_sales: float) -> DataFrame:
    ratio = F.col("total_sales").cast("double") / F.lit(float(target_sales))
    return df.select(
        "total_sales",
        "total_orders",
        "avg_sales",
        "avg_monthly_sales",
        F.lit(float(target_sales)).alias("target_sales"),
        (F.least(ratio, F.lit(1.0)) * 100.0).alias("progress_percent"),
        (F.col("total_sales").cast("double") >= F.lit(float(target_sales))).alias("target_met"),
    )


# --- dimensional breakdowns -------------------------------------------------


def sales_by_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    by = dimension_sales(fact, regions, "region_key", "region_key", ["region"])
    return _ranked(by.select(F.col("region").alias("Region"), "Sales"), "Region")


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    by = dimension_sales(fact, products, "product_key", "product_key", ["category"])
    return _ranked(by.select(F.col("category").alias("Category"), "Sales"), "Category")


def sales_by_subcategory(fact: DataFrame, products: DataFrame) -> DataFrame:
    by = dimension_sales(fact, products, "product_key", "product_key", ["sub_category"])
    return _ranked(by.select(F.col("sub_category").alias("Sub_Category"), "Sales"), "Sub_Category")


def sales_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    by = dimension_sales(fact, customers, "customer_key", "customer_key", ["segment"])
    return _ranked(by.select(F.col("segment").alias("Segment"), "Sales"), "Segment")


def customer_count_segment(customers: DataFrame) -> DataFrame:
    """Customer dimension rows (not distinct IDs) per non-null segment."""
    return (
        customers.where(F.col("segment").isNotNull())
        .groupBy(F.col("segment").alias("Segment"))
        .agg(F.count(F.lit(1)).alias("Customer_Count"))
        .orderBy("Segment")
    )


def top_states(fact: DataFrame, regions: DataFrame, k: int = 5) -> DataFrame:
    by = dimension_sales(fact, regions, "region_key", "region_key", ["state"])
    return _ranked(by.select(F.col("state").alias("State"), "Sales"), "State").limit(k)


def top_products(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Best-selling product names; product IDs and keys sharing a name are pooled."""
    by = dimension_sales(fact, products, "product_key", "product_key", ["product_name"])
    return _ranked(by.select(F.col("product_name").alias("Product_Name"), "Sales"), "Product_Name").limit(k)


# --- calendar breakdowns ----------------------------------------------------


def monthly_sales_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    by = order_date_sales(fact, dates, ["year", "month"])
    return by.select(
        F.col("year").cast("int").alias("Year"),
        F.col("month").cast("int").alias("Month"),
        F.concat_ws("-", F.col("month").cast("string"), F.col("year").cast("string")).alias(
            "Month_Year"
        ),
        "Sales",
    ).orderBy("Year", "Month")


def sales_by_year(fact: DataFrame, dates: DataFrame) -> DataFrame:
    by = order_date_sales(fact, dates, ["year"])
    return by.select(F.col("year").cast("int").alias("Year"), "Sales").orderBy("Year")


def sales_by_quarter(fact: DataFrame, dates: DataFrame, chronological: bool = False) -> DataFrame:
    """Sales per quarter labelled ``Q1-2020``, sorted as text unless ``chronological``."""
    by = order_date_sales(fact, dates, ["year", "quarter"])
    out = by.select(
        F.format_string("Q%d-%d", F.col("quarter").cast("int"), F.col("year").cast("int")).alias(
            "Quarter_Year"
        ),
        "Sales",
        "year",
        "quarter",
    )
    out = out.orderBy("year", "quarter") if chronological else out.orderBy("Quarter_Year")
    return out.drop("year", "quarter")


def weekend_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    by = order_date_sales(fact, dates, ["is_weekend"])
    typed = by.select(
        F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("Type"),
        "Sales",
    )
    return typed.orderBy("Type")


def sales_by_order_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales and lines per day of week of the order date, Monday first.

    The weekday split behind the weekend share, at day resolution.
    """
    sums = fact.where(F.col("order_date_key").isNotNull()).groupBy("order_date_key").agg(
        F.sum("sales").alias("_sales"), F.count(F.lit(1)).alias("_lines")
    )
    days = dates.where(F.col("date").isNotNull()).select(
        F.col("date_key").alias("_dk"), (F.weekday("date") + 1).alias("Weekday_No"), "day_of_week"
    )
    joined = sums.join(days, sums["order_date_key"] == days["_dk"])
    return (
        joined.groupBy("Weekday_No", F.col("day_of_week").alias("Day_Of_Week"))
        .agg(money(F.sum("_sales")).alias("Sales"), F.sum("_lines").cast("bigint").alias("lines"))
        .select(F.col("Weekday_No").cast("int"), "Day_Of_Week", "Sales", "lines")
        .orderBy("Weekday_No", "Day_Of_Week")
    )


def weekend_share(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Weekday and weekend sales with each one's percent of their sum (one decimal).

    The share window spans at most two rows.
    """
    split = weekend_sales(fact, dates)
    total = F.sum("Sales").over(Window.partitionBy())
    share = F.when(
        total != 0, F.round(F.col("Sales") * 100 / total, 1).cast("double")
    )
    return split.select("Type", "Sales", share.alias("Share_Percent")).orderBy("Type")


def sales_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly, quarterly, yearly and weekday/weekend views stacked in one result."""
    monthly = monthly_sales_trend(fact, dates).select(
        F.lit("monthly").alias("view"), F.col("Month_Year").alias("label"), "Sales"
    )
    quarterly = sales_by_quarter(fact, dates).select(
        F.lit("quarterly").alias("view"), F.col("Quarter_Year").alias("label"), "Sales"
    )
    yearly = sales_by_year(fact, dates).select(
        F.lit("yearly").alias("view"), F.col("Year").cast("string").alias("label"), "Sales"
    )
    weekday = weekend_share(fact, dates).select(
        F.lit("weekday").alias("view"), F.col("Type").alias("label"), "Sales", "Share_Percent"
    )
    none = F.lit(None).cast("double").alias("Share_Percent")
    return (
        monthly.select("*", none)
        .unionByName(quarterly.select("*", none))
        .unionByName(yearly.select("*", none))
        .unionByName(weekday)
    )


# --- preview ------------------------------------------------------------------


def table_preview(tables: dict[str, DataFrame], rows: int = 5) -> DataFrame:
    """First rows of each table (sorted by all columns, nulls first), one field per row."""
    parts = []
    for name, df in tables.items():
        order = [F.col(c).asc_nulls_first() for c in df.columns]
        top = df.orderBy(*order).limit(rows)
        numbered = top.withColumn(
            "_row_no", F.row_number().over(Window.orderBy(*order)).cast("int")
        )
        fields = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                    for c in df.columns
                ]
            )
        )
        parts.append(
            numbered.select(
                F.lit(name).alias("table_name"), F.col("_row_no").alias("row_no"), fields.alias("f")
            ).select("table_name", "row_no", "f.field", "f.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- further breakdowns -----------------------------------------------------


def sales_and_orders_by(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, attr: str
) -> DataFrame:
    """Exact sales and distinct orders per non-null ``attr`` of ``dim``.

    Sales come from per-key sums. Orders need the distinct (key, order) pairs,
    which join the dimension through ``skew_join`` because a hot key keeps its
    share of pairs after deduplication.
    """
    sales = dimension_sales(fact, dim, fact_key, dim_key, [attr])
    pairs = (
        fact.where(F.col(fact_key).isNotNull() & F.col("order_id").isNotNull())
        .select(fact_key, "order_id")
        .distinct()
    )
    members = dim.where(F.col(attr).isNotNull()).select(F.col(dim_key).alias("_dkey"), attr)
    orders = (
        skew_join(pairs, members, fact_key, "_dkey", "inner", null_safe=False)
        .groupBy(attr)
        .agg(F.count_distinct("order_id").alias("Orders"))
    )
    return sales.join(orders, attr, "left").select(
        attr, "Sales", F.coalesce(F.col("Orders"), F.lit(0)).cast("bigint").alias("Orders")
    )


def sales_by_ship_mode(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    by = sales_and_orders_by(fact, shipping, "shipping_key", "shipping_key", "ship_mode")
    return _ranked(by.withColumnRenamed("ship_mode", "Ship_Mode"), "Ship_Mode")


def avg_order_value_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    by = sales_and_orders_by(fact, customers, "customer_key", "customer_key", "segment")
    return by.select(
        F.col("segment").alias("Segment"),
        "Orders",
        "Sales",
        F.when(F.col("Orders") > 0, F.col("Sales").cast("double") / F.col("Orders")).alias(
            "avg_order_value"
        ),
    ).orderBy("Segment")


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Best customers by ID, pooling all surrogate keys of one ID."""
    by = sales_and_orders_by(fact, customers, "customer_key", "customer_key", "customer_id")
    return _ranked(by.withColumnRenamed("customer_id", "Customer_ID"), "Customer_ID").limit(k)


def monthly_sales_by_region(fact: DataFrame, regions: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per region and order month; rows need a region and a calendar match."""
    sums = (
        fact.where(F.col("region_key").isNotNull())
        .groupBy("region_key", "order_date_key")
        .agg(F.sum("sales").alias("_sales"))
    )
    places = regions.where(F.col("region").isNotNull()).select(
        F.col("region_key").alias("_rk"), "region"
    )
    days = dates.select(F.col("date_key").alias("_dk"), "year", "month")
    joined = sums.join(places, sums["region_key"] == places["_rk"]).join(
        days, sums["order_date_key"] == days["_dk"]
    )
    return (
        joined.groupBy(
            F.col("region").alias("Region"),
            F.col("year").cast("int").alias("Year"),
            F.col("month").cast("int").alias("Month"),
        )
        .agg(money(F.sum("_sales")).alias("Sales"))
        .orderBy("Region", "Year", "Month")
    )


def category_year_sales(
    fact: DataFrame, products: DataFrame, dates: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Sales (``_sales``) per category and year, and per region if places are given.

    The calendar and the places have a fixed size and are joined first, so the
    fact is summed to products by year before it meets the growing product table.
    """
    days = dates.select(F.col("date_key").alias("_dk"), "year")
    rows = fact.where(F.col("product_key").isNotNull())
    rows = rows.join(days, rows["order_date_key"] == days["_dk"])
    by = ["year"]
    if regions is not None:
        places = regions.where(F.col("region").isNotNull())
        places = places.select(F.col("region_key").alias("_rk"), "region")
        rows = rows.join(places, rows["region_key"] == places["_rk"])
        by.append("region")
    sums = rows.groupBy("product_key", *by).agg(F.sum("sales").alias("_sales"))
    cats = products.where(F.col("category").isNotNull()).select(
        F.col("product_key").alias("_pk"), "category"
    )
    joined = sums.join(cats, sums["product_key"] == cats["_pk"])
    return joined.groupBy("category", *by).agg(F.sum("_sales").alias("_sales"))


def yoy_sales_by_category(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per category and year against the same category's previous year."""
    yearly = category_year_sales(fact, products, dates).select(
        F.col("category").alias("Category"),
        F.col("year").cast("int").alias("Year"),
        money("_sales").alias("Sales"),
    )
    prior = yearly.select(
        "Category", (F.col("Year") + 1).alias("Year"), F.col("Sales").alias("prior_sales")
    )
    out = yearly.join(prior, ["Category", "Year"], "left")
    growth = F.when(
        F.col("prior_sales") != 0,
        (F.col("Sales") - F.col("prior_sales")).cast("double")
        * 100.0
        / F.col("prior_sales").cast("double"),
    )
    return out.select(
        "Category", "Year", "Sales", "prior_sales", growth.alias("growth_percent")
    ).orderBy("Category", "Year")


def cumulative_monthly_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly sales with year-to-date and all-time running totals.

    The running windows run over the monthly series (one row per month), not
    over fact rows.
    """
    monthly = monthly_sales_trend(fact, dates).select("Year", "Month", "Sales")
    ytd = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    allt = Window.orderBy("Year", "Month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "Year",
        "Month",
        "Sales",
        money(F.sum("Sales").over(ytd)).alias("year_to_date"),
        money(F.sum("Sales").over(allt)).alias("running_total"),
    ).orderBy("Year", "Month")


def month_over_month_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly sales against the immediately preceding calendar month."""
    monthly = monthly_sales_trend(fact, dates).select("Year", "Month", "Sales")
    prev = monthly.select(
        F.when(F.col("Month") == 12, F.col("Year") + 1).otherwise(F.col("Year")).alias("Year"),
        F.when(F.col("Month") == 12, F.lit(1)).otherwise(F.col("Month") + 1).alias("Month"),
        F.col("Sales").alias("prev_sales"),
    )
    out = monthly.join(prev, ["Year", "Month"], "left")
    change = (F.col("Sales") - F.col("prev_sales")).cast("decimal(21,2)")
    return out.select(
        "Year",
        "Month",
        "Sales",
        "prev_sales",
        change.alias("change"),
        F.when(
            F.col("prev_sales") != 0,
            change.cast("double") * 100.0 / F.col("prev_sales").cast("double"),
        ).alias("change_percent"),
    ).orderBy("Year", "Month")


def customer_months(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct (customer_id, ym) of all orders; ``ym`` is the order month as yyyymm.

    Customer IDs pool their surrogate keys. Work is on distinct (key, order day)
    pairs, so a customer with many lines costs one row per day at most.
    """
    pairs = (
        fact.where(F.col("customer_key").isNotNull())
        .select("customer_key", "order_date_key")
        .distinct()
    )
    ids = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_key").alias("_ck"), "customer_id"
    )
    days = dates.select(F.col("date_key").alias("_dk"), "year", "month")
    return (
        skew_join(pairs, ids, "customer_key", "_ck", "inner", null_safe=False)
        .join(days, F.col("order_date_key") == days["_dk"])
        .select("customer_id", (F.col("year") * 100 + F.col("month")).alias("ym"))
        .distinct()
    )


def new_and_active_customers_by_month(
    fact: DataFrame, customers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Distinct ordering customers per month and how many ordered for the first time."""
    months = customer_months(fact, customers, dates)
    first = months.groupBy("customer_id").agg(F.min("ym").alias("first_ym"))
    flagged = months.join(first, "customer_id").select(
        "ym", (F.col("ym") == F.col("first_ym")).alias("is_new")
    )
    return (
        flagged.groupBy("ym")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count_if("is_new").alias("new_customers"),
        )
        .select(
            (F.col("ym") / 100).cast("int").alias("Year"),
            (F.col("ym") % 100).cast("int").alias("Month"),
            "active_customers",
            "new_customers",
        )
        .orderBy("Year", "Month")
    )


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product names within each category."""
    by = dimension_sales(fact, products, "product_key", "product_key", ["category", "product_name"])
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("Sales").desc(), F.col("product_name").asc())
    )
    return (
        by.withColumn("rank_in_category", rank.cast("int"))
        .where(F.col("rank_in_category") <= k)
        .select(
            F.col("category").alias("Category"),
            "rank_in_category",
            F.col("product_name").alias("Product_Name"),
            "Sales",
        )
        .orderBy("Category", "rank_in_category")
    )


def state_share_of_region(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Each state's sales as a percent of its region, with its rank in the region."""
    by = dimension_sales(fact, regions, "region_key", "region_key", ["region", "state"])
    region_total = F.sum("Sales").over(Window.partitionBy("region"))
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.col("Sales").desc(), F.col("state").asc())
    )
    return by.select(
        F.col("region").alias("Region"),
        F.col("state").alias("State"),
        "Sales",
        F.when(
            region_total != 0, F.col("Sales").cast("double") * 100.0 / region_total.cast("double")
        ).alias("share_percent"),
        rank.cast("int").alias("rank_in_region"),
    ).orderBy("Region", "rank_in_region")


def sales_rollup_region_category_year(
    fact: DataFrame, regions: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Sales at (region, category, year), (region, category), (region) and grand total."""
    sums = category_year_sales(fact, products, dates, regions)
    rolled = sums.rollup("region", "category", "year").agg(
        money(F.sum("_sales")).alias("Sales"),
        F.grouping_id("region", "category", "year").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        F.col("region").alias("Region"),
        F.col("category").alias("Category"),
        F.col("year").cast("int").alias("Year"),
        level.cast("int").alias("level"),
        "Sales",
    )


def ship_lead_time_by_mode(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode: lines, mean, min and max."""
    days = F.date_diff(date_of_key("ship_date_key"), date_of_key("order_date_key"))
    per_key = (
        fact.where(F.col("shipping_key").isNotNull())
        .select("shipping_key", days.alias("_days"))
        .where(F.col("_days").isNotNull())
        .groupBy("shipping_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_days").alias("_sum"),
            F.min("_days").alias("_min"),
            F.max("_days").alias("_max"),
        )
    )
    modes = shipping.where(F.col("ship_mode").isNotNull()).select(
        F.col("shipping_key").alias("_sk"), "ship_mode"
    )
    joined = per_key.join(modes, per_key["shipping_key"] == modes["_sk"])
    return joined.groupBy(F.col("ship_mode").alias("Ship_Mode")).agg(
        F.sum("_n").cast("bigint").alias("lines"),
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("avg_days"),
        F.min("_min").cast("int").alias("min_days"),
        F.max("_max").cast("int").alias("max_days"),
    ).orderBy("Ship_Mode")


def order_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per line count with their mean value."""
    orders = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines_per_order"), F.sum("sales").alias("_value"))
    )
    return (
        orders.groupBy("lines_per_order")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum("_value").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        )
        .select(F.col("lines_per_order").cast("bigint"), "orders", "avg_order_value")
        .orderBy("lines_per_order")
    )
