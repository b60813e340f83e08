"""The past as it was: customers and products with dated versions, and monthly sales as once reported.

A star whose customers and products match on their ID alone counts a sale once
per spelling of the ID. With dated versions each sale counts once, under the
attributes that were valid when it was ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents
from salesmart.operators import clean as C
from salesmart.operators import model as M
from salesmart.operators.joins import skew_join
from salesmart.operators.keys import number_in_order
from salesmart.schema import CUSTOMER_ATTRS, MONEY_SUM, PRODUCT_ATTRS, STAR_TABLES
from salesmart.session import Workspace
from salesmart.sources.exports import ORDER
from salesmart.sources.warehouse import read_stored, write_tables


#: What a line's fact row is made of, besides its amount.
LINE_COLUMNS = ("Order_ID", "Order_Date", "Ship_Date", "Customer_ID", "Product_ID", "ShippingKey", "RegionKey")
#: An ID and an order date as one text.
ID_DAY = "_id_day"


def id_on(business_id: str, day: str) -> Column:
    """An ID and a date as one short text to join on, which differs wherever one of them does and is never null."""
    named = F.coalesce(F.concat(F.lit(":"), business_id), F.lit(""))
    return F.concat(F.coalesce(F.unix_date(day).cast("string"), F.lit("")), named)


def dated_versions(lines: DataFrame, attrs: Sequence[str], filled: Column, key: str, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Versions of each business ID, and the version that counts on each of its order dates.

    ``attrs`` names the ID and its attributes. The last line of an order date
    says what they were on it; a version lasts until a later date brings other
    attributes. Lines marked ``filled`` only speak for IDs that have no others.

    Returns (``key``, ``attrs``, Valid_From, Valid_To), with no end for the
    last version, and (``id_on`` the order date, ``key``). Dates before the first version
    belong to it. Lines are reduced to one row per ID and date before they are
    put in order, so a frequent ID has no more rows to sort than days.
    """
    business_id, *rest = attrs
    # Lines that aren't filled come last, so the last line of a day is one of them if there are any.
    days = lines.groupBy(business_id, "Order_Date").agg(
        F.max_by(F.struct(*rest), F.struct(~filled, ORDER)).alias("any"), F.max(~filled).alias("is_stated")
    )
    of_id = Window.partitionBy(business_id)
    in_time = of_id.orderBy("Order_Date")
    counts = F.col("is_stated") | ~F.max("is_stated").over(of_id)
    days = days.withColumn("now", F.when(counts, F.col("any")))
    before = F.last("now", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("starts", F.col("now").isNotNull() & ~F.col("now").eqNullSafe(before))
    start = F.when(F.col("starts"), F.col("Order_Date"))
    since = F.coalesce(F.last(start, ignorenulls=True).over(in_time), F.min(start).over(of_id))
    new = F.when(F.col("starts"), F.col("now")).alias("now")
    days = space.store(days.select(business_id, "Order_Date", new, "starts", since.alias("since")))

    until = F.date_sub(F.lead("Order_Date").over(in_time), 1)
    versions = days.where("starts").select(business_id, "now.*", F.col("Order_Date").alias("Valid_From"), until.alias("Valid_To"))
    keyed = number_in_order(versions, ["Valid_From", business_id], key)
    keyed = space.store(keyed.select(F.col(key).cast("int").alias(key), *attrs, "Valid_From", "Valid_To"))
    found = keyed.select(key, id_on(business_id, "Valid_From").alias("_from"))
    known = days.select(business_id, "Order_Date", id_on(business_id, "since").alias("_since"))
    on_day = space.store(skew_join(known, found, "_since", "_from").select(business_id, "Order_Date", key))
    return keyed, on_day.select(id_on(business_id, "Order_Date").alias(ID_DAY), key)


def build_star_with_history(spark: SparkSession, lines: DataFrame, files: DataFrame, location: str) -> DataFrame:
    """Write a star with dated customers and products to ``location``, which must hold none.

    Every cleaned line gives one fact row with the keys of the versions valid on
    its order date. The fact is written last. Returns ``version_sales`` of it.
    """
    with Workspace(spark, "history") as space:
        typed = space.store(C.kept_typed_lines(lines, files))
        fills = C.mode_fills(typed)

        def is_filled(attrs: Sequence[str]) -> Column:
            return reduce(Column.__or__, [F.col(c).isNull() for c in (*attrs, "Order_Date") if c in fills], F.lit(False))

        marked = typed.withColumns({"customer_filled": is_filled(CUSTOMER_ATTRS), "product_filled": is_filled(PRODUCT_ATTRS)})
        clean = C.fill_nulls(marked, fills)
        tables = {"dim_shipping": M.dim_shipping(clean), "dim_region": M.dim_region(clean), "dim_date": M.dim_date(clean)}
        # Texts give way to keys first, so that little of each line is dealt out for its versions.
        placed = M.with_place_keys(clean, tables["dim_shipping"], tables["dim_region"])
        keyed = placed.select(*LINE_COLUMNS, cents("Sales").alias("Sales"))
        for table, key, attrs, filled in (
            ("dim_customer", "CustomerKey", CUSTOMER_ATTRS, "customer_filled"),
            ("dim_product", "ProductKey", PRODUCT_ATTRS, "product_filled"),
        ):
            tables[table], on_day = dated_versions(clean, attrs, F.col(filled), key, space)
            dated = id_on(attrs[0], "Order_Date").alias(ID_DAY)
            lines_of = keyed.select(*[c for c in keyed.columns if c != attrs[0]], dated)
            keyed = skew_join(lines_of, on_day, ID_DAY, ID_DAY, hot_from=clean.select(dated)).drop(ID_DAY)
        tables["fact_sales"] = M.sales_rows(keyed)
        write_tables({name: tables[name] for name in STAR_TABLES}, location, "error")
    return version_sales(spark, location)


def version_sales(spark: SparkSession, location: str) -> DataFrame:
    """Per customer and product version of a stored star with history: its dates, attributes, fact rows and sales."""
    fact = read_stored(spark, location, "fact_sales")
    parts = []
    for dimension, key, (business_id, *rest) in (("customer", "CustomerKey", CUSTOMER_ATTRS), ("product", "ProductKey", PRODUCT_ATTRS)):
        sums = fact.groupBy(key).agg(F.count("*").alias("fact_rows"), F.sum("Sales").cast(MONEY_SUM).alias("sales"))
        versions = read_stored(spark, location, f"dim_{dimension}").join(sums, key, "left")
        parts.append(
            versions.select(
                F.lit(dimension).alias("dimension"),
                F.col(business_id).alias("business_id"),
                F.col("Valid_From").alias("valid_from"),
                F.col("Valid_To").alias("valid_to"),
                F.array(*rest).alias("attributes"),
                F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                F.coalesce("sales", F.lit(0)).cast(MONEY_SUM).alias("sales"),
            )
        )
    return parts[0].unionByName(parts[1])


def monthly_sales_as_known(clean: DataFrame, files: DataFrame) -> DataFrame:
    """Each order month's sales as they were known after every later month of deliveries.

    ``clean`` holds cleaned lines with their input order. Of lines with the same
    row number only the first counts. Delivery months that brought nothing for an
    order month are absent. ``share_known`` is the part of the final figure that
    was known by then, null if that figure is 0.
    """
    delivered = files.select(
        F.col("file_name").alias("_file"), (F.year("delivered_at") * 100 + F.month("delivered_at")).alias("known")
    )
    lines = clean.select("Row_ID", "Order_Date", cents("Sales").alias("amount"), "Source_File", ORDER)
    lines = skew_join(lines, delivered, "Source_File", "_file")
    # One value at a time, so that a row number on many lines is combined before the shuffle without sorting.
    first = lines.groupBy("Row_ID").agg(*[F.min_by(c, ORDER).alias(c) for c in ("Order_Date", "amount", "known")])
    month = [F.year("Order_Date").alias("Year"), F.month("Order_Date").alias("Month")]
    added = first.groupBy(*month, "known").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("sales_added"))
    of_month = Window.partitionBy("Year", "Month")
    so_far = of_month.orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    sums = added.withColumns(
        {
            "sales_known": F.sum("sales_added").over(so_far).cast(MONEY_SUM),
            "final": F.sum("sales_added").over(of_month).cast("double"),
        }
    )
    return sums.select(
        "Year",
        "Month",
        F.floor(F.col("known") / 100).cast("int").alias("known_year"),
        (F.col("known") % 100).cast("int").alias("known_month"),
        "sales_added",
        "sales_known",
        F.when(F.col("final") != 0, F.col("sales_known").cast("double") / F.col("final")).alias("share_known"),
    )
