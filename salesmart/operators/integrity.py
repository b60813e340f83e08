"""Integrity checks of a star: the guarantees a constrained warehouse would give.

Parquet tables enforce no keys, so primary keys, foreign keys and column
ranges are checked here as jobs. Fact-side checks aggregate per key value
first, so a key carried by a large share of fact rows costs one row per task
before anything is shuffled or joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import date_of_key
from salesmart.functions.money import sales_in_range
from salesmart.operators.model import Star
from salesmart.schema import (
    DIMENSION_KEY,
    FACT_FOREIGN_KEYS,
    INT_MAX,
    INT_MIN,
    MAX_TEXT_LENGTH,
    MONEY_SUM,
    STAR_TABLES,
    ddl_name,
    star_schema,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(star: Star) -> DataFrame:
    """Dimension key values that are null or carried by two or more rows."""
    parts = []
    for table, key in DIMENSION_KEY.items():
        df = getattr(star, table)
        counted = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parts.append(
            counted.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(table).alias("table_name"), "key_value", "rows"
            )
        )
    return _union(parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact key values (non-null) with no row in their dimension, and their fact rows."""
    fact = star.fact_sales
    parts = []
    for column, (table, key) in FACT_FOREIGN_KEYS.items():
        used = (
            fact.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("bigint").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        )
        known = getattr(star, table).select(F.col(key).cast("bigint").alias("key_value"))
        parts.append(
            used.join(known, "key_value", "left_anti").select(
                F.lit(column).alias("column_name"), "key_value", "fact_rows"
            )
        )
    return _union(parts)


def conform_schema(star: Star) -> DataFrame:
    """Values that do not fit the declared warehouse types, counted per column.

    Stored columns match declared ones by name without case or underscores.
    Each table is checked in a single aggregation.
    """
    parts = []
    for table in STAR_TABLES:
        df = getattr(star, table)
        declared = {f.name: f.dataType for f in star_schema(table)}
        checks: list[tuple[str, str, Column]] = []
        for column in df.columns:
            target = ddl_name(table, column)
            if target is None:
                continue
            dtype = declared[target]
            c = F.col(column)
            if isinstance(dtype, T.IntegerType):
                wide = c.cast("decimal(38,0)")
                checks.append((column, "int_range", (wide < INT_MIN) | (wide > INT_MAX)))
            elif isinstance(dtype, T.StringType):
                checks.append((column, "too_long", F.length(c) > MAX_TEXT_LENGTH))
            elif isinstance(dtype, T.DecimalType):
                amount = c.cast("decimal(38,18)")
                checks.append((column, "sales_range", ~sales_in_range(amount)))
        if not checks:
            continue
        agg = df.agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(column).alias("column_name"),
                        F.lit(problem).alias("problem"),
                        F.col(f"_{i}").alias("rows"),
                    )
                    for i, (column, problem, _) in enumerate(checks)
                ]
            )
        )
        parts.append(
            agg.select(stacked.alias("p"))
            .select(F.lit(table).alias("table_name"), "p.column_name", "p.problem", "p.rows")
            .where(F.col("rows") > 0)
        )
    return _union(parts)


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows stored more than once, identical in all columns (nulls equal)."""
    cols = fact.columns
    return (
        fact.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dimension_key_variants(star: Star) -> DataFrame:
    """Business IDs stored under two or more surrogate keys."""
    specs = [
        ("dim_customer", "customer_id", "customer_key"),
        ("dim_product", "product_id", "product_key"),
    ]
    parts = []
    for table, business, key in specs:
        df = getattr(star, table)
        parts.append(
            df.where(F.col(business).isNotNull())
            .groupBy(F.col(business).alias("business_id"))
            .agg(F.count_distinct(key).alias("keys"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("keys") >= 2)
            .select(F.lit(table).alias("table_name"), "business_id", "keys", "rows")
        )
    return _union(parts)


def unattributed_sales(star: Star) -> DataFrame:
    """Per fact key column: rows and sales whose key is null or unknown to its dimension."""
    fact = star.fact_sales
    total = fact.agg(F.sum("sales").alias("_total"))
    parts = []
    for column, (table, key) in FACT_FOREIGN_KEYS.items():
        per_key = fact.groupBy(F.col(column).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_s")
        )
        known = getattr(star, table).select(F.col(key).alias("_k")).distinct()
        lost = per_key.join(known, "_k", "left_anti")
        parts.append(
            lost.agg(
                F.lit(column).alias("column_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_left_out"),
                F.coalesce(F.sum("_s"), F.lit(0)).cast(MONEY_SUM).alias("sales_left_out"),
            )
        )
    out = _union(parts)
    # The total is one value; it rides along as an extra stacked row folded
    # back with a window over the five result rows.
    stacked = out.unionByName(
        total.select(F.lit("_total").alias("column_name"), F.col("_total").alias("_t")),
        allowMissingColumns=True,
    )
    grand = F.max("_t").over(Window.partitionBy())
    return stacked.select(
        "column_name",
        "rows_left_out",
        "sales_left_out",
        F.when(grand != 0, F.col("sales_left_out").cast("double") / grand.cast("double")).alias(
            "share_of_sales"
        ),
    ).where(F.col("column_name") != "_total")


def calendar_gap_check(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Days missing inside the calendar span, and fact dates outside the calendar."""
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    stored = dates.select(F.col("date").alias("day")).distinct()
    missing = days.join(stored, "day", "left_anti").select(
        "day", F.lit("missing_day").alias("kind"), F.lit(0).cast("bigint").alias("fact_rows")
    )
    keys = fact.select(
        F.explode(F.array_distinct(F.array("order_date_key", "ship_date_key"))).alias("_k")
    ).where(F.col("_k").isNotNull())
    per_key = keys.groupBy("_k").agg(F.count(F.lit(1)).alias("fact_rows"))
    known = dates.select(F.col("date_key").alias("_k")).distinct()
    outside = (
        per_key.join(known, "_k", "left_anti")
        .select(date_of_key("_k").alias("day"), "fact_rows")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("fact_rows").cast("bigint").alias("fact_rows"))
        .select("day", F.lit("fact_outside").alias("kind"), "fact_rows")
    )
    return missing.unionByName(outside)
