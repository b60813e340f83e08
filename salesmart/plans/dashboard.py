"""The figures of every dashboard page, computed again after new exports were merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.model import Star
from salesmart.plans import incremental as INC
from salesmart.plans import reports as R

OVERVIEW = ("total_sales", "total_orders", "avg_sales", "avg_monthly_sales", "progress_percent")


def dashboard_figures(star: Star) -> DataFrame:
    """One row (report, label, value) per headline figure and per row of each breakdown."""
    fact, dates, products, places = star.fact_sales, star.dim_date, star.dim_product, star.dim_region
    headline = F.explode(
        F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for n in OVERVIEW])
    )
    parts = [R.kpi_overview(fact, dates).select(F.lit("kpi_overview").alias("report"), headline.alias("f")).select("report", "f.*")]

    def add(report: str, rows: DataFrame, label: str, value: str = "Sales") -> None:
        parts.append(
            rows.select(
                F.lit(report).alias("report"),
                F.col(label).cast("string").alias("label"),
                F.col(value).cast("double").alias("value"),
            )
        )

    add("top_products", R.top_products(fact, products), "Product_Name")
    add("top_states", R.top_states(fact, places), "State")
    add("sales_by_region", R.sales_by_region(fact, places), "Region")
    add("sales_by_category", R.sales_by_category(fact, products), "Category")
    add("sales_by_subcategory", R.sales_by_subcategory(fact, products), "Sub_Category")
    add("monthly_sales_trend", R.monthly_sales_trend(fact, dates), "Month_Year")
    add("sales_by_quarter", R.sales_by_quarter(fact, dates), "Quarter_Year")
    add("sales_by_year", R.sales_by_year(fact, dates), "Year")
    add("weekend_sales", R.weekend_sales(fact, dates), "Type")
    add("customer_count_segment", R.customer_count_segment(star.dim_customer), "Segment", "Customer_Count")
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_dashboard(
    spark: SparkSession, lines: DataFrame, files: DataFrame, stored: Star, location: str
) -> DataFrame:
    """Merge new export lines into ``stored`` (added rows go to ``location``), then all figures.

    Files merged before are skipped, so running it again gives the same figures.
    """
    INC.upsert_exports(spark, lines, files, stored, location)
    return dashboard_figures(INC.merged_star(spark, stored, location))
