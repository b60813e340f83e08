"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Raw-layer jobs read ``order_lines`` and ``export_files``; report jobs read
the stored star (``dim_*`` and ``fact_sales``). Every job returns a lazy
DataFrame except where building its answer needs an action on the way (key
numbering, mode imputation, loads), which is said in the job's docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import clean as C
from salesmart.operators import integrity as I
from salesmart.operators import model as M
from salesmart.operators import quality as Q
from salesmart.operators import sketches as S
from salesmart.operators import validate as V
from salesmart.plans import analysis as A
from salesmart.plans import dashboard as D
from salesmart.plans import etl as E
from salesmart.plans import history as H
from salesmart.plans import incremental as INC
from salesmart.plans import repair as P
from salesmart.plans import reports as R
from salesmart.session import Workspace, materialize, scratch_location
from salesmart.sources.exports import read_export_files, read_order_lines, read_table
from salesmart.sources.star import load_star as summarize_star
from salesmart.sources.star import read_star
from salesmart.sources.star import sql_source as run_sql


def _raw(spark: SparkSession, folder: str):
    return read_order_lines(spark, folder), read_export_files(spark, folder)


def _clean_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return C.load_and_clean_ordered(*_raw(spark, folder))


# --- raw layer ----------------------------------------------------------------


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_order_lines(*_raw(spark, folder))


def rejected_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return V.rejected_lines_by_file(*_raw(spark, folder))


def export_manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return V.export_manifest_check(*_raw(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return V.null_profile(read_order_lines(spark, folder))


def ship_before_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return V.ship_before_order_lines(read_order_lines(spark, folder))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_columns(read_export_files(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_dates(read_order_lines(spark, folder))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value and null count per column of the kept lines (runs a null-count pass)."""
    return C.mode_report(C.kept_typed_lines(*_raw(spark, folder)))


def load_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned flat sales table (runs the null-count and mode passes first)."""
    return C.load_and_clean(*_raw(spark, folder))


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_order_lines(*_raw(spark, folder))


def customer_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.customer_id_conflicts(read_order_lines(spark, folder))


def product_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.product_id_conflicts(read_order_lines(spark, folder))


def shared_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return Q.shared_product_names(read_order_lines(spark, folder))


def late_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_lines_by_month(*_raw(spark, folder))


def approx_active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_active_customers_by_month(read_order_lines(spark, folder))


# --- star building --------------------------------------------------------------


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the six built star tables (materializes the cleaned lines and keys)."""
    with Workspace(spark, "build-star") as space:
        clean = C.load_and_clean_ordered(*_raw(spark, folder), space)
        return materialize(M.star_summary(M.build_star(clean)))


def _built(spark: SparkSession, folder: str, table: str, match_on: str = "id") -> DataFrame:
    return getattr(M.build_star(_clean_ordered(spark, folder), match_on), table)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_customer(_clean_ordered(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_product(_clean_ordered(spark, folder))


def dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_shipping(_clean_ordered(spark, folder))


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_region(_clean_ordered(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_date(_clean_ordered(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "fact_sales", "id")


def fact_sales_by_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "fact_sales", "attributes")


def fanout_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """ID-matched fact against one row per line, over one set of dimensions."""
    with Workspace(spark, "fanout") as space:
        clean = C.load_and_clean_ordered(*_raw(spark, folder), space)
        dims = (M.dim_customer(clean), M.dim_product(clean), M.dim_shipping(clean), M.dim_region(clean))
        by_id = M.fact_sales(clean, *dims, match_on="id")
        by_attrs = M.fact_sales(clean, *dims, match_on="attributes")
        return materialize(Q.fanout_inflation(by_id, by_attrs))


# --- loads (each writes into a fresh folder under the checkpoint folder) -----------------


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Full load with quarantine into a fresh location; returns the written table counts."""
    return E.run_etl(spark, folder, scratch_location(spark, "run-etl"))


def run_etl_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Full load that refuses any invalid line (raises ``LoadRefused`` on such data)."""
    return E.run_etl(spark, folder, scratch_location(spark, "run-etl-strict"), strict=True)


def append_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star from the export lines and append it to a fresh location."""
    with Workspace(spark, "append-star-lines") as space:
        star = M.build_star(C.load_and_clean_ordered(*_raw(spark, folder), space))
        star.fact_sales = space.store(star.fact_sales)
        return E.append_star(spark, star, scratch_location(spark, "append-star"))


def etl_resume_after_stop(spark: SparkSession, folder: str, batch_size: int = 4) -> DataFrame:
    """Batch load by delivery order, stopped after half the batches and resumed.

    Returns the manifest of the finished load: one row per file.
    """
    lines, files = _raw(spark, folder)
    location = scratch_location(spark, "resume")
    batches = files.count() // batch_size + 1
    INC.load_in_batches(spark, lines, files, location, batch_size, max_batches=max(1, batches // 2))
    return INC.load_in_batches(spark, lines, files, location, batch_size)


def upsert_star_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export lines into the stored star; new rows go to a fresh location."""
    lines, files = _raw(spark, folder)
    return INC.upsert_exports(
        spark, lines, files, read_star(spark, folder), scratch_location(spark, "upsert")
    )


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard figure after merging the export lines into the stored star."""
    lines, files = _raw(spark, folder)
    return D.refresh_dashboard(spark, lines, files, read_star(spark, folder), scratch_location(spark, "refresh"))


def repair_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write a repaired copy of the stored star to a fresh location; returns what changed."""
    return P.repair_star(spark, read_star(spark, folder), scratch_location(spark, "repaired"))


def build_star_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write a star with dated customers and products to a fresh location; returns each version's sales."""
    return H.build_star_with_history(spark, *_raw(spark, folder), scratch_location(spark, "star-with-history"))


def monthly_sales_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales after each month of deliveries (stores the cleaned lines first)."""
    return H.monthly_sales_as_known(_clean_ordered(spark, folder), read_export_files(spark, folder))


def sql_source(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Any SQL over the stored star's six tables (default: sales per region and year)."""
    default = (
        "SELECT r.region, d.year, SUM(f.sales) AS sales FROM fact_sales f "
        "JOIN dim_region r ON f.region_key = r.region_key "
        "JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY r.region, d.year"
    )
    return run_sql(spark, read_star(spark, folder), query or default)


# --- stored star: integrity -------------------------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_primary_keys(read_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_foreign_keys(read_star(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return I.conform_schema(read_star(spark, folder))


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_fact_rows(read_star(spark, folder).fact_sales)


def dimension_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return I.dimension_key_variants(read_star(spark, folder))


def unattributed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return I.unattributed_sales(read_star(spark, folder))


def calendar_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return I.calendar_gap_check(star.dim_date, star.fact_sales)


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_star(read_star(spark, folder))


# --- stored star: reports -----------------------------------------------------------


def core_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.core_kpis(read_star(spark, folder).fact_sales)


def target_progress(spark: SparkSession, folder: str) -> DataFrame:
    return R.target_progress(read_star(spark, folder).fact_sales)


def avg_sales_per_month(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.avg_sales_per_month(star.fact_sales, star.dim_date)


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.kpi_overview(star.fact_sales, star.dim_date)


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_region(star.fact_sales, star.dim_region)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_category(star.fact_sales, star.dim_product)


def sales_by_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_subcategory(star.fact_sales, star.dim_product)


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_segment(star.fact_sales, star.dim_customer)


def customer_count_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_count_segment(read_star(spark, folder).dim_customer)


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.top_states(star.fact_sales, star.dim_region)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.top_products(star.fact_sales, star.dim_product)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.monthly_sales_trend(star.fact_sales, star.dim_date)


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_year(star.fact_sales, star.dim_date)


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_quarter(star.fact_sales, star.dim_date)


def weekend_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.weekend_sales(star.fact_sales, star.dim_date)


def sales_by_order_weekday(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_order_weekday(star.fact_sales, star.dim_date)


def weekend_share(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.weekend_share(star.fact_sales, star.dim_date)


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_trends(star.fact_sales, star.dim_date)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of five star tables, with the column names they are stored under."""
    names = ("fact_sales", "dim_customer", "dim_date", "dim_product", "dim_region")
    return R.table_preview({name: read_table(spark, folder, name) for name in names})


def sales_by_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_by_ship_mode(star.fact_sales, star.dim_shipping)


def avg_order_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.avg_order_value_by_segment(star.fact_sales, star.dim_customer)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.top_customers(star.fact_sales, star.dim_customer)


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.monthly_sales_by_region(star.fact_sales, star.dim_region, star.dim_date)


def yoy_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.yoy_sales_by_category(star.fact_sales, star.dim_product, star.dim_date)


def cumulative_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.cumulative_monthly_sales(star.fact_sales, star.dim_date)


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.month_over_month_growth(star.fact_sales, star.dim_date)


def new_and_active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.new_and_active_customers_by_month(star.fact_sales, star.dim_customer, star.dim_date)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.top_products_per_category(star.fact_sales, star.dim_product)


def state_share_of_region(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.state_share_of_region(star.fact_sales, star.dim_region)


def sales_rollup_region_category_year(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.sales_rollup_region_category_year(
        star.fact_sales, star.dim_region, star.dim_product, star.dim_date
    )


def ship_lead_time_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return R.ship_lead_time_by_mode(star.fact_sales, star.dim_shipping)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_size_distribution(read_star(spark, folder).fact_sales)


# --- stored star: analyses ------------------------------------------------------------


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return A.customer_retention_by_cohort(star.fact_sales, star.dim_customer, star.dim_date)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return A.customer_value_scores(star.fact_sales, star.dim_customer, star.dim_date)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that orders share (stores the products of each order first)."""
    star = read_star(spark, folder)
    return A.products_bought_together(star.fact_sales, star.dim_product)


def forecast_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly forecast per region (stores the monthly sums first)."""
    star = read_star(spark, folder)
    return A.forecast_monthly_sales(star.fact_sales, star.dim_region, star.dim_date)


# --- approximate and sampled ------------------------------------------------------------


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_distinct_orders(read_star(spark, folder).fact_sales)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return S.approx_sales_quantiles(star.fact_sales, star.dim_product)


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent product keys (runs the candidate pass and the row count first)."""
    return S.approx_frequent_products(read_star(spark, folder).fact_sales)


def stratified_sample_fact(spark: SparkSession, folder: str) -> DataFrame:
    return S.stratified_sample_fact(read_star(spark, folder).fact_sales)
