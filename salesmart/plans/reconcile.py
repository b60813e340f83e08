"""Stored sales traced back to their export lines, to find what is missing, repeated or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import cents
from salesmart.operators.model import LINEAGE
from salesmart.schema import MONEY_SUM
from salesmart.sources.exports import ORDER


def reconcile_sales(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Sales whose stored rows are not what their export lines should have left: one row per sale and problem.

    ``stored`` holds fact rows with Sales, Source_File and Line_No, ``clean`` the
    cleaned lines with their input order. A sale is a Row_ID; however often its
    lines came, it should be stored once. Problems:

    * ``missing``: no stored row
    * ``repeated``: more than one
    * ``changed``: a stored row's amount is not that of its line, in cents
    * ``unknown``: stored rows that no export line explains, together under a null Row_ID

    Also returned are the number and sum of the sale's stored rows, and the
    amount of its first line. Both sides have one row per line, or line and
    amount, before they meet, so no key of the join is frequent.
    """
    lines = clean.groupBy(*LINEAGE).agg(
        F.min("Row_ID").alias("Row_ID"), F.min(cents("Sales")).alias("expected"), F.min(ORDER).alias("first"), F.lit(True).alias("exported")
    )
    rows = stored.groupBy(*LINEAGE, "Sales").agg(F.count("*").alias("rows"))
    same_line = [rows[c].eqNullSafe(lines[c]) for c in LINEAGE]
    traced = rows.join(lines, same_line, "full").select("Row_ID", "expected", "first", "exported", "Sales", "rows")
    known = F.coalesce("exported", F.lit(False)).alias("known")
    differs = F.col("rows").isNotNull() & ~F.col("Sales").eqNullSafe(F.col("expected"))
    sales = traced.groupBy("Row_ID", known).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.col("Sales") * F.col("rows")), F.lit(0)).cast(MONEY_SUM).alias("stored_sales"),
        F.min_by("expected", "first").cast(MONEY_SUM).alias("expected_sales"),
        F.bool_or(differs).alias("differs"),
    )
    problems = F.array(
        F.when(F.col("known") & (F.col("stored_rows") == 0), "missing"),
        F.when(F.col("known") & (F.col("stored_rows") > 1), "repeated"),
        F.when(F.col("known") & F.col("differs"), "changed"),
        F.when(~F.col("known"), "unknown"),
    )
    found = sales.withColumn("problem", F.explode(F.array_compact(problems)))
    return found.select("Row_ID", "problem", "stored_rows", "stored_sales", "expected_sales")
