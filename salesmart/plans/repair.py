"""Repair of a star that was stored without checks.

The repaired star keeps its declared keys: one row per dimension key, a calendar
without gaps, no fact row twice and no fact key without its dimension row. What
was taken out is kept beside it: ``<table>_removed`` has each removed row with
its number of copies, ``fact_sales_cleared_keys`` the fact rows that lost a key
with the keys they had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_of_key
from salesmart.operators import integrity as I
from salesmart.operators.joins import skew_join
from salesmart.operators.model import Star, calendar_between
from salesmart.schema import DIMENSION_KEY, FACT_FOREIGN_KEYS, STAR_TABLES, canonical_name
from salesmart.session import Workspace
from salesmart.sources import warehouse as W


def _untidiness(column: str, dtype: str) -> Column:
    """1 for a missing text or one in a single case, which later copies of a member have."""
    c = F.col(column)
    if dtype != "string":
        return c.isNull().cast("int")
    return F.coalesce((c == F.upper(c)) | (c == F.lower(c)), F.lit(True)).cast("int")


def one_row_per_key(dimension: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(kept, removed) rows of a dimension; removed ones carry their number of ``copies``.

    Of several rows with one key the tidiest stays (texts present and in mixed
    case), then the least by its columns. Rows without a key are removed.
    """
    columns = dimension.columns
    copies = dimension.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    untidy = reduce(lambda a, b: a + b, [_untidiness(c, t) for c, t in dimension.dtypes])
    rank = F.struct(untidy.alias("_untidy"), *columns)
    best = copies.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(rank).alias("_best"))
    kept = best.select("_best.*").drop("_untidy")
    compared = copies.withColumn("_rank", rank).join(best, F.col(key) == F.col("_key"), "left")
    stays = F.col("_rank").eqNullSafe(F.col("_best"))
    left_over = compared.withColumn("copies", F.col("copies") - stays.cast("int"))
    return kept, left_over.where(F.col("copies") > 0).select(*columns, "copies")


def missing_days(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Calendar rows for days without one, from the first to the last date any key names."""
    keys = dates.select("date_key")
    for column in ("order_date_key", "ship_date_key"):
        keys = keys.union(fact.select(column))
    day = date_of_key("date_key")
    days = calendar_between(keys.agg(F.min(day).alias("lo"), F.max(day).alias("hi")))
    days = days.toDF(*[canonical_name(c) for c in days.columns])
    days = days.select(*[F.col(c).cast(t).alias(c) for c, t in dates.dtypes])
    return days.join(dates.select("date_key"), "date_key", "left_anti").select(dates.columns)


def _known_keys_only(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``fact`` with keys that no dimension row has moved to ``cleared_<key>``."""
    for column, (table, key) in FACT_FOREIGN_KEYS.items():
        known = dimensions[table].select(F.col(key).alias("_known"))
        fact = skew_join(fact, known, column, "_known", "left", null_safe=False)
        lost = F.when(F.col("_known").isNull(), F.col(column))
        fact = fact.withColumn(f"cleared_{column}", lost)
        fact = fact.withColumn(column, F.when(F.col("_known").isNotNull(), F.col(column))).drop("_known")
    return fact


def repair_star(spark: SparkSession, star: Star, location: str) -> DataFrame:
    """Write the repaired ``star`` and what was taken out of it under ``location``, a new folder.

    Amounts never change, and a sale whose key is unknown keeps its row with
    that key null. Fails if the repaired star doesn't pass the key checks.
    Returns per table: rows before, removed, added and after, and keys cleared.
    """
    with Workspace(spark, "repair") as space:
        kept, removed, added = {}, {}, {}
        for table, key in DIMENSION_KEY.items():
            rows, removed[table] = one_row_per_key(getattr(star, table), key)
            kept[table] = space.store(rows)
        added["dim_date"] = space.store(missing_days(kept["dim_date"], star.fact_sales))
        tables = dict(kept, dim_date=kept["dim_date"].unionByName(added["dim_date"]))

        columns = star.fact_sales.columns
        distinct = space.store(star.fact_sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))
        repeated = distinct.where(F.col("copies") > 1).withColumn("copies", F.col("copies") - 1)
        removed["fact_sales"] = repeated
        fact = space.store(_known_keys_only(distinct.drop("copies"), tables))
        cleared = [f"cleared_{c}" for c in FACT_FOREIGN_KEYS]
        tables["fact_sales"] = fact.select(columns)

        side = {f"{t}_removed": rows for t, rows in removed.items()}
        side["fact_sales_cleared_keys"] = fact.where(F.coalesce(*cleared).isNotNull())
        W.write_tables(side, location, "error")
        W.write_tables({t: tables[t] for t in STAR_TABLES}, location, "error")

        repaired = Star(**{t: spark.read.parquet(W.table_path(location, t)) for t in STAR_TABLES})
        for check in (I.check_primary_keys, I.check_foreign_keys):
            problems = check(repaired).take(3)
            if problems:
                raise RuntimeError(f"the repaired star at {location} fails {check.__name__}: {problems}")

        counts = []
        for table in STAR_TABLES:
            taken = spark.read.parquet(W.table_path(location, f"{table}_removed")).agg(F.sum("copies")).first()[0] or 0
            new = added[table].count() if table in added else 0
            after = getattr(repaired, table).count()
            keys = sum(fact.agg(*[F.count(c) for c in cleared]).first()) if table == "fact_sales" else 0
            counts.append((table, getattr(star, table).count(), taken, new, keys, after))
    return spark.createDataFrame(
        counts,
        "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, keys_cleared bigint, rows_after bigint",
    )
