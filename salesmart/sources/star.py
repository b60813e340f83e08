"""Reading a stored star for reporting, and running SQL against it.

Stored tables may use the warehouse DDL names (``CustomerKey``) or snake case
(``customer_key``); ``canonical`` renames either to snake case, which is what
all reports read. Scans stay lazy, so each report only reads the columns it
uses and Parquet prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.model import Star
from salesmart.schema import DIMENSION_KEY, STAR_TABLES, canonical_name
from salesmart.sources.exports import read_table


def canonical(df: DataFrame) -> DataFrame:
    """Rename every known star column to its snake-case name."""
    return df.toDF(*[canonical_name(c) for c in df.columns])


class StoredStar(Star):
    """A stored star whose tables are opened on first use, in snake-case naming.

    Opening a Parquet table reads its footer, so a report that needs two
    tables opens only those two.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._open = spark, folder, {}

    def __getattribute__(self, name: str):
        if name in STAR_TABLES:
            opened = object.__getattribute__(self, "_open")
            if name not in opened:
                spark = object.__getattribute__(self, "_spark")
                folder = object.__getattribute__(self, "_folder")
                opened[name] = canonical(read_table(spark, folder, name))
            return opened[name]
        return object.__getattribute__(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in STAR_TABLES}


def read_star(spark: SparkSession, folder: str) -> Star:
    """The six stored star tables under ``folder``, opened lazily, in snake-case naming."""
    return StoredStar(spark, folder)


def canonical_star(star: Star) -> Star:
    return Star(**{t: canonical(df) for t, df in star.tables().items()})


def register_star(star: Star, prefix: str = "") -> None:
    """Expose the six tables as temporary views named after the tables."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)


def sql_source(spark: SparkSession, star: Star, query: str) -> DataFrame:
    """Run a caller's SQL over the star's six tables, visible under their names."""
    register_star(star)
    return spark.sql(query)


_FIRST_COLUMN = dict(DIMENSION_KEY, fact_sales="order_id")


def load_star(star: Star) -> DataFrame:
    """Row count and distinct non-null first-column values of each stored table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(_FIRST_COLUMN[name]).alias("distinct_keys"),
        )
        for name, df in star.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
