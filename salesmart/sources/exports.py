"""Raw export layer: delivered order lines and the manifest of export files.

Every raw line is addressed by ``(file_name, line_no)``; equal addresses are
repeated ingests of one line. Input order, used wherever "first appearance"
matters, is files by ``delivered_at`` then ``file_name`` (files missing from
the manifest last), then lines by ``line_no``. Where lines are grouped by it,
it is one number: the file's rank in delivery order, then the line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesmart.functions.text import clean_header_name
from salesmart.operators.joins import skew_join
from salesmart.operators.keys import number_in_order
from salesmart.schema import EXPECTED_HEADER, RAW_COLUMNS

ORDER = "_input_order"
#: Bits of the line number in the input order; the file's rank has the others.
LINE_BITS = 36


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``folder``, stored as ``name.parquet`` or as ``name``."""
    base = f"{folder.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{base}.parquet")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return spark.read.parquet(base)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the default parallelism.

    Large inputs already scan as many splits and pass through unchanged; an
    input stored as a few big row groups would otherwise run its CPU-heavy
    checks in a few tasks, so it is redistributed round-robin.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "order_lines").select(*RAW_COLUMNS))


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def header_names(header_line: Column | str) -> Column:
    """Array of raw header names of a comma-separated header line."""
    c = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(c, ",", -1)


def header_matches(header_line: Column | str) -> Column:
    """True when the cleaned header names equal the expected export columns."""
    # Cleaning leaves commas alone, so the names are cleaned and compared as one text.
    return clean_header_name(header_line) == F.lit(",".join(EXPECTED_HEADER))


def input_order(delivered_at: Column, file_name: Column, line_no: Column) -> Column:
    """Sortable position of a line occurrence in delivery order."""
    return F.struct(
        delivered_at.isNull().alias("unlisted"),
        delivered_at.alias("delivered_at"),
        file_name.alias("file_name"),
        line_no.alias("line_no"),
    )


def with_file_facts(lines: DataFrame, files: DataFrame, ordered: bool = False) -> DataFrame:
    """Lines with ``delivered_at`` and ``header_ok`` (null for unlisted files).

    ``ordered`` adds the input order as one number, which ranks the files
    first; lines of unlisted files, which no load keeps, have none. The manifest
    has one row per file and is normally broadcast; a manifest too big to
    broadcast is joined with hot files salted.
    """
    facts = files.select(
        F.col("file_name").alias("_file"),
        F.col("delivered_at"),
        header_matches("header_line").alias("header_ok"),
    )
    if ordered:
        facts = facts.withColumn("_undated", F.col("delivered_at").isNull())
        facts = number_in_order(facts, ["_undated", "delivered_at", "_file"], "_rank").drop("_undated")
    joined = skew_join(lines, facts, "file_name", "_file", "left", null_safe=False).drop("_file")
    if not ordered:
        return joined
    line = F.coalesce("line_no", F.lit(0))
    order = F.when(line < 2**LINE_BITS, F.shiftleft("_rank", LINE_BITS) + line).otherwise(
        F.raise_error(F.concat(F.lit("line number too large in file "), "file_name")).cast("long")
    )
    return joined.withColumn(ORDER, order).drop("_rank")
