"""Load rules for raw export lines and the reports built on them.

A line occurrence fails a rule when:

* ``header``: its file's header, cleaned, is not the expected 18 names (or the
  file is not in the manifest, so no header is known);
* ``order_date`` / ``ship_date``: the text is present but not a real
  day-month-year date;
* ``sales``: the text is present but not a plain number, or does not fit
  DECIMAL(10,2) once rounded to cents;
* ``too_long``: some text field is longer than 255 characters;
* ``field_count``: its CSV record had more fields than the header allows
  (only lines read from CSV files can fail this rule).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_dmy
from salesmart.functions.money import parse_sales, sales_in_range
from salesmart.functions.text import is_missing
from salesmart.schema import MAX_TEXT_LENGTH, RAW_TEXT_COLUMNS, TOO_MANY_FIELDS
from salesmart.sources.exports import header_matches, with_file_facts

REASONS = ("header", "order_date", "ship_date", "sales", "too_long", "field_count")
REASONS_COLUMN = "_reasons"


def _bad_date(c: str) -> Column:
    return ~is_missing(c) & parse_dmy(c).isNull()


def _bad_sales(c: str) -> Column:
    return ~is_missing(c) & ~F.coalesce(sales_in_range(parse_sales(c)), F.lit(False))


def _too_long() -> Column:
    # Characters are only counted if some text has enough bytes for so many.
    most_bytes, most_characters = (F.greatest(*[size(c) for c in RAW_TEXT_COLUMNS]) for size in (F.octet_length, F.length))
    return (most_bytes > MAX_TEXT_LENGTH) & (most_characters > MAX_TEXT_LENGTH)


def _failures(counted_fields: bool) -> dict[str, Column]:
    """Per rule, the condition under which a line occurrence fails it (null: it doesn't)."""
    checks = {
        "header": ~F.coalesce(F.col("header_ok"), F.lit(False)),
        "order_date": _bad_date("order_date"),
        "ship_date": _bad_date("ship_date"),
        "sales": _bad_sales("sales"),
        "too_long": _too_long(),
    }
    if counted_fields:
        checks["field_count"] = F.col(TOO_MANY_FIELDS)
    return checks


def failed_rules(counted_fields: bool = False) -> Column:
    """Array of the rules a line occurrence fails, empty for a good line.

    Needs ``header_ok`` from ``with_file_facts`` next to the raw columns, and
    ``too_many_fields`` if ``counted_fields``.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _failures(counted_fields).items()]))


def passes_rules(counted_fields: bool = False) -> Column:
    """True when ``failed_rules`` would be empty, without building the array, which takes several times as long."""
    return reduce(Column.__and__, [~F.coalesce(cond, F.lit(False)) for cond in _failures(counted_fields).values()])


def checked_lines(lines: DataFrame, files: DataFrame, ordered: bool = False) -> DataFrame:
    """Raw lines with file facts, the array of failed rules and, if ``ordered``, input order."""
    return with_file_facts(lines, files, ordered).withColumn(
        REASONS_COLUMN, failed_rules(TOO_MANY_FIELDS in lines.columns)
    )


def rejected_occurrences(checked: DataFrame) -> DataFrame:
    """One row per failing line occurrence and rule (repeated ingests repeat)."""
    return checked.where(F.size(REASONS_COLUMN) > 0).select(
        "file_name",
        "line_no",
        "row_id",
        F.explode(REASONS_COLUMN).alias("reason"),
    )


def validate_order_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each failing (file_name, line_no, reason) once, with the line's row_id."""
    rejected = rejected_occurrences(checked_lines(lines, files))
    return rejected.dropDuplicates(["file_name", "line_no", "reason"]).select(
        "file_name", "line_no", "reason", "row_id"
    )


def rejected_lines_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file and failed rule: distinct rejected lines and their occurrences.

    Shows which deliveries need to be sent again and why; counts are
    aggregated map-side per (file, rule), so a large file costs one row per
    task before the shuffle.
    """
    rejected = rejected_occurrences(checked_lines(lines, files))
    return (
        rejected.groupBy("file_name", "reason")
        .agg(
            F.count_distinct("line_no").alias("lines"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        .orderBy("file_name", "reason")
    )


def export_manifest_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile each delivered file with its declared line count and header.

    Line counts are aggregated per file before meeting the manifest, so the
    join sees one row per file however the lines are skewed across files.
    """
    received = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    listed = files.select(
        "file_name",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        F.col("header_line"),
        F.lit(True).alias("_listed"),
    )
    joined = listed.join(received, "file_name", "full")
    lines_received = F.coalesce(F.col("lines_received"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        lines_received.alias("lines_received"),
        distinct_lines.alias("distinct_lines"),
        (lines_received - distinct_lines).alias("repeated_lines"),
        F.col("declared_rows"),
        F.when(F.col("declared_rows").isNotNull(), distinct_lines == F.col("declared_rows")).alias(
            "count_matches"
        ),
        F.when(F.col("_listed"), header_matches("header_line")).alias("header_ok"),
    )


def null_profile(lines: DataFrame) -> DataFrame:
    """Per raw column: nulls, missing tokens, padded values and distinct real values.

    The plain counts come from one aggregation. Distinct real values come
    from one stacked (column, value) aggregation, combined map-side, counted
    per column; every column is compared as its own text, which keeps
    distinctness for the two integer columns.
    """
    text = set(RAW_TEXT_COLUMNS) | {"file_name"}
    counts = []
    real_values = []
    for c in lines.columns:
        col = F.col(c)
        if c in text:
            token = is_missing(c) & col.isNotNull()
            padded = F.coalesce(col.rlike(r"^\s|\s$"), F.lit(False))
            real = F.when(~is_missing(c), col)
        else:
            token, padded, real = F.lit(False), F.lit(False), col.cast("string")
        counts += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(token).alias(f"{c}__missing_tokens"),
            F.count_if(padded).alias(f"{c}__padded"),
        ]
        real_values.append(F.struct(F.lit(c).alias("column_name"), real.alias("value")))
    wide = lines.agg(*counts)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__missing_tokens").alias("missing_tokens"),
                    F.col(f"{c}__padded").alias("padded"),
                )
                for c in lines.columns
            ]
        )
    )
    plain = wide.select(stacked.alias("p")).select("p.*")
    distinct = (
        lines.select(F.explode(F.array(*real_values)).alias("v"))
        .select("v.column_name", "v.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return plain.join(distinct, "column_name", "left").select(
        "column_name",
        "nulls",
        "missing_tokens",
        "padded",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def ship_before_order_lines(lines: DataFrame) -> DataFrame:
    """Raw lines shipped before they were ordered, or with unreadable dates."""
    od, sd = parse_dmy("order_date"), parse_dmy("ship_date")
    unreadable = (~is_missing("order_date") & od.isNull()) | (~is_missing("ship_date") & sd.isNull())
    early = od.isNotNull() & sd.isNotNull() & (sd < od)
    flagged = lines.select(
        "file_name",
        "line_no",
        F.when(unreadable, F.lit("unreadable"))
        .when(early, F.lit("ship_before_order"))
        .alias("problem"),
        F.when(~unreadable & early, F.date_diff(od, sd)).cast("int").alias("days_early"),
    )
    return flagged.where(F.col("problem").isNotNull()).dropDuplicates(["file_name", "line_no"])
