"""Cleaning: header names, strict dates, typed lines and mode imputation.

The cleaned flat table has one row per kept line occurrence, columns named by
the cleaned export header, missing tokens as nulls, dates parsed and Sales as
the exact decimal of its text. Nulls are then filled with each column's most
frequent value over all kept rows (ties to the smallest value).

Modes are computed without ever gathering one column's values in one task:
first one aggregation counts nulls per column, then only the columns with
nulls are unpivoted into typed value slots and counted per (column, value)
with map-side combining, and a final min-by-struct aggregation keeps the most
frequent, smallest value of each column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import parse_dmy, parse_dmy_strict
from salesmart.functions.money import parse_sales
from salesmart.functions.text import clean_header_name, clean_name, null_if_missing
from salesmart.operators.validate import REASONS_COLUMN, checked_lines
from salesmart.schema import CLEAN_OF_RAW, EXPECTED_HEADER, WIDE_DECIMAL
from salesmart.session import Workspace, materialize
from salesmart.sources.exports import ORDER, header_names

# Cleaned columns in output order; Source_File and Line_No identify the line.
CLEAN_COLUMNS = ("Source_File", "Line_No") + EXPECTED_HEADER
IMPUTABLE = EXPECTED_HEADER
#: Raw names of the typed columns that tell which line a row is.
ADDRESS = {"Source_File": "file_name", "Line_No": "line_no", "Row_ID": "row_id"}


def normalize_columns(files: DataFrame) -> DataFrame:
    """One row per file and header position with the raw and cleaned name.

    Fails when two names of one file clean to the same text; the check runs
    as an aggregation per file, and the error names the file.
    """
    names = files.select(
        "file_name", F.posexplode(header_names("header_line")).alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header_name("raw_name").alias("clean_name"),
    )
    collisions = names.groupBy("file_name", "clean_name").agg(F.count(F.lit(1)).alias("n"))
    guard = collisions.where(F.col("n") > 1).select(
        F.raise_error(
            F.concat(F.lit("header names collide after cleaning in file "), F.col("file_name"))
        )
    )
    if guard.take(1):
        raise AssertionError("unreachable: collision guard should have raised")
    return names


def rename_clean(df: DataFrame) -> DataFrame:
    """Rename columns by the header rule, failing on a name collision."""
    cleaned = [clean_name(c) for c in df.columns]
    if len(set(cleaned)) != len(cleaned):
        raise ValueError(f"column names collide after cleaning: {df.columns}")
    return df.toDF(*cleaned)


def parse_dates(lines: DataFrame) -> DataFrame:
    """Strictly parsed order and ship dates of every line occurrence.

    Missing stays missing; any other unreadable text fails the query with an
    error showing the text.
    """
    return lines.select(
        "file_name",
        "line_no",
        parse_dmy_strict(null_if_missing("order_date"), "order date").alias("Order_Date"),
        parse_dmy_strict(null_if_missing("ship_date"), "ship date").alias("Ship_Date"),
    )


def typed_columns() -> list[Column]:
    """Typed cleaned columns of a raw line; dates and amounts that can't be read are null."""
    cols = [F.col("file_name").alias("Source_File"), F.col("line_no").alias("Line_No")]
    for raw, clean in CLEAN_OF_RAW.items():
        if raw == "row_id":
            cols.append(F.col(raw).cast("bigint").alias(clean))
        elif raw in ("order_date", "ship_date"):
            cols.append(parse_dmy(raw).alias(clean))
        elif raw == "sales":
            cols.append(parse_sales(raw).cast(WIDE_DECIMAL).alias(clean))
        else:
            cols.append(null_if_missing(raw).alias(clean))
    return cols


def kept_typed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid line occurrences, typed but not yet imputed, with their input order."""
    checked = checked_lines(lines, files, ordered=True)
    return checked.where(F.size(REASONS_COLUMN) == 0).select(*typed_columns(), ORDER)


_SLOTS = (
    ("s", T.StringType),
    ("d", T.DateType),
    ("n", T.DecimalType),
    ("i", T.IntegralType),
)


def _slot_of(dtype: T.DataType) -> str:
    for slot, kind in _SLOTS:
        if isinstance(dtype, kind):
            return slot
    raise TypeError(f"no mode slot for {dtype}")


def _slot_struct(df: DataFrame, column: str) -> Column:
    slot = _slot_of(df.schema[column].dataType)
    values = {
        "s": F.lit(None).cast("string"),
        "d": F.lit(None).cast("date"),
        "n": F.lit(None).cast(WIDE_DECIMAL),
        "i": F.lit(None).cast("bigint"),
    }
    target = {"s": "string", "d": "date", "n": WIDE_DECIMAL, "i": "bigint"}[slot]
    values[slot] = F.col(column).cast(target)
    return F.struct(F.lit(column).alias("column_name"), *[v.alias(k) for k, v in values.items()])


def null_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts, in one aggregation."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    ).first()
    return int(row["_rows"]), {c: int(row[c]) for c in columns}


#: Columns that name one value of one column.
SLOTS = ("column_name", "s", "d", "n", "i")
_SLOT_SCHEMA = "column_name string, s string, d date, n decimal(38,18), i bigint"


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each non-null value of each listed column, in typed slots.

    Rows: ``by``, for which values are counted apart, column_name, s, d, n, i
    (one slot filled) and cnt. Counts are combined map-side, so a frequent value
    costs one row per task.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], _SLOT_SCHEMA + ", cnt bigint")
    stacked = df.select(*by, F.explode(F.array(*[_slot_struct(df, c) for c in columns])).alias("v"))
    values = stacked.select(*by, "v.*").where(
        F.coalesce(F.col("s").isNotNull(), F.lit(False))
        | F.col("d").isNotNull()
        | F.col("n").isNotNull()
        | F.col("i").isNotNull()
    )
    return values.groupBy(*by, *SLOTS).agg(F.count(F.lit(1)).alias("cnt"))


def modes_of_counts(counts: DataFrame) -> DataFrame:
    """Most frequent value per column (ties to the smallest) from value counts."""
    summed = counts.groupBy("column_name", "s", "d", "n", "i").agg(F.sum("cnt").alias("cnt"))
    best = summed.groupBy("column_name").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), "s", "d", "n", "i")).alias("m")
    )
    return best.select("column_name", "m.s", "m.d", "m.n", "m.i")


def modes_so_far(counts: DataFrame, schema: T.StructType, columns: Sequence[str], place: str) -> DataFrame:
    """For each ``place``, the most frequent value of each column (ties to the smallest) up to it.

    ``counts`` holds value counts by place. As counts only grow, the mode is the
    best of all that any value had by then, so only values counted at a place are
    compared there. One row per place, with the columns under their own names.
    """
    so_far = Window.partitionBy(*SLOTS).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    total = counts.withColumn("_total", F.sum("cnt").over(so_far))
    ranked = F.struct((-F.col("_total")).alias("neg"), "s", "d", "n", "i")
    best = total.groupBy(place).agg(*[F.min(F.when(F.col("column_name") == c, ranked)).alias(c) for c in columns])
    until = Window.orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return best.select(place, *[F.min(c).over(until)[_slot_of(schema[c].dataType)].cast(schema[c].dataType).alias(c) for c in columns])


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each column (ties to the smallest).

    Result: column_name and the value in its typed slot (s, d, n or i).
    Columns with no non-null value are absent.
    """
    return modes_of_counts(value_counts(df, columns))


def fills_from_modes(modes: DataFrame, schema) -> dict:
    """Column -> fill value of a (small) modes frame, at most one row per column."""
    return {
        row["column_name"]: row[_slot_of(schema[row["column_name"]].dataType)]
        for row in modes.collect()
    }


def mode_fills(df: DataFrame, columns: Sequence[str] = IMPUTABLE) -> dict:
    """Fill value of each listed column that has nulls (absent when all null).

    At most one value per column reaches the driver.
    """
    _, nulls = null_counts(df, columns)
    needing = [c for c in columns if nulls[c] > 0]
    return fills_from_modes(column_modes(df, needing), df.schema)


def fill_nulls(df: DataFrame, fills: dict) -> DataFrame:
    """Replace nulls by the given per-column literals: a narrow projection."""
    out = []
    for c in df.columns:
        if c in fills:
            out.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_mode(df: DataFrame, columns: Sequence[str] = IMPUTABLE) -> DataFrame:
    """Fill each listed column's nulls with its mode; all-null columns stay null."""
    return fill_nulls(df, mode_fills(df, columns))


def _render_fill(column: str, dtype: T.DataType) -> Column:
    slot = _slot_of(dtype)
    if slot == "d":
        return F.date_format("d", "yyyy-MM-dd")
    if slot == "n":
        text = F.col("n").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
        return F.when(text.contains("."), trimmed).otherwise(text)
    if slot == "i":
        return F.col("i").cast("string")
    return F.col("s")


def mode_report(df: DataFrame, columns: Sequence[str] = IMPUTABLE) -> DataFrame:
    """Per column with nulls: null_count and the fill value rendered as text."""
    _, nulls = null_counts(df, columns)
    needing = [c for c in columns if nulls[c] > 0]
    spark = df.sparkSession
    base = spark.createDataFrame(
        [(c, nulls[c]) for c in needing], "column_name string, null_count bigint"
    )
    modes = column_modes(df, needing)
    rendered = modes.select(
        "column_name",
        F.coalesce(
            *[
                F.when(F.col("column_name") == c, _render_fill(c, df.schema[c].dataType))
                for c in needing
            ],
            F.lit(None).cast("string"),
        ).alias("fill_value")
        if needing
        else F.lit(None).cast("string").alias("fill_value"),
    )
    return base.join(F.broadcast(rendered), "column_name", "left")


def load_and_clean_ordered(
    lines: DataFrame, files: DataFrame, space: Workspace | None = None
) -> DataFrame:
    """Cleaned, imputed lines with the internal input-order column.

    The validated, typed lines are stored once; the null-count and mode
    passes, the filling projection and all later steps then read that copy by
    column instead of checking the raw lines again. The copy goes with
    ``space``; without one it is a checkpoint.
    """
    typed = kept_typed_lines(lines, files)
    return impute_mode(space.store(typed) if space else materialize(typed), IMPUTABLE)


def load_and_clean(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The typed, imputed flat sales table: one row per kept line occurrence."""
    return load_and_clean_ordered(lines, files).select(*CLEAN_COLUMNS)
