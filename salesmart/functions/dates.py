"""Day-month-year date text and integer yyyymmdd keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, four-digit year, hyphen separated.
DMY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
DMY_FORMAT = "d-M-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c: Column | str) -> Column:
    """Date of day-month-year text, or null when the text is not a real date in that form."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, DMY_FORMAT))


def is_dmy_date(c: Column | str) -> Column:
    return parse_dmy(c).isNotNull()


def parse_dmy_strict(c: Column | str, what: str) -> Column:
    """As ``parse_dmy`` for present text, but an unreadable text fails the query.

    ``c`` must already be null for missing values.
    """
    c = _col(c)
    parsed = parse_dmy(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), c, F.lit("'"))).cast("date"),
        )
    )


def date_key(d: Column | str) -> Column:
    """Integer yyyymmdd key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: Column | str) -> Column:
    """Date of an integer yyyymmdd key, or null when the key is not a valid date."""
    k = _col(k)
    return F.when(k.between(10_000_101, 99_991_231), F.try_to_date(k.cast("string"), "yyyyMMdd"))
