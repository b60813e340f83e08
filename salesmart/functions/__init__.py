"""Column expressions shared by the jobs: missing tokens, strict dates, money."""

from salesmart.functions.dates import date_key, date_of_key, is_dmy_date, parse_dmy, parse_dmy_strict
from salesmart.functions.money import cents, is_sales_text, parse_sales, sales_in_range
from salesmart.functions.text import clean_header_name, is_missing, null_if_missing

__all__ = [
    "cents",
    "clean_header_name",
    "date_key",
    "date_of_key",
    "is_dmy_date",
    "is_missing",
    "is_sales_text",
    "null_if_missing",
    "parse_dmy",
    "parse_dmy_strict",
    "parse_sales",
    "sales_in_range",
]
