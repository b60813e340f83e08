"""Text rules of raw export fields and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MISSING_TOKENS


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_LIST = ", ".join(_sql_text(t) for t in MISSING_TOKENS)
_TOKEN_BYTES = max(len(t.encode()) for t in MISSING_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when a raw field is null or exactly one of the missing-value tokens.

    For a column name the test is sent as one SQL expression, which keeps
    plan building cheap when it is applied to many columns. Longer texts than any
    token are not compared with them.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"({name} IS NULL OR (octet_length({name}) <= {_TOKEN_BYTES} AND {name} IN ({_TOKEN_LIST})))")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    missing = is_missing(c)
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~missing, c)


def clean_header_name(c: Column | str) -> Column:
    """Replace every space and every hyphen of a header name with one underscore."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, " -", "__")


def clean_name(name: str) -> str:
    """Python form of ``clean_header_name`` for column names known on the driver."""
    return name.replace(" ", "_").replace("-", "_")
