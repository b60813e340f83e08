"""Stored sales against their export lines, on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from salesmart.plans.reconcile import reconcile_sales
from salesmart.sources.exports import ORDER

CLEAN = f"Row_ID bigint, Source_File string, Line_No bigint, Sales decimal(38,18), {ORDER} bigint"
STORED = "Source_File string, Line_No bigint, Sales decimal(10,2)"


def test_each_problem_is_found_on_its_own(spark):
    lines = [
        (1, "a", 1, "5.005", 1),  # stored once, rounded: nothing to report
        (2, "a", 2, "7", 2),  # missing
        (3, "a", 3, "8", 3),  # delivered again in b with another amount, stored from both
        (3, "b", 1, "9", 5),
        (4, "a", 4, "1", 4),  # taken in twice, stored once with another amount
        (4, "a", 4, "1", 4),
        (5, "b", 2, "2", 6),  # stored twice, once without an amount
        (6, "b", 3, "3", 7),  # delivered twice, stored once from the later line
        (6, "b", 4, "4", 8),
    ]
    stored = [("a", 1, "5.01"), ("a", 3, "8"), ("b", 1, "9"), ("a", 4, "-1"), ("b", 2, "2"), ("b", 2, None), ("b", 4, "4"), ("z", 1, "6")]
    amount = lambda text: None if text is None else Decimal(text)
    clean = spark.createDataFrame([(r, f, n, amount(s), o) for r, f, n, s, o in lines], CLEAN)
    fact = spark.createDataFrame([(f, n, amount(s)) for f, n, s in stored], STORED)
    found = {(r["Row_ID"], r["problem"]): tuple(r)[2:] for r in reconcile_sales(fact, clean).collect()}
    assert found == {
        (2, "missing"): (0, Decimal(0), Decimal(7)),
        (3, "repeated"): (2, Decimal(17), Decimal(8)),
        (4, "changed"): (1, Decimal(-1), Decimal(1)),
        (5, "repeated"): (2, Decimal(2), Decimal(2)),
        (5, "changed"): (2, Decimal(2), Decimal(2)),
        (None, "unknown"): (1, Decimal(6), None),
    }
    assert reconcile_sales(fact.limit(0), clean.limit(0)).isEmpty()
