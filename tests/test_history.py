"""Dated customer and product versions, and monthly sales as once known, against known answers and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from salesmart.operators import clean as C
from salesmart.plans import history
from salesmart.schema import CUSTOMER_ATTRS, EXPECTED_HEADER, PRODUCT_ATTRS, RAW_COLUMNS
from salesmart.sources.exports import ORDER, read_export_files, read_order_lines

LINES = ", ".join(f"{c} {'bigint' if c in ('row_id', 'line_no') else 'string'}" for c in RAW_COLUMNS)
FILES = "file_name string, delivered_at timestamp_ntz, header_line string, declared_rows bigint, source_system string"
CENT = Decimal("0.01")


def _line(row, file, order_date, customer="C-1", name="Ann Lee", segment="Consumer", sales="10.00"):
    # Made-up order lines for the test.
    place = ("US", "Austin", "Texas", "02108", "Central")
    return (row, file, row, f"O-{row}", order_date, order_date, "First Class", customer, name, segment, *place, "P-1", "Office", "Paper", "Pad", sales)


def _frames(spark, lines, delivered):
    files = [(name, when, ",".join(EXPECTED_HEADER), None, "web-shop") for name, when in delivered.items()]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(files, FILES)


def _versions(rows, attrs):
    """Versions by going through the lines one at a time, for data where nothing marks filled lines."""
    last = defaultdict(dict)
    for r in rows:
        last[r[attrs[0]]][r["Order_Date"]] = [r[a] for a in attrs[1:]]
    versions = {}
    for business_id, days in last.items():
        versions[business_id] = found = []
        for day in sorted(days):
            if not found or found[-1][1] != days[day]:
                found.append([day, days[day], 0])
    for r in rows:
        found = versions[r[attrs[0]]]
        [v for v in found if v[0] <= r["Order_Date"]][-1][2] += 1
    return {(i, day, *values, n) for i, found in versions.items() for day, values, n in found}


def test_stored_exports_against_brute_force(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    lines, files = read_order_lines(spark, folder), read_export_files(spark, folder)
    complete = lines.dropna()
    for c in RAW_COLUMNS[3:]:
        complete = complete.where(~complete[c].isin("", "NA", "N/A", "NULL", "NaN", "None", "n/a", "nan", "null"))
    clean = C.load_and_clean_ordered(complete, files).orderBy(ORDER)
    rows = clean.collect()
    assert len(rows) > 100
    found = history.build_star_with_history(spark, complete, files, f"{scratch}/star").collect()
    for dimension, attrs in (("customer", CUSTOMER_ATTRS), ("product", PRODUCT_ATTRS)):
        versions = {(r["business_id"], r["valid_from"], *r["attributes"], r["fact_rows"]) for r in found if r["dimension"] == dimension}
        assert versions == _versions(rows, attrs)

    delivered = {r["file_name"]: r["delivered_at"] for r in files.collect()}
    sums, seen = defaultdict(Decimal), set()
    for r in rows:
        if r["Row_ID"] not in seen:
            seen.add(r["Row_ID"])
            known, day = delivered[r["Source_File"]], r["Order_Date"]
            sums[day.year, day.month, known.year, known.month] += r["Sales"].quantize(CENT, ROUND_HALF_UP)
    known = history.monthly_sales_as_known(clean, files).collect()
    assert {tuple(r)[:4]: r["sales_added"] for r in known} == sums
    for r in known:
        of_month = {k[2:]: v for k, v in sums.items() if k[:2] == (r["Year"], r["Month"])}
        assert r["sales_known"] == sum(v for k, v in of_month.items() if k <= (r["known_year"], r["known_month"]))
        total = sum(of_month.values())
        assert r["share_known"] == (float(r["sales_known"]) / float(total) if total else None)
