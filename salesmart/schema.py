"""Column names, types and fixed vocabularies of the sales warehouse.

Two namings meet here. Raw export lines and the stored star use lower snake
case (``customer_key``). The cleaned flat table and the star this library
builds use the export's cleaned header names and the warehouse DDL names
(``Customer_ID``, ``CustomerKey``). ``canonical_name`` maps any of them to
snake case so stored tables can be read whatever convention wrote them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Tokens that mean "missing" in a raw export field, compared exactly (no
# trimming): the default NA strings of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Header names an export must have once spaces and hyphens become underscores.
EXPECTED_HEADER = (
    "Row_ID",
    "Order_ID",
    "Order_Date",
    "Ship_Date",
    "Ship_Mode",
    "Customer_ID",
    "Customer_Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal_Code",
    "Region",
    "Product_ID",
    "Category",
    "Sub_Category",
    "Product_Name",
    "Sales",
)

# Raw order-line columns holding exported text, in export order (row_id is the
# only typed field of a raw line).
RAW_TEXT_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)

RAW_COLUMNS = ("row_id", "file_name", "line_no") + RAW_TEXT_COLUMNS

# Marks lines of CSV files whose record had more fields than an export has.
TOO_MANY_FIELDS = "too_many_fields"

# Cleaned name of each raw field, in export order.
CLEAN_OF_RAW = dict(zip(("row_id",) + RAW_TEXT_COLUMNS, EXPECTED_HEADER))

MAX_TEXT_LENGTH = 255  # VARCHAR(255) of the warehouse
MAX_SALES_INTEGER_DIGITS = 8  # DECIMAL(10,2)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

WIDE_DECIMAL = T.DecimalType(38, 18)  # exact amount parsed from text
MONEY = T.DecimalType(10, 2)  # stored amount
MONEY_SUM = T.DecimalType(20, 2)  # every reported sum

CUSTOMER_ATTRS = ("Customer_ID", "Customer_Name", "Segment")
PRODUCT_ATTRS = ("Product_ID", "Category", "Sub_Category", "Product_Name")
SHIPPING_ATTRS = ("Ship_Mode",)
REGION_ATTRS = ("Country", "City", "State", "Postal_Code", "Region")

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType()

# Warehouse DDL: the six star tables, columns in declared order.
STAR_COLUMNS = {
    "dim_customer": (("CustomerKey", _I), ("Customer_ID", _S), ("Customer_Name", _S), ("Segment", _S)),
    "dim_product": (
        ("ProductKey", _I),
        ("Product_ID", _S),
        ("Category", _S),
        ("Sub_Category", _S),
        ("Product_Name", _S),
    ),
    "dim_shipping": (("ShippingKey", _I), ("Ship_Mode", _S)),
    "dim_region": (
        ("RegionKey", _I),
        ("Country", _S),
        ("City", _S),
        ("State", _S),
        ("Postal_Code", _S),
        ("Region", _S),
    ),
    "dim_date": (
        ("DateKey", _I),
        ("Date", _D),
        ("Day", _I),
        ("Month", _I),
        ("Quarter", _I),
        ("Year", _I),
        ("Month_Name", _S),
        ("Day_Of_Week", _S),
        ("Day_Of_Year", _I),
        ("Is_Weekend", _B),
    ),
    "fact_sales": (
        ("Order_ID", _S),
        ("OrderDateKey", _I),
        ("ShipDateKey", _I),
        ("CustomerKey", _I),
        ("ProductKey", _I),
        ("ShippingKey", _I),
        ("RegionKey", _I),
        ("Sales", MONEY),
    ),
}

STAR_TABLES = ("dim_customer", "dim_product", "dim_shipping", "dim_region", "dim_date", "fact_sales")
DIMENSIONS = STAR_TABLES[:-1]

# Primary key of each dimension in the stored (snake case) naming.
DIMENSION_KEY = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_shipping": "shipping_key",
    "dim_region": "region_key",
    "dim_date": "date_key",
}

# Fact foreign key -> (dimension, dimension key), stored naming. ship_date_key
# deliberately has no constraint in the warehouse.
FACT_FOREIGN_KEYS = {
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "shipping_key": ("dim_shipping", "shipping_key"),
    "region_key": ("dim_region", "region_key"),
    "order_date_key": ("dim_date", "date_key"),
}


def star_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in STAR_COLUMNS[table]])


def _squash(name: str) -> str:
    return name.replace("_", "").lower()


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and name[i - 1] != "_" and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("__", "_")


# Every stored star column in snake case, keyed by its squashed form.
_CANONICAL = {}
for _columns in STAR_COLUMNS.values():
    for _name, _type in _columns:
        _CANONICAL[_squash(_name)] = _snake(_name)


def canonical_name(name: str) -> str:
    """Snake-case star column for any spelling (``CustomerKey`` -> ``customer_key``)."""
    return _CANONICAL.get(_squash(name), name)


def ddl_name(table: str, name: str) -> str | None:
    """Declared warehouse column of ``table`` matching ``name`` without case or underscores."""
    for field in star_schema(table).fields:
        if _squash(field.name) == _squash(name):
            return field.name
    return None
