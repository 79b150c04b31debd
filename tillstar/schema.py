"""Schema definitions for order lines, warehouse tables and source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 4)
FRACTION = DecimalType(4, 2)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Order line columns, in the order they appear in the extracts.
LINE_TYPES: dict[str, DataType] = {
    "row_id": BIGINT,
    "order_id": TEXT,
    "order_date": DATE,
    "ship_date": DATE,
    "ship_mode": TEXT,
    "customer_id": TEXT,
    "customer_name": TEXT,
    "segment": TEXT,
    "country": TEXT,
    "city": TEXT,
    "state": TEXT,
    "postal_code": TEXT,
    "region": TEXT,
    "product_id": TEXT,
    "category": TEXT,
    "sub_category": TEXT,
    "product_name": TEXT,
    "sales": AMOUNT,
    "quantity": INT,
    "discount": FRACTION,
    "profit": AMOUNT,
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_MEASURES = ("sales", "quantity", "discount", "profit")

# Maximum length, in characters, of each string column in the staging table.
STAGING_MAX_LENGTHS = {
    "order_id": 20,
    "ship_mode": 30,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 10,
    "region": 20,
    "product_id": 30,
    "category": 30,
    "sub_category": 30,
    "product_name": 255,
}

# Order line columns in analyst datasets, which use spreadsheet numeric types.
ANALYST_LINE_TYPES = LINE_TYPES | {
    "postal_code": DOUBLE,
    "sales": DOUBLE,
    "quantity": BIGINT,
    "discount": DOUBLE,
    "profit": DOUBLE,
}


def _line_types(*names: str) -> dict[str, DataType]:
    return {name: LINE_TYPES[name] for name in names}


STAGING = "staging_lines"
FACT = "fact_sales"

STAR_SCHEMAS = {
    "dim_customer": struct_of(
        customer_key=BIGINT, **_line_types("customer_id", "customer_name", "segment")
    ),
    "dim_product": struct_of(
        product_key=BIGINT,
        **_line_types("product_id", "product_name", "category", "sub_category"),
    ),
    "dim_location": struct_of(
        location_key=BIGINT,
        **_line_types("city", "state", "postal_code", "region", "country"),
    ),
    "dim_ship_mode": struct_of(ship_mode_key=BIGINT, ship_mode=TEXT),
    "dim_date": struct_of(
        date_key=BIGINT,
        full_date=DATE,
        day_num=INT,
        month_num=INT,
        month_name=TEXT,
        calendar_quarter=INT,
        calendar_year=INT,
    ),
    FACT: struct_of(
        sales_key=BIGINT,
        order_id=TEXT,
        order_date_key=BIGINT,
        ship_date_key=BIGINT,
        customer_key=BIGINT,
        product_key=BIGINT,
        location_key=BIGINT,
        ship_mode_key=BIGINT,
        **_line_types(*LINE_MEASURES),
    ),
}

WAREHOUSE_SCHEMAS = {STAGING: struct_of(**LINE_TYPES), **STAR_SCHEMAS}

FEED_SCHEMA = struct_of(
    arrival_no=BIGINT, load_no=INT, received_at=TIMESTAMP, **LINE_TYPES
)

TABLE_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    "order_feed": FEED_SCHEMA,
    "order_sheet": struct_of(
        unnamed_0=BIGINT,
        **ANALYST_LINE_TYPES | {"order_date": TIMESTAMP, "ship_date": TIMESTAMP},
    ),
    "extract_lines": struct_of(
        file_name=TEXT, line_no=BIGINT, load_no=INT, line_text=TEXT
    ),
    "kpi_periods": struct_of(period_id=BIGINT, start_date=DATE, end_date=DATE),
}
