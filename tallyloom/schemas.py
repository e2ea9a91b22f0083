"""Explicit schemas for the input tables and the warehouse's sales table. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 21 fields of an order line, in export column order.
ORDER_LINES = _build_schema(
    row_id=StringType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    segment=StringType(),
    country=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=StringType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales=DoubleType(),
    quantity=LongType(),
    discount=DoubleType(),
    profit=DoubleType(),
)
RECORD_FIELDS = tuple(ORDER_LINES.names)
DATE_FIELDS = ("order_date", "ship_date")

# Descriptive attributes of the shipment, customer, location and product.
LABEL_FIELDS = RECORD_FIELDS[
    RECORD_FIELDS.index("ship_mode") : RECORD_FIELDS.index("sales")
]

RAW_RECORDS = _build_schema(**dict.fromkeys(RECORD_FIELDS, StringType()))

# The eight columns of the warehouse's sales table.
SALES_DATA = _build_schema(
    row_id=StringType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    sales=DoubleType(),
    quantity=LongType(),
    profit=DoubleType(),
    profit_margin=DoubleType(),
)
SALES_COLUMNS = tuple(SALES_DATA.names)

CSV_LINES = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    uploaded_at=TimestampType(),
    line_text=StringType(),
)

SALE_MESSAGES = _build_schema(
    message_id=LongType(),
    published_at=TimestampType(),
    store_id=LongType(),
    sold_at=TimestampType(),
    payload=StringType(),
)

INPUT_TABLES = {
    "csv_lines": CSV_LINES,
    "raw_records": RAW_RECORDS,
    "sales_data": SALES_DATA,
    "order_lines": ORDER_LINES,
    "sale_messages": SALE_MESSAGES,
}
