"""Schemas, keys and length limits shared across the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
ID_LIST = ArrayType(BIGINT)

PRICE = DecimalType(10, 2)
LINE_TOTAL = DecimalType(20, 2)
MONEY = DecimalType(38, 2)

# Maximum string lengths, in code points, accepted by the master tables and the warehouse.
MASTER_NAME_LIMIT = 250
WAREHOUSE_NAME_LIMIT = 100
GENDER_LIMIT = 10

LINE_KEY = ["order_id", "line_no"]
LINE_VALUES = ["order_date", "product_id", "quantity_ordered", "customer_id", "time_id"]
NAME_COLUMNS = ["customer_name", "product_name", "supplier_name", "store_name"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from `base_schemas` followed by `columns`; a duplicate name keeps its first position."""
    field_types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(source: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of `source`."""
    return StructType([source[name] for name in names])


PRODUCT = schema(
    product_id=BIGINT,
    product_name=TEXT,
    product_price=PRICE,
    supplier_name=TEXT,
    store_id=BIGINT,
    store_name=TEXT,
    supplier_id=BIGINT,
)
STAGED_PRODUCT = schema(
    schema(stage_no=BIGINT, valid_from=DATE), PRODUCT, product_price=TEXT
)
CUSTOMER = schema(customer_id=BIGINT, customer_name=TEXT, gender=TEXT)

TRANSACTION = schema(
    order_id=BIGINT,
    order_date=DATE,
    product_id=BIGINT,
    quantity_ordered=INT,
    customer_id=BIGINT,
    time_id=BIGINT,
)
ORDER_LINE = schema(TRANSACTION, line_no=INT)
FEED = schema(schema(arrival_no=BIGINT, received_at=TIMESTAMP), ORDER_LINE)
WIDE_LINE = schema(ORDER_LINE, CUSTOMER, PRODUCT, total_sales=LINE_TOTAL)

ARCHIVED_LINE = schema(file_no=BIGINT, row_no=BIGINT, line_text=TEXT)
DELIVERED_LINE = schema(file_no=BIGINT, line_text=TEXT)
REJECTED_LINE = schema(DELIVERED_LINE, reason=TEXT)
