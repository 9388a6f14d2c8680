"""Declared schemas of the sales tables.

The raw sales table has eight columns.  Enrichment appends seven derived
columns; a feed row carries two delivery columns in front of the eight; the
load history has one row per recorded write.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("country", T.StringType()),
    ]
)
RAW_COLUMNS: tuple[str, ...] = tuple(f.name for f in RAW_SALES_SCHEMA.fields)

DERIVED_COLUMNS: tuple[str, ...] = (
    "total_amount",
    "year",
    "month",
    "day_of_week",
    "order_size",
    "price_category",
    "processed_at",
)
ENRICHED_COLUMNS: tuple[str, ...] = RAW_COLUMNS + DERIVED_COLUMNS

# Columns of the order-line view of the enriched table.
ORDER_LINE_COLUMNS: tuple[str, ...] = (
    "order_id",
    "product_name",
    "quantity",
    "price",
    "total_amount",
    "order_size",
    "price_category",
)

DELIVERY_COLUMNS: tuple[str, ...] = ("batch_id", "arrived_at")
FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        *RAW_SALES_SCHEMA.fields,
    ]
)

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)


def schema_ddl(schema: T.StructType) -> str:
    """``name TYPE, ...`` for a flat schema, e.g. ``order_id BIGINT, price DECIMAL(12,2)``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
