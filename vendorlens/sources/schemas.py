"""Declared schemas of the source exports.

Quantities and prices are exact decimals; timestamps are UTC instants.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY = DecimalType(20, 6)

ITEM_MASTER = StructType([
    StructField("item_id", StringType()),
    StructField("item_type", IntegerType()),
    StructField("item_status", IntegerType()),
    StructField("description", StringType()),
])

PO_HEADER = StructType([
    StructField("po_id", StringType()),
    StructField("po_rev", IntegerType()),
    StructField("supplier_id", StringType()),
    StructField("supplier_name", StringType()),
    StructField("order_date", DateType()),
    StructField("po_status", IntegerType()),
    StructField("job_id", StringType()),
    StructField("loc_id", StringType()),
    StructField("modified_at", TimestampType()),
])

PO_LINE = StructType([
    StructField("po_id", StringType()),
    StructField("po_rev", IntegerType()),
    StructField("line_id", LongType()),
    StructField("line_type", IntegerType()),
    StructField("line_status", IntegerType()),
    StructField("item_id", StringType()),
    StructField("ordered_qty", QTY),
    StructField("received_qty", QTY),
    StructField("price", QTY),
    StructField("job_id", StringType()),
    StructField("loc_id", StringType()),
])

MOVEMENT = StructType([
    StructField("log_id", LongType()),
    StructField("tran_date", DateType()),
    StructField("tran_type", IntegerType()),
    StructField("item_id", StringType()),
    StructField("qty", QTY),
    StructField("loc_id", StringType()),
    StructField("to_loc", StringType()),
    StructField("supplier_id", StringType()),
    StructField("po_id", StringType()),
    StructField("po_rev", IntegerType()),
    StructField("note", StringType()),
    StructField("job_id", StringType()),
    StructField("entered_at", TimestampType()),
])

# Delivery dates that suppliers gave for an item of an order, one row each time they gave one.
ORDER_PROMISE = StructType([
    StructField("promise_id", LongType()),
    StructField("po_id", StringType()),
    StructField("item_id", StringType()),
    StructField("promised_date", DateType()),
    StructField("stated_at", TimestampType()),
])

# Order lines with their header's supplier and date, as text exports deliver them.
ORDER_RECORD = StructType([
    StructField("po_id", StringType()),
    StructField("po_rev", IntegerType()),
    StructField("line_id", LongType()),
    StructField("supplier_id", StringType()),
    StructField("supplier_name", StringType()),
    StructField("order_date", DateType()),
    StructField("item_id", StringType()),
    StructField("ordered_qty", QTY),
    StructField("price", DecimalType(12, 3)),
])

# Table name -> (schema, key). Rows sharing a key are copies of one record in the export.
TABLES = {
    "item_master": (ITEM_MASTER, ("item_id",)),
    "po_header": (PO_HEADER, ("po_id", "po_rev")),
    "po_line": (PO_LINE, ("po_id", "po_rev", "line_id")),
    "movement": (MOVEMENT, ("log_id",)),
}
