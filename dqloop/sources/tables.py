"""Raw retail tables as the engine receives them.

Every raw column is a nullable string so that malformed values still load;
values are read through :func:`dqloop.functions.normalize` before any check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from dqloop.functions.values import normalize_frame

# Column layout of the five monitored raw tables, in table order; the first
# column is the intended key.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id", "customer_name", "email", "phone", "state", "created_date", "source_system"),
    "raw_orders": ("order_id", "customer_id", "order_date", "order_amount", "order_status"),
    "raw_products": ("product_id", "product_name", "category", "price", "active_flag"),
    "raw_payments": ("payment_id", "order_id", "payment_date", "payment_amount", "payment_method", "payment_status"),
    "raw_inventory": ("inventory_id", "product_id", "stock_qty", "reorder_level", "warehouse", "last_updated"),
}

# Name under which each raw table is reported.
REPORTED_NAME = {
    "raw_customers": "CUSTOMERS",
    "raw_orders": "ORDERS",
    "raw_products": "PRODUCTS",
    "raw_payments": "PAYMENTS",
    "raw_inventory": "INVENTORY",
}


def raw_schema(columns: tuple[str, ...]) -> StructType:
    """All-string schema for a raw table."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of ``<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_table(spark: SparkSession, base_dir: str, name: str, normalized: bool = True) -> DataFrame:
    """Read a raw table with its fixed column order, normalized by default."""
    df = read_table(spark, base_dir, name).select(*[f"`{c}`" for c in RAW_COLUMNS[name]])
    return normalize_frame(df) if normalized else df


def read_raw_tables(spark: SparkSession, base_dir: str, normalized: bool = True) -> dict[str, DataFrame]:
    """All five raw tables keyed by raw table name."""
    return {name: read_raw_table(spark, base_dir, name, normalized) for name in RAW_COLUMNS}
