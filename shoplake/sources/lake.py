"""Read the shop's Parquet tables from a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy; callers select the columns they need so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "order_items",
    "shop_orders",
    "customers",
    "products",
    "categories",
    "departments",
    "order_updates",
    "order_events",
    "bronze_lines",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one shop table."""
    return spark.read.parquet(table_path(folder, name))
