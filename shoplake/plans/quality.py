"""Data-quality checks and silver cleaning of the retail tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import blank_to_null
from shoplake.plans.sales import ITEM_KEY, ORDER_KEY, PRODUCT_KEY, lines_by_order, normalised_status, unique_items
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table

VALID_STATUSES = (
    "PLACED", "PAID", "PACKED", "SHIPPED", "DELIVERED", "RETURNED", "CANCELLED", "ON_HOLD",
)


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines whose order id has no order header (anti join).

    Copies are removed on the order-id partitioning that the anti join reuses,
    so the lines are shuffled once.
    """
    lines = lines_by_order(items.where(F.col(ORDER_KEY).isNotNull()), PRODUCT_KEY)
    heads = orders.select(F.col("orders_id").alias(ORDER_KEY))
    return lines.join(heads, ORDER_KEY, "left_anti").select(ITEM_KEY, ORDER_KEY, PRODUCT_KEY)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order headers whose id appears on no order line (anti join)."""
    ordered = items.where(F.col(ORDER_KEY).isNotNull()).select(F.col(ORDER_KEY).alias("orders_id"))
    return orders.join(ordered, "orders_id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered customers who appear on no order (anti join)."""
    buyers = orders.where(F.col("order_customer_id").isNotNull()).select(
        F.col("order_customer_id").alias("customer_id")
    )
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "customer_firstname", "customer_lastname", "customer_city"
    )


def subtotal_mismatch(items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Distinct lines whose subtotal differs from quantity x unit price by more than ``tolerance``."""
    lines = unique_items(
        items, "order_item_quantity", "order_item_product_price", "order_item_subtotal"
    ).where(
        F.col("order_item_quantity").isNotNull()
        & F.col("order_item_product_price").isNotNull()
        & F.col("order_item_subtotal").isNotNull()
    )
    expected = F.col("order_item_quantity").cast("double") * F.col(
        "order_item_product_price"
    ).cast("double")
    return (
        lines.withColumn("expected", expected)
        .withColumn("diff", F.col("order_item_subtotal").cast("double") - F.col("expected"))
        .where(F.abs("diff") > tolerance)
        .select(
            ITEM_KEY, "order_item_quantity", "order_item_product_price",
            "order_item_subtotal", "expected", "diff",
        )
    )


def duplicate_order_items(items: DataFrame) -> DataFrame:
    """Ids exported more than once, and whether all their copies agree."""
    return (
        items.groupBy(ITEM_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[c for c in items.columns])).alias("_variants"),
        )
        .where(F.col("copies") >= 2)
        .select(ITEM_KEY, "copies", (F.col("_variants") == 1).alias("identical"))
    )


def price_drift_by_product(items: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Charged unit price against list price, per product.

    Lines are first reduced to (product, charged price, count), so the join
    with the catalog carries one row per distinct price of a product, however
    hot the product is.
    """
    charged = (
        unique_items(items, PRODUCT_KEY, "order_item_product_price")
        .where(F.col(PRODUCT_KEY).isNotNull() & F.col("order_item_product_price").isNotNull())
        .groupBy(F.col(PRODUCT_KEY).alias("product_id"), "order_item_product_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = products.where(F.col("product_price").isNotNull()).select(
        "product_id", F.col("product_price").cast("double").alias("list_price")
    )
    price = F.col("order_item_product_price").cast("double")
    ratio_ok = F.col("list_price") != 0
    return (
        charged.join(catalog, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.sum(F.when(F.abs(price - F.col("list_price")) > tolerance, F.col("n")).otherwise(0))
            .cast("bigint")
            .alias("off_price_lines"),
            (
                F.sum(F.when(ratio_ok, F.col("n") * price / F.col("list_price")))
                / F.sum(F.when(ratio_ok, F.col("n")))
            ).alias("avg_ratio"),
        )
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every table.

    Each column is counted by value on its own: the scan reads that column only,
    and repeated values collapse before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        for column in df.columns:
            counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
            parts.append(
                counts.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(nulls, F.lit(0)).alias("nulls"),
                    F.count("value").alias("distinct_values"),
                ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values")
            )
    return reduce(DataFrame.unionByName, parts)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with the normalised status and the first reason to reject them."""
    status = normalised_status()
    reason = (
        F.when(F.col("orders_date").isNull(), "null_date")
        .when(F.col("order_customer_id").isNull(), "null_customer")
        .when(status.isNull() | ~status.isin(*VALID_STATUSES), "bad_status")
    )
    return orders.select(
        "orders_id", "orders_date", "order_customer_id",
        status.alias("order_status"), reason.alias("reject_reason"),
    )


def write_split(df: DataFrame, root: str, kept: str, rejected: str, reason_col: str) -> DataFrame:
    """Write kept rows to ``<root>/<kept>`` and rejected rows to ``<root>/<rejected>``
    in one pass (one partitioned write); return both, read back."""
    out = df.withColumn("_table", F.when(F.col(reason_col).isNull(), kept).otherwise(rejected))
    out.write.mode("overwrite").partitionBy("_table").parquet(root)
    spark = df.sparkSession
    return spark.read.parquet(root).select(*df.columns)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Silver customers: trimmed names, numeric age (0-120), sex coded M/F, trimmed city fields."""
    age_text = F.trim("customer_age")
    age = F.when(age_text.rlike(r"\A0*[0-9]{1,3}\z"), F.regexp_extract(age_text, r"([0-9]{1,3})\z", 1).cast("int"))
    sex = F.upper(F.trim("customer_sex"))
    return customers.select(
        "customer_id",
        blank_to_null("customer_firstname").alias("first_name"),
        blank_to_null("customer_lastname").alias("last_name"),
        F.when(age <= 120, age).alias("age"),
        F.when(sex.isin("M", "MALE"), "M").when(sex.isin("F", "FEMALE"), "F").alias("sex"),
        blank_to_null("customer_city").alias("city"),
        blank_to_null("customer_citycode").alias("citycode"),
    )


# -- entry points ----------------------------------------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_order_items(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


def run_orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_items(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_items"))


def run_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_without_orders(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def run_subtotal_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtotal_mismatch(_t(spark, data_dir, "order_items"))


def run_duplicate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_order_items(_t(spark, data_dir, "order_items"))


def run_price_drift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_drift_by_product(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


PROFILED_TABLES = ("order_items", "shop_orders", "customers", "products", "categories", "departments")


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile({t: _t(spark, data_dir, t) for t in PROFILED_TABLES})


def run_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_orders(_t(spark, data_dir, "shop_orders"))
    return write_split(cleaned, fresh_dir(spark, "silver-orders"), "orders", "orders_rejected", "reject_reason")


def run_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'silver')}/customers"
    clean_customers(_t(spark, data_dir, "customers")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- reference SQL (DuckDB dialect) ----------------------------------------

ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT i.order_item_id, i.order_item_order_id, i.order_item_product_id
FROM order_items i
WHERE i.order_item_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orders_id = i.order_item_order_id)
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.orders_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_firstname, customer_lastname, customer_city FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id)
"""

SUBTOTAL_MISMATCH_SQL = """
WITH l AS (
  SELECT DISTINCT order_item_id, order_item_quantity, order_item_product_price, order_item_subtotal,
         order_item_quantity * CAST(order_item_product_price AS DOUBLE) AS expected
  FROM order_items
  WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
    AND order_item_subtotal IS NOT NULL)
SELECT *, CAST(order_item_subtotal AS DOUBLE) - expected AS diff FROM l
WHERE abs(CAST(order_item_subtotal AS DOUBLE) - expected) > 0.01
"""

DUPLICATE_ORDER_ITEMS_SQL = """
SELECT order_item_id, count(*) AS copies,
       count(DISTINCT (order_item_order_id, order_item_product_id, order_item_quantity,
                       order_item_subtotal, order_item_product_price)) = 1 AS identical
FROM order_items GROUP BY 1 HAVING count(*) >= 2
"""

PRICE_DRIFT_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, order_item_product_id, order_item_product_price FROM order_items)
SELECT p.product_id, count(*) AS lines,
       count(*) FILTER (WHERE abs(CAST(l.order_item_product_price AS DOUBLE)
                                  - CAST(p.product_price AS DOUBLE)) > 0.005) AS off_price_lines,
       avg(CAST(l.order_item_product_price AS DOUBLE) / CAST(p.product_price AS DOUBLE))
         FILTER (WHERE p.product_price <> 0) AS avg_ratio
FROM l JOIN products p ON l.order_item_product_id = p.product_id
WHERE l.order_item_product_price IS NOT NULL AND p.product_price IS NOT NULL
GROUP BY 1
"""

CLEAN_ORDERS_SQL = """
SELECT orders_id, orders_date, order_customer_id, upper(trim(order_status)) AS order_status,
       CASE WHEN orders_date IS NULL THEN 'null_date'
            WHEN order_customer_id IS NULL THEN 'null_customer'
            WHEN upper(trim(order_status)) IS NULL OR upper(trim(order_status)) NOT IN
                 ('PLACED','PAID','PACKED','SHIPPED','DELIVERED','RETURNED','CANCELLED','ON_HOLD')
            THEN 'bad_status' END AS reject_reason
FROM shop_orders
"""

CLEAN_CUSTOMERS_SQL = """
SELECT customer_id,
       nullif(trim(customer_firstname, ' '), '') AS first_name,
       nullif(trim(customer_lastname, ' '), '') AS last_name,
       CASE WHEN regexp_full_match(trim(customer_age, ' '), '[0-9]{1,3}')
             AND CAST(trim(customer_age, ' ') AS INTEGER) <= 120
            THEN CAST(trim(customer_age, ' ') AS INTEGER) END AS age,
       CASE WHEN upper(trim(customer_sex, ' ')) IN ('M', 'MALE') THEN 'M'
            WHEN upper(trim(customer_sex, ' ')) IN ('F', 'FEMALE') THEN 'F' END AS sex,
       nullif(trim(customer_city, ' '), '') AS city,
       nullif(trim(customer_citycode, ' '), '') AS citycode
FROM customers
"""

_PROFILED_COLUMNS = {
    "order_items": [
        "order_item_id", "order_item_order_id", "order_item_product_id",
        "order_item_quantity", "order_item_subtotal", "order_item_product_price",
    ],
    "shop_orders": ["orders_id", "orders_date", "order_customer_id", "order_status"],
    "customers": [
        "customer_id", "customer_firstname", "customer_lastname", "customer_age",
        "customer_sex", "customer_address", "customer_city", "customer_citycode",
        "customer_orderid",
    ],
    "products": [
        "product_id", "product_quantity", "product_size", "product_owner",
        "product_price", "product_site",
    ],
    "categories": ["categories_id", "categories_qty", "categories_group"],
    "departments": ["departments_id", "departments_name"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in _PROFILED_COLUMNS.items()
    for c in cols
)
