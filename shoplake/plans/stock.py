"""Stock decisions: how long stock lasts, and which open orders it can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ranking import segmented_scan
from shoplake.plans.sales import ITEM_KEY, ORDER_KEY, PRODUCT_KEY, lines_by_order, normalised_status
from shoplake.sources.lake import read_table

OPEN_STATUSES = ("PLACED", "PAID")


def stock_cover(products: DataFrame, items: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Days each product's stock will last if it sells as in the last ``days`` days.

    The period ends with the newest order date. Copies of a line count once and
    returns reduce what was sold; ``days_left`` is NULL without stock figures or
    sales. Lines are summed per product before they meet the catalog, so that a
    best-seller is no skewed join key.
    """
    newest = orders.agg(F.max("orders_date")).first()[0]
    recent = orders.where(F.col("orders_date") > F.date_sub(F.lit(newest).cast("date"), days)).select(F.col("orders_id").alias(ORDER_KEY))
    sold = (
        lines_by_order(items, PRODUCT_KEY, "order_item_quantity")
        .join(recent, ORDER_KEY, "left_semi")
        .groupBy(F.col(PRODUCT_KEY).alias("product_id"))
        .agg(F.sum("order_item_quantity").alias("sold"))
    )
    found = products.select("product_id", F.col("product_quantity").alias("stock")).join(sold, "product_id", "left")
    return found.select("product_id", "stock", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold")).withColumn(
        "days_left", F.when(F.col("sold") > 0, F.col("stock").cast("double") * days / F.col("sold"))
    )


def run_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_cover(*(read_table(spark, data_dir, t) for t in ("products", "order_items", "shop_orders")))


def allocate_stock(orders: DataFrame, items: DataFrame, products: DataFrame, statuses: tuple[str, ...] = OPEN_STATUSES) -> DataFrame:
    """Open orders that can ship in full from present stock, oldest orders first.

    Each product's lines queue by order date (none last), order and line; a line
    is covered if all quantities up to its own fit the stock. Lines without a
    quantity or a product with known stock are never covered and take none. The
    queues are scanned in slices, so a product with a third of all lines spreads
    over many tasks.
    """
    open_orders = orders.where(normalised_status().isin(*statuses)).select(F.col("orders_id").alias(ORDER_KEY), "orders_date")
    waiting = (
        lines_by_order(items.where("order_item_quantity IS NULL OR order_item_quantity > 0"), PRODUCT_KEY, "order_item_quantity")
        .join(open_orders, ORDER_KEY)
        .join(products.select(F.col("product_id").alias(PRODUCT_KEY), F.col("product_quantity").alias("stock")), PRODUCT_KEY, "left")
        .withColumn("wanted", F.col("order_item_quantity").cast("bigint"))
        .withColumn("undated", F.col("orders_date").isNull())
    )
    served = F.col("stock").isNotNull() & F.col("wanted").isNotNull()
    queue = segmented_scan(waiting.where(served), PRODUCT_KEY, ["undated", "orders_date", ORDER_KEY, ITEM_KEY], sum_col="wanted")
    judged = queue.select(ORDER_KEY, (F.col("_running") <= F.col("stock")).alias("is_covered")).unionByName(
        waiting.where(~served).select(ORDER_KEY, F.lit(False).alias("is_covered"))
    )
    return judged.groupBy(F.col(ORDER_KEY).alias("orders_id")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if("is_covered").alias("covered"), F.every("is_covered").alias("can_ship")
    )


def run_allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocate_stock(*(read_table(spark, data_dir, t) for t in ("shop_orders", "order_items", "products")))


STOCK_COVER_SQL = """
WITH recent AS (
  SELECT orders_id FROM shop_orders WHERE orders_date > (SELECT max(orders_date) FROM shop_orders) - 90),
sold AS (
  SELECT order_item_product_id AS product_id, sum(order_item_quantity) AS sold
  FROM (SELECT DISTINCT * FROM order_items)
  WHERE order_item_order_id IN (SELECT orders_id FROM recent) GROUP BY 1)
SELECT p.product_id, p.product_quantity AS stock, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CASE WHEN s.sold > 0 THEN CAST(p.product_quantity AS DOUBLE) * 90 / s.sold END AS days_left
FROM products p LEFT JOIN sold s USING (product_id)
"""

ALLOCATE_STOCK_SQL = """
WITH i AS (
  SELECT o.orders_id, o.orders_date, i.order_item_id, i.order_item_quantity AS q, p.product_id, p.product_quantity AS stock
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN shop_orders o ON o.orders_id = i.order_item_order_id
  LEFT JOIN products p ON p.product_id = i.order_item_product_id
  WHERE upper(trim(o.order_status)) IN ('PLACED', 'PAID') AND (i.order_item_quantity IS NULL OR i.order_item_quantity > 0)),
c AS (
  SELECT orders_id, stock IS NOT NULL AND q IS NOT NULL AND sum(coalesce(q, 0)) OVER (
    PARTITION BY product_id ORDER BY orders_date NULLS LAST, orders_id, order_item_id
    ROWS UNBOUNDED PRECEDING) <= stock AS ok FROM i)
SELECT orders_id, count(*) AS items, count(*) FILTER (WHERE ok) AS covered, bool_and(ok) AS can_ship
FROM c GROUP BY 1
"""
