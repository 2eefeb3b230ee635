"""Sales analytics over order items, order headers, customers and products.

Shared conventions:

* An order line is counted once per ``order_item_id``: the export repeats some
  lines as exact copies, so copies are collapsed before anything is summed.
* Money is stored as FLOAT and summed as DOUBLE.
* Line-level work is first reduced to one row per order (``order_totals``),
  then joined to order headers, so the big join carries one row per order
  instead of one per line. Lines are shuffled once, by order id, and both the
  copy removal and the per-order sums reuse that partitioning.
* Aggregates per product pre-aggregate the lines before joining the catalog,
  so a hot product never becomes a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.ranking import segmented_scan
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table

ITEM_KEY = "order_item_id"
ORDER_KEY = "order_item_order_id"
PRODUCT_KEY = "order_item_product_id"
#: Lines that a task holds in memory while it removes copies.
LINES_PER_TASK = 500_000


def _money(col: str) -> F.Column:
    return F.col(col).cast("double")


def unique_items(items: DataFrame, *cols: str) -> DataFrame:
    """One row per ``order_item_id`` with the requested columns (copies collapsed)."""
    return items.select(ITEM_KEY, *[c for c in cols if c != ITEM_KEY]).dropDuplicates([ITEM_KEY])


def lines_by_order(items: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines, hash-partitioned by order id.

    Copies of a line share its order id, so removing copies per (order, line)
    runs on the order-id partitioning, and a following join or aggregate on
    the order id reuses it: the lines are shuffled once.

    The number of partitions follows the number of lines. Left to adaptive
    execution, small partitions are merged into about one per core, so that the
    memory of a task would grow with the table.
    """
    keep = [ORDER_KEY, ITEM_KEY] + [c for c in cols if c not in (ORDER_KEY, ITEM_KEY)]
    least = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, -(-items.count() // LINES_PER_TASK))
    return items.select(*keep).repartition(parts, ORDER_KEY).dropDuplicates([ORDER_KEY, ITEM_KEY])


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: distinct lines, units and revenue.

    Lines are hash-partitioned by order id once; removing copies (grouping by
    order and line id) and summing per order both run on that partitioning,
    so the plan has a single exchange.
    """
    lines = lines_by_order(
        items.where(F.col(ORDER_KEY).isNotNull()), "order_item_quantity", "order_item_subtotal"
    )
    return lines.groupBy(F.col(ORDER_KEY).alias("order_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
        F.sum(_money("order_item_subtotal")).alias("revenue"),
    )


def _orders_with_totals(items: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    totals = order_totals(items)
    return orders.join(totals, orders["orders_id"] == totals["order_id"], how)


def daily_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, distinct lines and revenue per order date (lines joined to dated orders)."""
    joined = _orders_with_totals(items, orders.where(F.col("orders_date").isNotNull()))
    return joined.groupBy("orders_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def normalised_status(col: str = "order_status") -> F.Column:
    """Status with surrounding blanks removed and letters upper-cased."""
    return F.upper(F.trim(F.col(col)))


def revenue_by_status(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and item revenue per normalised status, over all orders (orders without lines count)."""
    joined = _orders_with_totals(items, orders, "left")
    return joined.groupBy(normalised_status().alias("status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def product_sales(items: DataFrame) -> DataFrame:
    """Per product id: units and revenue of its distinct lines."""
    return (
        unique_items(items, PRODUCT_KEY, "order_item_quantity", "order_item_subtotal")
        .where(F.col(PRODUCT_KEY).isNotNull())
        .groupBy(F.col(PRODUCT_KEY).alias("product_id"))
        .agg(
            F.sum("order_item_quantity").cast("bigint").alias("units"),
            F.coalesce(F.sum(_money("order_item_subtotal")), F.lit(0.0)).alias("revenue"),
        )
    )


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue (distributed top-k, then a k-row join)."""
    top = product_sales(items).orderBy(F.col("revenue").desc(), F.col("product_id")).limit(k)
    top = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id"))).cast("int"),
    )
    catalog = products.select("product_id", "product_owner")
    return top.join(catalog, "product_id", "left").select(
        "rank", "product_id", "product_owner", "units", "revenue"
    )


def monthly_revenue_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per month and its change against the calendar month before."""
    daily = daily_revenue(items, orders)
    monthly = daily.groupBy(F.trunc("orders_date", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
    # One row per calendar month: the window spans months, not data rows.
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("revenue").over(w))
    return (
        monthly.withColumn("prev_revenue", prev)
        .withColumn(
            "growth",
            F.when(
                F.col("prev_revenue") != 0,
                (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
            ),
        )
        .select("month", "revenue", "prev_revenue", "growth")
    )


def product_rank_per_month(items: DataFrame, orders: DataFrame, top: int = 5) -> DataFrame:
    """Products among the ``top`` unit totals of each month (dense rank, ties share)."""
    lines = lines_by_order(
        items.where(F.col(ORDER_KEY).isNotNull()), PRODUCT_KEY, "order_item_quantity"
    ).where(F.col(PRODUCT_KEY).isNotNull() & F.col("order_item_quantity").isNotNull())
    heads = orders.where(F.col("orders_date").isNotNull()).select(
        "orders_id", F.trunc("orders_date", "month").alias("month")
    )
    units = (
        lines.join(heads, lines[ORDER_KEY] == heads["orders_id"])
        .groupBy("month", F.col(PRODUCT_KEY).alias("product_id"))
        .agg(F.sum("order_item_quantity").cast("bigint").alias("units"))
    )
    # A dense rank depends only on the distinct unit totals of the month, so
    # only those are ranked; the top ``top`` values per month (bounded by the
    # calendar) are broadcast back onto the products.
    values = units.select("month", "units").distinct()
    w = Window.partitionBy("month").orderBy(F.col("units").desc())
    best = values.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return units.join(F.broadcast(best), ["month", "units"]).select("month", "product_id", "units", "rank")


def customer_lifetime_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, distinct lines and spend."""
    heads = orders.where(F.col("order_customer_id").isNotNull())
    joined = _orders_with_totals(items, heads, "left")
    return joined.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("orders_date").alias("first_order"),
        F.max("orders_date").alias("last_order"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("spend"),
    )


def running_customer_spend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order of a customer with its position and cumulative spend, in date then id order."""
    heads = orders.where(
        F.col("order_customer_id").isNotNull() & F.col("orders_date").isNotNull()
    ).select("orders_id", "orders_date", "order_customer_id")
    joined = _orders_with_totals(items, heads, "left").select(
        "order_customer_id", "orders_id", "orders_date",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("order_revenue"),
    )
    # A segmented scan, not a per-customer window: a customer with a large
    # share of all orders is spread over several tasks.
    scanned = segmented_scan(joined, "order_customer_id", ["orders_date", "orders_id"], sum_col="order_revenue")
    return scanned.select(
        F.col("order_customer_id").alias("customer_id"),
        "orders_id",
        "orders_date",
        F.col("_pos").cast("int").alias("order_no"),
        "order_revenue",
        F.col("_running").alias("cumulative_spend"),
    )


def inter_order_gap(orders: DataFrame) -> DataFrame:
    """Average and longest gap in days between consecutive orders, per customer with two or more."""
    heads = orders.where(
        F.col("order_customer_id").isNotNull() & F.col("orders_date").isNotNull()
    ).select("order_customer_id", "orders_date", "orders_id")
    scanned = segmented_scan(heads, "order_customer_id", ["orders_date", "orders_id"], lag_col="orders_date")
    gaps = scanned.select(
        "order_customer_id", F.datediff(F.col("orders_date"), F.col("_prev")).alias("gap")
    )
    return (
        gaps.groupBy(F.col("order_customer_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("gap").alias("avg_gap_days"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("orders") >= 2)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again 0, 1, 2, ... months later."""
    heads = orders.where(
        F.col("order_customer_id").isNotNull() & F.col("orders_date").isNotNull()
    ).select("order_customer_id", F.trunc("orders_date", "month").alias("month"))
    active_months = heads.distinct()
    cohorts = active_months.groupBy("order_customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active_months.join(cohorts, "order_customer_id")
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_after"),
        )
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return activity.join(sizes, "cohort").select(
        "cohort",
        "months_after",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def enrich_order_items(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Wide fact table: each distinct line with its order, customer and product.

    All right sides are unique on their keys, so left joins never multiply a
    line. Orders are joined to customers first (orders are far fewer than
    lines); the lines are then shuffled once by order id (copy removal and the
    order join share it) and once by product id. Hot customers and products
    are skewed join keys; adaptive execution splits skewed partitions of the
    larger side, or broadcasts a side measured small at run time. Lines without
    an order join nothing: they take their own way, spread by line id.
    """
    columns = [PRODUCT_KEY, "order_item_quantity", "order_item_subtotal"]
    lines = lines_by_order(items.where(F.col(ORDER_KEY).isNotNull()), *columns)
    loose = items.where(F.col(ORDER_KEY).isNull()).select(ORDER_KEY, ITEM_KEY, *columns).dropDuplicates([ITEM_KEY])
    buyers = customers.select("customer_id", "customer_city")
    heads = orders.select("orders_id", "orders_date", "order_status", "order_customer_id")
    heads = heads.join(buyers, heads["order_customer_id"] == buyers["customer_id"], "left").select(
        "orders_id", "orders_date", "order_status", "customer_id", "customer_city"
    )
    catalog = products.select("product_id", "product_owner", "product_price")
    return (
        lines.join(heads, lines[ORDER_KEY] == heads["orders_id"], "left")
        .unionByName(loose, allowMissingColumns=True)
        .join(catalog, F.col(PRODUCT_KEY) == catalog["product_id"], "left")
        .select(
            ITEM_KEY,
            F.col(ORDER_KEY).alias("order_id"),
            F.col(PRODUCT_KEY).alias("product_id"),
            F.col("order_item_quantity").alias("quantity"),
            F.col("order_item_subtotal").alias("subtotal"),
            "orders_date",
            "order_status",
            "customer_id",
            "customer_city",
            "product_owner",
            "product_price",
        )
    )


def revenue_by_brand(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold, units and revenue per brand (trimmed, lower-cased)."""
    sales = product_sales(items)
    catalog = products.select("product_id", F.lower(F.trim("product_owner")).alias("brand"))
    return (
        sales.join(catalog, "product_id")
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("units").cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def revenue_by_city(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, distinct buyers and revenue per customer city (exact text)."""
    joined = _orders_with_totals(items, orders.select("orders_id", "order_customer_id"))
    buyers = customers.select("customer_id", F.col("customer_city").alias("city"))
    return (
        joined.join(buyers, joined["order_customer_id"] == buyers["customer_id"])
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def hot_key_profile(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids carrying most rows, per join key of the fact tables."""

    def top(df: DataFrame, col: str, kind: str) -> DataFrame:
        counts = df.groupBy(F.col(col).alias("key_id")).agg(F.count(F.lit(1)).alias("rows"))
        total = counts.agg(F.sum("rows")).first()[0] or 0
        best = counts.where(F.col("key_id").isNotNull()).orderBy(
            F.col("rows").desc(), F.col("key_id")
        ).limit(k)
        w = Window.orderBy(F.col("rows").desc(), F.col("key_id"))
        return best.select(
            F.lit(kind).alias("kind"),
            F.row_number().over(w).cast("int").alias("rank"),
            "key_id",
            "rows",
            (F.col("rows") / F.lit(total)).cast("double").alias("share"),
        )

    return top(items, PRODUCT_KEY, "product").unionByName(
        top(orders, "order_customer_id", "customer")
    )


def write_gold(df: DataFrame, path: str) -> DataFrame:
    """Replace the gold table at ``path`` with ``df`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# -- entry points ----------------------------------------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(_t(spark, data_dir, "order_items"))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


def run_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_status(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


def run_top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_revenue(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def run_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_growth(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


def run_product_rank_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rank_per_month(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


def run_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_value(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_items"))


def run_running_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_customer_spend(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_items"))


def run_inter_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return inter_order_gap(_t(spark, data_dir, "shop_orders"))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(_t(spark, data_dir, "shop_orders"))


def run_enrich_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = enrich_order_items(
        _t(spark, data_dir, "order_items"),
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "customers"),
        _t(spark, data_dir, "products"),
    )
    return write_gold(fact, f"{fresh_dir(spark, 'gold')}/order_items_enriched")


def run_revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_brand(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def run_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_city(
        _t(spark, data_dir, "order_items"),
        _t(spark, data_dir, "shop_orders"),
        _t(spark, data_dir, "customers"),
    )


def run_hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_key_profile(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


# -- reference SQL (DuckDB dialect, over the tables as views) ---------------

_UNIQUE_ITEMS = "(SELECT DISTINCT * FROM order_items)"

ORDER_TOTALS_SQL = f"""
SELECT order_item_order_id AS order_id, count(DISTINCT order_item_id) AS lines,
       CAST(sum(order_item_quantity) AS BIGINT) AS units,
       sum(CAST(order_item_subtotal AS DOUBLE)) AS revenue
FROM {_UNIQUE_ITEMS} i WHERE order_item_order_id IS NOT NULL
GROUP BY order_item_order_id
"""

DAILY_REVENUE_SQL = f"""
SELECT o.orders_date, count(DISTINCT o.orders_id) AS orders,
       count(DISTINCT i.order_item_id) AS items,
       coalesce(sum(CAST(i.order_item_subtotal AS DOUBLE)), 0.0) AS revenue
FROM {_UNIQUE_ITEMS} i JOIN shop_orders o ON i.order_item_order_id = o.orders_id
WHERE o.orders_date IS NOT NULL
GROUP BY o.orders_date
"""

REVENUE_BY_STATUS_SQL = f"""
WITH rev AS (
  SELECT order_item_order_id AS oid, sum(CAST(order_item_subtotal AS DOUBLE)) AS r
  FROM {_UNIQUE_ITEMS} i GROUP BY 1)
SELECT upper(trim(o.order_status)) AS status, count(*) AS orders,
       coalesce(sum(rev.r), 0.0) AS revenue
FROM shop_orders o LEFT JOIN rev ON rev.oid = o.orders_id
GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH s AS (
  SELECT order_item_product_id AS product_id,
         CAST(sum(order_item_quantity) AS BIGINT) AS units,
         coalesce(sum(CAST(order_item_subtotal AS DOUBLE)), 0.0) AS revenue
  FROM {_UNIQUE_ITEMS} i WHERE order_item_product_id IS NOT NULL GROUP BY 1),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM s)
SELECT t.rank, t.product_id, p.product_owner, t.units, t.revenue
FROM t LEFT JOIN products p ON p.product_id = t.product_id WHERE t.rank <= 10
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', o.orders_date) AS DATE) AS month,
         coalesce(sum(CAST(i.order_item_subtotal AS DOUBLE)), 0.0) AS revenue
  FROM {_UNIQUE_ITEMS} i JOIN shop_orders o ON i.order_item_order_id = o.orders_id
  WHERE o.orders_date IS NOT NULL GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

PRODUCT_RANK_PER_MONTH_SQL = f"""
WITH u AS (
  SELECT CAST(date_trunc('month', o.orders_date) AS DATE) AS month,
         i.order_item_product_id AS product_id,
         CAST(sum(i.order_item_quantity) AS BIGINT) AS units
  FROM {_UNIQUE_ITEMS} i JOIN shop_orders o ON i.order_item_order_id = o.orders_id
  WHERE o.orders_date IS NOT NULL AND i.order_item_product_id IS NOT NULL
    AND i.order_item_quantity IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY units DESC) AS INTEGER) AS rank FROM u)
SELECT month, product_id, units, rank FROM r WHERE rank <= 5
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT o.order_customer_id AS customer_id, count(DISTINCT o.orders_id) AS orders,
       min(o.orders_date) AS first_order, max(o.orders_date) AS last_order,
       count(DISTINCT i.order_item_id) AS items,
       coalesce(sum(CAST(i.order_item_subtotal AS DOUBLE)), 0.0) AS spend
FROM shop_orders o LEFT JOIN {_UNIQUE_ITEMS} i ON i.order_item_order_id = o.orders_id
WHERE o.order_customer_id IS NOT NULL
GROUP BY 1
"""

RUNNING_CUSTOMER_SPEND_SQL = f"""
WITH rev AS (
  SELECT order_item_order_id AS oid, sum(CAST(order_item_subtotal AS DOUBLE)) AS r
  FROM {_UNIQUE_ITEMS} i GROUP BY 1),
o AS (
  SELECT o.order_customer_id AS customer_id, o.orders_id, o.orders_date,
         coalesce(rev.r, 0.0) AS order_revenue
  FROM shop_orders o LEFT JOIN rev ON rev.oid = o.orders_id
  WHERE o.order_customer_id IS NOT NULL AND o.orders_date IS NOT NULL)
SELECT customer_id, orders_id, orders_date,
       CAST(row_number() OVER w AS INTEGER) AS order_no, order_revenue,
       sum(order_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY orders_date, orders_id)
"""

INTER_ORDER_GAP_SQL = """
WITH g AS (
  SELECT order_customer_id AS customer_id,
         orders_date - lag(orders_date) OVER (PARTITION BY order_customer_id
                                              ORDER BY orders_date, orders_id) AS gap
  FROM shop_orders WHERE order_customer_id IS NOT NULL AND orders_date IS NOT NULL)
SELECT customer_id, count(*) AS orders, avg(gap) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT order_customer_id AS c, CAST(date_trunc('month', orders_date) AS DATE) AS m
  FROM shop_orders WHERE order_customer_id IS NOT NULL AND orders_date IS NOT NULL),
f AS (SELECT c, min(m) AS cohort FROM a GROUP BY c),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(datediff('month', f.cohort, a.m) AS INTEGER) AS months_after,
       count(*) AS active, s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN f USING (c) JOIN s USING (cohort)
GROUP BY f.cohort, 2, s.cohort_size
"""

ENRICH_ORDER_ITEMS_SQL = f"""
SELECT i.order_item_id, i.order_item_order_id AS order_id, i.order_item_product_id AS product_id,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal,
       o.orders_date, o.order_status, c.customer_id, c.customer_city,
       p.product_owner, p.product_price
FROM {_UNIQUE_ITEMS} i
LEFT JOIN shop_orders o ON i.order_item_order_id = o.orders_id
LEFT JOIN customers c ON o.order_customer_id = c.customer_id
LEFT JOIN products p ON i.order_item_product_id = p.product_id
"""

REVENUE_BY_BRAND_SQL = f"""
SELECT lower(trim(p.product_owner)) AS brand, count(DISTINCT p.product_id) AS products,
       CAST(sum(i.order_item_quantity) AS BIGINT) AS units,
       coalesce(sum(CAST(i.order_item_subtotal AS DOUBLE)), 0.0) AS revenue
FROM {_UNIQUE_ITEMS} i JOIN products p ON i.order_item_product_id = p.product_id
GROUP BY 1
"""

REVENUE_BY_CITY_SQL = f"""
SELECT c.customer_city AS city, count(DISTINCT o.orders_id) AS orders,
       count(DISTINCT c.customer_id) AS buyers,
       coalesce(sum(CAST(i.order_item_subtotal AS DOUBLE)), 0.0) AS revenue
FROM {_UNIQUE_ITEMS} i JOIN shop_orders o ON i.order_item_order_id = o.orders_id
JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY 1
"""

HOT_KEY_PROFILE_SQL = """
WITH p AS (
  SELECT 'product' AS kind, order_item_product_id AS key_id, count(*) AS rows,
         count(*) / (SELECT count(*) FROM order_items) AS share
  FROM order_items WHERE order_item_product_id IS NOT NULL GROUP BY 2),
c AS (
  SELECT 'customer' AS kind, order_customer_id AS key_id, count(*) AS rows,
         count(*) / (SELECT count(*) FROM shop_orders) AS share
  FROM shop_orders WHERE order_customer_id IS NOT NULL GROUP BY 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY rows DESC, key_id) AS INTEGER) AS rank
  FROM (SELECT * FROM p UNION ALL SELECT * FROM c))
SELECT kind, rank, key_id, rows, share FROM r WHERE rank <= 10
"""


def returns_by_product_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns (lines with quantity zero or below) per product and order month.

    Distinct lines joined to their order header (dated orders only). Returned
    units count the absolute quantity; refunded is the absolute subtotal.
    """
    lines = lines_by_order(
        items.where(F.col(ORDER_KEY).isNotNull()), PRODUCT_KEY, "order_item_quantity", "order_item_subtotal"
    ).where(F.col(PRODUCT_KEY).isNotNull() & (F.col("order_item_quantity") <= 0))
    heads = orders.where(F.col("orders_date").isNotNull()).select(
        "orders_id", F.trunc("orders_date", "month").alias("month")
    )
    return (
        lines.join(heads, lines[ORDER_KEY] == heads["orders_id"])
        .groupBy("month", F.col(PRODUCT_KEY).alias("product_id"))
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            F.sum(F.abs("order_item_quantity")).cast("bigint").alias("returned_units"),
            F.coalesce(F.sum(F.abs(_money("order_item_subtotal"))), F.lit(0.0)).alias("refunded"),
        )
    )


def run_returns_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_product_month(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "shop_orders"))


RETURNS_BY_PRODUCT_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', o.orders_date) AS DATE) AS month, i.order_item_product_id AS product_id,
       count(*) AS return_lines, CAST(sum(abs(i.order_item_quantity)) AS BIGINT) AS returned_units,
       coalesce(sum(abs(CAST(i.order_item_subtotal AS DOUBLE))), 0.0) AS refunded
FROM {_UNIQUE_ITEMS} i JOIN shop_orders o ON i.order_item_order_id = o.orders_id
WHERE o.orders_date IS NOT NULL AND i.order_item_product_id IS NOT NULL AND i.order_item_quantity <= 0
GROUP BY 1, 2
"""
