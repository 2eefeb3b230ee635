"""Customer matching and segmentation: duplicates, identity graph, RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import fold_text
from shoplake.operators.components import connected_components
from shoplake.operators.ranking import rank_by
from shoplake.plans.sales import customer_lifetime_value, order_totals
from shoplake.session import fresh_dir, materialize
from shoplake.sources.lake import read_table


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """Customers sharing folded first name, last name and address with another id.

    Group statistics are computed by aggregation and joined back, so a group
    holding a large share of all rows is one skewed join key (split by adaptive
    execution), never one task holding the whole group.
    """
    keyed = customers.select(
        "customer_id",
        fold_text("customer_firstname").alias("_f"),
        fold_text("customer_lastname").alias("_l"),
        fold_text("customer_address").alias("_a"),
    ).where(F.col("_f").isNotNull() & F.col("_l").isNotNull() & F.col("_a").isNotNull())
    groups = (
        keyed.groupBy("_f", "_l", "_a")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count_distinct("customer_id").alias("group_size"),
        )
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_f", "_l", "_a"]).select("customer_id", "group_id", "group_size")


def identity_links(customers: DataFrame) -> DataFrame:
    """(link key, customer id) pairs: records sharing a key belong to one person."""
    address = customers.select(
        F.concat(F.lit("a:"), fold_text("customer_address")).alias("link"), "customer_id"
    )
    name_city = customers.select(
        F.concat_ws(
            "\u0001",
            F.lit("n:"),
            fold_text("customer_firstname"),
            fold_text("customer_lastname"),
            fold_text("customer_city"),
        ).alias("link"),
        "customer_id",
    ).where(
        fold_text("customer_firstname").isNotNull()
        & fold_text("customer_lastname").isNotNull()
        & fold_text("customer_city").isNotNull()
    )
    return address.where(F.col("link").isNotNull()).unionByName(name_city)


def connected_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of ids joined through shared link keys.

    Every id is linked to the smallest id that shares a key with it, so a key
    shared by a third of all ids costs one link per id, not one per pair.
    """
    lowest = links.groupBy("link").agg(F.min("customer_id").alias("lowest"))
    found = connected_components(links.join(lowest, "link").select("customer_id", "lowest"))
    return (
        nodes.select("customer_id").distinct()
        .join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("label"))
    )


def customer_identity_graph(customers: DataFrame) -> DataFrame:
    """Person id (smallest id of the component) and component size for every customer."""
    labels = connected_ids(customers.select("customer_id"), identity_links(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("person_id"), "size"
    )


def rfm_segments(orders: DataFrame, items: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best; equal values share)."""
    clv = customer_lifetime_value(orders, items).where(F.col("last_order").isNotNull())
    base = materialize(clv.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("spend").alias("monetary"),
    ))
    n = base.count()
    ranked = rank_by(base, "recency_days", ascending=False, out="_rr")
    ranked = rank_by(ranked, "frequency", ascending=True, out="_fr")
    ranked = rank_by(ranked, "monetary", ascending=True, out="_mr")

    def score(r: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(n)) + 1).cast("int")

    return ranked.select(
        "customer_id",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        score("_rr").alias("r_score"),
        score("_fr").alias("f_score"),
        score("_mr").alias("m_score"),
    ).withColumn(
        "segment",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ),
    )


PROFILE_COLUMNS = [
    "customer_firstname", "customer_lastname", "customer_age", "customer_sex",
    "customer_address", "customer_city", "customer_citycode",
]


def merge_registrations(customers: DataFrame, orders: DataFrame, items: DataFrame, out_root: str) -> DataFrame:
    """One master record per person, and all orders moved to it.

    Persons are those of ``customer_identity_graph``. Each column takes the newest
    registration's value that is not blank. Both tables are written below
    ``out_root``: ``orders`` with each known customer replaced by the person, and
    ``customers``, which is returned. Orders are summed per person before they
    meet the master records.
    """
    spark = customers.sparkSession
    persons = materialize(customer_identity_graph(customers).select("customer_id", "person_id"))

    def newest(name: str) -> F.Column:
        filled = F.col(name).rlike(r"[^\s\p{Z}]")
        return F.max_by(F.when(filled, F.col(name)), F.when(filled, F.col("customer_id"))).alias(name)

    masters = customers.join(persons, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("registrations"), *map(newest, PROFILE_COLUMNS)
    )
    known = persons.withColumnRenamed("customer_id", "order_customer_id")
    moved = orders.join(known, "order_customer_id", "left")
    moved.withColumn("order_customer_id", F.coalesce("person_id", "order_customer_id")).select(*orders.columns).write.mode(
        "overwrite"
    ).parquet(f"{out_root}/orders")
    totals = order_totals(items).withColumnRenamed("order_id", "orders_id").select("orders_id", "revenue")
    spent = moved.where("person_id IS NOT NULL").join(totals, "orders_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("spend")
    )
    masters.join(spent, "person_id", "left").fillna({"orders": 0, "spend": 0.0}).write.mode("overwrite").parquet(f"{out_root}/customers")
    return spark.read.parquet(f"{out_root}/customers")


def run_merge_customer_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, t) for t in ("customers", "shop_orders", "order_items"))
    return merge_registrations(*tables, fresh_dir(spark, "merged-customers"))


def run_customer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_duplicates(read_table(spark, data_dir, "customers"))


def run_customer_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_graph(read_table(spark, data_dir, "customers"))


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"))


def _fold(c: str) -> str:
    return f"nullif(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'), ' ')), '')"


CUSTOMER_DUPLICATES_SQL = f"""
WITH k AS (
  SELECT customer_id, {_fold('customer_firstname')} AS f, {_fold('customer_lastname')} AS l,
         {_fold('customer_address')} AS a FROM customers),
g AS (
  SELECT f, l, a, min(customer_id) AS group_id, count(DISTINCT customer_id) AS group_size
  FROM k WHERE f IS NOT NULL AND l IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2, 3
  HAVING count(DISTINCT customer_id) >= 2)
SELECT k.customer_id, g.group_id, g.group_size FROM k JOIN g USING (f, l, a)
"""

RFM_SEGMENTS_SQL = """
WITH rev AS (
  SELECT order_item_order_id AS oid, count(DISTINCT order_item_id) AS n,
         sum(CAST(order_item_subtotal AS DOUBLE)) AS r
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
c AS (
  SELECT o.order_customer_id AS customer_id, count(*) AS frequency,
         max(o.orders_date) AS last_order, coalesce(sum(rev.r), 0.0) AS monetary
  FROM shop_orders o LEFT JOIN rev ON rev.oid = o.orders_id
  WHERE o.order_customer_id IS NOT NULL GROUP BY 1),
b AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - last_order AS INTEGER) AS recency_days,
         frequency, monetary FROM c WHERE last_order IS NOT NULL),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr,
         rank() OVER (ORDER BY frequency) AS fr, rank() OVER (ORDER BY monetary) AS mr,
         count(*) OVER () AS n FROM b),
s AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(floor(5 * (rr - 1) / n) + 1 AS INTEGER) AS r_score,
         CAST(floor(5 * (fr - 1) / n) + 1 AS INTEGER) AS f_score,
         CAST(floor(5 * (mr - 1) / n) + 1 AS INTEGER) AS m_score FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
"""
