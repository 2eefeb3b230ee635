"""Market baskets: top product pairs, frequent product sets and association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.sales import ORDER_KEY, PRODUCT_KEY
from shoplake.session import materialize
from shoplake.sources.lake import read_table


def basket_items(items: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of lines with both ids present."""
    return (
        items.where(F.col(ORDER_KEY).isNotNull() & F.col(PRODUCT_KEY).isNotNull())
        .select(F.col(ORDER_KEY).alias("basket"), F.col(PRODUCT_KEY).alias("product"))
        .distinct()
    )


def _pair_counts(pairs_src: DataFrame, floor: int) -> DataFrame:
    a = pairs_src.select("basket", F.col("product").alias("product_a"))
    b = pairs_src.select("basket", F.col("product").alias("product_b"))
    return (
        a.join(b, "basket")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= floor)
    )


def basket_pairs(items: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` product pairs bought together in the most orders (exact).

    A pair can only reach ``t`` orders if both products are in at least ``t``
    baskets, so pairs are generated only among products with support >= t.
    If at least ``top`` pairs reach ``t``, every pair that could rank is among
    them and the answer is exact; otherwise ``t`` is lowered and the count
    repeated (t = 1 considers every pair). Products too rare to matter never
    enter the pair join.
    """
    baskets = materialize(basket_items(items))
    support = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    ranked = [r["n"] for r in support.orderBy(F.col("n").desc()).limit(top).collect()]
    n_baskets = baskets.select("basket").distinct().count()
    # First guess: half the count the best product and the top-th product would
    # share if bought independently; lowered until enough pairs reach it.
    threshold = max(1, ranked[0] * ranked[-1] // (2 * max(n_baskets, 1))) if ranked else 1
    while True:
        frequent = support.where(F.col("n") >= threshold).select("product")
        counts = materialize(_pair_counts(baskets.join(frequent, "product"), threshold))
        if threshold == 1 or counts.count() >= top:
            break
        threshold = max(1, threshold // 4)
    best = counts.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(top)
    w = Window.orderBy(F.col("orders").desc(), "product_a", "product_b")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_a", "product_b", "orders"
    )


def basket_arrays(items: DataFrame) -> DataFrame:
    """One row per order with the array of its distinct product ids."""
    return basket_items(items).groupBy("basket").agg(F.collect_set("product").alias("items"))


def _fp_model(items: DataFrame, min_support: float, min_confidence: float):
    baskets = materialize(basket_arrays(items))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets), baskets.count()


def frequent_itemsets(items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product sets in at least ``ceil(min_support x baskets)`` baskets (FP-growth)."""
    model, n = _fp_model(items, min_support, 0.0)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def association_rules(items: DataFrame, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent with confidence, lift and support."""
    model, _ = _fp_model(items, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].cast("bigint").alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


def run_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_pairs(read_table(spark, data_dir, "order_items"))


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_itemsets(read_table(spark, data_dir, "order_items"))


def run_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return association_rules(read_table(spark, data_dir, "order_items"))


BASKET_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS product FROM order_items
  WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL),
p AS (
  SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.basket = y.basket AND x.product < y.product GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank FROM p)
SELECT rank, product_a, product_b, orders FROM r WHERE rank <= 100
"""
