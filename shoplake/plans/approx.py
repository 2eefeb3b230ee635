"""Approximate answers for very large tables: distinct counts, heavy hitters,
quantiles and stratified samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.sales import normalised_status, order_totals
from shoplake.session import materialize
from shoplake.sources.lake import read_table


def approx_daily_buyers(orders: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct buyers per day: HyperLogLog++, made exact for small days.

    The sketch pass gives every day an estimate (relative error ~``rsd``).
    Days whose estimate is below ``exact_below`` are recounted exactly in a
    second pass restricted to those days, so small counts are never off. The
    day list is bounded by the calendar, so broadcasting it is safe.
    """
    heads = orders.where(
        F.col("orders_date").isNotNull() & F.col("order_customer_id").isNotNull()
    ).select("orders_date", "order_customer_id")
    approx = heads.groupBy("orders_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("order_customer_id", rsd).alias("_approx"),
    )
    small_days = approx.where(F.col("_approx") < exact_below).select("orders_date")
    exact = (
        heads.join(F.broadcast(small_days), "orders_date", "left_semi")
        .groupBy("orders_date")
        .agg(F.count_distinct("order_customer_id").alias("_exact"))
    )
    return approx.join(exact, "orders_date", "left").select(
        "orders_date",
        "orders",
        F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("buyers_approx"),
    )


def daily_buyer_sketches(orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """One mergeable HyperLogLog sketch of buyers per order date.

    Stored once, the sketches answer distinct-buyer counts for any range of
    days (``buyers_between``) by merging sketches instead of rescanning orders.
    """
    return (
        orders.where(F.col("orders_date").isNotNull() & F.col("order_customer_id").isNotNull())
        .groupBy("orders_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_agg("order_customer_id", lg_config_k).alias("buyers_sketch"),
        )
    )


def buyers_between(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct buyers over ``first_day..last_day`` from daily sketches."""
    return sketches.where(F.col("orders_date").between(F.lit(first_day), F.lit(last_day))).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("buyers_approx"),
        F.sum("orders").alias("orders"),
    )


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep the ``k`` largest counters, each lowered by
    the (k+1)-th largest count. Every reduction removes at least k+1 times the
    amount it lowers any counter, so the total undercount stays below n/(k+1)."""
    if len(counts) <= k:
        return counts
    counts = counts.sort_values(ascending=False)
    reduced = counts.iloc[:k] - counts.iloc[k]
    return reduced[reduced > 0]


def _frequent_summary(k: int):
    """Per-partition summary: at most ``k`` (product, count) rows plus one row
    (product NULL) carrying the partition's row count."""

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vc = pdf["product_id"].value_counts()
            total += int(vc.sum())
            counts = _reduce(counts.add(vc, fill_value=0).astype("int64"), k)
        ids = pd.array(list(counts.index) + [None], dtype="Int64")
        est = list(counts.values) + [total]
        yield pd.DataFrame({"product_id": ids, "est": pd.array(est, dtype="int64")})

    return summarise


def approx_heavy_products(
    items: DataFrame, share: float = 0.01, error: float = 0.0025
) -> DataFrame:
    """Products in more than ``share`` of all lines, from one pass over the lines.

    Each partition keeps a Misra-Gries summary of ``1/error`` counters
    (undercounting any product by at most ``error`` x its rows), so the shuffle
    carries at most that many rows per partition whatever the number of
    products. Merged summaries undercount by at most ``error`` x N. Products
    whose estimate exceeds ``share - error`` are reported: every product above
    ``share`` is found, and none at or below ``share - 2 x error``.
    """
    k = int(1 / error)
    summaries = items.where(F.col("order_item_product_id").isNotNull()).select(
        F.col("order_item_product_id").alias("product_id")
    ).mapInPandas(_frequent_summary(k), "product_id BIGINT, est BIGINT")
    # Summaries are small (at most k rows per partition); keep them for the two uses.
    summaries = materialize(summaries)
    n = summaries.where(F.col("product_id").isNull()).agg(F.sum("est")).first()[0] or 0
    merged = (
        summaries.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("est").alias("est_lines"))
    )
    return merged.where(F.col("est_lines") > F.lit((share - error) * n)).select(
        "product_id", F.col("est_lines").cast("bigint")
    )


def approx_order_value_quantiles(items: DataFrame, orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of order revenue per month of order date, with the exact order count.

    Each quantile is an order revenue of that month whose rank is within about
    n/``accuracy`` of the exact quantile rank."""
    totals = order_totals(items).where(F.col("revenue").isNotNull())
    heads = orders.where(F.col("orders_date").isNotNull()).select(
        "orders_id", F.trunc("orders_date", "month").alias("month")
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        totals.join(heads, totals["order_id"] == heads["orders_id"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def bernoulli_keep(key: F.Column, fraction: float, seed: int) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a hash of its key.

    Independent of partitioning and repeatable: the same key and seed always
    give the same decision, on any cluster.
    """
    u = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return u < fraction


def sample_orders_by_status(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each order drawn independently with probability ``fraction``; every
    normalised status is thus sampled at the same rate."""
    return orders.where(bernoulli_keep(F.col("orders_id"), fraction, seed)).select(
        "orders_id", "orders_date", "order_customer_id", "order_status",
        normalised_status().alias("status"),
    )


def run_approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_buyers(read_table(spark, data_dir, "shop_orders"))


def run_approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_products(read_table(spark, data_dir, "order_items"))


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_quantiles(
        read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "shop_orders")
    )


def run_sample_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_orders_by_status(read_table(spark, data_dir, "shop_orders"))
