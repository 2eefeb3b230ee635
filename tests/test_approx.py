"""Approximate answers checked against exact ones, and the stratified sample."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplake.plans import approx, events
from shoplake.plans.sales import normalised_status, order_totals
from shoplake.sources.lake import read_table


def test_daily_buyers_bounds(spark, small_dir):
    orders = read_table(spark, small_dir, "shop_orders")
    got = {r["orders_date"]: r for r in approx.approx_daily_buyers(orders).collect()}
    exact = (
        orders.where(F.col("orders_date").isNotNull() & F.col("order_customer_id").isNotNull())
        .groupBy("orders_date").agg(F.count_distinct("order_customer_id").alias("b"), F.count("*").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["orders_date"]]
        assert g["orders"] == r["n"]
        if r["b"] <= 100:
            assert g["buyers_approx"] == r["b"]
        else:
            assert abs(g["buyers_approx"] - r["b"]) <= 0.05 * r["b"]


def test_heavy_hitter_bounds(spark, mid_dir):
    items = read_table(spark, mid_dir, "order_items").where(F.col("order_item_product_id").isNotNull())
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("order_item_product_id").count().collect()}
    # Many small partitions make the per-partition summaries do real work.
    got = {r["product_id"]: r["est_lines"] for r in approx.approx_heavy_products(items.repartition(16)).collect()}
    for pid, c in exact.items():
        if c > 0.01 * n:
            assert pid in got
        if c <= 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_order_value_quantiles(spark, small_dir):
    items = read_table(spark, small_dir, "order_items")
    orders = read_table(spark, small_dir, "shop_orders")
    got = approx.approx_order_value_quantiles(items, orders).collect()
    rev = order_totals(items).where(F.col("revenue").isNotNull())
    heads = orders.where(F.col("orders_date").isNotNull()).select("orders_id", F.trunc("orders_date", "month").alias("m"))
    by_month = {}
    for r in rev.join(heads, rev["order_id"] == heads["orders_id"]).collect():
        by_month.setdefault(r["m"], []).append(r["revenue"])
    assert len(got) == len(by_month)
    for r in got:
        vals = by_month[r["month"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["month"], col)


def test_event_price_quantiles(spark, small_dir):
    decoded = events.decoded_events(read_table(spark, small_dir, "order_events"))
    got = events.event_price_quantiles(decoded).collect()
    by_cat = {}
    for r in decoded.where(F.col("Price").isNotNull()).collect():
        by_cat.setdefault(r["Category"], []).append(r["Price"])
    for r in got:
        vals = by_cat[r["Category"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col])


def test_sample_is_stratified_and_repeatable(spark, mid_dir):
    orders = read_table(spark, mid_dir, "shop_orders")
    f = 0.05
    s1 = approx.sample_orders_by_status(orders, f, seed=3)
    s2 = approx.sample_orders_by_status(orders.repartition(7), f, seed=3)
    assert sorted(r[0] for r in s1.select("orders_id").collect()) == sorted(
        r[0] for r in s2.select("orders_id").collect())
    sizes = {r[0]: r[1] for r in orders.groupBy(normalised_status().alias("s")).count().collect()}
    picked = {r[0]: r[1] for r in s1.groupBy("status").count().collect()}
    for status, n in sizes.items():
        k = picked.get(status, 0)
        assert abs(k - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert s1.select("orders_id").distinct().count() == s1.count()


def test_buyer_sketches_merge_over_ranges(spark, mid_dir):
    orders = read_table(spark, mid_dir, "shop_orders")
    sketches = approx.daily_buyer_sketches(orders)
    for first, last in (("2024-01-01", "2024-03-31"), ("2024-01-01", "2025-12-31")):
        got = approx.buyers_between(sketches, first, last).first()
        exact = (
            orders.where(F.col("orders_date").between(first, last) & F.col("order_customer_id").isNotNull())
            .agg(F.count_distinct("order_customer_id"), F.count("*"))
            .first()
        )
        assert abs(got["buyers_approx"] - exact[0]) <= 0.05 * exact[0]
        assert got["orders"] == exact[1]
