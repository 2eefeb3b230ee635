"""Learned models: shapes, ranges and held-out behaviour."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.plans import models
from shoplake.sources.lake import read_table


def test_segments(spark, small_dir):
    orders, items = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "order_items")
    seg = models.customer_segments(orders, items)
    feats = models.rfm_features(orders, items)
    assert seg.count() == feats.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(5))
    assert seg.select("segment").distinct().count() == 5


def test_recommendations(spark, small_dir):
    orders, items = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "order_items")
    recs = models.product_recommendations(items, orders)
    per_customer = recs.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_customer.where((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    assert recs.where(F.isnan("score") | F.col("score").isNull()).count() == 0
    known = models.purchase_feedback(items, orders).select("customer_id").distinct().count()
    assert per_customer.count() == known


def test_churn_scores_every_customer(spark, small_dir):
    orders = read_table(spark, small_dir, "shop_orders")
    items = read_table(spark, small_dir, "order_items")
    customers = read_table(spark, small_dir, "customers")
    scored = models.churn_model(orders, items, customers)
    assert scored.count() == customers.count()
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_recommendations_take_any_id(spark, small_dir):
    far = 2**40
    orders = read_table(spark, small_dir, "shop_orders").withColumn("order_customer_id", F.col("order_customer_id") + far)
    items = read_table(spark, small_dir, "order_items").withColumn("order_item_product_id", F.col("order_item_product_id") + far)
    recs = models.product_recommendations(items, orders, n=3)
    assert recs.count() > 0 and recs.where((F.col("customer_id") < far) | (F.col("product_id") < far)).count() == 0


def test_absent_customers_are_likelier_to_churn(spark, mid_dir):
    orders, items, customers = (read_table(spark, mid_dir, t) for t in ("shop_orders", "order_items", "customers"))
    scored = models.churn_model(orders, items, customers)
    recent = orders.where("orders_date >= '2025-01-01'").selectExpr("order_customer_id AS customer_id", "1 AS active").distinct()
    means = scored.join(recent, "customer_id", "left").groupBy("active").agg(F.avg("churn_probability")).collect()
    means = {r[0]: r[1] for r in means}
    assert means[None] > means[1]


def test_forecast_intervals(spark, mid_dir):
    orders = read_table(spark, mid_dir, "shop_orders")
    fc = models.order_volume_forecast(orders).orderBy("forecast_date").collect()
    assert len(fc) == 30
    last = orders.agg(F.max("orders_date")).first()[0]
    assert (fc[0]["forecast_date"] - last).days == 1
    for r in fc:
        assert r["lower"] < r["forecast"] < r["upper"]
    # Held-out check: fitting on all but the last 30 days predicts them within the interval
    # for most days.
    cut = orders.where(F.col("orders_date") <= F.date_sub(F.lit(last), 30))
    held = models.order_volume_forecast(cut).collect()
    actual = {r[0]: r[1] for r in orders.where(F.col("orders_date") > F.date_sub(F.lit(last), 30))
              .groupBy("orders_date").count().collect()}
    inside = sum(1 for r in held if r["lower"] <= actual.get(r["forecast_date"], 0) <= r["upper"])
    assert inside >= 24


def _orders(spark, rows):
    return spark.createDataFrame(
        rows, "orders_id BIGINT, orders_date STRING, order_customer_id BIGINT, order_status STRING"
    ).withColumn("orders_date", F.to_date("orders_date"))


def _items(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, "
        "order_item_quantity INT, order_item_subtotal FLOAT, order_item_product_price FLOAT",
    )


def test_recommendations_follow_taste_groups(spark):
    import random

    rnd = random.Random(3)
    # Made-up shop: customers 1-40 buy products 100-109, customers 41-80 buy 200-209.
    orders, items, oid, iid = [], [], 0, 0
    for c in range(1, 81):
        group = range(100, 110) if c <= 40 else range(200, 210)
        for p in rnd.sample(list(group), 6):
            oid += 1
            iid += 1
            orders.append((oid, "2025-01-01", c, "PAID"))
            items.append((iid, oid, p, 1, 10.0, 10.0))
    recs = models.product_recommendations(_items(spark, items), _orders(spark, orders), n=3, rank=4).collect()
    hits = sum(1 for r in recs if (r["product_id"] < 150) == (r["customer_id"] <= 40))
    assert hits >= 0.95 * len(recs)


def test_segments_separate_clear_groups(spark):
    # Made-up customers in two obvious groups: frequent big spenders and one-off buyers.
    orders, items, oid = [], [], 0
    for c in range(1, 101):
        heavy = c <= 50
        for k in range(12 if heavy else 1):
            oid += 1
            orders.append((oid, f"2025-12-{(k % 28) + 1:02d}" if heavy else "2024-01-05", c, "PAID"))
            items.append((oid, oid, 1, 1, 900.0 if heavy else 5.0, 900.0 if heavy else 5.0))
    seg = models.customer_segments(_orders(spark, orders), _items(spark, items), k=2)
    groups = {r["customer_id"]: r["segment"] for r in seg.collect()}
    assert len({groups[c] for c in range(1, 51)}) == 1
    assert len({groups[c] for c in range(51, 101)}) == 1
    assert groups[1] != groups[51]


def test_churn_model_held_out(spark):
    import random

    rnd = random.Random(9)
    # Made-up history: loyal customers order monthly through 2025, churners stop early in 2024.
    orders, items, oid = [], [], 0
    loyal = {}
    for c in range(1, 401):
        stays = rnd.random() < 0.5
        loyal[c] = stays
        months = range(1, 13) if stays else range(1, rnd.randint(2, 4))
        for m in months:
            for year in ([2024, 2025] if stays else [2024]):
                oid += 1
                orders.append((oid, f"{year}-{m:02d}-10", c, "PAID"))
                items.append((oid, oid, 1, 1, 20.0, 20.0))
    all_orders, all_items = _orders(spark, orders), _items(spark, items)
    train_orders = all_orders.where("order_customer_id <= 300")
    model = models.fit_churn_model(train_orders, all_items)
    held_out = range(301, 401)
    customers = spark.createDataFrame([(c,) for c in held_out], "customer_id BIGINT")
    # Score the unseen customers on the training year's behaviour.
    scored = {r["customer_id"]: r["churn_probability"] for r in models.score_churn(
        model, all_orders, all_items, customers, window=("2024-01-01", "2024-12-31")).collect()}
    pos = [scored[c] for c in held_out if not loyal[c]]
    neg = [scored[c] for c in held_out if loyal[c]]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.9


def test_best_items_are_those_of_all_scores(spark):
    # Made-up factors: lengths that differ much (few items are scored) and hardly (all are).
    random = np.random.default_rng(5)
    for spread in (1.0, 0.01):
        users, items = random.random((40, 4)).astype("f4"), (random.random((300, 4)) * random.pareto(1 / spread, (300, 1)) + 0.1).astype("f4")
        tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id INT, features ARRAY<FLOAT>") for m in (users, items)]
        found = models.best_items(*tables, n=5, at_once=16).collect()
        assert len(found) == 40 * 5
        expected = -np.sort(-(users @ items.T), axis=1)
        for r in found:
            assert r["score"] == pytest.approx(expected[r["user"], r["rank"] - 1], rel=1e-5)
            assert r["score"] == pytest.approx(float(users[r["user"]] @ items[r["item"]]), rel=1e-5)


def test_best_items_with_fewer_items_than_asked(spark):
    users, items = (spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id INT, features ARRAY<FLOAT>") for _ in range(2))
    found = models.best_items(users, items, n=5).orderBy("user", "rank").collect()
    assert [(r["user"], r["rank"], r["item"]) for r in found] == [(1, 1, 2), (1, 2, 1), (2, 1, 2), (2, 2, 1)]
