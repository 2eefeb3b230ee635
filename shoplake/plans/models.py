"""Learned models on the shop tables, with Spark ML: customer segments,
product recommendations, churn scores and an order-volume forecast."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ranking import rank_by
from shoplake.plans.sales import ORDER_KEY, PRODUCT_KEY, customer_lifetime_value, lines_by_order
from shoplake.session import materialize
from shoplake.sources.lake import read_table


def rfm_features(orders: DataFrame, items: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Recency (days to ``as_of``), frequency (orders) and spend per customer with a dated order."""
    clv = customer_lifetime_value(orders, items).where(F.col("last_order").isNotNull())
    return clv.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order")).cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("frequency"),
        F.col("spend").alias("spend"),
    )


def customer_segments(
    orders: DataFrame, items: DataFrame, k: int = 5, seed: int = 11, tol: float = 1e-6
) -> DataFrame:
    """K-means on standardised recency, frequency and spend (k-means|| start,
    iterated until no centre moves more than ``tol``)."""
    features = materialize(rfm_features(orders, items))
    scaling = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "frequency", "spend"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        ]
    )
    scaled = scaling.fit(features).transform(features)
    rounds = 100
    while True:
        model = KMeans(k=k, seed=seed, maxIter=rounds, tol=tol, predictionCol="segment").fit(scaled)
        if model.summary.numIter < rounds:
            break
        rounds *= 2
    return model.transform(scaled).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "spend"
    )


def purchase_feedback(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Implicit feedback: units of each product bought by each customer."""
    lines = lines_by_order(items.where(F.col(ORDER_KEY).isNotNull()), PRODUCT_KEY, "order_item_quantity").where(
        F.col(PRODUCT_KEY).isNotNull() & (F.col("order_item_quantity") > 0)
    )
    heads = orders.where(F.col("order_customer_id").isNotNull()).select("orders_id", "order_customer_id")
    return (
        lines.join(heads, lines[ORDER_KEY] == heads["orders_id"])
        .groupBy("order_customer_id", PRODUCT_KEY)
        .agg(F.sum("order_item_quantity").cast("float").alias("units"))
        .select(
            F.col("order_customer_id").alias("customer_id"), F.col(PRODUCT_KEY).alias("product_id"), "units"
        )
    )


def best_items(users: DataFrame, items: DataFrame, n: int, at_once: int = 4096) -> DataFrame:
    """The ``n`` highest inner products of each user's factors with items' factors.

    Both tables have ``id`` and ``features``; the result has user, rank, item and
    score. No score exceeds the product of the two vectors' lengths. Users meet the
    longest items first, ``at_once`` and then more at a time, and are done when no
    item left is long enough to beat their ``n``-th score. Popular items have long
    vectors, so few items are scored although the answer is exact.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    items = materialize(items.select("id", "features", length.alias("length")))
    result = "id INT, features ARRAY<FLOAT>, items ARRAY<INT>, scores ARRAY<FLOAT>, open BOOLEAN"
    waiting = users.select(
        "id", "features", F.array().cast("array<int>").alias("items"), F.array().cast("array<float>").alias("scores")
    )
    left, done = items, []
    while part := left.orderBy(F.desc("length"), "id").limit(at_once).collect():
        last = part[-1]
        left = items.where((F.col("length") < last["length"]) | ((F.col("length") == last["length"]) & (F.col("id") > last["id"])))
        seen = materialize(waiting.mapInPandas(_scorer(part, n), result))
        done.append(seen.where(~F.col("open")))
        waiting = seen.where("open")
        if waiting.isEmpty():
            break
        at_once = min(2 * at_once, 65_536)
    found = waiting.select("id", "items", "scores")
    for rows in done:
        found = found.unionByName(rows.select("id", "items", "scores"))
    return found.select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("items", "scores")).alias("pos", "best")).select(
        "user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("best.items").alias("item"), F.col("best.scores").cast("double").alias("score")
    )


def _scorer(part: list, n: int):
    """Adds the items of ``part`` to each user's best; a user stays open if shorter items may still enter."""
    ids = np.array([r["id"] for r in part], np.int32)
    factors = np.array([r["features"] for r in part], np.float32)
    # A little more than the length of any item left, for rounding.
    longest = part[-1]["length"] * (1 + 1e-5)
    step = max(1, 4_000_000 // len(part))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                users = batch.iloc[at : at + step]
                vectors = np.stack(users["features"]).astype(np.float32)
                scores = vectors @ factors.T
                best = np.argpartition(-scores, min(n, len(ids)) - 1, axis=1)[:, :n]
                scores = np.hstack([np.stack(users["scores"]).astype(np.float32), np.take_along_axis(scores, best, axis=1)])
                found = np.hstack([np.stack(users["items"]).astype(np.int32), ids[best]])
                order = np.lexsort((found, -scores), axis=1)[:, :n]
                scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
                is_open = (scores[:, -1] < np.linalg.norm(vectors, axis=1) * longest) | (scores.shape[1] < n)
                yield pd.DataFrame(
                    {"id": users["id"].to_numpy(), "features": list(vectors), "items": list(found), "scores": list(scores), "open": is_open}
                )

    return score


def product_recommendations(
    items: DataFrame, orders: DataFrame, n: int = 10, rank: int = 16, seed: int = 3
) -> DataFrame:
    """Top-``n`` products per customer from an implicit-feedback ALS model.

    The model takes 32-bit ids, so it is given the ranks of the table's ids.
    """
    bought = materialize(purchase_feedback(items, orders))
    users = materialize(rank_by(bought.select("customer_id").distinct(), "customer_id", True, "user"))
    products = materialize(rank_by(bought.select("product_id").distinct(), "product_id", True, "item"))
    feedback = materialize(
        bought.join(users, "customer_id").join(products, "product_id").select(
            F.col("user").cast("int"), F.col("item").cast("int"), "units"
        )
    )
    als = ALS(
        rank=rank, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True,
        userCol="user", itemCol="item", ratingCol="units", seed=seed,
        coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(feedback)
    recs = best_items(model.userFactors, model.itemFactors, n)
    return recs.join(users, "user").join(products, "item").select("customer_id", "rank", "product_id", "score")


def churn_features(orders: DataFrame, items: DataFrame, start: str, end: str) -> DataFrame:
    """Per customer behaviour inside [start, end]: orders, spend, items, recency, tenure."""
    window_orders = orders.where(F.col("orders_date").between(F.lit(start), F.lit(end)))
    clv = customer_lifetime_value(window_orders, items)
    return clv.select(
        "customer_id",
        F.col("orders").cast("double").alias("orders"),
        F.col("spend").alias("spend"),
        F.col("items").cast("double").alias("items"),
        F.datediff(F.lit(end).cast("date"), F.col("last_order")).cast("double").alias("recency"),
        F.datediff(F.col("last_order"), F.col("first_order")).cast("double").alias("tenure"),
    )


CHURN_FEATURES = ["orders", "spend", "items", "recency", "tenure"]


def with_absent(features: DataFrame, start: str, end: str) -> DataFrame:
    """Customers without an order in the window bought nothing and were last
    seen before it began: their recency is the window's full length."""
    days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    return features.na.fill(float(days), ["recency"]).na.fill(0.0, CHURN_FEATURES)


def fit_churn_model(
    orders: DataFrame,
    items: DataFrame,
    train: tuple[str, str] = ("2024-01-01", "2024-12-31"),
    label_window: tuple[str, str] = ("2025-07-01", "2025-12-31"),
):
    """Logistic churn model: features from the training window, label 1 when
    the customer has no order in the label window."""
    active_later = (
        orders.where(F.col("orders_date").between(F.lit(label_window[0]), F.lit(label_window[1])))
        .where(F.col("order_customer_id").isNotNull())
        .select(F.col("order_customer_id").alias("customer_id"))
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    known = orders.where(F.col("orders_date") <= F.lit(train[1])).select(F.col("order_customer_id").alias("customer_id"))
    training = materialize(
        with_absent(known.dropna().distinct().join(churn_features(orders, items, *train), "customer_id", "left"), *train)
        .join(active_later, "customer_id", "left")
        .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
    )
    # Churn is rare: both outcomes weigh the same in total.
    rate = training.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1, 0.5 / max(rate, 1e-9)).otherwise(0.5 / max(1 - rate, 1e-9))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(training.withColumn("weight", weight))


def score_churn(
    model,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    window: tuple[str, str] = ("2025-01-01", "2025-12-31"),
) -> DataFrame:
    """Churn probability of every registered customer from their behaviour in
    ``window``."""
    latest = churn_features(orders, items, *window)
    scoring = with_absent(customers.select("customer_id").join(latest, "customer_id", "left"), *window)
    return model.transform(scoring).select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("prediction").cast("int").alias("predicted_churn"),
    )


def churn_model(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on 2024 behaviour, label by absence of orders in the second half
    of 2025, and score every registered customer on their 2025 behaviour."""
    return score_churn(fit_churn_model(orders, items), orders, items, customers)


def order_volume_forecast(orders: DataFrame, horizon: int = 30, z: float = 1.96) -> DataFrame:
    """Daily order counts for the next ``horizon`` days: linear trend plus
    day-of-week effects, with intervals from the residual spread.

    The daily series has one row per calendar day, so it is small whatever the
    table size; the model is fitted with Spark ML on that series.
    """
    spark = orders.sparkSession
    daily = (
        orders.where(F.col("orders_date").isNotNull())
        .groupBy(F.col("orders_date").alias("day"))
        .agg(F.count(F.lit(1)).cast("double").alias("orders"))
    )
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = bounds.select(
        F.explode(F.sequence("first", F.date_add("last", horizon))).alias("day"), "first", "last"
    )
    series = materialize(calendar.join(daily, "day", "left").select(
        "day",
        (F.col("day") > F.col("last")).alias("future"),
        F.when(F.col("day") <= F.col("last"), F.coalesce("orders", F.lit(0.0))).alias("orders"),
        F.datediff("day", "first").cast("double").alias("t"),
        *[(F.dayofweek("day") == d).cast("double").alias(f"dow{d}") for d in range(2, 8)],
    ))
    feats = ["t"] + [f"dow{d}" for d in range(2, 8)]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    history = assembler.transform(series.where(~F.col("future")))
    model = LinearRegression(featuresCol="features", labelCol="orders", maxIter=50).fit(history)
    sigma = model.summary.rootMeanSquaredError
    future = model.transform(assembler.transform(series.where(F.col("future"))))
    return future.select(
        F.col("day").alias("forecast_date"),
        F.col("prediction").alias("forecast"),
        (F.col("prediction") - z * sigma).alias("lower"),
        (F.col("prediction") + z * sigma).alias("upper"),
    )


def run_customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"))


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "shop_orders"))


def run_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_model(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "customers"),
    )


def run_order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_volume_forecast(read_table(spark, data_dir, "shop_orders"))
