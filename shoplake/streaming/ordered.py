"""Streaming jobs that depend on the order of messages or changes.

Each micro-batch must follow the ones before it in that order, as a topic
partition or a numbered series of files delivers them. What later batches need
to know is kept in tables, written once per batch under the batch's tag: a
restart or a batch delivered again neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import events as ev
from shoplake.operators.mutations import reduce_latest
from shoplake.operators.ranking import running_max_before
from shoplake.operators.versioned import VersionedTable
from shoplake.plans.tables import CHANGE_ORDER, ORDER_COLUMNS
from shoplake.session import materialize
from shoplake.streaming.jobs import PROCESSED_TOPIC, decode_topic, frame_topic
from shoplake.streaming.sinks import for_each_batch


def _tables(spark: SparkSession, root: str, *names: str) -> list[VersionedTable]:
    return [VersionedTable(spark, f"{root}/{name}") for name in names]


# -- windows that close ------------------------------------------------------


def closing_windows(topic: DataFrame, root: str, checkpoint: str, minutes: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Count messages per hour and status until a watermark closes the hour.

    The watermark trails the greatest broker time of all earlier messages by
    ``minutes``. Spark's own moves only between micro-batches; this one is judged
    message by message, so that the result does not depend on how messages are
    batched. Below ``root``, ``late`` takes the messages that came too late,
    ``counts`` each batch's counts and ``seen`` its greatest time. Read the result
    with ``closed_windows``.
    """
    spark = topic.sparkSession
    late, counts, seen = _tables(spark, root, "late", "counts", "seen")

    def handle(batch: DataFrame, tag: str) -> None:
        if batch.isEmpty():
            return
        earlier = None
        if seen.latest_version() is not None:
            earlier = seen.read().where(F.col("tag") != tag).agg(F.max("newest")).first()[0]
        hour = F.date_trunc("hour", "msg_ts").cast("timestamp_ntz")
        known = F.greatest("before", F.lit(earlier).cast("timestamp_ntz"))
        placed = running_max_before(batch.select("msg_offset", "Status", "msg_ts"), "msg_offset", "msg_ts", "before").select(
            "msg_offset", "Status", "msg_ts", hour.alias("window_start"),
            F.coalesce(hour + F.expr("INTERVAL 1 HOUR") <= known - F.expr(f"INTERVAL {int(minutes)} MINUTES"), F.lit(False)).alias("is_late"),
        )
        placed = materialize(placed)
        late.append_once(placed.where("is_late").drop("is_late"), tag)
        counts.append_once(
            placed.groupBy("window_start", "Status").agg(F.count_if(~F.col("is_late")).alias("counted"), F.count_if("is_late").alias("too_late")), tag
        )
        seen.append_once(placed.agg(F.max("msg_ts").alias("newest"), F.lit(tag).alias("tag")), tag)

    return for_each_batch(decode_topic(topic), checkpoint, handle, trigger)


def closed_windows(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """What ``closing_windows`` has counted so far, and which windows are closed."""
    counts, seen = _tables(spark, root, "counts", "seen")
    newest = F.lit(seen.read().agg(F.max("newest")).first()[0]).cast("timestamp_ntz")
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return counts.read().groupBy("window_start", "Status").agg(F.sum("counted").alias("counted"), F.sum("too_late").alias("too_late")).select(
        "window_start", end.alias("window_end"), "Status", "counted", "too_late",
        (end <= newest - F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("closed"),
    )


# -- customer figures from changes ---------------------------------------------


def summarise_customers(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders, last order date and spend of each customer that has orders."""
    known = orders.where("orders_id IS NOT NULL AND order_customer_id IS NOT NULL")
    return known.join(totals.select(F.col("order_id").alias("orders_id"), "revenue"), "orders_id", "left").groupBy(
        F.col("order_customer_id").alias("customer_id")
    ).agg(
        F.count(F.lit(1)).alias("orders"), F.max("orders_date").alias("last_order"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("spend")
    )


def customer_summary(
    changes: DataFrame, orders: DataFrame, totals: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep customers' order figures right while change batches move, re-date and add orders.

    ``orders`` are the orders before any change, ``totals`` the revenue per order.
    Below ``root``, ``orders`` holds each order's newest state with the change it
    comes from, so a batch delivered again, even late, changes nothing;
    ``summary`` is replaced after every batch.
    """
    state, summary = _tables(changes.sparkSession, root, "orders", "summary")
    if state.latest_version() is None:
        first = orders.select(*ORDER_COLUMNS, F.lit(0).alias("batch_no"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
        state.overwrite(first.where("orders_id IS NOT NULL"))
        summary.overwrite(summarise_customers(state.read(), totals))

    def handle(batch: DataFrame, tag: str) -> None:
        changed = batch.select(*ORDER_COLUMNS, "batch_no", "updated_at").where("orders_id IS NOT NULL")
        if not state.has_tag(tag):
            state.overwrite(reduce_latest(state.read().unionByName(changed), "orders_id", ["batch_no", *CHANGE_ORDER]), tag)
        summary.overwrite_once(summarise_customers(state.read(), totals), tag)

    return for_each_batch(changes, checkpoint, handle, trigger)


# -- a topic into a lakehouse ----------------------------------------------------


def topic_to_lakehouse(topic: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Sort every order message into tables below ``root``, once each.

    ``bronze`` takes all messages, ``quarantine`` the bad ones with the reason,
    ``silver`` one decoded row per order (its first good message), the topic
    ``processed_orders`` the same as JSON, and ``ledger`` what became of each
    day's messages; read it with ``daily_ledger``.
    """
    bronze, quarantine, silver, processed, ledger = _tables(
        topic.sparkSession, root, "bronze", "quarantine", "silver", PROCESSED_TOPIC, "ledger"
    )

    def handle(batch: DataFrame, tag: str) -> None:
        bronze.append_once(batch, tag)
        checked = materialize(ev.with_violation(bronze.read_tag(tag)))
        quarantine.append_once(checked.where("reason IS NOT NULL"), tag)
        if not silver.has_tag(tag):
            good = ev.decode_orders(checked.where("reason IS NULL"), carry=("msg_offset",), after=("msg_ts",))
            first = good.groupBy("OrderID").agg(F.min_by(F.struct(*good.columns), "msg_offset").alias("m")).select("m.*")
            if silver.latest_version() is not None:
                first = first.join(silver.read().select("OrderID"), "OrderID", "left_anti").select(*good.columns)
            silver.append(first, tag)
        orders = silver.read_tag(tag)
        processed.append_once(orders.select(F.lit(None).cast("binary").alias("key"), ev.encode_order().alias("value")), tag)
        day = F.to_date("msg_ts").alias("day")
        nothing, one = F.lit(0), F.lit(1)
        entries = checked.select(
            day, one.alias("messages"), F.col("reason").isNotNull().cast("int").alias("quarantined"), nothing.alias("orders"), F.lit(0.0).alias("revenue")
        ).unionByName(
            orders.select(
                day, nothing.alias("messages"), nothing.alias("quarantined"), one.alias("orders"), (F.col("Price") * F.col("Quantity")).alias("revenue")
            )
        )
        ledger.append_once(_added_up(entries), tag)

    return for_each_batch(frame_topic(topic).drop("msg_time"), checkpoint, handle, trigger)


def _added_up(entries: DataFrame) -> DataFrame:
    return entries.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("messages", "quarantined", "orders", "revenue")])


def daily_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per day of broker time: messages, and how many were quarantined, redelivered or orders."""
    days = _added_up(VersionedTable(spark, f"{root}/ledger").read())
    redelivered = F.col("messages") - F.col("quarantined") - F.col("orders")
    return days.select("day", "messages", "quarantined", redelivered.alias("redelivered"), "orders", "revenue")
