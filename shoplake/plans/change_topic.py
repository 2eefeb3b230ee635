"""Order changes as keyed messages, in sequence per order, ready for log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import fresh_dir, materialize
from shoplake.sources.lake import read_table

CHANGES_TOPIC = "order_changes"
#: What a message holds, in key order, and the order of one order's changes.
CHANGE_FIELDS = (
    "orders_id BIGINT, orders_date DATE, order_customer_id BIGINT, order_status STRING, batch_no INT, updated_at TIMESTAMP_NTZ"
)
SEQUENCE = ["batch_no", "updated_at", "orders_date", "order_customer_id", "order_status"]
#: Times keep their microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def publish_changes(updates: DataFrame, topic_path: str, rejects_path: str, partitions: int = 16) -> None:
    """Append every change with an order id to the recorded topic at ``topic_path``.

    The key is the order id as text, which also decides the partition. Messages
    are sorted by partition, order and sequence over all tasks, and offsets rise
    in that order, so one order's changes stay in sequence however many there
    are. Changes without an order id are written to ``rejects_path``.
    """
    names = [field.split()[0] for field in CHANGE_FIELDS.split(", ")]
    updates.where("orders_id IS NULL").select(*names).write.mode("append").parquet(rejects_path)
    keyed = updates.where("orders_id IS NOT NULL").select(
        F.pmod(F.xxhash64("orders_id"), F.lit(partitions)).cast("int").alias("msg_partition"), *names
    )
    sort = ["msg_partition", "orders_id", *SEQUENCE]
    ordered = materialize(keyed.repartitionByRange(*sort).sortWithinPartitions(*sort))
    ordered.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        "msg_partition",
        F.lit(CHANGES_TOPIC).alias("topic"),
        F.col("orders_id").cast("string").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*names), JSON_OPTIONS).alias("payload"),
        F.col("updated_at").alias("msg_ts"),
    ).write.mode("append").parquet(topic_path)


def read_changes(messages: DataFrame) -> DataFrame:
    """Decode change messages; ``survives`` marks the last one of each key, which compaction keeps."""
    in_topic = Window.partitionBy("msg_key").orderBy("msg_offset")
    change = F.from_json("payload", CHANGE_FIELDS, JSON_OPTIONS)
    return messages.select(
        change.alias("change"),
        F.row_number().over(in_topic).cast("bigint").alias("position"),
        F.col("msg_partition").alias("partition"),
        F.lead("msg_offset").over(in_topic).isNull().alias("survives"),
    ).select("change.orders_id", "position", *[f"change.{c}" for c in ("orders_date", "order_customer_id", "order_status", "batch_no", "updated_at")], "partition", "survives")


def run_order_change_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "change-topic")
    publish_changes(read_table(spark, data_dir, "order_updates"), f"{root}/{CHANGES_TOPIC}", f"{root}/rejects")
    return read_changes(spark.read.parquet(f"{root}/{CHANGES_TOPIC}"))


ORDER_CHANGE_SEQUENCE_SQL = """
SELECT orders_id, row_number() OVER w AS position, orders_date, order_customer_id, order_status, batch_no, updated_at,
       lead(1) OVER w IS NULL AS survives
FROM order_updates WHERE orders_id IS NOT NULL
WINDOW w AS (PARTITION BY orders_id ORDER BY batch_no, updated_at, orders_date NULLS FIRST, order_customer_id NULLS FIRST, order_status NULLS FIRST)
"""
