"""Batch jobs over the order topic: generate, publish, decode, validate,
deduplicate and summarise order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import events as ev
from shoplake.functions.generators import order_columns
from shoplake.operators.ranking import running_max_before
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table
from shoplake.sources.topic import read_topic_batch, write_topic_batch

ORDERS_TOPIC = "ecommerce_orders"
DEFAULT_SEED = 42


def generate_orders(ids: DataFrame, seed: int | str = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """One synthetic order per id: a narrow projection, no shuffle, no Python."""
    return ids.select(F.col(id_col).cast("bigint").alias("id"), *order_columns(F.col(id_col), seed))


def run_generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_table(spark, data_dir, "order_events").select(F.col("msg_offset").alias("id"))
    return generate_orders(ids)


def decoded_events(events: DataFrame) -> DataFrame:
    """Decoded order columns of each message, with its offset and broker time."""
    return ev.decode_orders(events, "payload", carry=("msg_offset",), after=("msg_ts",))


def run_decode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_events(read_table(spark, data_dir, "order_events"))


def well_formed(orders: DataFrame) -> DataFrame:
    """Orders with all 14 fields present."""
    cond = F.lit(True)
    for c in ev.ORDER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return orders.where(cond)


def publish_orders(
    orders: DataFrame, topic_root: str | None, topic: str = ORDERS_TOPIC, kafka_options: dict[str, str] | None = None
) -> None:
    """Encode each order as one keyless JSON message and append it to ``topic``:
    of a Kafka broker, given its options, or else recorded below ``topic_root``."""
    messages = orders.select(
        F.lit(None).cast("binary").alias("key"),
        ev.encode_order().alias("value"),
    )
    write_topic_batch(messages, topic_root, topic, kafka_options)


def run_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = well_formed(decoded_events(read_table(spark, data_dir, "order_events")))
    root = fresh_dir(spark, "topics")
    publish_orders(orders.select(*ev.ORDER_COLUMNS), root)
    return read_topic_batch(spark, root, ORDERS_TOPIC).select(
        "topic", F.col("value").cast("string").alias("value")
    )


def check_events(events: DataFrame) -> DataFrame:
    """Every message with the first rule it breaks (NULL for good messages)."""
    return ev.with_violation(events.select("msg_offset", "payload")).select("msg_offset", "reason", "payload")


def quarantine_events(events: DataFrame, out_root: str) -> DataFrame:
    """Write bad messages to ``quarantined`` and good ones to ``accepted`` in one pass."""
    checked = check_events(events).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(out_root)
    return events.sparkSession.read.parquet(f"{out_root}/outcome=quarantined").select(
        "msg_offset", "reason", "payload"
    )


def run_validate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_events(read_table(spark, data_dir, "order_events"), fresh_dir(spark, "checked-events"))


DEDUPED_COLUMNS = [
    "OrderID", "msg_offset", "CustomerID", "Status", "Category", "Websites",
    "Price", "Quantity", "OrderDate", "PaymentMethod", "msg_ts",
]


def dedupe_events(decoded: DataFrame) -> DataFrame:
    """First arrival per OrderID: ``min(struct(msg_offset, ...))`` per key, a hash
    aggregate whose partial step already drops redeliveries before the shuffle."""
    rest = [c for c in DEDUPED_COLUMNS if c not in ("OrderID", "msg_offset")]
    return (
        decoded.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(F.min(F.struct("msg_offset", *rest)).alias("m"))
        .select("OrderID", *[F.col(f"m.{c}").alias(c) for c in ["msg_offset", *rest]])
    )


def run_dedupe_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_events(decoded_events(read_table(spark, data_dir, "order_events")))


def _revenue() -> F.Column:
    return F.coalesce(F.sum(F.col("Price") * F.col("Quantity")), F.lit(0.0))


def event_rollup(orders: DataFrame) -> DataFrame:
    """Totals by marketplace, payment method and category with subtotals."""
    gid = F.grouping_id()
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return orders.rollup("Websites", "PaymentMethod", "Category").agg(
        level.cast("int").alias("level"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("Quantity").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
    ).select("level", "Websites", "PaymentMethod", "Category", "orders", "units", "revenue")


def run_event_rollup_site_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_rollup(dedupe_events(decoded_events(read_table(spark, data_dir, "order_events"))))


def event_daily_summary(orders: DataFrame) -> DataFrame:
    """Orders, units, revenue and average price per order date and marketplace (undated orders skipped)."""
    return (
        orders.where(F.col("OrderDate").isNotNull())
        .groupBy("OrderDate", "Websites")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("Quantity").cast("bigint").alias("units"),
            _revenue().alias("revenue"),
            F.avg("Price").alias("avg_price"),
        )
    )


def run_event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = dedupe_events(decoded_events(read_table(spark, data_dir, "order_events")))
    path = f"{fresh_dir(spark, 'gold')}/order_events_daily"
    event_daily_summary(orders).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Messages and first offset per exact set of top-level payload keys (NULL for non-objects)."""
    return ev.with_key_set(events).groupBy("key_set").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset")
    )


def run_payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_key_profile(read_table(spark, data_dir, "order_events"))


def event_price_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of Price per category (rank error ~ n/accuracy)."""
    q = F.percentile_approx("Price", [0.5, 0.9, 0.99], accuracy)
    return (
        decoded.where(F.col("Price").isNotNull())
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("Category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def run_event_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_price_quantiles(decoded_events(read_table(spark, data_dir, "order_events")))


def late_events(events: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Messages whose broker time is more than ``lateness_seconds`` behind the
    newest time seen at lower offsets."""
    seen = running_max_before(
        events.select("msg_offset", "msg_ts"), "msg_offset", "msg_ts", "max_seen_ts"
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("msg_ts"), F.col("max_seen_ts"))
    return seen.where(
        F.col("msg_ts") < F.col("max_seen_ts") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
    ).select(
        "msg_offset", "msg_ts", "max_seen_ts", F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def run_late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_events(read_table(spark, data_dir, "order_events"))


# -- reference SQL (DuckDB dialect) ----------------------------------------

_TEXT_FIELDS = [
    "OrderID", "CustomerID", "Status", "ProductID", "Category", "ProductName", "Brand",
    "Websites", "Location",
]


def _text_sql(name: str) -> str:
    return f"CASE WHEN json_type(jp, '$.{name}') = 'VARCHAR' THEN jp->>'$.{name}' END AS {name}"


_DECODED_SQL = (
    "v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vp FROM order_events),\n"
    "m AS (SELECT *, CASE WHEN json_type(vp) = 'OBJECT' THEN vp END AS jp, "
    "coalesce(json_type(vp) = 'OBJECT', false) AS ok FROM v),\nd AS (SELECT msg_offset, "
    + ", ".join(_text_sql(n) for n in _TEXT_FIELDS)
    + """,
  CASE WHEN json_type(jp, '$.Price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(jp, '$.Price') AS DOUBLE) END AS Price,
  CASE WHEN json_type(jp, '$.Quantity') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(jp, '$.Quantity') AS INTEGER) END AS Quantity,
  CASE WHEN json_type(jp, '$.OrderDate') = 'VARCHAR'
        AND regexp_full_match(jp->>'$.OrderDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(jp->>'$.OrderDate' AS DATE) END AS OrderDate, """
    + _text_sql("ShippingAddress")
    + ", "
    + _text_sql("PaymentMethod")
    + ", msg_ts FROM m)"
)

DECODE_ORDER_EVENTS_SQL = "WITH " + _DECODED_SQL + "\nSELECT * FROM d"

_DEDUPED_SQL = _DECODED_SQL + """,
dd AS (
  SELECT OrderID, msg_offset, CustomerID, Status, Category, Websites, Price, Quantity,
         OrderDate, PaymentMethod, msg_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY msg_offset) AS rn
        FROM d WHERE OrderID IS NOT NULL) WHERE rn = 1)"""

DEDUPE_ORDER_EVENTS_SQL = "WITH " + _DEDUPED_SQL + "\nSELECT * FROM dd"

EVENT_ROLLUP_SITE_PAYMENT_SQL = "WITH " + _DEDUPED_SQL + """
SELECT CAST(3 - grouping(Websites) - grouping(PaymentMethod) - grouping(Category) AS INTEGER) AS level,
       Websites, PaymentMethod, Category, count(*) AS orders,
       CAST(sum(Quantity) AS BIGINT) AS units, coalesce(sum(Price * Quantity), 0.0) AS revenue
FROM dd GROUP BY ROLLUP (Websites, PaymentMethod, Category)
"""

EVENT_DAILY_SUMMARY_SQL = "WITH " + _DEDUPED_SQL + """
SELECT OrderDate, Websites, count(*) AS orders, CAST(sum(Quantity) AS BIGINT) AS units,
       coalesce(sum(Price * Quantity), 0.0) AS revenue, avg(Price) AS avg_price
FROM dd WHERE OrderDate IS NOT NULL GROUP BY 1, 2
"""

PAYLOAD_KEY_PROFILE_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS vp FROM order_events)
SELECT CASE WHEN json_type(vp) = 'OBJECT'
            THEN array_to_string(list_sort(json_keys(vp)), ',') END AS key_set,
       count(*) AS messages, min(msg_offset) AS first_offset
FROM v GROUP BY 1
"""

_WELL_FORMED = " AND ".join(f"{c} IS NOT NULL" for c in [
    "OrderID", "CustomerID", "Status", "ProductID", "Category", "ProductName", "Brand",
    "Websites", "Location", "Price", "Quantity", "OrderDate", "ShippingAddress", "PaymentMethod",
])

VALIDATE_ORDER_EVENTS_SQL = "WITH " + _DECODED_SQL + """,
j AS (
  SELECT m.msg_offset, m.payload, m.ok, d.*,
         json_keys(m.jp) AS keys
  FROM m JOIN d USING (msg_offset)),
r AS (
  SELECT msg_offset, payload, CASE
    WHEN payload IS NULL OR trim(payload) = '' THEN 'null_payload'
    WHEN NOT ok THEN 'not_json'
    WHEN NOT (list_has_all(keys, ['OrderID', 'CustomerID', 'Status', 'ProductID', 'Category',
         'ProductName', 'Brand', 'Websites', 'Location', 'Price', 'Quantity', 'OrderDate',
         'ShippingAddress', 'PaymentMethod'])) THEN 'missing_field'
    WHEN NOT (""" + _WELL_FORMED + """) THEN 'bad_type'
    WHEN Status NOT IN ('Pending', 'Shipped', 'Delivered')
      OR Category NOT IN ('Electronics', 'Clothing', 'Books', 'Beauty', 'Toys')
      OR Price < 10 OR Price > 500 OR Quantity < 1 OR Quantity > 5
      OR NOT regexp_full_match(OrderID, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      OR NOT regexp_full_match(CustomerID, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      OR NOT regexp_full_match(ProductID, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      THEN 'out_of_domain' END AS reason
  FROM j)
SELECT msg_offset, reason, payload FROM r WHERE reason IS NOT NULL
"""

LATE_EVENT_REPORT_SQL = """
WITH s AS (
  SELECT msg_offset, msg_ts,
         max(msg_ts) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM order_events)
SELECT msg_offset, msg_ts, max_seen_ts,
       CAST(floor(date_diff('microsecond', msg_ts, max_seen_ts) / 1000000) AS BIGINT) AS delay_seconds
FROM s WHERE msg_ts < max_seen_ts - INTERVAL 1 HOUR
"""
