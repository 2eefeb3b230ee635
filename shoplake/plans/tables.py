"""Versioned order tables: overwrite, update, delete, upsert, change batches,
time travel, change feeds, status history and layer promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.mutations import delete_where, merge, reduce_latest, update_where
from shoplake.operators.versioned import VersionedTable
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table

ORDER_COLUMNS = ["orders_id", "orders_date", "order_customer_id", "order_status"]
# Tie-break order when a change batch repeats a key: latest change wins.
CHANGE_ORDER = ["updated_at", "orders_date", "order_customer_id", "order_status"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_updates")


def _new_table(spark: SparkSession, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{fresh_dir(spark, 'tables')}/{name}")


# -- overwrite, update, delete and upsert in sequence ---------------------


def golden_sequence(table: VersionedTable, first: DataFrame, second: DataFrame, upsert: DataFrame) -> DataFrame:
    """Two overwrites, an update, a delete and an upsert on a one-column ``id``
    table; returns every version read back, tagged with its number."""
    table.overwrite(first.select(F.col("id").cast("bigint")))
    table.overwrite(second.select(F.col("id").cast("bigint")))
    table.overwrite(update_where(table.read(), "id % 2 = 0", {"id": "id + 100"}))
    table.overwrite(delete_where(table.read(), "id % 2 = 0"))
    source = upsert.select(F.col("id").cast("bigint"))
    table.overwrite(merge(table.read(), source, "id", update={"id": "s.id"}, insert={"id": "s.id"}))
    parts = [table.read(v).select(F.lit(v).alias("version"), "id") for v in range(5)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_golden_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _orders(spark, data_dir).select(F.col("orders_id").alias("id"))
    u = (
        _updates(spark, data_dir)
        .where(F.col("orders_id").isNotNull())
        .select(F.col("orders_id").alias("id"))
        .distinct()
    )
    return golden_sequence(_new_table(spark, "ids"), s, u, s)


# -- single mutations on the orders table ----------------------------------


def run_overwrite_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _new_table(spark, "orders")
    table.overwrite(_orders(spark, data_dir))
    return table.read()


def run_update_even_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _new_table(spark, "orders")
    table.overwrite(_orders(spark, data_dir))
    table.overwrite(update_where(table.read(), "orders_id % 2 = 0", {"orders_id": "orders_id + 100"}))
    return table.read()


def run_delete_even_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _new_table(spark, "orders")
    table.overwrite(_orders(spark, data_dir))
    table.overwrite(delete_where(table.read(), "orders_id % 2 = 0"))
    return table.read()


def change_batch(updates: DataFrame, batch_no: int) -> DataFrame:
    """Rows of one change batch."""
    return updates.where(F.col("batch_no") == batch_no)


def run_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict upsert of change batch 1: fails if a key repeats against an order."""
    table = _new_table(spark, "orders")
    table.overwrite(_orders(spark, data_dir))
    source = change_batch(_updates(spark, data_dir), 1).select(*ORDER_COLUMNS)
    table.overwrite(merge(table.read(), source, "orders_id"))
    return table.read()


# -- change batches --------------------------------------------------------


def reduce_batch(batch: DataFrame) -> DataFrame:
    """One row per non-NULL order id (latest change wins); NULL keys pass through."""
    return reduce_latest(
        batch.select(*ORDER_COLUMNS, "updated_at"), "orders_id", CHANGE_ORDER
    ).select(*ORDER_COLUMNS)


def batch_numbers(updates: DataFrame) -> list[int]:
    """Distinct batch numbers (one small aggregate; a handful of values)."""
    return sorted(r[0] for r in updates.select("batch_no").distinct().collect())


def apply_changes(table: VersionedTable, updates: DataFrame) -> list[int]:
    """Upsert each change batch in ascending order, one version per batch.

    A batch whose version already exists (same tag) is skipped, so rerunning
    the job does not change the table. Returns the versions written.
    """
    written = []
    for b in batch_numbers(updates):
        tag = f"changes-{b}"
        if table.has_tag(tag):
            continue
        source = reduce_batch(change_batch(updates, b))
        written.append(table.overwrite(merge(table.read(), source, "orders_id"), tag=tag))
    return written


def order_change_chain(spark: SparkSession, data_dir: str, through_batch: int | None = None) -> VersionedTable:
    """A fresh orders table: version 0 = shop_orders, then one version per
    change batch (all of them, or those up to ``through_batch``)."""
    table = _new_table(spark, "orders")
    table.overwrite(_orders(spark, data_dir), tag="initial")
    updates = _updates(spark, data_dir)
    if through_batch is not None:
        updates = updates.where(F.col("batch_no") <= through_batch)
    apply_changes(table, updates)
    return table


def run_apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_change_chain(spark, data_dir).read()


def time_travel(table: VersionedTable, version: int) -> DataFrame:
    """The table as of ``version``; an unknown version raises."""
    return table.read(version)


def run_time_travel_read(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    return time_travel(order_change_chain(spark, data_dir), version)


def version_diff(old: DataFrame, new: DataFrame, key: str = "orders_id") -> DataFrame:
    """Inserted, deleted and updated keys between two versions (NULL keys ignored)."""
    cols = [c for c in old.columns if c != key]
    o = old.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.where(F.col(key).isNotNull()).select(key, *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("_o").isNull(), "inserted")
        .when(F.col("_n").isNull(), "deleted")
        .when(~same, "updated")
    )
    return (
        o.join(n, key, "full")
        .select(key, change.alias("change_type"), F.col("o_order_status").alias("old_status"),
                F.col("n_order_status").alias("new_status"))
        .where(F.col("change_type").isNotNull())
    )


def run_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the first change batch did: versions 0 and 1 are all it needs."""
    table = order_change_chain(spark, data_dir, through_batch=1)
    return version_diff(table.read(0), table.read(1))


def merge_source_audit(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Per change batch: rows, NULL keys, distinct, repeated, matched and new keys."""
    per_key = (
        updates.where(F.col("orders_id").isNotNull())
        .groupBy("batch_no", "orders_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = orders.select("orders_id").distinct().withColumn("_known", F.lit(True))
    keys = per_key.join(known, "orders_id", "left").groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        F.count_if(F.col("_known").isNotNull()).alias("matched_keys"),
        F.count_if(F.col("_known").isNull()).alias("new_keys"),
    )
    sizes = updates.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("orders_id").isNull()).alias("null_keys"),
    )
    return sizes.join(keys, "batch_no", "left").select(
        "batch_no",
        "rows",
        "null_keys",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("distinct_keys", "repeated_keys", "matched_keys", "new_keys")],
    )


def run_merge_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_source_audit(_updates(spark, data_dir), _orders(spark, data_dir))


def kept_changes(updates: DataFrame) -> DataFrame:
    """Change rows after reducing each batch to one row per non-NULL order id."""
    rest = [c for c in ORDER_COLUMNS if c != "orders_id"]
    packed = F.struct(*[F.col(c) for c in CHANGE_ORDER])
    return (
        updates.where(F.col("orders_id").isNotNull())
        .groupBy("orders_id", "batch_no")
        .agg(F.max(packed).alias("m"))
        .select("orders_id", "batch_no", *[F.col(f"m.{c}").alias(c) for c in CHANGE_ORDER])
        .select("orders_id", "batch_no", *rest, "updated_at")
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Status history per order with validity intervals and a current flag."""
    kept = kept_changes(updates)
    w = Window.partitionBy("orders_id").orderBy("batch_no", "updated_at")
    nxt = F.lead("updated_at").over(w)
    return kept.select(
        "orders_id",
        "batch_no",
        "order_status",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("batch_no").over(w).isNull().alias("is_current"),
    )


def run_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_history(_updates(spark, data_dir))


def status_transition_counts(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Transitions between normalised statuses, from the order header through its changes."""
    norm = F.upper(F.trim(F.col("order_status")))
    start = orders.where(F.col("orders_id").isNotNull()).select(
        "orders_id", F.lit(0).alias("seq_batch"), F.lit(None).cast("timestamp_ntz").alias("seq_ts"),
        norm.alias("status"),
    )
    changes = kept_changes(updates).select(
        "orders_id", F.col("batch_no").alias("seq_batch"), F.col("updated_at").alias("seq_ts"),
        norm.alias("status"),
    )
    # Only orders with at least one change produce transitions.
    changed = changes.select("orders_id").distinct()
    seq = start.join(changed, "orders_id", "left_semi").unionByName(changes)
    w = Window.partitionBy("orders_id").orderBy(
        F.col("seq_batch"), F.col("seq_ts").asc_nulls_first()
    )
    pairs = seq.select(
        "orders_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("orders_id").alias("orders"),
    )


def run_status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transition_counts(_orders(spark, data_dir), _updates(spark, data_dir))


def promote(df: DataFrame, lake_root: str, layer: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of ``layer`` (replacing it) and read it back."""
    path = f"{lake_root.rstrip('/')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_promote_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return promote(_orders(spark, data_dir), fresh_dir(spark, "lake"), "silver", "orders")


# -- reference SQL (DuckDB dialect) ----------------------------------------

OVERWRITE_ORDERS_TABLE_SQL = "SELECT * FROM shop_orders"

PROMOTE_LAYER_SQL = "SELECT * FROM shop_orders"

UPDATE_EVEN_IDS_SQL = """
SELECT CASE WHEN orders_id % 2 = 0 THEN orders_id + 100 ELSE orders_id END AS orders_id,
       orders_date, order_customer_id, order_status
FROM shop_orders
"""

DELETE_EVEN_IDS_SQL = "SELECT * FROM shop_orders WHERE NOT coalesce(orders_id % 2 = 0, false)"

TABLE_GOLDEN_SEQUENCE_SQL = """
WITH s AS (SELECT orders_id AS id FROM shop_orders),
u AS (SELECT DISTINCT orders_id AS id FROM order_updates WHERE orders_id IS NOT NULL),
v2 AS (SELECT CASE WHEN id % 2 = 0 THEN id + 100 ELSE id END AS id FROM u),
v3 AS (SELECT id FROM v2 WHERE NOT coalesce(id % 2 = 0, false)),
v4 AS (SELECT id FROM v3 WHERE id NOT IN (SELECT id FROM s) UNION ALL SELECT id FROM s)
SELECT 0 AS version, id FROM s UNION ALL SELECT 1, id FROM u UNION ALL SELECT 2, id FROM v2
UNION ALL SELECT 3, id FROM v3 UNION ALL SELECT 4, id FROM v4
"""


def _reduced_batch_sql(b: int) -> str:
    return f"""
  SELECT orders_id, orders_date, order_customer_id, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY orders_id ORDER BY updated_at DESC,
      orders_date DESC NULLS LAST, order_customer_id DESC NULLS LAST,
      order_status DESC NULLS LAST) AS rn
    FROM order_updates WHERE batch_no = {b} AND orders_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT orders_id, orders_date, order_customer_id, order_status
  FROM order_updates WHERE batch_no = {b} AND orders_id IS NULL"""


def chain_sql(upto: int, without: int | None = None) -> str:
    """CTEs ``v0``..``v<upto>``: the order table after each change batch, one left out if asked."""
    parts = ["v0 AS (SELECT orders_id, orders_date, order_customer_id, order_status FROM shop_orders)"]
    for b in range(1, upto + 1):
        if b == without:
            parts.append(f"v{b} AS (SELECT * FROM v{b - 1})")
            continue
        parts.append(f"r{b} AS ({_reduced_batch_sql(b)})")
        parts.append(
            f"v{b} AS (SELECT * FROM v{b - 1} WHERE orders_id IS NULL OR orders_id NOT IN "
            f"(SELECT orders_id FROM r{b} WHERE orders_id IS NOT NULL) "
            f"UNION ALL SELECT * FROM r{b})"
        )
    return "WITH " + ",\n".join(parts)


APPLY_ORDER_CHANGES_SQL = chain_sql(6) + "\nSELECT * FROM v6"

TIME_TRAVEL_READ_SQL = chain_sql(3) + "\nSELECT * FROM v3"

VERSION_DIFF_SQL = chain_sql(1) + """
, o AS (SELECT * FROM v0 WHERE orders_id IS NOT NULL),
n AS (SELECT * FROM v1 WHERE orders_id IS NOT NULL),
j AS (
  SELECT coalesce(o.orders_id, n.orders_id) AS orders_id,
         CASE WHEN o.orders_id IS NULL THEN 'inserted'
              WHEN n.orders_id IS NULL THEN 'deleted'
              WHEN o.orders_date IS DISTINCT FROM n.orders_date
                OR o.order_customer_id IS DISTINCT FROM n.order_customer_id
                OR o.order_status IS DISTINCT FROM n.order_status THEN 'updated' END AS change_type,
         o.order_status AS old_status, n.order_status AS new_status
  FROM o FULL JOIN n ON o.orders_id = n.orders_id)
SELECT * FROM j WHERE change_type IS NOT NULL
"""

MERGE_SOURCE_AUDIT_SQL = """
WITH k AS (
  SELECT batch_no, orders_id, count(*) AS n FROM order_updates
  WHERE orders_id IS NOT NULL GROUP BY 1, 2),
ks AS (
  SELECT batch_no, count(*) AS distinct_keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys,
         count(*) FILTER (WHERE orders_id IN (SELECT orders_id FROM shop_orders)) AS matched_keys,
         count(*) FILTER (WHERE orders_id NOT IN (SELECT orders_id FROM shop_orders)) AS new_keys
  FROM k GROUP BY 1)
SELECT u.batch_no, count(*) AS rows, count(*) FILTER (WHERE u.orders_id IS NULL) AS null_keys,
       coalesce(any_value(ks.distinct_keys), 0) AS distinct_keys,
       coalesce(any_value(ks.repeated_keys), 0) AS repeated_keys,
       coalesce(any_value(ks.matched_keys), 0) AS matched_keys,
       coalesce(any_value(ks.new_keys), 0) AS new_keys
FROM order_updates u LEFT JOIN ks ON ks.batch_no = u.batch_no
GROUP BY u.batch_no
"""

_KEPT_CHANGES_SQL = """
kept AS (
  SELECT orders_id, batch_no, orders_date, order_customer_id, order_status, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY orders_id, batch_no ORDER BY updated_at DESC,
      orders_date DESC NULLS LAST, order_customer_id DESC NULLS LAST,
      order_status DESC NULLS LAST) AS rn
    FROM order_updates WHERE orders_id IS NOT NULL) WHERE rn = 1)"""

ORDER_STATUS_HISTORY_SQL = "WITH " + _KEPT_CHANGES_SQL + """
SELECT orders_id, batch_no, order_status, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(batch_no) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY orders_id ORDER BY batch_no, updated_at)
"""

STATUS_TRANSITION_COUNTS_SQL = "WITH " + _KEPT_CHANGES_SQL + """,
seq AS (
  SELECT orders_id, 0 AS b, NULL::TIMESTAMP AS ts, upper(trim(order_status)) AS st
  FROM shop_orders WHERE orders_id IN (SELECT orders_id FROM kept)
  UNION ALL
  SELECT orders_id, batch_no, updated_at, upper(trim(order_status)) FROM kept),
p AS (
  SELECT orders_id, lag(st) OVER w AS from_status, st AS to_status, row_number() OVER w AS pos
  FROM seq WINDOW w AS (PARTITION BY orders_id ORDER BY b, ts NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT orders_id) AS orders
FROM p WHERE pos > 1 GROUP BY 1, 2
"""

# Strict upsert of batch 1 when no order matches two of its rows: matched orders
# take their source row, every other source row is inserted.
MERGE_UPSERT_SQL = """
WITH s AS (SELECT orders_id, orders_date, order_customer_id, order_status FROM order_updates WHERE batch_no = 1)
SELECT * FROM shop_orders WHERE orders_id NOT IN (SELECT orders_id FROM s WHERE orders_id IS NOT NULL)
UNION ALL SELECT * FROM s
"""
