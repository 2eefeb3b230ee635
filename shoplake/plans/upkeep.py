"""Looking after versioned tables: expiry with lasting figures, undoing a change
batch, erasing personal data, and how changes restated past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.mutations import merge, reduce_latest
from shoplake.operators.versioned import VersionedTable
from shoplake.plans.sales import order_totals
from shoplake.plans.tables import CHANGE_ORDER, ORDER_COLUMNS, chain_sql, kept_changes, order_change_chain
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table

PERSONAL_COLUMNS = [
    "customer_firstname", "customer_lastname", "customer_age", "customer_sex",
    "customer_address", "customer_city", "customer_citycode",
]


# -- expiry ------------------------------------------------------------------


def maintain_table(table: VersionedTable, updates: DataFrame, keep: int = 3) -> DataFrame:
    """Compact the table, expire all but the newest ``keep`` versions, and report all versions.

    Figures of each version (rows, rows inserted and updated by its change batch)
    are taken before it can expire and kept in a table of their own next to the
    data, so the report covers versions whose rows are gone. Compactions get no
    row. Running it again changes nothing.
    """
    figures = VersionedTable(table.spark, f"{table.root}/figures")
    before = None
    for version in [v for v in table.history() if v.kind != "compact"]:
        tag = f"version-{version.number}"
        if not figures.has_tag(tag):
            rows = table.read(version.number).count()
            inserted, updated = rows, 0
            if before is not None:
                keys = updates.where(F.concat(F.lit("changes-"), "batch_no") == version.tag).select("orders_id").distinct()
                old = table.read(before)
                inserted, updated = rows - old.count(), old.join(keys, "orders_id", "left_semi").count()
            figures.append(
                table.spark.createDataFrame(
                    [(version.number, rows, inserted, updated)], "version INT, rows BIGINT, inserted BIGINT, updated BIGINT"
                ).coalesce(1),
                tag,
            )
        before = version.number
    if table.versions()[-1].kind != "compact":
        table.compact()
    table.expire(keep)
    readable = [v.number for v in table.versions()]
    return figures.read().withColumn("readable", F.col("version").isin(readable))


def run_maintain_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain_table(order_change_chain(spark, data_dir), read_table(spark, data_dir, "order_updates"))


# -- undoing a batch ---------------------------------------------------------


def undo_batch(table: VersionedTable, updates: DataFrame, batch_no: int) -> int:
    """Write the table as it would be if a change batch had held no rows.

    Starts from the version before the batch and applies all later changes at
    once. Batches undone earlier stay out, and undoing one again changes nothing.
    Returns the newest version's number.
    """
    tag = f"undo-{batch_no}"
    if not table.has_tag(tag):
        tags = {v.tag: v.number for v in table.history()}
        undone = sorted({batch_no, *(int(t.split("-")[1]) for t in tags if t.startswith("undo-"))})
        later = updates.where((F.col("batch_no") > undone[0]) & ~F.col("batch_no").isin(undone))
        latest = reduce_latest(later.select(*ORDER_COLUMNS, "batch_no", "updated_at"), "orders_id", ["batch_no", *CHANGE_ORDER])
        base = table.read(tags[f"changes-{undone[0]}"] - 1)
        table.overwrite(merge(base, latest.select(*ORDER_COLUMNS), "orders_id"), tag=tag)
    return table.latest_version()


def undone_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders that an undone batch changed: removed, or restored to what they were."""
    rest = [c for c in ORDER_COLUMNS if c != "orders_id"]
    old, new = (df.where("orders_id IS NOT NULL").select("orders_id", F.struct(*rest).alias(name)) for df, name in ((before, "old"), (after, "new")))
    effect = F.when(F.col("new").isNull(), "removed").when(~F.col("new").eqNullSafe(F.col("old")), "restored")
    return (
        old.join(new, "orders_id", "left")
        .select("orders_id", effect.alias("effect"), *[F.col(f"new.{c}").alias(c) for c in rest])
        .where("effect IS NOT NULL")
    )


def run_undo_change_batch(spark: SparkSession, data_dir: str, batch_no: int = 3) -> DataFrame:
    table = order_change_chain(spark, data_dir)
    before = table.latest_version()
    after = undo_batch(table, read_table(spark, data_dir, "order_updates"), batch_no)
    return undone_orders(table.read(before), table.read(after))


# -- erasure -------------------------------------------------------------------


def erase_inactive(table: VersionedTable, orders: DataFrame, days: int = 365) -> DataFrame:
    """Remove the personal data of customers whose last order lies over ``days`` days
    before the newest one, from the table and its history.

    Customers without a dated order are left alone. ``erased`` marks the rows
    emptied. Earlier versions expire, so that nothing readable holds the values.
    """
    newest = orders.agg(F.max("orders_date")).first()[0]
    last = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(F.max("orders_date").alias("last"))
    inactive = last.where(F.col("last") < F.date_sub(F.lit(newest).cast("date"), days)).select("customer_id", F.lit(True).alias("_inactive"))
    customers = table.read().drop("erased")
    erased = F.col("_inactive").isNotNull()
    current = customers.join(inactive, "customer_id", "left").select(
        *[F.when(~erased, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in customers.columns], erased.alias("erased")
    )
    table.overwrite(current)
    table.expire(keep=1)
    return table.read()


def run_erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable(spark, fresh_dir(spark, "customers"))
    table.overwrite(read_table(spark, data_dir, "customers").select("customer_id", *PERSONAL_COLUMNS, "customer_orderid"))
    return erase_inactive(table, read_table(spark, data_dir, "shop_orders"))


# -- restated months -------------------------------------------------------------


def revenue_restatements(orders: DataFrame, updates: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue that each change batch moved into and out of past months.

    An order enters the month of its date when it appears and moves when it is
    re-dated. The orders' own changes say so; no two versions of the table are
    compared.
    """
    first = orders.where("orders_id IS NOT NULL").select("orders_id", F.lit(0).alias("batch_no"), "orders_date")
    changes = first.unionByName(kept_changes(updates).select("orders_id", "batch_no", "orders_date"))
    steps = Window.partitionBy("orders_id").orderBy("batch_no")
    moves = (
        changes.withColumn("month", F.trunc("orders_date", "month").cast("date"))
        .select("orders_id", "batch_no", "month", F.lag(F.struct("month")).over(steps).alias("old"))
        .where("batch_no > 0 AND (old IS NULL OR NOT old.month <=> month)")
    )
    entered = F.struct("month", F.lit(1).alias("step"))
    left = F.when(F.col("old").isNotNull(), F.struct("old.month", F.lit(-1).alias("step")))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return (
        moves.join(order_totals(items).withColumnRenamed("order_id", "orders_id"), "orders_id")
        .select("batch_no", "revenue", F.explode(F.array_compact(F.array(entered, left))).alias("at"))
        .groupBy("batch_no", F.col("at.month").alias("month"))
        .agg(
            F.count_if(F.col("at.step") > 0).alias("orders_in"),
            F.count_if(F.col("at.step") < 0).alias("orders_out"),
            F.sum(F.when(F.col("at.step") > 0, revenue).otherwise(0.0)).alias("revenue_in"),
            F.sum(F.when(F.col("at.step") < 0, revenue).otherwise(0.0)).alias("revenue_out"),
        )
    )


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatements(*(read_table(spark, data_dir, t) for t in ("shop_orders", "order_updates", "order_items")))


# -- reference SQL (DuckDB dialect) ----------------------------------------------

_BATCH_FIGURES = " UNION ALL ".join(
    f"SELECT {b} AS version, (SELECT count(*) FROM v{b}) AS rows, (SELECT count(*) FROM v{b}) - (SELECT count(*) FROM v{b - 1}) AS inserted, "
    f"(SELECT count(*) FROM v{b - 1} WHERE orders_id IN (SELECT orders_id FROM order_updates WHERE batch_no = {b})) AS updated, {b > 3} AS readable"
    for b in range(1, 7)
)
MAINTAIN_ORDERS_TABLE_SQL = chain_sql(6) + f"""
SELECT 0 AS version, count(*) AS rows, count(*) AS inserted, 0::BIGINT AS updated, false AS readable FROM v0 UNION ALL {_BATCH_FIGURES}
"""

UNDO_CHANGE_BATCH_SQL = f"""
WITH o AS ({chain_sql(6)} SELECT * FROM v6 WHERE orders_id IS NOT NULL),
n AS ({chain_sql(6, without=3)} SELECT * FROM v6 WHERE orders_id IS NOT NULL)
SELECT o.orders_id, CASE WHEN n.orders_id IS NULL THEN 'removed' ELSE 'restored' END AS effect,
       n.orders_date, n.order_customer_id, n.order_status
FROM o LEFT JOIN n USING (orders_id)
WHERE n.orders_id IS NULL OR n.orders_date IS DISTINCT FROM o.orders_date
   OR n.order_customer_id IS DISTINCT FROM o.order_customer_id OR n.order_status IS DISTINCT FROM o.order_status
"""

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH l AS (SELECT order_customer_id AS id, max(orders_date) AS last FROM shop_orders GROUP BY 1),
g AS (SELECT id FROM l WHERE last < (SELECT max(orders_date) FROM shop_orders) - 365),
c AS (SELECT *, customer_id IN (SELECT id FROM g WHERE id IS NOT NULL) AS erased FROM customers)
SELECT customer_id, {", ".join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in PERSONAL_COLUMNS)}, customer_orderid, erased FROM c
"""

_MOVES = " UNION ALL ".join(
    f"SELECT {b} AS batch_no, o.orders_id IS NOT NULL AS known, o.orders_date AS old, n.orders_id, n.orders_date AS new "
    f"FROM v{b} n LEFT JOIN v{b - 1} o ON o.orders_id = n.orders_id WHERE n.orders_id IS NOT NULL"
    for b in range(1, 7)
)
REVENUE_RESTATEMENTS_SQL = chain_sql(6) + f""",
r AS (SELECT order_item_order_id AS id, coalesce(sum(CAST(order_item_subtotal AS DOUBLE)), 0.0) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
m AS (SELECT batch_no, known, CAST(date_trunc('month', old) AS DATE) AS old, CAST(date_trunc('month', new) AS DATE) AS new, revenue
      FROM ({_MOVES}) JOIN r ON r.id = orders_id),
d AS (SELECT batch_no, new AS month, 1 AS i, 0 AS o, revenue FROM m WHERE NOT known OR new IS DISTINCT FROM old
      UNION ALL SELECT batch_no, old, 0, 1, revenue FROM m WHERE known AND new IS DISTINCT FROM old)
SELECT batch_no, month, CAST(sum(i) AS BIGINT) AS orders_in, CAST(sum(o) AS BIGINT) AS orders_out,
       sum(i * revenue) AS revenue_in, sum(o * revenue) AS revenue_out
FROM d GROUP BY 1, 2
"""
