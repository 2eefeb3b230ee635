"""Bronze ingest: typed loads of the six CSV exports, validation and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.parsing import parse_once
from shoplake.operators.mutations import reduce_latest
from shoplake.operators.relational import distinct_values, preview
from shoplake.session import fresh_dir
from shoplake.sources import csv_export as csv
from shoplake.sources.files import list_files
from shoplake.sources.lake import read_table

EXPORT_ROOT = "Bronze/retail_db"


def export_lines(lines: DataFrame, table: str) -> DataFrame:
    """Lines of one export from the line store (prefix filter reaches the scan)."""
    return lines.where(F.col("file_path").startswith(f"{EXPORT_ROOT}/{table}/"))


def load_export(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one export, one per line, keyed by file_path and line_no."""
    return csv.parse_export_lines(
        export_lines(lines, table), table, carry=("file_path", "line_no")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _run_load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lines = read_table(spark, data_dir, "bronze_lines")
    return write_table(load_export(lines, table), f"{fresh_dir(spark, 'bronze')}/{table}")


def run_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "order_items")


def run_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "orders")


def run_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "customers")


def run_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "products")


def run_load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "categories")


def run_load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_load(spark, data_dir, "departments")


def initial_load(lines: DataFrame, bronze_root: str) -> DataFrame:
    """Load all six exports into ``<bronze_root>/<table>`` and report per table.

    Each table is written with overwrite, so a rerun replaces it. The report is
    computed from the written tables: rows, rows with a NULL id and distinct ids.
    """
    spark = lines.sparkSession
    reports = []
    for table in csv.EXPORT_TABLES:
        key = csv.EXPORT_SCHEMAS[table][0][0]
        written = write_table(load_export(lines, table), f"{bronze_root}/{table}")
        reports.append(
            written.agg(
                F.count(F.lit(1)).alias("loaded_rows"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name",
        F.col("loaded_rows").cast("bigint"),
        F.col("null_key_rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
    )


def run_initial_load_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "bronze_lines")
    return initial_load(lines, fresh_dir(spark, "bronze"))


def _reason(table: str, raw: F.Column, typed: F.Column) -> F.Column:
    """First failing check of a line of ``table``: field_count, bad_value, null_key."""
    cols = csv.EXPORT_SCHEMAS[table]
    bad_value = F.lit(False)
    for name, typ in cols:
        if typ == "STRING":
            continue
        value = csv.strict_date(raw.getField(name)) if typ == "DATE" else typed.getField(name)
        bad_value = bad_value | (raw.getField(name).isNotNull() & value.isNull())
    return (
        F.when(csv.field_count(F.col("line")) != len(cols), F.lit("field_count"))
        .when(bad_value, F.lit("bad_value"))
        .when(raw.getField(cols[0][0]).isNull(), F.lit("null_key"))
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its table name and the reason it fails (NULL if clean).

    One pass over the line store: each line is parsed once as text and once
    with the declared types of its own table (a CASE per table, so no other
    table's parser runs). Lines outside the six export folders are marked
    ``unknown_table``.
    """
    known = F.lit(None).cast("string")
    for t in reversed(csv.EXPORT_TABLES):
        known = F.when(F.col("file_path").startswith(f"{EXPORT_ROOT}/{t}/"), F.lit(t)).otherwise(known)
    tagged = lines.select("file_path", "line_no", "line", known.alias("__t"))
    parsers = []
    for t in csv.EXPORT_TABLES:
        mine = F.col("__t") == t
        parsers.append(F.when(mine, F.from_csv(F.col("line"), csv.text_ddl(t), csv.CSV_OPTIONS)).alias(f"__raw_{t}"))
        parsers.append(F.when(mine, F.from_csv(F.col("line"), csv.export_ddl(t), csv.CSV_OPTIONS)).alias(f"__typed_{t}"))
    parsed = tagged.select("file_path", "line_no", "line", "__t", parse_once(*parsers))
    reason = F.lit("unknown_table")
    for t in reversed(csv.EXPORT_TABLES):
        reason = F.when(
            F.col("__t") == t, _reason(t, F.col(f"__raw_{t}"), F.col(f"__typed_{t}"))
        ).otherwise(reason)
    table_name = F.coalesce(F.col("__t"), csv.export_table_name(F.col("file_path")))
    return parsed.select(
        "file_path", "line_no", table_name.alias("table_name"), reason.alias("reason"), "line"
    )


def quarantine_lines(lines: DataFrame, out_root: str) -> DataFrame:
    """Split the lines into ``quarantined`` and ``clean`` tables in one pass.

    Both land under ``out_root`` as partitions of one write (``outcome=...``),
    so the lines are parsed once. Returns the quarantined lines.
    """
    checked = check_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(out_root)
    spark = lines.sparkSession
    return spark.read.parquet(f"{out_root}/outcome=quarantined").select(
        "file_path", "line_no", "table_name", "reason", "line"
    )


def run_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "bronze_lines")
    return quarantine_lines(lines, fresh_dir(spark, "checked-lines"))


def refresh_lakehouse(lines: DataFrame, root: str) -> DataFrame:
    """Load all six exports into bronze, silver and gold tables below ``root``.

    Bronze holds every line, typed; ``checked`` the lines split into clean and
    quarantined ones; silver the clean rows, of several with one id the last by
    file and line. Gold, which is returned, has sales per order month and brand,
    items without an order or a product included. A rerun replaces all tables.
    """
    spark = lines.sparkSession
    initial_load(lines, f"{root}/bronze")
    quarantine_lines(lines, f"{root}/checked")
    clean = spark.read.parquet(f"{root}/checked/outcome=clean")
    silver = {}
    for table in csv.EXPORT_TABLES:
        rows = csv.parse_export_lines(clean.where(F.col("table_name") == table), table, carry=("file_path", "line_no"))
        last = reduce_latest(rows, csv.EXPORT_SCHEMAS[table][0][0], ["file_path", "line_no"])
        silver[table] = write_table(last, f"{root}/silver/{table}")
    months = silver["orders"].select(
        F.col("orders_id").alias("order_item_order_id"), F.trunc("orders_date", "month").cast("date").alias("order_month")
    )
    brands = silver["products"].select(F.col("product_id").alias("order_item_product_id"), F.col("product_owner").alias("brand"))
    sales = silver["order_items"].join(months, "order_item_order_id", "left").join(brands, "order_item_product_id", "left")
    gold = sales.groupBy("order_month", "brand").agg(
        F.count_distinct("order_item_order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("order_item_subtotal").cast("double")), F.lit(0.0)).alias("revenue"),
    )
    return write_table(gold, f"{root}/gold/monthly_brand_sales")


def run_refresh_retail_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_lakehouse(read_table(spark, data_dir, "bronze_lines"), fresh_dir(spark, "lakehouse"))


def run_distinct_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(read_table(spark, data_dir, "shop_orders"), "order_status")


def run_preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(read_table(spark, data_dir, "shop_orders"), 20, order_by=["orders_id"])


def run_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the files of the data folder (the lake's landing layer)."""
    return list_files(spark, data_dir)


DISTINCT_ORDER_STATUS_SQL = "SELECT DISTINCT order_status FROM shop_orders"

PREVIEW_ORDERS_SQL = "SELECT * FROM shop_orders ORDER BY orders_id LIMIT 20"


def repeated_export_lines(lines: DataFrame) -> DataFrame:
    """Export lines that repeat an earlier line of the same file.

    One row per repeated line: its position, the first position where the same
    text appeared, and the table. An aggregate per (file, text) finds the first
    position and joins it back, so a text repeated many times is one group key,
    not a window held by one task.
    """
    first = lines.groupBy("file_path", "line").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return (
        lines.join(first, ["file_path", "line"])
        .where(F.col("line_no") > F.col("first_line_no"))
        .select(
            "file_path",
            "line_no",
            "first_line_no",
            csv.export_table_name(F.col("file_path")).alias("table_name"),
        )
    )


def run_repeated_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_export_lines(read_table(spark, data_dir, "bronze_lines"))


REPEATED_EXPORT_LINES_SQL = """
WITH f AS (SELECT file_path, line, min(line_no) AS first_line_no FROM bronze_lines GROUP BY 1, 2)
SELECT b.file_path, b.line_no, f.first_line_no,
       regexp_extract(b.file_path, 'retail_db/([^/]+)/', 1) AS table_name
FROM bronze_lines b JOIN f USING (file_path, line)
WHERE b.line_no > f.first_line_no
"""
