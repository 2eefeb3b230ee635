"""Jobs that write several tables: the lakehouse refresh, merged registrations, the change topic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.versioned import VersionNotFound
from shoplake.plans import change_topic, customers, ingest, tables, upkeep
from shoplake.sources import csv_export as csv
from shoplake.sources.lake import read_table
from tests.oracle import assert_matches_sql, rows_of


def test_refresh_counts_every_silver_item(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "bronze_lines")
    gold = ingest.refresh_lakehouse(lines, str(tmp_path))
    first = rows_of(gold)
    items = spark.read.parquet(str(tmp_path / "silver" / "order_items"))
    assert gold.agg(F.sum("items")).first()[0] == items.count()
    assert items.select("order_item_id").distinct().count() == items.count()
    clean = spark.read.parquet(str(tmp_path / "checked" / "outcome=clean"))
    assert clean.count() + ingest.quarantine_lines(lines, str(tmp_path / "again")).count() == lines.count()
    for table in csv.EXPORT_TABLES:
        assert spark.read.parquet(str(tmp_path / "bronze" / table)).count() == ingest.export_lines(lines, table).count()
    assert rows_of(ingest.refresh_lakehouse(lines, str(tmp_path))) == first


def test_refresh_keeps_the_last_clean_line_of_an_id(spark, tmp_path):
    # Made-up exports: order 1 is dated twice, line 12 has no order, line 13 is broken.
    lines = {
        "orders": ["1,2025-01-05,7,PAID", "1,2025-02-06 00:00:00.0,7,PAID"],
        "products": ['5,1,XL,"Ann, Co",2.5,http://x'],
        "order_items": ["10,1,5,2,5.0,2.5", "11,1,6,1,3.0,3.0", "12,9,5,1,2.5,2.5", "13,1,5"],
    }
    rows = [(f"Bronze/retail_db/{t}/part-00000", n, text) for t, found in lines.items() for n, text in enumerate(found, 1)]
    gold = ingest.refresh_lakehouse(spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING"), str(tmp_path))
    feb = dt.date(2025, 2, 1)
    assert {tuple(r) for r in gold.collect()} == {
        (feb, "Ann, Co", 1, 1, 2, 5.0), (feb, None, 1, 1, 1, 3.0), (None, "Ann, Co", 1, 1, 1, 2.5)
    }


def test_merged_registrations(spark, tmp_path):
    # Made-up customers: 1, 2 and 3 share an address or a name and city.
    rows = [
        (1, "Ann", "Lee", "30", "F", "1 Elm St", "Oslo", "01", None), (2, " ann", "LEE", " ", None, "2 Oak St", "oslo", "", None),
        (3, "A.", "Lee", None, "X", "2 oak  st", None, "02", None), (4, "Bo", "Ray", "41", "M", None, "Rome", "03", None),
    ]
    schema = ", ".join(["customer_id BIGINT", *(f"{c} STRING" for c in customers.PROFILE_COLUMNS), "customer_orderid BIGINT"])
    orders = [(10, None, 1, "PAID"), (11, None, 3, "PAID"), (12, None, 99, "PAID"), (13, None, None, "PAID"), (14, None, 2, None)]
    items = [(1, 10, 5, 1, 2.5, 2.5), (1, 10, 5, 1, 2.5, 2.5), (2, 11, 5, 2, 4.0, 2.0), (3, 12, 5, 1, 9.0, 9.0)]
    people = customers.merge_registrations(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame(orders, "orders_id BIGINT, orders_date DATE, order_customer_id BIGINT, order_status STRING"),
        spark.createDataFrame(items, "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, order_item_quantity INT, order_item_subtotal FLOAT, order_item_product_price FLOAT"),
        str(tmp_path),
    )
    assert {tuple(r) for r in people.collect()} == {
        (1, 3, "A.", "Lee", "30", "X", "2 oak  st", "oslo", "02", 3, 6.5), (4, 1, "Bo", "Ray", "41", "M", None, "Rome", "03", 0, 0.0)
    }
    moved = spark.read.parquet(str(tmp_path / "orders"))
    assert {r["orders_id"]: r["order_customer_id"] for r in moved.collect()} == {10: 1, 11: 1, 12: 99, 13: None, 14: 1}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_change_topic_keeps_every_change_in_sequence(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    updates = read_table(spark, data, "order_updates")
    change_topic.publish_changes(updates, str(tmp_path / "topic"), str(tmp_path / "rejects"), partitions=4)
    read = change_topic.read_changes(spark.read.parquet(str(tmp_path / "topic")))
    assert_matches_sql(read.drop("partition"), data, change_topic.ORDER_CHANGE_SEQUENCE_SQL)
    assert read.groupBy("orders_id").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == updates.where("orders_id IS NULL").count()


def test_upkeep_again_changes_nothing(spark, small_dir):
    table, updates = tables.order_change_chain(spark, small_dir), read_table(spark, small_dir, "order_updates")
    first, rows = rows_of(upkeep.maintain_table(table, updates)), rows_of(table.read(5))
    log = table.history()
    assert rows_of(upkeep.maintain_table(table, updates)) == first and table.history() == log
    assert rows_of(table.read(5)) == rows and rows_of(table.read()) == rows_of(table.read(6))
    with pytest.raises(VersionNotFound):
        table.read(3)


def test_undoing_the_last_batch_gives_the_version_before(spark, small_dir):
    table, updates = tables.order_change_chain(spark, small_dir), read_table(spark, small_dir, "order_updates")
    assert upkeep.undo_batch(table, updates, 6) == 7
    assert rows_of(table.read()) == rows_of(table.read(5))
    assert upkeep.undo_batch(table, updates, 6) == 7
    # Undone together, batches 5 and 6 leave what batch 4 made.
    upkeep.undo_batch(table, updates, 5)
    assert rows_of(table.read()) == rows_of(table.read(4))
