"""Plan shapes the jobs rely on at scale: filters reach the scan, text is
parsed once per row, lines are shuffled once, no hot key is windowed alone."""

from __future__ import annotations

import re

import pytest

from shoplake.plans import approx, events, ingest, models, quality, sales, stock, upkeep
from shoplake.sources.lake import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    # Plans before adaptive re-planning, so the tests see every exchange.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_loader_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(ingest.load_export(read_table(spark, small_dir, "bronze_lines"), "orders"))
    assert "StringStartsWith(file_path,Bronze/retail_db/orders/)" in plan
    assert plan.count("from_csv") == 1


def test_payload_parsed_once(spark, small_dir):
    plan = plan_of(events.decoded_events(read_table(spark, small_dir, "order_events")))
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<msg_offset:bigint,payload:string,msg_ts:timestamp_ntz>" in plan


def test_order_totals_shuffle_lines_once(spark, small_dir, static_plans):
    plan = plan_of(sales.order_totals(read_table(spark, small_dir, "order_items")))
    assert plan.count("Exchange") == 1
    # Columns the job does not use are pruned from the scan.
    assert "order_item_product_id" not in plan and "order_item_product_price" not in plan


def test_daily_revenue_reuses_line_partitioning(spark, small_dir, static_plans):
    df = sales.daily_revenue(read_table(spark, small_dir, "order_items"), read_table(spark, small_dir, "shop_orders"))
    plan = plan_of(df)
    # Lines once (by order), orders once (by order), the per-day result once.
    assert plan.count("Exchange hashpartitioning") == 3


def test_customer_sequences_are_not_windowed_by_customer_alone(spark, small_dir):
    df = sales.running_customer_spend(read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "order_items"))
    plan = plan_of(df)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "_pid" in line, line


def test_lines_per_task_are_bounded(spark, small_dir, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    items = read_table(spark, small_dir, "order_items")
    lines = sales.lines_by_order(items)
    assert lines.rdd.getNumPartitions() >= items.count() / 100


#: Queries that sum or filter lines by order, with the tables they take.
BY_ORDER = [
    (stock.stock_cover, "products", "order_items", "shop_orders"),
    (quality.orphan_order_items, "order_items", "shop_orders"),
    (sales.product_rank_per_month, "order_items", "shop_orders"),
    (sales.order_totals, "order_items"),
    (sales.daily_revenue, "order_items", "shop_orders"),
    (sales.customer_lifetime_value, "shop_orders", "order_items"),
    (approx.approx_order_value_quantiles, "order_items", "shop_orders"),
    (sales.monthly_revenue_growth, "order_items", "shop_orders"),
    (models.rfm_features, "shop_orders", "order_items"),
    (sales.revenue_by_status, "order_items", "shop_orders"),
    (upkeep.revenue_restatements, "shop_orders", "order_updates", "order_items"),
    (sales.revenue_by_city, "order_items", "shop_orders", "customers"),
]


@pytest.mark.parametrize("query, tables", [(q, t) for q, *t in BY_ORDER], ids=lambda x: getattr(x, "__name__", ""))
def test_queries_bound_lines_per_task(spark, small_dir, monkeypatch, query, tables):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    tables = [read_table(spark, small_dir, t) for t in tables]
    parts = -(-read_table(spark, small_dir, "order_items").where("order_item_order_id IS NOT NULL").count() // 100)
    exchanges = re.findall(r"hashpartitioning\(order_item_order_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_of(query(*tables)))
    assert exchanges and all(int(n) >= parts for n in exchanges)
