"""Row mutations, upserts and versioned tables."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shoplake.operators.versioned import VersionedTable, VersionNotFound
from shoplake.plans.tables import apply_changes, golden_sequence


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id BIGINT")


def sorted_ids(df):
    return sorted((r["id"] for r in df.collect()), key=lambda v: (v is not None, v or 0))


EDGE = [None, -4, -3, 2, 2]


def test_overwrite_update_delete_upsert_sequence(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    got = golden_sequence(table, spark.range(0, 5), spark.range(5, 10), spark.range(0, 20))
    by_version = {}
    for r in got.collect():
        by_version.setdefault(r["version"], []).append(r["id"])
    assert sorted(by_version[0]) == [0, 1, 2, 3, 4]
    assert sorted(by_version[1]) == [5, 6, 7, 8, 9]
    assert sorted(by_version[2]) == [5, 7, 9, 106, 108]
    assert sorted(by_version[3]) == [5, 7, 9]
    assert sorted(by_version[4]) == list(range(20))
    assert sorted_ids(table.read(0)) == [0, 1, 2, 3, 4]
    with pytest.raises(VersionNotFound):
        table.read(5)


def test_incomplete_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "t")
    table = VersionedTable(spark, root)
    table.overwrite(ids(spark, [1, 2]))
    # A writer that died before committing leaves data but no log entry.
    ids(spark, [99]).write.parquet(os.path.join(root, "data", "broken"))
    assert table.latest_version() == 0
    assert sorted_ids(table.read()) == [1, 2]
    assert table.overwrite(ids(spark, [3])) == 1
    with pytest.raises(VersionNotFound):
        table.read(2)


def test_micro_batches_list_the_table_once_per_question(spark, tmp_path, monkeypatch):
    from shoplake.operators import versioned

    calls = []
    for name in ("list_dir", "create_text", "read_text", "write_text", "delete_path"):
        real = getattr(versioned, name)
        monkeypatch.setattr(versioned, name, lambda *a, real=real: (calls.append(a[1]), real(*a))[1])
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.overwrite(ids(spark, [1]))
    counts = []
    for number in range(1, 101):
        if number in (10, 100):
            calls.clear()
            table.append_once(ids(spark, [number]), f"s-{number}")
            counts.append(len(calls))
        else:  # entries of other batches; nobody reads their rows here
            versioned.create_text(spark, f"{table.log}/{number:09d}~append~s-{number}~x{number}", f"{number} append")
    assert counts[0] == counts[1] <= 3


def test_expired_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.overwrite(ids(spark, [0]))
    for i in range(1, 5):
        table.append(ids(spark, [i]), tag=f"a{i}")
    assert table.expire(keep=2) == [0, 1, 2]
    # Appends that later versions build on stay.
    assert sorted_ids(table.read(3)) == [0, 1, 2, 3] and sorted_ids(table.read()) == [0, 1, 2, 3, 4]
    with pytest.raises(VersionNotFound):
        table.read(2)
    table.compact()
    assert table.expire(keep=1) == [3] and table.expire(keep=1) == []
    assert [v.number for v in table.history()] == list(range(6)) and table.has_tag("a1")
    table.overwrite(ids(spark, [9]))
    table.expire(keep=1)
    assert len(os.listdir(tmp_path / "t" / "data")) == 1 and sorted_ids(table.read()) == [9]
    # Another object deletes nothing that it did not write.
    other = VersionedTable(spark, table.root)
    other.overwrite(ids(spark, [10]))
    assert other.expire(keep=1) == [6] and len(os.listdir(tmp_path / "t" / "data")) == 2


def test_append_once_skips_replays(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.overwrite(ids(spark, [1]))
    assert table.append_once(ids(spark, [2]), "s-0") == 1
    assert table.append_once(ids(spark, [2]), "s-0") is None
    assert sorted_ids(table.read()) == [1, 2]
    assert sorted_ids(table.read(0)) == [1]


def test_apply_changes_rerun_is_noop(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "orders"))
    orders = spark.createDataFrame(
        [(1, None, 10, "PAID"), (2, None, 11, "PLACED")],
        "orders_id BIGINT, orders_date DATE, order_customer_id BIGINT, order_status STRING",
    )
    table.overwrite(orders)
    # Made-up change batches: a repeated key resolved by the latest change, a new order.
    updates = spark.createDataFrame(
        [
            (1, None, 10, "SHIPPED", 1, "2024-01-02 00:00:00"),
            (1, None, 10, "PACKED", 1, "2024-01-01 00:00:00"),
            (3, None, 12, "PLACED", 2, "2024-02-01 00:00:00"),
        ],
        "orders_id BIGINT, orders_date DATE, order_customer_id BIGINT, order_status STRING, "
        "batch_no INT, updated_at STRING",
    ).withColumn("updated_at", F.to_timestamp_ntz("updated_at"))
    assert apply_changes(table, updates) == [1, 2]
    assert apply_changes(table, updates) == []
    rows = sorted((r["orders_id"], r["order_status"]) for r in table.read().collect())
    assert rows == [(1, "SHIPPED"), (2, "PLACED"), (3, "PLACED")]
    assert sorted((r["orders_id"], r["order_status"]) for r in table.read(1).collect()) == [
        (1, "SHIPPED"), (2, "PLACED")]


def _null_first(v):
    return (v is not None, v or 0)


small_ids = st.lists(st.one_of(st.none(), st.integers(-6, 6)), max_size=8)


def test_function_api_for_versions(spark, tmp_path):
    from shoplake.operators.versioned import append_table, overwrite_table, read_versioned

    path = str(tmp_path / "ids")
    assert overwrite_table(spark.range(0, 5), path) == 0
    assert append_table(spark.range(5, 7), path) == 1
    assert overwrite_table(spark.range(10, 12), path) == 2
    assert sorted_ids(read_versioned(spark, path, 1)) == list(range(7))
    assert sorted_ids(read_versioned(spark, path)) == [10, 11]


def test_compaction_keeps_rows_and_history(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.overwrite(ids(spark, [1]))
    for i in range(2, 5):
        table.append(ids(spark, [i]), tag=f"a{i}")
    assert table.appends_since_snapshot() == 3
    v = table.compact()
    assert table.appends_since_snapshot() == 0
    assert sorted_ids(table.read()) == [1, 2, 3, 4]
    assert sorted_ids(table.read(v - 1)) == [1, 2, 3, 4]
    assert sorted_ids(table.read(1)) == [1, 2]
    assert table.has_tag("a3") and not table.has_tag("a9")
