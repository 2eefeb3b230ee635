"""Shared-folder helpers."""

from __future__ import annotations

from shoplake.session import fresh_dir, list_dir, materialize, path_exists, read_text, shared_root, write_text


def test_fresh_dirs_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)


def test_small_files_round_trip(spark, tmp_path):
    target = str(tmp_path / "marker")
    assert read_text(spark, target) is None
    write_text(spark, target, "7")
    assert read_text(spark, target) == "7"
    assert list_dir(spark, str(tmp_path)) == ["marker"]
    assert list_dir(spark, str(tmp_path / "missing")) == []


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    saved = materialize(df)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, df.collect()))
    assert "Filter" not in saved._jdf.queryExecution().optimizedPlan().toString()
