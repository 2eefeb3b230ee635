"""Typed parsing of headerless CSV export lines."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from shoplake.plans import ingest
from shoplake.sources import csv_export
from shoplake.sources.lake import read_table

# Made-up export lines covering the permissive parsing rules.
EDGE_LINES = [
    ("1,2013-07-25 00:00:00.0,299.98,A", (1, dt.date(2013, 7, 25), 299.98, "A")),
    ("2,2013-07-26,1.5,", (2, dt.date(2013, 7, 26), 1.5, None)),
    ("x,bad,2,B", (None, None, 2.0, "B")),
    ("4,2013-07-27", (4, dt.date(2013, 7, 27), None, None)),
    ("5,2013-07-28,3,C,extra", (5, dt.date(2013, 7, 28), 3.0, "C")),
    ('6,2013-07-29,4,"p, q"', (6, dt.date(2013, 7, 29), 4.0, "p, q")),
    ('7,2013-07-29,4,""', (7, dt.date(2013, 7, 29), 4.0, None)),
    (" 8,2013-07-29, 4.5 ,z ", (None, dt.date(2013, 7, 29), 4.5, "z ")),
    ('9,2013-7-29,4,"a ""b""\nc"', (9, None, 4.0, 'a "b"\nc')),
    ("10,2013-07-29T00:00,1,\"open", (10, None, 1.0, "open")),
]


@pytest.fixture()
def edge_table(monkeypatch):
    monkeypatch.setitem(
        csv_export.EXPORT_SCHEMAS, "edge", [("i", "BIGINT"), ("d", "DATE"), ("f", "FLOAT"), ("s", "STRING")]
    )
    return "edge"


def test_permissive_rules(spark, edge_table):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_LINES)], "line_no BIGINT, line STRING")
    got = {r["line_no"]: r for r in csv_export.parse_export_lines(lines, edge_table, carry=("line_no",)).collect()}
    for i, (_, (ival, dval, fval, sval)) in enumerate(EDGE_LINES):
        row = got[i]
        assert row["i"] == ival, EDGE_LINES[i]
        assert row["d"] == dval, EDGE_LINES[i]
        assert (row["f"] is None and fval is None) or row["f"] == pytest.approx(fval, rel=1e-6)
        assert row["s"] == sval, EDGE_LINES[i]


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("a,,",), ('"x",""',), ("",)], "line STRING")
    counts = [r[0] for r in df.select(csv_export.field_count(F.col("line"))).collect()]
    assert counts == [3, 3, 2, 1]


def _python_parse(line: str, types: list[str]):
    """Brute-force reading of one record with Python's csv module and the same rules."""
    fields = next(pycsv.reader(io.StringIO(line), doublequote=True, strict=False), [])
    out = []
    for i, typ in enumerate(types):
        raw = fields[i] if i < len(fields) else None
        if raw is None or raw == "" or raw == '""':
            out.append(None)
        elif typ == "BIGINT":
            out.append(int(raw) if re.fullmatch(r"[+-]?[0-9]+", raw) else None)
        elif typ == "INT":
            v = int(raw) if re.fullmatch(r"[+-]?[0-9]+", raw) else None
            out.append(v if v is not None and -(2**31) <= v < 2**31 else None)
        elif typ == "FLOAT":
            try:
                out.append(float(raw.strip()))
            except ValueError:
                out.append(None)
        elif typ == "DATE":
            m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00\.0)?", raw)
            try:
                out.append(dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None)
            except ValueError:
                out.append(None)
        else:
            out.append(raw)
    return out


@pytest.mark.parametrize("table", csv_export.EXPORT_TABLES)
def test_loader_matches_brute_force(spark, small_dir, table):
    lines = read_table(spark, small_dir, "bronze_lines")
    got = ingest.load_export(lines, table).collect()
    raw = {(r["file_path"], r["line_no"]): r["line"] for r in ingest.export_lines(lines, table).collect()}
    assert len(got) == len(raw)
    types = [t for _, t in csv_export.EXPORT_SCHEMAS[table]]
    names = [n for n, _ in csv_export.EXPORT_SCHEMAS[table]]
    for row in got:
        expected = _python_parse(raw[(row["file_path"], row["line_no"])], types)
        for name, typ, want in zip(names, types, expected):
            have = row[name]
            if typ == "FLOAT" and have is not None and want is not None:
                assert have == pytest.approx(want, rel=1e-6), (row, name)
            else:
                assert have == want, (raw[(row["file_path"], row["line_no"])], name, have, want)


def test_quarantine_reasons(spark):
    # Made-up export lines, one per rule, in the order the rules are applied.
    rows = [
        ("Bronze/retail_db/departments/part-00000", 1, "1,Fitness"),
        ("Bronze/retail_db/departments/part-00000", 2, "2,Golf,extra"),
        ("Bronze/retail_db/departments/part-00000", 3, "x3,Outdoors"),
        ("Bronze/retail_db/departments/part-00000", 4, '"",Apparel'),
        ("Bronze/retail_db/orders/part-00000", 1, "7,2024-13-01,5,PAID"),
        ("Bronze/retail_db/orders/part-00000", 2, "8,2024-01-01 00:00:00.0,5, PAID "),
        ("Bronze/retail_db/other/part-00000", 1, "1,2"),
    ]
    lines = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")
    got = {(r["file_path"].split("/")[2], r["line_no"]): r["reason"] for r in ingest.check_lines(lines).collect()}
    assert got == {
        ("departments", 1): None,
        ("departments", 2): "field_count",
        ("departments", 3): "bad_value",
        ("departments", 4): "null_key",
        ("orders", 1): "bad_value",
        ("orders", 2): None,
        ("other", 1): "unknown_table",
    }


def test_initial_load_rerun_replaces(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "bronze_lines")
    first = {r["table_name"]: r for r in ingest.initial_load(lines, str(tmp_path)).collect()}
    second = {r["table_name"]: r for r in ingest.initial_load(lines, str(tmp_path)).collect()}
    assert set(first) == set(csv_export.EXPORT_TABLES)
    assert first == second
    for table, row in first.items():
        assert row["loaded_rows"] == ingest.export_lines(lines, table).count()


def test_export_folder_matches_line_parser(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "bronze_lines")
    for table in ("customers", "orders"):
        picked = ingest.export_lines(lines, table).orderBy("line_no").collect()
        folder = tmp_path / "Bronze" / "retail_db" / table
        folder.mkdir(parents=True)
        (folder / "part-00000").write_text("".join(r["line"] + "\n" for r in picked), encoding="utf-8")
        from_files = csv_export.load_table_export(spark, str(tmp_path), table).drop("file_path")
        from_lines = ingest.load_export(lines, table).drop("file_path", "line_no")
        assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)


def test_read_csv_with_declared_schema(spark, tmp_path):
    # Made-up headerless export with a short row, an extra field and a bad number.
    (tmp_path / "d.csv").write_text('1,Fitness\n2\nx,Golf\n3,"Golf, Tennis",extra\n')
    rows = csv_export.read_csv(spark, str(tmp_path), "departments_id INT, departments_name STRING").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, "Fitness"), (2, None), (None, "Golf"), (3, "Golf, Tennis")], key=str)


def test_list_files_skips_directories(spark, tmp_path):
    from shoplake.sources.files import list_files

    (tmp_path / "bronze" / "orders").mkdir(parents=True)
    (tmp_path / "bronze" / "orders" / "part-00000").write_text("1,2024-01-01,5,PAID\n")
    (tmp_path / "bronze" / "top.csv").write_text("x")
    rows = {r["path"].split("/bronze/")[-1]: r["size_bytes"] for r in list_files(spark, str(tmp_path / "bronze")).collect()}
    assert rows == {"orders/part-00000": 20, "top.csv": 1}


def test_long_quoted_fields_are_counted(spark):
    from shoplake.sources.csv_export import field_count

    lines = {"1," + '"' + "a," * n + '",2': 3 for n in (1, 25_000)} | {'1,"a ""b"", c",2': 3, '1,"open, 2': 2}
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    assert {r[0]: r[1] for r in df.select("line", field_count(df["line"])).collect()} == lines


def test_ages_are_plain_numbers(spark):
    from shoplake.plans.quality import clean_customers

    ages = {"45": 45, " 0045 ": 45, "45\n": None, "121": None, "000120": 120, "-1": None, "": None, None: None, "unknown": None}
    names = ("firstname", "lastname", "sex", "city", "citycode")
    df = spark.createDataFrame(list(enumerate(ages)), "customer_id BIGINT, customer_age STRING")
    df = df.selectExpr("*", *[f"CAST(NULL AS STRING) AS customer_{n}" for n in names])
    assert [r["age"] for r in clean_customers(df).orderBy("customer_id").collect()] == list(ages.values())
