"""Headerless CSV exports of the six retail tables, read with declared schemas.

The exports are positional: field *i* fills column *i*. Parsing follows Spark's
permissive CSV reader with two choices of ours made explicit:

* a doubled quote inside a quoted field is an escaped quote (``escape='"'``);
* dates are accepted only as ``yyyy-MM-dd`` or ``yyyy-MM-dd 00:00:00.0``; any
  other date text becomes NULL instead of being guessed at.

Everything else is Spark's default: missing fields are NULL, extra fields are
dropped, empty and ``""`` fields are NULL, an unparsable field is NULL and the
row is kept, integers do not tolerate surrounding blanks, floats do.

Two entry points share one parser:

* ``parse_export_lines`` turns a DataFrame of raw lines (one record each, as a
  line store or a text scan provides) into typed rows, carrying its key columns;
* ``read_export_folder`` scans a folder of CSV files with the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.parsing import parse_once

# Declared column lists of the six exports, in file order. Ids are BIGINT
# because exported values exceed the 32-bit range.
EXPORT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "order_items": [
        ("order_item_id", "BIGINT"),
        ("order_item_order_id", "BIGINT"),
        ("order_item_product_id", "BIGINT"),
        ("order_item_quantity", "INT"),
        ("order_item_subtotal", "FLOAT"),
        ("order_item_product_price", "FLOAT"),
    ],
    "orders": [
        ("orders_id", "BIGINT"),
        ("orders_date", "DATE"),
        ("order_customer_id", "BIGINT"),
        ("order_status", "STRING"),
    ],
    "customers": [
        ("customer_id", "BIGINT"),
        ("customer_firstname", "STRING"),
        ("customer_lastname", "STRING"),
        ("customer_age", "STRING"),
        ("customer_sex", "STRING"),
        ("customer_address", "STRING"),
        ("customer_city", "STRING"),
        ("customer_citycode", "STRING"),
        ("customer_orderid", "BIGINT"),
    ],
    "products": [
        ("product_id", "BIGINT"),
        ("product_quantity", "INT"),
        ("product_size", "STRING"),
        ("product_owner", "STRING"),
        ("product_price", "FLOAT"),
        ("product_site", "STRING"),
    ],
    "categories": [
        ("categories_id", "BIGINT"),
        ("categories_qty", "INT"),
        ("categories_group", "STRING"),
    ],
    "departments": [
        ("departments_id", "BIGINT"),
        ("departments_name", "STRING"),
    ],
}

EXPORT_TABLES = tuple(EXPORT_SCHEMAS)

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00\.0)?\z"


def export_ddl(table: str, *, dates_as_text: bool = True) -> str:
    """DDL of an export; dates are read as text and parsed strictly afterwards."""
    cols = []
    for name, typ in EXPORT_SCHEMAS[table]:
        if typ == "DATE" and dates_as_text:
            typ = "STRING"
        cols.append(f"`{name}` {typ}")
    return ", ".join(cols)


def text_ddl(table: str) -> str:
    """Every field of an export as raw text, for validation."""
    return ", ".join(f"`{name}` STRING" for name, _ in EXPORT_SCHEMAS[table])


def has_text(table: str) -> bool:
    """Whether the export has text columns, whose quoted values may span lines."""
    return any(typ == "STRING" for _, typ in EXPORT_SCHEMAS[table])


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd 00:00:00.0`` as a DATE, anything else NULL."""
    return F.when(
        text.rlike(_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )


def _typed_columns(record: Column, table: str) -> list[Column]:
    out = []
    for name, typ in EXPORT_SCHEMAS[table]:
        field = record.getField(name)
        out.append((strict_date(field) if typ == "DATE" else field).alias(name))
    return out


def parse_export_lines(
    lines: DataFrame, table: str, line_col: str = "line", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Parse one CSV record per row of ``lines`` into the table's typed columns.

    One output row per input row, in a single narrow projection (no shuffle).
    ``carry`` names columns kept in front, e.g. the file and line number.
    """
    record = F.from_csv(F.col(line_col), export_ddl(table), CSV_OPTIONS)
    # Expand through a generator so each line is parsed once, not once per column.
    parsed = lines.select(*carry, parse_once(record.alias("r")))
    return parsed.select(*carry, *_typed_columns(F.col("r"), table))


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Headerless, comma-separated, positional CSV with a declared schema.

    Spark's permissive defaults apply: unparsable fields are NULL and the row
    is kept, short rows are padded with NULL, extra fields are dropped. No
    schema is inferred, so there is no extra pass over the data.
    """
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def load_table_export(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """Typed rows of one table's export files under ``<lake_root>/Bronze/retail_db/<table>/``."""
    return read_export_folder(spark, f"{lake_root.rstrip('/')}/Bronze/retail_db/{table}", table)


def read_export_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan a folder of headerless CSV export files with the declared schema.

    Records may span lines inside quotes, so the scan runs in multi-line mode;
    the source file of every row is carried as ``file_path``.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .schema(export_ddl(table))
        .csv(folder)
    )
    return df.select(
        F.col("_metadata.file_path").alias("file_path"), *_typed_columns(F.struct(*df.columns), table)
    )


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    unquoted = F.regexp_replace(line, r'"[^"]*"?', "")
    return F.size(F.split(unquoted, ",", -1))


def export_table_name(file_path: Column) -> Column:
    """Table name of an export file path ``.../retail_db/<table>/<part>``."""
    return F.regexp_extract(file_path, r"retail_db/([^/]+)/", 1)
