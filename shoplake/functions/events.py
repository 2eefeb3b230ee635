"""Order events: the 14-field record, its JSON encoding and validation.

Decoding is strict: keys match case-sensitively, unknown keys are ignored, a
value whose JSON type is not the declared one nulls only its own column, and a
payload that is not exactly one complete JSON object nulls all 14 columns. An
object that repeats a key is none. ``OrderDate`` is accepted only as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parsing import parse_once

# The order record, field by field, in message key order.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("OrderID", "STRING"),
    ("CustomerID", "STRING"),
    ("Status", "STRING"),
    ("ProductID", "STRING"),
    ("Category", "STRING"),
    ("ProductName", "STRING"),
    ("Brand", "STRING"),
    ("Websites", "STRING"),
    ("Location", "STRING"),
    ("Price", "DOUBLE"),
    ("Quantity", "INT"),
    ("OrderDate", "DATE"),
    ("ShippingAddress", "STRING"),
    ("PaymentMethod", "STRING"),
]
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]
ORDER_DDL = ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)

# Domains checked by validation.
STATUSES = ["Pending", "Shipped", "Delivered"]
CATEGORIES = ["Electronics", "Clothing", "Books", "Beauty", "Toys"]
PRICE_RANGE = (10.0, 500.0)
QUANTITY_RANGE = (1, 5)
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPES = {"STRING": "STRING", "DATE": "STRING", "DOUBLE": "(BIGINT|DECIMAL|DOUBLE)", "INT": "BIGINT"}
#: The types of a record that has the declared fields, all of their declared types, and no others.
_REGULAR = "^OBJECT<" + ", ".join(rf"{n}: {_JSON_TYPES[t]}(\(\d+,\d+\))?" for n, t in sorted(ORDER_FIELDS)) + r">\z"


def wire_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE; anything else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _with_record(df: DataFrame, text: Column) -> DataFrame:
    """Add ``__record``, the payload's one object as a variant.

    ``__record`` is NULL unless the payload is one complete JSON object. It is
    parsed as the first of two array elements; the second is a mark that holds the
    text's own hash, so that no text can end the array early or add elements.
    ``__regular`` tells whether all declared fields and no others are there, each
    of its declared JSON type.
    """
    mark = F.xxhash64(text)
    framed = F.concat(F.lit("["), text, F.lit(',{"mark":'), mark.cast("string"), F.lit("}]"))
    parsed = df.select("*", parse_once(F.from_json(framed, "ARRAY<VARIANT>", _STRICT_JSON).alias("__parts")))
    first, last = F.get("__parts", F.lit(0)), F.get("__parts", F.lit(1))
    complete = (F.size("__parts") == 2) & (F.try_variant_get(last, "$.mark", "bigint") == mark)
    typed = parsed.withColumn("__types", F.when(complete, F.schema_of_variant(first)))
    is_object = F.col("__types").startswith("OBJECT<")
    return typed.select(
        *df.columns, F.when(is_object, first).alias("__record"), F.col("__types").rlike(_REGULAR).alias("__regular")
    )


def _typed(name: str, typ: str) -> Column:
    """A declared field's value, or NULL if its JSON type is not the declared one."""
    # Types are described once for the whole record; only odd ones are looked at field by field.
    own_type = F.schema_of_variant(F.try_variant_get("__record", f"$.{name}", "variant"))
    own = F.try_variant_get("__record", f"$.{name}", "string" if typ == "DATE" else typ.lower())
    value = F.when(F.col("__regular") | own_type.rlike("^" + _JSON_TYPES[typ]), own)
    return wire_date(value) if typ == "DATE" else value


def decode_orders(
    df: DataFrame, payload: str = "payload", carry: tuple[str, ...] = (), after: tuple[str, ...] = ()
) -> DataFrame:
    """Typed order rows from message payloads, one row per message.

    ``carry`` columns are kept in front of the 14 order columns, ``after``
    columns behind them.
    """
    parsed = _with_record(df.select(*carry, *after, F.col(payload).alias("__text")), F.col("__text"))
    return parsed.select(*carry, *[_typed(n, t).alias(n) for n, t in ORDER_FIELDS], *after)


def json_col(*cols: str | Column) -> Column:
    """One compact JSON object of the given columns (NULL fields omitted)."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def encode_order(*, cols: list[str] | None = None) -> Column:
    """Compact JSON object of the order fields, in key order; NULL fields omitted."""
    return json_col(*(cols or ORDER_COLUMNS))


def with_violation(df: DataFrame, payload: str = "payload", out: str = "reason") -> DataFrame:
    """Add ``out``: the first broken rule of each message, NULL for a good one.

    null_payload, not_json, missing_field, bad_type, out_of_domain - in that
    order. Types are judged on the parsed JSON value (a quoted number is text,
    not a number).
    """
    text = F.col(payload)
    parsed = _with_record(df, text)
    # Each value is derived once and then checked.
    parsed = parsed.select("*", *[_typed(name, typ).alias(f"__{name}") for name, typ in ORDER_FIELDS])
    value = {name: F.col(f"__{name}") for name in ORDER_COLUMNS}
    missing, bad_type = F.lit(False), F.lit(False)
    for name in ORDER_COLUMNS:
        missing = missing | F.try_variant_get("__record", f"$.{name}", "variant").isNull()
        bad_type = bad_type | value[name].isNull()
    price = value["Price"]
    qty = value["Quantity"]
    out_of_domain = (
        ~value["Status"].isin(*STATUSES)
        | ~value["Category"].isin(*CATEGORIES)
        | (price < PRICE_RANGE[0])
        | (price > PRICE_RANGE[1])
        | (qty < QUANTITY_RANGE[0])
        | (qty > QUANTITY_RANGE[1])
        | ~value["OrderID"].rlike(UUID_PATTERN)
        | ~value["CustomerID"].rlike(UUID_PATTERN)
        | ~value["ProductID"].rlike(UUID_PATTERN)
    )
    reason = (
        F.when(text.isNull() | (text == ""), "null_payload")
        .when(F.col("__record").isNull(), "not_json")
        .when(~F.col("__regular") & missing, "missing_field")
        .when(bad_type, "bad_type")
        .when(out_of_domain, "out_of_domain")
    )
    return parsed.select(*df.columns, reason.alias(out))


def with_key_set(df: DataFrame, payload: str = "payload", out: str = "key_set") -> DataFrame:
    """Add ``out``: the top-level keys of one complete JSON object, sorted by code point, comma-joined."""
    keys = F.array_join(F.array_sort(F.json_object_keys(payload)), ",")
    return _with_record(df, F.col(payload)).select(*df.columns, F.when(F.col("__record").isNotNull(), keys).alias(out))
