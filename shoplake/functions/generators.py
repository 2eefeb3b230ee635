"""Deterministic synthetic orders as column expressions.

Every field is drawn from a hash of ``(seed, id, field)``, so the same ids and
seed give the same rows at any partition count and on any cluster - unlike
``rand(seed)``, whose stream depends on how rows are split. Draws are uniform
over each domain (a 32-bit hash reduced modulo a small domain size).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.events import CATEGORIES, STATUSES

# Marketplaces and payment methods of the order producer.
WEBSITES = ["Amazon", "eBay", "Walmart", "Alibaba"]
PAYMENT_METHODS = ["Credit Card", "PayPal", "Cash on Delivery"]

# Word lists of our own for product names, brands and addresses.
WORDS = [
    "amber", "anchor", "aspen", "beacon", "birch", "blaze", "breeze", "cinder",
    "clover", "comet", "coral", "crest", "dawn", "delta", "ember", "fable",
    "falcon", "fern", "flint", "frost", "gale", "garnet", "harbor", "hazel",
    "indigo", "iris", "jade", "jolt", "juniper", "kelp", "lark", "lumen",
    "maple", "meadow", "nimbus", "nova", "onyx", "opal", "orbit", "pebble",
    "pique", "quartz", "raven", "ridge", "sage", "slate", "spark", "summit",
    "tansy", "thistle", "umber", "vale", "willow", "wisp", "zephyr", "zinc",
]
CITY_STEMS = ["Ash", "Bel", "Cor", "Dun", "El", "Fair", "Glen", "Hal", "Iver", "Kings",
              "Lin", "Mar", "New", "Oak", "Pem", "Red", "Stan", "Thorn", "Wes", "York"]
CITY_ENDS = ["ford", "ton", "ville", "port", "field", "bury", "haven", "wick", " Falls", " Springs"]
STREET_TYPES = ["St", "Ave", "Rd", "Lane", "Way", "Court", "Terrace", "Blvd"]
STATES = ["AL", "CA", "CO", "FL", "GA", "IL", "MA", "NV", "NY", "OR", "PA", "TX", "WA"]

FIRST_ORDER_DATE = "1970-01-01"
LAST_ORDER_DATE = "2025-12-31"


def draw(seed: int | str, key: Column, field: str, offset: int = 0) -> Column:
    """Uniform 32-bit non-negative integer for ``(seed, key, field)``."""
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(text), 1 + offset, 8), 16, 10).cast("bigint")


def uuid_col(seed, key: Column, field: str) -> Column:
    """Lower-case version-4 UUID text (version and variant digits set)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field)))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def choice_col(seed, key: Column, field: str, values: list[str], offset: int = 0) -> Column:
    """One value of ``values``, uniformly drawn for ``(seed, key, field)``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, key, field, offset) % len(values) + 1).cast("int"))


def int_col(seed, key: Column, field: str, lo: int, hi: int) -> Column:
    """An integer in ``lo..hi`` (both included), uniformly drawn."""
    return (F.lit(lo) + draw(seed, key, field) % (hi - lo + 1)).cast("int")


def price_col(seed, key: Column, field: str, lo: float = 10.0, hi: float = 500.0) -> Column:
    """Whole cents drawn uniformly in [lo, hi], as DOUBLE with two decimals."""
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    cents = F.lit(lo_c) + draw(seed, key, field) % (hi_c - lo_c + 1)
    return (cents.cast("decimal(12,0)") / 100).cast("decimal(12,2)").cast("double")


def date_col(seed, key: Column, field: str, start: str = FIRST_ORDER_DATE, end: str = LAST_ORDER_DATE) -> Column:
    """A date in ``start..end`` (both included), uniformly drawn."""
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    return F.date_add(F.lit(start).cast("date"), (draw(seed, key, field) % days).cast("int"))


def word_col(seed, key: Column, field: str, capital: bool = False) -> Column:
    """One word of the word list, optionally capitalised."""
    w = choice_col(seed, key, field, WORDS)
    return F.initcap(w) if capital else w


def city_col(seed, key: Column, field: str) -> Column:
    """A city name built from a stem and an ending."""
    return F.concat(
        choice_col(seed, key, field, CITY_STEMS, 0), choice_col(seed, key, field, CITY_ENDS, 8)
    )


def address_col(seed, key: Column, field: str) -> Column:
    """Street line and city line, separated by a line break."""
    return F.format_string(
        "%d %s %s\n%s, %s %05d",
        int_col(seed, key, f"{field}.no", 1, 9999),
        word_col(seed, key, f"{field}.street", capital=True),
        choice_col(seed, key, f"{field}.type", STREET_TYPES),
        city_col(seed, key, f"{field}.city"),
        choice_col(seed, key, f"{field}.state", STATES),
        int_col(seed, key, f"{field}.zip", 0, 99999),
    )


def order_columns(id_col: Column, seed: int | str) -> list[Column]:
    """The 14 order fields for each id, in message key order."""
    return [
        uuid_col(seed, id_col, "OrderID").alias("OrderID"),
        uuid_col(seed, id_col, "CustomerID").alias("CustomerID"),
        choice_col(seed, id_col, "Status", STATUSES).alias("Status"),
        uuid_col(seed, id_col, "ProductID").alias("ProductID"),
        choice_col(seed, id_col, "Category", CATEGORIES).alias("Category"),
        word_col(seed, id_col, "ProductName").alias("ProductName"),
        word_col(seed, id_col, "Brand", capital=True).alias("Brand"),
        choice_col(seed, id_col, "Websites", WEBSITES).alias("Websites"),
        city_col(seed, id_col, "Location").alias("Location"),
        price_col(seed, id_col, "Price").alias("Price"),
        int_col(seed, id_col, "Quantity", 1, 5).alias("Quantity"),
        date_col(seed, id_col, "OrderDate").alias("OrderDate"),
        address_col(seed, id_col, "ShippingAddress").alias("ShippingAddress"),
        choice_col(seed, id_col, "PaymentMethod", PAYMENT_METHODS).alias("PaymentMethod"),
    ]
