"""Evaluate text parsers once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_once(*fields: Column) -> Column:
    """Evaluate parse expressions once per row and expand them into columns.

    Use as ``df.select(..., parse_once(from_json(...).alias("rec")))``.
    Selecting fields of a parsed struct directly lets the optimizer split the
    parse into one pruned parse per field, which re-reads the text for every
    column; a generator evaluates each expression exactly once.
    """
    return F.inline(F.array(F.struct(*fields)))
