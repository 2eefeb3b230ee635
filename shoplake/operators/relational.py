"""Distinct values and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols`` (partial then final hash aggregate)."""
    return df.select(*cols).distinct()


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` a deterministic top-n (no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
