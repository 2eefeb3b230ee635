"""Text normalisation used for matching records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(col: str | Column) -> Column:
    """Match key of free text: white-space runs (line breaks included) made one
    space, surrounding blanks removed, letters lower-cased; accents kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def blank_to_null(col: str | Column) -> Column:
    """Trim surrounding blanks; an empty result becomes NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c != "", c)
