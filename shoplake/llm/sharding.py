"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

A balanced Feistel network permutes the smallest even-bit domain that covers
all row numbers; numbers that leave the range are permuted again until they
fall inside it ("cycle walking"), so the result is a permutation of exactly the
rows there are. Row ``i`` goes to shard ``p(i) % shards``, slot
``p(i) // shards``: anyone can compute where a row lies, or which row lies at a
place, from the seed and the number of rows alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.ordering import running_total
from shoplake.llm.shingles import mix
from shoplake.session import materialize
from shoplake.sources.lake import read_table

ROUNDS = 6


class Permutation:
    """A keyed permutation of 0 .. size - 1 and its inverse."""

    def __init__(self, size: int, seed: int) -> None:
        self.size = size
        self._half = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed % (1 << 64)], np.uint64)))

    def _walk(self, numbers: np.ndarray, once) -> np.ndarray:
        out = once(np.asarray(numbers).astype(np.uint64))
        while (outside := out >= self.size).any():
            out[outside] = once(out[outside])
        return out.astype(np.int64)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix(right ^ key) & self._mask)
        return (left << self._half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self._half, x & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix(left ^ key) & self._mask), left
        return (left << self._half) | right

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Shuffled position of each row number."""
        return self._walk(rows, self._forward)

    def row(self, places: np.ndarray) -> np.ndarray:
        """Row number at each shuffled position."""
        return self._walk(places, self._backward)


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Shard and slot of every row: doc_id, size, text_crc32, row, shard, slot.

    Rows are numbered by doc_id, then by text checksum and size; rows equal in
    all three are interchangeable. Shards hold equally many rows, give or take
    one, with slots 0, 1, 2 ... without gaps. ``size`` is the text's UTF-8
    length plus one; a null text counts as empty, a null doc_id sorts first.
    Only ids, sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit(1).alias("one"),
            F.monotonically_increasing_id().alias("at"),
        )
    )
    numbered = running_total(rows, ["doc_id", "text_crc32", "size", "at"], "one", "row")
    permutation = Permutation(rows.count(), seed)

    @F.pandas_udf("bigint")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(row.to_numpy()))

    return numbered.withColumn("place", place("row")).select(
        "doc_id",
        "size",
        "text_crc32",
        "row",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards of equally many rows."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
