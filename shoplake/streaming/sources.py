"""Stream sources: counters, CSV export landing folders, recorded topics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

__all__ = ["rate_stream", "export_file_stream"]


def rate_stream(
    spark: SparkSession, rows_per_second: int | None = None, rows_per_batch: int | None = None
) -> DataFrame:
    """Increasing counter ``(timestamp, value)``.

    With ``rows_per_batch`` the counter advances a fixed amount per
    micro-batch (``rate-micro-batch``), which makes runs repeatable; otherwise
    it follows wall-clock time at ``rows_per_second`` (Spark's default 1).
    """
    if rows_per_batch is not None:
        return spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", str(rows_per_batch)
        ).load()
    reader = spark.readStream.format("rate")
    if rows_per_second is not None:
        reader = reader.option("rowsPerSecond", str(rows_per_second))
    return reader.load()


def export_file_stream(
    spark: SparkSession, landing: str, pattern: str = "part-*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Physical lines of newly arrived export files under ``landing``.

    Each row is one line with its file (relative to ``landing``) and the byte
    offset of the file block it was read from. Files are read line by line
    and split into blocks like any text input, so file size is not limited by
    what one row can hold; ``number_export_records`` rebuilds records and
    their numbers from these rows.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = landing.rstrip("/")
    full = F.col("_metadata.file_path")
    rel = F.regexp_replace(full, r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    return reader.load(landing).select(
        rel.alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("part"),
    )


def _escape(path: str) -> str:
    return re.escape(path)
