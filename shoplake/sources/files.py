"""File inventory of a lake folder, as a distributed table.

Listing runs through Spark's binary-file source with recursive lookup, so the
file system is walked by Spark's parallel file index, not by the driver in a
Python loop. Only the metadata columns are selected; the file contents are
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file below ``folder``: path, size in bytes, modification time."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
