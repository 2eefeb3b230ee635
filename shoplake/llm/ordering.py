"""Running totals over a global order, without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoplake.session import materialize


def running_total(df: DataFrame, keys: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows sorting before, by ``keys``.

    Rows are range-partitioned and sorted by ``keys``, which should be unique so
    that no key is too large for a partition. Each partition sums up its own
    rows as they stream by; only one total per partition reaches the driver.
    The result is materialized. ``amount`` must not be null.
    """
    schema = StructType([*df.schema.fields, StructField("_part", IntegerType()), StructField(out, LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = before + np.cumsum(amounts)
            columns = [*batch.columns, pa.array(np.full(len(amounts), part, np.int32)), pa.array(sums - amounts)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            if len(sums):
                before = int(sums[-1])

    local = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(scan, schema))
    totals = local.groupBy("_part").agg(F.sum(amount).alias("total")).collect()
    offsets, before = [], 0
    for row in sorted(totals):
        offsets.append((row["_part"], before))
        before += row["total"]
    starts = df.sparkSession.createDataFrame(offsets, "_part INT, _start BIGINT")
    return local.join(F.broadcast(starts), "_part").withColumn(out, F.col(out) + F.col("_start")).drop("_part", "_start")
