"""Global ranks without funnelling all rows through one task.

``Window.orderBy`` without a partition moves every row to a single task. Here
the distinct values are range-partitioned instead; each partition ranks its own
values, and a per-partition offset (one number per partition, so bounded by
the partition count) shifts the local ranks into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize


def rank_by(df: DataFrame, value: str, ascending: bool, out: str) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``value`` sorts strictly before.

    Equal values share a rank (SQL ``RANK``). ``value`` must not be NULL.
    The distinct values are range-partitioned and ranked partition by partition.
    """
    spark = df.sparkSession
    order: Column = F.col(value).asc() if ascending else F.col(value).desc()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(order).withColumn("_pid", F.spark_partition_id())
    # Materialise so partition ids stay fixed for the two uses below.
    ranged = materialize(ranged)
    totals = sorted(
        (r["_pid"], r["_t"])
        for r in ranged.groupBy("_pid").agg(F.sum("_n").alias("_t")).collect()
    )
    offsets, running = [], 0
    for pid, total in totals:
        offsets.append((pid, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid INT, _off BIGINT")
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(F.broadcast(offset_df), "_pid")
        .select(value, (F.col("_off") + F.col("_before") + 1).alias(out))
    )
    return df.join(ranked, value)


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``order`` (NULL if none).

    A prefix maximum over a global order, computed without one task: rows are
    range-partitioned by ``order``; each partition takes its own running
    maximum, and the maxima of all earlier partitions (one value per
    partition) are folded in afterwards. ``order`` must be unique.
    """
    spark = df.sparkSession
    ranged = materialize(
        df.repartitionByRange(F.col(order)).withColumn("_pid", F.spark_partition_id())
    )
    maxima = sorted(
        (r["_pid"], r["_m"])
        for r in ranged.groupBy("_pid").agg(F.max(value).alias("_m")).collect()
    )
    carry, prefix = None, []
    for pid, m in maxima:
        prefix.append((pid, carry))
        if m is not None:
            carry = m if carry is None else max(carry, m)
    value_type = dict(df.dtypes)[value]
    prefix_df = spark.createDataFrame(prefix or [(0, None)], f"_pid INT, _carry {value_type}")
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.max(value).over(before))
        .join(F.broadcast(prefix_df), "_pid")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_pid", "_local", "_carry")
    )


def segmented_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    sum_col: str | None = None,
    lag_col: str | None = None,
) -> DataFrame:
    """Per ``key``, in ``order``: position, running sum and previous value.

    Adds ``_pos`` (1-based position within the key), ``_running`` (inclusive
    running sum of ``sum_col``) and ``_prev`` (``lag_col`` of the row before).

    A window partitioned by ``key`` would put every row of a key in one task;
    here rows are range-partitioned on ``(key, order...)``, so a key holding a
    large share of all rows is spread over several partitions. Each partition
    scans its own slice of every key; only the first and last key of a
    partition can continue in a neighbour, so the carries that stitch slices
    together are at most two per partition, collected and broadcast.
    ``key`` must not be NULL and ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    sort = [F.col(key)] + [F.col(c) for c in order]
    ranged = materialize(
        df.repartitionByRange(*sort).withColumn("_pid", F.spark_partition_id())
    )

    ends = ranged.groupBy("_pid").agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    seen: dict[object, int] = {}
    for r in ends:
        for k in {r["lo"], r["hi"]}:
            seen[k] = seen.get(k, 0) + 1
    spanning = [k for k, n in seen.items() if n > 1]

    w = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.withColumn("_lpos", F.row_number().over(w))
    if sum_col:
        local = local.withColumn(
            "_lsum", F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    if lag_col:
        local = local.withColumn("_lprev", F.lag(lag_col).over(w))

    carries = []
    if spanning:
        key_type = dict(df.dtypes)[key]
        keys_df = spark.createDataFrame([(k,) for k in spanning], f"{key} {key_type}")
        aggs = [F.count(F.lit(1)).alias("n")]
        if sum_col:
            aggs.append(F.sum(sum_col).alias("s"))
        if lag_col:
            aggs.append(F.max_by(lag_col, F.struct(*[F.col(c) for c in order])).alias("last"))
        parts = (
            ranged.join(F.broadcast(keys_df), key, "left_semi")
            .groupBy("_pid", key)
            .agg(*aggs)
            .collect()
        )
        by_key: dict[object, list] = {}
        for r in parts:
            by_key.setdefault(r[key], []).append(r)
        for k, rows in by_key.items():
            n_before, s_before, last = 0, None, None
            for r in sorted(rows, key=lambda r: r["_pid"]):
                carries.append((r["_pid"], k, n_before, s_before, last))
                n_before += r["n"]
                if sum_col and r["s"] is not None:
                    s_before = r["s"] if s_before is None else s_before + r["s"]
                if lag_col:
                    last = r["last"]
    key_type = dict(df.dtypes)[key]
    sum_type = "DOUBLE" if not sum_col else dict(df.dtypes)[sum_col]
    lag_type = "STRING" if not lag_col else dict(df.dtypes)[lag_col]
    carry_df = spark.createDataFrame(
        carries,
        f"_pid INT, {key} {key_type}, _n_before BIGINT, _s_before {sum_type}, _last {lag_type}",
    )
    out = local.join(F.broadcast(carry_df), ["_pid", key], "left").withColumn(
        "_pos", F.col("_lpos") + F.coalesce(F.col("_n_before"), F.lit(0))
    )
    if sum_col:
        out = out.withColumn("_running", F.col("_lsum") + F.coalesce(F.col("_s_before"), F.lit(0)))
    if lag_col:
        out = out.withColumn(
            "_prev", F.when(F.col("_lpos") == 1, F.col("_last")).otherwise(F.col("_lprev"))
        )
    drop = ["_pid", "_lpos", "_lsum", "_lprev", "_n_before", "_s_before", "_last"]
    return out.drop(*[c for c in drop if c in out.columns])
