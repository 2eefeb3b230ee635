"""Hard negatives by exact inner products, scored with precomputed subset sums.

Candidates are kept as bit planes: the k-th bits of eight neighbouring dimensions
form one byte. For each anchor and each eight dimensions a table holds the sum of
the anchor's components over every subset, so a byte looks up eight products at
once, and adding the planes' sums, doubled from plane to plane, gives the exact
score without a multiplication.

Anchors are taken in chunks of bounded size, which travel to the candidates; the
candidates stay where they are, and a task returns only its best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.best import LOWEST, Best, ranked
from shoplake.session import fresh_dir, materialize

SCALE = 256
#: Anchors sent out at a time; their tables take about 16 MB for 64 dimensions.
CHUNK = 2048
#: Anchors and candidates scored together.
TILE = 256
BLOCK = 4096


def bit_planes(points: np.ndarray, planes: int) -> np.ndarray:
    """Bytes [row, plane, group]: bit b is that plane's bit of dimension 8 * group + b."""
    bits = (points[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Tables [group, byte, anchor]: the anchor's components summed over the byte's set bits."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), dtype)
    padded[:, : anchors.shape[1]] = anchors
    tables = np.zeros((groups, 256, len(anchors)), dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + padded[:, bit::8].T[:, None, :]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products [anchor, candidate] from subset sums and bit planes."""
    total = np.zeros((planes.shape[0], tables.shape[2]), tables.dtype)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total += total
        for group, table in enumerate(tables):
            looked_up = table[planes[:, plane, group]]
            # Negative numbers are in two's complement: the highest plane counts negative.
            total = total - looked_up if plane == planes.shape[1] - 1 else np.add(total, looked_up, out=total)
    return total.T.astype(np.int64)


def _packed(rows: DataFrame, planes: int) -> DataFrame:
    """Candidates in blocks: row numbers, ids, labels and bit planes as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                numbers = [part[c].to_numpy(np.int64).tobytes() for c in ("row", "vec_id", "label")]
                packed = bit_planes(np.stack(part["point"]).astype(np.int64), planes)
                yield pd.DataFrame([(*numbers, packed.tobytes())], columns=["rows", "ids", "labels", "planes"])

    return materialize(rows.mapInPandas(pack, "rows BINARY, ids BINARY, labels BINARY, planes BINARY"))


def _searched(packed: DataFrame, anchors: pd.DataFrame, planes: int, dtype: type, count: int, ranges: np.ndarray | None) -> DataFrame:
    """The first ``count`` answers of each task: question, score, id.

    Without ``ranges``, a question is an anchor's place, and its answers are other
    rows of the same label. With them, there is one for each range (lowest and
    highest score) of each anchor, and answers have another label.
    """
    points, own, labels = np.stack(anchors["point"]), anchors["row"].to_numpy(), anchors["label"].to_numpy()
    sent = packed.sparkSession.sparkContext.broadcast((points, own, labels, ranges))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        points, own, labels, ranges = sent.value
        per = 1 if ranges is None else ranges.shape[1]
        best = Best(len(points) * per, count)
        tiles = {}
        for block in (b for batch in batches for b in batch.itertuples()):
            rows, ids, marks = (np.frombuffer(x, np.int64) for x in (block.rows, block.ids, block.labels))
            data = np.frombuffer(block.planes, np.uint8).reshape(len(rows), planes, -1)
            for label in np.unique(labels):
                chosen = np.flatnonzero((marks == label) == (ranges is None))
                places = np.flatnonzero(labels == label)
                for at in range(0, len(places) if len(chosen) else 0, TILE):
                    tile = places[at : at + TILE]
                    if (label, at) not in tiles:
                        tiles[label, at] = subset_sums(points[tile], dtype)
                    found = scores(tiles[label, at], data[chosen])
                    if ranges is None:
                        best.add(tile, np.where(rows[chosen] == own[tile][:, None], LOWEST, found), ids[chosen])
                        continue
                    for k in range(per):
                        low, high = ranges[tile, k].T
                        inside = (found >= low[:, None]) & (found <= high[:, None])
                        best.add(tile * per + k, np.where(inside, found, LOWEST), ids[chosen])
        yield best.rows()

    return packed.mapInPandas(search, "question BIGINT, score BIGINT, id BIGINT")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Near rows of other labels: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; each component x counts as the
    integer floor(256 * x), and scores are inner products. Anchors are the rows
    whose vec_id is divisible by ``every``; their positives are the first other
    rows of their label. The negatives of an anchor and a positive are the first
    rows of other labels that score from ``low`` to ``high`` percent of the
    positive. Higher scores come first, ties by smaller vec_id.

    Rows without an id, a label or a vector, with a null or non-finite component,
    or of another length than most vectors take no part. Repeated rows count as
    rows of their own. Extra columns are ignored.
    """
    spark, number = vectors.sparkSession, F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(number) > 0) & finite).select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            F.col("label").cast("long").alias("label"),
            F.transform(number, lambda x: F.floor(x.cast("double") * SCALE)).alias("point"),
        )
    )
    result = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"
    lengths = rows.groupBy(F.size("point").alias("n")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.array_min("point")).alias("low"), F.max(F.array_max("point")).alias("high")
    )
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    rows = rows.where(F.size("point") == (usual["n"] if usual else 0))
    asked = rows.where(F.col("vec_id") % every == 0)
    if asked.isEmpty():
        return spark.createDataFrame([], result)
    planes = max(usual["low"].bit_length(), (~usual["low"]).bit_length(), usual["high"].bit_length()) + 1
    dtype = np.int32 if usual["n"] << (2 * planes) < 1 << 31 else np.int64
    packed = _packed(rows, planes)

    folder, chunks = fresh_dir(spark, "hard-negatives"), -(-asked.count() // CHUNK)
    for chunk in range(chunks):
        anchors = asked.where(F.pmod(F.xxhash64("row"), F.lit(chunks)) == chunk).toPandas()
        if anchors.empty:
            continue
        near = ranked(_searched(packed, anchors, planes, dtype, positives, None), positives).toPandas()
        ranges = np.full((len(anchors), positives, 2), (0, LOWEST), np.int64)
        # Division rounds towards what still lies within the percentages.
        place = near["question"].to_numpy(np.int64), near["rank"].to_numpy(np.int64) - 1
        positive = near["score"].to_numpy(np.int64)
        ranges[(*place, 0)], ranges[(*place, 1)] = -(-low * positive // 100), high * positive // 100
        names = pd.DataFrame(
            {
                "question": place[0] * positives + place[1],
                "anchor_id": anchors["vec_id"].to_numpy()[place[0]],
                "positive_id": near["id"].to_numpy(np.int64),
                "positive_score": positive,
            }
        )
        schema = "question BIGINT, anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
        found = ranked(_searched(packed, anchors, planes, dtype, negatives, ranges), negatives)
        found.join(spark.createDataFrame(names, schema), "question").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.parquet(f"{folder}/{chunk}")
    return spark.read.schema(result).parquet(f"{folder}/*")
