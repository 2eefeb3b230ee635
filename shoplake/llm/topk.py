"""Exact top-k search by inner product with cover trees over queries and data.

Vectors are grouped around pivots into blocks of bounded size, so a block covers
a small region. Each pair of a query block and a data block is searched with two
cover trees at once: a pair of nodes is skipped if no inner product between them
can beat the worst k-th score of the node's queries. A first round searches each
query block's most promising data blocks; the k-th scores found there let the
second round skip whole blocks before any data move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import materialize
from shoplake.sources.lake import read_table

TOP = 20
SCALE = 64
PIVOTS = 1024
#: Rows per block; also what one task holds of either side at a time.
BLOCK = 2048
LEAF = 256
FIRST = 2


class CoverTree:
    """Nodes that cover all points below them within a radius, halved per level."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None, center: np.ndarray | None = None) -> None:
        self.rows = np.arange(len(points)) if rows is None else rows
        own = points[self.rows]
        self.center = own.mean(axis=0) if center is None else center
        distance = np.linalg.norm(own - self.center, axis=1)
        self.radius = float(distance.max())
        self.norm = float(np.linalg.norm(self.center))
        self.children: list[CoverTree] = []
        if len(self.rows) <= LEAF or self.radius == 0:
            return
        # The centers of the next level lie further apart than half the radius. There
        # are no more than would leave each a fair number of points.
        nearest, owner, centers = np.full(len(own), np.inf), np.zeros(len(own), int), []
        most = max(2, len(own) // LEAF)
        while len(centers) < most and len(apart := np.flatnonzero(nearest > self.radius / 2)):
            away = np.linalg.norm(own - own[apart[0]], axis=1)
            owner[away < nearest] = len(centers)
            nearest = np.minimum(nearest, away)
            centers.append(own[apart[0]])
        if len(centers) > 1:
            groups = (self.rows[owner == k] for k in range(len(centers)))
            self.children = [CoverTree(points, g, c) for g, c in zip(groups, centers) if len(g)]


def _bound(a, b) -> float:
    """No inner product between points of the two nodes is larger."""
    return float(a.center @ b.center) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius + 1e-6 * (1 + a.norm * b.norm)


class Search:
    """Best data rows for each query of one block, over any number of data blocks."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, worst: np.ndarray, top: int) -> None:
        self.rows, self.points, self.worst, self.top = rows, points, worst.copy(), top
        self._real = points.astype(float)
        self._tree = CoverTree(self._real)
        none = np.zeros(0, np.int64)
        self.found = [(none, none)] * len(rows)

    def add(self, rows: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Search a data block: its row numbers, vector ids and vectors."""
        real = points.astype(float)
        # Floating-point products are exact as long as no sum can exceed 2 ** 53.
        exact = np.abs(self._real).max() * np.abs(real).max() * points.shape[1] < 2**53
        stack = [(self._tree, CoverTree(real))]
        while stack:
            queries, data = stack.pop()
            # An equal score may still win by its smaller id: only lower ones are skipped.
            if _bound(queries, data) < self.worst[queries.rows].min():
                continue
            if queries.children and (not data.children or queries.radius >= data.radius):
                stack.extend((child, data) for child in queries.children)
            elif data.children:
                stack.extend((queries, d) for d in sorted(data.children, key=lambda d: float(d.center @ queries.center)))
            else:
                q, d = queries.rows, data.rows
                scores = (self._real[q] @ real[d].T).astype(np.int64) if exact else self.points[q] @ points[d].T
                good = (scores >= self.worst[q][:, None]) & (rows[d] != self.rows[q][:, None])
                for k in np.flatnonzero(good.any(axis=1)):
                    self._keep(q[k], scores[k, good[k]], ids[d[good[k]]])

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.found[i][0], scores]), np.concatenate([self.found[i][1], ids])
        order = np.lexsort((ids, -scores))[: self.top]
        self.found[i] = scores[order], ids[order]
        if len(order) == self.top:
            self.worst[i] = max(self.worst[i], float(scores[order[-1]]))


def _packed(vectors: DataFrame) -> DataFrame:
    """Blocks of neighbouring vectors, about BLOCK in each at most.

    Columns: block, rows, ids, points (packed 64-bit integers), center, radius.
    """
    wanted = min(PIVOTS, -(-vectors.count() // BLOCK))
    chosen = vectors.orderBy(F.xxhash64("row"), "row").limit(wanted).select("point").collect()
    pivots = np.array([r[0] for r in chosen], float)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        norms = (pivots**2).sum(axis=1)
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"]).astype(float)
                yield batch.assign(pivot=(norms - 2 * points @ pivots.T).argmin(axis=1))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(group["point"]).astype(np.int64)
        center = points.mean(axis=0)
        radius = float(np.linalg.norm(points - center, axis=1).max())
        packed = [group[c].to_numpy(np.int64).tobytes() for c in ("row", "vec_id")]
        return pd.DataFrame([(*packed, points.tobytes(), center, radius)], columns=["rows", "ids", "points", "center", "radius"])

    placed = materialize(vectors.mapInPandas(assign, "row BIGINT, vec_id BIGINT, point ARRAY<BIGINT>, pivot INT"))
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    blocks = (
        placed.join(F.broadcast(parts), "pivot")
        .withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
        .groupBy("pivot", "part")
        .applyInPandas(pack, "rows BINARY, ids BINARY, points BINARY, center ARRAY<DOUBLE>, radius DOUBLE")
    )
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _searched(pairs: DataFrame, queries: DataFrame, data: DataFrame, top: int) -> DataFrame:
    """Candidates (row, score, vec_id) from the listed pairs of blocks."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for pair in group.itertuples():
            rows, ids = np.frombuffer(pair.rows, np.int64), np.frombuffer(pair.ids, np.int64)
            asked = np.frombuffer(pair.q_rows, np.int64)
            worst = np.full(len(asked), -np.inf) if pair.worst is None else np.array(pair.worst, float)
            one = Search(asked, np.frombuffer(pair.q_points, np.int64).reshape(len(asked), -1), worst, top)
            one.add(rows, ids, np.frombuffer(pair.points, np.int64).reshape(len(rows), -1))
            found.extend((q, s, v) for q, (scores, hits) in zip(asked, one.found) for s, v in zip(scores, hits))
        return pd.DataFrame(found, columns=["row", "score", "vec_id"])

    return (
        pairs.join(queries.select(F.col("block").alias("q"), F.col("rows").alias("q_rows"), F.col("points").alias("q_points")), "q")
        .join(data.select(F.col("block").alias("d"), "rows", "ids", "points"), "d")
        .groupBy("q", "d")
        .applyInPandas(search, "row BIGINT, score BIGINT, vec_id BIGINT")
    )


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))


def top_products(vectors: DataFrame, top: int = TOP, every: int = 20) -> DataFrame:
    """The ``top`` highest inner products of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; each component x counts as the integer
    floor(64 * x). Queries are the rows whose vec_id is divisible by ``every``,
    candidates all rows but the query's own; ties go to the smaller vec_id.
    Vectors that are null, empty, or hold null or non-finite components take no
    part, nor do rows without an id and vectors whose length is not the most
    common one. A repeated query row is answered once per row.
    """
    number = F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & (F.size(number) > 0) & finite).select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            F.transform(number, lambda x: F.floor(x.cast("double") * SCALE)).alias("point"),
        )
    )
    lengths = rows.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("point") == (lengths["n"] if lengths else 0))
    asked = rows.where(F.col("vec_id") % every == 0)
    if asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT")
    data, queries = _packed(rows), _packed(asked)

    # Every query block meets every data block's outline: its center and radius.
    stripes = 16
    outlines = data.select(
        F.col("block").alias("d"), F.col("center").alias("c"), F.col("radius").alias("r"), _norm("center").alias("n"),
        F.pmod(F.xxhash64("block"), F.lit(stripes)).cast("int").alias("stripe"),
    )
    outlined = queries.select(
        F.col("block").alias("q"), F.col("center").alias("qc"), F.col("radius").alias("qr"), _norm("center").alias("qn"),
        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
    )
    middle = F.aggregate(F.zip_with("c", "qc", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    bound = middle + F.col("r") * F.col("qn") + F.col("qr") * F.col("n") + F.col("r") * F.col("qr")
    near = Window.partitionBy("q").orderBy(F.desc("middle"), "d")
    pairs = materialize(
        outlined.join(outlines, "stripe")
        .select("q", "d", middle.alias("middle"), (bound + 1e-6 * (1 + F.col("n") * F.col("qn"))).alias("bound"))
        .withColumn("place", F.row_number().over(near))
    )
    unknown = F.lit(None).cast("array<double>").alias("worst")
    first = materialize(_best(_searched(pairs.where(F.col("place") <= FIRST).select("q", "d", unknown), queries, data, top), top).drop("rank"))

    # The k-th score so far of each query, in the order of its block's rows.
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["rows"]):
                members = np.frombuffer(packed, np.int64)
                yield pd.DataFrame({"q": block, "place": range(len(members)), "row": members})

    last = first.groupBy("row").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == top)
    worst = (
        queries.select("block", "rows").mapInPandas(unpack, "q BIGINT, place INT, row BIGINT")
        .join(last, "row", "left")
        .select("q", "place", F.coalesce(F.col("score").cast("double"), F.lit(float("-inf"))).alias("score"))
        .groupBy("q")
        .agg(F.sort_array(F.collect_list(F.struct("place", "score"))).getField("score").alias("worst"))
    )
    rest = (
        pairs.where(F.col("place") > FIRST).join(worst, "q").where(F.col("bound") >= F.array_min("worst")).select("q", "d", "worst")
    )
    found = first.unionByName(_searched(rest, queries, data, top))
    names = asked.select("row", F.col("vec_id").alias("query_id"))
    return _best(found, top).join(names, "row").select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_products(read_table(spark, data_dir, "embeddings"))
