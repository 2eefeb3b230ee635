"""Near-duplicate groups of documents: banded MinHash with Bayesian verification.

1. Every text becomes a set of word shingles with a MinHash signature. Texts
   with equal sets form one class, so thousands of exact copies cost one row.
2. Classes sharing a band (a tuple of signature values) are candidates.
3. Candidates are compared in batches of signature values. After each batch a
   pair goes on unless, given the matches so far, its similarity is all but
   certain to be below the threshold: a true link is lost in all batches
   together with at most the chosen miss probability.
4. Survivors are confirmed on their full sets, and confirmed links are joined
   into components.

Candidates are examined in two passes. The first compares each member of a
bucket with its most central member only, which joins nearly all true groups
with a linear number of pairs. The second examines every pair whose ends still
lie in different components, so no link between components is lost to the
shortcut; it confirms them on the spot, so that only links leave a task, however
many members of a group are merely similar. Buckets are cut into blocks, hence
no task ever holds a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.shingles import MinHasher, mix, shingle_sets
from shoplake.llm.token_counts import in_groups
from shoplake.operators.components import connected_components
from shoplake.session import materialize
from shoplake.sources.lake import read_table

SIGNATURE = 128
BANDS = 40
#: Bands have as many values as leave pairs at the threshold this unlikely to share none.
UNSEEN = 1e-5
BATCH = 32
#: For all batches together. Survivors are confirmed exactly, so a small one costs little.
MISS = 1e-6
BLOCK = 1000


def class_of(shingles: np.ndarray) -> int:
    """64-bit id of a shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _fewest_matches(threshold: float, miss: float) -> list[int]:
    """Per batch, the fewest matching values that leave a link possible.

    The similarity's prior is uniform, so after m matches in n values it is
    Beta(m + 1, n - m + 1) distributed; its upper tail is summed on a grid. A
    pair at the threshold has m or fewer matches with at most 1 / (1 - threshold)
    times that tail's probability, hence each batch's share of ``miss``.
    """
    least = miss * (1 - threshold) / (SIGNATURE // BATCH)
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= least * density.sum():
                out.append(m)
                break
    return out


def _band_rows(threshold: float) -> int:
    """Signature values per band: fewer for lower thresholds."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** BANDS <= UNSEEN)


def _signatures(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    hasher = MinHasher(SIGNATURE)
    rng = np.random.default_rng(2)
    bands = np.array([rng.choice(SIGNATURE, rows, replace=False) for _ in range(BANDS)])
    weights = rng.integers(0, 1 << 63, bands.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        at = 0
        for group in in_groups(batch["text"]):
            found = []
            for shingles in shingle_sets(group):
                if len(shingles):
                    values = hasher(shingles)
                    keys = mix((values[bands] * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)
                    found.append((len(shingles), class_of(shingles), values.astype(np.uint16).tobytes(), keys))
                else:
                    found.append((0, None, None, None))
            rows = pd.DataFrame(found, columns=["n_shingles", "class", "signature", "bands"]).astype({"class": "Int64"})
            rows.insert(0, "doc_id", batch["doc_id"].iloc[at : at + len(group)].array)
            yield rows
            at += len(group)


def _plausible(a: np.ndarray, b: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Whether each pair of signature rows survives all batches."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), int)
    for k, least in enumerate(fewest):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union; both sets sorted and not empty."""
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _values(group: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(len(group), SIGNATURE)


def _central_pairs(group: pd.DataFrame, fewest: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Plausible pairs of each member with the one that agrees with the others most."""
    ids, values = group["class"].to_numpy(), _values(group)
    middle = 0
    if len(ids) > 2:
        agree = np.zeros(len(ids), int)
        for column in values.T:
            _, place, count = np.unique(column, return_inverse=True, return_counts=True)
            agree += count[place]
        middle = int(agree.argmax())
    left = np.delete(np.arange(len(ids)), middle)
    right = np.full(len(left), middle)
    keep = _plausible(values[left], values[right], fewest)
    return ids[left[keep]], ids[right[keep]]


def _missing_links(group: pd.DataFrame, fewest: list[int], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Confirmed links between different components of one block, or of two.

    Two blocks are told apart by ``side``. One link joins two components; their
    other members need no comparison any more.
    """
    ids, values = group["class"].to_numpy(), _values(group)
    component, side = group["component"].to_numpy().copy(), group["side"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    found = []
    for i in np.flatnonzero(side == 0):
        near = (component != component[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        others = np.flatnonzero(near & ((side == 1) if side.any() else (ids > ids[i])))
        keep = _plausible(np.broadcast_to(values[i], (len(others), SIGNATURE)), values[others], fewest)
        for j in others[keep]:
            if component[i] != component[j] and _alike(sets[i], sets[j], percent):
                found.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _paired(buckets: DataFrame, pair: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct pairs (a, b) of classes that ``pair`` finds within each bucket."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            edges = np.flatnonzero((rest["bucket"].to_numpy()[1:] != rest["bucket"].to_numpy()[:-1])) + 1
            if len(edges):
                yield found(rest.iloc[: edges[-1]], edges[:-1])
                rest = rest.iloc[edges[-1] :]
        if rest is not None and len(rest):
            yield found(rest, [])

    def found(rows: pd.DataFrame, edges) -> pd.DataFrame:
        cuts = [0, *edges, len(rows)]
        pairs = [pair(rows.iloc[i:j]) for i, j in zip(cuts, cuts[1:]) if j - i > 1]
        a = np.concatenate([p[0] for p in pairs]) if pairs else np.zeros(0, np.int64)
        b = np.concatenate([p[1] for p in pairs]) if pairs else np.zeros(0, np.int64)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    return (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(scan, "a BIGINT, b BIGINT")
        .distinct()
    )


def _full_sets(docs: DataFrame, holders: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingle sets of ``classes``, from the texts that hold them: class, shingles."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = iter(batch["class"])
            for group in in_groups(batch["text"]):
                found = [(c, s.tobytes()) for s, c in zip(shingle_sets(group), wanted) if len(s) and class_of(s) == c]
                yield pd.DataFrame(found, columns=["class", "shingles"])

    return materialize(
        docs.select("doc_id", "text").join(classes.join(holders, "class"), "doc_id")
        .select("class", "text")
        .mapInPandas(sets, "class BIGINT, shingles BINARY")
        .dropDuplicates(["class"])
    )


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are alike."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[keep, ["a", "b"]]

    return (
        pairs.join(full.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a")
        .join(full.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInPandas(check, "a BIGINT, b BIGINT")
    )


def near_duplicates(docs: DataFrame, percent: int = 85, miss: float = MISS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets share at least ``percent``
    percent of their union. ``component_id`` is the smallest doc_id reachable
    over links, ``kept`` marks the document that carries it. Texts that are
    null, empty or without words have no shingles, no links and are kept.
    Repeated rows come back repeated. Documents without an id can be linked;
    their component is the smallest id in it, or NULL if none has one.
    Other columns of ``docs`` are ignored.
    """
    fewest, rows = _fewest_matches(percent / 100, miss), _band_rows(percent / 100)
    docs = docs.select("doc_id", "text")
    features = materialize(
        docs.mapInPandas(
            lambda batches: _signatures(batches, rows),
            "doc_id BIGINT, n_shingles BIGINT, class BIGINT, signature BINARY, bands ARRAY<BIGINT>",
        )
    )
    filled = features.where("n_shingles > 0")
    holders = filled.groupBy("class").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    # Copies hold equal signatures: only the class's holder enters the buckets.
    holding = filled.join(holders, ["class", "doc_id"]).dropDuplicates(["class"])
    postings = holding.select("class", F.explode("bands").alias("key"))
    shared = postings.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("who")
    ).where("members > 1")
    # Close copies share many bands; buckets with the same members are scanned once.
    buckets = shared.groupBy("members", "who").agg(F.min("key").alias("key"))
    members = materialize(
        postings.join(buckets.select("key", "members"), "key").select(
            "key", "class", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")
        )
    )
    signatures = materialize(holding.select("class", "signature").join(members.select("class").distinct(), "class"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block)

    first = members.select(F.xxhash64("key", "block").alias("bucket"), "class").join(signatures, "class")
    pairs = materialize(_paired(first, lambda group: _central_pairs(group, fewest)))
    full = _full_sets(docs, holders, pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct())
    links = materialize(_confirmed(pairs, full, percent))
    found = connected_components(links)

    labelled = members.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    mixed = labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    unsettled = materialize(labelled.join(mixed.select("key"), "key"))
    full = _full_sets(docs, holders, unsettled.select("class").distinct())
    meeting = (
        unsettled
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "class",
            "component",
        )
        .join(signatures, "class")
        .join(full, "class")
    )
    links = links.unionByName(_paired(meeting, lambda group: _missing_links(group, fewest, percent)))
    found = connected_components(links).withColumnRenamed("node", "class")

    groups = holders.join(found, "class").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = (
        holders.join(found, "class", "left")
        .join(groups, "component", "left")
        .select("class", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    return features.join(names, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, at 85 percent shared shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
