"""Mixing documents to target token shares by source, language and topic.

Topics are clusters of documents with similar vocabulary. Tokens are counted per
cell of source, language and topic. Iterative proportional fitting scales the
cells' sampling rates, one margin after the other, until the expected tokens
meet all three sets of targets at once; then every document is kept with its
cell's rate.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.fingerprints import distinct_terms
from shoplake.llm.token_counts import in_groups
from shoplake.session import materialize
from shoplake.sources.lake import read_table

TOPICS = 8
DIMENSIONS = 16
#: Tokens kept overall, as a share of all tokens.
KEPT = 0.7
#: No source gives more than this share of the mix, if the others have enough tokens.
LARGEST_SOURCE = 0.25
#: Languages and topics get their share to this power: small ones gain.
TEMPER = 0.8
MARGINS = ("source", "lang", "topic")
#: Up to so many rates are sent to every task; more are joined by a shuffle.
SENT_RATES = 100_000


def _points(texts: list[str]) -> np.ndarray:
    """Each text's distinct terms, hashed to random directions and summed."""
    bits = np.arange(DIMENSIONS, dtype=np.uint64)
    out = np.zeros((len(texts), DIMENSIONS))
    for row, terms in zip(out, distinct_terms(texts)):
        if len(terms):
            row += (2.0 * ((terms[:, None] >> bits) & np.uint64(1)).sum(axis=0) - len(terms)) / len(terms) ** 0.5
    return out


def rake(tokens: np.ndarray, cells: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Rates (0 to 1) per cell whose expected tokens meet every margin's targets.

    ``cells`` gives each cell's category per margin, ``targets`` the tokens each
    category should have. Rates are scaled to one margin after the other until
    they no longer change. Where targets ask for more than there is, cells stay
    at rate 1 and the result is as close as proportional fitting comes.
    """
    rates = np.ones(len(tokens))
    for _ in range(10_000):
        before = rates.copy()
        for of, target in zip(cells, targets):
            now = np.bincount(of, tokens * rates, len(target))
            rates = np.minimum(1, rates * (target / np.where(now > 0, now, 1))[of])
        if np.abs(rates - before).max(initial=0) < 1e-9:
            break
    return rates


def _filled(weights: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares in proportion to ``weights``, none above its limit; the others take up the excess."""
    share, free = np.zeros(len(weights)), weights > 0
    while free.any():
        share[free] = max(1 - share[~free].sum(), 0) * weights[free] / weights[free].sum()
        above = free & (share > most)
        if not above.any():
            break
        share[above] = most[above]
        free &= ~above
    return share


def target_shares(tokens: np.ndarray, weights: np.ndarray, largest: float = 1.0) -> np.ndarray:
    """Each category's share of the mix, from its tokens and its weight.

    No share is above ``largest`` or asks for more tokens than the category has.
    What is then missing comes from categories of any size that have tokens left.
    """
    room = tokens / max(KEPT * tokens.sum(), 1e-300)
    share = _filled(weights, np.minimum(room, largest))
    left = np.where(weights > 0, room - share, 0)
    return share + min(1, max(1 - share.sum(), 0) / max(left.sum(), 1e-300)) * left


def with_mixing(
    docs: DataFrame, name: str, weights: Mapping[str, Mapping[str | None, float]] | None = None, largest_source: float = LARGEST_SOURCE
) -> DataFrame:
    """Add ``name``, a struct of topic, n_tokens, rate and kept: the sampling decision per row.

    ``docs`` has doc_id, text, source and lang; all its columns stay as they are.
    Tokens are white-space separated words. The decision is a hash of doc_id and
    text, so it is the same on every run and for repeated rows. Every source and
    language is a category of its own, and so are null ones; texts without words
    always stay.

    ``weights`` sets targets by hand, as ``{"source": {"web": 2, "books": 1}}`` or
    the same for ``"lang"``. Categories without a weight have that of their share
    of all tokens (languages: to the power ``TEMPER``); weight 0 leaves one out.
    ``largest_source`` limits every source's share of the mix, whatever its weight.
    """

    @F.pandas_udf("struct<n_tokens: bigint, point: array<double>>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        groups = [(len(t.split()), p) for group in in_groups(texts) for t, p in zip(group, _points(group))]
        return pd.DataFrame(groups, columns=["n_tokens", "point"])

    counted = materialize(docs.select("source", "lang", measure("text").alias("m")).select("source", "lang", "m.*"))
    model = KMeans(k=TOPICS, seed=3, maxIter=20).fit(counted.select(array_to_vector("point").alias("features"))) if counted.count() else None
    centers = np.array(model.clusterCenters()) if model else np.zeros((1, DIMENSIONS))

    def nearest(points: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centers) ** 2).sum(axis=2).argmin(axis=1)

    @F.pandas_udf("int")
    def topic_at(points: pd.Series) -> pd.Series:
        return pd.Series(nearest(np.stack(points)) if len(points) else [], dtype="int32")

    @F.pandas_udf("struct<n_tokens: bigint, topic: int>")
    def topic_of(texts: pd.Series) -> pd.DataFrame:
        groups = [(len(t.split()), k) for group in in_groups(texts) for t, k in zip(group, nearest(_points(group)))]
        return pd.DataFrame(groups, columns=["n_tokens", "topic"])

    # One row per source, language and topic that occur together.
    cells = counted.select("source", "lang", topic_at("point").alias("topic"), "n_tokens").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n")).toPandas()
    tokens = cells["n"].to_numpy(float)
    coded, targets = [], []
    for margin in MARGINS:
        code, names = pd.factorize(cells[margin], use_na_sentinel=False)
        held = np.bincount(code, tokens, len(names))
        weight = (held / max(tokens.sum(), 1)) ** (1 if margin == "source" else TEMPER)
        given = {None if pd.isna(k) else k: w for k, w in (weights or {}).get(margin, {}).items()}
        weight = np.array([given.get(None if pd.isna(k) else k, w) for k, w in zip(names, weight)], float)
        coded.append(code)
        targets.append(KEPT * tokens.sum() * target_shares(held, weight, largest_source if margin == "source" else 1.0))
    cells["rate"] = rake(tokens, coded, targets)
    rates = docs.sparkSession.createDataFrame(
        [(None if pd.isna(a) else a, None if pd.isna(b) else b, int(t), float(r)) for a, b, t, r in cells[[*MARGINS, "rate"]].itertuples(index=False)],
        "source STRING, lang STRING, topic INT, rate DOUBLE",
    ).select(F.struct("*").alias(f"{name}_cell"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    own, cell = F.col(name), F.col(f"{name}_cell")
    same = [F.col(m).eqNullSafe(cell[m]) for m in MARGINS[:2]] + [own["topic"].eqNullSafe(cell["topic"])]
    decision = F.struct(
        own["topic"].alias("topic"), own["n_tokens"].alias("n_tokens"), cell["rate"].alias("rate"),
        ((own["n_tokens"] == 0) | (draw < cell["rate"])).alias("kept"),
    )
    measured = docs.select("*", topic_of("text").alias(name))
    rates = F.broadcast(rates) if len(cells) <= SENT_RATES else rates
    return measured.join(rates, same, "left").select(*[F.col(f"`{c}`") for c in docs.columns], decision.alias(name))


def mixing_rates(docs: DataFrame, weights: Mapping[str, Mapping[str | None, float]] | None = None, largest_source: float = LARGEST_SOURCE) -> DataFrame:
    """``docs`` with the decisions of ``with_mixing`` as columns, which replace others of their names."""
    new = ("topic", "n_tokens", "rate", "kept")
    decided = with_mixing(docs, "__mixing", weights, largest_source)
    return decided.select(*[c for c in docs.columns if c.lower() not in new], *[f"__mixing.{c}" for c in new])


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, tokens, sampling rate and decision for every document."""
    mixed = mixing_rates(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "rate", "kept")
