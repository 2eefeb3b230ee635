"""Ranked lexical search over bit-sliced signatures of whole documents.

Documents of similar length form a block. Each block has a Bloom filter per
document, stored by bit position: one bitmap over the documents for every bit.
A term that occurs several times also enters under its frequency levels. For a
query, the bitmaps of its terms' bits tell which documents may hold a term, and
how often at most; weighting and adding them up bounds every document's score
from above without reading a text. Documents whose bound reaches the twentieth
best exact score are scored exactly, all others cannot be among the results.

A score adds up, over the query's terms, a term's weight times
(10^9 * tf) div (1000 * tf + 12 * m): weights fall with the number of documents
that hold the term, and m grows with a document's length against the average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.best import LOWEST, Best, ranked
from shoplake.llm.shingles import hash_ranges, mix
from shoplake.llm.token_counts import in_groups
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table

TOP = 20
#: Bytes of queries answered together; their terms travel to the documents.
CHUNK = 1 << 16
#: Characters of documents that blocks are formed from.
GROUP = 1 << 22
#: Documents per block at most.
BLOCK = 1024
#: Bits set per term, and bits per term of the block's fullest document.
HASHES = 3
BITS_PER_TERM = 12
#: A term enters once for each of these frequencies that it reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 17, 65])
#: Documents per query, by highest bound, that the first exact scores come from.
FIRST = 60

# Letters and digits, with A-Z in lower case, and all bytes beyond ASCII; 0 elsewhere.
_TERM_BYTES = np.zeros(256, np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1) + _shift

_INDEX = "documents BIGINT, total BIGINT, ids BINARY, lengths BINARY, width INT, slices BINARY, terms BINARY, holders BINARY"


def term_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text: text number, 64-bit hash of the term, occurrences."""
    joined = " ".join(texts).encode("utf-8", "surrogatepass")
    data = np.concatenate(([0], _TERM_BYTES[np.frombuffer(joined, np.uint8)], [0])).astype(np.uint8)
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.array([len(t) if t.isascii() else len(t.encode("utf-8", "surrogatepass")) for t in texts], np.int64) + 1
    owner = np.searchsorted(np.cumsum(sizes), starts - 1, side="right")
    terms = hash_ranges(data, starts, ends)
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])))) if len(terms) else order
    return owner[first], terms[first], np.diff(np.append(first, len(terms)))


def _places(terms: np.ndarray, levels: np.ndarray, width: int) -> np.ndarray:
    """Bit positions [term, hash] of terms at frequency levels."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = mix((terms + levels.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None] ^ seeds)
    return (mixed % np.uint64(width)).astype(np.int64)


def _slices(owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, documents: int) -> tuple[int, np.ndarray]:
    """A block's signature width and its bitmaps [bit, document], packed by eight documents."""
    reached = np.searchsorted(LEVELS, counts, side="right")
    at = np.repeat(np.arange(len(terms)), reached)
    level = np.arange(len(at)) - np.repeat(np.cumsum(reached) - reached, reached)
    width = BITS_PER_TERM * max(1, int(np.bincount(owner[at], minlength=1).max()))
    bits = np.zeros((width, documents), bool)
    bits[_places(terms[at], level, width), owner[at][:, None]] = True
    return width, np.packbits(bits, axis=1)


def _blocks(lengths: np.ndarray) -> list[np.ndarray]:
    """Documents in blocks, longest first; none is less than half as long as its block's first."""
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    blocks = []
    while len(order):
        near = min(BLOCK, np.count_nonzero(2 * lengths[order] >= lengths[order[0]]))
        blocks.append(order[:near])
        order = order[near:]
    return blocks


def build_index(docs: DataFrame) -> DataFrame:
    """Write the signatures of all documents to the shared folder, a row per block.

    ``docs`` has doc_id and text. A row holds the number of documents, their terms
    in total, ids, lengths in terms, the signatures' width and their bitmaps. Some
    rows also hold distinct terms of several blocks, with the number of documents
    there that hold them. Documents without a term or an id are left out.
    """

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"], GROUP):
                ids = batch["doc_id"].to_numpy(np.int64)[at : at + len(group)]
                at += len(group)
                owner, terms, counts = term_counts(group)
                lengths = np.bincount(owner, counts, len(ids)).astype(np.int64)
                distinct, holders = np.unique(terms, return_counts=True)
                known, rows = (distinct.tobytes(), holders.astype(np.uint32).tobytes()), []
                for chosen in _blocks(lengths):
                    place = np.full(len(ids), -1)
                    place[chosen] = np.arange(len(chosen))
                    own = place[owner] >= 0
                    width, slices = _slices(place[owner[own]], terms[own], counts[own], len(chosen))
                    length = lengths[chosen]
                    rows.append((len(chosen), length.sum(), ids[chosen].tobytes(), length.tobytes(), width, slices.tobytes(), *known))
                    known = None, None
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _INDEX.split(", ")])

    path = fresh_dir(docs.sparkSession, "lexical-index")
    docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(index, _INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _length_penalty(length: int, documents: int, total: int) -> int:
    """m: 100 for a document of average length."""
    return 75 + 25 * int(length) * documents // total


def _gain(tf: np.ndarray, penalty: int) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document that holds it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * penalty)


@dataclass
class Queries:
    """Queries as their distinct terms and, for each query, places and weights there."""

    terms: np.ndarray
    places: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    total: int

    @classmethod
    def over(cls, index: DataFrame, texts: list[str]) -> Queries:
        """Weigh the terms of ``texts`` by how many of the index's documents hold them."""
        owner, terms, counts = term_counts(texts)
        distinct, place = np.unique(terms, return_inverse=True)
        sent = index.sparkSession.sparkContext.broadcast(distinct)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            wanted = sent.value
            held = np.zeros(len(wanted), np.int64)
            for batch in batches:
                for known, holders in zip(batch["terms"], batch["holders"]):
                    known, holders = np.frombuffer(known, np.uint64), np.frombuffer(holders, np.uint32)
                    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                    held += np.where(known[at] == wanted, holders[at], 0)
            yield pd.DataFrame({"place": np.flatnonzero(held), "held": held[held > 0]})

        found = index.where("terms IS NOT NULL").select("terms", "holders").mapInPandas(count, "place BIGINT, held BIGINT")
        held = dict(found.groupBy("place").agg(F.sum("held")).collect())
        documents, total = index.agg(F.sum("documents"), F.sum("total")).first()
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(distinct))], np.int64)
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        return cls(distinct, np.split(place, cuts), np.split(counts * weight[place], cuts), documents, total)

    def bounds(self, lengths: np.ndarray, width: int, slices: np.ndarray) -> np.ndarray:
        """No document of a block scores higher: [query, document]."""
        held = np.full((len(self.terms), slices.shape[1]), 255, np.uint8)
        level = np.zeros((len(self.terms), len(lengths)), np.uint8)
        for k in range(len(LEVELS)):
            places = _places(self.terms, np.full(len(self.terms), k), width)
            for h in range(HASHES):
                held &= slices[places[:, h]]
            if not held.any():
                break
            level += np.unpackbits(held, axis=1, count=len(lengths))
        # A document at one level holds the term less often than the next level asks.
        most = np.minimum(np.append(LEVELS[1:] - 1, lengths.max()), lengths.max())
        gain = np.append(0, _gain(most, _length_penalty(lengths.min(), self.documents, self.total)))
        return np.array([weights @ gain[level[places]] for places, weights in zip(self.places, self.weights)])

    def score(self, query: int, tf: np.ndarray, penalty: int) -> int:
        """Exact score of a document, given how often it holds each distinct term."""
        return int(self.weights[query] @ _gain(tf[self.places[query]], penalty))


def _exact(docs: DataFrame, pairs: DataFrame, sent) -> DataFrame:
    """Exact scores of the listed pairs (question, id) above 0: question, score, id."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, rows = sent.value, []
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"]):
                owner, terms, counts = term_counts(group)
                place = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
                asked = queries.terms[place] == terms
                cuts = np.searchsorted(owner, np.arange(len(group) + 1))
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    tf = np.zeros(len(queries.terms), np.int64)
                    tf[place[a:b][asked[a:b]]] = counts[a:b][asked[a:b]]
                    penalty = _length_penalty(counts[a:b].sum(), queries.documents, queries.total)
                    doc = batch["doc_id"].iat[at + k]
                    rows += [(q, queries.score(q, tf, penalty), doc) for q in batch["questions"].iat[at + k]]
                at += len(group)
            found = pd.DataFrame(rows, columns=["question", "score", "id"])
            rows = []
            yield found[found["score"] > 0]

    # Read back from a table, so that Spark knows the size and sends few documents' ids to the texts.
    path = fresh_dir(docs.sparkSession, "lexical-candidates")
    pairs.groupBy("id").agg(F.collect_set("question").alias("questions")).write.parquet(path)
    wanted = docs.sparkSession.read.parquet(path).withColumnRenamed("id", "doc_id")
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInPandas(score, "question BIGINT, score BIGINT, id BIGINT")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs of
    ASCII letters and digits and of any characters beyond ASCII; only A-Z are
    lower-cased. Documents score above 0 or are left out; equal scores go by
    ascending doc_id. Null texts and texts without terms find nothing and are not
    found, nor are documents without an id. Repeated documents count and appear
    once per row, repeated items are answered once per row.
    """
    spark = docs.sparkSession
    index, folder = build_index(docs), fresh_dir(spark, "lexical-search")
    result = "item_id BIGINT, rank INT, doc_id BIGINT, score BIGINT"
    asked = items.select("item_id", "text").where("text IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0]
    if not size or index.isEmpty():
        return spark.createDataFrame([], result)
    chunks, written = -(-size // CHUNK), []
    for chunk in range(chunks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == chunk).collect()
        queries = Queries.over(index, [r["text"] for r in part])
        if len(queries.terms):
            names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(part)], "question BIGINT, item_id BIGINT")
            written.append(f"{folder}/{chunk}")
            _answers(docs, index, queries, top).join(names, "question").select(
                "item_id", "rank", F.col("id").alias("doc_id"), "score"
            ).write.parquet(written[-1])
    return spark.read.schema(result).parquet(*written) if written else spark.createDataFrame([], result)


def _answers(docs: DataFrame, index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The first ``top`` documents of each query: question, score, id, rank."""
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in (b for batch in batches for b in batch.itertuples()):
            slices = np.frombuffer(block.slices, np.uint8).reshape(block.width, -1)
            yield np.frombuffer(block.ids, np.int64), sent.value.bounds(np.frombuffer(block.lengths, np.int64), block.width, slices)

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(sent.value.places), max(FIRST, top))
        for ids, bounds in bounded(batches):
            best.add(np.arange(len(bounds)), np.where(bounds > 0, bounds, LOWEST), ids)
        yield best.rows()

    blocks = index.select("ids", "lengths", "width", "slices")
    schema = "question BIGINT, score BIGINT, id BIGINT"
    first = _exact(docs, ranked(blocks.mapInPandas(likely, schema), max(FIRST, top)), sent)
    worst = ranked(first, top).where(F.col("rank") == top).select("question", "score").collect()
    least = np.ones(len(queries.places), np.int64)
    for question, score in worst:
        least[question] = score

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, bounds in bounded(batches):
            question, place = np.nonzero(bounds >= least[:, None])
            yield pd.DataFrame({"question": question, "id": ids[place]})

    return ranked(_exact(docs, blocks.mapInPandas(possible, "question BIGINT, id BIGINT"), sent), top)


def run_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
