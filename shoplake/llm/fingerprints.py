"""I-Match fingerprints: hashes of the telling terms of whole texts.

Terms so common that they say nothing, and terms so rare that a single typo
makes one, are left out: a lexicon keeps those within a band of inverse document
frequency. Each fingerprint value hashes a text's sorted distinct terms that lie
in one random subset of the lexicon. A small edit changes the values of only
those subsets that contain a changed term, so the share of equal values tells
how alike two texts are. Subsets of several sizes serve short and long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.shingles import hash_ranges, mix
from shoplake.llm.token_counts import in_groups
from shoplake.session import materialize
from shoplake.sources.lake import read_table

#: Share of documents that hold a term of the lexicon; its inverse document
#: frequency then lies between ln(1 / 0.1) and ln(1 / 0.005).
RAREST = 0.005
MOST_COMMON = 0.1
#: Subsets take one in 2, 4, 8 ... terms, so many subsets of each size.
SIZES = 10
SUBSETS = 8
#: A task hands its counts on when it holds more terms than this.
COUNTED = 1_000_000
#: Up to so many terms are sent to every task; more are not worth it.
SENT = 1_000_000

_IN_WORDS = np.zeros(256, bool)
_IN_WORDS[128:] = True
_IN_WORDS[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = True


def distinct_terms(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of the distinct terms (runs of letters or digits) of each text."""
    parts = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    change = np.flatnonzero(np.diff(_IN_WORDS[data])) + 1
    starts, ends = change[::2], change[1::2]
    hashes = hash_ranges(data, starts, ends)
    cuts = np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def learn_lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms within the frequency band, counted over all texts.

    Tasks count the terms of their own texts, and Spark adds the counts up. A term
    that is frequent enough in all texts is so in the texts of some count, too:
    these terms are found first, so that the counts of the many rare ones are not
    shuffled. Only the band itself comes to the driver. It has at most as many terms
    as an average document, over the band's lower end, whatever the number of documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, counts, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for group in in_groups(batch["text"]):
                texts += len(group)
                new, n = np.unique(np.concatenate(distinct_terms(group)), return_counts=True)
                both, place = np.unique(np.concatenate([terms, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
                terms = both
                if len(terms) > COUNTED:
                    yield pd.DataFrame({"term": terms.view(np.int64), "n": counts, "texts": texts})
                    terms, counts, texts = terms[:0], counts[:0], 0
        yield pd.DataFrame({"term": terms.view(np.int64), "n": counts, "texts": texts})

    total = docs.count()
    parts = docs.select("text").mapInPandas(count, "term BIGINT, n BIGINT, texts BIGINT")
    # One less than the share asks for, as products are rounded.
    frequent = materialize(parts.where(F.col("n") + 1 >= RAREST * F.col("texts")).select("term").distinct())
    if frequent.count() <= SENT:
        parts = parts.join(F.broadcast(frequent), "term", "left_semi")
    counted = parts.groupBy("term").agg(F.sum("n").alias("n"))
    kept = counted.where((F.col("n") >= RAREST * total) & (F.col("n") <= MOST_COMMON * total)).select("term").collect()
    return np.sort(np.array([r["term"] for r in kept], np.int64).view(np.uint64))


class Fingerprinter:
    """Fingerprints under one lexicon."""

    def __init__(self, lexicon: np.ndarray, seed: int = 11) -> None:
        self._lexicon = lexicon
        self._salts = mix(np.arange(1, SIZES * SUBSETS + 1, dtype=np.uint64) + np.uint64(seed << 32))
        self._limits = np.repeat(np.uint64(1) << (np.uint64(63) - np.arange(SIZES, dtype=np.uint64)), SUBSETS)

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """One 16-bit value per subset; 0 where the text has no term of the subset."""
        if len(self._lexicon):
            place = np.minimum(np.searchsorted(self._lexicon, terms), len(self._lexicon) - 1)
            telling = terms[self._lexicon[place] == terms]
            # A text without telling terms is known by all its terms.
            terms = telling if len(telling) else terms
        drawn = mix(terms[:, None] ^ self._salts)
        chosen = drawn < self._limits
        sums = np.where(chosen, mix(drawn), np.uint64(0)).sum(axis=0, dtype=np.uint64)
        return np.where(chosen.any(axis=0), (mix(sums) >> np.uint64(48)) | np.uint64(1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values among the subsets that either text has terms of.

    Subset sizes at which no subset is empty hold several terms each, any of
    which spoils a value; they are left out, except for the smallest size.
    """
    either = ((a != 0) | (b != 0)).reshape(SIZES, SUBSETS)
    few = ~either.all(axis=1)
    few[-1] = True
    either = (either & few[:, None]).ravel()
    return float((a == b)[either].mean()) if either.any() else float((a == b).all())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose last quarter was replaced.

    The copy's last ``n_chars // 4`` characters are those the next document
    begins with, in ascending doc_id order (ties by checksum; after the last
    document comes the first). Per row: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next. Null texts count as
    empty; two texts without terms are alike. A null doc_id sorts first.

    Texts are shuffled once, into ranges of doc_id. Only the last document of
    each range has its successor elsewhere; it is completed afterwards.
    """
    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(learn_lexicon(docs))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    # Digests stay binary until the end: the saved rows take half the space.
    digests = ("edited_sha256", "fingerprint", "edited_fingerprint")
    result = "doc_id BIGINT, n_chars BIGINT, edited_sha256 BINARY, fingerprint BINARY, edited_fingerprint BINARY, near_edited DOUBLE, near_next DOUBLE"

    def compare(ids: list, texts: list[str]) -> pd.DataFrame:
        """Rows for all texts but the last, each with its successor."""
        of = Fingerprinter(lexicon.value)
        edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:])]
        own = [of(t) for t in distinct_terms(texts)]
        other = [of(t) for t in distinct_terms(edited)] if edited else []
        rows = [
            (
                doc, len(text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).digest(),
                a.astype(">u2").tobytes(), b.astype(">u2").tobytes(), likeness(a, b), likeness(a, after),
            )
            for doc, text, new, a, b, after in zip(ids, texts, edited, own, other, own[1:])
        ]
        return pd.DataFrame(rows, columns=columns, dtype=object)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            at = 0
            for texts in in_groups(batch["text"]):
                ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"].iloc[at : at + len(texts)]]
                at += len(texts)
                if last is None:
                    yield pd.DataFrame({"part": [part], "end": ["first"], "text": [texts[0]]})
                else:
                    ids, texts = [last[0], *ids], [last[1], *texts]
                yield compare(ids, texts)
                last = ids[-1], texts[-1]
        if last is not None:
            yield pd.DataFrame({"part": [part], "end": ["last"], "doc_id": [last[0]], "text": [last[1]]}, dtype=object)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["part", "end", "text", *columns]
        for found in scan(batches):
            found = found.reindex(columns=names).astype(object)
            yield found.where(found.notna(), None)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, after in zip(batch["doc_id"], batch["text"], batch["after"]):
                yield compare([None if doc is None else int(doc)], [text, after])

    ordered = docs.select("doc_id", "text", F.crc32("text").alias("crc")).repartitionByRange("doc_id", "crc")
    found = materialize(
        ordered.sortWithinPartitions("doc_id", "crc").select("doc_id", "text").mapInPandas(whole, f"part INT, end STRING, text STRING, {result}")
    )
    parts = sorted(r["part"] for r in found.where("end = 'first'").select("part").collect())
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part INT, next INT")
    firsts = found.where("end = 'first'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    lasts = (
        found.where("end = 'last'").select("part", F.col("doc_id").cast("string"), "text").join(following, "part").join(firsts, "next")
    )
    rows = found.where("end IS NULL").select(columns).unionByName(lasts.select("doc_id", "text", "after").mapInPandas(complete, result))
    return rows.select(*[F.lower(F.hex(c)).alias(c) if c in digests else c for c in columns])


def run_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
