"""Packing documents into fixed-length training sequences along a Hilbert curve.

Each document's token ids, hashed to random directions, add up to a point in
three dimensions; the Hilbert curve through that space keeps neighbours close.
Documents are laid end to end along the curve and cut every ``length`` tokens,
so sequences hold related documents and only the last one needs padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import TextEncoder
from shoplake.llm.ordering import running_total
from shoplake.llm.token_counts import in_groups
from shoplake.session import materialize
from shoplake.sources.lake import read_table

LENGTH = 4096
END = 2
BITS = 10
DIMENSIONS = 3


class JoinedWordEncoder(TextEncoder):
    """Has the tokenizer encode all new words in one call, as a text of their own."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self._ends = np.array([name.endswith(suffix) for name in self.names])

    def encode_new(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        found = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        cuts = 4 * (np.flatnonzero(self._ends[ids]) + 1)
        if len(cuts) != len(words):
            # The tokenizer cut some word that is one to us.
            return super().encode_new(words)
        data = ids.tobytes()
        return ((w, data[a:b]) for w, a, b in zip(words, [0, *cuts.tolist()], cuts.tolist()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> JoinedWordEncoder:
    """Kept by the worker process, so that later tasks find its words known."""
    return JoinedWordEncoder(definition)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative coordinates.

    Works on all points at once, from the highest coordinate bit to the lowest:
    undo the reflection or exchange each level applies, then read the
    coordinates' Gray code bit by bit.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            inside = (x[i] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    A document is its token ids followed by ``end``; a null or empty text is
    ``end`` alone. Every id lies in exactly one piece. Per piece: doc_id, start
    (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset (place in the
    sequence). All sequences but the last are full. Repeated rows and null ids
    are packed like any other row.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    known = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, last = _encoder(known.value), end.to_bytes(4, "little")
        directions = np.random.default_rng(5).standard_normal((1 << 16, DIMENSIONS), np.float32)
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"]):
                ids = [np.frombuffer(i + last, "<u4") for i in encoder.encode(group)]
                seen = [np.unique(i & 0xFFFF) for i in ids]
                sums = np.array([directions[i].sum(axis=0) / len(i) ** 0.5 for i in seen])
                cells = (1 / (1 + np.exp(-1.7 * sums)) * ((1 << BITS) - 1)).astype(np.int64)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[at : at + len(group)].array,
                        "at": batch["at"].iloc[at : at + len(group)].array,
                        "curve": hilbert_keys(cells),
                        "doc_tokens": [len(i) for i in ids],
                        "ids": [i.astype("<u2" if i.max() < 1 << 16 else "<u4").tobytes() for i in ids],
                    }
                )
                at += len(group)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, n, first, data in zip(batch["doc_id"], batch["doc_tokens"], batch["first"], batch["ids"]):
                ids = np.frombuffer(data, f"<u{len(data) // n}").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(n - start, length - offset)
                    rows.append((doc, start, size, zlib.crc32(ids[start : start + size].tobytes()), n, sequence, offset))
                    start += size
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pd.DataFrame(rows, columns=names)

    encoded = materialize(
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("at")).mapInPandas(
            encode, "doc_id BIGINT, at BIGINT, curve BIGINT, doc_tokens BIGINT, ids BINARY"
        )
    )
    order = running_total(encoded.select("curve", "doc_id", "at", "doc_tokens"), ["curve", "doc_id", "at"], "doc_tokens", "first")
    return (
        encoded.select("at", "doc_id", "doc_tokens", "ids")
        .join(order.select("at", "first"), "at")
        .select("doc_id", "doc_tokens", "first", "ids")
        .mapInPandas(
            cut,
            "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT",
        )
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed to 4096 tokens; the vocabulary lies in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
