"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens are common words that the vocabulary holds as one token. Which
of its strings encode alone as exactly one token is proven once, with the
tokenizer itself; texts are then counted by looking words up, and only the
other pre-tokens are merged, once per distinct pre-token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shoplake.sources.lake import read_table

#: The split pattern of byte-level BPE vocabularies with 50k entries.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space after a non-space always starts a new pre-token.
BREAK = re.compile(r" (?<=\S )")
#: Unicode versions agree on what is a letter or number up to here.
UNUSUAL = re.compile(r"[^\x00-՗]")
GROUP_CHARS = 1 << 20
CACHED = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Strings of the vocabulary that encode alone as one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, found) if len(e.ids) == 1 and t not in special)


class TokenCounter:
    """Counts tokens by the pieces between single spaces, remembering each piece."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = whole
        self._merged: dict[str, int] = {}
        self._pieces: dict[str, int] = {}

    def _merge(self, texts: list[str]) -> None:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self._merged.update((t, len(e.ids)) for t, e in zip(texts, found))

    def _learn(self, pieces: set[str]) -> None:
        split = {
            p: [p] if UNUSUAL.search(p) or any(s in p for s in self._special) else PRE_TOKENS.findall(p)
            for p in pieces
        }
        rest = {t for parts in split.values() for t in parts if t not in self._whole and t not in self._merged}
        self._merge(sorted(rest))
        for p, parts in split.items():
            self._pieces[p] = sum(1 if t in self._whole else self._merged[t] for t in parts)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin, end or other added tokens."""
        if len(self._pieces) > CACHED or len(self._merged) > CACHED:
            self._pieces, self._merged = {}, {}
        cut = [BREAK.split(t) for t in texts]
        spaced = [[parts[0], *map(" ".__add__, parts[1:])] for parts in cut]
        self._learn({p for p in set().union(*spaced) if p not in self._pieces})
        return [sum(map(self._pieces.__getitem__, parts)) for parts in spaced]


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """Kept by the worker process, so that later tasks find its words known."""
    return TokenCounter(definition, whole)


def in_groups(texts, size: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``size`` characters; null counts as empty."""
    group, chars = [], 0
    for t in texts:
        group.append(t or "")
        chars += len(group[-1])
        if chars >= size:
            yield group
            group, chars = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``).

    Counts equal the tokenizer's own for the whole text. Special tokens written
    out in a text count as the tokenizer's default has it: one token each. Null
    and empty texts have no tokens; repeated rows and null ids are kept as they
    are. The vocabulary, and so what is sent to the executors, has a fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    known = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(*known.value)
        for batch in batches:
            counts = [n for group in in_groups(batch["text"]) for n in counter.count(group)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    return (
        docs.selectExpr("doc_id", "text", "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes")
        .mapInPandas(scan, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT")
        .selectExpr("*", f"n_tokens > {int(limit)} AS over_limit")
    )


def run_count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents; the vocabulary lies in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
