"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shoplake.llm import lexical


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs, items, top):
    held = [(i, Counter(_terms(t))) for i, t in docs if i is not None and _terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text)
            )
            found += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_matches_scoring_all(spark, odd_docs, monkeypatch, small):
    if small:
        for name, value in (("CHUNK", 300), ("GROUP", 2000), ("BLOCK", 3), ("FIRST", 2), ("BITS_PER_TERM", 2)):
            monkeypatch.setattr(lexical, name, value)
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    items = [(i, docs[i][1][:200].upper()) for i in range(0, 60, 7)]
    items += [(100, "five five FIVE six"), (100, "five"), (101, None), (102, "?!"), (103, "日本語 équipe Équipe"), (None, "balan"), (104, "unknown")]
    found = lexical.search(odd_docs, spark.createDataFrame(items, "item_id BIGINT, text STRING"), top=5)
    assert Counter(map(tuple, found.collect())) == _expected(docs, items, 5)


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "balan")], "item_id BIGINT, text STRING")
    assert lexical.search(no_docs, items).count() == 0
    assert lexical.search(odd_docs, items.limit(0)).count() == 0
    assert lexical.search(odd_docs, spark.createDataFrame([(1, "-"), (2, None)], items.schema)).count() == 0
