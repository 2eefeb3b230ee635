"""Basket pairs, frequent product sets and rules against brute force."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import functions as F

from shoplake.plans.baskets import association_rules, basket_pairs, frequent_itemsets
from shoplake.sources.lake import read_table


def _baskets(items):
    rows = items.where(F.col("order_item_order_id").isNotNull() & F.col("order_item_product_id").isNotNull()).select(
        "order_item_order_id", "order_item_product_id").distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r[0], set()).add(r[1])
    return list(out.values())


def _brute_itemsets(baskets, min_count):
    counts = {}
    level = {}
    for b in baskets:
        for p in b:
            level[(p,)] = level.get((p,), 0) + 1
    level = {k: v for k, v in level.items() if v >= min_count}
    size = 1
    while level:
        counts.update(level)
        size += 1
        items = sorted({p for k in level for p in k})
        cand = {}
        for b in baskets:
            bs = sorted(p for p in b if p in items)
            for c in combinations(bs, size):
                if all(tuple(x for x in c if x != y) in level for y in c):
                    cand[c] = cand.get(c, 0) + 1
        level = {k: v for k, v in cand.items() if v >= min_count}
    return counts


def test_frequent_itemsets_and_rules(spark, small_dir):
    items = read_table(spark, small_dir, "order_items")
    baskets = _baskets(items)
    min_support = 0.01
    expected = _brute_itemsets(baskets, math.ceil(min_support * len(baskets)))
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(items, min_support).collect()}
    assert got == expected
    rules = association_rules(items, min_support, 0.1).collect()
    n = len(baskets)
    want = set()
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for x in s:
            ante = tuple(p for p in s if p != x)
            conf = c / expected[ante]
            if conf >= 0.1:
                want.add((ante, x))
    assert {(tuple(r["antecedent"]), r["consequent"]) for r in rules} == want
    for r in rules:
        s = tuple(sorted(r["antecedent"] + [r["consequent"]]))
        assert math.isclose(r["confidence"], expected[s] / expected[tuple(r["antecedent"])])
        assert math.isclose(r["lift"], r["confidence"] / (expected[(r["consequent"],)] / n))


def test_basket_pairs_exact_under_pruning(spark, small_dir):
    items = read_table(spark, small_dir, "order_items")
    counts = {}
    for b in _baskets(items):
        for a, c in combinations(sorted(b), 2):
            counts[(a, c)] = counts.get((a, c), 0) + 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r["product_a"], r["product_b"], r["orders"]) for r in basket_pairs(items).orderBy("rank").collect()]
    assert got == [(a, b, n) for (a, b), n in best]
