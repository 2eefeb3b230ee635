"""Ranks, identity graph and customer segments."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplake.operators.ranking import rank_by, running_max_before, segmented_scan
from shoplake.plans.customers import connected_ids, customer_identity_graph
from shoplake.functions.text import fold_text
from shoplake.sources.lake import read_table


def test_rank_by_matches_brute_force(spark):
    rnd = random.Random(4)
    values = [rnd.randint(0, 40) for _ in range(700)]
    df = spark.createDataFrame(list(enumerate(values)), "k BIGINT, v BIGINT").repartition(6)
    for ascending in (True, False):
        got = {r["k"]: r["r"] for r in rank_by(df, "v", ascending, "r").collect()}
        for k, v in enumerate(values):
            before = sum(1 for x in values if (x < v if ascending else x > v))
            assert got[k] == before + 1


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(8)
    rows = [(i * 3, rnd.randint(0, 10_000)) for i in range(900)]
    df = spark.createDataFrame(rnd.sample(rows, len(rows)), "o BIGINT, v BIGINT").repartition(5)
    got = {r["o"]: r["m"] for r in running_max_before(df, "o", "v", "m").collect()}
    best = None
    for o, v in rows:
        assert got[o] == best
        best = v if best is None else max(best, v)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_graph_matches_union_find(spark, small_dir):
    customers = read_table(spark, small_dir, "customers")
    got = {r["customer_id"]: (r["person_id"], r["size"]) for r in customer_identity_graph(customers).collect()}
    rows = customers.select(
        "customer_id",
        fold_text("customer_address").alias("a"),
        fold_text("customer_firstname").alias("f"),
        fold_text("customer_lastname").alias("l"),
        fold_text("customer_city").alias("c"),
    ).collect()
    groups = {}
    for r in rows:
        if r["a"] is not None:
            groups.setdefault(("a", r["a"]), []).append(r["customer_id"])
        if r["f"] is not None and r["l"] is not None and r["c"] is not None:
            groups.setdefault(("n", r["f"], r["l"], r["c"]), []).append(r["customer_id"])
    pairs = [(m[0], x) for m in groups.values() for x in m[1:]]
    roots = _union_find(pairs, [r["customer_id"] for r in rows])
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in roots.items()}


def test_components_follow_long_chains(spark):
    # A made-up chain 1-2-3-...-500 through alternating keys.
    links = spark.createDataFrame(
        [(f"k{i}", i) for i in range(1, 500)] + [(f"k{i}", i + 1) for i in range(1, 500)],
        "link STRING, customer_id BIGINT",
    )
    nodes = spark.range(1, 501).select(F.col("id").alias("customer_id"))
    labels = {r["customer_id"]: r["label"] for r in connected_ids(nodes, links).collect()}
    assert set(labels.values()) == {1}


def test_segmented_scan_splits_a_hot_key(spark):
    rnd = random.Random(12)
    # Key 7 holds most rows, so it spans several range partitions.
    rows = [(7 if rnd.random() < 0.6 else rnd.randint(0, 30), i, float(rnd.randint(1, 9))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k BIGINT, o BIGINT, v DOUBLE").repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r["o"]: (r["_pos"], r["_running"], r["_prev"])
               for r in segmented_scan(df, "k", ["o"], sum_col="v", lag_col="o").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    state = {}
    for k, o, v in sorted(rows):
        pos, total, prev = state.get(k, (0, 0.0, None))
        pos, total = pos + 1, total + v
        assert got[o] == (pos, total, prev)
        state[k] = (pos, total, o)
