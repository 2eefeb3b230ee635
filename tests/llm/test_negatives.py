"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shoplake.llm import hard_negatives as hn

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING"


@pytest.mark.parametrize("size", [1, 100, 1 << 40])
def test_scores_are_inner_products(size):
    rnd = np.random.default_rng(2)
    a, b = rnd.integers(-size, size, (5, 19)), rnd.integers(-size, size, (30, 19))
    planes = hn.bit_planes(b, size.bit_length() + 1)
    # Both wrap around alike beyond 64 bits.
    assert (hn.scores(hn.subset_sums(a), planes) == a @ b.T).all()


def _expected(rows, every, positives, negatives):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    out = []
    for at, (anchor, a, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-int(a @ p), i, other == label) for k, (i, p, other) in enumerate(rows) if k != at)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    for name, value in (("BLOCK", 50), ("TILE", 3), ("CHUNK", 8)):
        monkeypatch.setattr(hn, name, value)
    rnd = np.random.default_rng(4)
    # Made-up clusters with ties, and a vector that a third of the rows share.
    points = np.round(rnd.normal(size=(6, 10))[rnd.integers(0, 6, 300)] + 0.4 * rnd.normal(size=(300, 10)), 1)
    points[::3] = points[0]
    rows = [(i, [float(x) for x in p], int(rnd.integers(0, 3))) for i, p in enumerate(points)]
    rows += [rows[10], rows[20], rows[7], (1000, [0.0] * 10, 1), (1010, [0.5] * 10, 77)]
    odd = [(None, [1.0] * 10, 1), (401, None, 1), (410, [1.0] * 10, None), (420, [], 1), (430, [1.0, None] * 5, 1), (440, [float("nan")] * 10, 1), (450, [1.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    found = hn.hard_negatives(df, every=10, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10, 3, 4)


def test_tables_without_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, [1.0], 1, "x"), (100, [1.0], None, "x")], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(100, [1.0], 1, "x")], SCHEMA)).count() == 0
    other_length = [(100, [1.0, 2.0], 1, "x"), (1, [1.0], 1, "x"), (2, [1.0], 1, "x")]
    assert hn.hard_negatives(spark.createDataFrame(other_length, SCHEMA)).count() == 0
