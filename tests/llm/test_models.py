"""Toxicity scores, top-k search and the corpus pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import topk
from shoplake.llm.toxicity import THRESHOLD, Lexicon, Matcher, held_out, learn_lexicon, quoted_words, toxicity_score
from shoplake.sources.lake import read_table


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lexicon_matches_within_one_edit():
    entries = ("kartoffel", "banane", "nuss")
    lexicon = Lexicon((*entries, "apfel*"))
    rnd = random.Random(1)
    for _ in range(3000):
        word = list(rnd.choice(entries))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(word) + 1)
            word[at : at + rnd.randrange(2)] = rnd.choice(("", "a", "n", "x"))
        word = "".join(word)
        near = any(len(e) >= 6 and _distance(word, e) == 1 for e in entries)
        assert lexicon.match(word) == (2 if word in entries else int(near))
    assert lexicon.match("apfelsaft") == 2 and lexicon.match("birne") == lexicon.match("") == 0


def _labelled(spark):
    """Made-up documents for this test: every fourth one is abusive."""
    rnd = random.Random(5)
    plain = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "der", "mos", "tik", "ven")]
    rows = []
    for i in range(400):
        words = [rnd.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            for _ in range(4):
                words[rnd.randrange(40)] = rnd.choice(("stupid", "stupidly", "pathetic", "worthless", "scum"))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")


def test_learned_terms_are_found_misspelled(spark):
    docs = _labelled(spark)
    lexicon = Lexicon(learn_lexicon(docs), swaps=True)
    # Made-up misspellings, all within the first four letters.
    wrong = ["stpuid", "sutpid", "pahtetic", "w0rthless", "wrthless", "sstupid"]
    assert [lexicon.match(w) for w in wrong] == [1] * len(wrong)
    assert lexicon.match("stupid") == lexicon.match("stupidity") == 2
    assert lexicon.match("balan") == lexicon.match("scmu") == 0
    text = "balan koder mimos tutik reven " * 3
    texts = spark.createDataFrame([(text + " ".join(wrong[:4]),), (text,)], "text STRING")
    score = toxicity_score(docs, docs.select("doc_id", "toxic"))
    found = [r[0] for r in texts.coalesce(1).select(score("text")).collect()]
    assert found[0] >= THRESHOLD > found[1]


def test_terms_in_long_quotations_are_not_direct():
    filler = "word " * 30
    matcher = Matcher(("stupid",))
    for opening, closing in ('""', "“”", "„“", "«»", "»«", ("« ", " »"), ('"', f'\n\n"{filler}"')):
        text = f"They wrote: {opening}{filler}stupid {filler}end{closing} and left. {filler}"
        direct, _, quoted = matcher.features([text])[0][:3]
        assert quoted > 0 == direct, text
        direct, _, quoted = matcher.features([text + " stupid"])[0][:3]
        assert quoted > 0 and direct > 0, text
    for text in (f'stupid {filler}', f'a 5" pipe, stupid, and 6" more', f'a "stray mark, stupid, and "a quotation"', '"never closed stupid'):
        direct, _, quoted = matcher.features([text])[0][:3]
        assert direct > 0 == quoted, text
    assert quoted_words('say ("one two") \x1c three "four"').tolist() == [False, True, True, False, True]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    score = toxicity_score(docs, labels.where(~held_out()))
    judged = docs.join(labels.where(held_out()), "doc_id").select("toxic", (score("text") >= THRESHOLD).alias("found"))
    counts = {(r["toxic"], r["found"]): r["count"] for r in judged.groupBy("toxic", "found").count().collect()}
    assert counts[1, True] >= 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.02 * counts[0, False]


def test_scores_of_odd_texts(odd_docs, spark):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = [r[0] for r in odd_docs.select(toxicity_score(odd_docs, labels)("text")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    unknown = toxicity_score(odd_docs, labels.limit(0))
    assert {r[0] for r in odd_docs.select(unknown("text")).collect()} == {0.0}


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 40)
    rnd = np.random.default_rng(4)
    # Made-up clusters with ties and repeated vectors.
    points = np.round(rnd.normal(size=(6, 5))[rnd.integers(0, 6, 400)] + 0.1 * rnd.normal(size=(400, 5)), 1)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(20, [0.5] * 5), (None, [1.0] * 5)]
    odd = [(401, None), (402, []), (403, [1.0, None, 0.0, 0.0, 0.0]), (404, [float("nan")] * 5), (405, [1.0, 2.0])]
    found = topk.top_products(spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>"), top=7).collect()
    kept = [(i, np.floor(64 * np.array(p, np.float32).astype(float)).astype(int)) for i, p in rows if i is not None]
    expected = []
    for at, (query, q) in enumerate(kept):
        if query % 20 == 0:
            scores = sorted((-int(p @ q), i) for k, (i, p) in enumerate(kept) if k != at)[:7]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_products(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")).count() == 0


def test_pipeline_drops_copies_from_eighty_percent(spark):
    import corpus_pipeline

    # Made-up texts of 100 shingles: two changed words leave 90 of 110 in common, three 85 of 115.
    words = [f"w{i}" for i in range(104)]
    two, three = list(words), [f"v{i}" for i in range(104)]
    two[30] = two[60] = "new"
    other = list(three)
    other[30] = other[50] = other[70] = "new"
    rows = [(i, " ".join(t)) for i, t in enumerate((words, two, three, other))]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "")
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 2, 3]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_stages_pass_documents_on(spark, small_dir, tmp_path):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = docs.count(), docs.columns
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if name != "packing":
            assert docs.columns == columns and 0.5 * before < docs.count() <= before
    assert docs.count() >= before


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_stages_keep_columns_of_any_name(spark, odd_docs, small_dir):
    import corpus_pipeline

    clashing = ["topic", "rate", "n_tokens", "_source", "score", "component_id"]
    docs = odd_docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in clashing])
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            found = stage(spark, given, small_dir)
            if name == "packing":
                assert (found.count() > 0) == (given is docs)
            else:
                assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= before
