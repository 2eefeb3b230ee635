"""Operators on documents against brute force, on small odd tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import fingerprints, mixing
from shoplake.llm.fingerprints import Fingerprinter, distinct_terms, fingerprint_documents, learn_lexicon
from shoplake.llm.mixing import KEPT, mixing_rates, rake, target_shares
from shoplake.llm.near_dedup import BATCH, MISS, _fewest_matches, near_duplicates
from shoplake.llm.packing import hilbert_keys, pack_documents
from shoplake.llm.sharding import Permutation, shard_documents
from shoplake.llm.token_counts import count_tokens
from shoplake.session import materialize

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
with_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _shingles(text):
    lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Smallest id reachable from each row, comparing all pairs."""
    sets = [_shingles(r["text"]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    ids = {}
    for x, r in zip(label, rows):
        ids.setdefault(x, []).append(r["doc_id"])
    smallest = {x: min((i for i in found if i is not None), default=None) for x, found in ids.items()}
    return Counter((r["doc_id"], len(s), smallest[x]) for r, s, x in zip(rows, sets, label))


def test_near_duplicates_match_all_pairs(odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == _components(odd_docs.collect())
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.9])
def test_batches_together_keep_links_at_the_threshold(similarity):
    batch = [math.comb(BATCH, k) * similarity**k * (1 - similarity) ** (BATCH - k) for k in range(BATCH + 1)]
    alive = np.ones(1)
    for least in _fewest_matches(similarity, MISS):
        alive = np.convolve(alive, batch)
        alive[:least] = 0
    assert 1 - alive.sum() <= 1e-6


def test_shards_are_even_and_computable(odd_docs):
    found = shard_documents(odd_docs, shards=7, seed=5).collect()
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    permutation = Permutation(len(found), 5)
    assert all(permutation.row(np.array([r["slot"] * 7 + r["shard"]]))[0] == r["row"] for r in found)
    texts = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == texts
    again = shard_documents(odd_docs.repartition(3), shards=7, seed=5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permutation_and_inverse(size):
    rows = np.arange(size)
    places = Permutation(size, 9).place(rows)
    assert sorted(places) == list(rows)
    assert (Permutation(size, 9).row(places) == rows).all()


@with_tokenizers
def test_token_counts_equal_the_library(odd_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = count_tokens(odd_docs, path, limit=50).collect()
    expected = Counter((r["doc_id"], len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["n_tokens"]) for r in found) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 50) for r in found)


@with_tokenizers
def test_packed_pieces_hold_every_token_once(odd_docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {}
    for r in odd_docs.collect():
        ids.setdefault(r["doc_id"], []).append(library.encode(r["text"] or "", add_special_tokens=False).ids + [2])
    found = pack_documents(odd_docs, path, length=256).collect()
    for r in found:
        parts = [np.array(i[r["start"] : r["start"] + r["length"]], "<u4").tobytes() for i in ids[r["doc_id"]] if len(i) == r["doc_tokens"]]
        assert r["ids_crc32"] in map(zlib.crc32, parts)
    assert sum(r["length"] for r in found) == sum(len(i) for group in ids.values() for i in group)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in found)
    end = 0
    for sequence, offset, length in places:
        assert sequence * 256 + offset == end and offset + length <= 256
        end += length


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_fingerprints_follow_edits(odd_docs):
    rows = odd_docs.where("doc_id < 70").dropDuplicates(["doc_id"])
    texts = [r["text"] for r in rows.orderBy("doc_id").collect()]
    found = fingerprint_documents(rows).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for r, text, after in zip(found, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert np.mean([r["near_edited"] for r in found]) > np.mean([r["near_next"] for r in found])


def test_fingerprints_of_odd_rows(odd_docs):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    prints = {}
    found = fingerprint_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        if r["doc_id"] is not None:
            assert prints.setdefault(texts[r["doc_id"]] or "", r["fingerprint"]) == r["fingerprint"]


def _terms(text):
    return set(re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")))


def _mostly_rare_words():
    """Texts made up for the test: word k is in about one text of k."""
    rnd = np.random.default_rng(4)
    return [" ".join(f"W{k}, É{k}" for k in range(1, 900) if rnd.random() < 1 / k) for _ in range(1000)]


@pytest.mark.parametrize("parts, counted, sent", [(100, 40, 10**6), (2, 10**6, 10**6), (2, 10**6, 0)])
def test_lexicon_counts_all_texts(spark, monkeypatch, parts, counted, sent):
    monkeypatch.setattr(fingerprints, "COUNTED", counted)
    monkeypatch.setattr(fingerprints, "SENT", sent)
    texts = _mostly_rare_words()
    docs = spark.createDataFrame([(t,) for t in texts], "text STRING").repartition(parts)
    held = Counter(t for text in texts for t in _terms(text))
    band = [t for t, n in held.items() if 5 <= n <= 100]
    assert 100 < len(band) < len(held)
    assert learn_lexicon(docs).tolist() == distinct_terms([" ".join(band)])[0].tolist()


def test_rare_terms_are_left_out_before_counts_are_shuffled(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(fingerprints, "materialize", lambda df: saved.append(materialize(df)) or saved[-1])
    texts = _mostly_rare_words()
    learn_lexicon(spark.createDataFrame([(t,) for t in texts], "text STRING").repartition(2))
    assert len(saved) == 1 and saved[0].count() < 0.8 * len({t for text in texts for t in _terms(text)})


def test_values_are_equal_where_the_subsets_terms_are():
    rnd = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)]
    of = Fingerprinter(distinct_terms([" ".join(words[:200])])[0])
    texts = [" ".join(rnd.choice(words, 40)) for _ in range(20)]
    texts += [t.replace(t.split()[3], "w7") for t in texts]
    prints = [of(t) for t in distinct_terms(texts)]
    subsets = {w: of(distinct_terms([w])[0]) != 0 for w in words[:200]}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            changed = [subsets[w] for w in _terms(a) ^ _terms(b) if w in subsets]
            assert ((prints[i] == prints[j]) == ~np.any([np.zeros(len(prints[i]), bool), *changed], axis=0)).mean() > 0.98


def test_raking_meets_all_margins():
    rnd = np.random.default_rng(1)
    tokens = rnd.integers(100, 1000, 24).astype(float)
    cells = [np.repeat(np.arange(4), 6), np.tile(np.arange(6), 4)]
    total = tokens.sum() * 0.4
    targets = [total * np.full(4, 1 / 4), total * np.full(6, 1 / 6)]
    rates = rake(tokens, cells, targets)
    for of, target in zip(cells, targets):
        assert np.allclose(np.bincount(of, tokens * rates), target)


def _mix(rows):
    """Expected share of the mix per source, and all expected tokens' share."""
    tokens = Counter()
    for r in rows:
        tokens[r["source"]] += r["n_tokens"] * r["rate"]
    total = sum(tokens.values())
    return {k: n / total for k, n in tokens.items()}, total / sum(r["n_tokens"] for r in rows)


def test_every_source_has_its_own_target(spark):
    rnd = np.random.default_rng(6)
    sources = ["hot"] * 700 + [f"s{i}" for i in range(19) for _ in range(70)] + [None] * 70
    rows = [(i, " ".join(f"w{k}" for k in rnd.integers(0, 50, 20)), s, "de" if i % 3 else "en") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, lang STRING")
    shares, kept = _mix(mixing_rates(docs).collect())
    assert abs(kept - KEPT) < 1e-3 and abs(shares.pop("hot") - 0.25) < 1e-3
    assert len(shares) == 20 and all(abs(x - 0.75 / 20) < 1e-3 for x in shares.values())
    shares, _ = _mix(mixing_rates(docs, {"source": {"hot": 0.2, "s1": 0, None: 0.01}}).collect())
    total = 0.2 + 0.01 + 18 * 70 / len(rows)
    assert abs(shares["hot"] - 0.2 / total) < 1e-3 and shares["s1"] == 0 and abs(shares[None] - 0.01 / total) < 1e-3


def test_targets_stay_within_limits_and_tokens():
    assert np.allclose(target_shares(np.array([50.0, 30, 20]), np.array([5.0, 3, 2]), 0.4), [0.4, 0.36, 0.24])
    # The small ones' tokens do not suffice: the large one fills the rest.
    found = target_shares(np.array([90.0, 5, 5]), np.array([0.9, 0.05, 0.05]), 0.25)
    assert np.allclose(found, [1 - 0.1 / KEPT, 0.05 / KEPT, 0.05 / KEPT])


def test_rates_may_be_too_many_to_send(odd_docs, monkeypatch):
    sent = Counter(mixing_rates(odd_docs).collect())
    monkeypatch.setattr(mixing, "SENT_RATES", 0)
    assert Counter(mixing_rates(odd_docs).collect()) == sent


def test_mixing_keeps_every_row_and_column(odd_docs):
    found = mixing_rates(odd_docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "topic", "n_tokens", "rate", "kept"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["rate"] <= 1 and r["n_tokens"] == len((r["text"] or "").split()) for r in rows)
    assert all(r["kept"] for r in rows if not r["n_tokens"])


@with_tokenizers
def test_empty_tables_give_empty_results(no_docs):
    word, byte = (os.path.join(TOKENIZERS, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    results = [near_duplicates(no_docs), shard_documents(no_docs), count_tokens(no_docs, byte), pack_documents(no_docs, word)]
    for found in [*results, fingerprint_documents(no_docs), mixing_rates(no_docs)]:
        assert found.count() == 0
