"""Encoding and decoding against the tokenizer library."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.bpe import TextEncoder, encode_documents
from shoplake.llm.packing import JoinedWordEncoder

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def path():
    return os.path.join(TOKENIZERS, "word_bpe_49k.json")


@pytest.mark.parametrize("kind", [TextEncoder, JoinedWordEncoder])
def test_ids_equal_the_library(path, kind):
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    library, encoder = Tokenizer.from_str(definition), kind(definition)
    rnd = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzABCÄéß'''s   \n\t.,!?_-12½\xa0\x85\x1cć’—"
    # Made-up texts: every single character up to U+07FF, random words, random Latin-1.
    texts = [f"a{chr(i)}b'{chr(i)}s 1" for i in range(0x800)]
    texts += ["".join(rnd.choice(letters) for _ in range(rnd.randrange(40))) for _ in range(5000)]
    texts += ["".join(chr(rnd.randrange(256)) for _ in range(rnd.randrange(20))) for _ in range(5000)]
    texts += ["the theatre thermometer 'so it''s <|endoftext|>x 日本語", "a" * 5000, ""]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, e in zip(texts, encoder.encode(texts), expected):
        assert np.frombuffer(ids, "<u4").tolist() == e.ids, text
        assert encoder.decode(ids) == library.decode(e.ids, skip_special_tokens=False)


def test_documents_with_odd_rows(odd_docs, no_docs, path):
    library = Tokenizer.from_file(path)
    expected = [(r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids) for r in odd_docs.collect()]
    found = encode_documents(odd_docs, path).collect()
    assert Counter((r["doc_id"], r["ids"]) for r in found) == Counter((i, np.array(ids, "<u4").tobytes()) for i, ids in expected)
    assert all(r["decoded"] == library.decode(np.frombuffer(r["ids"], "<u4").tolist(), skip_special_tokens=False) for r in found)
    assert encode_documents(no_docs, path).count() == 0
