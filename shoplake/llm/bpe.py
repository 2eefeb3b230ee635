"""BPE encoding and decoding of whole texts, sharing work between words with equal beginnings.

Whatever follows, the encoding of a beginning of a word is the encoding of a
shorter beginning and one more token. Which token that is follows from the last
tokens of the shorter beginnings alone: it must end the beginning, and no merge
may cross its border with the token before it. So distinct words form a trie, and
a walk through it in depth-first order finds each node's encoding once, for all
words below the node.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shoplake.llm.token_counts import in_groups
from shoplake.sources.lake import read_table

#: The vocabulary's split pattern, for lower-case Latin-1 texts.
WORD_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
#: Of the Latin-1 characters, Python counts only these as white space where the tokenizer may not.
CONTROLS = "\x1c\x1d\x1e\x1f\x85"
#: Distinct words whose ids are remembered.
REMEMBERED = 800_000
#: Ends a word's last character, as in the vocabulary's own word-end tokens.
END = "\0"

# Byte-level vocabularies write each byte as one visible character: printable
# Latin-1 bytes as themselves, the others as the characters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_VISIBLE = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def _ids(*tokens: int) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return b"".join(t.to_bytes(4, "little") for t in tokens)


def _spelled(word: str) -> str:
    """A word with each of its UTF-8 bytes as one visible character."""
    if word.isascii() and word.isprintable():
        return word
    return word.encode("utf-8").decode("latin-1").translate(_VISIBLE)


class Merges:
    """The merge rules of a BPE vocabulary, and what follows from them for neighbours."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str) -> None:
        self._merged = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        # Tokens that are no merge are single characters: there from the start.
        self._made = dict.fromkeys(vocabulary.values(), -1)
        self._halves = {}
        whole = {t: i for t, i in vocabulary.items() if len(t.removesuffix(suffix)) == 1}
        for rank, (a, b) in enumerate(merges):
            left, right, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._made[both], self._halves[both] = rank, (left, right)
            # Some entries never come out of their own text: another merge is earlier.
            if a in whole and b in whole and not self._crossed(left, right, rank):
                whole[a + b] = both
        self.tokens = {t.removesuffix(suffix) + END if t.endswith(suffix) else t: i for t, i in whole.items()}
        self.packed = {i: _ids(i) for i in self.tokens.values()}
        self.separate = lru_cache(1 << 18)(lambda a, b: not self._crossed(a, b))

    def _crossed(self, a: int, b: int, own: int | None = None) -> bool:
        """Whether merging the joint text of two tokens joins characters across their border.

        Goes back in time, from the whole tokens to the characters at the border.
        Two parts that face each other there merge if their rule is due before
        either part's next merge within its own token; of equal ones the left is
        first. ``own`` is a rule that does not count.
        """
        next_a = next_b = len(self._merged)
        made, halves = self._made, self._halves
        while True:
            rank = self._merged.get((a, b))
            if rank is not None and rank != own and rank < next_a and rank <= next_b:
                return True
            if made[a] > made[b]:
                next_a, a = made[a], halves[a][1]
            elif made[b] >= 0:
                next_b, b = made[b], halves[b][0]
            else:
                return False


def encode_words(words: list[str], merges: Merges) -> Iterator[tuple[str, bytes]]:
    """Each distinct word, spelled in visible characters, with its token ids.

    Sorted words are a trie in depth-first order: what a word has in common with
    the one before is the path to the node where they part. ``last``, ``starts``
    and ``encoded`` hold, for each node on the path, its last token, where that
    token starts, and all ids up to the node.
    """
    tokens, separate, packed = merges.tokens, merges.separate, merges.packed
    last, starts, encoded, path = [-1], [0], [b""], ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((path, word)))
        del last[shared + 1 :], starts[shared + 1 :], encoded[shared + 1 :]
        path = word + END
        # The word's last character only occurs with its end, hence not alone.
        for end in (*range(len(last), len(word)), len(path)):
            # Exactly one start is right. Often the last token just grows.
            start = starts[-1]
            token = tokens.get(path[start:end])
            if token is None or (start and not separate(last[start], token)):
                for start in range(min(end, len(word)) - 1, -1, -1):
                    token = tokens.get(path[start:end])
                    if token is not None and (not start or separate(last[start], token)):
                        break
            last.append(token)
            starts.append(start)
            encoded.append(encoded[start] + packed[token])
        yield word, encoded.pop()
        last.pop(), starts.pop()


class TextEncoder:
    """Token ids of whole texts under a lower-case BPE vocabulary with word ends."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._strange = [*CONTROLS, *(t.content for t in self._tokenizer.get_added_tokens_decoder().values())]
        self.names = [self._tokenizer.id_to_token(i) for i in range(self._tokenizer.get_vocab_size())]
        self._known: dict[str, bytes] = {}

    @cached_property
    def _merges(self) -> Merges:
        model = json.loads(self._definition)["model"]
        return Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])

    def encode_new(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Distinct words, as ``WORD_PARTS`` finds them, with their token ids."""
        spelled = {_spelled(w): w for w in words}
        return ((spelled[w], ids) for w, ids in encode_words(list(spelled), self._merges))

    def _is_plain(self, text: str) -> bool:
        """Whether ``WORD_PARTS`` splits the text as the tokenizer does."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return not any(s in text for s in self._strange)

    def _parts(self, text: str) -> list[str]:
        """Words of a text; those the tokenizer must split itself start with a space."""
        if self._is_plain(text):
            return WORD_PARTS.findall(text.lower())
        parts = []
        for piece in re.split("[ \n]+", text):
            if self._is_plain(piece):
                parts += WORD_PARTS.findall(piece.lower())
            else:
                parts.append(" " + piece)
        return parts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers, without added begin or end."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        known, parts = self._known, [self._parts(t) for t in texts]
        new = set().union(*parts).difference(known)
        strange = [w for w in new if w[0] == " "]
        known.update(self.encode_new([w for w in new if w[0] != " "]))
        for word, found in zip(strange, self._tokenizer.encode_batch_fast(strange, add_special_tokens=False)):
            known[word] = _ids(*found.ids)
        return [b"".join(map(known.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; this kind of vocabulary puts a space between tokens."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """Kept by the worker process, so that later tasks find its words known."""
    return TextEncoder(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: doc_id, ids (little-endian 32-bit numbers) and the text decoded from them.

    Ids equal the tokenizer's own for the whole text, special tokens written out
    in a text included. Null and empty texts have no ids; repeated rows and null
    doc_ids stay as they are; other columns are ignored. What is sent to the
    executors is the vocabulary, which has a fixed size.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    known = docs.sparkSession.sparkContext.broadcast(definition)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = text_encoder(known.value)
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"]):
                ids = encoder.encode(group)
                own = batch["doc_id"].iloc[at : at + len(group)].array
                yield pd.DataFrame({"doc_id": own, "ids": ids, "decoded": list(map(encoder.decode, ids))})
                at += len(group)

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id BIGINT, ids BINARY, decoded STRING")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256, decoded_sha256 (of the UTF-8 bytes)."""
    return encoded.selectExpr(
        "doc_id", "CAST(octet_length(ids) DIV 4 AS BIGINT) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts; the vocabulary lies in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(encode_documents(read_table(spark, data_dir, "documents"), path))
