"""Toxicity scores from a learned lexicon, matched through spelling mistakes.

1. Words and word beginnings that labelled toxic documents share, and clean
   ones lack, form the lexicon.
2. The lexicon's trie is intersected with Levenshtein automata: one walk over a
   word tells whether it is an entry, or one edit away from a long one.
3. Each match is judged in its context: matches inside quotations count apart
   from direct ones, and direct matches close to each other reinforce each other.
4. A logistic regression on these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.token_counts import in_groups
from shoplake.session import materialize
from shoplake.sources.lake import read_table

#: The model is fitted on at most this many labelled documents.
SAMPLE = 10_000
STEMS = (4, 5, 6, 7, 8)
WINDOW = 8
#: Shorter entries must match exactly; longer ones may be misspelled by one edit.
FUZZY_FROM = 6
#: Entries must be this unlikely to occur in toxic documents only by chance.
CHANCE = 1e-4
THRESHOLD = 0.3
PUNCTUATION = ".,;:!?()[]{}<>*_~-'\"“”„‟«»‹›‘’…"
QUOTES = re.compile("[\"“”„‟«»]")
#: Marks of one kind open and close each other's quotations: languages differ in which does what.
KINDS = {mark: kind for kind, marks in enumerate(('"', "“”„‟", "«»")) for mark in marks}
LETTER = re.compile(r"\w")
FEATURES = 5


class Lexicon:
    """A trie of entries, walked with up to one edit.

    An entry ending in ``*`` matches every word that begins with it. An edit is a
    missing, added or changed letter and, with ``swaps``, two neighbouring ones
    that changed places. A state is the set of trie nodes reachable so far, with
    the edits left for each and the letter due to complete a swap; states and
    their transitions are built when first needed and remembered.
    """

    def __init__(self, entries: tuple[str, ...], swaps: bool = False) -> None:
        self._swaps = swaps
        self._children: list[dict[str, int]] = [{}]
        self._whole: dict[int, int] = {}
        self._stem: dict[int, int] = {}
        for entry in entries:
            node = 0
            for c in entry.rstrip("*"):
                if c not in self._children[node]:
                    self._children.append({})
                    self._children[node][c] = len(self._children) - 1
                node = self._children[node][c]
            (self._stem if entry.endswith("*") else self._whole)[node] = len(entry.rstrip("*"))
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._steps: list[dict[str, int]] = []
        self._found: list[tuple[int, int]] = []
        self._start = self._number(self._closed({(0, 1, "")}))

    def _number(self, state: frozenset) -> int:
        """The state's place in the tables of transitions and of entries complete there."""
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._steps.append({})
            self._found.append((self._reached(state, self._stem), self._reached(state, self._whole)))
        return self._numbers[state]

    def _closed(self, state: set[tuple[int, int, str]]) -> frozenset:
        """With all nodes reached by skipping one letter of an entry."""
        return frozenset(state | {(child, 0, "") for node, left, _ in state if left for child in self._children[node].values()})

    def _step(self, state: frozenset, c: str) -> frozenset:
        out = set()
        for node, left, due in state:
            if due:
                if c == due:
                    out.add((node, 0, ""))
                continue
            if c in self._children[node]:
                out.add((self._children[node][c], left, ""))
            if left:
                out.add((node, 0, ""))
                for skipped, child in self._children[node].items():
                    out.add((child, 0, ""))
                    if self._swaps and skipped != c and c in self._children[child]:
                        out.add((self._children[child][c], 0, skipped))
        return self._closed(out)

    @staticmethod
    def _reached(state: frozenset, ends: dict[int, int]) -> int:
        """2 if an entry is complete, 1 if it is complete but for one edit, else 0."""
        found = [2 if left else 1 for node, left, due in state if not due and node in ends and (left or ends[node] >= FUZZY_FROM)]
        return max(found, default=0)

    def match(self, word: str) -> int:
        """2: an entry; 1: one edit away from a long entry; 0: neither."""
        state, stem = self._start, 0
        for c in word:
            if (after := self._steps[state].get(c)) is None:
                after = self._steps[state][c] = self._number(self._step(self._states[state], c))
            state = after
            if not self._states[state]:
                return stem
            if found := self._found[state][0]:
                if found == 2:
                    return 2
                stem = 1
        return max(stem, self._found[state][1])


def quoted_words(text: str) -> np.ndarray:
    """Whether each word stands in a quotation, of any length, that is opened and closed.

    A mark in front of a word opens a quotation and one behind it closes it; any
    other does whichever is due. Lines within a quotation may begin with a
    further mark. Elsewhere an opening mark starts anew, so that a stray one
    before it does not make a quotation of what lies between.
    """
    lines = [line.split() for line in text.splitlines()]
    out = np.zeros(sum(map(len, lines)), bool)
    opened: dict[int, int] = {}
    at = 0
    for line in lines:
        for place, word in enumerate(line):
            for mark in QUOTES.finditer(word):
                kind = KINDS[mark[0]]
                before, after = (LETTER.search(w) is not None for w in (word[: mark.start()], word[mark.end() :]))
                if kind in opened and (before or not after):
                    out[opened.pop(kind) : at + 1] = True
                elif (after or not before) and not (kind in opened and place == 0):
                    opened[kind] = at
            at += 1
    return out


class Matcher:
    """Counts of lexicon matches in a text, by kind and context."""

    def __init__(self, entries: tuple[str, ...]) -> None:
        self._lexicon = Lexicon(entries, swaps=True)

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: direct, misspelled and quoted matches, most in a window, share of words."""
        texts = [t.lower() for t in texts]
        cut = [t.split() for t in texts]
        matched = {w: k for w in set().union(*cut) if (k := self._lexicon.match(w.strip(PUNCTUATION)))}
        out = np.zeros((len(texts), FEATURES))
        for row, text, words in zip(out, texts, cut):
            hits = [i for i, w in enumerate(words) if w in matched] if matched else []
            quoted = quoted_words(text) if hits and QUOTES.search(text) else np.zeros(len(words), bool)
            direct = []
            for i in hits:
                if quoted[i]:
                    row[2] += 1
                else:
                    row[2 - matched[words[i]]] += 1
                    direct.append(i)
            if direct:
                at = np.array(direct)
                row[3] = (np.searchsorted(at, at + WINDOW, "right") - np.arange(len(at))).max()
                row[4] = 100 * len(at) / len(words)
        return np.log1p(out)


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and word beginnings with the toxic and clean documents that hold them."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(PUNCTUATION) for w in (text or "").lower().split()}
            counts[toxic].update(w for w in words if len(w) >= STEMS[0])
            counts[toxic].update({w[:n] + "*" for w in words for n in STEMS if len(w) > n})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def learn_lexicon(labelled: DataFrame) -> tuple[str, ...]:
    """Entries that tell toxic documents from clean ones; ``labelled``: text, toxic."""
    rate = labelled.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return ()
    least = np.log(CHANCE) / np.log(rate)
    found = (
        labelled.mapInPandas(_terms, "term STRING, clean BIGINT, toxic BIGINT")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= least) & (F.col("clean") * 20 <= F.col("toxic")))
        .collect()
    )
    kept: set[str] = set()
    for row in sorted(found, key=lambda r: (len(r["term"].rstrip("*")), r["term"])):
        word = row["term"].rstrip("*")
        # A beginning already listed covers every longer entry, but only as it is
        # spelled: long words stay, to be found misspelled.
        whole = word == row["term"] and len(word) >= FUZZY_FROM
        if whole or not any(word[:n] + "*" in kept for n in STEMS if n <= len(word)):
            kept.add(row["term"])
    return tuple(sorted(kept))


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """Learn a scorer: a function from a text column to scores between 0 and 1.

    ``labels`` (doc_id, toxic) mark the rows of ``docs`` to learn from; at most
    10,000, chosen by a hash of their id, are used. Rows without a label are
    ignored. Only the text decides a score: empty and null texts get that of a
    text without matches. Without labels of both kinds nothing is known to be
    toxic, and every score is 0.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
    )
    # Copies would lend rare words of one text the weight of many.
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates())
    entries = learn_lexicon(labelled)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(entries)
        for batch in batches:
            rows = [r for group in in_groups(batch["text"]) for r in matcher.features(group)]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": rows})

    weights, intercept = np.zeros(FEATURES), -np.inf
    if entries:
        train = labelled.mapInPandas(features, "toxic INT, found ARRAY<DOUBLE>")
        train = materialize(train.select(F.col("toxic").alias("label"), array_to_vector("found").alias("features")))
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(train)
        weights, intercept = model.coefficients.toArray(), model.intercept

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(entries)
        for texts in batches:
            found = [matcher.features(group) @ weights + intercept for group in in_groups(texts)]
            yield pd.Series(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *found]))))

    return score


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of them, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
