"""The first few answers to each of many questions, by score and id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = np.iinfo(np.int64).min


def _first(asked: np.ndarray, found: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each question's first ``count`` answers: highest first, ties by smaller id."""
    order = np.lexsort((ids, ~found, asked))
    asked = asked[order]
    place = np.arange(len(asked)) - np.searchsorted(asked, asked)
    return order[place < count]


class Best:
    """The first answers to each of many questions, over any number of blocks."""

    def __init__(self, questions: int, count: int) -> None:
        self._count = count
        self._worst = np.full(questions, LOWEST)
        self._found = [np.zeros(0, np.int64)] * 3

    def add(self, asked: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        """``found`` holds a row of scores per question asked; LOWEST stands for no answer."""
        found = np.where(found >= self._worst[asked][:, None], found, LOWEST)
        if found.shape[1] > self._count:
            least = np.partition(found, -self._count, axis=1)[:, -self._count]
            found = np.where(found >= least[:, None], found, LOWEST)
        i, j = np.nonzero(found > LOWEST)
        if not len(i):
            return
        keep = _first(i, found[i, j], ids[j], self._count)
        new = asked[i[keep]], found[i[keep], j[keep]], ids[j[keep]]
        merged = [np.concatenate(x) for x in zip(self._found, new)]
        keep = _first(*merged, self._count)
        self._found = [x[keep] for x in merged]
        asked, starts, sizes = np.unique(self._found[0], return_index=True, return_counts=True)
        full = sizes == self._count
        self._worst[asked[full]] = self._found[1][starts[full] + self._count - 1]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("question", "score", "id"), self._found)))


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows (question, score, id) of each question, with their rank."""
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
