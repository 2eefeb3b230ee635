"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, the rest is
sampled to balanced token shares, and what remains is packed into sequences.
Every stage is written to the shared folder and read back as the next one's
input, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.mixing import with_mixing
from shoplake.llm.near_dedup import near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.toxicity import THRESHOLD, toxicity_score
from shoplake.session import fresh_dir
from shoplake.sources.lake import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learned from ``labels``.

    Empty and null texts score like texts without matches and stay; repeated rows
    stay or go together.
    """
    score = toxicity_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score("text") < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id.

    Copies share at least 80 percent of their shingles, directly or over others.
    Texts without words are no copies of each other. Rows under one doc_id stay
    or go together; documents without an id stay.
    """
    dropped = near_duplicates(docs, percent=80).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of the documents with balanced sources, languages and topics.

    Texts without words always stay; repeated rows stay or go together.
    """
    return with_mixing(docs, "__mixing").where("__mixing.kept").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens; an empty text is one end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
