"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and the folder of Parquet
tables, and returns a DataFrame. All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.llm.near_copies import group_near_copies
from lexiband.llm.packing import pack_documents
from lexiband.llm.quality import learn_quality, score_quality
from lexiband.llm.repeats import remove_repeats
from lexiband.llm.storage import read_documents, read_labels, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, finds more likely bad than good."""
    scored = score_quality(docs, learn_quality(docs, read_labels(spark, root)))
    return scored.filter("quality_score >= 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. One without an id stays."""
    copies = group_near_copies(docs).filter("doc_id is not null and not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document already has; documents without any stay as they are."""
    kept = remove_repeats(docs)
    text = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("text"))
    size = F.when(F.col("kept.n_removed") > 0, F.length("kept.text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("repeats", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
