"""The operators applied to whole tables, each with the settings used in production.

Each query takes a session and a folder of Parquet tables. Token ids are returned as checksums.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.llm.digests import ids_as_bytes, ids_crc32, sha256_each
from lexiband.llm.near_copies import group_near_copies
from lexiband.llm.neighbours import nearest
from lexiband.llm.packing import cut_documents, place_pieces
from lexiband.llm.language_model import score_texts
from lexiband.llm.merging import SLICE, decode_lists, encode_slice
from lexiband.llm.quality import learn_quality, score_quality
from lexiband.llm.repeats import remove_repeats
from lexiband.llm.simhash import group_by_fingerprint
from lexiband.llm.storage import read_documents, read_labels, stored, texts_of, training_part
from lexiband.llm.token_files import read_token_files, write_token_files
from lexiband.llm.words import by_slice
from lexiband.session import fresh_folder


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = cut_documents(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
    checked = pieces.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"))
    return place_pieces(stored(checked, "pieces"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to seekable files and describe what reads back."""
    path = fresh_folder(spark, "token_files")
    write_token_files(read_documents(spark, root), path, tokenizer_file("word_bpe_49k.json"))
    back = read_token_files(spark, path, as_bytes=True)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by speculative merging and decode it again, both in one pass."""
    path = tokenizer_file("word_bpe_49k.json")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = encode_slice(part, path).column(1)
        columns = [part.column(0), ids.value_lengths().cast(pa.int64()), sha256_each(ids_as_bytes(ids)), sha256_each(decode_lists(ids, path).cast(pa.binary()).to_pylist())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts_of(read_documents(spark, root)).mapInArrow(by_slice(work, limit=SLICE), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    kept = remove_repeats(read_documents(spark, root))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document, by pairs of words and a similarity of 0.8."""
    return group_near_copies(read_documents(spark, root), shingle=2)


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its group by at most 3 differing bits."""
    return group_by_fingerprint(read_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = read_documents(spark, root)
    part = training_part(F.col("doc_id"), 3)
    scored = score_quality(docs, learn_quality(docs, read_labels(spark, root).filter(part != 1)))
    score = F.col("quality_score")
    return scored.select("doc_id", (part == 1).alias("held_out"), score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document by a model of nine tenths of them."""
    return score_texts(read_documents(spark, root), training_part(F.col("doc_id"), 10) == 0)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
