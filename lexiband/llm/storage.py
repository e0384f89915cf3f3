"""Documents as the operators read them, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.session import fresh_folder


def texts_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text of documents; other columns never get in the way."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return it from there, so that nothing before it runs again."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """The ``labels`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def training_part(doc_id: Column, parts: int) -> Column:
    """A fixed part number for each document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
