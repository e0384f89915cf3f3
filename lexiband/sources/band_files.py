"""The job's plain-text band outputs: one line per band row, 'rank, term, category, frequency'.

Lines run popular rows first, then common, then rare, each block by ascending rank. The rows
are sorted with a distributed range sort, so part files written in task order concatenate to
the output in order; no single task ever holds the whole output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.session import has_partitions, shuffle_width


def write_band_lines(
    bands: DataFrame, path: str, by: Sequence[str] = (), mode: str = "overwrite", many: bool = False
) -> None:
    """Write band rows as text lines under ``path``, one folder per ``by`` value.

    ``mode`` defaults to replacing an earlier output, as a rerun of the job does. ``many`` says that
    there are many folders. Creating them takes longer than their few bytes suggest, so they are
    spread over the session's full shuffle width, which adaptive execution would narrow.
    """
    order = [*by, bd.band_position(F.col("category")), F.col("rank")]
    if many:
        ordered = bands.repartitionByRange(shuffle_width(bands.sparkSession), *order).sortWithinPartitions(*order)
    else:
        ordered = bands.orderBy(*order)
    lines = ordered.select(
        *by, bd.band_line(F.col("rank"), F.col("term"), F.col("category"), F.col("frequency")).alias("value")
    )
    writer = lines.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def read_band_lines(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Read band lines back: partition columns, value, and its parsed rank, term, category, frequency."""
    # Declared, so that a file named 001 keeps its name. Without rows there is no folder to read.
    schema = ", ".join(["value string", *(f"`{name}` string" for name in by)])
    if by and not has_partitions(spark, path, by[0]):
        raw = spark.createDataFrame([], schema)
    else:
        raw = spark.read.schema(schema).text(path)
    parts = F.split(F.col("value"), ", ", -1)
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(
        *extra,
        "value",
        parts[0].cast("bigint").alias("rank"),
        parts[1].alias("term"),
        parts[2].alias("category"),
        parts[3].cast("bigint").alias("frequency"),
    )
