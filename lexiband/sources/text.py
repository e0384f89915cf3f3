"""Text sources: files scanned as lines, or a text column of any table turned into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.functions import text as tx


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (or folders of them) as one row per line: (line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def lines_from(df: DataFrame, column: str) -> DataFrame:
    """A text column as one row per text line, as a file scan of the same text would give: (line).

    Values are split at CR LF, CR or LF; null values give no rows.
    """
    return df.where(F.col(column).isNotNull()).select(F.explode(tx.split_lines(F.col(column))).alias("line"))
