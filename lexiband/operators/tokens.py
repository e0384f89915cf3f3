"""Line-level text operators: split stored values into lines, normalize, tokenize, keep words,
and count letters per stored value. Each keeps the caller's key columns so results can be
traced back to their source rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions import text as tx


def read_lines(df: DataFrame, column: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per text line of each non-null value, as a text-file scan would give.

    ``piece`` is the 1-based index of the line within its stored value; a value with k breaks
    gives k + 1 lines, empty ones included. The text is not otherwise changed.
    """
    return df.where(F.col(column).isNotNull()).select(
        *keep,
        F.posexplode(tx.split_lines(F.col(column))).alias("pos", "line"),
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("piece"), "line")


def normalize_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lower-case each line and strip U+0000-U+0020 from both ends; other spaces stay."""
    return lines.withColumn(column, tx.normalize(F.col(column)))


def tokenize(
    lines: DataFrame,
    profile: str | tx.Profile = "job",
    column: str = "line",
    keep: Sequence[str] = ("line_id", "piece"),
) -> DataFrame:
    """One row per non-empty token of each normalized line, with its 1-based ``position``."""
    prof = tx.profile(profile)
    return lines.select(
        *keep,
        F.posexplode(tx.split_tokens(F.col(column), prof)).alias("pos", "token"),
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "token")


def valid_words(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Keep tokens made only of a-z; others are dropped whole, not cleaned."""
    return tokens.where(tx.is_word(F.col(column)))


def letters_per_value(df: DataFrame, column: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Count the letters a-z of each stored value, one row per (keys, letter) that occurs.

    Since no delimiter is a letter, the letters of all tokens are the a-z characters of the
    lower-cased value. The 26 counts are computed side by side and unpivoted, so no row is
    produced per character.
    """
    letters = df.where(F.col(column).isNotNull()).select(
        *keep, tx.letters_only(F.lower(F.col(column))).alias("__letters")
    )
    wide = letters.select(
        *keep, *[tx.letter_occurrences(F.col("__letters"), ch).alias(ch) for ch in tx.ALPHABET]
    )
    return (
        wide.unpivot(list(keep), list(tx.ALPHABET), "letter", "frequency")
        .where(F.col("frequency") > 0)
    )
