"""Word and letter frequencies of a corpus, overall or per group (such as per file).

A corpus is any DataFrame with a text column; every non-null value is split into lines,
each line is normalized and tokenized. Words are tokens made only of a-z. Letters are the
a-z characters of every token, words or not.

Counting is a hash aggregation with a map-side partial step, so a hot key costs one row per
map partition in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.functions import text as tx


def words(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per word occurrence: (by..., term)."""
    prof = tx.profile(profile)
    lowered = corpus.where(F.col(column).isNotNull()).select(
        *by, F.lower(F.col(column)).alias("__value")
    )
    lines = lowered.select(*by, F.explode(tx.split_lines(F.col("__value"))).alias("__line"))
    pieces = lines.select(
        *by, F.explode(tx.raw_pieces(tx.strip(F.col("__line")), prof)).alias("term")
    )
    # The word pattern needs at least one letter, so empty pieces fall out here too.
    return pieces.where(tx.is_word(F.col("term")))


def word_counts(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    by: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of each distinct word: (by..., term, frequency BIGINT)."""
    return (
        words(corpus, column, profile, by)
        .groupBy(*by, "term")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def letter_counts(corpus: DataFrame, column: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each letter a-z that occurs: (by..., term, frequency BIGINT).

    Each value is reduced to its a-z characters and exploded into letters inside the scan's
    code-generated stage; the map-side partial count keeps at most 26 rows per group and task,
    so the shuffle is tiny however large the text.
    """
    letters = corpus.where(F.col(column).isNotNull()).select(
        *by, F.explode(tx.letter_array(tx.letters_only(F.lower(F.col(column))))).alias("term")
    )
    return letters.where(F.col("term") != "").groupBy(*by, "term").agg(F.count(F.lit(1)).alias("frequency"))


def unit_counts(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    by: Sequence[str] = (),
) -> DataFrame:
    """Word and letter counts in one table: (by..., unit, term, frequency), unit 'word' or 'letter'.

    The text is tokenized once. A token that is no word is broken into its letters right away, so
    the first aggregation shuffles words and at most 26 letters per group, never numbers, addresses
    or other rejected tokens. The counted words then add their own letters in a second, small one.
    """
    prof = tx.profile(profile)
    lowered = corpus.where(F.col(column).isNotNull()).select(*by, F.lower(F.col(column)).alias("__value"))
    lines = lowered.select(*by, F.explode(tx.split_lines(F.col("__value"))).alias("__line"))
    pieces = lines.select(*by, F.explode(tx.raw_pieces(tx.strip(F.col("__line")), prof)).alias("token"))
    letters = tx.letter_array(tx.letters_only(F.col("token")))
    parts = pieces.select(
        *by,
        tx.is_word(F.col("token")).alias("word"),
        F.explode(F.when(tx.is_word(F.col("token")), F.array("token")).otherwise(letters)).alias("token"),
    )
    counted = parts.where(F.col("token") != "").groupBy(*by, "word", "token").agg(F.count(F.lit(1)).alias("frequency"))
    items = F.concat(F.array(F.when(F.col("word"), F.col("token"))), letters)
    exploded = counted.select(*by, "frequency", F.posexplode(items).alias("__pos", "term"))
    tagged = exploded.where(F.col("term").isNotNull() & (F.col("term") != "")).select(
        *by,
        F.when(F.col("__pos") == 0, F.lit("word")).otherwise(F.lit("letter")).alias("unit"),
        "term",
        "frequency",
    )
    return tagged.groupBy(*by, "unit", "term").agg(F.sum("frequency").cast("bigint").alias("frequency"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: ``n``, the number of distinct terms (0 when there are none)."""
    return counts.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def band_thresholds(counts: DataFrame) -> DataFrame:
    """One row: ``n`` and the four band bounds (all zero for an empty vocabulary)."""
    return vocabulary_size(counts).select("n", *bd.thresholds(F.col("n")))


def corpus_summary(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    by: Sequence[str] = (),
) -> DataFrame:
    """Totals, vocabulary sizes and band bounds, one row per unit ('word', 'letter') and group.

    Without ``by`` there are always exactly two rows. With ``by``, every group present in the
    corpus gets both rows, with zeros where it has no words or letters.
    """
    both = unit_counts(corpus, column, profile, by).groupBy(*by, "unit").agg(
        F.sum("frequency").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
    if by:
        groups = corpus.select(*by).distinct()
        units = F.explode(F.array(F.lit("word"), F.lit("letter"))).alias("unit")
        frame = groups.select(*by, units)
        both = frame.join(both, [*by, "unit"], "left")
    else:
        frame = corpus.sparkSession.createDataFrame([("word",), ("letter",)], "unit string")
        # Two fixed rows; the aggregate side is at most two rows as well.
        both = frame.join(F.broadcast(both), "unit", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return both.select(*by, "unit", total.alias("total"), n.alias("n"), *bd.thresholds(n))
