"""Possible misspellings: words one edit away from a popular one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_gaps(terms: DataFrame) -> DataFrame:
    """Each term as it is, and without each of its letters: rest, the letter and gap, its place."""
    cuts = F.transform(F.sequence(F.lit(1), F.length("term")), lambda at: F.struct(F.concat(F.substring("term", F.lit(1), at - 1), F.substring("term", at + 1, F.length("term"))).alias("rest"), F.substring("term", at, F.lit(1)).alias("letter"), at.alias("gap")))
    whole = F.array(F.struct(F.col("term").alias("rest"), F.lit(None).cast("string").alias("letter"), F.lit(None).cast("int").alias("gap")))
    return terms.select("*", F.explode(F.concat(whole, cuts)).alias("cut")).select(*terms.columns, "cut.*")


def suggestions(ranked: DataFrame) -> DataFrame:
    """For each word outside the popular band the most popular word that is one edit away.

    ``ranked`` has term, rank, frequency and popular (whether the word is in that band). An edit inserts,
    deletes or replaces a letter, or swaps two neighbours. Words one edit apart are equal once each has
    lost at most one letter, at the same place or, if it is the same letter, the next one. So they meet by that rest, and a word
    is compared with few others. Returns term, frequency, suggestion and suggestion_frequency.
    """
    popular = with_gaps(ranked.filter("popular").select("term", "rank", "frequency"))
    good = popular.select("rest", F.col("letter").alias("good_letter"), F.col("gap").alias("good_gap"), "rank", F.col("term").alias("suggestion"), F.col("frequency").alias("suggestion_frequency"))
    others = with_gaps(ranked.filter("not popular").select("term", "frequency"))
    swapped = (F.abs(F.col("gap") - F.col("good_gap")) == 1) & (F.col("letter") == F.col("good_letter"))
    one_edit = F.col("gap").isNull() | F.col("good_gap").isNull() | (F.col("gap") == F.col("good_gap")) | swapped
    best = others.join(good, "rest").filter(one_edit).groupBy("term", "frequency").agg(F.min(F.struct("rank", "suggestion", "suggestion_frequency")).alias("best"))
    return best.select("term", "frequency", "best.suggestion", "best.suggestion_frequency")
