"""Approximate vocabulary statistics with stated error bounds.

Both are mergeable sketches built into Spark: each task ships a sketch of fixed size instead of its
distinct words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vocabulary_size(terms: DataFrame, column: str = "term", rsd: float = 0.01) -> DataFrame:
    """One row: ``n_estimate``, the approximate number of distinct terms (0 when empty)."""
    return terms.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("n_estimate"))


def frequent_terms(terms: DataFrame, support: float = 0.001, error: float = 0.0005, column: str = "term") -> DataFrame:
    """Approximate frequent terms: (term, est_frequency).

    With T occurrences in all, every term with at least ``support`` * T is reported and none below
    ``error`` * T, and counts are within ``error`` * T. The sketch tracks so many terms that its own
    error is a small part of the distance between the two bounds, and terms are cut off half-way.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    cut = (support + error) / 2
    tracked = math.ceil(8 / min(error, (support - error) / 2))
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(1 / cut) + 1), F.lit(tracked)).alias("top")
    found = terms.agg(top, F.count(column).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(cut) * F.col("total")).select(
        F.col("item").alias("term"), F.col("count").cast("bigint").alias("est_frequency")
    )
