"""Band bounds, band membership and the job's output line format, as column expressions.

For a vocabulary of ``n`` distinct terms the job keeps three bands of ranks:

* popular: ranks up to ``popular_hi = ceil(0.05 n)``
* common: ``common_lo = floor(0.475 n)`` to ``common_hi = ceil(0.525 n)``
* rare: from ``rare_lo = floor(0.95 n)`` to the end

All bounds are inclusive and the three filters are independent, so a small vocabulary can place
one term in several bands. The integer forms below equal the decimal ones exactly and avoid
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_ORDER = ("popular", "common", "rare")
THRESHOLD_COLUMNS = ("popular_hi", "common_lo", "common_hi", "rare_lo")


def _div(numerator: Column, divisor: int) -> Column:
    """Integer division (SQL ``div``) of a BIGINT column by a constant."""
    return F.call_function("div", numerator.cast("bigint"), F.lit(divisor).cast("bigint"))


def popular_hi(n: Column) -> Column:
    """ceil(0.05 n): the last rank of the popular band."""
    return _div(n + F.lit(19), 20)


def common_lo(n: Column) -> Column:
    """floor(0.475 n): the first rank of the common band."""
    return _div(n * F.lit(19), 40)


def common_hi(n: Column) -> Column:
    """ceil(0.525 n): the last rank of the common band."""
    return _div(n * F.lit(21) + F.lit(39), 40)


def rare_lo(n: Column) -> Column:
    """floor(0.95 n): the first rank of the rare band."""
    return _div(n * F.lit(19), 20)


def thresholds(n: Column) -> list[Column]:
    """The four bounds as named BIGINT columns."""
    return [
        popular_hi(n).alias("popular_hi"),
        common_lo(n).alias("common_lo"),
        common_hi(n).alias("common_hi"),
        rare_lo(n).alias("rare_lo"),
    ]


def band_categories(rank: Column, n: Column) -> Column:
    """Array of the bands a rank belongs to, in band order; empty for ranks in no band."""
    return F.array_compact(
        F.array(
            F.when(rank <= popular_hi(n), F.lit("popular")),
            F.when(rank.between(common_lo(n), common_hi(n)), F.lit("common")),
            F.when(rank >= rare_lo(n), F.lit("rare")),
        )
    )


def in_band(category: str, rank: Column, n: Column) -> Column:
    """Predicate for one band."""
    if category == "popular":
        return rank <= popular_hi(n)
    if category == "common":
        return rank.between(common_lo(n), common_hi(n))
    if category == "rare":
        return rank >= rare_lo(n)
    raise ValueError(f"unknown band {category!r}")


def band_position(category: Column) -> Column:
    """1, 2, 3 for popular, common, rare: the order of blocks in the job's output."""
    return (
        F.when(category == "popular", F.lit(1))
        .when(category == "common", F.lit(2))
        .when(category == "rare", F.lit(3))
    )


def band_line(rank: Column, term: Column, category: Column, frequency: Column) -> Column:
    """The job's output line: rank, term, category and frequency joined by ', '."""
    return F.concat_ws(", ", rank.cast("string"), term, category, frequency.cast("string"))
