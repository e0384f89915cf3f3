"""Popular, common and rare bands of a ranked vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.functions import bands as bd
from lexiband.functions import text as tx
from lexiband.operators import counts as ct
from lexiband.operators import ranking as rk

BAND_COLUMNS = ("rank", "term", "category", "frequency")


def select_bands(
    ranked: DataFrame, categories: Sequence[str] = bd.BAND_ORDER, by: Sequence[str] = ()
) -> DataFrame:
    """One row per (term, band) for every band the term's rank falls in.

    ``ranked`` carries ``rank``, ``term``, ``frequency`` and ``n``. The three bands are
    independent inclusive filters, so a term can appear in several of them.
    """
    rank, n = F.col("rank"), F.col("n")
    if len(categories) == 1:
        (only,) = categories
        out = ranked.where(bd.in_band(only, rank, n)).withColumn("category", F.lit(only))
    else:
        out = ranked.select("*", F.explode(bd.band_categories(rank, n)).alias("category"))
        if tuple(categories) != bd.BAND_ORDER:
            out = out.where(F.col("category").isin(list(categories)))
    return out.select(*by, *BAND_COLUMNS)


def ranked_words(
    corpus: DataFrame, column: str = "line", profile: str | tx.Profile = "job", by: Sequence[str] = ()
) -> DataFrame:
    """Word counts with their exact rank and n."""
    prof = tx.profile(profile)
    return rk.rank_terms(ct.word_counts(corpus, column, prof, by), base=prof.base, by=by)


def ranked_letters(
    corpus: DataFrame, column: str = "line", profile: str | tx.Profile = "job", by: Sequence[str] = ()
) -> DataFrame:
    """Letter counts with their rank and n (at most 26 rows per group)."""
    prof = tx.profile(profile)
    return rk.rank_terms(ct.letter_counts(corpus, column, by), base=prof.base, by=by, bounded=True)


def word_bands(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    categories: Sequence[str] = bd.BAND_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """The popular, common and rare words of a corpus."""
    return select_bands(ranked_words(corpus, column, profile, by), categories, by)


def letter_bands(
    corpus: DataFrame,
    column: str = "line",
    profile: str | tx.Profile = "job",
    categories: Sequence[str] = bd.BAND_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """The popular, common and rare letters of a corpus (n is the number that occur)."""
    return select_bands(ranked_letters(corpus, column, profile, by), categories, by)


def unit_bands(
    corpus: DataFrame, column: str = "line", profile: str | tx.Profile = "job", by: Sequence[str] = ()
) -> DataFrame:
    """Word and letter bands together, tagged with ``unit``.

    One plan: the text is tokenized once, words and letters are counted in one table, and
    both vocabularies are ranked by one exact rank grouped by unit (each with its own n).
    """
    prof = tx.profile(profile)
    keys = (*by, "unit")
    ranked = rk.rank_terms(ct.unit_counts(corpus, column, prof, by), base=prof.base, by=keys)
    return select_bands(ranked, by=keys).select(*by, "unit", *BAND_COLUMNS)


def format_band_lines(bands: DataFrame) -> DataFrame:
    """Add ``value``, the job's output line for each band row."""
    return bands.withColumn(
        "value", bd.band_line(F.col("rank"), F.col("term"), F.col("category"), F.col("frequency"))
    )


def output_order(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: the 1-based line number of each band row in the job's output.

    Popular rows come first, then common, then rare, each block by ascending rank. The
    numbering is exact and distributed (range partitioned), like the ranking itself.
    """
    keyed = bands.withColumn("__band", bd.band_position(F.col("category")))
    return rk.exact_rank(
        keyed, [F.col("__band"), F.col("rank")], by=by, base=1, rank_col="position"
    ).drop("__band")
