"""Text queries against their DuckDB statements, over the smallest test tables."""

from __future__ import annotations

import pytest

from conftest import assert_same
from lexiband.plans import text_queries as tq

WITH_SQL = [
    "read_lines",
    "normalize_lines",
    "tokenize_job",
    "tokenize_report",
    "valid_words",
    "extract_letters",
    "word_counts",
    "letter_counts",
    "vocabulary_size_words",
    "vocabulary_size_letters",
    "band_thresholds_words",
    "band_thresholds_letters",
    "rank_words",
    "rank_letters",
    "popular_words",
    "common_words",
    "rare_words",
    "popular_letters",
    "common_letters",
    "rare_letters",
    "word_bands",
    "letter_bands",
    "band_report",
    "corpus_summary",
    "format_band_lines",
    "letter_counts_per_file",
    "word_counts_per_file",
    "document_word_bands",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, duck, small_root, name):
    df = getattr(tq, name)(spark, small_root)
    assert_same(df, duck, getattr(tq, name.upper() + "_SQL"))


def test_sorted_counts_are_in_order(spark, small_root):
    rows = tq.sort_words_by_frequency(spark, small_root).collect()
    keys = [(-r.frequency, r.term) for r in rows]
    assert keys == sorted(keys)
    assert len({r.term for r in rows}) == len(rows)
    letters = tq.sort_letters_by_frequency(spark, small_root).collect()
    assert [(-r.frequency, r.term) for r in letters] == sorted((-r.frequency, r.term) for r in letters)


def test_rank_is_gap_free_and_matches_row_number(spark, small_root):
    ranked = tq.rank_words(spark, small_root).collect()
    ordered = sorted(ranked, key=lambda r: (-r.frequency, r.term))
    assert [r.rank for r in ordered] == list(range(len(ordered)))
    assert {r.n for r in ranked} == {len(ranked)}
