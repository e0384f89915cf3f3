"""Approximate operators against exact answers computed here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lexiband.operators import approx as ap
from lexiband.operators import counts as ct
from lexiband.operators import runs as ru
from lexiband.plans import run_queries as rq
from lexiband.plans import text_queries as tq
from lexiband.sources.tables import read_table


def test_vocabulary_estimate_within_five_percent(spark, small_root):
    n = ct.word_counts(read_table(spark, small_root, "corpus_lines")).count()
    est = tq.approx_vocabulary_size(spark, small_root).first().n_estimate
    assert abs(est - n) <= 0.05 * n


def test_vocabulary_estimate_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], "term string")
    assert ap.approx_vocabulary_size(empty).first().n_estimate == 0


def _check_frequent(exact: dict, total: int, got: dict, support: float, error: float):
    for term, freq in exact.items():
        if freq >= support * total:
            assert term in got, term
    for term, est in got.items():
        assert exact[term] >= error * total
        assert abs(est - exact[term]) <= error * total


def test_popular_words_bounds_on_the_corpus(spark, small_root):
    counts = {r.term: r.frequency for r in tq.word_counts(spark, small_root).collect()}
    total = sum(counts.values())
    got = {r.term: r.est_frequency for r in tq.approx_popular_words(spark, small_root).collect()}
    _check_frequent(counts, total, got, 0.001, 0.0005)


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_popular_terms_bounds_when_spread_thin(spark, parts):
    # a skewed stream of made-up terms split over many partitions
    rows = [(f"t{int(1000 / (i % 97 + 1))}",) for i in range(20000)] + [("hot",)] * 5000
    df = spark.createDataFrame(rows, "term string").repartition(parts)
    exact = {}
    for (t,) in rows:
        exact[t] = exact.get(t, 0) + 1
    got = {r.term: r.est_frequency for r in ap.frequent_terms(df, support=0.01, error=0.005).collect()}
    _check_frequent(exact, len(rows), got, 0.01, 0.005)


def test_run_time_quantiles_within_rank_tolerance(spark, small_root):
    runs = ru.distinct_runs(read_table(spark, small_root, "run_log")).where(F.col("seconds").isNotNull())
    groups = {}
    for r in runs.select("size_mb", "executors", "seconds").collect():
        groups.setdefault((r.size_mb, r.executors), []).append(r.seconds)
    got = rq.approx_run_time_quantiles(spark, small_root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.size_mb, r.executors)])
        n = len(values)
        assert r.n_runs == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * n)
            ok = [values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)]
            assert v in ok
