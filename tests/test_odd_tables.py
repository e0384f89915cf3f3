"""A cross-section of queries on the odd tables (nulls, repeated rows and keys) against SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import TABLES, assert_same, data_root
from test_log_queries import assert_close
from lexiband.plans import run_queries as rq
from lexiband.plans import sheet_queries as sq
from lexiband.plans import text_jobs as tj
from lexiband.plans import text_queries as tq
from lexiband.plans import trial_queries as trq


@pytest.fixture(scope="module")
def odd_root() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd_root, name)}.parquet')")
    return con


@pytest.mark.parametrize(
    "module,name",
    [
        (tq, "word_bands"),
        (tq, "letter_bands"),
        (tq, "band_report"),
        (tq, "tokenize_job"),
        (tq, "corpus_summary_per_file"),
        (tj, "text_band_job_per_file"),
    ],
)
def test_text_queries_on_odd_rows(spark, odd_root, odd_duck, module, name):
    assert_same(getattr(module, name)(spark, odd_root), odd_duck, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "module,name",
    [
        (rq, "run_stats"),
        (rq, "pivot_start_times"),
        (rq, "speedup_by_workers"),
        (rq, "fit_std_errors_overhead"),
        (rq, "fit_model_comparison"),
        (sq, "read_measurements"),
        (sq, "scaling_fit_job"),
        (trq, "top_parameters"),
        (trq, "next_search_step"),
        (trq, "tuning_log_analysis_job"),
    ],
)
def test_log_queries_on_odd_rows(spark, odd_root, odd_duck, module, name):
    assert_close(getattr(module, name)(spark, odd_root), odd_duck, getattr(module, name.upper() + "_SQL"))
