"""Run-log and tuning-log queries against their DuckDB statements, over the smallest tables."""

from __future__ import annotations

import math

import pytest

from lexiband.plans import run_queries as rq
from lexiband.plans import trial_queries as trq

RUN_QUERIES = [
    "run_stats",
    "pivot_run_times",
    "pivot_start_times",
    "run_throughput",
    "speedup_by_workers",
    "fit_amdahl",
    "fit_amdahl_overhead",
    "fit_std_errors_amdahl",
    "fit_std_errors_overhead",
    "fit_mse_amdahl",
    "fit_mse_overhead",
    "predict_runs",
    "predict_grid",
    "fit_model_comparison",
]
TRIAL_QUERIES = [
    "read_trials",
    "param_sensitivity",
    "top_parameters",
    "trial_trace",
    "trial_deltas",
    "next_search_step",
    "best_trial_per_log",
    "trial_running_best",
    "search_gain_over_baseline",
    "tuning_log_analysis_job",
    "incomplete_search_logs",
]


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not (math.isnan(x) and math.isnan(y)) and not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_close(df, con, sql):
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    expected = sorted(con.execute(sql).fetchall(), key=_key)
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", RUN_QUERIES)
def test_run_query_matches_sql(spark, duck, small_root, name):
    duck.execute("SET TimeZone='UTC'")
    assert_close(getattr(rq, name)(spark, small_root), duck, getattr(rq, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", TRIAL_QUERIES)
def test_trial_query_matches_sql(spark, duck, small_root, name):
    assert_close(getattr(trq, name)(spark, small_root), duck, getattr(trq, name.upper() + "_SQL"))
