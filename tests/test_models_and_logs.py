"""Scaling fits, run statistics and search-log analysis on small logs built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from lexiband.operators import runs as ru
from lexiband.operators import scaling as sc
from lexiband.operators import trials as tr
from lexiband.sources.tables import PARAM_NAMES, TUNING_PARAMS


def _obs(spark, rows):
    df = spark.createDataFrame(rows, "experiment_id string, size_mb int, executors int, seconds double")
    return sc.observations(df, "size_mb", "executors", "seconds")


def _design():
    return [(w, e) for w in (100, 200, 500) for e in (2, 4, 6)]


def test_noise_free_coefficients_are_recovered(spark):
    c, p, k = 0.9, 0.95, 40.0
    rows = []
    for w, e in _design():
        rows.append(("plain", w, e, c * (w * (1 - p) + w * p / e)))
        rows.append(("overhead", w, e, k + c * (w * (1 - p) + w * p / e)))
    obs = _obs(spark, rows)
    a = {r.experiment_id: r for r in sc.fit(obs, "amdahl").collect()}
    assert a["plain"].c == pytest.approx(c, rel=1e-9) and a["plain"].p == pytest.approx(p, rel=1e-9)
    assert a["plain"].k == 0.0
    o = {r.experiment_id: r for r in sc.fit(obs, "overhead").collect()}
    for name, kk in (("plain", 0.0), ("overhead", k)):
        assert o[name].c == pytest.approx(c, rel=1e-9)
        assert o[name].p == pytest.approx(p, rel=1e-9)
        assert o[name].k == pytest.approx(kk, abs=1e-6)
    mse = {r.experiment_id: r.mse for r in sc.mse(obs, sc.fit(obs, "overhead")).collect()}
    assert mse["overhead"] == pytest.approx(0.0, abs=1e-12)


def test_fit_matches_least_squares_with_noise(spark):
    rng = random.Random(7)
    rows = [("x", w, e, 30 + w * (0.05 + 0.8 / e) + rng.gauss(0, 3)) for w, e in _design() for _ in range(3)]
    obs = _obs(spark, rows)
    w = np.array([r[1] for r in rows], float)
    e = np.array([r[2] for r in rows], float)
    t = np.array([r[3] for r in rows], float)
    X = np.column_stack([np.ones_like(w), w, w / e])
    beta, *_ = np.linalg.lstsq(X, t, rcond=None)
    k, a, b = beta
    got = sc.fit(obs, "overhead").first()
    assert got.c == pytest.approx(a + b, rel=1e-8)
    assert got.p == pytest.approx(b / (a + b), rel=1e-8)
    assert got.k == pytest.approx(k, rel=1e-8)
    # standard errors from the covariance matrix of (k, a, b)
    resid = t - X @ beta
    s2 = resid @ resid / (len(t) - 3)
    cov = s2 * np.linalg.inv(X.T @ X)
    se_k = math.sqrt(cov[0, 0])
    se_c = math.sqrt(cov[1, 1] + cov[2, 2] + 2 * cov[1, 2])
    assert got.se_k == pytest.approx(se_k, rel=1e-6)
    assert got.se_c == pytest.approx(se_c, rel=1e-6)
    X2 = np.column_stack([w, w / e])
    beta2, *_ = np.linalg.lstsq(X2, t, rcond=None)
    got2 = sc.fit(obs, "amdahl").first()
    assert got2.c == pytest.approx(beta2.sum(), rel=1e-8)


def test_degenerate_fits_are_null(spark):
    rows = [("one_count", w, 4, 10.0 + w) for w in (100, 200, 500)]
    rows += [("single", 100, 2, 50.0)]
    obs = _obs(spark, rows)
    for model in sc.MODELS:
        fitted = {r.experiment_id: r for r in sc.fit(obs, model).collect()}
        for name in ("one_count", "single"):
            assert fitted[name].c is None and fitted[name].p is None
            # the plain model has no overhead term; the overhead model's k is a coefficient
            assert fitted[name].k == (0.0 if model == "amdahl" else None)
            assert fitted[name].se_c is None
        assert {r.experiment_id: r.mse for r in sc.mse(obs, sc.fit(obs, model)).collect()}["single"] is None
    assert sc.score(obs, sc.fit(obs, "overhead")).count() == 0
    assert sc.predict_grid(sc.fit(obs, "amdahl"), "amdahl").count() == 0


def test_grid_shape_and_ends(spark):
    rows = [("x", w, e, 30 + w * (0.05 + 0.8 / e)) for w, e in _design()]
    grid = sc.predict_grid(sc.fit(_obs(spark, rows), "overhead"), "overhead").collect()
    assert len(grid) == 100 * 50
    ends = {(g.size_index, g.worker_index): (g.size_mb, g.workers) for g in grid}
    assert ends[(0, 0)] == (1.0, 1.0)
    assert ends[(99, 49)] == pytest.approx((600.0, 8.0))


def _runs(spark, rows):
    schema = (
        "run_id bigint, experiment_id string, input_file string, size_mb int, executors int, rep int, "
        "started_at timestamp_ntz, seconds double, logged_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def test_run_statistics_with_copies_failures_and_extra_reps(spark):
    # a made-up run log with a copy, failures, a zero time and an extra repetition
    t0 = dt.datetime(2026, 1, 5, 9, 7, 3)
    rows = [
        (1, "e", "data-100MB.txt", 100, 2, 1, t0, 10.0, t0),
        (1, "e", "data-100MB.txt", 100, 2, 1, t0, 10.0, t0),  # re-delivered copy
        (2, "e", "data-100MB.txt", 100, 2, 2, t0 + dt.timedelta(seconds=5), 14.0, t0),
        (3, "e", "data-100MB.txt", 100, 2, 3, t0, None, t0),  # failed
        (4, "e", "data-100MB.txt", 100, 2, 7, t0, 99.0, t0),  # repetition beyond the sheet
        (5, "e", "data-100MB.txt", 100, 4, 1, t0, None, t0),
        (6, "e", "data-100MB.txt", 100, 4, 2, t0, 0.0, t0),
    ]
    runs = ru.distinct_runs(_runs(spark, rows))
    stats = {r.executors: r for r in ru.run_stats(runs).collect()}
    assert stats[2].n_runs == 3 and stats[2].mean_seconds == pytest.approx(41.0)
    assert stats[4].n_runs == 1 and stats[4].std_seconds is None
    wide = {r.executors: r for r in ru.pivot_run_times(runs).collect()}
    assert (wide[2].seconds_1, wide[2].seconds_2, wide[2].seconds_3, wide[2].seconds_5) == (10.0, 14.0, None, None)
    starts = {r.executors: r for r in ru.pivot_start_times(runs).collect()}
    assert starts[2].label == "data-100MB/2"
    assert starts[2].started_1 == "05/01/2026 09:07:03" and starts[2].started_3 == "05/01/2026 09:07:03"
    thr = {r.executors: r for r in ru.run_throughput(runs).collect()}
    assert thr[4].mb_per_second is None
    speed = {r.executors: r for r in ru.speedup_by_workers(runs).collect()}
    assert speed[2].speedup == 1.0 and speed[4].speedup is None and speed[4].base_executors == 2


def _trials(spark, rows):
    cols = ", ".join(f"{p} double" for p in PARAM_NAMES)
    return spark.createDataFrame(rows, f"log_path string, row_no int, {cols}, execution_time double")


def _log(path, seconds, lo, hi, tuned=None):
    rows = [(path, 1, *lo, seconds[0])]
    for i in range(6):
        vals = list(lo)
        vals[i] = hi[i]
        rows.append((path, i + 2, *vals, seconds[i + 1]))
    for trial, (vals, secs) in enumerate(tuned or [], start=8):
        rows.append((path, trial, *vals, secs))
    return rows


def test_screening_ranking_and_summary(spark):
    lo = [0.5, 250.0, 1.0, 2.0, 1.0, 1.0]
    hi = [1.0, 6000.0, 12.0, 40.0, 16.0, 30.0]
    # made-up timings: trials 5, 6 and 7 tie in size of effect, so declaration order decides
    secs = [100.0, 101.0, 103.0, 95.0, 110.0, 90.0, 110.0]
    rows = _log("n/experiments/1/dynamic.csv", secs, lo, hi)
    rows.append(rows[3])  # an exact repeat of a screening row
    tuned = [([None, None, 5.0, 20.0, None, 15.0], 80.0), ([None, None, 6.0, 21.0, None, 14.0], None)]
    rows += _log("n/experiments/2/dynamic.csv", secs, lo, hi, tuned)[7:]  # no baseline or screening
    trials = tr.distinct_trials(_trials(spark, rows))
    params = spark.createDataFrame(
        [(i + 1, p, lo[i], hi[i], True, "", "k") for i, p in enumerate(PARAM_NAMES)], TUNING_PARAMS
    )
    sens = {r.trial: r for r in tr.param_sensitivity(trials).collect()}
    assert set(sens) == {2, 3, 4, 5, 6, 7}
    assert sens[4].param == "initial_executors" and sens[4].direction == 1 and sens[4].delta_seconds == -5.0
    assert sens[5].direction == -1
    top = {r.param: (r.position, r.selected) for r in tr.top_parameters(tr.param_sensitivity(trials), params).collect()}
    assert top["default_parallelism"] == (1, True)
    assert top["batch_size"] == (2, True)
    assert top["scheduler_backlog_timeout"] == (3, True)
    assert top["executor_allocation_ratio"] == (6, False)
    missing = {r.experiment_id: r.missing_trials for r in tr.incomplete_logs(trials).collect()}
    assert missing == {"n/experiments/2": [1, 2, 3, 4, 5, 6, 7]}
    best = {r.experiment_id: (r.trial, r.seconds) for r in tr.best_trial(trials).collect()}
    assert best == {"n/experiments/1": (6, 90.0), "n/experiments/2": (8, 80.0)}


def test_next_step_matches_a_plain_replay(spark):
    lo, hi = 1.0, 21.0
    values = [5.0, 6.5, 6.0, 6.0, 9.0]
    secs = [100.0, 97.0, 99.5, 98.0, None]
    rows = [("n/experiments/3/dynamic.csv", 8 + i, None, None, None, v, None, None, s) for i, (v, s) in enumerate(zip(values, secs))]
    trace = tr.trial_trace(tr.distinct_trials(_trials(spark, rows)))
    params = spark.createDataFrame([(4, "default_parallelism", lo, hi, True, "", "k")], TUNING_PARAMS)
    got = {r.iteration: r.next_value for r in tr.next_search_step(trace, params).collect()}

    def inside(x):
        y = (x - lo) / (hi - lo)
        return lo + (hi - lo) * (math.log(y / (1 - y)) + 2) / 4

    expected = {}
    for i in range(2, len(values) + 1):
        u1, u0 = inside(values[i - 1]), inside(values[i - 2])
        if secs[i - 1] is None or secs[i - 2] is None or u1 == u0:
            expected[i] = None
            continue
        step = -(secs[i - 1] - secs[i - 2]) * (0.05 / i) / ((u1 - u0) / (hi - lo))
        u = u1 + step
        expected[i] = lo + (hi - lo) / (1 + math.exp(2 - 4 * (u - lo) / (hi - lo)))
    assert set(got) == set(expected)
    for i, v in expected.items():
        assert (got[i] is None and v is None) or got[i] == pytest.approx(v, rel=1e-12)
