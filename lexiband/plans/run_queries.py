"""Queries over the run log: per-cell statistics, sheets, throughput, speed-up and scaling fits.

Every query counts each run_id once (re-delivered copies are exact) and leaves failed runs
(null seconds) out of timing statistics. The ``*_SQL`` constants state the same results in
DuckDB SQL over a ``run_log`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators import runs as ru
from lexiband.operators import scaling as sc
from lexiband.sources.tables import read_table


def runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log with each run_id once."""
    return ru.distinct_runs(read_table(spark, root, "run_log"))


def run_observations(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs as fit observations, keeping the run's identity."""
    return sc.observations(
        runs(spark, root), "size_mb", "executors", "seconds", keep=("run_id", "size_mb", "executors", "seconds")
    )


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs, mean and sample standard deviation of time per cell."""
    return ru.run_stats(runs(spark, root))


def pivot_run_times(spark: SparkSession, root: str) -> DataFrame:
    """One row per cell with the time of each repetition 1-5."""
    return ru.pivot_run_times(runs(spark, root))


def pivot_start_times(spark: SparkSession, root: str) -> DataFrame:
    """One row per cell with a label and each repetition's formatted start time."""
    return ru.pivot_start_times(runs(spark, root))


def run_throughput(spark: SparkSession, root: str) -> DataFrame:
    """MB per second of mean run time per cell."""
    return ru.run_throughput(runs(spark, root))


def speedup_by_workers(spark: SparkSession, root: str) -> DataFrame:
    """Speed-up and efficiency of each executor count against the fewest measured."""
    return ru.speedup_by_workers(runs(spark, root))


def approx_run_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile time per size and executor count."""
    return ru.approx_run_time_quantiles(runs(spark, root))


def _fit(spark: SparkSession, root: str, model: str) -> DataFrame:
    return sc.fit(run_observations(spark, root), model)


def fit_amdahl(spark: SparkSession, root: str) -> DataFrame:
    """Amdahl's law fitted per experiment: n_obs, c, p and k = 0."""
    return _fit(spark, root, "amdahl").select("experiment_id", "n_obs", "c", "p", "k")


def fit_amdahl_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Amdahl's law with a fixed overhead k fitted per experiment."""
    return _fit(spark, root, "overhead").select("experiment_id", "n_obs", "c", "p", "k")


def fit_std_errors_amdahl(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors of the Amdahl fit's coefficients."""
    return _fit(spark, root, "amdahl").select("experiment_id", "se_c", "se_p", "se_k")


def fit_std_errors_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors of the overhead model's coefficients."""
    return _fit(spark, root, "overhead").select("experiment_id", "se_c", "se_p", "se_k")


def fit_mse_amdahl(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared residual of the Amdahl fit."""
    obs = run_observations(spark, root)
    return sc.mse(obs, sc.fit(obs, "amdahl"))


def fit_mse_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared residual of the overhead model."""
    obs = run_observations(spark, root)
    return sc.mse(obs, sc.fit(obs, "overhead"))


def predict_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every successful run scored with its experiment's overhead model."""
    obs = run_observations(spark, root)
    scored = sc.score(obs, sc.fit(obs, "overhead"))
    return scored.select("run_id", "experiment_id", "size_mb", "executors", "seconds", "predicted", "residual")


def predict_grid(spark: SparkSession, root: str) -> DataFrame:
    """Both fitted models of every experiment on the regular prediction grid."""
    obs = run_observations(spark, root)
    return sc.predict_grid(sc.fit(obs, "amdahl"), "amdahl").unionByName(
        sc.predict_grid(sc.fit(obs, "overhead"), "overhead")
    )


def fit_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Residual variance of both models and the better one, per experiment."""
    obs = run_observations(spark, root)
    return sc.compare(obs, sc.fit(obs, "amdahl"), sc.fit(obs, "overhead"))


def scaling_model_validation(spark: SparkSession, root: str) -> DataFrame:
    """How well both models predict an input size that they were not fitted on."""
    return sc.validate(run_observations(spark, root))


def robust_scaling_fit(spark: SparkSession, root: str) -> DataFrame:
    """Both models fitted so that single runs far off hardly change them."""
    obs = run_observations(spark, root)
    fitted = [sc.robust_fit(obs, model).withColumn("model", F.lit(model)) for model in sc.MODELS]
    return fitted[0].union(fitted[1]).select("experiment_id", "model", "n_obs", "c", "p", "k")


def runs_to_repeat(spark: SparkSession, root: str) -> DataFrame:
    """The runs that interrupted or partly failed experiments still need."""
    return ru.runs_to_repeat(runs(spark, root))


def run_time_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's mean time against the node's previous measurement of the same cell."""
    return ru.run_time_changes(runs(spark, root))


# =========================================================================== DuckDB statements
# A view named run_log must be registered first.

_RUNS = """
runs AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
"""

RUN_STATS_SQL = "WITH " + _RUNS + """
SELECT experiment_id, size_mb, executors, count(seconds) AS n_runs,
       avg(seconds) AS mean_seconds, stddev_samp(seconds) AS std_seconds
FROM runs GROUP BY ALL
"""

PIVOT_RUN_TIMES_SQL = "WITH " + _RUNS + """
SELECT experiment_id, size_mb, executors,
       max(seconds) FILTER (WHERE rep = 1) AS seconds_1, max(seconds) FILTER (WHERE rep = 2) AS seconds_2,
       max(seconds) FILTER (WHERE rep = 3) AS seconds_3, max(seconds) FILTER (WHERE rep = 4) AS seconds_4,
       max(seconds) FILTER (WHERE rep = 5) AS seconds_5
FROM runs GROUP BY ALL
"""

PIVOT_START_TIMES_SQL = "WITH " + _RUNS + """
SELECT experiment_id, size_mb, executors, printf('data-%dMB/%d', size_mb, executors) AS label,
       strftime(min(started_at) FILTER (WHERE rep = 1), '%d/%m/%Y %H:%M:%S') AS started_1,
       strftime(min(started_at) FILTER (WHERE rep = 2), '%d/%m/%Y %H:%M:%S') AS started_2,
       strftime(min(started_at) FILTER (WHERE rep = 3), '%d/%m/%Y %H:%M:%S') AS started_3,
       strftime(min(started_at) FILTER (WHERE rep = 4), '%d/%m/%Y %H:%M:%S') AS started_4,
       strftime(min(started_at) FILTER (WHERE rep = 5), '%d/%m/%Y %H:%M:%S') AS started_5
FROM runs GROUP BY experiment_id, size_mb, executors
"""

RUN_THROUGHPUT_SQL = "WITH " + _RUNS + """
, cells AS (SELECT experiment_id, size_mb, executors, avg(seconds) AS mean_seconds FROM runs GROUP BY ALL)
SELECT experiment_id, size_mb, executors, mean_seconds,
       CASE WHEN mean_seconds <> 0 THEN size_mb / mean_seconds END AS mb_per_second
FROM cells WHERE mean_seconds IS NOT NULL
"""

SPEEDUP_BY_WORKERS_SQL = "WITH " + _RUNS + """
, cells AS (
  SELECT experiment_id, size_mb, executors, avg(seconds) AS m FROM runs GROUP BY ALL HAVING avg(seconds) IS NOT NULL),
base AS (
  SELECT experiment_id, size_mb, min(executors) AS base_executors, arg_min(m, executors) AS base_m
  FROM cells GROUP BY ALL)
SELECT c.experiment_id, c.size_mb, c.executors, b.base_executors,
       CASE WHEN m <> 0 THEN base_m / m END AS speedup,
       CASE WHEN m <> 0 THEN base_m / m * b.base_executors / c.executors END AS efficiency
FROM cells c JOIN base b USING (experiment_id, size_mb)
"""

_OBS = "WITH " + _RUNS + """
, obs AS (
  SELECT run_id, experiment_id, size_mb, executors, seconds,
         CAST(size_mb AS DOUBLE) AS w, CAST(executors AS DOUBLE) AS e,
         CAST(size_mb AS DOUBLE) / executors AS z, seconds AS t
  FROM runs WHERE seconds IS NOT NULL)
"""

# Amdahl's law through the origin: normal equations over raw sums.
_AMDAHL = """
, m AS (
  SELECT experiment_id, count(*) AS N, sum(w*w) AS Sww, sum(z*z) AS Szz, sum(w*z) AS Swz,
         sum(w*t) AS Swt, sum(z*t) AS Szt, sum(t*t) AS Stt, avg(w) AS mw, avg(z) AS mz, avg(t) AS mt
  FROM obs GROUP BY 1),
s AS (
  SELECT *, Sww*Szz - Swz*Swz AS D FROM m),
ab AS (
  SELECT *, CASE WHEN D > 1e-12*Sww*Szz THEN (Szz*Swt - Swz*Szt) / D END AS a,
            CASE WHEN D > 1e-12*Sww*Szz THEN (Sww*Szt - Swz*Swt) / D END AS b FROM s),
fitted AS (
  SELECT *, CASE WHEN a + b <> 0 THEN a + b END AS c, CASE WHEN a + b <> 0 THEN b / (a + b) END AS p,
         0.0 AS k, 2 AS params FROM ab)
"""

# Amdahl's law with an intercept: the same equations over sums about the means.
_OVERHEAD = """
, m AS (
  SELECT experiment_id, count(*) AS N, count(*)*covar_pop(w, w) AS Sww, count(*)*covar_pop(z, z) AS Szz,
         count(*)*covar_pop(w, z) AS Swz, count(*)*covar_pop(w, t) AS Swt, count(*)*covar_pop(z, t) AS Szt,
         count(*)*covar_pop(t, t) AS Stt, avg(w) AS mw, avg(z) AS mz, avg(t) AS mt
  FROM obs GROUP BY 1),
s AS (
  SELECT *, Sww*Szz - Swz*Swz AS D FROM m),
ab AS (
  SELECT *, CASE WHEN D > 1e-12*Sww*Szz THEN (Szz*Swt - Swz*Szt) / D END AS a,
            CASE WHEN D > 1e-12*Sww*Szz THEN (Sww*Szt - Swz*Swt) / D END AS b FROM s),
fitted AS (
  SELECT *, CASE WHEN a + b <> 0 THEN a + b END AS c, CASE WHEN a + b <> 0 THEN b / (a + b) END AS p,
         CASE WHEN a + b <> 0 THEN mt - a*mw - b*mz END AS k, 3 AS params FROM ab)
"""

_ERRORS_CTE = """
, v AS (
  SELECT *, greatest(Stt - a*Swt - b*Szt, 0) / (N - params) AS s2 FROM fitted WHERE N > params AND c IS NOT NULL),
cov AS (
  SELECT *, s2*Szz/D AS Va, s2*Sww/D AS Vb, -s2*Swz/D AS Vab FROM v)
"""

_ERRORS_SELECT = """
SELECT f.experiment_id,
       CASE WHEN cov.s2 IS NOT NULL THEN sqrt(greatest(Va + Vb + 2*Vab, 0)) END AS se_c,
       CASE WHEN cov.s2 IS NOT NULL THEN
         sqrt(greatest(cov.b*cov.b*Va + cov.a*cov.a*Vb - 2*cov.a*cov.b*Vab, 0)) / (cov.c*cov.c) END AS se_p,
       CASE WHEN cov.s2 IS NOT NULL THEN {se_k} END AS se_k
FROM fitted f LEFT JOIN cov USING (experiment_id)
"""

_SE_K_OVERHEAD = "sqrt(greatest(s2/cov.N + cov.mw*cov.mw*Va + cov.mz*cov.mz*Vb + 2*cov.mw*cov.mz*Vab, 0))"
_SE_K_AMDAHL = "CAST(NULL AS DOUBLE)"

_MSE = """
SELECT f.experiment_id, sum((o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e)))^2) / count(*) AS mse
FROM obs o JOIN fitted f USING (experiment_id) GROUP BY 1
"""

FIT_AMDAHL_SQL = _OBS + _AMDAHL + "SELECT experiment_id, N AS n_obs, c, p, k FROM fitted"
FIT_AMDAHL_OVERHEAD_SQL = _OBS + _OVERHEAD + "SELECT experiment_id, N AS n_obs, c, p, k FROM fitted"
FIT_STD_ERRORS_AMDAHL_SQL = _OBS + _AMDAHL + _ERRORS_CTE + _ERRORS_SELECT.format(se_k=_SE_K_AMDAHL)
FIT_STD_ERRORS_OVERHEAD_SQL = _OBS + _OVERHEAD + _ERRORS_CTE + _ERRORS_SELECT.format(se_k=_SE_K_OVERHEAD)
FIT_MSE_AMDAHL_SQL = _OBS + _AMDAHL + _MSE
FIT_MSE_OVERHEAD_SQL = _OBS + _OVERHEAD + _MSE

PREDICT_RUNS_SQL = _OBS + _OVERHEAD + """
SELECT o.run_id, o.experiment_id, o.size_mb, o.executors, o.seconds,
       f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e) AS predicted,
       o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e)) AS residual
FROM obs o JOIN fitted f USING (experiment_id) WHERE f.c IS NOT NULL
"""

_GRID = """
SELECT experiment_id, '{model}' AS model, CAST(i AS INTEGER) AS size_index, CAST(j AS INTEGER) AS worker_index,
       1 + i*599.0/99 AS size_mb, 1 + j*({hi} - 1.0)/49 AS workers,
       k + c*((1 + i*599.0/99)*(1 - p) + (1 + i*599.0/99)*p/(1 + j*({hi} - 1.0)/49)) AS predicted
FROM fitted, range(100) r(i), range(50) s(j) WHERE c IS NOT NULL
"""

PREDICT_GRID_SQL = (
    "SELECT * FROM (" + _OBS + _AMDAHL + _GRID.format(model="amdahl", hi=10) + ") UNION ALL SELECT * FROM ("
    + _OBS + _OVERHEAD + _GRID.format(model="overhead", hi=8) + ")"
)

FIT_MODEL_COMPARISON_SQL = (
    "WITH a AS (" + _OBS + _AMDAHL
    + "SELECT f.experiment_id, count(*) AS N, CASE WHEN count(*) > 2 THEN sum((o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e)))^2) / (count(*) - 2) END AS s2 "
    "FROM obs o JOIN fitted f USING (experiment_id) GROUP BY 1), "
    "b AS (" + _OBS + _OVERHEAD
    + "SELECT f.experiment_id, CASE WHEN count(*) > 3 THEN sum((o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e)))^2) / (count(*) - 3) END AS s2 "
    "FROM obs o JOIN fitted f USING (experiment_id) GROUP BY 1) "
    "SELECT a.experiment_id, a.s2 AS s2_amdahl, b.s2 AS s2_overhead, "
    "CASE WHEN b.s2 < a.s2 THEN 'overhead' ELSE 'amdahl' END AS better "
    "FROM a JOIN b USING (experiment_id) WHERE a.N >= 4 AND a.s2 IS NOT NULL AND b.s2 IS NOT NULL"
)

# Every fold is fitted by itself, as an experiment made of the runs of all sizes but one.
_FOLDS = _OBS.replace("obs AS (", "every AS (", 1) + """
, obs AS (
  SELECT {'id': e.experiment_id, 'held': h.size_mb} AS experiment_id, e.* EXCLUDE (experiment_id)
  FROM every e JOIN (SELECT DISTINCT experiment_id, size_mb FROM every) h ON e.experiment_id = h.experiment_id AND e.size_mb <> h.size_mb)
"""

_HELD_OUT = """
SELECT o.experiment_id, o.size_mb, '{model}' AS model, count(*) AS n_runs,
       avg((o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e)))^2) AS mse, avg(o.t - (f.k + f.c*(o.w*(1 - f.p) + o.w*f.p/o.e))) AS bias
FROM every o JOIN fitted f ON f.experiment_id.id = o.experiment_id AND f.experiment_id.held = o.size_mb GROUP BY 1, 2
"""

SCALING_MODEL_VALIDATION_SQL = (
    "SELECT * FROM (" + _FOLDS + _AMDAHL + _HELD_OUT.format(model="amdahl") + ") UNION ALL SELECT * FROM ("
    + _FOLDS + _OVERHEAD + _HELD_OUT.format(model="overhead") + ")"
)

RUNS_TO_REPEAT_SQL = "WITH " + _RUNS + """
, plan AS (
  SELECT * FROM (SELECT DISTINCT experiment_id, size_mb FROM runs) JOIN (SELECT DISTINCT experiment_id, executors FROM runs) USING (experiment_id)
  JOIN (SELECT DISTINCT experiment_id, rep FROM runs) USING (experiment_id))
SELECT p.*, CASE WHEN count(r.run_id) > 0 THEN 'failed' ELSE 'missing' END AS state
FROM plan p LEFT JOIN runs r USING (experiment_id, size_mb, executors, rep) GROUP BY ALL HAVING count(r.seconds) = 0
"""

RUN_TIME_CHANGES_SQL = "WITH " + _RUNS + """
, cells AS (
  SELECT experiment_id, size_mb, executors, avg(seconds) AS mean_seconds FROM runs GROUP BY ALL HAVING count(seconds) > 0),
opened AS (SELECT experiment_id, min(started_at) AS opened, regexp_replace(experiment_id, '/[^/]*$', '') AS node FROM runs GROUP BY 1),
lagged AS (
  SELECT *, lag(experiment_id) OVER w AS previous_experiment_id, lag(mean_seconds) OVER w AS previous_mean_seconds
  FROM cells JOIN opened USING (experiment_id) WINDOW w AS (PARTITION BY node, size_mb, executors ORDER BY opened, experiment_id))
SELECT experiment_id, size_mb, executors, node, previous_experiment_id, mean_seconds, previous_mean_seconds,
       CASE WHEN previous_mean_seconds <> 0 THEN mean_seconds / previous_mean_seconds END AS time_ratio
FROM lagged WHERE previous_experiment_id IS NOT NULL
"""
