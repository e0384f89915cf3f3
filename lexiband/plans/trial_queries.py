"""Queries over configuration-search logs (``tuning_trials``) and the parameter table.

The ``*_SQL`` constants state the same results in DuckDB SQL over ``tuning_trials`` and
``tuning_params`` views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiband.operators import trials as tr
from lexiband.session import fresh_folder, spread
from lexiband.sources import csv_files as cf
from lexiband.sources.small_files import write_local_files
from lexiband.sources.tables import PARAM_NAMES, read_table


def trials(spark: SparkSession, root: str) -> DataFrame:
    """The search logs as one row per distinct trial."""
    return tr.distinct_trials(read_table(spark, root, "tuning_trials"))


def params_table(spark: SparkSession, root: str) -> DataFrame:
    """The searched parameters: position, name, range and how they are submitted."""
    return read_table(spark, root, "tuning_params")


def read_trials(spark: SparkSession, root: str) -> DataFrame:
    """Every set parameter cell of every trial: (experiment_id, trial, param, value, seconds)."""
    return tr.long_trials(trials(spark, root))


def param_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Each screening trial's changed parameter and change in run time."""
    return tr.param_sensitivity(trials(spark, root))


def top_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Screened parameters ordered by effect; the top three selected."""
    return tr.top_parameters(tr.param_sensitivity(trials(spark, root)), params_table(spark, root))


def parameter_influence(spark: SparkSession, root: str) -> DataFrame:
    """How often each parameter is selected and how far it moves the run time, over all searches."""
    return tr.parameter_influence(top_parameters(spark, root), params_table(spark, root))


def tuned_settings_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the settings of each search's fastest trial to a file of its own, and return them.

    The files lie under ``dest``, in a folder per search, and hold a line for each setting. Refuses an
    existing destination.
    """
    settings = tr.tuned_settings(tr.best_trial(trials(spark, root)), params_table(spark, root))
    lines, dest = tr.setting_lines(settings), dest or fresh_folder(spark, "tuned_settings")
    if not write_local_files(lines.withColumnRenamed("lines", "line"), dest, ["experiment_id"], [], ".txt"):
        spread(lines, "experiment_id").write.partitionBy("experiment_id").text(dest)
    return settings


def trial_trace(spark: SparkSession, root: str) -> DataFrame:
    """The search phase of each log, one row per iteration and tuned parameter."""
    return tr.trial_trace(trials(spark, root))


def trial_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Changes between consecutive search iterations and their ratio."""
    return tr.trial_deltas(tr.trial_trace(trials(spark, root)), params_table(spark, root))


def next_search_step(spark: SparkSession, root: str) -> DataFrame:
    """The value the search's update proposes next for each tuned parameter."""
    return tr.next_search_step(tr.trial_trace(trials(spark, root)), params_table(spark, root))


def best_trial_per_log(spark: SparkSession, root: str) -> DataFrame:
    """The fastest trial of each log with its settings."""
    return tr.best_trial(trials(spark, root))


def trial_running_best(spark: SparkSession, root: str) -> DataFrame:
    """The best time so far at every trial and whether the trial improved it."""
    return tr.running_best(trials(spark, root))


def search_gain_over_baseline(spark: SparkSession, root: str) -> DataFrame:
    """How much faster the best search trial ran than the baseline."""
    return tr.search_gain(trials(spark, root))


def tuning_summary(all_trials: DataFrame, params: DataFrame, names=PARAM_NAMES) -> DataFrame:
    """Per log: the three selected parameters, the best trial and the number of trials."""
    ranked = tr.top_parameters(tr.param_sensitivity(all_trials, names), params)
    chosen = ranked.where(F.col("selected")).groupBy("experiment_id").agg(
        *[F.max(F.when(F.col("position") == i, F.col("param"))).alias(f"selected_{i}") for i in (1, 2, 3)]
    )
    best = tr.best_trial(all_trials, names).select(
        "experiment_id", F.col("trial").alias("best_trial"), F.col("seconds").alias("best_seconds")
    )
    sizes = all_trials.groupBy("experiment_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_trials"))
    return (
        sizes.join(chosen, "experiment_id", "left")
        .join(best, "experiment_id", "left")
        .select(
            "experiment_id", "selected_1", "selected_2", "selected_3", "best_trial", "best_seconds", "n_trials"
        )
    )


def write_trial_logs(all_trials: DataFrame, param_order: list[str], dest: str) -> None:
    """Write each search as one CSV under ``dest``/logs: the parameters in declaration order, then
    'Execution Time'; unset parameters are blank. Refuses an existing destination.

    A log can lack a trial, so ``dest``/trials says which trial each line is.
    """
    lines = Window.partitionBy("experiment_id").orderBy("trial")
    numbers = all_trials.select("experiment_id", F.row_number().over(lines).alias("line"), "trial")
    numbers.write.parquet(f"{dest.rstrip('/')}/trials")
    cols = [
        F.col("experiment_id"),
        F.col("trial").alias("__trial"),
        *[F.col(p) for p in param_order],
        F.col("seconds").alias("Execution Time"),
    ]
    cf.write_partitioned_csv(all_trials.select(*cols), f"{dest.rstrip('/')}/logs", ["experiment_id"], ["__trial"], drop=["__trial"])


def read_trial_logs(spark: SparkSession, dest: str, params=PARAM_NAMES) -> DataFrame:
    """Read written search logs by header name, each line with its trial number."""
    fields = [(p, T.DoubleType(), p) for p in params]
    fields.append(("Execution Time", T.DoubleType(), "execution_time"))
    dest = dest.rstrip("/")
    back = cf.read_by_header(spark, f"{dest}/logs", fields, position_col="line", keep_path=False, keys=(("experiment_id", "string"),))
    numbers = spark.read.schema("experiment_id string, line int, trial int").parquet(f"{dest}/trials")
    return back.join(numbers, ["experiment_id", "line"]).select(
        "experiment_id",
        "trial",
        *params,
        "execution_time",
    )


def read_trial_files(spark: SparkSession, root: str, params=PARAM_NAMES) -> DataFrame:
    """Scan search logs kept as '<node>/experiments/<stamp>/dynamic.csv' under ``root``.

    Columns are matched by header name (their order can differ per log); the experiment is
    the path without '/dynamic.csv'; a row's trial is its 'Trial' cell or its line position.
    """
    fields = [("Trial", T.IntegerType(), "trial")]
    fields += [(p, T.DoubleType(), p) for p in params]
    fields.append(("Execution Time", T.DoubleType(), "execution_time"))
    back = cf.read_by_header(spark, f"{root.rstrip('/')}/*/experiments/*/dynamic.csv", fields, position_col="__line")
    return back.select(
        F.regexp_extract("file_path", r"([^/]+/experiments/[^/]+)/dynamic\.csv$", 1).alias("experiment_id"),
        F.coalesce(F.col("trial"), F.col("__line")).cast("int").alias("trial"),
        *params,
        "execution_time",
    )


def write_trials(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write every search as a wide CSV log and return what reads back."""
    dest = dest or fresh_folder(spark, "trial_logs")
    # The parameter table is one row per searched parameter; only its order is needed here.
    order = [r.param for r in params_table(spark, root).orderBy("pos").select("param").collect()]
    write_trial_logs(trials(spark, root), order, dest)
    return read_trial_logs(spark, dest)


# =========================================================================== DuckDB statements

_TRIALS = r"""
t AS (
  SELECT regexp_replace(log_path, '/dynamic\.csv$', '') AS experiment_id, row_no AS trial,
         executor_allocation_ratio, batch_delay, initial_executors, default_parallelism, batch_size,
         scheduler_backlog_timeout, execution_time AS seconds
  FROM (SELECT DISTINCT * FROM tuning_trials)),
long AS (
  SELECT experiment_id, trial, param, value, seconds
  FROM t UNPIVOT (value FOR param IN (executor_allocation_ratio, batch_delay, initial_executors,
                                      default_parallelism, batch_size, scheduler_backlog_timeout))
  WHERE value IS NOT NULL)
"""

READ_TRIALS_SQL = "WITH " + _TRIALS + "SELECT * FROM long"

_SENSITIVITY = _TRIALS + """
, pairs AS (
  SELECT s.experiment_id, s.trial, s.seconds - b.seconds AS delta_seconds,
    (CASE WHEN s.executor_allocation_ratio IS DISTINCT FROM b.executor_allocation_ratio THEN 1 ELSE 0 END
   + CASE WHEN s.batch_delay IS DISTINCT FROM b.batch_delay THEN 1 ELSE 0 END
   + CASE WHEN s.initial_executors IS DISTINCT FROM b.initial_executors THEN 1 ELSE 0 END
   + CASE WHEN s.default_parallelism IS DISTINCT FROM b.default_parallelism THEN 1 ELSE 0 END
   + CASE WHEN s.batch_size IS DISTINCT FROM b.batch_size THEN 1 ELSE 0 END
   + CASE WHEN s.scheduler_backlog_timeout IS DISTINCT FROM b.scheduler_backlog_timeout THEN 1 ELSE 0 END) AS n_changed,
    CASE WHEN s.executor_allocation_ratio IS DISTINCT FROM b.executor_allocation_ratio THEN 'executor_allocation_ratio'
         WHEN s.batch_delay IS DISTINCT FROM b.batch_delay THEN 'batch_delay'
         WHEN s.initial_executors IS DISTINCT FROM b.initial_executors THEN 'initial_executors'
         WHEN s.default_parallelism IS DISTINCT FROM b.default_parallelism THEN 'default_parallelism'
         WHEN s.batch_size IS DISTINCT FROM b.batch_size THEN 'batch_size'
         WHEN s.scheduler_backlog_timeout IS DISTINCT FROM b.scheduler_backlog_timeout THEN 'scheduler_backlog_timeout'
    END AS param
  FROM t s JOIN t b ON s.experiment_id = b.experiment_id AND b.trial = 1
  WHERE s.trial BETWEEN 2 AND 7),
sens AS (
  SELECT experiment_id, trial, param, delta_seconds,
         CAST(CASE WHEN delta_seconds > 0 THEN -1 WHEN delta_seconds IS NOT NULL THEN 1 END AS INTEGER) AS direction
  FROM pairs WHERE n_changed = 1)
"""

PARAM_SENSITIVITY_SQL = "WITH " + _SENSITIVITY + "SELECT * FROM sens"

TOP_PARAMETERS_SQL = "WITH " + _SENSITIVITY + """
, ranked AS (
  SELECT s.experiment_id, s.trial, s.param, p.pos, s.delta_seconds, s.direction,
         CAST(row_number() OVER (PARTITION BY s.experiment_id ORDER BY abs(s.delta_seconds) DESC, p.pos, s.trial) AS INTEGER) AS position
  FROM sens s JOIN tuning_params p USING (param) WHERE s.delta_seconds IS NOT NULL)
SELECT *, position <= 3 AS selected FROM ranked
"""

_TRACE = _TRIALS + """
, series AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY trial) AS INTEGER) AS iteration
  FROM t WHERE trial BETWEEN 8 AND 20),
trace AS (
  SELECT experiment_id, iteration, trial, param, value, seconds
  FROM series UNPIVOT (value FOR param IN (executor_allocation_ratio, batch_delay, initial_executors,
                                           default_parallelism, batch_size, scheduler_backlog_timeout))
  WHERE value IS NOT NULL)
"""

TRIAL_TRACE_SQL = "WITH " + _TRACE + "SELECT * FROM trace"

TRIAL_DELTAS_SQL = "WITH " + _TRACE + """
, lagged AS (
  SELECT *, lag(iteration) OVER w AS pi, lag(value) OVER w AS pv, lag(seconds) OVER w AS ps
  FROM trace WINDOW w AS (PARTITION BY experiment_id, param ORDER BY iteration)),
d AS (
  SELECT l.experiment_id, l.param, l.iteration, l.seconds - l.ps AS delta_seconds,
         (l.value - l.pv) / (p.hi - p.lo) AS delta_norm
  FROM lagged l JOIN tuning_params p USING (param) WHERE l.pi IS NOT NULL)
SELECT *, CASE WHEN delta_norm <> 0 THEN delta_seconds / delta_norm END AS slope FROM d
"""

NEXT_SEARCH_STEP_SQL = "WITH " + _TRACE + """
, lagged AS (
  SELECT *, lag(iteration) OVER w AS pi, lag(value) OVER w AS pv, lag(seconds) OVER w AS ps
  FROM trace WINDOW w AS (PARTITION BY experiment_id, param ORDER BY iteration)),
y AS (
  SELECT l.*, p.lo, p.hi, (l.value - p.lo) / (p.hi - p.lo) AS y1, (l.pv - p.lo) / (p.hi - p.lo) AS y0
  FROM lagged l JOIN tuning_params p USING (param) WHERE l.iteration >= 2 AND l.pi = l.iteration - 1),
u AS (
  SELECT *, CASE WHEN y1 > 0 AND y1 < 1 THEN lo + (hi - lo) * (ln(y1 / (1 - y1)) + 2) / 4 END AS u1,
            CASE WHEN y0 > 0 AND y0 < 1 THEN lo + (hi - lo) * (ln(y0 / (1 - y0)) + 2) / 4 END AS u0
  FROM y),
s AS (
  SELECT *, CASE WHEN u1 <> u0 THEN -(seconds - ps) * (0.05 / iteration) / ((u1 - u0) / (hi - lo)) END AS step FROM u)
SELECT experiment_id, param, iteration, lo + (hi - lo) / (1 + exp(2 - 4 * (u1 + step - lo) / (hi - lo))) AS next_value
FROM s
"""

BEST_TRIAL_PER_LOG_SQL = "WITH " + _TRIALS + """
SELECT experiment_id, trial, seconds, executor_allocation_ratio, batch_delay, initial_executors,
       default_parallelism, batch_size, scheduler_backlog_timeout
FROM t WHERE seconds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY seconds, trial) = 1
"""

TRIAL_RUNNING_BEST_SQL = "WITH " + _TRIALS + """
SELECT experiment_id, trial, seconds,
       min(seconds) OVER (PARTITION BY experiment_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_seconds,
       coalesce(seconds IS NOT NULL AND (
         min(seconds) OVER (PARTITION BY experiment_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
         OR seconds < min(seconds) OVER (PARTITION BY experiment_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), false) AS improved
FROM t
"""

SEARCH_GAIN_OVER_BASELINE_SQL = "WITH " + _TRIALS + """
, g AS (
  SELECT experiment_id, max(seconds) FILTER (WHERE trial = 1) AS baseline_seconds,
         min(seconds) FILTER (WHERE trial BETWEEN 8 AND 20) AS best_search_seconds
  FROM t GROUP BY 1)
SELECT experiment_id, baseline_seconds, best_search_seconds, baseline_seconds - best_search_seconds AS gain_seconds,
       CASE WHEN baseline_seconds <> 0 THEN (baseline_seconds - best_search_seconds) / baseline_seconds END AS gain_ratio
FROM g WHERE baseline_seconds IS NOT NULL AND best_search_seconds IS NOT NULL
"""

TUNING_LOG_ANALYSIS_JOB_SQL = "WITH " + _SENSITIVITY + """
, ranked AS (
  SELECT s.experiment_id, s.param,
         row_number() OVER (PARTITION BY s.experiment_id ORDER BY abs(s.delta_seconds) DESC, p.pos, s.trial) AS position
  FROM sens s JOIN tuning_params p USING (param) WHERE s.delta_seconds IS NOT NULL),
chosen AS (
  SELECT experiment_id, max(param) FILTER (WHERE position = 1) AS selected_1,
         max(param) FILTER (WHERE position = 2) AS selected_2, max(param) FILTER (WHERE position = 3) AS selected_3
  FROM ranked GROUP BY 1),
best AS (
  SELECT experiment_id, trial AS best_trial, seconds AS best_seconds FROM t WHERE seconds IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY seconds, trial) = 1),
sizes AS (SELECT experiment_id, count(*) AS n_trials FROM t GROUP BY 1)
SELECT z.experiment_id, c.selected_1, c.selected_2, c.selected_3, b.best_trial, b.best_seconds, z.n_trials
FROM sizes z LEFT JOIN chosen c USING (experiment_id) LEFT JOIN best b USING (experiment_id)
"""


def analyse_trials(all_trials: DataFrame, params: DataFrame, dest: str, names=PARAM_NAMES) -> DataFrame:
    """Analyse search logs given as trials (experiment_id, trial, parameter columns ``names``,
    seconds).

    Writes the sensitivity ranking (``sensitivity``), each search's trace (``trace``) and step
    deltas (``deltas``), the logs lacking the baseline or a screening trial with the trials
    they miss (``incomplete``), and the per-log summary (``summary``) as Parquet tables under
    ``dest``; returns the summary as written.
    """
    spark = all_trials.sparkSession
    dest = dest.rstrip("/")
    # The trials feed all five outputs; they are kept for the job's duration.
    all_trials = all_trials.persist()
    try:
        ranking = tr.top_parameters(tr.param_sensitivity(all_trials, names), params)
        ranking.write.mode("overwrite").parquet(f"{dest}/sensitivity")
        trace = tr.trial_trace(all_trials, names)
        trace.write.mode("overwrite").parquet(f"{dest}/trace")
        tr.trial_deltas(trace, params).write.mode("overwrite").parquet(f"{dest}/deltas")
        tr.incomplete_logs(all_trials).write.mode("overwrite").parquet(f"{dest}/incomplete")
        tuning_summary(all_trials, params, names).write.mode("overwrite").parquet(f"{dest}/summary")
    finally:
        all_trials.unpersist()
    return spark.read.parquet(f"{dest}/summary")


def tuning_log_analysis_job(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Analyse every search log in the ``tuning_trials`` table and write the results."""
    return analyse_trials(
        trials(spark, root), params_table(spark, root), dest or fresh_folder(spark, "tuning_analysis")
    )


def tuning_analysis_from_files(
    spark: SparkSession, logs_root: str, params: DataFrame, dest: str | None = None
) -> DataFrame:
    """The same analysis over log files kept as '<node>/experiments/<stamp>/dynamic.csv',
    read by column name (their column order may differ from log to log)."""
    names = [r.param for r in params.select("param").collect()]
    logs = read_trial_files(spark, logs_root, names)
    # A log may repeat a row; each (experiment, trial) counts once, as in the table.
    logged = logs.dropDuplicates(["experiment_id", "trial"]).select(
        "experiment_id", "trial", *names, F.col("execution_time").alias("seconds")
    )
    return analyse_trials(logged, params, dest or fresh_folder(spark, "tuning_analysis"), names)


def incomplete_search_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs lacking the baseline or any screening trial, with the trial numbers they miss."""
    return tr.incomplete_logs(trials(spark, root))

WRITE_TRIALS_SQL = "WITH " + _TRIALS + """
SELECT experiment_id, trial, executor_allocation_ratio, batch_delay, initial_executors, default_parallelism,
       batch_size, scheduler_backlog_timeout, seconds AS execution_time FROM t
"""

INCOMPLETE_SEARCH_LOGS_SQL = "WITH " + _TRIALS + """
, seen AS (SELECT experiment_id, list(DISTINCT trial) FILTER (WHERE trial <= 7) AS s FROM t GROUP BY 1),
miss AS (
  SELECT experiment_id, list_sort(list_filter(range(1, 8), lambda x: NOT list_contains(coalesce(s, []), x))) AS m
  FROM seen)
SELECT experiment_id, m AS missing_trials FROM miss WHERE len(m) > 0
"""

PARAMETER_INFLUENCE_SQL = "WITH top AS (" + TOP_PARAMETERS_SQL + """)
SELECT p.pos, p.param, count(t.trial) AS n_screened, count(*) FILTER (WHERE selected) AS n_selected,
       count(*) FILTER (WHERE delta_seconds < 0) AS n_faster, avg(abs(delta_seconds)) AS mean_abs_delta_seconds
FROM tuning_params p LEFT JOIN top t USING (param) GROUP BY 1, 2
"""

TUNED_SETTINGS_EXPORT_SQL = "WITH best AS (" + BEST_TRIAL_PER_LOG_SQL + """)
SELECT l.experiment_id, p.pos, p.param, p.conf_key, CASE WHEN p.integer_valued THEN floor(l.value) ELSE l.value END AS value, p.unit
FROM (UNPIVOT best ON executor_allocation_ratio, batch_delay, initial_executors, default_parallelism, batch_size,
      scheduler_backlog_timeout INTO NAME param VALUE value) l JOIN tuning_params p USING (param)
"""
