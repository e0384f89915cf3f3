"""Queries and jobs over measurement sheets (``timing_sheets``) and sheet files.

Jobs that write files put them in a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and return what reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiband.operators import runs as ru
from lexiband.operators import scaling as sc
from lexiband.operators import sheets as sh
from lexiband.plans import run_queries as rq
from lexiband.session import fresh_folder, path_exists
from lexiband.sources.tables import read_table


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored sheet rows, each once, tagged with experiment and size."""
    return sh.sheet_rows(read_table(spark, root, "timing_sheets"))


def read_measurements(spark: SparkSession, root: str) -> DataFrame:
    """All sheet rows as one wide table tagged with experiment and input size."""
    return sheet_rows(spark, root)


def unpivot_runs(spark: SparkSession, root: str) -> DataFrame:
    """One observation per sheet row and repetition with a time."""
    return sh.unpivot_sheet(sheet_rows(spark, root))


def write_measurements(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write every sheet as one CSV per experiment and size, then read the files back."""
    dest = dest or fresh_folder(spark, "measurements")
    sh.write_sheets(sheet_rows(spark, root), dest, sh.SHEET_REPS, with_row=True)
    return sh.read_sheets(spark, dest, sh.SHEET_REPS, with_row=True)


def measurement_sheet_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the run log as timing sheets and start-time sheets per experiment and size.

    Timing sheets go to ``<dest>/timings`` with header 'Workers,Execution Time 1,...,5';
    start-time sheets to ``<dest>/start_times`` labelled 'data-<size>MB/<workers>'. The
    timing sheets are read back and returned. An existing ``dest`` is refused.
    """
    dest = (dest or fresh_folder(spark, "sheet_export")).rstrip("/")
    if path_exists(spark, dest):
        raise FileExistsError(f"{dest} exists already")
    # The de-duplicated runs feed both kinds of sheet; they are kept for the job's duration.
    runs = ru.distinct_runs(read_table(spark, root, "run_log")).persist()
    try:
        timings = ru.pivot_run_times(runs).withColumnRenamed("executors", "workers")
        sh.write_sheets(timings, f"{dest}/timings", ru.MAX_REPS, with_row=False)
        sh.write_start_sheets(ru.pivot_start_times(runs), f"{dest}/start_times", ru.MAX_REPS)
    finally:
        runs.unpersist()
    back = sh.read_sheets(spark, f"{dest}/timings", ru.MAX_REPS, with_row=False)
    return back.select("experiment_id", "size_mb", "workers", *[f"seconds_{r}" for r in range(1, ru.MAX_REPS + 1)])


def sheet_observations(rows: DataFrame) -> DataFrame:
    """Fit observations (experiment_id, w, e, z, t) from sheet rows."""
    return sc.observations(sh.unpivot_sheet(rows), "size_mb", "workers", "seconds")


def fit_report(obs: DataFrame) -> DataFrame:
    """Both models per experiment with standard errors and mean squared error."""
    parts = []
    for model in sc.MODELS:
        fitted = sc.fit(obs, model)
        parts.append(
            fitted.join(sc.mse(obs, fitted), "experiment_id", "left").select(
                "experiment_id", F.lit(model).alias("model"), "n_obs", "c", "p", "k", "se_c", "se_p", "se_k", "mse"
            )
        )
    return parts[0].unionByName(parts[1])


def fit_sheets(rows: DataFrame, dest: str) -> DataFrame:
    """Fit both run-time models to sheet rows (experiment_id, size_mb, row_no, workers,
    seconds_1..3) and write the models table (partitioned by model) and each model's
    prediction grid under ``dest``; return the models table as written."""
    spark = rows.sparkSession
    dest = dest.rstrip("/")
    # The observations feed two fits and two residual passes; they are kept while fitting.
    obs = sheet_observations(rows).persist()
    try:
        report = fit_report(obs)
        report.write.mode("overwrite").partitionBy("model").parquet(f"{dest}/models")
    finally:
        obs.unpersist()
    models = spark.read.schema(report.schema).parquet(f"{dest}/models")
    # Each model's folder is written by itself: a partitioned write would first sort all grid rows.
    for model in sc.MODELS:
        grid = sc.predict_grid(models.where(F.col("model") == model), model)
        grid.drop("model").write.mode("overwrite").parquet(f"{dest}/grid/model={model}")
    return models.select("experiment_id", "model", "n_obs", "c", "p", "k", "se_c", "se_p", "se_k", "mse")


def scaling_fit_job(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Fit both run-time models to every experiment's measurement sheets (the
    ``timing_sheets`` table) and write models and prediction grids."""
    return fit_sheets(sheet_rows(spark, root), dest or fresh_folder(spark, "scaling_fit"))


def scaling_fit_from_files(spark: SparkSession, sheets_root: str, dest: str | None = None) -> DataFrame:
    """The same job over sheet files kept as
    '<node>/experiments/<stamp>/measurements/data-<size>MB.csv', read by header name."""
    rows = sh.read_measurement_files(spark, sheets_root)
    return fit_sheets(rows, dest or fresh_folder(spark, "scaling_fit"))


# =========================================================================== DuckDB statements

_SHEETS = r"""
rows_ AS (
  SELECT DISTINCT * FROM timing_sheets),
sheet AS (
  SELECT split_part(sheet_path, '/measurements/', 1) AS experiment_id,
         CAST(regexp_extract(sheet_path, 'data-(\d+)MB\.csv$', 1) AS INTEGER) AS size_mb,
         row_no, workers, execution_time_1 AS seconds_1, execution_time_2 AS seconds_2,
         execution_time_3 AS seconds_3
  FROM rows_)
"""

READ_MEASUREMENTS_SQL = "WITH " + _SHEETS + "SELECT * FROM sheet"
WRITE_MEASUREMENTS_SQL = READ_MEASUREMENTS_SQL

_UNPIVOT = """
SELECT experiment_id, size_mb, row_no, workers, CAST(rep AS INTEGER) AS rep, seconds FROM (
  SELECT experiment_id, size_mb, row_no, workers, 1 AS rep, seconds_1 AS seconds FROM sheet
  UNION ALL SELECT experiment_id, size_mb, row_no, workers, 2, seconds_2 FROM sheet
  UNION ALL SELECT experiment_id, size_mb, row_no, workers, 3, seconds_3 FROM sheet)
WHERE seconds IS NOT NULL
"""

UNPIVOT_RUNS_SQL = "WITH " + _SHEETS + _UNPIVOT

MEASUREMENT_SHEET_EXPORT_SQL = """
WITH runs AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT experiment_id, size_mb, executors AS workers,
       max(seconds) FILTER (WHERE rep = 1) AS seconds_1, max(seconds) FILTER (WHERE rep = 2) AS seconds_2,
       max(seconds) FILTER (WHERE rep = 3) AS seconds_3, max(seconds) FILTER (WHERE rep = 4) AS seconds_4,
       max(seconds) FILTER (WHERE rep = 5) AS seconds_5
FROM runs GROUP BY ALL
"""

_SHEET_OBS = "WITH " + _SHEETS + """
, obs AS (
  SELECT experiment_id, CAST(size_mb AS DOUBLE) AS w, CAST(workers AS DOUBLE) AS e,
         CAST(size_mb AS DOUBLE) / workers AS z, seconds AS t
  FROM (""" + _UNPIVOT + """))
"""


def _model_report(fit_sql: str, model: str, se_k: str) -> str:
    return (
        _SHEET_OBS + fit_sql + rq._ERRORS_CTE
        + ", e AS (" + rq._ERRORS_SELECT.format(se_k=se_k) + "), ms AS (" + rq._MSE + ") "
        + f"SELECT f.experiment_id, '{model}' AS model, f.N AS n_obs, f.c, f.p, f.k, e.se_c, e.se_p, e.se_k, ms.mse "
        + "FROM fitted f LEFT JOIN e USING (experiment_id) LEFT JOIN ms USING (experiment_id)"
    )


SCALING_FIT_JOB_SQL = (
    "SELECT * FROM (" + _model_report(rq._AMDAHL, "amdahl", rq._SE_K_AMDAHL) + ") UNION ALL SELECT * FROM ("
    + _model_report(rq._OVERHEAD, "overhead", rq._SE_K_OVERHEAD) + ")"
)
