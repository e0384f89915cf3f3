"""Streaming jobs run to completion over the tables as sources.

Each function streams a table's files through the job with an ``availableNow`` trigger (all
data present, then stop), keeps the checkpoint and the published output in a fresh folder
under ``spark.checkpoint.dir``, and returns the final result once every row has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexiband.plans import text_queries as tq
from lexiband.session import fresh_folder, path_exists
from lexiband.sources.tables import CORPUS_LINES, RUN_LOG, table_path
from lexiband.streaming import ingest as ig
from lexiband.streaming import jobs as sj


def _run(spark: SparkSession, root: str, table: str, schema, label: str, start) -> str:
    base = fresh_folder(spark, label)
    stream = sj.read_stream(spark, table_path(root, table), schema)
    start(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return f"{base}/out"


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def streaming_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts kept up to date as lines arrive; the result once all have arrived."""
    out = _run(spark, root, "corpus_lines", CORPUS_LINES, "stream_word_counts", sj.start_word_counts)
    if not path_exists(spark, out):
        return _empty(spark, "term string, frequency bigint")
    return sj.word_counts_now(spark, out)


def streaming_letter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Letter counts kept up to date as lines arrive."""
    out = _run(spark, root, "corpus_lines", CORPUS_LINES, "stream_letter_counts", sj.start_letter_counts)
    if not path_exists(spark, out):
        return _empty(spark, "term string, frequency bigint")
    return sj.letter_counts_now(spark, out)


def streaming_word_bands(spark: SparkSession, root: str) -> DataFrame:
    """Word bands refreshed after every batch; the bands of the last one."""
    out = _run(spark, root, "corpus_lines", CORPUS_LINES, "stream_word_bands", sj.start_word_bands)
    if not path_exists(spark, out):
        return _empty(spark, "rank bigint, term string, category string, frequency bigint")
    return sj.word_bands_now(spark, out)


def streaming_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run statistics kept up to date as run records arrive, each run_id once."""
    out = _run(spark, root, "run_log", RUN_LOG, "stream_run_stats", sj.start_run_stats)
    if not path_exists(spark, out):
        return _empty(
            spark,
            "experiment_id string, size_mb int, executors int, n_runs bigint, mean_seconds double, std_seconds double",
        )
    return sj.run_stats_now(spark, out)


def _ingest(spark: SparkSession, root: str) -> str:
    """Ingest the whole run log into a new table and return its folder."""
    base = fresh_folder(spark, "run_log_ingest")
    stream = sj.read_stream(spark, table_path(root, "run_log"), RUN_LOG)
    ig.start_ingest(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return f"{base}/table"


def run_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole run log into a clean runs table and return the table."""
    table = _ingest(spark, root)
    if not path_exists(spark, f"{table}/runs"):
        return _empty(
            spark,
            "run_id bigint, experiment_id string, size_mb int, executors int, rep int, "
            "started_at timestamp_ntz, seconds double",
        )
    return ig.runs_table(spark, table)


def quarantined_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs that the run log ingest kept out of the clean runs table, each with the reason."""
    table = _ingest(spark, root)
    if not path_exists(spark, f"{table}/quarantine"):
        return spark.createDataFrame([], T.StructType([*RUN_LOG.fields, T.StructField("reason", T.StringType())]))
    return ig.quarantine_table(spark, table)


# =========================================================================== DuckDB statements

RUN_LOG_INGEST_SQL = """
SELECT run_id, experiment_id, size_mb, executors, rep, started_at, seconds
FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
WHERE seconds > 0 AND input_file = printf('data-%dMB.txt', size_mb)
"""

QUARANTINED_RUNS_SQL = """
SELECT *, CASE WHEN seconds IS NULL THEN 'failed' WHEN seconds <= 0 THEN 'non_positive_seconds' ELSE 'input_file_mismatch' END AS reason
FROM (SELECT DISTINCT * FROM run_log)
WHERE seconds IS NULL OR seconds <= 0 OR input_file IS DISTINCT FROM printf('data-%dMB.txt', size_mb)
"""

STREAMING_RUN_STATS_SQL = """
WITH runs AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT experiment_id, size_mb, executors, count(seconds) AS n_runs,
       avg(seconds) AS mean_seconds, stddev_samp(seconds) AS std_seconds
FROM runs GROUP BY ALL
"""

# Once every row has arrived, the streamed results equal the batch ones.
STREAMING_WORD_COUNTS_SQL = tq.WORD_COUNTS_SQL
STREAMING_LETTER_COUNTS_SQL = tq.LETTER_COUNTS_SQL
STREAMING_WORD_BANDS_SQL = tq.WORD_BANDS_SQL
