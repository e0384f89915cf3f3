"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference, fails fast on a changed layout and lets the
Parquet scan prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("input_file", T.StringType()),
        T.StructField("size_mb", T.IntegerType()),
        T.StructField("executors", T.IntegerType()),
        T.StructField("rep", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

TIMING_SHEETS = T.StructType(
    [
        T.StructField("sheet_path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("workers", T.IntegerType()),
        T.StructField("execution_time_1", T.DoubleType()),
        T.StructField("execution_time_2", T.DoubleType()),
        T.StructField("execution_time_3", T.DoubleType()),
    ]
)

# The six searched parameters, in declaration order, as they appear as log columns.
PARAM_NAMES = (
    "executor_allocation_ratio",
    "batch_delay",
    "initial_executors",
    "default_parallelism",
    "batch_size",
    "scheduler_backlog_timeout",
)

TUNING_TRIALS = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        *[T.StructField(name, T.DoubleType()) for name in PARAM_NAMES],
        T.StructField("execution_time", T.DoubleType()),
    ]
)

TUNING_PARAMS = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("param", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("integer_valued", T.BooleanType()),
        T.StructField("unit", T.StringType()),
        T.StructField("conf_key", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "run_log": RUN_LOG,
    "timing_sheets": TIMING_SHEETS,
    "tuning_trials": TUNING_TRIALS,
    "tuning_params": TUNING_PARAMS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

