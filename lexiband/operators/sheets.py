"""Measurement sheets: one CSV per experiment and input size, one row per executor count,
one column per repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiband.sources import csv_files as cf

SHEET_REPS = 3


def sheet_rows(timing_sheets: DataFrame) -> DataFrame:
    """Stored sheet rows, each (sheet_path, row_no) once, tagged with experiment and size.

    The experiment is the sheet path before '/measurements/'; the size is the number in the
    file name 'data-<size>MB.csv'.
    """
    return timing_sheets.dropDuplicates(["sheet_path", "row_no"]).select(
        F.substring_index("sheet_path", "/measurements/", 1).alias("experiment_id"),
        F.regexp_extract("sheet_path", r"data-(\d+)MB\.csv$", 1).cast("int").alias("size_mb"),
        "row_no",
        "workers",
        *[F.col(f"execution_time_{r}").alias(f"seconds_{r}") for r in range(1, SHEET_REPS + 1)],
    )


def unpivot_sheet(rows: DataFrame, reps: int = SHEET_REPS) -> DataFrame:
    """One observation per sheet row and repetition with a time; blank cells give no row."""
    ids = ["experiment_id", "size_mb", "row_no", "workers"]
    stacked = rows.select(
        *ids,
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rep"), F.col(f"seconds_{r}").alias("seconds")) for r in range(1, reps + 1)])
        ).alias("__cell"),
    )
    return stacked.select(*ids, "__cell.rep", "__cell.seconds").where(F.col("seconds").isNotNull())


def sheet_fields(reps: int, *, with_row: bool) -> list[tuple[str, T.DataType, str]]:
    fields = [("Row", T.IntegerType(), "row_no")] if with_row else []
    fields.append(("Workers", T.IntegerType(), "workers"))
    fields += [(f"Execution Time {r}", T.DoubleType(), f"seconds_{r}") for r in range(1, reps + 1)]
    return fields


def write_sheets(wide: DataFrame, path: str, reps: int, *, with_row: bool) -> None:
    """Write sheets partitioned by experiment and size: header 'Workers,Execution Time 1,...'
    (preceded by 'Row' when ``with_row``), blank cells for null. Refuses an existing path."""
    cols = [F.col("experiment_id"), F.col("size_mb")]
    if with_row:
        cols.append(F.col("row_no").alias("Row"))
    order_col = "row_no" if with_row else "workers"
    cols += [F.col(order_col).alias("__order"), F.col("workers").alias("Workers")]
    cols += [F.col(f"seconds_{r}").alias(f"Execution Time {r}") for r in range(1, reps + 1)]
    cf.write_partitioned_csv(
        wide.select(*cols), path, ["experiment_id", "size_mb"], ["__order"], drop=["__order"]
    )


def read_sheets(spark: SparkSession, path: str, reps: int, *, with_row: bool) -> DataFrame:
    """Read sheets written by ``write_sheets`` (or any sheets in partition folders) by header name.

    Without a 'Row' column, a row's number is its line position in the sheet.
    """
    df = cf.read_by_header(spark, path, sheet_fields(reps, with_row=with_row), position_col="__line", keep_path=False, keys=(("experiment_id", "string"), ("size_mb", "int")))
    row_no = F.coalesce(F.col("row_no"), F.col("__line")) if with_row else F.col("__line")
    return df.select(
        "experiment_id",
        "size_mb",
        row_no.cast("int").alias("row_no"),
        "workers",
        *[f"seconds_{r}" for r in range(1, reps + 1)],
    )


def read_measurement_files(spark: SparkSession, root: str, reps: int = SHEET_REPS) -> DataFrame:
    """Scan sheets kept as '<node>/experiments/<stamp>/measurements/data-<size>MB.csv' under
    ``root``: the experiment and the size come from the path, columns by header name."""
    pattern = f"{root.rstrip('/')}/*/experiments/*/measurements/data-*MB.csv"
    df = cf.read_by_header(spark, pattern, sheet_fields(reps, with_row=False), position_col="row_no")
    return df.select(
        F.regexp_extract("file_path", r"([^/]+/experiments/[^/]+)/measurements/[^/]+$", 1).alias("experiment_id"),
        F.regexp_extract("file_path", r"data-(\d+)MB\.csv$", 1).cast("int").alias("size_mb"),
        "row_no",
        "workers",
        *[f"seconds_{r}" for r in range(1, reps + 1)],
    )


def write_start_sheets(starts: DataFrame, path: str, reps: int) -> None:
    """Write start-time sheets: 'Label,Started 1,...', one row per executor count."""
    cols = [
        F.col("experiment_id"),
        F.col("size_mb"),
        F.col("executors").alias("__order"),
        F.col("label").alias("Label"),
        *[F.col(f"started_{r}").alias(f"Started {r}") for r in range(1, reps + 1)],
    ]
    cf.write_partitioned_csv(starts.select(*cols), path, ["experiment_id", "size_mb"], ["__order"], drop=["__order"])
