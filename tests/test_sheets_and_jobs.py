"""Measurement sheets, written outputs and the band job against their DuckDB statements."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import pytest

from conftest import assert_same
from test_log_queries import assert_close
from lexiband.plans import sheet_queries as sq
from lexiband.plans import text_jobs as tj
from lexiband.plans import text_queries as tq


@pytest.mark.parametrize(
    "name", ["read_measurements", "unpivot_runs", "write_measurements", "measurement_sheet_export", "scaling_fit_job"]
)
def test_sheet_query_matches_sql(spark, duck, small_root, name):
    assert_close(getattr(sq, name)(spark, small_root), duck, getattr(sq, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["text_band_job", "write_bands", "text_band_job_per_file"])
def test_job_matches_sql(spark, duck, small_root, name):
    assert_same(getattr(tj, name)(spark, small_root), duck, getattr(tj, name.upper() + "_SQL"))


def test_corpus_summary_per_file(spark, duck, small_root):
    assert_same(tq.corpus_summary_per_file(spark, small_root), duck, tq.CORPUS_SUMMARY_PER_FILE_SQL)


def test_written_sheets_refuse_an_existing_destination(spark, small_root, tmp_path):
    dest = str(tmp_path / "sheets")
    sq.write_measurements(spark, small_root, dest).count()
    with pytest.raises(Exception):
        sq.write_measurements(spark, small_root, dest)


def test_band_files_are_in_output_order(spark, small_root, tmp_path):
    dest = str(tmp_path / "bands")
    tj.text_band_job(spark, small_root, dest).count()
    for unit in ("word", "letter"):
        lines = []
        for part in sorted(glob.glob(os.path.join(dest, f"unit={unit}", "part-*"))):
            with open(part, encoding="utf-8") as fh:
                lines += fh.read().splitlines()
        assert lines and all(line for line in lines)
        keys = [({"popular": 1, "common": 2, "rare": 3}[v.split(", ")[2]], int(v.split(", ")[0])) for v in lines]
        assert keys == sorted(keys)
    # a rerun replaces the earlier output
    first = tj.text_band_job(spark, small_root, dest).count()
    assert first == tj.text_band_job(spark, small_root, dest).count()


def test_job_refuses_to_start_without_input():
    result = subprocess.run(
        [sys.executable, "-m", "lexiband.plans.text_jobs"], capture_output=True, text=True, timeout=60
    )
    assert result.returncode == 1
    assert "usage" in result.stderr


def test_trial_logs_round_trip(spark, duck, small_root, tmp_path):
    from lexiband.plans import trial_queries as trq

    dest = str(tmp_path / "logs")
    assert_close(trq.write_trials(spark, small_root, dest), duck, trq.WRITE_TRIALS_SQL)
    header = open(glob.glob(os.path.join(dest, "logs", "*", "part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "executor_allocation_ratio,batch_delay,initial_executors,default_parallelism,batch_size,scheduler_backlog_timeout,Execution Time"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_reading_sheet_and_log_files_by_header(spark, tmp_path):
    from lexiband.operators import sheets as sh
    from lexiband.plans import trial_queries as trq

    root = str(tmp_path)
    # sheets in the layout the experiments leave behind, CR LF line ends and a blank cell
    _write(f"{root}/n1/experiments/20260105T000000/measurements/data-100MB.csv",
           "Workers,Execution Time 1,Execution Time 2,Execution Time 3\r\n2,85.46,81.06,\r\n4,59.16,63.39,62.02\r\n")
    _write(f"{root}/n1/experiments/20260105T000000/measurements/data-500MB.csv",
           "Execution Time 3,Workers,Execution Time 1,Execution Time 2\r\n1.5,6,2.5,3.5\r\n")
    got = sorted(tuple(r) for r in sh.read_measurement_files(spark, root).collect())
    assert got == [
        ("n1/experiments/20260105T000000", 100, 1, 2, 85.46, 81.06, None),
        ("n1/experiments/20260105T000000", 100, 2, 4, 59.16, 63.39, 62.02),
        ("n1/experiments/20260105T000000", 500, 1, 6, 2.5, 3.5, 1.5),
    ]
    # a search log whose columns come in the order the search chose
    _write(f"{root}/n2/experiments/20260106T000000/dynamic.csv",
           "batch_size,initial_executors,Execution Time\n1.0,1.0,135.66\n,7.5,72.89\n")
    logs = sorted(tuple(r) for r in trq.read_trial_files(spark, root).collect())
    assert logs == [
        ("n2/experiments/20260106T000000", 1, None, None, 1.0, None, 1.0, None, 135.66),
        ("n2/experiments/20260106T000000", 2, None, None, 7.5, None, None, None, 72.89),
    ]


def test_lines_from_a_column_equal_a_file_scan(spark, tmp_path):
    from lexiband.sources.text import lines_from, read_text_lines

    text = "first line\nsecond\r\nthird\rfourth"
    _write(str(tmp_path / "t.txt"), text)
    df = spark.createDataFrame([(text,), (None,)], "v string")
    assert [r.line for r in lines_from(df, "v").collect()] == [r.line for r in read_text_lines(spark, str(tmp_path / "t.txt")).collect()]


def test_job_from_the_command_line(tmp_path):
    # a small made-up text; words: the x5, cat x2, mat x1, on x1, sat x1
    text = tmp_path / "input.txt"
    text.write_text("The cat sat on the mat.\nThe CAT; the the?\n", encoding="utf-8")
    out = tmp_path / "out"
    result = subprocess.run(
        [sys.executable, "-m", "lexiband.plans.text_jobs", str(text), str(out)],
        capture_output=True, text=True, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    words = []
    for part in sorted(glob.glob(str(out / "unit=word" / "part-*"))):
        words += open(part, encoding="utf-8").read().splitlines()
    # n = 5: popular ranks 0-1, common 2-3, rare 4
    assert words == [
        "0, the, popular, 5",
        "1, cat, popular, 2",
        "2, mat, common, 1",
        "3, on, common, 1",
        "4, sat, rare, 1",
    ]
    assert glob.glob(str(out / "unit=letter" / "part-*"))


def test_job_over_a_table_column_with_the_report_profile(spark, tmp_path):
    # made-up documents: "it's" stays whole under the report profile, "old" splits off quotes
    table = str(tmp_path / "docs.parquet")
    spark.createDataFrame([("it's an \"old\" mill",), ("an old mill",)], "text string").write.parquet(table)
    out = tmp_path / "out"
    result = subprocess.run(
        [sys.executable, "-m", "lexiband.plans.text_jobs", table, str(out), "--profile", "report", "--column", "text"],
        capture_output=True, text=True, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    words = []
    for part in sorted(glob.glob(str(out / "unit=word" / "part-*"))):
        words += open(part, encoding="utf-8").read().splitlines()
    # report profile: ranks from 1; n = 3 (an 2, mill 2, old 2): popular 1, common 1-2, rare 2-3
    assert words == [
        "1, an, popular, 2",
        "1, an, common, 2",
        "2, mill, common, 2",
        "2, mill, rare, 2",
        "3, old, rare, 2",
    ]


def _csv_cell(v):
    return "" if v is None else repr(float(v)) if isinstance(v, float) else str(v)


def test_jobs_over_files_equal_jobs_over_tables(spark, small_root, tmp_path):
    from conftest import normalized
    from lexiband.plans import trial_queries as trq
    from lexiband.sources.tables import PARAM_NAMES

    # Sheet files in the layout experiments leave behind, built here from the table's rows.
    sheets = {}
    for r in sq.sheet_rows(spark, small_root).collect():
        sheets.setdefault((r.experiment_id, r.size_mb), []).append(r)
    root = tmp_path / "files"
    for (exp, size), rows in sheets.items():
        body = "Workers,Execution Time 1,Execution Time 2,Execution Time 3\r\n" + "".join(
            ",".join(_csv_cell(v) for v in (r.workers, r.seconds_1, r.seconds_2, r.seconds_3)) + "\r\n"
            for r in sorted(rows, key=lambda r: r.row_no)
        )
        _write(str(root / exp / "measurements" / f"data-{size}MB.csv"), body)
    from_files = sq.scaling_fit_from_files(spark, str(root), str(tmp_path / "fit_files"))
    from_table = sq.scaling_fit_job(spark, small_root, str(tmp_path / "fit_table"))
    assert normalized(map(tuple, from_files.collect()), 6) == normalized(map(tuple, from_table.collect()), 6)

    # Search logs with a column order of their own, one file per log.
    logs = {}
    for r in trq.trials(spark, small_root).collect():
        logs.setdefault(r.experiment_id, []).append(r)
    order = list(reversed(PARAM_NAMES))
    for exp, rows in logs.items():
        body = "Trial," + ",".join(order) + ",Execution Time\n" + "".join(
            ",".join([str(r.trial), *[_csv_cell(r[p]) for p in order], _csv_cell(r.seconds)]) + "\n"
            for r in sorted(rows, key=lambda r: r.trial)
        )
        _write(str(root / exp / "dynamic.csv"), body)
    params = trq.params_table(spark, small_root)
    got = trq.tuning_analysis_from_files(spark, str(root), params, str(tmp_path / "tuning_files"))
    expected = trq.tuning_log_analysis_job(spark, small_root, str(tmp_path / "tuning_table"))
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, expected.collect()))


def test_header_reader_tolerates_missing_columns_and_blank_lines(spark, tmp_path):
    from lexiband.operators import sheets as sh

    root = str(tmp_path)
    # made-up sheets: one lacks a repetition column, one ends in blank lines, one pads cells
    _write(f"{root}/n/experiments/1/measurements/data-50MB.csv",
           "Workers,Execution Time 1,Execution Time 2\n2,10.5,11.0\n")
    _write(f"{root}/n/experiments/1/measurements/data-100MB.csv",
           "Workers,Execution Time 1,Execution Time 2,Execution Time 3\n4,20.0,,22.5\n\n\n")
    _write(f"{root}/n/experiments/2/measurements/data-200MB.csv",
           "Workers, Execution Time 1 ,Execution Time 2,Execution Time 3\n 6 , 30.25 ,31.0,\n")
    got = sorted(tuple(r) for r in sh.read_measurement_files(spark, root).collect())
    assert got[0] == ("n/experiments/1", 50, 1, 2, 10.5, 11.0, None)
    assert got[1] == ("n/experiments/1", 100, 1, 4, 20.0, None, 22.5)
    # padded header names and cells are trimmed before matching
    assert got[2] == ("n/experiments/2", 200, 1, 6, 30.25, 31.0, None)
