"""Written outputs read back exactly: empty tables, numeric names, repeated ingests, time zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexiband.operators import counts as ct
from lexiband.operators import runs as ru
from lexiband.operators import scaling as sc
from lexiband.operators import sheets as sh
from lexiband.plans import sheet_queries as sq
from lexiband.plans import text_jobs as tj
from lexiband.plans import trial_queries as trq
from lexiband.sources.tables import SCHEMAS
from lexiband.streaming import ingest as ig
from lexiband.streaming import jobs as sj


def _tables(spark, root, **rows):
    """A folder of tables with the given rows; all others are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


PARAMS = [(i + 1, name, 1.0, 2.0, False, "", "key") for i, name in enumerate(trq.PARAM_NAMES)]


@pytest.mark.parametrize(
    "query",
    [tj.text_band_job, tj.write_bands, tj.text_band_job_per_file, sq.write_measurements, sq.measurement_sheet_export, sq.scaling_fit_job, trq.write_trials],
)
def test_writing_jobs_return_no_rows_for_empty_tables(spark, tmp_path, query):
    root = _tables(spark, tmp_path / "tables", tuning_params=PARAMS)
    assert query(spark, root).collect() == []


def test_numeric_file_names_stay_apart(spark, tmp_path):
    loaded = dt.datetime(2026, 1, 5)
    lines = [(1, "001", 1, "apple", loaded), (2, "1", 1, "pear", loaded)]
    root = _tables(spark, tmp_path / "tables", corpus_lines=lines)
    words = {(r.file_name, r.term) for r in tj.text_band_job_per_file(spark, root).where("unit = 'word'").collect()}
    assert words == {("001", "apple"), ("1", "pear")}


def test_export_refuses_an_existing_destination(spark, tmp_path):
    with pytest.raises(FileExistsError):
        sq.measurement_sheet_export(spark, "unused", str(tmp_path))


RUN = ("n/1", "data-50MB.txt", 50, 2, 1)


def _runs(spark, ids, seconds):
    start = dt.datetime(2026, 3, 29, 2, 30)
    return spark.createDataFrame([(i, *RUN, start, s, start) for i, s in zip(ids, seconds)], SCHEMAS["run_log"])


def test_a_second_ingest_adds_only_new_runs(spark, tmp_path):
    table = str(tmp_path / "table")
    for part, (ids, seconds) in enumerate([((1, 2), (5.0, None)), ((1, 2, 3), (5.0, None, 7.0))]):
        source = str(tmp_path / f"source{part}")
        _runs(spark, ids, seconds).write.parquet(source)
        ig.start_ingest(sj.read_stream(spark, source, SCHEMAS["run_log"]), table, str(tmp_path / f"checkpoint{part}")).awaitTermination()
    assert sorted(r.run_id for r in ig.runs_table(spark, table).collect()) == [1, 3]
    assert [(r.run_id, r.reason) for r in ig.quarantine_table(spark, table).collect()] == [(2, "failed")]


def test_a_sink_belongs_to_one_checkpoint(spark, tmp_path):
    os.makedirs(tmp_path / "sink")
    source = str(tmp_path / "source")
    _runs(spark, [1], [5.0]).write.parquet(source)
    with pytest.raises(ValueError):
        sj.start_run_stats(sj.read_stream(spark, source, SCHEMAS["run_log"]), str(tmp_path / "sink"), str(tmp_path / "new"))


def test_start_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert ru.pivot_start_times(_runs(spark, [1], [5.0])).first().started_1 == "29/03/2026 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rejected_tokens_count_as_letters_only(spark):
    rows = spark.createDataFrame([("abba 12 http://a.b/x1 abba",), ("7 7b",)], "line string")
    got = {(r.unit, r.term): r.frequency for r in ct.unit_counts(rows).collect()}
    assert got["word", "abba"] == 2 and ("word", "12") not in got
    assert (got["letter", "a"], got["letter", "b"], got["letter", "t"], got["letter", "x"]) == (5, 6, 2, 1)


def writing_tasks(folder):
    """Numbers of the tasks that wrote the files under a folder."""
    return {path.name.split("-")[1] for path in folder.rglob("part-*")}


def test_many_small_files_are_shared_between_tasks(spark, small_root, tmp_path):
    sq.write_measurements(spark, small_root, f"{tmp_path}/sheets")
    sq.measurement_sheet_export(spark, small_root, f"{tmp_path}/export")
    trq.tuned_settings_export(spark, small_root, f"{tmp_path}/settings")
    tj.text_band_job_per_file(spark, small_root, f"{tmp_path}/bands")
    for name in ("sheets", "export/timings", "export/start_times", "settings", "bands"):
        assert len(writing_tasks(tmp_path / name)) > 1, name


def test_grids_are_made_after_the_shuffle_and_in_several_tasks(spark):
    models = spark.range(40).selectExpr("cast(id as string) as experiment_id", "1.0D as c", "0.5D as p", "0.0D as k").groupBy("experiment_id").agg(*[F.max(name).alias(name) for name in "cpk"])
    grid = sc.predict_grid(models, "amdahl")
    parts = grid.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("rows"), F.countDistinct("experiment_id").alias("models")).collect()
    assert len(parts) > 1 and sum(part.models for part in parts) == 40
    assert all(part.rows == 5_000 * part.models for part in parts)


def test_each_models_grid_is_written_without_sorting_it(spark, small_root, tmp_path):
    sq.scaling_fit_job(spark, small_root, f"{tmp_path}/fit")
    models = spark.read.parquet(f"{tmp_path}/fit/models").where("c is not null").groupBy("model").count()
    grid = spark.read.parquet(f"{tmp_path}/fit/grid").groupBy("model").count()
    assert {(row.model, row[1]) for row in grid.collect()} == {(row.model, 5_000 * row[1]) for row in models.collect()}
    assert (tmp_path / "fit/grid/model=amdahl/_SUCCESS").exists()


def files_under(folder):
    return sorted(str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file())


def test_each_sheet_is_one_file_and_reads_back_whatever_its_name(spark, tmp_path):
    names = ["a/b=c%d", "x [1]^{2}", "é:'q\"#?*\\", "", None]
    rows = [(name, 100 * size, row, 2 * row, 0.1 * row, None, 1e-7) for name in names for size in (1, 2) for row in (2, 1)]
    sheets = spark.createDataFrame(rows, "experiment_id string, size_mb int, row_no int, workers int, seconds_1 double, seconds_2 double, seconds_3 double")
    sh.write_sheets(sheets, f"{tmp_path}/sheets", 3, with_row=True)
    back = sh.read_sheets(spark, f"{tmp_path}/sheets", 3, with_row=True).collect()
    # A folder name can't tell an empty name from none.
    assert sorted(map(repr, map(tuple, back))) == sorted(repr((row[0] or None, *row[1:])) for row in rows)
    # Null and empty names share their two sheets; no checksum files lie beside the sheets.
    files = files_under(tmp_path / "sheets")
    assert len(files) == 9 and files[0] == "_SUCCESS" and all(name.endswith(".csv") for name in files[1:])
    text = next((tmp_path / "sheets").glob("experiment_id=a%2Fb%3Dc%25d/size_mb=100/*")).read_text()
    assert text == "Row,Workers,Execution Time 1,Execution Time 2,Execution Time 3\n1,2,0.1,,1.0E-7\n2,4,0.2,,1.0E-7\n"
    with pytest.raises(AnalysisException, match="already exists"):
        sh.write_sheets(sheets, f"{tmp_path}/sheets", 3, with_row=True)


def test_each_search_has_one_settings_file_and_nothing_beside_it(spark, small_root, tmp_path):
    settings = trq.tuned_settings_export(spark, small_root, f"{tmp_path}/settings").collect()
    files = files_under(tmp_path / "settings")
    assert len(files) == 1 + len({row.experiment_id for row in settings}) and all(name.endswith(".txt") for name in files[1:])
    with pytest.raises(AnalysisException, match="already exists"):
        trq.tuned_settings_export(spark, small_root, f"{tmp_path}/settings")
