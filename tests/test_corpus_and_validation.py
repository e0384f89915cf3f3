"""The corpus by file, month and text order, misspellings, and checks of the run-time models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from conftest import assert_same, normalized
from pyspark.sql import functions as F

from lexiband.operators import files as fl
from lexiband.operators import runs as ru
from lexiband.operators import scaling as sc
from lexiband.operators import spelling as sp
from lexiband.operators import trials as tr
from lexiband.plans import file_queries as fq
from lexiband.plans import run_queries as rq
from lexiband.plans import text_queries as tq
from lexiband.plans import trial_queries as trq

STATED = [
    (fq, "file_band_profile"), (fq, "distinctive_words_per_file"), (fq, "vocabulary_growth"), (fq, "band_changes_by_month"), (fq, "word_pairs"),
    (fq, "spelling_review_job"), (rq, "scaling_model_validation"), (rq, "runs_to_repeat"), (rq, "run_time_changes"), (trq, "parameter_influence"), (trq, "tuned_settings_export"),
]


@pytest.mark.parametrize(("plans", "name"), STATED)
def test_query_equals_its_statement(spark, small_root, duck, plans, name):
    assert_same(getattr(plans, name)(spark, small_root), duck, getattr(plans, f"{name.upper()}_SQL"), digits=4)


def corpus(spark, rows):
    """Lines of text as (file_name, line_no, line, month)."""
    table = [(i, name, line_no, line, dt.datetime(2026, month, 3)) for i, (name, line_no, line, month) in enumerate(rows)]
    return spark.createDataFrame(table, "line_id long, file_name string, line_no long, line string, loaded_at timestamp_ntz")


def test_all_changes_in_order_give_the_bands(spark, small_root):
    state = set()
    for row in sorted(fq.band_changes_by_month(spark, small_root).collect(), key=lambda row: row.month):
        (state.add if row.change == "entered" else state.remove)((row.term, row.category))
    assert state == {(row.term, row.category) for row in tq.word_bands(spark, small_root).collect()}


def test_a_month_without_lines_changes_nothing(spark):
    found = fl.band_changes_by_month(corpus(spark, [("a", 1, "one one two", 1), ("a", 2, None, 2), ("a", 3, "two two", 4)])).collect()
    months = {row.month.month for row in found}
    assert months == {1, 4}
    assert {(row.term, row.rank, row.frequency) for row in found if row.month.month == 4} <= {("two", 0, 3), ("one", 1, 2)}


def test_profile_of_files_that_share_a_word(spark):
    rows = [(f"file{i}", 1, f"shared Shared own{'abcdefghij'[i % 10]}", 1) for i in range(60)] + [("blank", 1, None, 1), ("blank", 2, "12 !", 1)]
    found = {row.file_name: row for row in fl.file_band_profile(corpus(spark, rows)).collect()}
    assert len(found) == 61 and tuple(found["blank"])[1:] == (0, 0, 0, 0, 0)
    assert all((row.words, row.distinct_words) == (3, 2) and row.popular_words >= 2 for name, row in found.items() if name != "blank")


def test_growth_follows_the_order_of_the_text(spark):
    rows = [("b", 1, "late x", 1), ("a", 2, "two\none one", 1), ("a", 1, "One 1st, x", 1), ("Z", 9, "first", 1)]
    found = [(r.n, r.word_no, r.term, r.file_name, r.line_no) for r in fl.vocabulary_growth(corpus(spark, rows)).orderBy("n").collect()]
    assert found == [(1, 1, "first", "Z", 9), (2, 2, "one", "a", 1), (3, 3, "x", "a", 1), (4, 4, "two", "a", 2), (5, 7, "late", "b", 1)]


def test_best_words_are_picked_before_they_are_shuffled(spark, small_root):
    plan = fq.distinctive_words_per_file(spark, small_root)._jdf.queryExecution().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_band_stability_does_not_depend_on_row_order(spark, small_root):
    lines = tq.corpus(spark, small_root)
    one = normalized(fl.band_stability(lines, samples=10).collect())
    assert one == normalized(fl.band_stability(lines.repartition(5, "line"), samples=10).collect())
    assert {row[:2] for row in one} == {(r.term, r.category) for r in tq.word_bands(spark, small_root).collect()}


def test_files_are_taken_once_on_average(spark):
    taken = spark.range(20_000).selectExpr("cast(id as string) as name", "cast(id % 7 as int) as sample")
    times = np.array([row[0] for row in taken.select(fl.times_taken(F.col("name"), F.col("sample"))).collect()])
    assert times.mean() == pytest.approx(1, abs=0.03) and times.var() == pytest.approx(1, abs=0.06)


def test_counts_of_samples_follow_from_the_files_taken(spark):
    per_file = spark.createDataFrame([(f"f{i}" if i else None, term, i + 1) for i in range(6) for term in ("a", "b")[: 1 + i % 2]], "file_name string, term string, frequency long")
    drawn = per_file.withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(60)))).withColumn("times", fl.times_taken(F.col("file_name"), F.col("sample")))
    one_by_one = drawn.filter("times > 0").groupBy("sample", "term").agg(F.sum(F.col("frequency") * F.col("times")).alias("frequency"))
    assert normalized(fl.sampled_counts(per_file, 60).collect()) == normalized(one_by_one.collect())


def test_a_word_in_one_file_only_keeps_its_band_if_the_file_is_taken(spark):
    rows = [("one", 1, "only " * 50, 1), *((f"f{i}", 1, "common words here", 1) for i in range(30))]
    found = {(r.term, r.category): r.share for r in fl.band_stability(corpus(spark, rows), samples=200).collect()}
    assert found["only", "popular"] == pytest.approx(1 - np.exp(-1), abs=0.12)


def test_one_edit_is_a_letter_or_a_swap(spark):
    words = {"ample": 1, "mple": 0, "amples": 0, "ampla": 0, "apmle": 0, "amlpe": 0, "mplea": 0, "apmel": 0, "aple": 0, "ammple": 0, "elpma": 0, "amppl": 0}
    ranked = spark.createDataFrame([(term, i, 1, bool(good)) for i, (term, good) in enumerate(words.items())], "term string, rank long, frequency long, popular boolean")
    assert {r.term for r in sp.suggestions(ranked).collect()} == {"mple", "amples", "ampla", "apmle", "amlpe", "aple", "ammple"}


def observed(spark, rows):
    """Runs as (experiment, size, executors, seconds)."""
    runs = spark.createDataFrame(rows, "experiment_id string, size_mb int, executors int, seconds double")
    return sc.observations(runs, "size_mb", "executors", "seconds", keep=("size_mb",))


def test_models_are_validated_on_sizes_left_out(spark):
    random = np.random.default_rng(3)
    rows = [("x", w, e, 20 + w * (0.1 + 0.9 / e) + float(random.normal())) for w in (100, 200, 500, 1_000) for e in (1, 2, 4) for _ in range(3)]
    rows[5] = (*rows[5][:3], 9_000.0)
    found = {(r.size_mb, r.model): r for r in sc.validate(observed(spark, [*rows, ("one size", 100, 1, 5.0), ("two sizes", 100, 1, 5.0), ("two sizes", 200, 2, 9.0)])).collect() if r.experiment_id == "x"}
    assert len(found) == 8
    for (size, model), row in found.items():
        columns = lambda some: np.array([[w, w / e, 1.0][: 2 if model == "amdahl" else 3] for _, w, e, _ in some])
        times = lambda some: np.array([t for *_, t in some])
        held, others = [r for r in rows if r[1] == size], [r for r in rows if r[1] != size]
        left = times(held) - columns(held) @ np.linalg.lstsq(columns(others), times(others), rcond=None)[0]
        assert (row.n_runs, row.mse, row.bias) == (9, pytest.approx((left**2).mean()), pytest.approx(left.mean(), abs=1e-6))


def test_a_robust_fit_ignores_a_far_run(spark):
    random = np.random.default_rng(4)
    rows = [(name, w, e, 40 + 0.9 * w * (0.05 + 0.95 / e) + float(random.normal())) for name in ("clean", "far") for w in (100, 200, 500) for e in (2, 4, 6) for _ in range(3)]
    rows[-1] = (*rows[-1][:3], 1_000.0)
    obs = observed(spark, [*rows, ("one count", 100, 2, 5.0), ("one count", 200, 2, 9.0)])
    plain, robust = ({r.experiment_id: r for r in some.collect()} for some in (sc.fit(obs, "overhead"), sc.robust_fit(obs, "overhead")))
    assert abs(robust["clean"].c - 0.9) < 0.05 and abs(robust["far"].c - 0.9) < abs(plain["far"].c - 0.9) / 10
    assert robust["far"].n_obs == 27 and robust["one count"].c is None and robust["one count"].n_obs == 2


def test_missing_and_failed_runs_are_to_be_repeated(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(1, "x", 100, 1, 1, start, 5.0), (2, "x", 200, 2, 1, start, None), (3, "x", 100, 1, 2, start, None), (4, "x", 100, 1, 2, start, 4.0), (5, "y", 100, 1, 1, start, 1.0)]
    runs = spark.createDataFrame(rows, "run_id long, experiment_id string, size_mb int, executors int, rep int, started_at timestamp_ntz, seconds double")
    found = {tuple(r)[1:] for r in ru.runs_to_repeat(runs).collect()}
    assert found == {(200, 2, 1, "failed"), (200, 2, 2, "missing"), (100, 2, 1, "missing"), (100, 2, 2, "missing"), (200, 1, 1, "missing"), (200, 1, 2, "missing")}


def test_settings_files_hold_a_line_per_setting(spark, small_root, tmp_path):
    dest = str(tmp_path / "settings")
    settings = trq.tuned_settings_export(spark, small_root, dest).collect()
    files = [os.path.join(folder, name) for folder, _, names in os.walk(dest) for name in names if name.startswith("part-")]
    assert len(files) == len({r.experiment_id for r in settings})
    lines = [line for path in files for line in open(path, encoding="utf-8").read().splitlines()]
    assert len(lines) == len(settings)
    whole = [r for r in settings if r.value == int(r.value)]
    assert {f"{r.conf_key}={int(r.value)}{r.unit}" for r in whole} <= set(lines)


def test_settings_are_in_order_and_whole_numbers_have_no_point(spark):
    rows = [("x", 2, "b", 0.25, ""), ("x", 1, "a", 6.0, "s")]
    settings = spark.createDataFrame(rows, "experiment_id string, pos int, conf_key string, value double, unit string")
    assert tr.setting_lines(settings).first().lines == "a=6s\nb=0.25"
