"""Physical plans: pruned scans, no Python in the text path, no vocabulary in one partition."""

from __future__ import annotations

import re

import pytest

from lexiband.plans import run_queries as rq
from lexiband.plans import text_queries as tq


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def plan_nodes(plan: str) -> list[str]:
    """The per-node detail blocks of a formatted plan."""
    return [block for block in re.split(r"\n\s*\n", plan) if re.match(r"\(\d+\) ", block.strip())]


@pytest.mark.parametrize("name", ["word_counts", "letter_counts", "corpus_summary", "tokenize_job"])
def test_text_scans_read_only_the_text_column(spark, small_root, capsys, name):
    plan = formatted_plan(getattr(tq, name)(spark, small_root), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("loaded_at" not in s and "file_name" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(line)]" in plan


@pytest.mark.parametrize("name", ["word_counts", "word_bands", "band_report", "corpus_summary", "letter_bands"])
def test_no_python_in_the_text_path(spark, small_root, capsys, name):
    plan = formatted_plan(getattr(tq, name)(spark, small_root), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["word_bands", "rank_words", "band_report"])
def test_vocabulary_never_goes_through_one_partition(spark, small_root, capsys, name):
    plan = formatted_plan(getattr(tq, name)(spark, small_root), capsys)
    single = [n for n in plan_nodes(plan) if "Arguments: SinglePartition" in n]
    # Only the block table (one row per range partition) is gathered in one place.
    for node in single:
        inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", node).group(1)
        assert "term" not in inputs and "__part" in inputs


def test_fits_are_aggregations_without_python(spark, small_root, capsys):
    plan = formatted_plan(rq.fit_amdahl_overhead(spark, small_root), capsys)
    assert "HashAggregate" in plan and "EvalPython" not in plan
    assert "Window" not in plan


def test_words_and_letters_come_from_one_scan(spark, small_root, capsys):
    from lexiband.operators import counts as ct

    plan = formatted_plan(ct.unit_counts(tq.corpus(spark, small_root)), capsys)
    scans = [n for n in plan_nodes(plan) if re.match(r"\(\d+\) Scan parquet", n.strip())]
    assert len(scans) == 1
    summary = formatted_plan(tq.corpus_summary(spark, small_root), capsys)
    # the summary reads the text once as well
    assert summary.count("ReadSchema: struct<line:string>") == 1
