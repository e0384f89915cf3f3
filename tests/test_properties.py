"""Properties checked against plain-Python versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiband.functions.text import CONTROL
from lexiband.operators import counts as ct
from lexiband.operators import sheets as sh
from lexiband.plans import sheet_queries as sq
from lexiband.sources.tables import read_table

# Pieces the random texts (made up for these tests) are built from: letters, delimiters of both
# profiles, control characters, line breaks, digits, accented and non-Latin letters, other spaces.
PIECES = list("abcdeXYZ") + list(" ,.;:?!“”()'[]{}_-\"") + ["\t", "\x0c", "\x00", "\r\n", "\r", "\n"] + list(
    "09éßΣж 　/@’"
)
JOB_DELIMS = re.compile(r"[ ,.;:?!“”()'\[\]{}_-]")
REPORT_DELIMS = re.compile(r'[ ,.;:?!"()\[\]{}_-]')


def python_words(texts, delims):
    """The job's rules written directly in Python."""
    words = Counter()
    for value in texts:
        if value is None:
            continue
        for line in re.split(r"\r\n|\r|\n", value.lower()):
            for token in delims.split(line.strip(CONTROL)):
                if re.fullmatch(r"[a-z]+", token):
                    words[token] += 1
    return words


def random_texts(seed, n=300):
    rng = random.Random(seed)
    out = [None, "", "   "]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("profile,delims", [("job", JOB_DELIMS), ("report", REPORT_DELIMS)])
def test_word_counts_match_plain_python(spark, seed, profile, delims):
    texts = random_texts(seed)
    df = spark.createDataFrame([(t,) for t in texts], "line string").repartition(5)
    got = {r.term: r.frequency for r in ct.word_counts(df, profile=profile).collect()}
    assert got == dict(python_words(texts, delims))


@pytest.mark.parametrize("seed", [4, 5])
def test_letter_counts_match_plain_python(spark, seed):
    texts = random_texts(seed)
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    expected = Counter(ch for t in texts if t for ch in t.lower() if "a" <= ch <= "z")
    assert {r.term: r.frequency for r in ct.letter_counts(df).collect()} == dict(expected)
    units = {(r.unit, r.term): r.frequency for r in ct.unit_counts(df).collect()}
    assert {t: f for (u, t), f in units.items() if u == "letter"} == dict(expected)
    assert {t: f for (u, t), f in units.items() if u == "word"} == dict(python_words(texts, JOB_DELIMS))


def test_letter_total_equals_letters_of_the_corpus(spark, small_root):
    lines = read_table(spark, small_root, "corpus_lines")
    total = ct.letter_counts(lines).agg(F.sum("frequency")).first()[0]
    expected = sum(
        1 for r in lines.select("line").collect() if r.line for ch in r.line.lower() if "a" <= ch <= "z"
    )
    assert total == expected


def test_unpivot_undoes_the_sheet_layout(spark, small_root):
    rows = sq.sheet_rows(spark, small_root)
    keys = ["experiment_id", "size_mb", "row_no", "workers"]
    back = (
        sh.unpivot_sheet(rows)
        .groupBy(*keys)
        .pivot("rep", [1, 2, 3])
        .agg(F.first("seconds"))
        .select(*keys, *[F.col(str(r)).alias(f"seconds_{r}") for r in (1, 2, 3)])
    )
    with_time = rows.where(F.coalesce("seconds_1", "seconds_2", "seconds_3").isNotNull())
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, with_time.collect()), key=repr)


def test_band_bounds_equal_exact_decimal_rounding(spark):
    from fractions import Fraction
    import math

    from lexiband.functions import bands as bd

    n = F.col("id")
    got = spark.range(0, 200_001).select(n.alias("n"), *bd.thresholds(n)).collect()
    for r in got[::97] + got[-50:]:
        k = r.n
        assert r.popular_hi == math.ceil(Fraction(5, 100) * k)
        assert r.common_lo == math.floor(Fraction(475, 1000) * k)
        assert r.common_hi == math.ceil(Fraction(525, 1000) * k)
        assert r.rare_lo == math.floor(Fraction(95, 100) * k)
    # every n, checked inside Spark against the same rule written with decimals
    exact = spark.range(0, 200_001).select(
        F.col("id").alias("n"),
        F.ceil(F.col("id").cast("decimal(20,0)") * F.lit(0.05).cast("decimal(5,3)")).alias("p"),
        F.floor(F.col("id").cast("decimal(20,0)") * F.lit(0.475).cast("decimal(5,3)")).alias("cl"),
        F.ceil(F.col("id").cast("decimal(20,0)") * F.lit(0.525).cast("decimal(5,3)")).alias("ch"),
        F.floor(F.col("id").cast("decimal(20,0)") * F.lit(0.95).cast("decimal(5,3)")).alias("r"),
    )
    ours = spark.range(0, 200_001).select(F.col("id").alias("n"), *bd.thresholds(F.col("id")))
    joined = ours.join(exact, "n")
    bad = joined.where(
        (F.col("popular_hi") != F.col("p")) | (F.col("common_lo") != F.col("cl"))
        | (F.col("common_hi") != F.col("ch")) | (F.col("rare_lo") != F.col("r"))
    )
    assert bad.count() == 0
