"""Tokenizing and band edge cases on small corpora built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiband.operators import bands as bo
from lexiband.operators import counts as ct
from lexiband.operators import ranking as rk
from lexiband.operators import tokens as tk

# (text, words under job, words under report, letter total)
TOKEN_CASES = [
    ("Rain, rain; RAIN-fall_rate (low)", "rain rain rain fall rate low", "rain rain rain fall rate low", 23),
    ("the miller's wheel", "the miller s wheel", "the wheel", 15),
    ('an "old" mill', "an mill", "an old mill", 9),
    ("a “new” mill", "a new mill", "a mill", 8),
    ("x9 a+b café end.", "end", "end", 9),
    ("\tleft\tright mid\t", "mid", "mid", 12),
    ("one\ntwo", "one two", "one two", 6),
    ("one\r\ntwo\rthree", "one two three", "one two three", 11),
    ("Kelvin İstanbul", "kelvin", "kelvin", 14),
]


def corpus_of(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


@pytest.mark.parametrize("text,job,report,letters", TOKEN_CASES)
def test_tokenizing(spark, text, job, report, letters):
    df = corpus_of(spark, text)
    for profile, expected in (("job", job), ("report", report)):
        got = sorted(r.term for r in ct.words(df, profile=profile).collect())
        assert got == sorted(expected.split()), profile
    total = ct.letter_counts(df).agg(F.sum("frequency")).first()[0]
    assert total == letters


def test_null_and_empty_values_contribute_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \t "), (4, "a")], "line_id bigint, line string")
    assert [tuple(r) for r in ct.word_counts(df).collect()] == [("a", 1)]
    lines = tk.read_lines(df).orderBy("line_id", "piece").collect()
    assert [(r.line_id, r.piece, r.line) for r in lines] == [(2, 1, ""), (3, 1, " \t "), (4, 1, "a")]


def test_read_lines_keeps_empty_lines(spark):
    df = corpus_of(spark, "a\r\n\r\nb\n")
    got = [(r.piece, r.line) for r in tk.read_lines(df).orderBy("piece").collect()]
    assert got == [(1, "a"), (2, ""), (3, "b"), (4, "")]


def vocabulary(spark, n):
    """n made-up distinct terms with strictly decreasing frequencies."""
    rows = [(f"t{i:03d}", n - i) for i in range(n)]
    return spark.createDataFrame(rows, "term string, frequency bigint")


# (n, base, popular, common, rare) as rank lists
BAND_CASES = [
    (1, 0, [0], [0], [0]),
    (4, 0, [0, 1], [1, 2, 3], [3]),
    (5, 0, [0, 1], [2, 3], [4]),
    (26, 0, [0, 1, 2], [12, 13, 14], [24, 25]),
    (40, 0, [0, 1, 2], [19, 20, 21], [38, 39]),
    (1, 1, [1], [1], [1]),
    (26, 1, [1, 2], [12, 13, 14], [24, 25, 26]),
]


@pytest.mark.parametrize("n,base,popular,common,rare", BAND_CASES)
def test_band_membership(spark, n, base, popular, common, rare):
    ranked = rk.rank_terms(vocabulary(spark, n), base=base)
    rows = bo.select_bands(ranked).collect()
    for category, expected in (("popular", popular), ("common", common), ("rare", rare)):
        assert sorted(r.rank for r in rows if r.category == category) == expected


def test_empty_vocabulary(spark):
    empty = spark.createDataFrame([], "line_id bigint, line string")
    assert bo.word_bands(empty).count() == 0
    assert [tuple(r) for r in ct.band_thresholds(ct.word_counts(empty)).collect()] == [(0, 0, 0, 0, 0)]
    summary = {r.unit: tuple(r)[1:] for r in ct.corpus_summary(empty).collect()}
    assert summary == {"word": (0, 0, 0, 0, 0, 0), "letter": (0, 0, 0, 0, 0, 0)}


def test_rank_ties_break_alphabetically(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "term string, frequency bigint")
    got = [(r.term, r.rank) for r in rk.rank_terms(df).orderBy("rank").collect()]
    assert got == [("c", 0), ("a", 1), ("b", 2), ("d", 3)]


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_rank_does_not_depend_on_partitioning(spark, parts):
    rows = [(f"w{i % 97}-{i}", (i * 7919) % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "term string, frequency bigint").repartition(parts)
    got = {r.term: r.rank for r in rk.exact_rank(df, rk.frequency_order(), num_partitions=parts).collect()}
    expected = {t: i for i, (t, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_grouped_rank_with_a_hot_group(spark):
    # one group holds most rows; every group is ranked on its own
    rows = [("hot", f"t{i:05d}", i % 11) for i in range(3000)] + [
        (f"g{g}", f"t{i}", i) for g in range(20) for i in range(g + 1)
    ]
    df = spark.createDataFrame(rows, "grp string, term string, frequency bigint")
    got = {(r.grp, r.term): (r.rank, r.n) for r in rk.rank_terms(df, by=("grp",)).collect()}
    for grp in {g for g, _, _ in rows}:
        members = sorted([r for r in rows if r[0] == grp], key=lambda r: (-r[2], r[1]))
        for i, (_, term, _) in enumerate(members):
            assert got[(grp, term)] == (i, len(members))


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_grouped_rank_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(rk, "MAX_BROADCAST_BLOCKS", limit)
    rows = [(f"g{i % 5}", f"t{i:04d}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, term string, frequency bigint")
    got = {(r.grp, r.term): r.rank for r in rk.rank_terms(df, by=("grp",)).collect()}
    for grp in {g for g, _, _ in rows}:
        members = sorted([r for r in rows if r[0] == grp], key=lambda r: (-r[2], r[1]))
        assert [got[(grp, t)] for _, t, _ in members] == list(range(len(members)))


@pytest.mark.parametrize("advisory", ["1k", "16k"])
def test_rank_when_adaptive_execution_merges_range_partitions(spark, advisory):
    # Small sizes make adaptive execution merge some of the 8 range partitions (16k gives 4)
    # or none (1k), instead of folding this small input into one.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = [(f"w{(i * 7919) % 5003:05d}", (i * 31) % 17) for i in range(5003)]
        df = spark.createDataFrame(rows, "term string, frequency bigint").repartition(6)
        ranked = rk.rank_terms(df)
        got = {r.term: (r.rank, r.n) for r in ranked.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {t: (i, len(rows)) for i, (t, _) in enumerate(expected)}
