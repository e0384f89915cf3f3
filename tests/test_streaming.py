"""Streaming jobs fed file by file, stopped and restarted, against the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from conftest import normalized
from lexiband.operators import bands as bo
from lexiband.operators import counts as ct
from lexiband.operators import runs as ru
from lexiband.sources.tables import CORPUS_LINES, RUN_LOG, read_table
from lexiband.streaming import ingest as ig
from lexiband.streaming import jobs as sj


def _slices(df, order_col, n):
    """The table cut into n slices in arrival order (late rows land in later slices)."""
    ranked = df.withColumn("__slice", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("__slice") == i).drop("__slice") for i in range(1, n + 1)]


def test_word_counts_survive_a_restart(spark, small_root, tmp_path):
    lines = read_table(spark, small_root, "corpus_lines")
    slices = _slices(lines, "loaded_at", 4)
    source, sink, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in (0, 1):
        slices[i].write.mode("append").parquet(source)
    sj.start_word_counts(sj.read_stream(spark, source, CORPUS_LINES, 1), sink, ck).awaitTermination()
    # more files arrive while the job is stopped; the restart picks up from its checkpoint
    for i in (2, 3):
        slices[i].write.mode("append").parquet(source)
    sj.start_word_counts(sj.read_stream(spark, source, CORPUS_LINES, 1), sink, ck).awaitTermination()
    # restarting with nothing new changes nothing
    sj.start_word_counts(sj.read_stream(spark, source, CORPUS_LINES, 1), sink, ck).awaitTermination()
    got = normalized(tuple(r) for r in sj.word_counts_now(spark, sink).collect())
    assert got == normalized(tuple(r) for r in ct.word_counts(lines).collect())


def test_letter_counts_and_bands_stream(spark, small_root, tmp_path):
    lines = read_table(spark, small_root, "corpus_lines")
    source = str(tmp_path / "src")
    for part in _slices(lines, "loaded_at", 3):
        part.write.mode("append").parquet(source)
    stream = sj.read_stream(spark, source, CORPUS_LINES, 1)
    sj.start_letter_counts(stream, str(tmp_path / "letters"), str(tmp_path / "ck1")).awaitTermination()
    got = normalized(tuple(r) for r in sj.letter_counts_now(spark, str(tmp_path / "letters")).collect())
    assert got == normalized(tuple(r) for r in ct.letter_counts(lines).collect())
    stream = sj.read_stream(spark, source, CORPUS_LINES, 1)
    sj.start_word_bands(stream, str(tmp_path / "bands"), str(tmp_path / "ck2")).awaitTermination()
    got = normalized(tuple(r) for r in sj.word_bands_now(spark, str(tmp_path / "bands")).collect())
    assert got == normalized(tuple(r) for r in bo.word_bands(lines).collect())


def test_run_stats_and_ingest_count_late_copies_once(spark, small_root, tmp_path):
    log = read_table(spark, small_root, "run_log")
    # copies of some runs delivered again in the last slice
    copies = log.where(F.col("run_id") % 7 == 0)
    slices = _slices(log, "logged_at", 3)
    slices[-1] = slices[-1].unionByName(copies)
    source = str(tmp_path / "src")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    for i, part in enumerate(slices):
        part.write.mode("append").parquet(source)
        ig.start_ingest(sj.read_stream(spark, source, RUN_LOG, 1), table, ck).awaitTermination()
    runs = ru.distinct_runs(log)
    valid = runs.where(ig.invalid_reason(runs).isNull()).select(*ig.RUN_COLUMNS)
    got = ig.runs_table(spark, table)
    assert got.count() == got.select("run_id").distinct().count()
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in valid.collect())
    quarantined = ig.quarantine_table(spark, table)
    assert quarantined.count() == runs.count() - valid.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0

    sj.start_run_stats(sj.read_stream(spark, source, RUN_LOG, 1), str(tmp_path / "stats"), str(tmp_path / "ck2")).awaitTermination()
    got = normalized((tuple(r) for r in sj.run_stats_now(spark, str(tmp_path / "stats")).collect()), 6)
    assert got == normalized((tuple(r) for r in ru.run_stats(runs).collect()), 6)


def test_word_bands_are_published_after_every_batch(spark, small_root, tmp_path):
    lines = read_table(spark, small_root, "corpus_lines")
    slices = _slices(lines, "loaded_at", 3)
    source, sink, ck = str(tmp_path / "src"), str(tmp_path / "bands"), str(tmp_path / "ck")
    for part in slices:
        part.write.mode("append").parquet(source)
    sj.start_word_bands(sj.read_stream(spark, source, CORPUS_LINES, 1), sink, ck).awaitTermination()
    published = spark.read.parquet(sink)
    batches = sorted(r[0] for r in published.select("batch_id").distinct().collect())
    assert len(batches) == 3
    # after batch i the bands are those of the rows that had arrived by then
    arrived = None
    for batch_id, part in zip(batches, slices):
        arrived = part if arrived is None else arrived.unionByName(part)
        got = normalized(tuple(r) for r in published.where(F.col("batch_id") == batch_id).drop("batch_id").collect())
        assert got == normalized(tuple(r) for r in bo.word_bands(arrived).collect())
