"""Structured Streaming versions of the counting jobs.

Each job reads new files of a table as they arrive, keeps its running result in Spark's state
store, and publishes every micro-batch through ``foreachBatch`` into a folder keyed by batch id.
A batch that is replayed after a failure overwrites its own folder, and the checkpoint holds
the source offsets and the state, so a restart neither loses nor double-counts rows. No
watermark is set: rows that arrive hours or weeks late still count, which is what the results
promise. The price is state that grows with the number of distinct keys (words, run ids);
on a cluster, point ``spark.sql.streaming.stateStore.providerClass`` at the RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexiband.operators import bands as bo
from lexiband.operators import counts as ct
from lexiband.operators import ranking as rk
from lexiband.operators import runs as ru
from lexiband.session import is_directory, path_exists

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_directory(spark, path):
        # A file stream watches a folder: watch the file's folder, keeping only that file.
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder or "."
    return reader.parquet(path)


def _publisher(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    return publish


def _start(
    updates: DataFrame, sink: str, checkpoint: str, mode: str, transform=None, available_now: bool = True
) -> StreamingQuery:
    spark = updates.sparkSession
    if path_exists(spark, sink) and not path_exists(spark, checkpoint):
        raise ValueError(f"{sink} holds the batches of another checkpoint; use a new sink for a new checkpoint")
    writer = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(_publisher(sink, transform))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Fold published updates into the current table: each key's values from its latest batch."""
    published = spark.read.parquet(sink)
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("__latest")
    return published.groupBy(*keys).agg(latest).select(*keys, *[f"__latest.{v}" for v in values])


# --------------------------------------------------------------------------- word and letter counts


def start_word_counts(lines: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Running word counts of a stream of text lines; each batch publishes the words it changed."""
    counts = ct.word_counts(lines)
    return _start(counts, sink, checkpoint, "update", available_now=available_now)


def word_counts_now(spark: SparkSession, sink: str) -> DataFrame:
    """The current word counts folded from the published batches."""
    return latest_per_key(spark, sink, ["term"], ["frequency"])


def start_letter_counts(lines: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Running counts of the letters a-z; the state holds at most 26 keys."""
    return _start(ct.letter_counts(lines), sink, checkpoint, "update", available_now=available_now)


def letter_counts_now(spark: SparkSession, sink: str) -> DataFrame:
    """The current letter counts folded from the published batches."""
    return latest_per_key(spark, sink, ["term"], ["frequency"])


# --------------------------------------------------------------------------- bands


def _bands_of(counts: DataFrame) -> DataFrame:
    return bo.select_bands(rk.rank_terms(counts))


def start_word_bands(lines: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Refreshed word bands after every batch.

    The running counts are kept in complete mode, so each batch sees every word; the bands
    are then cut with the same exact distributed ranking as the batch job and published as
    that batch's folder. Ranks can shift anywhere when one count changes, so a full re-rank of
    the (much smaller than the text) vocabulary is the honest cost of a refresh.
    """
    counts = ct.word_counts(lines)
    return _start(counts, sink, checkpoint, "complete", transform=_bands_of, available_now=available_now)


def word_bands_now(spark: SparkSession, sink: str) -> DataFrame:
    """The bands published by the latest batch."""
    published = spark.read.parquet(sink)
    last = published.agg(F.max(BATCH)).first()[0]
    return published.where(F.col(BATCH) == last).drop(BATCH)


# --------------------------------------------------------------------------- run statistics


def start_run_stats(run_log: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Running per-cell statistics of a stream of run records, each run_id counted once.

    De-duplication keeps every run_id seen in state (no watermark), so a copy that arrives
    days later is still dropped.
    """
    stats = ru.run_stats(run_log.dropDuplicates(["run_id"]))
    return _start(stats, sink, checkpoint, "update", available_now=available_now)


def run_stats_now(spark: SparkSession, sink: str) -> DataFrame:
    """The current run statistics folded from the published batches."""
    return latest_per_key(spark, sink, list(ru.CELL), ["n_runs", "mean_seconds", "std_seconds"])
