"""Merge a raw run log into a clean runs table, batch by batch.

The stream is de-duplicated by run_id in Spark's state store (no watermark), so a run_id
reaches the table once however late a re-delivered copy arrives, and no batch has to look
at earlier ones. Each micro-batch of first-seen runs is split into valid runs and quarantined
rows with a reason, and writes only its own ``ingest=.../batch_id=N`` folders, overwriting them
if the batch is replayed after a stop. With the checkpointed offsets and state, a restart loses
nothing and duplicates nothing. An ingest is named after its checkpoint folder, so a second one
into the same table never touches the first one's batches, and reading returns each run once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


RUN_COLUMNS = ("run_id", "experiment_id", "size_mb", "executors", "rep", "started_at", "seconds")


def invalid_reason(df: DataFrame) -> Column:
    """Why a run record is not a valid run, or null when it is one."""
    expected_file = F.format_string("data-%dMB.txt", F.col("size_mb"))
    return (
        F.when(F.col("seconds").isNull(), F.lit("failed"))
        .when(F.col("seconds") <= 0, F.lit("non_positive_seconds"))
        .when(~F.col("input_file").eqNullSafe(expected_file), F.lit("input_file_mismatch"))
    )


def merge_batch(batch: DataFrame, batch_id: int, table: str, ingest: str) -> None:
    """Write one batch of first-seen run records to ``table``/runs and ``table``/quarantine."""
    # Both outputs come from the same batch; it is kept while they are written.
    tagged = batch.withColumn("reason", invalid_reason(batch)).persist()
    try:
        for name, rows in (
            ("runs", tagged.where(F.col("reason").isNull()).select(*RUN_COLUMNS)),
            ("quarantine", tagged.where(F.col("reason").isNotNull())),
        ):
            rows.write.mode("overwrite").parquet(f"{table}/{name}/ingest={ingest}/batch_id={batch_id}")
    finally:
        tagged.unpersist()


def start_ingest(run_log: DataFrame, table: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start merging a stream of run records into ``table``."""
    first_seen = run_log.dropDuplicates(["run_id"])
    ingest = "i" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    writer = (
        first_seen.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table, ingest))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def runs_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean runs table: one row per valid run_id."""
    return spark.read.parquet(f"{table}/runs").select(*RUN_COLUMNS).distinct()


def quarantine_table(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined run records with their reason, one row per run_id."""
    return spark.read.parquet(f"{table}/quarantine").drop("ingest", "batch_id").distinct()
