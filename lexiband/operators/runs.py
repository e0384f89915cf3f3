"""Operators over logs of timed runs: one row per run, grouped into experiment cells.

A cell is (experiment_id, size_mb, executors). Logs may deliver a run twice (an exact copy
with the same run_id) and mark failed runs with a null time; every operator here counts a
run once and leaves failed runs out of timing statistics.

All groupings are hash aggregations with a map-side partial step; a cell that holds a large
share of the rows costs one partial row per map partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ("experiment_id", "size_mb", "executors")
MAX_REPS = 5


def distinct_runs(run_log: DataFrame) -> DataFrame:
    """One row per run_id. Repeated run_ids are exact copies, so comparing the used columns is enough."""
    return run_log.select("run_id", *CELL, "rep", "started_at", "seconds").distinct()


def run_stats(runs: DataFrame) -> DataFrame:
    """Per cell: successful runs, their mean time and sample standard deviation."""
    return runs.groupBy(*CELL).agg(
        F.count("seconds").cast("bigint").alias("n_runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.stddev_samp("seconds").alias("std_seconds"),
    )


def pivot_run_times(runs: DataFrame, reps: int = MAX_REPS) -> DataFrame:
    """Per cell, the time of repetition r in column seconds_r (the largest if several, null if none)."""
    values = list(range(1, reps + 1))
    wide = runs.groupBy(*CELL).pivot("rep", values).agg(F.max("seconds"))
    return wide.select(*CELL, *[F.col(str(r)).alias(f"seconds_{r}") for r in values])


def pivot_start_times(runs: DataFrame, reps: int = MAX_REPS) -> DataFrame:
    """Per cell, a 'data-<size>MB/<executors>' label and each repetition's earliest start time,
    formatted dd/MM/yyyy HH:mm:ss. Failed runs count here: they did start."""
    values = list(range(1, reps + 1))
    wide = runs.groupBy(*CELL).pivot("rep", values).agg(F.min("started_at"))
    label = F.format_string("data-%dMB/%d", F.col("size_mb"), F.col("executors"))
    # Taken from the timestamp's own text: formatting would go through the session's time zone.
    text = {r: F.col(str(r)).cast("string") for r in values}
    started = [F.concat(F.substr(t, F.lit(9), F.lit(2)), F.lit("/"), F.substr(t, F.lit(6), F.lit(2)), F.lit("/"), F.substr(t, F.lit(1), F.lit(4)), F.lit(" "), F.substr(t, F.lit(12), F.lit(8))) for t in text.values()]
    return wide.select(*CELL, label.alias("label"), *[t.alias(f"started_{r}") for r, t in zip(values, started)])


def cell_means(runs: DataFrame) -> DataFrame:
    """Mean of successful times per cell, for cells with at least one."""
    return (
        runs.groupBy(*CELL)
        .agg(F.avg("seconds").alias("mean_seconds"))
        .where(F.col("mean_seconds").isNotNull())
    )


def run_throughput(runs: DataFrame) -> DataFrame:
    """MB processed per second of mean run time, per cell (null when the mean is 0)."""
    means = cell_means(runs)
    return means.select(
        *CELL,
        "mean_seconds",
        F.when(F.col("mean_seconds") != 0, F.col("size_mb") / F.col("mean_seconds")).alias("mb_per_second"),
    )


def speedup_by_workers(runs: DataFrame) -> DataFrame:
    """Speed-up and parallel efficiency of each executor count against the fewest measured.

    The window runs over the cells of one (experiment, size): a handful of rows each, since
    the cells are already aggregated.
    """
    means = cell_means(runs)
    sized = Window.partitionBy("experiment_id", "size_mb")
    with_base = means.select(
        *CELL,
        "mean_seconds",
        F.min("executors").over(sized).alias("base_executors"),
        F.min_by("mean_seconds", "executors").over(sized).alias("base_mean"),
    )
    speedup = F.when(F.col("mean_seconds") != 0, F.col("base_mean") / F.col("mean_seconds"))
    return with_base.select(
        *CELL,
        F.col("base_executors").cast("int").alias("base_executors"),
        speedup.alias("speedup"),
        (speedup * F.col("base_executors") / F.col("executors")).alias("efficiency"),
    )


def approx_run_time_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile time per (size, executors) across experiments.

    ``percentile_approx`` is a mergeable sketch, so each map task summarizes its rows before
    the shuffle; the rank error is at most 1/accuracy of the group size. The count is exact.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (
        runs.where(F.col("seconds").isNotNull())
        .groupBy("size_mb", "executors")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_runs"), q.alias("__q"))
        .select(
            "size_mb",
            "executors",
            "n_runs",
            F.col("__q")[0].alias("p50_seconds"),
            F.col("__q")[1].alias("p90_seconds"),
        )
    )


def runs_to_repeat(runs: DataFrame) -> DataFrame:
    """The runs that experiments still need: experiment_id, size_mb, executors, rep, state.

    An experiment's plan is every combination of the sizes, executor counts and repetitions found among
    its own runs. One that no run finished is ``failed`` if it was tried and else ``missing``.
    """
    cell = [*CELL, "rep"]
    tried = runs.groupBy(*cell).agg(F.count("seconds").alias("finished"))
    # Taken from the tried combinations: a few values each, however many runs there are.
    plan = tried.groupBy("experiment_id").agg(*[F.collect_set(name).alias(name) for name in cell[1:]])
    for name in cell[1:]:
        plan = plan.withColumn(name, F.explode(name))
    state = F.when(F.col("finished").isNull(), "missing").otherwise("failed")
    return plan.join(tried, cell, "left").filter("finished is null or finished = 0").select(*cell, state.alias("state"))


def run_time_changes(runs: DataFrame) -> DataFrame:
    """Each cell's mean time against the node's previous measurement of that size and executor count.

    A node is the experiment's name before its last slash; its experiments are ordered by their first
    start, failed runs included, then by name. A node's first measurement of a cell has no row.
    """
    first = runs.groupBy("experiment_id").agg(F.min("started_at").alias("opened"))
    node = F.regexp_replace("experiment_id", "/[^/]*$", "")
    timed = cell_means(runs).join(first, "experiment_id").withColumn("node", node)
    order = Window.partitionBy("node", "size_mb", "executors").orderBy("opened", "experiment_id")
    before = timed.select("*", *[F.lag(name).over(order).alias(f"previous_{name}") for name in ("experiment_id", "mean_seconds")])
    ratio = F.when(F.col("previous_mean_seconds") != 0, F.col("mean_seconds") / F.col("previous_mean_seconds"))
    found = before.filter("previous_experiment_id is not null")
    return found.select(*CELL, "node", "previous_experiment_id", "mean_seconds", "previous_mean_seconds", ratio.alias("time_ratio"))
