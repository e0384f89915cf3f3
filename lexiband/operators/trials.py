"""Operators over configuration-search logs.

A log is one search: trial 1 is the baseline with every parameter at its lower bound, trials
2-7 each move one parameter to its upper bound (screening), and trials 8-20 tune the three
most influential parameters (search). A null parameter was left at its default.

Windows here are partitioned by experiment (and parameter) and cover one log's trials, 20 in
a complete log, so they do not grow with the number of logs. Everything that summarizes a
whole log (best trial, gains, missing trials) is an aggregation with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.sources.tables import PARAM_NAMES

SCREENING = (2, 7)
SEARCH = (8, 20)
TOP_K = 3


def distinct_trials(tuning_trials: DataFrame) -> DataFrame:
    """One row per trial: experiment_id (the log path without '/dynamic.csv'), trial, the
    parameter columns and seconds. Repeated (log_path, row_no) rows are exact copies."""
    return tuning_trials.dropDuplicates(["log_path", "row_no"]).select(
        F.regexp_replace("log_path", r"/dynamic\.csv$", "").alias("experiment_id"),
        F.col("row_no").alias("trial"),
        *PARAM_NAMES,
        F.col("execution_time").alias("seconds"),
    )


def long_trials(trials: DataFrame, params: Sequence[str] = PARAM_NAMES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per trial and set parameter: (experiment_id, *keep, trial, param, value, seconds)."""
    ids = ["experiment_id", *keep, "trial", "seconds"]
    return (
        trials.unpivot(ids, list(params), "param", "value")
        .where(F.col("value").isNotNull())
        .select("experiment_id", *keep, "trial", "param", "value", "seconds")
    )


def param_sensitivity(trials: DataFrame, params: Sequence[str] = PARAM_NAMES) -> DataFrame:
    """For each screening trial that changes exactly one parameter against trial 1: that
    parameter, the change in time, and its direction (-1 slower, +1 otherwise)."""
    base = trials.where(F.col("trial") == 1).select(
        "experiment_id",
        *[F.col(p).alias(f"__base_{p}") for p in params],
        F.col("seconds").alias("__base_seconds"),
    )
    lo, hi = SCREENING
    screen = trials.where(F.col("trial").between(lo, hi))
    joined = screen.join(base, "experiment_id", "inner")
    changed = {p: ~F.col(p).eqNullSafe(F.col(f"__base_{p}")) for p in params}
    n_changed = sum((flag.cast("int") for flag in changed.values()), F.lit(0))
    param = F.coalesce(*[F.when(flag, F.lit(p)) for p, flag in changed.items()])
    delta = F.col("seconds") - F.col("__base_seconds")
    direction = F.when(delta > 0, F.lit(-1)).when(delta.isNotNull(), F.lit(1))
    return joined.where(n_changed == 1).select(
        "experiment_id",
        "trial",
        param.alias("param"),
        delta.alias("delta_seconds"),
        direction.cast("int").alias("direction"),
    )


def top_parameters(sensitivity: DataFrame, params_table: DataFrame, k: int = TOP_K) -> DataFrame:
    """Screened parameters ordered by |delta| (then declaration order, then trial); the first
    ``k`` are selected. The parameter table has one row per searched parameter."""
    ranked_in = sensitivity.where(F.col("delta_seconds").isNotNull()).join(
        F.broadcast(params_table.select("param", "pos")), "param", "inner"
    )
    order = Window.partitionBy("experiment_id").orderBy(
        F.abs("delta_seconds").desc(), F.col("pos").asc(), F.col("trial").asc()
    )
    return ranked_in.select(
        "experiment_id",
        "trial",
        "param",
        "pos",
        "delta_seconds",
        "direction",
        F.row_number().over(order).cast("int").alias("position"),
    ).withColumn("selected", F.col("position") <= k)


def search_series(trials: DataFrame) -> DataFrame:
    """The search trials (8-20) numbered from 1 in trial order, gaps closed."""
    lo, hi = SEARCH
    order = Window.partitionBy("experiment_id").orderBy("trial")
    return trials.where(F.col("trial").between(lo, hi)).withColumn(
        "iteration", F.row_number().over(order).cast("int")
    )


def trial_trace(trials: DataFrame, params: Sequence[str] = PARAM_NAMES) -> DataFrame:
    """One row per search trial and set parameter: iteration, trial, param, value, seconds."""
    return long_trials(search_series(trials), params, keep=("iteration",)).select(
        "experiment_id", "iteration", "trial", "param", "value", "seconds"
    )


def trial_deltas(trace: DataFrame, params_table: DataFrame) -> DataFrame:
    """Between consecutive iterations of each parameter's series: change in time, change in
    value relative to the parameter's range, and their ratio."""
    series = Window.partitionBy("experiment_id", "param").orderBy("iteration")
    lagged = trace.select(
        "*",
        F.lag("iteration").over(series).alias("__prev_iteration"),
        F.lag("value").over(series).alias("__prev_value"),
        F.lag("seconds").over(series).alias("__prev_seconds"),
    ).where(F.col("__prev_iteration").isNotNull())
    ranged = lagged.join(F.broadcast(params_table.select("param", "lo", "hi")), "param", "inner")
    delta_seconds = F.col("seconds") - F.col("__prev_seconds")
    delta_norm = (F.col("value") - F.col("__prev_value")) / (F.col("hi") - F.col("lo"))
    return ranged.select(
        "experiment_id",
        "param",
        "iteration",
        delta_seconds.alias("delta_seconds"),
        delta_norm.alias("delta_norm"),
    ).withColumn(
        "slope", F.when(F.col("delta_norm") != 0, F.col("delta_seconds") / F.col("delta_norm"))
    )


def _to_internal(x: Column, lo: Column, hi: Column) -> Column:
    """Inverse of the search's squashing map: logged value -> unbounded internal value."""
    y = (x - lo) / (hi - lo)
    inside = (y > 0) & (y < 1)
    return F.when(inside, lo + (hi - lo) * (F.log(y / (F.lit(1.0) - y)) + F.lit(2.0)) / F.lit(4.0))


def _to_logged(u: Column, lo: Column, hi: Column) -> Column:
    """The search's squashing map: internal value -> value within (lo, hi)."""
    return lo + (hi - lo) / (F.lit(1.0) + F.exp(F.lit(2.0) - F.lit(4.0) * (u - lo) / (hi - lo)))


def next_search_step(trace: DataFrame, params_table: DataFrame, rate: float = 0.05) -> DataFrame:
    """Replay the search's finite-difference update: after iteration i, the value it proposes
    next for each tuned parameter, from iterations i and i - 1 of that parameter."""
    series = Window.partitionBy("experiment_id", "param").orderBy("iteration")
    lagged = trace.select(
        "*",
        F.lag("iteration").over(series).alias("__prev_iteration"),
        F.lag("value").over(series).alias("__prev_value"),
        F.lag("seconds").over(series).alias("__prev_seconds"),
    ).where((F.col("iteration") >= 2) & (F.col("__prev_iteration") == F.col("iteration") - 1))
    ranged = lagged.join(F.broadcast(params_table.select("param", "lo", "hi")), "param", "inner")
    lo, hi = F.col("lo"), F.col("hi")
    u_now = _to_internal(F.col("value"), lo, hi)
    u_prev = _to_internal(F.col("__prev_value"), lo, hi)
    moved = (u_now - u_prev) / (hi - lo)
    gain = F.lit(rate) / F.col("iteration")
    step = F.when(moved != 0, -(F.col("seconds") - F.col("__prev_seconds")) * gain / moved)
    return ranged.select(
        "experiment_id",
        "param",
        "iteration",
        _to_logged(u_now + step, lo, hi).alias("next_value"),
    )


def best_trial(trials: DataFrame, params: Sequence[str] = PARAM_NAMES) -> DataFrame:
    """The fastest trial of each log (ties to the lowest trial) with its settings.

    ``min`` over a struct ordered (seconds, trial, ...) is an ordinary partial aggregate, so
    a very long log is reduced map-side like any other group.
    """
    best = F.min(F.struct("seconds", "trial", *params)).alias("__best")
    return (
        trials.where(F.col("seconds").isNotNull())
        .groupBy("experiment_id")
        .agg(best)
        .select("experiment_id", "__best.trial", "__best.seconds", *[f"__best.{p}" for p in params])
    )


def running_best(trials: DataFrame) -> DataFrame:
    """For every trial: the best time so far and whether this trial improved on it."""
    order = Window.partitionBy("experiment_id").orderBy("trial")
    so_far = F.min("seconds").over(order.rowsBetween(Window.unboundedPreceding, 0))
    before = F.min("seconds").over(order.rowsBetween(Window.unboundedPreceding, -1))
    improved = F.col("seconds").isNotNull() & (before.isNull() | (F.col("seconds") < before))
    return trials.select(
        "experiment_id", "trial", "seconds", so_far.alias("best_seconds"), improved.alias("improved")
    )


def search_gain(trials: DataFrame) -> DataFrame:
    """How much faster the best search trial ran than the baseline (trial 1)."""
    lo, hi = SEARCH
    agg = trials.groupBy("experiment_id").agg(
        F.max(F.when(F.col("trial") == 1, F.col("seconds"))).alias("baseline_seconds"),
        F.min(F.when(F.col("trial").between(lo, hi), F.col("seconds"))).alias("best_search_seconds"),
    )
    gain = F.col("baseline_seconds") - F.col("best_search_seconds")
    return (
        agg.where(F.col("baseline_seconds").isNotNull() & F.col("best_search_seconds").isNotNull())
        .withColumn("gain_seconds", gain)
        .withColumn(
            "gain_ratio",
            F.when(F.col("baseline_seconds") != 0, F.col("gain_seconds") / F.col("baseline_seconds")),
        )
    )


def incomplete_logs(trials: DataFrame) -> DataFrame:
    """Logs that lack the baseline or any screening trial, with the trials that are missing."""
    lo, hi = SCREENING
    expected = F.sequence(F.lit(1), F.lit(hi))
    # At most seven distinct values per log are collected.
    present = trials.groupBy("experiment_id").agg(
        F.collect_set(F.when(F.col("trial") <= hi, F.col("trial"))).alias("__seen")
    )
    missing = F.array_sort(F.array_except(expected, F.col("__seen")))
    return present.select("experiment_id", missing.alias("missing_trials")).where(F.size("missing_trials") > 0)


def parameter_influence(top: DataFrame, params_table: DataFrame) -> DataFrame:
    """How often searches select each parameter and how far it moves their run time, over all searches."""
    delta = F.col("delta_seconds")
    counts = top.groupBy("param").agg(F.count("*").alias("n_screened"), F.count_if("selected").alias("n_selected"), F.count_if(delta < 0).alias("n_faster"), F.avg(F.abs(delta)).alias("mean_abs_delta_seconds"))
    return params_table.select("pos", "param").join(counts, "param", "left").fillna(0, ["n_screened", "n_selected", "n_faster"]).select("pos", "param", *counts.columns[1:])


def tuned_settings(best: DataFrame, params_table: DataFrame, params: Sequence[str] = PARAM_NAMES) -> DataFrame:
    """The settings of each search's fastest trial as they are submitted: rounded down where whole."""
    long = best.unpivot("experiment_id", list(params), "param", "value").where("value is not null")
    value = F.when(F.col("integer_valued"), F.floor("value").cast("double")).otherwise(F.col("value"))
    return long.join(F.broadcast(params_table), "param").select("experiment_id", "pos", "param", "conf_key", value.alias("value"), "unit")


def setting_lines(settings: DataFrame) -> DataFrame:
    """One row per search: its settings as lines ``key=value`` and unit, in order of position."""
    whole = F.col("value") == F.floor("value")
    number = F.when(whole, F.col("value").cast("decimal(38,0)").cast("string")).otherwise(F.col("value").cast("string"))
    lines = F.array_sort(F.collect_list(F.struct("pos", F.concat("conf_key", F.lit("="), number, "unit").alias("line"))))
    return settings.groupBy("experiment_id").agg(F.array_join(F.transform(lines, lambda x: x.line), "\n").alias("lines"))
