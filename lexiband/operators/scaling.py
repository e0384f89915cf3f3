"""Amdahl's-law run-time models fitted per experiment, their errors and predictions.

Observations are (experiment_id, w, e, t): input size, executors and run time. Two models:

* ``amdahl``:   t = c * (w * (1 - p) + w * p / e)
* ``overhead``: t = k + c * (w * (1 - p) + w * p / e)

With z = w / e, a = c * (1 - p) and b = c * p both are linear least squares in (w, z): through
the origin for ``amdahl``, with an intercept for ``overhead``. So every fit is one grouped
aggregation of sums of products followed by closed-form column arithmetic; no solver and no
per-group Python. Degenerate fits (for example a single executor count, where w and z are
collinear) give null coefficients instead of noise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.session import spread

MODELS = ("amdahl", "overhead")
# Relative tolerance below which the normal equations count as singular.
SINGULAR = 1e-12
# Prediction grid: sizes 1..600 MB by executors 1..hi, evenly spaced and end-inclusive.
GRID_SIZES = (1.0, 600.0, 100)
GRID_WORKERS = {"amdahl": (1.0, 10.0, 50), "overhead": (1.0, 8.0, 50)}


def observations(df: DataFrame, w: str, e: str, t: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(experiment_id, w, e, z, t) as DOUBLE, for rows with a time."""
    return df.where(F.col(t).isNotNull()).select(
        "experiment_id",
        *keep,
        F.col(w).cast("double").alias("w"),
        F.col(e).cast("double").alias("e"),
        (F.col(w).cast("double") / F.col(e).cast("double")).alias("z"),
        F.col(t).cast("double").alias("t"),
    )


def _moments(obs: DataFrame, model: str) -> DataFrame:
    """Per experiment: N, means, and the sums of products the normal equations need.

    ``amdahl`` uses raw sums; ``overhead`` uses sums about the means (N times the population
    covariance), which is the same system after eliminating the intercept and is better
    conditioned.
    """
    n = F.count(F.lit(1))
    if model == "amdahl":
        sums = {
            "Sww": F.sum(F.col("w") * F.col("w")),
            "Szz": F.sum(F.col("z") * F.col("z")),
            "Swz": F.sum(F.col("w") * F.col("z")),
            "Swt": F.sum(F.col("w") * F.col("t")),
            "Szt": F.sum(F.col("z") * F.col("t")),
            "Stt": F.sum(F.col("t") * F.col("t")),
        }
    else:
        pairs = {"Sww": ("w", "w"), "Szz": ("z", "z"), "Swz": ("w", "z"),
                 "Swt": ("w", "t"), "Szt": ("z", "t"), "Stt": ("t", "t")}
        sums = {name: F.covar_pop(x, y) * n for name, (x, y) in pairs.items()}
    return obs.groupBy("experiment_id").agg(
        n.cast("bigint").alias("N"),
        F.avg("w").alias("mw"),
        F.avg("z").alias("mz"),
        F.avg("t").alias("mt"),
        *[expr.alias(name) for name, expr in sums.items()],
    )


def fit(obs: DataFrame, model: str) -> DataFrame:
    """Coefficients and standard errors per experiment.

    Columns: experiment_id, n_obs, c, p, k, se_c, se_p, se_k, plus a and b (the linear
    coefficients) for reuse. Coefficients are null for a degenerate fit; standard errors are
    also null when there are no more observations than parameters.
    """
    return solve(_moments(obs, model), model)


def solve(m: DataFrame, model: str, keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """The fit that belongs to a row of moments, as ``fit`` returns it, with the ``keys`` of the row."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}")
    c = F.col
    D = c("Sww") * c("Szz") - c("Swz") * c("Swz")
    ok = (D > F.lit(SINGULAR) * c("Sww") * c("Szz"))
    a = F.when(ok, (c("Szz") * c("Swt") - c("Swz") * c("Szt")) / D)
    b = F.when(ok, (c("Sww") * c("Szt") - c("Swz") * c("Swt")) / D)
    solved = m.select("*", D.alias("D"), a.alias("a"), b.alias("b"))
    good = F.col("a").isNotNull() & ((F.col("a") + F.col("b")) != 0)
    coef_c = F.when(good, F.col("a") + F.col("b"))
    coef_p = F.when(good, F.col("b") / (F.col("a") + F.col("b")))
    if model == "amdahl":
        # The model has no overhead term: k is fixed at 0, fitted or not.
        coef_k = F.lit(0.0)
    else:
        coef_k = F.when(good, c("mt") - c("a") * c("mw") - c("b") * c("mz"))
    solved = solved.select(
        "*", coef_c.alias("c"), coef_p.alias("p"), coef_k.alias("k"),
    )
    params = 2 if model == "amdahl" else 3
    s2 = F.greatest(c("Stt") - c("a") * c("Swt") - c("b") * c("Szt"), F.lit(0.0)) / (c("N") - params)
    va, vb, vab = s2 * c("Szz") / c("D"), s2 * c("Sww") / c("D"), -s2 * c("Swz") / c("D")
    has_se = c("c").isNotNull() & (c("N") > params)

    def root(x: Column) -> Column:
        return F.when(has_se, F.sqrt(F.greatest(x, F.lit(0.0))))

    se_c = root(va + vb + 2 * vab)
    se_p = root(c("b") * c("b") * va + c("a") * c("a") * vb - 2 * c("a") * c("b") * vab) / (c("c") * c("c"))
    if model == "amdahl":
        se_k = F.lit(None).cast("double")
    else:
        se_k = root(s2 / c("N") + c("mw") * c("mw") * va + c("mz") * c("mz") * vb + 2 * c("mw") * c("mz") * vab)
    return solved.select(
        *keys,
        c("N").alias("n_obs"),
        "c", "p",
        c("k").cast("double").alias("k"),
        se_c.alias("se_c"),
        se_p.alias("se_p"),
        se_k.alias("se_k"),
        F.when(c("c").isNotNull(), c("a")).alias("a"),
        F.when(c("c").isNotNull(), c("b")).alias("b"),
    )


def predicted(w: Column, e: Column, c: Column, p: Column, k: Column) -> Column:
    """Model prediction k + c * (w * (1 - p) + w * p / e)."""
    return k + c * (w * (F.lit(1.0) - p) + w * p / e)


def score(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Observations of experiments with a fit, with ``predicted`` and ``residual``.

    The models table has one row per experiment; adaptive execution broadcasts it when small
    and splits skewed experiments otherwise.
    """
    fitted = models.where(F.col("c").isNotNull()).select("experiment_id", "c", "p", "k")
    joined = obs.join(fitted, "experiment_id", "inner")
    pred = predicted(F.col("w"), F.col("e"), F.col("c"), F.col("p"), F.col("k"))
    return joined.withColumn("predicted", pred).withColumn("residual", F.col("t") - F.col("predicted"))


def residual_sums(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Per experiment: N, the exact residual sum of squares (null for a degenerate fit)."""
    pred = predicted(F.col("w"), F.col("e"), F.col("c"), F.col("p"), F.col("k"))
    joined = obs.join(models.select("experiment_id", "c", "p", "k"), "experiment_id", "inner")
    resid = F.col("t") - pred
    return joined.groupBy("experiment_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("N"),
        F.sum(resid * resid).alias("ssr"),
    )


def mse(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Mean squared residual per experiment (divided by N), null for a degenerate fit."""
    return residual_sums(obs, models).select("experiment_id", (F.col("ssr") / F.col("N")).alias("mse"))


def compare(obs: DataFrame, amdahl: DataFrame, overhead: DataFrame) -> DataFrame:
    """Residual variance of both models where both fit and N >= 4, and the better model."""
    n = F.col("N")
    ra = residual_sums(obs, amdahl).select(
        "experiment_id", "N", F.when(n > 2, F.col("ssr") / (n - 2)).alias("s2_amdahl")
    )
    ro = residual_sums(obs, overhead).select(
        "experiment_id", F.when(n > 3, F.col("ssr") / (n - 3)).alias("s2_overhead")
    )
    both = ra.join(ro, "experiment_id").where(
        (F.col("N") >= 4) & F.col("s2_amdahl").isNotNull() & F.col("s2_overhead").isNotNull()
    )
    better = F.when(F.col("s2_overhead") < F.col("s2_amdahl"), "overhead").otherwise("amdahl")
    return both.select("experiment_id", "s2_amdahl", "s2_overhead", better.alias("better"))


def predict_grid(models: DataFrame, model: str) -> DataFrame:
    """Each fitted model evaluated on the regular size-by-executors grid.

    The grid is generated from each model row without a join. Only the model rows are shuffled, over
    the session's full shuffle width, since a few of them become thousands of grid rows.
    """
    s_lo, s_hi, s_n = GRID_SIZES
    w_lo, w_hi, w_n = GRID_WORKERS[model]
    fitted = models.where(F.col("c").isNotNull()).select("experiment_id", "c", "p", "k")
    sizes = spread(fitted, "experiment_id").select("*", F.explode(F.sequence(F.lit(0), F.lit(s_n - 1))).alias("size_index"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(w_n - 1))).alias("worker_index"))
    size_mb = F.lit(s_lo) + F.col("size_index").cast("double") * F.lit(s_hi - s_lo) / F.lit(s_n - 1)
    workers = F.lit(w_lo) + F.col("worker_index").cast("double") * F.lit(w_hi - w_lo) / F.lit(w_n - 1)
    out = grid.select(
        "experiment_id",
        F.lit(model).alias("model"),
        F.col("size_index").cast("int").alias("size_index"),
        F.col("worker_index").cast("int").alias("worker_index"),
        size_mb.alias("size_mb"),
        workers.alias("workers"),
        "c", "p", "k",
    )
    return out.select(
        "experiment_id", "model", "size_index", "worker_index", "size_mb", "workers",
        predicted(F.col("size_mb"), F.col("workers"), F.col("c"), F.col("p"), F.col("k")).alias("predicted"),
    )


# Products of which every fit needs the sums.
PRODUCTS = {"Sww": ("w", "w"), "Szz": ("z", "z"), "Swz": ("w", "z"), "Swt": ("w", "t"), "Szt": ("z", "t"), "Stt": ("t", "t")}


def validate(obs: DataFrame) -> DataFrame:
    """How well both models predict each input size of an experiment when fitted on its other sizes.

    ``obs`` also has ``size_mb``. Returns experiment_id, size_mb, model, n_runs, and the mse and bias of
    the predictions, which are null where the fit is degenerate. Experiments of one size have no rows.

    Observations are read once, into moments per size. The fit that leaves a size out combines the
    moments of the others, and its errors follow from those of the size itself.
    """
    n = F.count(F.lit(1))
    sums = [(F.covar_pop(x, y) * n).alias(name) for name, (x, y) in PRODUCTS.items()]
    sizes = obs.groupBy("experiment_id", "size_mb").agg(n.cast("bigint").alias("N"), *[F.avg(x).alias(f"m{x}") for x in "wzt"], *sums)
    # An experiment has a handful of sizes.
    moments = F.struct(*sizes.columns[1:])
    folds = sizes.withColumn("all", F.collect_list(moments).over(Window.partitionBy("experiment_id")))
    others = folds.select("experiment_id", moments.alias("held"), F.explode(F.filter("all", lambda other: other.size_mb != F.col("size_mb"))).alias("other"))
    fold = Window.partitionBy("experiment_id", "held.size_mb")
    means = {x: F.sum(F.col("other.N") * F.col(f"other.m{x}")).over(fold) / F.sum("other.N").over(fold) for x in "wzt"}
    known = others.withColumns({f"m{x}": mean for x, mean in means.items()})
    found = []
    for model in MODELS:
        # Sums about the means of all other sizes, or about zero for the model through the origin.
        centre = {x: F.lit(0.0) if model == "amdahl" else F.col(f"m{x}") for x in "wzt"}
        moved = {name: F.sum(F.col(f"other.{name}") + F.col("other.N") * (F.col(f"other.m{x}") - centre[x]) * (F.col(f"other.m{y}") - centre[y])) for name, (x, y) in PRODUCTS.items()}
        left = known.groupBy("experiment_id", "held").agg(F.sum("other.N").alias("N"), *[F.first(f"m{x}").alias(f"m{x}") for x in "wzt"], *[total.alias(name) for name, total in moved.items()])
        fitted = solve(left, model, ("experiment_id", "held"))
        a, b, h = F.col("a"), F.col("b"), lambda name: F.col(f"held.{name}")
        bias = h("mt") - F.col("k") - a * h("mw") - b * h("mz")
        spread = h("Stt") + a * a * h("Sww") + b * b * h("Szz") - 2 * a * h("Swt") - 2 * b * h("Szt") + 2 * a * b * h("Swz")
        mean_square = F.when(a.isNotNull(), F.greatest(spread, F.lit(0.0)) / h("N") + bias * bias)
        found.append(fitted.select("experiment_id", h("size_mb").alias("size_mb"), F.lit(model).alias("model"), h("N").alias("n_runs"), mean_square.alias("mse"), F.when(a.isNotNull(), bias).alias("bias")))
    return found[0].union(found[1])


#: Residuals up to this many standard deviations count in full in a robust fit.
FULL = 1.345


def least_loss(x: np.ndarray, t: np.ndarray, n: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Coefficients of the columns ``x`` for ``t`` with the least Huber loss, from a least-squares ``start``.

    Row i counts ``n[i]`` times. Newton's steps, halved until the loss falls, end at the minimum after a
    few, as the loss is made of parabolas.
    """
    size = np.abs(t - x @ start)
    order = np.argsort(size)
    upto, middle = np.cumsum(n[order]), (n.sum() + np.array([-1, 0])) // 2
    border = FULL * 1.4826 * size[order][np.searchsorted(upto, middle, "right")].mean()
    if border <= 1e-12 * np.abs(t).max():
        return start
    scale = np.sqrt((n[:, None] * x**2).sum(axis=0))
    x, found = x / scale, start * scale

    def loss(coefficients: np.ndarray) -> float:
        far = np.abs(t - x @ coefficients)
        return float((n * np.where(far <= border, far**2 / 2, border * far - border**2 / 2)).sum())

    now = loss(found)
    for _ in range(200):
        far = t - x @ found
        pull = x.T @ (n * np.clip(far, -border, border))
        near = n * (np.abs(far) <= border)
        steps = [np.linalg.lstsq((weight[:, None] * x).T @ x, pull, rcond=1e-10)[0] for weight in (near, n)]
        tries = [found + step / 2**halved for step in steps for halved in range(12)]
        better = next(((one, own) for one in tries if (own := loss(one)) < now), None)
        if better is None or np.abs(better[0] - found).max() <= 1e-9 * np.abs(found).max():
            return (found if better is None else better[0]) / scale
        found, now = better
    return found / scale


def robust_fit(obs: DataFrame, model: str) -> DataFrame:
    """Coefficients that single runs far off hardly change: experiment_id, n_obs, c, p, k.

    They minimise Huber's loss: squares of small residuals, and only the size of large ones. The border
    is FULL times the scale, 1.4826 times the median residual of the least-squares fit. Where the scale
    is 0, and where that fit is degenerate, it stands.

    An experiment is solved from its different observations and how often each occurs. Times are
    logged in hundredths of a second, so there are not many, however often it was run.
    """
    start = fit(obs, model).select("experiment_id", "n_obs", "c", "p", "k", "a", "b")
    different = obs.groupBy("experiment_id", "w", "z", "t").agg(F.count("*").alias("n"))
    held = different.groupBy("experiment_id").agg(*[F.collect_list(F.col(name)).alias(name) for name in "wztn"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in batch.to_pylist():
                if own["a"] is not None:
                    w, z, t, n = (np.array(own[name], float) for name in "wztn")
                    columns, first = ([w, z], [own["a"], own["b"]]) if model == "amdahl" else ([w, z, np.ones(len(w))], [own["a"], own["b"], own["k"]])
                    a, b, *k = least_loss(np.column_stack(columns), t, n, np.array(first)).tolist()
                    own |= {"c": a + b, "p": b / (a + b), "k": k[0] if k else 0.0}
                rows.append({name: own[name] for name in ("experiment_id", "n_obs", "c", "p", "k")})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("experiment_id", pa.string()), ("n_obs", pa.int64()), ("c", pa.float64()), ("p", pa.float64()), ("k", pa.float64())]))

    return start.join(held, "experiment_id").mapInArrow(work, "experiment_id string, n_obs long, c double, p double, k double")
