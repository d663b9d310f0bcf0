"""Per-record multi-task Gaussian processes over the model tasks.

Tasks are signals (``HR``, ``RespRate``, ...) coded by their position in the task list.
A record's design is its rows of those tasks as (hours, task, raw value). Fits and
likelihood scores run one record per group inside ``applyInPandas``; everything Spark
can state natively (gating, counting, shapes, coupling correlations) stays native. For
fits and gap filling, a task's points of one minute are first merged into a cell, so
what a group carries is bounded by the length of the stay.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import gp_numeric
from vigil.operators.constants import (
    DEFAULT_SEED,
    DEFAULT_TASKS,
    GP_NOISE,
    GP_RESTARTS,
    MIN_POINTS,
    STATIC_PARAMETERS,
    TIME_SCALE_MINUTES,
)
from vigil.sources.schemas import hyperparam_columns
from vigil.operators.cleaning import CLEAN_LONG_TABLE_SQL

# A likelihood score of a handed-over row takes one dense n x n matrix.
NLML_MAX_POINTS = 20000

# Minutes of a stay whose points of one task are sorted together.
SPAN_MINUTES = 720


def task_index(tasks: Sequence[str] = DEFAULT_TASKS) -> Column:
    """The 0-based position of ``parameter`` in ``tasks``; NULL for other names."""
    mapping = F.create_map(*[x for i, t in enumerate(tasks) for x in (F.lit(t), F.lit(i))])
    return F.element_at(mapping, F.col("parameter"))


def discover_tasks(long: DataFrame, tasks: Sequence[str] | None = None,
                   static: Sequence[str] = STATIC_PARAMETERS) -> DataFrame:
    """Dynamic parameter names, code-point sorted, with row counts; a caller's list wins.

    The ranking window runs over distinct names only, which the vocabulary bounds.
    """
    dynamic = long.filter(F.col("parameter").isNotNull() & ~F.col("parameter").isin(list(static)))
    counts = dynamic.groupBy("parameter").agg(F.count("*").alias("rows"))
    if tasks is None:
        w = Window.orderBy("parameter")
        return counts.select((F.row_number().over(w) - 1).cast("int").alias("task_index"),
                             "parameter", "rows")
    spark = long.sparkSession
    chosen = spark.createDataFrame(list(enumerate(tasks)), "task_index int, parameter string")
    return (chosen.join(counts, "parameter", "left")
            .select("task_index", "parameter", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def design_rows(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
                time_scale: float = TIME_SCALE_MINUTES) -> DataFrame:
    """Rows of the model tasks with ``task`` and ``time_h = time_min / time_scale``."""
    return (long.filter(F.col("parameter").isin(list(tasks)))
            .select("recordid", "folder", "line_no", "time_min", "parameter",
                    task_index(tasks).cast("int").alias("task"),
                    (F.col("time_min") / F.lit(time_scale)).alias("time_h"),
                    F.col("value").alias("y")))


def min_points_gate(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
                    min_points: int = MIN_POINTS) -> DataFrame:
    """Per record of the long table: points over all tasks together, tasks seen, and the gate."""
    in_tasks = F.col("parameter").isin(list(tasks))
    return (long.groupBy("recordid")
            .agg(F.count_if(in_tasks).alias("n_points"),
                 F.count_distinct(F.when(in_tasks, F.col("parameter"))).cast("int").alias("tasks_seen"))
            .withColumn("kept", F.col("n_points") >= min_points))


def mtgp_dataset(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
                 min_points: int = MIN_POINTS) -> DataFrame:
    """One row per kept record: its points stacked by task, then time, then folder and line.

    The points of a task are sorted in spans of ``SPAN_MINUTES``, which spreads a very long record over
    many tasks. What meets for a record are these spans, in their final form, and only they are put in order.
    """
    span = F.floor(F.col("time_min") / SPAN_MINUTES)
    ordered = F.sort_array(F.collect_list(F.struct("time_min", "folder", "line_no", "time_h", "y")))
    spans = (design_rows(long, tasks).groupBy("recordid", "task", span.alias("span")).agg(ordered.alias("_p"))
             .select("recordid", "task", "span", F.size("_p").cast("bigint").alias("_n"), F.transform(
                 "_p", lambda p: F.struct(p["time_h"].alias("time_h"), F.col("task").alias("task"), p["y"].alias("y"))).alias("_p")))
    return (spans.groupBy("recordid").agg(F.sum("_n").alias("n_points"), F.collect_list(F.struct("task", "span", "_p")).alias("_s"))
            .filter(F.col("n_points") >= min_points)
            .select("recordid", "n_points", F.flatten(F.sort_array("_s")["_p"]).alias("points")))


def mtgp_design_shapes(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
                       min_points: int = MIN_POINTS) -> DataFrame:
    """Per (record, task), absent tasks included: points, first and last hour, record gate."""
    per_task = (design_rows(long, tasks).groupBy("recordid", "task")
                .agg(F.count("*").alias("_n"), F.min("time_h").alias("first_h"), F.max("time_h").alias("last_h")))
    gate = min_points_gate(long, tasks, min_points).select("recordid", F.col("n_points").alias("record_points"), "kept")
    names = F.array(*[F.struct(F.lit(i).alias("task"), F.lit(t).alias("parameter")) for i, t in enumerate(tasks)])
    grid = gate.withColumn("_t", F.explode(names)).select("recordid", "_t.task", "_t.parameter", "record_points", "kept")
    return (grid.join(per_task, ["recordid", "task"], "left")
            .select("recordid", "task", "parameter", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_points"),
                    "first_h", "last_h", "record_points", "kept"))


def coupling_matrix(T_: int) -> list[list[Column]]:
    """``B = W W' + diag(kappa)`` as column expressions over the flat hyperparameter columns."""
    B = []
    for i in range(T_):
        row = []
        for j in range(T_):
            e = None
            for k in range(T_):
                term = F.col(f"W_{i}_{k}") * F.col(f"W_{j}_{k}")
                e = term if e is None else e + term
            if i == j:
                e = e + F.col(f"kappa_{i}")
            row.append(e)
        B.append(row)
    return B


def mtgp_task_correlation(hyperparams: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS) -> DataFrame:
    """Per hyperparameter row and task pair ``i < j``: coupling ``b`` and its correlation ``rho``.

    The distinct entries of ``B`` are projected once, then the pairs read them, which
    keeps each generated expression small.
    """
    n = len(tasks)
    B = coupling_matrix(n)
    entries = hyperparams.select("recordid", *[B[i][j].alias(f"_b{i}_{j}") for i in range(n) for j in range(i, n)])
    pairs = []
    for i in range(n):
        for j in range(i + 1, n):
            b, bii, bjj = F.col(f"_b{i}_{j}"), F.col(f"_b{i}_{i}"), F.col(f"_b{j}_{j}")
            root = F.sqrt(bii * bjj)
            rho = F.when(root != 0, b / root)
            rho = F.when(rho > 1, F.lit(1.0)).when(rho < -1, F.lit(-1.0)).otherwise(rho)
            pairs.append(F.struct(F.lit(tasks[i]).alias("task1"), F.lit(tasks[j]).alias("task2"),
                                  b.alias("b"), rho.alias("rho")))
    return (entries.select("recordid", F.explode(F.array(*pairs)).alias("_p"))
            .select("recordid", "_p.task1", "_p.task2", "_p.b", "_p.rho"))


def _points_by_size(long: DataFrame, tasks: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    rows = design_rows(long, tasks)
    sizes = rows.groupBy("recordid").agg(F.count("*").alias("n_points"))
    return rows, sizes


NLML_SCHEMA = T.StructType([
    T.StructField("recordid", T.LongType()), T.StructField("n_points", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("nlml", T.DoubleType()),
])


def _sorted_design(points: pd.DataFrame):
    points = points.sort_values(["task", "time_min", "folder", "line_no"], kind="mergesort")
    return (points["time_h"].to_numpy(float), points["task"].to_numpy(int), points["y"].to_numpy(float))


def _score_group(num_tasks: int, noise: float):
    def score(points: pd.DataFrame, hyper: pd.DataFrame) -> pd.DataFrame:
        t, task, y = _sorted_design(points)
        out = []
        for rid, (_, h) in zip(hyper["recordid"], hyper.iterrows()):
            W = np.array([[h[f"W_{i}_{j}"] for j in range(num_tasks)] for i in range(num_tasks)])
            kappa = np.array([h[f"kappa_{i}"] for i in range(num_tasks)])
            try:
                value = gp_numeric.nlml(t, task, y, h["sigma2"], h["ell"], W, kappa, noise)
                status = "ok"
            except gp_numeric.NotPositiveDefinite:
                value, status = None, "not_positive_definite"
            out.append((int(rid), len(y), status, value))
        return pd.DataFrame(out, columns=["recordid", "n_points", "status", "nlml"])

    return score


def mtgp_nlml(long: DataFrame, hyperparams: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
              noise: float = GP_NOISE, min_points: int = MIN_POINTS,
              max_points: int = NLML_MAX_POINTS) -> DataFrame:
    """Negative log marginal likelihood of every hand-over row against its record's points.

    Only records whose size is within the bounds send points to Python; the others get
    their status from the size alone. Points and hand-over rows meet in a cogroup by
    record, so repeated hand-over rows are scored against one copy of the points.
    """
    rows, sizes = _points_by_size(long, tasks)
    hp = hyperparams.join(sizes, "recordid", "left").withColumn(
        "n_points", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint"))
    eligible = F.col("n_points").between(min_points, max_points)
    static_rows = (hp.filter(~eligible)
                   .select("recordid", "n_points",
                           F.when(F.col("n_points") < min_points, "too_few").otherwise("too_many").alias("status"),
                           F.lit(None).cast("double").alias("nlml")))
    todo = hp.filter(eligible).drop("n_points")
    pts = rows.join(todo.select("recordid").distinct(), "recordid", "left_semi").select(
        "recordid", "folder", "line_no", "time_min", "task", "time_h", "y")
    parts = max(1, long.sparkSession.sparkContext.defaultParallelism * 2)
    scored = (pts.repartition(parts, "recordid").groupBy("recordid")
              .cogroup(todo.repartition(parts, "recordid").groupBy("recordid"))
              .applyInPandas(_score_group(len(tasks), noise), NLML_SCHEMA))
    return static_rows.unionByName(scored)


def design_cells(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS) -> DataFrame:
    """Points merged per (record, task, minute): ``points``, their ``mean`` and squared deviations.

    The model gives the points of a cell the same signal, so these three values carry all that its
    likelihood needs. Partial aggregation spreads a very long record over the tasks that read it.
    ``infinite`` marks cells with an infinite value.
    """
    infinite = F.abs("y") == float("inf")
    return (design_rows(long, tasks).groupBy("recordid", "task", "time_min", "time_h")
            .agg(F.count("*").alias("points"), F.avg("y").alias("mean"),
                 (F.var_pop("y") * F.count("*")).alias("within"), F.max(infinite).alias("infinite")))


def fit_schema(num_tasks: int) -> T.StructType:
    return T.StructType(
        [T.StructField("recordid", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in hyperparam_columns(num_tasks)]
        + [T.StructField("noise", T.DoubleType()), T.StructField("nlml", T.DoubleType()),
           T.StructField("iterations", T.IntegerType())])


def _fit_group(num_tasks: int, seed: int):
    names = [f.name for f in fit_schema(num_tasks).fields]

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        rid, start = int(key[0]), int(key[1])
        theta, value, steps = gp_numeric.fit(
            cells["time_h"].to_numpy(float), cells["task"].to_numpy(int), cells["mean"].to_numpy(float),
            cells["points"].to_numpy(float), cells["within"].to_numpy(float), num_tasks, seed=[seed, abs(rid), start])
        if not math.isfinite(value):
            return pd.DataFrame(columns=names)
        sigma2, ell, W, kappa, noise = gp_numeric.unpack(theta, num_tasks)
        values = [sigma2, ell, *W.ravel(), *kappa, noise, value]
        if not np.all(np.isfinite(values)) or min(sigma2, ell, *kappa) <= 0:
            return pd.DataFrame(columns=names)
        return pd.DataFrame([[rid, *values, steps]], columns=names)

    return fit


def _heavy_partitions(df: DataFrame) -> int:
    """Partitions for work that is heavy per row: adaptive execution would merge them by size."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))


def mtgp_fits(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS, min_points: int = MIN_POINTS,
              seed: int = DEFAULT_SEED, starts: int = GP_RESTARTS) -> DataFrame:
    """Fit one model per record with points, whatever its size; one row per record with its status.

    ``ok`` rows carry the 2 + T^2 + T hyperparameters (plus noise and NLML, which are not
    features) of the best of ``starts`` fits, each of which is a group of its own. The other
    statuses are ``too_few`` (under ``min_points`` points), ``infinite_value`` and ``failed``
    (no start reached a valid model); their hyperparameters are NULL.
    """
    cells = design_cells(long, tasks)
    records = cells.groupBy("recordid").agg(F.sum("points").alias("n_points"), F.max("infinite").alias("_infinite"))
    fit_ids = records.filter((F.col("n_points") >= min_points) & ~F.col("_infinite")).select("recordid")
    schema = fit_schema(len(tasks))
    tried = (cells.join(fit_ids, "recordid", "left_semi")
             .select("recordid", "task", "time_h", "points", "mean", "within",
                     F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start"))
             .repartition(_heavy_partitions(long), "recordid", "start").groupBy("recordid", "start")
             .applyInPandas(_fit_group(len(tasks), seed), schema))
    values = [f.name for f in schema.fields[1:]]
    best = (tried.groupBy("recordid").agg(F.min_by(F.struct(*values), F.struct("nlml", "ell")).alias("_best"))
            .select("recordid", "_best.*"))
    status = (F.when(F.col("n_points") < min_points, "too_few").when(F.col("_infinite"), "infinite_value")
              .when(F.col("nlml").isNull(), "failed").otherwise("ok"))
    return records.join(best, "recordid", "left").select("recordid", "n_points", *values, status.alias("status"))


def measurement_digests(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS) -> DataFrame:
    """Per record a digest of its model points: equal for the same points, equally often, in any order.

    Hashes of single points are added up, so partial sums spread a very long record over many tasks.
    """
    sums = [F.sum(F.xxhash64(F.lit(salt), "time_min", "task", "y").cast("decimal(20,0)")).cast("string") for salt in (1, 2)]
    return design_rows(long, tasks).groupBy("recordid").agg(
        F.concat_ws(" ", F.count("*").cast("string"), *sums).alias("digest"))


def refresh_fits(long: DataFrame, earlier: DataFrame | None = None, tasks: Sequence[str] = DEFAULT_TASKS,
                 **settings) -> DataFrame:
    """The rows of :func:`mtgp_fits` with each record's ``digest``, fitting only what changed.

    ``earlier`` is a former result of this function with the same tasks and settings. Records whose points
    are still the same keep their row from it, records without points are left out, all others are fitted.
    """
    digests = measurement_digests(long, tasks)
    if earlier is None:
        return mtgp_fits(long, tasks, **settings).join(digests, "recordid")
    same = ["recordid", "digest"]
    changed = digests.join(earlier, same, "left_anti")
    fitted = mtgp_fits(long.join(changed, "recordid", "left_semi"), tasks, **settings).join(changed, "recordid")
    return earlier.join(digests, same, "left_semi").select(fitted.columns).unionByName(fitted)


def fit_changes(earlier: DataFrame, later: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """What a refresh did to each record with enough points before or after it: new, removed, kept or refitted."""
    def side(fits: DataFrame, when: str) -> DataFrame:
        return fits.filter(F.col("n_points") >= min_points).select(
            "recordid", F.col("digest").alias(f"digest_{when}"), F.col("n_points").alias(f"points_{when}"),
            F.when(F.col("status") == "ok", F.col("ell")).alias(f"ell_{when}"))
    action = (F.when(F.col("points_before").isNull(), "new").when(F.col("points_after").isNull(), "removed")
              .when(F.col("digest_before") == F.col("digest_after"), "kept").otherwise("refitted"))
    return side(earlier, "before").join(side(later, "after"), "recordid", "full").select(
        "recordid", action.alias("action"), "points_before", "points_after", "ell_before", "ell_after")


def hyperparameter_table(fits: DataFrame, num_tasks: int = len(DEFAULT_TASKS)) -> DataFrame:
    """The feature hand-over: ``recordid`` and the hyperparameters of successful fits."""
    return fits.filter(F.col("status") == "ok").select("recordid", *hyperparam_columns(num_tasks))


FILL_SCHEMA = T.StructType([
    T.StructField("recordid", T.LongType()), T.StructField("task", T.IntegerType()),
    T.StructField("parameter", T.StringType()), T.StructField("time_h", T.DoubleType()),
    T.StructField("mean", T.DoubleType()), T.StructField("variance", T.DoubleType()),
    T.StructField("observed", T.BooleanType()),
])


def _fill_group(tasks: Sequence[str], step_h: float, noise: float):
    num_tasks = len(tasks)

    def fill(key: tuple, cells: pd.DataFrame, hyper: pd.DataFrame) -> pd.DataFrame:
        if cells.empty or hyper.empty:
            return pd.DataFrame(columns=[f.name for f in FILL_SCHEMA.fields])
        h = hyper.iloc[0]
        t, task = cells["time_h"].to_numpy(float), cells["task"].to_numpy(int)
        W = np.array([[h[f"W_{i}_{j}"] for j in range(num_tasks)] for i in range(num_tasks)])
        kappa = np.array([h[f"kappa_{i}"] for i in range(num_tasks)])
        grid = np.arange(0.0, math.floor(t.max() / step_h) * step_h + step_h / 2, step_h)
        t_star = np.tile(grid, num_tasks)
        task_star = np.repeat(np.arange(num_tasks), len(grid))
        try:
            mean, var = gp_numeric.predict(t, task, cells["mean"].to_numpy(float), cells["points"].to_numpy(float),
                                           t_star, task_star, h["sigma2"], h["ell"], W, kappa, noise)
        except np.linalg.LinAlgError:
            mean = var = None
        cell = np.floor(t / step_h).astype(int)
        seen = set(zip(task.tolist(), cell.tolist()))
        observed = [(int(k), int(round(g / step_h))) in seen for k, g in zip(task_star, t_star)]
        return pd.DataFrame({"recordid": int(key[0]), "task": task_star.astype("int32"),
                             "parameter": [tasks[k] for k in task_star], "time_h": t_star,
                             "mean": mean, "variance": var, "observed": observed})

    return fill


def mtgp_fill_gaps(long: DataFrame, hyperparams: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS,
                   step_h: float = 1.0, noise: float = GP_NOISE) -> DataFrame:
    """Predictive mean and variance of every task on a regular grid of each record's stay.

    Uses the handed-over hyperparameters of records with a single distinct version (the
    others are quarantined by the hand-over check). ``observed`` marks grid cells that
    hold a measurement of the task, so the filled gaps are the rows where it is false.
    Infinite values count as missing. Where the hyperparameters give no valid covariance,
    ``mean`` and ``variance`` are NULL.
    """
    cols = hyperparam_columns(len(tasks))
    versions = hyperparams.groupBy("recordid").agg(F.count_distinct(*[F.col(c) for c in cols]).alias("_v"))
    single = hyperparams.join(versions.filter(F.col("_v") == 1), "recordid", "left_semi").dropDuplicates(["recordid"])
    finite = long.filter(F.abs("value") < float("inf"))
    cells = design_cells(finite, tasks).select("recordid", "task", "time_h", "points", "mean")
    parts = _heavy_partitions(long)
    return (cells.repartition(parts, "recordid").groupBy("recordid")
            .cogroup(single.repartition(parts, "recordid").groupBy("recordid"))
            .applyInPandas(_fill_group(list(tasks), step_h, noise), FILL_SCHEMA))


ACCURACY_SCHEMA = "recordid bigint, task int, hidden bigint, rmse double, baseline_rmse double, coverage double"


def _hidden_point_errors(num_tasks: int):
    def compare(key: tuple, rows: pd.DataFrame, fit: pd.DataFrame) -> pd.DataFrame:
        cells, hidden = rows[rows["points"] > 0], rows[rows["points"] == 0]
        known = cells["task"].to_numpy(int)
        hidden = hidden[hidden["task"].isin(known)]
        count, mean = cells["points"].to_numpy(float), cells["mean"].to_numpy(float)
        task, y = hidden["task"].to_numpy(int), hidden["mean"].to_numpy(float)
        error = spread = None
        if len(y) and len(fit) and fit["status"].iloc[0] == "ok":
            h = fit.iloc[0]
            W = np.array([[h[f"W_{i}_{j}"] for j in range(num_tasks)] for i in range(num_tasks)])
            kappa = np.array([h[f"kappa_{i}"] for i in range(num_tasks)])
            try:
                guess, variance = gp_numeric.predict(cells["time_h"].to_numpy(float), known, mean, count, hidden["time_h"].to_numpy(float),
                                                     task, h["sigma2"], h["ell"], W, kappa, h["noise"])
                error, spread = y - guess, np.sqrt(np.maximum(variance, 0) + h["noise"])
            except np.linalg.LinAlgError:
                pass
        out = []
        for k in np.unique(task):
            own = task == k
            base = math.sqrt(np.mean((y[own] - np.average(mean[known == k], weights=count[known == k])) ** 2))
            out.append((int(key[0]), int(k), int(own.sum()), None if error is None else math.sqrt(np.mean(error[own] ** 2)),
                        base if base >= 1e-9 else 0.0,
                        None if error is None else float(np.mean(np.abs(error[own]) <= 1.96 * spread[own]))))
        return pd.DataFrame(out, columns=[c.split()[0] for c in ACCURACY_SCHEMA.split(", ")])

    return compare


def gap_fill_accuracy(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS, hide_every: int = 10,
                      min_points: int = MIN_POINTS, **fit_settings) -> DataFrame:
    """How well the model restores measurements: hide some, fit the rest, predict the hidden ones.

    Lines whose number ``hide_every`` divides are hidden. One row per record and task with hidden and known
    measurements: ``rmse`` of the prediction, that of the known measurements' mean, and the share of hidden
    values within the central 95% of their prediction. Records with an infinite value or under
    ``min_points`` known measurements are left out. Where no model fits, ``rmse`` and ``coverage`` are NULL.
    """
    is_hidden = F.col("line_no") % hide_every == 0
    records = (design_rows(long, tasks).groupBy("recordid")
               .agg(F.count_if(~is_hidden).alias("_known"), F.max(F.abs("y")).alias("_largest"))
               .filter((F.col("_known") >= min_points) & (F.col("_largest") < float("inf"))).select("recordid"))
    usable = long.join(records, "recordid", "left_semi")
    known = usable.filter(~is_hidden)
    columns = ["recordid", "task", "time_h", "points", "mean"]
    hidden = design_rows(usable.filter(is_hidden), tasks).select("recordid", "task", "time_h", F.lit(0).cast("bigint").alias("points"),
                                                                 F.col("y").alias("mean"))
    points = design_cells(known, tasks).select(columns).union(hidden)
    parts = _heavy_partitions(long)
    # A record id of its own: both sides of the cogroup come from the same table.
    fits = mtgp_fits(known, tasks, min_points, **fit_settings).withColumnRenamed("recordid", "fitted_id")
    return (points.repartition(parts, "recordid").groupBy("recordid").cogroup(fits.repartition(parts, "fitted_id").groupBy("fitted_id"))
            .applyInPandas(_hidden_point_errors(len(tasks)), ACCURACY_SCHEMA))


def record_gap_share(long: DataFrame, tasks: Sequence[str] = DEFAULT_TASKS, cell_minutes: int = 60) -> DataFrame:
    """Per record and task, the share of its stay's grid cells without a measurement.

    The grid runs from the record's first to its last cell with a point of any task. Tasks that
    the record lacks have a share of 1.
    """
    cell = F.floor(F.col("time_min") / cell_minutes)
    per_task = (design_rows(long, tasks).groupBy("recordid", "task", cell.alias("_cell")).agg(F.lit(1))
                .groupBy("recordid", "task")
                .agg(F.count("*").alias("_held"), F.min("_cell").alias("_first"), F.max("_cell").alias("_last")))
    # At most one entry per task and record meets here.
    grids = (per_task.groupBy("recordid")
             .agg((F.max("_last") - F.min("_first") + 1).cast("bigint").alias("cells"),
                  F.map_from_entries(F.collect_list(F.struct("task", "_held"))).alias("_by_task")))
    names = F.array(*[F.struct(F.lit(i).alias("task"), F.lit(t).alias("parameter")) for i, t in enumerate(tasks)])
    empty = F.col("cells") - F.coalesce(F.try_element_at("_by_task", F.col("_t.task")), F.lit(0))
    return (grids.withColumn("_t", F.explode(names))
            .select("recordid", "_t.task", "_t.parameter", "cells", empty.cast("bigint").alias("empty_cells"))
            .withColumn("gap_share", F.col("empty_cells") / F.col("cells")))


# Reference SQL (``long_sql`` is a query text for the clean long table).
def _task_case_sql(tasks: Sequence[str]) -> str:
    whens = " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(tasks))
    return f"CASE parameter {whens} END"


def point_gate_sql(long_sql: str, tasks: Sequence[str] = DEFAULT_TASKS, min_points: int = MIN_POINTS) -> str:
    names = ", ".join(f"'{t}'" for t in tasks)
    return f"""
SELECT recordid, count(*) FILTER (WHERE parameter IN ({names})) AS n_points,
       CAST(count(DISTINCT CASE WHEN parameter IN ({names}) THEN parameter END) AS INTEGER) AS tasks_seen,
       count(*) FILTER (WHERE parameter IN ({names})) >= {min_points} AS kept
FROM ({long_sql}) l GROUP BY recordid
"""


def dynamic_parameters_sql(long_sql: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY parameter COLLATE "C") - 1 AS INTEGER) AS task_index, parameter, rows
FROM (SELECT parameter, count(*) AS rows FROM ({long_sql}) l
      WHERE parameter IS NOT NULL AND parameter NOT IN ('Age', 'Gender', 'Height', 'ICUType', 'Weight')
      GROUP BY parameter) p
"""


def design_shape_sql(long_sql: str, tasks: Sequence[str] = DEFAULT_TASKS, min_points: int = MIN_POINTS) -> str:
    values = ", ".join(f"({i}, '{t}')" for i, t in enumerate(tasks))
    return f"""
WITH g AS ({point_gate_sql(long_sql, tasks, min_points)}),
d AS (SELECT recordid, {_task_case_sql(tasks)} AS task, time_min / 60.0 AS time_h FROM ({long_sql}) l
      WHERE {_task_case_sql(tasks)} IS NOT NULL),
a AS (SELECT recordid, task, count(*) AS n, min(time_h) AS first_h, max(time_h) AS last_h FROM d GROUP BY ALL)
SELECT g.recordid, CAST(t.task AS INTEGER) AS task, t.parameter, coalesce(a.n, 0) AS n_points, a.first_h, a.last_h,
       g.n_points AS record_points, g.kept
FROM g CROSS JOIN (VALUES {values}) t(task, parameter)
LEFT JOIN a ON a.recordid = g.recordid AND a.task = t.task
"""


def coupling_correlation_sql(tasks: Sequence[str] = DEFAULT_TASKS) -> str:
    n = len(tasks)

    def b(i, j):
        s = " + ".join(f"W_{i}_{k} * W_{j}_{k}" for k in range(n))
        return f"({s}{f' + kappa_{i}' if i == j else ''})"

    parts = []
    for i in range(n):
        for j in range(i + 1, n):
            parts.append(f"SELECT recordid, '{tasks[i]}' AS task1, '{tasks[j]}' AS task2, {b(i, j)} AS b, "
                         f"greatest(-1.0, least(1.0, {b(i, j)} / nullif(sqrt({b(i, i)} * {b(j, j)}), 0))) AS rho "
                         f"FROM gp_hyperparams")
    return " UNION ALL ".join(parts)


def gap_share_sql(long_sql: str, tasks: Sequence[str] = DEFAULT_TASKS) -> str:
    values = ", ".join(f"({i}, '{t}')" for i, t in enumerate(tasks))
    return f"""
WITH p AS (SELECT DISTINCT recordid, {_task_case_sql(tasks)} AS task, CAST(floor(time_min / 60) AS BIGINT) AS cell
           FROM ({long_sql}) l WHERE {_task_case_sql(tasks)} IS NOT NULL),
g AS (SELECT recordid, max(cell) - min(cell) + 1 AS cells FROM p GROUP BY recordid)
SELECT g.recordid, CAST(t.task AS INTEGER) AS task, t.parameter, g.cells, g.cells - coalesce(h.held, 0) AS empty_cells,
       (g.cells - coalesce(h.held, 0)) / g.cells AS gap_share
FROM g CROSS JOIN (VALUES {values}) t(task, parameter)
LEFT JOIN (SELECT recordid, task, count(*) AS held FROM p GROUP BY ALL) h ON h.recordid = g.recordid AND h.task = t.task
"""

# Reference SQL for gating, task discovery, design shapes and coupling correlations.
POINT_GATE_SQL = point_gate_sql(CLEAN_LONG_TABLE_SQL)
DYNAMIC_PARAMETERS_SQL = dynamic_parameters_sql(CLEAN_LONG_TABLE_SQL)
DESIGN_SHAPE_SQL = design_shape_sql(CLEAN_LONG_TABLE_SQL)
COUPLING_CORRELATION_SQL = coupling_correlation_sql()
GAP_SHARE_SQL = gap_share_sql(CLEAN_LONG_TABLE_SQL)
