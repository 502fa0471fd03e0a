"""Trial history reports and parallel evaluation of candidate configurations."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.model.network import (
    EMB_SHAPES,
    INPUT_WIDTH,
    N_CONT,
    OneCycle,
    adam_step,
    init_params,
    loss_and_grads,
    predict,
)
from cabmeter.model.training import at_least_two
from cabmeter.session import ship_code
from cabmeter.tuning.space import layers_of

FINAL_LR_MULTIPLIER = 8.0
_CAT_FLAT = ("cat_0", "cat_1", "cat_2")
_CONT_FLAT = tuple(f"cont_{i}" for i in range(6))


def finite(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Repeated reports of a trial are identical rows; keep one per trial_id."""
    return trials.distinct()


def parameter_count(layers: F.Column) -> F.Column:
    """Trainable values of the network with the given hidden widths."""
    base = sum(n * w for n, w in EMB_SHAPES) + 2 * N_CONT
    start = F.struct(F.lit(INPUT_WIDTH).cast("bigint").alias("w"), F.lit(base).cast("bigint").alias("total"))
    return F.aggregate(
        layers,
        start,
        lambda acc, h: F.struct(
            h.cast("bigint").alias("w"), (acc["total"] + acc["w"] * h + 3 * h).cast("bigint").alias("total")
        ),
        lambda acc: acc["total"] + acc["w"] + 1,
    )


def resolve_trial_architecture(trials: DataFrame) -> DataFrame:
    """Per trial: hidden widths, final-fit learning rate and trainable parameter count."""
    df = distinct_trials(trials).withColumn("layers", layers_of("n_layers"))
    return df.select(
        "trial_id",
        "layers",
        (F.col("lr") * FINAL_LR_MULTIPLIER).alias("final_lr"),
        parameter_count(F.col("layers")).cast("bigint").alias("n_params"),
    )


def best_trial(trials: DataFrame) -> DataFrame:
    """Each study's winner: lowest finite RMSE of an 'ok' trial, ties to the
    earliest finish, then the smallest trial_id.

    Taken with min(struct(...)) per study, a partially aggregatable
    function, so a study with many trials needs no sort or window.
    """
    ok = distinct_trials(trials).where((F.col("status") == "ok") & finite("rmse"))
    ok = ok.withColumn("layers", layers_of("n_layers"))
    best = ok.groupBy("study").agg(
        F.min(F.struct("rmse", "finished_at", "trial_id", "lr", "wd", "dp", "layers")).alias("b")
    )
    return best.select(
        "study",
        F.col("b.trial_id").alias("trial_id"),
        F.col("b.rmse").alias("rmse"),
        F.col("b.lr").alias("lr"),
        F.col("b.wd").alias("wd"),
        F.col("b.dp").alias("dp"),
        F.col("b.layers").alias("layers"),
    )


def trial_history_summary(trials: DataFrame) -> DataFrame:
    """Per study: trials, failed, diverged, best finite RMSE and the time span."""
    df = distinct_trials(trials)
    ok = F.col("status") == "ok"
    return df.groupBy("study").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count(F.when(F.col("status") == "fail", 1)).alias("failed"),
        F.count(F.when(ok & F.col("rmse").isNotNull() & ~finite("rmse"), 1)).alias("diverged"),
        F.min(F.when(ok & finite("rmse"), F.col("rmse"))).alias("best_rmse"),
        F.min("finished_at").alias("first_finished"),
        F.max("finished_at").alias("last_finished"),
    )


def search_progress(trials: DataFrame) -> DataFrame:
    """Per study: trials, the best trial, and how many trials finished after it without beating it.

    A study whose trials all failed or diverged has no best trial, and all of
    its trials count as run since.  Times come from two groupings, so a study
    of any length is spread over tasks.
    """
    df = distinct_trials(trials).select("study", "trial_id", "rmse", "status", "finished_at")
    usable = (F.col("status") == "ok") & finite("rmse")
    best = df.where(usable).groupBy("study").agg(F.min(F.struct("rmse", "finished_at", "trial_id")).alias("best"))
    since = F.col("best").isNull() | (F.col("finished_at") > F.col("best.finished_at"))
    return df.join(best, "study", "left").groupBy("study").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min("best.trial_id").alias("best_trial"),
        F.min("best.rmse").alias("best_rmse"),
        F.count_if(since).alias("trials_since_best"),
    )


TRIAL_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("fit_rows", T.LongType()),
        T.StructField("check_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _fit_trial(trial_id: int, cfg: dict, epochs: int, seed: int):
    """The task of one trial: fit on its 'fit' rows, score its 'check' rows."""

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        fit = pdf[pdf["holdout"] == "fit"].sort_values(["epoch", "batch_id", "trip_id"])
        check = pdf[pdf["holdout"] == "check"]
        n_fit = int((fit["epoch"] == fit["epoch"].min()).sum()) if len(fit) else 0
        result = {"trial_id": trial_id, "fit_rows": n_fit, "check_rows": len(check), "rmse": float("nan"), "status": "fail"}
        if n_fit == 0 or len(check) == 0:
            return pd.DataFrame([result])
        cats = fit[list(_CAT_FLAT)].to_numpy(dtype=np.int64)
        conts = fit[list(_CONT_FLAT)].to_numpy(dtype=np.float64)
        y = fit["y"].to_numpy(dtype=np.float64)
        epoch = fit["epoch"].to_numpy()
        batch = fit["batch_id"].to_numpy()
        first_epoch = epoch == epoch.min()
        params = init_params(cfg["layers"], np.random.default_rng([seed, trial_id]), float(y[first_epoch].mean()))
        steps_per_epoch = int(batch.max()) + 1
        schedule = OneCycle(cfg["lr"], epochs * steps_per_epoch)
        moments: dict = {}
        rng = np.random.default_rng([seed, trial_id, 1])
        cuts = np.flatnonzero((np.diff(epoch) != 0) | (np.diff(batch) != 0)) + 1
        bounds = np.concatenate([[0], cuts, [len(y)]])
        # A single last row of an epoch joins the batch before it.
        alone = [i for i in range(1, len(bounds) - 1) if bounds[i + 1] - bounds[i] == 1 and epoch[bounds[i]] == epoch[bounds[i] - 1]]
        bounds = np.delete(bounds, alone)
        ok = True
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            t = (int(epoch[lo]) - 1) * steps_per_epoch + int(batch[lo])
            lr, mom = schedule.at(t)
            loss, grads = loss_and_grads(params, *at_least_two(cats[lo:hi], conts[lo:hi], y[lo:hi]), cfg["dp"], rng)
            if not np.isfinite(loss):
                ok = False
                break
            adam_step(params, grads, moments, t + 1, lr, mom, cfg["wd"])
        if ok:
            pred = predict(
                params,
                check[list(_CAT_FLAT)].to_numpy(dtype=np.int64),
                check[list(_CONT_FLAT)].to_numpy(dtype=np.float64),
            )
            err = pred - check["y"].to_numpy(dtype=np.float64)
            rmse = float(np.sqrt(np.mean(err * err)))
            result.update(rmse=rmse, status="ok" if np.isfinite(rmse) else "fail")
        return pd.DataFrame([result])

    def run(batches):
        frames = [b for b in batches if len(b)]
        columns = ["trip_id", "holdout", "epoch", "batch_id", "y", *_CAT_FLAT, *_CONT_FLAT]
        yield fit_one(pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=columns))

    return run


def trial_job(feed: DataFrame, epochs: int = 3, seed: int = 42) -> Callable[[int, dict], dict]:
    """A function that runs one trial: it takes a trial_id and {lr, wd, dp, layers} and returns the result row.

    ``feed`` is the tuning feed (trip_id, holdout, epoch, batch_id, cats,
    conts, y), best read from a written table.  A trial is one Spark job with
    one task, which fits on the feed's 'fit' rows and scores its 'check' rows.
    It sees the whole tuning sample, whose expected size is capped (100,000
    rows by default), so a task's input stays bounded whatever the size of the
    training data.  The one-cycle rate of a trial peaks at its lr.
    """
    ship_code()
    # Arrays become plain numeric columns, which reach pandas column by
    # column instead of as per-row objects.
    flat = feed.select(
        "trip_id", "holdout", "epoch", "batch_id", "y",
        *[F.col("cats")[i].alias(c) for i, c in enumerate(_CAT_FLAT)],
        *[F.col("conts")[i].alias(c) for i, c in enumerate(_CONT_FLAT)],
    )

    def run(trial_id: int, config: dict) -> dict:
        job = flat.coalesce(1).mapInPandas(_fit_trial(trial_id, config, epochs, seed), TRIAL_RESULT_SCHEMA)
        return job.first().asDict()

    return run


def run_trials(
    run: Callable[[int, dict], dict], choose: Callable[[int, list, list], dict], n_trials: int, parallelism: int, spark=None
) -> list[dict]:
    """Run trials 1 to ``n_trials``, up to ``parallelism`` at once, starting one whenever another ends.

    ``choose(trial_id, finished, running)`` gives a trial's configuration from
    what is known when it starts, so no trial waits for a slower one.  Returns
    configurations and results merged, in the order in which trials ended.
    """
    task = inheritable_thread_target(spark)(run) if spark else run
    finished: list[dict] = []
    running: dict = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        started = 0
        while len(finished) < n_trials:
            while started < n_trials and len(running) < max(1, parallelism):
                started += 1
                config = choose(started, finished, list(running.values()))
                running[pool.submit(task, started, config)] = config
            for done in wait(running, return_when=FIRST_COMPLETED).done:
                finished.append({**running.pop(done), **done.result()})
    return finished
