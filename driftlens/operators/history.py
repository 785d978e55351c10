"""Analyse training logs for the running best validation loss and the early stopping epoch.

An epoch improves if its validation loss is strictly lower than all earlier ones; null, NaN and
infinite losses never do. Runs are processed in buckets of ``stretch`` epochs, each seeded with the
best result of the preceding buckets, so no window partition has to hold a whole run.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from driftlens.learning.recipe import PATIENCE, Schedule

EPOCHS_PER_BUCKET = 4096

_EPOCH_BUCKET_KEY = ["run_id", "stretch"]


def join_epoch_schedule(
    history: DataFrame, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return the learning rate and momentum for each logged epoch covered by the schedule."""
    epochs = history.filter(col("epoch").between(1, schedule.points)).select(
        "run_id", "epoch"
    )
    learning_rate, momentum = schedule.after(greatest(col("epoch") - 2, lit(0)))
    return epochs.distinct().withColumns(
        {"learning_rate": learning_rate, "momentum": momentum}
    )


def running_best(history: DataFrame, stretch: int = EPOCHS_PER_BUCKET) -> DataFrame:
    """Return ``improved``, the running best and ``epochs_since_best`` for each run and epoch."""
    return _with_running_best(history, stretch).select(
        "run_id",
        "epoch",
        "improved",
        "best_epoch",
        "best_loss",
        (col("epoch") - col("best_epoch")).alias("epochs_since_best"),
    )


def stopping_verdicts(
    history: DataFrame, patience: int = PATIENCE, stretch: int = EPOCHS_PER_BUCKET
) -> DataFrame:
    """Return each run's ``stop_epoch``, the best epoch and loss up to it, and the epochs saved.

    A run stops at the first epoch more than ``patience`` epochs after its best epoch so far.
    ``stop_epoch`` is null if early stopping never triggers.
    """
    should_stop = col("epoch").cast("bigint") - col("best_epoch") > patience
    state = struct("epoch", "best_epoch", "best_loss", "place_in_stretch")
    buckets = (
        _with_running_best(history, stretch)
        .groupBy(_EPOCH_BUCKET_KEY)
        .agg(
            F.min(when(should_stop, state)).alias("stop"),
            F.max(state).alias("last"),
            count("*").alias("epochs"),
        )
    )
    already_stopped = count("stop").over(_preceding_buckets_window()) > 0
    epochs_needed = when(already_stopped, 0).otherwise(
        coalesce("stop.place_in_stretch", "epochs")
    )
    runs = (
        buckets.withColumn("saved", col("epochs") - epochs_needed)
        .groupBy("run_id")
        .agg(
            F.min("stop").alias("stop"),
            F.max("last").alias("last"),
            F.sum("saved").alias("epochs_saved"),
        )
    )
    final_state = coalesce("stop", "last")
    return runs.select(
        "run_id",
        col("stop.epoch").alias("stop_epoch"),
        final_state["best_epoch"].alias("best_epoch"),
        final_state["best_loss"].alias("best_loss"),
        "epochs_saved",
        col("last.epoch").alias("last_epoch"),
    )


def find_best_runs(run_results: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the lowest-loss run with valid settings per training file.

    Ties resolve to the lowest ``run_id``.
    """
    runs_with_loss = run_results.filter(col("best_loss").isNotNull())
    candidates = runs_with_loss.join(settings.filter("is_valid"), "run_id")
    best_runs = candidates.groupBy("train_file").agg(
        count("*").alias("candidates"),
        F.min(struct("best_loss", "run_id", "model_folder", "best_epoch")).alias(
            "best"
        ),
    )
    best_cols = [
        "best.run_id",
        "best.model_folder",
        "best.best_epoch",
        "best.best_loss",
    ]
    return best_runs.select("train_file", "candidates", *best_cols)


def _with_running_best(history: DataFrame, stretch: int) -> DataFrame:
    """Deduplicate the logged epochs and add the best epoch and loss up to each one."""
    loss = col("valid_loss")
    # The minimum of this struct is the best epoch: lowest loss, then earliest epoch on ties.
    candidate = when(loss < float("inf"), struct(loss, "epoch"))
    bucketed = history.withColumn("stretch", floor(col("epoch") / stretch))
    prior_best = (
        bucketed.groupBy(_EPOCH_BUCKET_KEY)
        .agg(F.min(candidate).alias("best"))
        .select(
            *_EPOCH_BUCKET_KEY,
            F.min("best").over(_preceding_buckets_window()).alias("best_before")
        )
        .filter(col("best_before").isNotNull())
    )
    running_window = (
        Window.partitionBy(_EPOCH_BUCKET_KEY)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    best = least("best_before", F.min(candidate).over(running_window))
    return (
        bucketed.groupBy(*_EPOCH_BUCKET_KEY, "epoch")
        .agg(F.min(loss).alias("valid_loss"))
        .join(prior_best, _EPOCH_BUCKET_KEY, "left")
        .withColumns(
            {"best": best, "place_in_stretch": row_number().over(running_window)}
        )
        .withColumn("improved", col("best.epoch").eqNullSafe(col("epoch")))
        .withColumn("best_epoch", coalesce("best.epoch", lit(0)))
        .withColumn("best_loss", col("best.valid_loss"))
    )


def _preceding_buckets_window() -> WindowSpec:
    by_run = Window.partitionBy("run_id").orderBy("stretch")
    return by_run.rowsBetween(Window.unboundedPreceding, -1)
