"""Streaming jobs that monitor training runs as their logs and scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from driftlens import storage
from driftlens.learning.recipe import PATIENCE
from driftlens.operators.history import stopping_verdicts
from driftlens.operators.lookup import lookup_join
from driftlens.operators.metrics import compute_run_metrics
from driftlens.sources.keyed_table import KeyedTable
from driftlens.streaming.sinks import foreach_batch_writer, upsert_aggregates


def track_early_stopping(
    history_df: DataFrame, folder: str, patience: int = PATIENCE
) -> DataStreamWriter:
    """Upsert each run's early stopping result into ``early_stopping_table``.

    A late-arriving epoch can change every later result, so all of a run's losses are retained, in
    a table rather than a single state entry. Only runs with new data are re-evaluated.
    """
    spark = history_df.sparkSession
    schema = "run_id bigint, epoch int, valid_loss double"
    losses_table = KeyedTable(
        spark, storage.join(folder, "losses"), schema, ("run_id", "epoch")
    )
    results_table = early_stopping_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        losses_table.upsert(batch_id, batch_df.dropDuplicates(["run_id", "epoch"]))
        run_ids_df = storage.checkpoint(batch_df.select("run_id").distinct())
        losses_df = lookup_join(
            losses_table.recent(run_ids_df), run_ids_df, "run_id", salt_by=["epoch"]
        )
        results_table.upsert(batch_id, stopping_verdicts(losses_df, patience))

    return foreach_batch_writer(
        history_df.select("run_id", "epoch", "valid_loss"), folder, process_batch
    )


def early_stopping_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``track_early_stopping`` maintains in ``folder``."""
    schema = "run_id bigint, stop_epoch int, best_epoch int, best_loss double, last_epoch int"
    return KeyedTable(spark, storage.join(folder, "verdicts"), schema, ("run_id",))


def track_run_metrics(scores_df: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each run's metrics into ``run_metrics_table``. State is only a few sums per run."""
    metrics_df = compute_run_metrics(scores_df).filter("counted_rows > 0")
    return upsert_aggregates(
        metrics_df, folder, run_metrics_table(scores_df.sparkSession, folder)
    )


def run_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``track_run_metrics`` maintains in ``folder``."""
    schema = "run_id bigint, counted_rows bigint, log_loss double, accuracy double"
    return KeyedTable(spark, storage.join(folder, "quality"), schema, ("run_id",))
