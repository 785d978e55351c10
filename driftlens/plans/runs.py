"""Queries over past training runs: their settings, epoch logs and holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from driftlens import storage
from driftlens.jobs.predict import submit_stored_scores
from driftlens.operators import catalog, history, metrics
from driftlens.plans.inputs import read_classes
from driftlens.sources.settings import resolve_settings
from driftlens.sources.tables import read_table


def resolve_run_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each run's settings and resolve the paths and seed of the valid ones."""
    return resolve_settings(read_table(spark, tables, "run_settings"))


def epoch_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Return the learning rate and momentum used in each logged epoch."""
    return history.join_epoch_schedule(read_table(spark, tables, "train_history"))


def running_best_loss(spark: SparkSession, tables: str) -> DataFrame:
    """For each logged epoch, return the best epoch so far and the number of epochs since."""
    return history.running_best(read_table(spark, tables, "train_history"))


def early_stopping(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's early stopping epoch, best epoch and the epochs stopping would save."""
    return history.stopping_verdicts(read_table(spark, tables, "train_history")).drop(
        "last_epoch"
    )


def select_best_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Select the valid run with the lowest loss under early stopping for each training file."""
    return history.find_best_runs(
        early_stopping(spark, tables), resolve_run_settings(spark, tables)
    )


def log_loss_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Compute holdout log loss, accuracy and the number of skipped invalid rows per run."""
    return metrics.compute_run_metrics(_read_holdout_scores(spark, tables))


def log_loss_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compute log loss and recall per run and true class, to show where a model underperforms."""
    return metrics.compute_class_metrics(
        _read_holdout_scores(spark, tables), read_classes(spark, tables)
    )


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's confusion matrix as counts per true and predicted class."""
    return metrics.compute_confusion_counts(
        _read_holdout_scores(spark, tables), read_classes(spark, tables)
    )


def write_submission_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one submission folder per run from stored probabilities and return the CSV lines."""
    names = catalog.class_names(read_classes(spark, tables))
    output = output or storage.default_output_folder(spark, "submissions")
    return submit_stored_scores(_read_holdout_scores(spark, tables), names, output)


def _read_holdout_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "holdout_scores")
