"""Queries that run a streaming job over a table's available files and return its stored output.

Reruns with the same ``output`` are incremental: only files added since the last run are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from driftlens import storage
from driftlens.jobs.predict import read_scores
from driftlens.learning.scoring import Scorer
from driftlens.operators.catalog import class_names
from driftlens.plans.inputs import read_classes
from driftlens.session import wide_rows
from driftlens.sources.outputs import filter_good_rows
from driftlens.sources.tables import stream_table
from driftlens.streaming import runs, scoring, uploads
from driftlens.streaming.sinks import run_available_now


def stream_predict_submission(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append to the submission in micro-batches and return all lines scored so far."""
    output = output or storage.default_output_folder(spark, "stream-submission")
    lines = stream_table(spark, tables, "test_lines")
    names = class_names(read_classes(spark, tables))
    run_available_now(
        scoring.append_submission(lines, Scorer.load(spark, tables), names, output)
    )
    return filter_good_rows(read_scores(spark, output)).select(
        "line_id", "image", "probabilities"
    )


def stream_image_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append the edge features of each upload to a log, deduplicating repeated deliveries."""
    output = output or storage.default_output_folder(spark, "stream-features")
    run_available_now(
        uploads.append_upload_features(
            _stream_file_changes(spark, tables), read_classes(spark, tables), output
        )
    )
    return filter_good_rows(uploads.read_feature_log(spark, output))


def stream_classify_uploads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return class probabilities for the latest version of each non-deleted test image."""
    output = output or storage.default_output_folder(spark, "stream-predictions")
    with wide_rows(spark):
        run_available_now(
            uploads.classify_uploads(
                _stream_file_changes(spark, tables), Scorer.load(spark, tables), output
            )
        )
    return uploads.read_current_predictions(spark, output)


def stream_class_arrivals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily uploads, deletes and uploaded bytes per class, including late events."""
    output = output or storage.default_output_folder(spark, "stream-arrivals")
    run_available_now(
        uploads.count_arrivals(
            _stream_file_changes(spark, tables), read_classes(spark, tables), output
        )
    )
    return uploads.arrival_counts_table(spark, output).read()


def stream_early_stopping(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each run's current early stopping decision, updated when an epoch arrives late."""
    output = output or storage.default_output_folder(spark, "stream-verdicts")
    run_available_now(
        runs.track_early_stopping(stream_table(spark, tables, "train_history"), output)
    )
    return runs.early_stopping_table(spark, output).read()


def stream_log_loss(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each run's cumulative log loss and accuracy over all scores received so far."""
    output = output or storage.default_output_folder(spark, "stream-quality")
    run_available_now(
        runs.track_run_metrics(stream_table(spark, tables, "holdout_scores"), output)
    )
    return runs.run_metrics_table(spark, output).read()


def _stream_file_changes(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "file_changes")
