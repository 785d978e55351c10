"""Evaluation metrics for stored predictions with columns ``run_id, label, probabilities``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, get, when

from driftlens.constants import CLASS_COUNT
from driftlens.functions.probabilities import (
    are_probabilities,
    clipped_log_loss,
    likeliest_label,
    surprise,
)
from driftlens.operators.catalog import with_class_name

ALL_LABELS = -1


def evaluate_predictions(
    predictions: DataFrame, num_classes: int = CLASS_COUNT
) -> DataFrame:
    """Add ``loss``, ``predicted`` and ``hit``, null unless the validity flag ``counts`` is true."""
    label = col("label")
    probabilities = col("probabilities")
    is_valid = col("counts")
    is_known_label = label.between(0, num_classes - 1).eqNullSafe(True)
    return (
        predictions.withColumn(
            "counts", is_known_label & are_probabilities(probabilities, num_classes)
        )
        .withColumn("loss", when(is_valid, clipped_log_loss(probabilities, label)))
        .withColumn("predicted", when(is_valid, likeliest_label(probabilities)))
        .withColumn("hit", (col("predicted") == label).cast("double"))
    )


def compute_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute valid and skipped row counts, log loss and accuracy per run. Supports streaming."""
    return (
        evaluate_predictions(predictions)
        .groupBy("run_id")
        .agg(
            count_if("counts").alias("counted_rows"),
            count_if(~col("counts")).alias("skipped_rows"),
            avg("loss").alias("log_loss"),
            avg("hit").alias("accuracy"),
        )
    )


def compute_class_metrics(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute log loss and recall per run and true class.

    Losses below 1e-9 are caused only by clipping and are treated as 0.
    """
    loss = when(col("loss") < 1e-9, 0.0).otherwise(col("loss"))
    class_metrics = (
        evaluate_predictions(predictions)
        .filter("counts")
        .groupBy("run_id", "label")
        .agg(
            count("*").alias("counted_rows"),
            avg(loss).alias("log_loss"),
            avg("hit").alias("recall"),
        )
    )
    return with_class_name(class_metrics, classes).select(
        "run_id", "label", "class_name", "counted_rows", "log_loss", "recall"
    )


def compute_confusion_counts(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, as counts and as fractions of the true class."""
    pairs = (
        evaluate_predictions(predictions)
        .filter("counts")
        .groupBy("run_id", "label", "predicted")
        .count()
    )
    # After aggregation, each window partition holds at most one row per class.
    share = col("count") / F.sum("count").over(Window.partitionBy("run_id", "label"))
    confusion = with_class_name(
        pairs.withColumn("share", share), classes, "label", "true_class"
    )
    return with_class_name(confusion, classes, "predicted", "predicted_class").select(
        "run_id",
        "true_class",
        "predicted_class",
        col("count").alias("row_count"),
        "share",
    )


def compute_log_loss_by_label(predictions: DataFrame) -> DataFrame:
    """Compute the mean log loss of softmax outputs per label, and overall under label -1."""
    losses = predictions.select(
        "label", surprise(get("probabilities", "label")).alias("loss")
    )
    return (
        losses.rollup("label")
        .agg(count("*").alias("line_count"), avg("loss").alias("log_loss"))
        .fillna(ALL_LABELS, "label")
    )
