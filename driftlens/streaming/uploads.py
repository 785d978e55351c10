"""Streaming jobs on the change feed of uploads and deletes, which may have late or duplicate events.

Duplicates can arrive arbitrarily late, so there is no watermark and state retains every change ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from driftlens import storage
from driftlens.functions.features import DEFAULT_FEATURE_SET
from driftlens.functions.paths import file_name
from driftlens.learning.scoring import Scorer
from driftlens.operators import catalog, versions
from driftlens.operators.extraction import with_features
from driftlens.sources.keyed_table import KeyedTable
from driftlens.sources.outputs import filter_good_rows
from driftlens.streaming.sinks import (
    foreach_batch_writer,
    upsert_aggregates,
    checkpointed_writer,
)


def append_upload_features(
    changes_df: DataFrame,
    classes_df: DataFrame,
    folder: str,
    feature_set: str = DEFAULT_FEATURE_SET,
) -> DataStreamWriter:
    """Append the features of each uploaded training or test image to the ``feature_log`` table."""
    puts_df = catalog.image_files(
        changes_df.filter(col("change_kind") == versions.PUT), classes_df
    )
    puts_df = puts_df.select("change_id", "file_path", "label", "file_bytes")
    features_df = with_features(puts_df.dropDuplicates(["change_id"]), feature_set)
    writer = (
        checkpointed_writer(features_df, folder).format("parquet").partitionBy("status")
    )
    return writer.option("path", storage.table_path(folder, "feature_log"))


def read_feature_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``append_upload_features``. ``status`` identifies quarantined uploads."""
    schema = "change_id bigint, file_path string, label int, features array<float>, status string"
    return spark.read.schema(schema).parquet(storage.table_path(folder, "feature_log"))


def count_arrivals(
    changes_df: DataFrame, classes_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Count training image puts and deletes per class and day into ``arrival_counts_table``."""
    events_df = catalog.training_files(
        versions.changes_to_versions(changes_df), classes_df
    ).select(
        "change_id",
        to_date("version_at").alias("change_day"),
        "class_name",
        (col("change_kind") == versions.PUT).alias("is_put"),
        catalog.content_length().alias("size"),
    )
    is_put = col("is_put")
    totals_df = (
        events_df.dropDuplicates(["change_id"])
        .groupBy("change_day", "class_name")
        .agg(
            count_if(is_put).alias("puts"),
            count_if(~is_put).alias("deletes"),
            F.sum(when(is_put, col("size")).otherwise(0)).alias("put_bytes"),
        )
    )
    return upsert_aggregates(
        totals_df, folder, arrival_counts_table(changes_df.sparkSession, folder)
    )


def arrival_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``count_arrivals`` maintains in ``folder``."""
    schema = "change_day date, class_name string, puts bigint, deletes bigint, put_bytes bigint"
    return KeyedTable(
        spark, storage.join(folder, "arrivals"), schema, ("change_day", "class_name")
    )


def classify_uploads(
    changes_df: DataFrame, scorer: Scorer, folder: str
) -> DataStreamWriter:
    """Update ``upload_predictions_table`` as test images are uploaded, replaced and deleted."""
    table = upload_predictions_table(changes_df.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = versions.filter_newer_versions(batch_df, table.recent(batch_df))
        updates_df = versions.with_version_features(updates_df, scorer.features)
        table.upsert(
            batch_id,
            updates_df.withColumn("probabilities", scorer.probabilities("features")),
        )

    return foreach_batch_writer(
        versions.changes_to_versions(catalog.unlabelled_files(changes_df)),
        folder,
        upsert_batch,
    )


def upload_predictions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of predictions for the latest version of each test file.

    Deleted and undecodable files are retained with the corresponding ``status``.
    """
    schema = (
        "file_path string, version_at timestamp_ntz, change_id bigint, "
        "probabilities array<double>, status string"
    )
    return KeyedTable(
        spark, storage.join(folder, "predictions"), schema, ("file_path",)
    )


def read_current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``image, change_id, probabilities`` for the valid test images that currently exist."""
    valid_df = filter_good_rows(upload_predictions_table(spark, folder).read())
    return valid_df.select(
        file_name(col("file_path")).alias("image"), "change_id", "probabilities"
    )
