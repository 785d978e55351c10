"""Queries over the raw feature CSV lines in ``train_lines`` and ``test_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, lit

from driftlens import storage
from driftlens.constants import IMAGE_SIZE
from driftlens.functions.vectors import as_matrix, total
from driftlens.jobs.batches import write_batches
from driftlens.jobs.train import store_samples
from driftlens.operators import profiles, sampling
from driftlens.plans.inputs import read_classes, read_training_samples
from driftlens.sources.feature_csv import TEST_CSV, TRAIN_CSV, FeatureCsv
from driftlens.sources.tables import read_repartitioned


def read_train_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return the valid training lines; quarantine invalid ones by reason."""
    output = output or storage.default_output_folder(spark, "train-csv")
    return store_samples(
        read_repartitioned(spark, tables, "train_lines"), output, TRAIN_CSV
    )


def read_test_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the valid test lines as 64x64 matrices; quarantine invalid ones by reason."""
    output = output or storage.default_output_folder(spark, "test-csv")
    samples = store_samples(
        read_repartitioned(spark, tables, "test_lines"), output, TEST_CSV
    )
    return samples.select(
        "line_id", "image", as_matrix(col("features")).alias("pixels")
    )


def audit_feature_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line count and first line ID per split, source file and validation status."""

    def read_with_status(split: str, csv_format: FeatureCsv) -> DataFrame:
        return read_repartitioned(spark, tables, f"{split}_lines").withColumns(
            {"split": lit(split), "status": csv_format.status(col("line_text"))}
        )

    return (
        read_with_status("train", TRAIN_CSV)
        .union(read_with_status("test", TEST_CSV))
        .groupBy("split", "source_file", "status")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def training_set_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the training set in one row: sample count, feature range and label range."""
    return profiles.training_set_summary(read_training_samples(spark, tables))


def label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return line count, distinct image names and share per class, to spot rare or empty ones."""
    return profiles.label_shares(
        read_training_samples(spark, tables), read_classes(spark, tables)
    )


def feature_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the zero count and approximate quantiles of non-zero feature values per label.

    Edge features are sparse, so only non-zero values show whether the inputs are scaled sensibly.
    """
    return profiles.value_quantiles(read_training_samples(spark, tables))


def augment_rotations(spark: SparkSession, tables: str) -> DataFrame:
    """Rotate each training image by 0, 90 and 180 degrees, as organism orientation is arbitrary."""
    augmented = sampling.turned(
        sampling.with_angles(read_training_samples(spark, tables))
    )
    return augmented.select("line_id", "angle", "label", "features")


def seeded_shuffle(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Assign each augmented sample a zero-based position in a seeded random order."""
    samples = sampling.with_angles(_materialize_labelled_ids(spark, tables))
    shuffled = sampling.shuffle(samples, ["line_id", "angle"], seed)
    return shuffled.select(
        "line_id", "angle", "label", col("position").alias("sample_no")
    )


def stratified_holdout(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Assign exactly 20% of each label's lines, rounded down, to the validation set."""
    split_df = sampling.hold_out(
        _materialize_labelled_ids(spark, tables), "line_id", "label", seed
    )
    return split_df.withColumnRenamed("stratum_rows", "class_lines")


def training_batches(
    spark: SparkSession, tables: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Write training and validation batches of 128, and return the samples as read back.

    ``top_half_sum`` is the sum of a stored image's upper half, which indicates its rotation.
    """
    output = output or storage.default_output_folder(spark, "batches")
    samples = write_batches(
        read_repartitioned(spark, tables, "train_lines"), output, seed
    )
    top_half = flatten(F.slice(col("picture")[0], 1, IMAGE_SIZE // 2))
    return samples.withColumn("top_half_sum", total(top_half)).drop("picture")


def _materialize_labelled_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Checkpoint the ID and label of valid lines, so the long lines are validated only once."""
    return storage.checkpoint(
        read_training_samples(spark, tables).select("line_id", "label")
    )
