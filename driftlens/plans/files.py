"""Queries over the ``image_files`` table, its classes and its change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftlens import storage
from driftlens.functions.paths import file_name
from driftlens.jobs import prepare
from driftlens.jobs.refresh import FeatureTable
from driftlens.operators import catalog
from driftlens.plans.inputs import read_classes
from driftlens.sources.tables import read_repartitioned, read_table


def class_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label and image file count of each class.

    Labels depend only on folder names, so they remain stable when images are added or removed.
    """
    files = read_table(spark, tables, "image_files")
    return catalog.count_class_files(files, read_classes(spark, tables))


def label_training_files(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each training image's file name, class and label from its path.

    The class is the folder directly under ``train``, regardless of how deeply the file is nested.
    """
    files = read_table(spark, tables, "image_files")
    return catalog.training_files(files, read_classes(spark, tables)).select(
        "file_path", file_name(col("file_path")).alias("image"), "class_name", "label"
    )


def image_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count image files and bytes per class and split. Total rows are marked with ``*``."""
    files = read_table(spark, tables, "image_files")
    return catalog.count_files(files, read_classes(spark, tables))


def audit_image_files(spark: SparkSession, tables: str) -> DataFrame:
    """Report each file's split, or the first matching exclusion reason.

    Use this to find out why the feature CSVs contain fewer images than were uploaded.
    """
    files = read_repartitioned(spark, tables, "image_files")
    return catalog.audit_files(files, read_classes(spark, tables))


def progress_milestones(spark: SparkSession, tables: str) -> DataFrame:
    """Return the paths that divide each split's sorted file list into twenty equal ranges.

    These map a path to a completion percentage and serve as boundaries for partitioning the work.
    """
    files = read_table(spark, tables, "image_files")
    return catalog.sample_progress_files(files, read_classes(spark, tables))


def decode_images(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Decode every ``.jpg`` file and store its grey levels, so later jobs can skip decoding.

    The format is detected from the content. Files without a complete image are quarantined.
    """
    output = output or storage.default_output_folder(spark, "decoded")
    return prepare.decode_files(
        read_repartitioned(spark, tables, "image_files"), output
    )


def prepare_train_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``train.csv`` and the class list, and return the training images' edge features."""
    output = output or storage.default_output_folder(spark, "prepared")
    files = read_repartitioned(spark, tables, "image_files")
    classes = read_classes(spark, tables)
    return prepare.prepare_training_csv(
        files, classes, storage.join(output, "train.csv")
    )


def prepare_test_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write ``test.csv`` for the unlabelled images, and return their edge features."""
    output = output or storage.default_output_folder(spark, "prepared")
    files = read_repartitioned(spark, tables, "image_files")
    return prepare.prepare_test_csv(files, storage.join(output, "test.csv")).drop(
        "file_path"
    )


def refresh_feature_table(
    spark: SparkSession, tables: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Merge all changes and return the edge features of each file's latest version.

    The snapshot is loaded first. Each batch of changes then decodes only the files it supersedes.
    """
    output = output or storage.default_output_folder(spark, "feature-table")
    table = FeatureTable(spark, output, read_classes(spark, tables))
    table.load_snapshot(read_repartitioned(spark, tables, "image_files"))
    table.merge_by_arrival(read_table(spark, tables, "file_changes"), batches)
    return table.current()
