"""Readers for the validated inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from driftlens.functions.picture import is_valid_image
from driftlens.operators.catalog import list_classes
from driftlens.session import with_small_batches
from driftlens.sources.feature_csv import TEST_CSV, TRAIN_CSV
from driftlens.sources.tables import read_repartitioned, read_table


def read_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return ``label, class_name`` for the class folders in ``train_listing``."""
    return list_classes(read_table(spark, tables, "train_listing"))


def read_valid_pictures(spark: SparkSession, tables: str) -> DataFrame:
    """Read the rows of ``gray_images`` that contain a valid image, using a small batch size."""
    return read_repartitioned(with_small_batches(spark), tables, "gray_images").filter(
        is_valid_image()
    )


def read_training_samples(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, image, label, features`` for the good lines of ``train_lines``."""
    return TRAIN_CSV.good_lines(read_repartitioned(spark, tables, "train_lines"))


def read_test_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return ``line_id, image, features`` for the valid lines of ``test_lines``."""
    return TEST_CSV.good_lines(read_repartitioned(spark, tables, "test_lines"))
