"""Read image files from a data folder containing ``train/<class>/...`` and ``test``.

Executors list the folders breadth-first and read the files. Spark's built-in file sources would
hold every path on the driver and skip names such as ``_DSC0001.jpg``.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, lit, timestamp_millis

from driftlens import java, storage
from driftlens.functions.paths import DATA_FOLDER, TRAIN_FOLDER, has_image_suffix
from driftlens.sources.tables import SCHEMAS

FILES_PER_TASK = 1000

_SPLITS = ("train", "test")


def list_training_folder(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the direct children of ``train``, using the ``train_listing`` schema."""
    _require_unicode_filenames(spark, data_folder)
    entries = storage.entries(spark, storage.join(data_folder, "train"))
    rows = [
        (storage.join(TRAIN_FOLDER, name), is_folder)
        for name, is_folder in entries.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["train_listing"])


def read_picture_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read all image files under ``train`` and ``test``, using the ``image_files`` schema."""
    _require_unicode_filenames(spark, data_folder)
    root = storage.qualify_path(spark, data_folder).rstrip("/")
    files_df = _list_split_files(spark, root).filter(has_image_suffix(col("path")))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(files_df.count() / FILES_PER_TASK),
    )
    return files_df.repartition(num_partitions, "path").select(
        concat_ws("/", lit(DATA_FOLDER), "path").alias("file_path"),
        timestamp_millis("modified").cast("timestamp_ntz").alias("modified_at"),
        java.call_java_udf("ReadFile", concat_ws("/", lit(root), "path")).alias(
            "file_bytes"
        ),
    )


def _list_split_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file in the splits with its ``path`` relative to ``root`` and ``modified`` time."""
    splits = [
        (name,) for name in _SPLITS if storage.exists(spark, storage.join(root, name))
    ]
    if not splits:
        raise FileNotFoundError(f"{root} has neither a train nor a test folder")
    folders_df = spark.createDataFrame(splits, "folder string")
    file_dfs = []
    entries = java.call_java_udf("ListFolder", concat_ws("/", lit(root), "folder"))
    while folder_count := folders_df.count():
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries_df = folders_df.repartition(num_partitions).select(
            "folder", inline(entries)
        )
        level_df = storage.checkpoint(
            entries_df.withColumn("path", concat_ws("/", "folder", "name"))
        )
        file_dfs.append(level_df.filter(~col("is_folder")).select("path", "modified"))
        folders_df = level_df.filter("is_folder").select(col("path").alias("folder"))
    return reduce(DataFrame.unionByName, file_dfs)


def _require_unicode_filenames(spark: SparkSession, data_folder: str) -> None:
    if not storage.supports_unicode_filenames(spark, data_folder):
        raise RuntimeError(
            "start Spark under a UTF-8 locale, such as LC_ALL=C.UTF-8: "
            f"it would miss the classes and files in {data_folder} whose names are not ASCII"
        )
