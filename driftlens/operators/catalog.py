"""Build the class label mapping and assign image files to the train and test splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    grouping,
    lit,
    octet_length,
    raise_error,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from driftlens import storage
from driftlens.functions import paths
from driftlens.functions.decoding import is_decodable
from driftlens.operators.ranking import rows_at

# Each class is a network output unit and a submission column. Listings with more folders than
# this are rejected, which makes the class list safe to rank in one partition and to broadcast.
MAX_CLASSES = 50_000
TOTAL_MARKER = "*"


def list_classes(listing: DataFrame) -> DataFrame:
    """Return ``label, class_name`` for each training folder entry whose name has no dot."""
    names = listing.select(paths.file_name(col("entry_path")).alias("class_name"))
    return assign_class_labels(names.filter(~col("class_name").contains(".")))


def assign_class_labels(classes: DataFrame) -> DataFrame:
    """Add ``label``, the zero-based rank in UTF-8 byte order. Class names must be distinct."""
    rank = row_number().over(Window.orderBy("class_name"))
    limit_error = raise_error(f"there are more than {MAX_CLASSES} classes")
    label = when(rank <= MAX_CLASSES, rank - 1).otherwise(limit_error)
    return (
        classes.orderBy("class_name")
        .limit(MAX_CLASSES + 1)
        .select(label.alias("label"), "*")
    )


def class_names(classes: DataFrame) -> list[str]:
    """Collect the class names in label order, as required for a CSV header."""
    return [name for _, name in sorted(classes.select("label", "class_name").collect())]


def with_class_name(
    rows: DataFrame, classes: DataFrame, label: str = "label", name: str = "class_name"
) -> DataFrame:
    """Look up the class name for the ``label`` column and add it as the ``name`` column."""
    names = classes.select(col("label").alias(label), col("class_name").alias(name))
    return rows.join(broadcast(names), label)


def training_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return image files at any depth under a class folder, with ``class_name`` and ``label``."""
    path = col("file_path")
    images = files.filter(
        path.startswith(paths.TRAIN_FOLDER) & paths.has_image_suffix(path)
    )
    return _join_classes(images, classes, "inner")


def unlabelled_files(files: DataFrame) -> DataFrame:
    """Return the non-hidden image files directly inside the test folder."""
    return files.filter(paths.is_test_image(col("file_path")))


def image_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Select train and test files in one scan and add ``split``.

    Test files have a null class name and label.
    """
    path = col("file_path")
    joined = _join_classes(files.filter(paths.has_image_suffix(path)), classes, "left")
    split = when(col("label").isNotNull(), "train").when(
        paths.is_test_image(path), "test"
    )
    return joined.withColumn("split", split).filter(col("split").isNotNull())


def content_length() -> Column:
    """Return the size of ``file_bytes`` in bytes, or 0 if it is null."""
    return coalesce(octet_length("file_bytes"), lit(0))


def count_class_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the image files per class, including classes with no files."""
    counts = training_files(files, classes).groupBy("label").count()
    return classes.join(counts, "label", "left").select(
        "label", "class_name", coalesce("count", lit(0)).alias("files")
    )


def count_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Count files and bytes per class, per split and overall.

    Total rows are marked with ``*`` and are present even for empty splits.
    """
    counts = (
        image_files(files, classes)
        .groupBy("split", "class_name")
        .agg(F.count("*").alias("files"), F.sum(content_length()).alias("total_bytes"))
    )
    empty_splits = files.sparkSession.sql(
        "VALUES ('train', NULL, 0L, 0L), ('test', NULL, 0L, 0L)"
    )
    totals = (
        counts.union(empty_splits)
        .rollup("split", "class_name")
        .agg(
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
            grouping("class_name").alias("is_total"),
        )
    )
    is_reported = (col("is_total") == 1) | col("class_name").isNotNull()
    return totals.filter(is_reported).drop("is_total").fillna(TOTAL_MARKER)


def audit_files(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each file's ``status``: its split, or the first matching exclusion reason."""
    path = col("file_path")
    in_class = col("label").isNotNull()
    in_test = paths.is_in_test_folder(path)
    skip_reason = (
        when(~paths.has_image_suffix(path), "wrong_suffix")
        .when(~in_class & ~in_test, "outside")
        .when(in_test & paths.is_hidden(path), "hidden")
        .when(content_length() == 0, "no_content")
    )
    decodable = is_decodable(when(skip_reason.isNull(), col("file_bytes")))
    status = when(~decodable, "undecodable").when(in_class, "train").otherwise("test")
    return _join_classes(files, classes, "left").select(
        "file_path", coalesce(skip_reason, status).alias("status")
    )


def sample_progress_files(
    files: DataFrame, classes: DataFrame, num_points: int = 20
) -> DataFrame:
    """Return the files at ``num_points`` evenly spaced positions per split, in path order."""

    def get_positions(count: Column) -> Column:
        steps = sequence(lit(1), lit(num_points))
        return transform(steps, lambda step: floor(step * count / num_points) - 1)

    images = image_files(files, classes).select("split", "file_path")
    # Range boundaries are sampled, so checkpoint to make counting and reading use the same buckets.
    bucketed = images.repartitionByRange("file_path").withColumn(
        "bucket", spark_partition_id()
    )
    milestones = rows_at(
        storage.checkpoint(bucketed), ["split"], ["file_path"], get_positions
    )
    files_done = col("position") + 1
    percent = ceil(100 * files_done / col("group_rows")).cast("int")
    return milestones.select(
        "split",
        files_done.alias("files_done"),
        percent.alias("percent_done"),
        "file_path",
    )


def _join_classes(files: DataFrame, classes: DataFrame, how: str) -> DataFrame:
    keyed_files = files.withColumn("class_name", paths.class_folder(col("file_path")))
    return keyed_files.join(broadcast(classes), "class_name", how)
