"""Parse file paths in the ``data/train/<class>/...`` and ``data/test`` dataset layout."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, substring_index

DATA_FOLDER = "data"
TRAIN_FOLDER = f"{DATA_FOLDER}/train"
TEST_FOLDER = f"{DATA_FOLDER}/test"
IMAGE_SUFFIX = ".jpg"


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def has_image_suffix(path: Column) -> Column:
    return path.endswith(IMAGE_SUFFIX)


def is_hidden(path: Column) -> Column:
    return file_name(path).startswith(".")


def is_in_test_folder(path: Column) -> Column:
    """Check whether the file is directly inside the test folder, excluding subfolders."""
    prefix = f"{TEST_FOLDER}/"
    return path.startswith(prefix) & (path == concat(lit(prefix), file_name(path)))


def is_test_image(path: Column) -> Column:
    """Check whether the path is a non-hidden image file directly inside the test folder."""
    return is_in_test_folder(path) & has_image_suffix(path) & ~is_hidden(path)


def class_folder(path: Column) -> Column:
    """Return the top-level training subfolder containing the file at any depth, or null."""
    return nullif(regexp_extract(path, f"^{TRAIN_FOLDER}/([^/]+)/", 1), lit(""))
