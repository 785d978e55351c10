"""Schemas and readers for the input tables, each a file or folder ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from driftlens import storage
from driftlens.session import ship_package

SCHEMAS = {
    "gray_images": "image_id bigint, class_name string, height int, width int, gray array<int>",
    "train_listing": "entry_path string, is_folder boolean",
    "image_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "file_changes": (
        "change_id bigint, file_path string, change_kind string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, file_bytes binary"
    ),
    "frame_tiles": "frame_id bigint, tile_row int, tile_col int, gray array<int>",
    "train_lines": "line_id bigint, source_file string, line_text string",
    "test_lines": "line_id bigint, source_file string, line_text string",
    "network_weights": (
        "unit_id bigint, layer string, unit_no int, bias float, weights array<float>"
    ),
    "run_settings": "run_id bigint, settings_json string",
    "train_history": (
        "run_id bigint, epoch int, train_loss double, valid_loss double, logged_at timestamp_ntz"
    ),
    "holdout_scores": "run_id bigint, image string, label int, probabilities array<float>",
}

_SMALL_TABLE_BYTES = 1 << 30
_STREAM_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(storage.table_path(folder, name))


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition if needed for CPU-intensive per-row work."""
    return spread(read_table(spark, folder, name), storage.table_path(folder, name))


def spread(df: DataFrame, table_path: str) -> DataFrame:
    """Repartition ``df``, just read from ``table_path``, if its scan would underuse the cores.

    A scan cannot split a row group, so a small table with too few row groups to occupy most cores
    is repartitioned by its first column, which is its key. Large tables are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _is_small_with_few_row_groups(
        df.sparkSession, table_path, row_groups=num_cores // 2
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, chunk_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream; see ``chunked_reader``."""
    # The file source requires a directory unless it is given a glob, such as "{name}.parquet".
    glob_pattern = storage.table_path(folder, "{" + name + "}")
    return (
        chunked_reader(spark, chunk_bytes).schema(SCHEMAS[name]).parquet(glob_pattern)
    )


def chunked_reader(
    spark: SparkSession, chunk_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader limited to about ``chunk_bytes`` per micro-batch.

    The default is one scan partition per core.
    """
    chunk_bytes = (
        chunk_bytes or spark.sparkContext.defaultParallelism * _STREAM_BYTES_PER_CORE
    )
    ship_package(spark)
    return spark.readStream.option("maxBytesPerTrigger", chunk_bytes)


def _is_small_with_few_row_groups(
    spark: SparkSession, table_path: str, row_groups: int
) -> bool:
    """Return whether the table is small and has at most ``row_groups`` row groups."""
    file_paths, total_bytes = [], 0
    for path, size in storage.iter_data_files(spark, table_path):
        file_paths.append(path)
        total_bytes += size
        if len(file_paths) > row_groups or total_bytes > _SMALL_TABLE_BYTES:
            return False
    return (
        sum(storage.count_row_groups(spark, path) for path in file_paths) <= row_groups
    )
