"""Output helpers shared by multiple jobs."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from driftlens import storage
from driftlens.session import wide_rows

STATUS_GOOD = "good"

_FEATURE_SET_MARKER = "_FEATURE_SET"


def filter_good_rows(df: DataFrame) -> DataFrame:
    """Keep only valid rows and drop the ``status`` column."""
    return df.filter(col("status") == STATUS_GOOD).drop("status")


def materialize_by_status(df: DataFrame, path: str) -> DataFrame:
    """Write rows to ``<path>/status=<status>`` in a single pass and return the valid ones.

    This quarantines invalid rows: they stay on disk, partitioned by rejection reason,
    and readers of ``status=good`` never scan them.
    """
    with wide_rows(df.sparkSession):
        return filter_good_rows(
            storage.materialize(df, path, ["status"], storage.SMALL_ROW_GROUP_OPTIONS)
        )


def write_feature_set_marker(
    spark: SparkSession, table_path: str, feature_set: str
) -> None:
    """Record the feature set of a newly written feature CSV or weights table in a marker file."""
    storage.write_text(
        spark, storage.join(table_path, _FEATURE_SET_MARKER), feature_set
    )


def read_feature_set_marker(spark: SparkSession, table_path: str) -> str | None:
    """Return the name saved by ``write_feature_set_marker``, or None (e.g. for external files)."""
    marker_path = storage.join(table_path, _FEATURE_SET_MARKER)
    return (
        storage.read_text(spark, marker_path)
        if storage.exists(spark, marker_path)
        else None
    )


def write_lines(lines_df: DataFrame, header: str, folder: str) -> None:
    """Overwrite ``folder`` with text files, each containing the header and then ``csv_line`` rows.

    Empty input produces a single header-only file.
    """

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        # Spark writes a file for partition 0 even when it is empty.
        if first_batch is not None or TaskContext.get().partitionId() == 0:
            yield pa.record_batch({"csv_line": [header]})
        if first_batch is not None:
            for batch in chain([first_batch], batches):
                yield pa.record_batch({"csv_line": batch["csv_line"]})

    _text_writer(
        lines_df.select("csv_line").mapInArrow(prepend_header, "csv_line string")
    ).text(folder)
    spark = lines_df.sparkSession
    if not any(size for _, size in storage.iter_data_files(spark, folder)):
        # Spark detected the empty input and ran no task that could have written the header.
        _text_writer(spark.range(1, numPartitions=1).select(lit(header))).text(folder)


def write_partitioned_lines(
    lines_df: DataFrame, partition_col: str, header: str, folder: str
) -> None:
    """Write ``csv_line`` partitioned by ``partition_col``, overwriting only those partitions.

    Each task writes one file, with a header, for each partition value in its rows.
    """

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            new_keys = [
                value
                for value in pc.unique(batch[partition_col]).to_pylist()
                if value not in seen_keys
            ]
            seen_keys.update(new_keys)
            columns = [new_keys, [False] * len(new_keys), [header] * len(new_keys)]
            yield pa.record_batch(columns, schema=batch.schema)
            yield batch

    body_df = lines_df.select(partition_col, lit(True).alias("is_body"), "csv_line")
    sorted_df = body_df.mapInArrow(add_headers, body_df.schema).sortWithinPartitions(
        partition_col, "is_body"
    )
    writer = _text_writer(sorted_df.drop("is_body")).partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").text(folder)


def _text_writer(lines_df: DataFrame) -> DataFrameWriter:
    """Return a writer that never rolls over to a second file, which would lack the header."""
    return lines_df.write.mode("overwrite").options(
        maxRecordsPerFile=0, compression="none"
    )
