"""Create a SparkSession tuned for image workloads, or configure an existing one."""

import io
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from driftlens import storage

# Spark's defaults suit rows of a few hundred bytes. An image row is tens of kilobytes in memory
# and about 30 times smaller on disk, so batches must be smaller, and even a megabyte of stored or
# shuffled data is worth parallelizing across several cores.
PICTURE_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.inMemoryColumnarStorage.batchSize": "256",
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Concurrent writers avoid sorting these wide rows when writing to a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Keep weight DataFrames created on the driver as Arrow batches, outside the query plan.
    "spark.sql.execution.arrow.localRelationThreshold": "1m",
    # The set of seen change IDs outgrows the heap, so keep streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_KEYS = (
    "spark.sql.execution.arrow.maxRecordsPerBatch",
    "spark.sql.parquet.columnarReaderBatchSize",
)
_WIDE_ROW_KEYS = (*_BATCH_KEYS, "spark.sql.maxConcurrentOutputFileWriters")

_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_contexts = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library, in UTC with the Spark UI disabled."""
    builder = SparkSession.builder.appName("driftlens")
    if master:
        builder = builder.master(master)
    return attach(
        builder.config(map=_NEW_SESSION_SETTINGS | (settings or {})).getOrCreate()
    )


def attach(spark: SparkSession) -> SparkSession:
    """Apply image defaults to unset configs. No other function changes a session permanently."""
    settings = dict(PICTURE_SETTINGS)
    if storage.is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Use small batches and sort-free partitioned writes for jobs run inside this context.

    Only unset configs are applied, and they are unset again on exit.
    """
    unset_keys = [key for key in _WIDE_ROW_KEYS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, PICTURE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Return a session with small batch sizes, for DataFrames that the caller evaluates later.

    A DataFrame uses its session's config at execution time, possibly after ``wide_rows`` has
    exited, so unset batch sizes are applied to a cloned session. ``attach`` makes this unnecessary.
    """
    unset_keys = [key for key in _BATCH_KEYS if spark.conf.get(key, None) is None]
    if not unset_keys:
        return spark
    # Unlike newSession, cloneSession preserves the caller's runtime config and registered UDFs.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key in unset_keys:
        cloned_session.conf.set(key, PICTURE_SETTINGS[key])
    return cloned_session


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, unless it is a --py-files archive."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = storage.new_run_folder(spark, "package") + ".zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
