"""Helpers for the shared work folder, tables and small files on any Hadoop file system."""

import logging
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For tables of vectors. A scan decodes at most one row group at a time, regardless of its config.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "512"}

_PARQUET_OPTIONS = {
    # Dictionary-encoding every pixel is slow, and zstd compresses the same repetition.
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    # A task buffers one row group per open file, and a scan cannot split a row group.
    "parquet.block.size": str(32 << 20),
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

log = logging.getLogger(__name__)


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return join(folder, f"{name}.parquet")


def fingerprint(value: object) -> str:
    """Return a short, deterministic hash of the value's ``repr``."""
    return sha256(repr(value).encode()).hexdigest()[:16]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return qualify_path(spark, folder)
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="driftlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return join(get_shared_folder(spark), "driftlens", f"{purpose}-{uuid.uuid4().hex}")


def default_output_folder(spark: SparkSession, purpose: str) -> str:
    """Generate and log an output path for a job that was not given one."""
    folder = new_run_folder(spark, purpose)
    log.warning("no output folder was given, so the results go to %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder for intermediate results and delete it on exit."""
    folder = new_run_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_temp_folder(spark, folder)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def archive_stale_entries(
    spark: SparkSession, folder: str, current: Collection[str]
) -> None:
    """Archive everything in ``folder`` except the relative paths in ``current``.

    Stale entries are moved to ``<folder>.earlier/<time>`` and retained indefinitely.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    archive_id = (
        f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    parents = {"", *map(posixpath.dirname, current)}
    for parent in parents:
        children = (
            entries(spark, join(folder, parent))
            if exists(spark, join(folder, parent))
            else ()
        )
        for path in {join(parent, name) for name in children} - parents - set(current):
            archive_path = hadoop_path.suffix(f".earlier/{archive_id}/{path}")
            fs.mkdirs(archive_path.getParent())
            if not fs.rename(hadoop_path.suffix(f"/{path}"), archive_path):
                raise OSError(f"could not move {join(folder, path)} to {archive_path}")
            log.warning(
                "%s is from an earlier run, and now lies at %s", path, archive_path
            )


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, folder), "")
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> None:
    """Write ``rows`` as a Parquet table at ``path``, overwriting any existing table."""
    writer = rows.write.mode("overwrite").options(**_PARQUET_OPTIONS | (options or {}))
    writer.partitionBy(*partition_by).parquet(path)


def materialize(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> DataFrame:
    """Write ``rows`` with ``write_table`` and return a DataFrame that reads them back."""
    write_table(rows, path, partition_by, options)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def is_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a finished ``write_table``."""
    return exists(spark, join(table, "_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def supports_unicode_filenames(spark: SparkSession, folder: str) -> bool:
    """Return False for local paths under an ASCII locale, where Java skips non-ASCII names."""
    is_ascii = spark._jvm.System.getProperty("sun.jnu.encoding") in (
        "ANSI_X3.4-1968",
        "US-ASCII",
    )
    return not (is_ascii and qualify_path(spark, folder).startswith("file:"))


def entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map the name of each direct child of ``folder`` to whether it is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return {
        status.getPath().getName(): status.isDirectory()
        for status in fs.listStatus(hadoop_path)
    }


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return n for each ``<prefix><n>`` entry in ascending order, or [] for a missing folder."""
    names = entries(spark, folder) if exists(spark, folder) else ()
    matches = (re.fullmatch(rf"{re.escape(prefix)}(-?[0-9]+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield ``(path, size)`` for files at or under ``path``, skipping marker files."""
    for status in _iter_files(*_resolve_hadoop_path(spark, path)):
        if not status.getPath().getName().startswith(("_", ".")):
            yield status.getPath().toString(), status.getLen()


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return the file's row group count, which limits scan parallelism. Reads only the footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def count_rows(spark: SparkSession, parquet_file: str) -> int:
    """Return the file's row count. Reads only the footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(fs.getConf(), hadoop_path)
    return sum(row_group.getRowCount() for row_group in footer.getBlocks())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a settings file or an epoch record."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _iter_files(fs: JavaObject, hadoop_path: JavaObject) -> Iterator[JavaObject]:
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        yield files.next()
