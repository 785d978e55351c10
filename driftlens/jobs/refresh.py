"""Incrementally update stored features as image files are uploaded, replaced or deleted."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from driftlens import storage
from driftlens.functions.features import DEFAULT_FEATURE_SET
from driftlens.operators import catalog, versions
from driftlens.session import wide_rows
from driftlens.sources.keyed_table import KeyedTable
from driftlens.sources.outputs import (
    STATUS_GOOD,
    filter_good_rows,
    write_feature_set_marker,
    read_feature_set_marker,
)

_SCHEMA = (
    "file_path string, label int, version_at timestamp_ntz, change_id bigint, "
    "features array<float>, status string"
)


class FeatureTable:
    """A table of features for the latest version of each training and test file."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        classes: DataFrame,
        features: str = DEFAULT_FEATURE_SET,
    ) -> None:
        if (stored_set := read_feature_set_marker(spark, table_dir)) is None:
            write_feature_set_marker(spark, table_dir, features)
        elif stored_set != features:
            raise ValueError(
                f"{table_dir} holds the features {stored_set!r}, not {features!r}"
            )
        self._features = features
        self._table = KeyedTable(spark, table_dir, _SCHEMA, key=("file_path",))
        self._classes = storage.checkpoint(classes)

    def load_snapshot(self, files: DataFrame) -> None:
        """Load the initial snapshot as batch 0. An already populated table is left unchanged."""
        snapshot = versions.snapshot_to_versions(
            catalog.image_files(files, self._classes)
        )
        self._store(0, snapshot)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch of changes, decoding only the files that have a newer version."""
        incoming = versions.changes_to_versions(
            catalog.image_files(changes, self._classes)
        )
        updates = versions.filter_newer_versions(incoming, self._table.recent(incoming))
        self._store(batch_id, updates)

    def merge_by_arrival(self, changes: DataFrame, num_batches: int) -> None:
        """Merge a backlog of changes in ``num_batches`` equal intervals of ``received_at``."""
        arrival = col("received_at")
        earliest, latest = changes.agg(F.min(arrival), F.max(arrival)).first()
        if earliest is None:
            return
        interval = (latest - earliest) / num_batches + timedelta(seconds=1)
        for start in (earliest + i * interval for i in range(num_batches)):
            batch = changes.filter(
                (arrival >= _timestamp_ntz_literal(start))
                & (arrival < _timestamp_ntz_literal(start + interval))
            )
            self.merge(self._table.last_batch() + 1, batch)

    def current(self) -> DataFrame:
        """Return the files whose latest version is a decodable image."""
        return filter_good_rows(self._table.read())

    def set_aside(self) -> DataFrame:
        """Return every current or former version that failed to decode, with the reason."""
        is_rejected = ~col("status").isin(STATUS_GOOD, versions.DELETED)
        return self._table.history().filter(is_rejected).drop("features")

    def _store(self, batch_id: int, files: DataFrame) -> None:
        with wide_rows(files.sparkSession):
            self._table.upsert(
                batch_id, versions.with_version_features(files, self._features)
            )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding any time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
