"""Resolve the latest version of each file from changes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from driftlens.operators.extraction import with_features

PUT, DELETE = "put", "delete"
DELETED = "deleted"


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Keep the puts and deletes of a change feed and rename ``changed_at`` to ``version_at``."""
    valid_changes = changes.filter(col("change_kind").isin(PUT, DELETE))
    return valid_changes.withColumnRenamed("changed_at", "version_at").drop(
        "received_at"
    )


def snapshot_to_versions(files: DataFrame) -> DataFrame:
    """Convert snapshot files to puts with a null ``change_id``, so changes win timestamp ties."""
    puts = files.withColumns(
        {"change_kind": lit(PUT), "change_id": lit(None).cast("bigint")}
    )
    return puts.withColumnRenamed("modified_at", "version_at")


def filter_newer_versions(versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each path's latest version if it is newer than all of its versions in ``existing``.

    Versions are ordered by ``version_at``, then ``change_id``. The existing rows are first
    semi-joined to the incoming paths, so a small batch does not shuffle a large table.
    """
    version_key = struct("version_at", "change_id")
    payload = struct(*versions.drop("file_path").columns)
    latest = versions.groupBy("file_path").agg(
        max_by(payload, version_key).alias("latest")
    )
    existing_keys = existing.join(latest, "file_path", "left_semi").select(
        col("file_path").alias("known_path"), version_key.alias("known_recency")
    )
    is_stale = (col("file_path") == col("known_path")) & (
        version_key <= col("known_recency")
    )
    return latest.select("file_path", "latest.*").join(
        existing_keys, is_stale, "left_anti"
    )


def with_version_features(versions: DataFrame, features: str) -> DataFrame:
    """Add ``features`` and ``status``.

    Deletes are kept as tombstones so that older versions cannot restore a deleted file.
    """
    status = when(col("change_kind") == DELETE, DELETED).otherwise(col("status"))
    content = when(col("change_kind") == PUT, col("file_bytes"))
    features_df = with_features(versions.withColumn("file_bytes", content), features)
    return features_df.withColumn("status", status)
