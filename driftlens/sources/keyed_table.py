"""A merge-on-read Parquet table that upserts by appending batches (last write wins per key)."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64

from driftlens import storage

_BASE = "base-"
_BATCH = "batch-"
_VERSION = "version-"

# Maps each bucket to the folders that hold its rows, oldest first.
BatchesByBucket = dict[int, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table in ``batch-<n>/bucket=<b>`` folders, hashed on the first key column, sorted by key.

    A batch writes only its own rows and is committed by a ``version-<n>`` manifest listing each
    bucket's folders. A merge therefore reads only the affected buckets, and an interrupted merge
    leaves the table unchanged. After ``batches_per_base`` further batches, a bucket is compacted
    into a ``base-<n>`` folder. Concurrent writers are not supported.

    The first batch fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    batches_per_base: int = 64
    buckets: int | None = None
    _own_bases: BatchesByBucket = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max(self._complete_batches(), default=-1)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows, which must be unique by key. Batch IDs must increase; replays are no-ops."""
        if batch_id <= self.last_batch():
            return
        num_buckets, bucket_folders = self._layout()
        batch_name = _format_numbered_name(_BATCH, batch_id)
        base_name = _format_numbered_name(_BASE, batch_id)
        for bucket in self._write(df, batch_name, num_buckets):
            bucket_folders.setdefault(bucket, []).append(batch_name)
        to_compact = {
            bucket: names
            for bucket, names in bucket_folders.items()
            if len(names) > self.batches_per_base
        }
        if to_compact:
            self._write(self._latest(to_compact), base_name, num_buckets)
        manifest = {
            "buckets": num_buckets,
            "parts": bucket_folders | dict.fromkeys(to_compact, [base_name]),
        }
        manifest_path = storage.join(
            self.folder, _format_numbered_name(_VERSION, batch_id)
        )
        storage.write_text(self.spark, manifest_path, json.dumps(manifest))
        self._retire_bases(to_compact, base_name)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._layout()[1])

    def recent(self, keys_df: DataFrame) -> DataFrame:
        """Scan the buckets for these keys without deduplicating, so superseded rows may appear."""
        num_buckets, bucket_folders = self._layout()
        affected_buckets = (
            keys_df.select(self._bucket(num_buckets)).distinct().collect()
            if bucket_folders
            else ()
        )
        return self._scan(
            {bucket: bucket_folders.get(bucket, []) for (bucket,) in affected_buckets}
        )

    def history(self) -> DataFrame:
        """Return every committed row, including superseded versions."""
        paths = [
            storage.join(self.folder, _format_numbered_name(_BATCH, n))
            for n in self._complete_batches()
        ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(self, bucket_folders: BatchesByBucket) -> DataFrame:
        """Return the latest row per key. Only buckets with multiple folders need a join."""
        compacted_df = self._scan(
            {
                bucket: names
                for bucket, names in bucket_folders.items()
                if len(names) == 1
            }
        )
        to_merge = {
            bucket: names for bucket, names in bucket_folders.items() if len(names) > 1
        }
        if not to_merge:
            return compacted_df
        base_df = self._scan({bucket: names[:1] for bucket, names in to_merge.items()})
        updates_df = self._scan(
            {bucket: names[1:] for bucket, names in to_merge.items()}
        )
        key_cols = list(self.key)
        value_cols = [name for name in updates_df.columns if name not in key_cols]
        latest_df = updates_df.groupBy(key_cols).agg(
            *[max_by(name, "_metadata.file_path").alias(name) for name in value_cols]
        )
        unchanged_df = base_df.join(updates_df.select(key_cols), key_cols, "left_anti")
        return compacted_df.unionByName(unchanged_df).unionByName(latest_df)

    def _write(self, df: DataFrame, name: str, num_buckets: int) -> list[int]:
        """Write rows and return the non-empty buckets. Large buckets are split across tasks."""
        bucketed_df = df.to(self._scan({}).schema).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.key
        )
        storage.write_table(sorted_df, storage.join(self.folder, name), ["bucket"])
        return storage.list_entry_numbers(
            self.spark, storage.join(self.folder, name), "bucket="
        )

    def _retire_bases(self, buckets: Iterable[int], base_name: str) -> None:
        """Delete old bases written by this instance, keeping the previous one for its readers."""
        for bucket in buckets:
            owned_bases = self._own_bases.setdefault(bucket, [])
            owned_bases.append(base_name)
            if len(owned_bases) > 2:
                storage.remove_temp_folder(
                    self.spark, self._path(owned_bases.pop(0), bucket)
                )

    def _layout(self) -> tuple[int, BatchesByBucket]:
        if (last_batch_id := self.last_batch()) < 0:
            return (
                self.buckets
                or int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                {},
            )
        manifest_path = storage.join(
            self.folder, _format_numbered_name(_VERSION, last_batch_id)
        )
        manifest = json.loads(storage.read_text(self.spark, manifest_path))
        return manifest["buckets"], {
            int(bucket): names for bucket, names in manifest["parts"].items()
        }

    def _complete_batches(self) -> list[int]:
        return storage.list_entry_numbers(self.spark, self.folder, _VERSION)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), lit(num_buckets))

    def _scan(self, bucket_folders: BatchesByBucket) -> DataFrame:
        paths = [
            self._path(name, bucket)
            for bucket, names in bucket_folders.items()
            for name in names
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _path(self, name: str, bucket: int) -> str:
        return storage.join(self.folder, name, f"bucket={bucket}")


def _format_numbered_name(prefix: str, number: int) -> str:
    return f"{prefix}{number:012d}"
