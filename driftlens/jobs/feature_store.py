"""Write and read image feature vectors in a table partitioned by feature set."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from driftlens import storage
from driftlens.operators.extraction import UNUSABLE, vectors_by_set
from driftlens.session import wide_rows

_SCHEMA = (
    "image_id bigint, class_name string, features array<float>, feature_set string"
)


def write_feature_sets(
    images: DataFrame, set_names: Sequence[str], base_dir: str
) -> None:
    """Compute the given feature sets in one scan and overwrite their partitions of ``features``.

    Unusable images are written to the ``feature_set=unusable`` partition with the failure reason.
    """
    vectors = vectors_by_set(images, set_names, kept=["image_id", "class_name"])
    observation = Observation()
    path = storage.table_path(base_dir, "features")
    observed = vectors.observe(observation, collect_set("feature_set").alias("written"))
    options = storage.SMALL_ROW_GROUP_OPTIONS | {"partitionOverwriteMode": "dynamic"}
    with wide_rows(images.sparkSession):
        storage.write_table(observed, path, ["feature_set"], options)
    # Dynamic overwrite only replaces partitions that receive rows, so clear the rest explicitly.
    for name in {*set_names, UNUSABLE}.difference(observation.get["written"]):
        partition_path = storage.join(path, f"feature_set={quote(name, safe=',')}")
        storage.write_table(vectors.drop("feature_set").limit(0), partition_path)


def read_feature_sets(
    spark: SparkSession, base_dir: str, set_names: Sequence[str]
) -> DataFrame:
    """Read the vectors of the given feature sets. Partition pruning skips all other sets."""
    vectors = spark.read.schema(_SCHEMA).parquet(
        storage.table_path(base_dir, "features")
    )
    return vectors.filter(col("feature_set").isin(*set_names))
