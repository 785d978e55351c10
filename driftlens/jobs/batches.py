"""Write the training CSV as shuffled, augmented batches that any trainer can read sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, floor, when

from driftlens import storage
from driftlens.functions.vectors import as_matrix
from driftlens.jobs.train import store_samples
from driftlens.operators.sampling import hold_out, shuffle, turned, with_angles

BATCH_SIZE = 128


def write_batches(
    lines_df: DataFrame, folder: str, seed: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the ``batches`` table, partitioned by ``split``, and return it read back from storage.

    The train/validation split happens before rotation augmentation, so no image leaks across
    splits. Each row holds one 1x64x64 ``picture`` with its label and ``batch_no``; each file
    holds consecutive samples.
    """
    split_df = hold_out(store_samples(lines_df, folder), "line_id", "label", seed)
    samples_df = with_angles(split_df, only_if=~col("held_out")).select(
        "line_id",
        "angle",
        when(col("held_out"), "valid").otherwise("train").alias("split"),
        "label",
        "features",
    )
    batches_df = shuffle(
        turned(samples_df), ["line_id", "angle"], seed, groups=["split"]
    ).select(
        "line_id",
        "angle",
        "split",
        floor(col("position") / batch_size).alias("batch_no"),
        "label",
        array(as_matrix(col("features"))).alias("picture"),
    )
    return storage.materialize(
        batches_df, storage.table_path(folder, "batches"), partition_by=["split"]
    )
