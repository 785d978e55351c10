"""Score test CSV lines in micro-batches as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from driftlens.jobs.predict import score_and_submit
from driftlens.learning.scoring import Scorer
from driftlens.sources.feature_csv import with_line_ids
from driftlens.streaming.sinks import foreach_batch_writer


def append_submission(
    lines_df: DataFrame, scorer: Scorer, class_names: Sequence[str], folder: str
) -> DataStreamWriter:
    """Write each micro-batch to its own submission subfolder, which a replay overwrites.

    A micro-batch may be a single unsplittable file, so its lines are repartitioned across the
    cores. The shuffle is cheap compared with scoring.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = with_line_ids(batch_df).repartition(num_cores, "line_id")
        score_and_submit(
            repartitioned_df, scorer, class_names, folder, part=f"chunk={batch_id}"
        )

    return foreach_batch_writer(lines_df, folder, score_batch)
