"""Tests for feature CSV parsing and for seeded holdout splits, shuffles and batches."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when
from driftlens.plans import lines
from driftlens.plans.inputs import read_training_samples
from driftlens.sources.feature_csv import FeatureCsv, read_lines
from tests.support import records
from tests.support.tables import append_rows, collect_dicts, collect_sorted_tuples


@pytest.mark.parametrize("labelled", [True, False])
def test_line_status_reports_first_validation_error(spark, awkward_tables, labelled):
    raw_df = read_lines(
        spark, f"{awkward_tables}/{'train' if labelled else 'test'}.csv"
    )
    parsed_rows = collect_dicts(FeatureCsv(labelled).parse(raw_df).orderBy("line_id"))
    cases = records.edge_case_lines(labelled)
    assert [row["status"] for row in parsed_rows] == [status for status, _ in cases]
    for row, (status, text) in zip(parsed_rows, cases):
        assert row["bad_text"] == (None if status == "good" else text)
        assert (row["features"] is None) == (status != "good")


@pytest.mark.parametrize("query", [lines.read_train_csv, lines.read_test_csv])
def test_invalid_lines_are_quarantined_and_previous_output_is_overwritten(
    spark, tiny_tables, awkward_tables, tmp_path, query
):
    query(spark, tiny_tables, str(tmp_path))
    query(spark, awkward_tables, str(tmp_path))
    counts_by_status = {
        partition_dir.name.removeprefix("status="): spark.read.parquet(
            str(partition_dir)
        ).count()
        for partition_dir in tmp_path.rglob("status=*")
    }
    cases = records.edge_case_lines(labelled=query is lines.read_train_csv)
    assert counts_by_status == Counter(status for status, _ in cases)


def test_value_quantiles_are_within_rank_error(spark, small_tables, awkward_tables):
    for tables in (small_tables, awkward_tables):
        samples = read_training_samples(spark, tables).toPandas()
        actual = collect_dicts(lines.feature_value_quantiles(spark, tables))
        assert sorted(row["label"] for row in actual) == sorted(set(samples.label))
        for row in actual:
            values = np.concatenate(
                list(samples.features[samples.label == row["label"]])
            )
            nonzero = values[values != 0]
            assert (row["zero_values"], row["nonzero_values"]) == (
                (values == 0).sum(),
                len(nonzero),
            )
            for quantile, value in (
                (0.5, row["p50"]),
                (0.9, row["p90"]),
                (0.99, row["p99"]),
            ):
                if len(nonzero) == 0:
                    assert value is None
                    continue
                assert value in nonzero
                assert (
                    (nonzero < value).mean() - 0.001
                    <= quantile
                    <= (nonzero <= value).mean() + 0.001
                )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows have label 0 and labels >= 100 have 1-4 rows each."""
    label = when(col("id") < 10, 100 + floor(sqrt(2 * col("id") + 0.25) - 0.5))
    label = label.when(col("id") % 2 == 0, 0).otherwise(col("id") % 14)
    return spark.range(120_000).withColumn("label", label)


def test_sampling_queries_cover_every_valid_line(spark, small_tables, empty_tables):
    labels = dict(
        collect_sorted_tuples(
            read_training_samples(spark, small_tables).select("line_id", "label")
        )
    )
    class_sizes = Counter(labels.values())
    split_rows = collect_sorted_tuples(lines.stratified_holdout(spark, small_tables))
    assert [row[:3] for row in split_rows] == [
        (i, label, class_sizes[label]) for i, label in labels.items()
    ]
    assert sum(row[3] for row in split_rows) == sum(
        size // 5 for size in class_sizes.values()
    )
    shuffled_rows = collect_sorted_tuples(lines.seeded_shuffle(spark, small_tables))
    expected_rotations = [
        (i, angle, labels[i]) for i in labels for angle in (0, 90, 180)
    ]
    assert [row[:3] for row in shuffled_rows] == expected_rotations
    assert sorted(row[3] for row in shuffled_rows) == list(range(3 * len(labels)))


def test_batches_rotate_training_samples_but_not_holdout(spark, small_tables, tmp_path):
    samples = {
        row["line_id"]: row
        for row in collect_dicts(read_training_samples(spark, small_tables))
    }
    held_out = {
        row[0]: row[3]
        for row in collect_sorted_tuples(lines.stratified_holdout(spark, small_tables))
    }
    summary_pdf = lines.training_batches(
        spark, small_tables, output=str(tmp_path)
    ).toPandas()
    top_half_sums = summary_pdf.set_index(["line_id", "angle"]).top_half_sum
    for split, angles in (("train", (0, 90, 180)), ("valid", (0,))):
        stored_rows = collect_dicts(
            spark.read.parquet(str(tmp_path / "batches.parquet" / f"split={split}"))
        )
        expected = [
            (i, angle)
            for i in held_out
            if held_out[i] == (split == "valid")
            for angle in angles
        ]
        assert sorted((row["line_id"], row["angle"]) for row in stored_rows) == expected
        assert sorted(row["batch_no"] for row in stored_rows) == [
            i // 128 for i in range(len(stored_rows))
        ]
        for row in stored_rows:
            source = samples[row["line_id"]]
            rotated = np.rot90(
                np.reshape(source["features"], (64, 64)), row["angle"] // 90
            )
            assert (
                row["picture"] == [rotated.tolist()] and row["label"] == source["label"]
            )
            assert top_half_sums[row["line_id"], row["angle"]] == pytest.approx(
                rotated[:32].sum()
            )


def test_holdout_treats_duplicate_lines_as_separate_samples(spark, tmp_path):
    append_rows(
        tmp_path,
        "train_lines",
        records.line_rows([records.make_csv_line("same.jpg", 3)] * 23),
    )
    assert lines.stratified_holdout(spark, str(tmp_path)).where("held_out").count() == 4
