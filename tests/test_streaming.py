"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from driftlens.plans import lines, prediction, streams
from driftlens.sources.keyed_table import KeyedTable
from driftlens.sources.tables import stream_table
from driftlens.streaming import runs, uploads
from driftlens.streaming.scoring import append_submission
from driftlens.streaming.sinks import run_available_now
from tests.support import plain_network, records
from tests.support.files import (
    change_rows,
    expected_edge_features,
    is_test_file,
    is_dataset_file,
    expected_label,
    expected_latest_versions,
)
from tests.support.submissions import csv_row, read_submission_rows
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def in_pieces(spark, scoring_tables, tmp_path):
    """Return a runner that feeds a query three micro-batches, simulating a crash before each commit."""
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    append_rows(tables_dir, "train_listing", records.listing_rows())
    shutil.copy(Path(scoring_tables, "network_weights.parquet"), tables_dir)

    def run_with_restarts(query, table: str, rows: list[tuple]) -> list[dict]:
        for batch_id in range(3):
            append_rows(tables_dir, table, rows[batch_id::3])
            query(spark, str(tables_dir), str(output_dir))
            for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                (output_dir / "checkpoint" / "commits" / commit_file).unlink()
        return collect_dicts(query(spark, str(tables_dir), str(output_dir)))

    return run_with_restarts


@pytest.mark.parametrize(
    ("query", "table", "rows"),
    [
        (streams.stream_class_arrivals, "file_changes", change_rows),
        (streams.stream_early_stopping, "train_history", records.history_rows),
        (streams.stream_log_loss, "holdout_scores", records.score_rows),
    ],
)
def test_aggregates_are_independent_of_batching_and_restarts(
    spark, awkward_tables, in_pieces, query, table, rows
):
    assert_same_rows(
        in_pieces(query, table, rows()), collect_dicts(query(spark, awkward_tables))
    )


def test_feature_log_records_each_upload_exactly_once(spark, in_pieces, tmp_path):
    actual = in_pieces(streams.stream_image_features, "file_changes", change_rows())
    puts = [
        dict(
            change_id=change_id,
            file_path=path,
            label=expected_label(path),
            features=expected_edge_features(content),
        )
        for change_id, path, change_type, _, _, content in set(change_rows())
        if change_type == "put" and is_dataset_file(path)
    ]
    assert_same_rows(
        actual, [put for put in puts if put["features"] is not None], rtol=2e-7
    )
    quarantined_df = uploads.read_feature_log(spark, str(tmp_path / "output")).filter(
        "status != 'good'"
    )
    assert quarantined_df.count() == len(puts) - len(actual) > 0


def test_predictions_use_latest_upload(scoring_tables, in_pieces):
    layers = plain_network.read_layers(scoring_tables)
    expected = [
        {
            "image": path.split("/")[-1],
            "change_id": change_id,
            "probabilities": plain_network.run(layers, expected_edge_features(content))[
                "probabilities"
            ],
        }
        for path, (_, change_id, content) in expected_latest_versions(
            [], change_rows()
        ).items()
        if is_test_file(path) and expected_edge_features(content) is not None
    ]
    actual = in_pieces(streams.stream_classify_uploads, "file_changes", change_rows())
    assert_same_rows(actual, expected, rtol=1e-6)


def test_submission_rows_are_appended_exactly_once(
    spark, scoring_tables, in_pieces, tmp_path
):
    layers = plain_network.read_layers(scoring_tables)
    rows = [
        tuple(row.values()) for row in read_stored_rows(scoring_tables, "test_lines")
    ]
    actual = in_pieces(streams.stream_predict_submission, "test_lines", rows)
    expected = collect_dicts(lines.read_test_csv(spark, scoring_tables))
    for row in expected:
        row["probabilities"] = plain_network.run(layers, row.pop("pixels"))[
            "probabilities"
        ]
    assert_same_rows(actual, expected)
    written_rows = read_submission_rows(tmp_path / "output" / "prediction.csv")
    assert written_rows == sorted(
        csv_row(row["image"], row["probabilities"]) for row in actual
    )


def test_backlog_is_read_in_bounded_micro_batches(spark, tmp_path):
    for part in range(3):
        append_rows(tmp_path, "holdout_scores", records.score_rows()[part::3])
    scores_stream = stream_table(spark, str(tmp_path), "holdout_scores", chunk_bytes=1)
    run_available_now(runs.track_run_metrics(scores_stream, str(tmp_path / "output")))
    assert runs.run_metrics_table(spark, str(tmp_path / "output")).last_batch() == 2


def test_keyed_table_compacts_batches_into_new_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ("key",), 2, buckets=1
    )
    expected = {}
    assert table.read().count() == 0
    for batch_id in range(6):
        rows = [
            (batch_id, batch_id),
            (batch_id // 2 - 1, None if batch_id == 5 else -batch_id),
        ]
        table.upsert(batch_id, spark.createDataFrame(rows, table.schema))
        expected.update(rows)
        assert dict(
            collect_sorted_tuples(table.read())
        ) == expected and table.read().count() == len(expected)
    assert {Path(file).parts[-3][-1] for file in table.read().inputFiles()} == {
        "4",
        "5",
    }
    assert table.history().count() == 12


def test_single_key_upsert_reads_and_compacts_only_its_bucket(spark, tmp_path):
    def open_table(buckets: int | None = None) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ("key",), 1, buckets
        )

    def make_update(value: int):
        return spark.sql(f"SELECT 7 AS key, {value} AS value")

    open_table(4).upsert(0, spark.range(40).selectExpr("int(id) AS key", "0 AS value"))
    open_table().upsert(1, make_update(1))
    table = open_table()
    for batch_id in range(2, 6):
        table.upsert(batch_id, make_update(batch_id))
    assert collect_sorted_tuples(table.read()) == [
        (key, 5 * (key == 7)) for key in range(40)
    ]
    assert (
        len(table.recent(make_update(0)).inputFiles()) == 1
        and len(table.read().inputFiles()) == 4
    )
    # The base from an earlier run is retained, along with the last two written by this instance.
    assert sorted(
        path.parts[-2][-1] for path in tmp_path.glob("base-*/bucket=*")
    ) == list("145")
