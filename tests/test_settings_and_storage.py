"""Tests for settings files, the shared working directory and queries on empty input."""

from types import SimpleNamespace

import pytest

from driftlens import storage
from driftlens.plans import frames, lines, pictures, prediction, runs, streams
from tests.support import records
from tests.support.tables import collect_dicts, collect_sorted_tuples


def test_settings_validation_accepts_only_well_formed_input(spark, awkward_tables):
    resolved_rows = collect_dicts(
        runs.resolve_run_settings(spark, awkward_tables).orderBy("run_id")
    )
    for row, (seed, text) in zip(
        resolved_rows, records.edge_case_settings(), strict=True
    ):
        assert (row["is_valid"], row["seed"]) == (seed is not None, seed), text
        assert (row["train_file"] is None) == (seed is None), text


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_uses_configured_shared_folder(spark, tmp_path, monkeypatch):
    conf = {storage.SHARED_FOLDER_SETTING: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    (tmp_path / "earlier").touch()
    with storage.scratch_folder(spark, "trial") as scratch_dir:
        storage.write_text(spark, storage.join(scratch_dir, "note"), "é")
        [note_path] = tmp_path.rglob("note")
        assert storage.read_text(spark, str(note_path)) == "é"
        with pytest.raises(FileExistsError):
            storage.write_text(spark, str(note_path), "again")
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["earlier"]


@pytest.mark.parametrize(
    "query",
    [
        lines.seeded_shuffle,
        lines.training_batches,
        frames.frame_regions,
        frames.frame_features_sobel,
        pictures.image_size_quantiles,
        prediction.predict_submission,
        prediction.saved_network_log_loss,
        streams.stream_classify_uploads,
        streams.stream_image_features,
        streams.stream_predict_submission,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_tables, query):
    assert collect_dicts(query(spark, empty_tables)) == []


def test_empty_input_returns_zero_gradient_and_null_feature_set_metrics(
    spark, empty_tables
):
    gradient_df = prediction.network_gradient(spark, empty_tables)
    assert collect_sorted_tuples(gradient_df.groupBy("gradient_norm").count()) == [
        (0.0, 3417)
    ]
    comparison_rows = collect_sorted_tuples(
        pictures.compare_feature_sets(spark, empty_tables)
    )
    assert comparison_rows == [
        (name, 0, 0, None, None, None) for name in ("hog", "resize", "sobel")
    ]
