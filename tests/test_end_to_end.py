"""End-to-end tests from a folder of image files to a submission, via the CLI and the chained job."""

import json
import os
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from driftlens import cli
from driftlens.plans import prediction
from driftlens.plans.index import all_queries
from driftlens.sources import folders
from driftlens.sources.tables import read_table
from tests.support import records
from tests.support.files import expected_edge_features, encode_png
from tests.support.submissions import read_submission_rows
from tests.support.tables import collect_dicts, collect_sorted_tuples

STRIPE_CLASSES = ["narrow", "wíde + 1%"]


def make_striped_png(label: int, index: int) -> bytes:
    rng = np.random.default_rng([label, index])
    coords = np.indices(rng.integers(24, 40, 2))[index % 2] + rng.integers(8)
    return encode_png(
        coords // (3, 15)[label] % 2 * 200 + rng.integers(0, 30, coords.shape)
    )


@pytest.fixture(scope="module")
def data_folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("home") / "my pictures"
    # The images and the corrupt file are synthetic test data.
    contents = {
        "train/notes.txt": b"",
        "train/narrow.old/1.jpg": make_striped_png(1, 0),
        "test/bad.jpg": b"?",
        "test/_raw/deep/1.jpg": make_striped_png(0, 1),
    }
    for label, name in enumerate(STRIPE_CLASSES):
        contents |= {
            f"train/{name}/{i}.jpg": make_striped_png(label, i) for i in range(0, 20, 2)
        }
        contents |= {
            f"train/{name}/more/{i}.jpg": make_striped_png(label, i)
            for i in range(1, 20, 2)
        }
        contents |= {
            f"test/{name}, {i}.jpg": make_striped_png(label, 100 + i) for i in range(3)
        }
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    names = [
        "train/a/1.jpg",
        "train/a/_DSC 1%.jpg",
        "train/a/b/c/.é.jpg",
        "train/_b/_c/_2.jpg",
    ]
    names += ["train/_b/3.jpg", "test/_4.jpg", "test/_notes.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
        os.utime(tmp_path / name, (0, 86_400))
    assert collect_sorted_tuples(
        folders.read_picture_files(spark, str(tmp_path))
    ) == sorted(
        (f"data/{name}", datetime(1970, 1, 2), name.encode()) for name in names[:-1]
    )


def test_folder_readers_match_input_table_format(spark, data_folder):
    files_df = folders.read_picture_files(spark, str(data_folder))
    assert collect_sorted_tuples(files_df.drop("modified_at")) == sorted(
        (f"data/{path.relative_to(data_folder)}", path.read_bytes())
        for path in data_folder.rglob("*.jpg")
    )
    assert collect_sorted_tuples(
        folders.list_training_folder(spark, str(data_folder))
    ) == sorted(
        (f"data/train/{path.name}", path.is_dir())
        for path in (data_folder / "train").iterdir()
    )


@pytest.mark.parametrize(
    "read", [folders.list_training_folder, folders.read_picture_files]
)
def test_folder_readers_reject_non_utf8_locale(spark, data_folder, read):
    system = spark._jvm.System
    original_encoding = system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(RuntimeError, match="UTF-8 locale"):
            read(spark, str(data_folder))
    finally:
        system.setProperty("sun.jnu.encoding", original_encoding)


def test_cli_pipeline_classifies_unseen_images(spark, data_folder, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        records.make_settings_text(HOME=f"{tmp_path}/", SUBMISSION_PATH="out/")
    )
    cli.main(["ingest", "--data", str(data_folder), "--tables", str(tmp_path)])
    cli.main(["prepare", "--settings", str(settings_path), "--tables", str(tmp_path)])
    cli.main(["train", "--settings", str(settings_path), "--max-epochs", "4"])
    cli.main(["predict", "--settings", str(settings_path)])
    rows = read_submission_rows(
        tmp_path / "out" / "prediction.csv", ["image", *STRIPE_CLASSES]
    )
    assert [row[0] for row in rows] == [
        f"{name}, {i}.jpg" for name in STRIPE_CLASSES for i in range(3)
    ]
    assert [np.argmax(np.array(row[1:], float)) for row in rows] == [0, 0, 0, 1, 1, 1]
    [summary] = collect_dicts(
        spark.read.parquet(str(tmp_path / "model" / "summary.parquet"))
    )
    assert (summary["samples"], summary["max_label"]) == (120, 1)


def test_cli_lists_and_runs_queries_by_name(spark, awkward_tables, tmp_path, capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "edge strength" in descriptions["features_sobel"]
    for name in ("image_stats", "decode_images"):
        cli.main(["query", name, "--tables", awkward_tables, "--output", str(tmp_path)])
        output_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        assert collect_sorted_tuples(output_df) == collect_sorted_tuples(
            all_queries()[name](spark, awkward_tables)
        )
    assert (
        tmp_path / "decode_images" / "pictures.parquet" / "status=undecodable"
    ).is_dir()


def test_cli_accepts_query_parameters_as_json(spark, awkward_tables, tmp_path):
    command = [
        "query",
        "corner_keypoints",
        "--tables",
        awkward_tables,
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="takes .*count"):
        cli.main([*command, "--parameters", '{"radius": 2}'])
    cli.main([*command, "--parameters", '{"count": 2}'])
    output_rows = collect_dicts(
        spark.read.parquet(str(tmp_path / "corner_keypoints.parquet"))
    )
    assert {len(row["keypoints"]) for row in output_rows} == {4}
