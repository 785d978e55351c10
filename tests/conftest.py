import os
import shutil
from pathlib import Path

import pytest

from driftlens import build_session
from driftlens.sources.tables import SCHEMAS
from tests.support import records
from tests.support.files import change_rows, file_rows
from tests.support.pictures import picture_rows
from tests.support.tables import append_rows, read_stored_rows


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task; the task failure tests rely on this.
    session = build_session("local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write synthetic tables of edge-case rows and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    extra_files = [(f"data/test/n{i}.jpg", records.NOON, None) for i in range(150)]
    tables = {
        "gray_images": picture_rows(),
        "train_listing": records.listing_rows(),
        "image_files": file_rows() + extra_files,
        "file_changes": change_rows(),
        "train_lines": records.line_rows(
            text for _, text in records.edge_case_lines(True)
        ),
        "test_lines": records.line_rows(
            text for _, text in records.edge_case_lines(False)
        ),
        "run_settings": enumerate(text for _, text in records.edge_case_settings()),
        "train_history": records.history_rows(),
        "holdout_scores": records.score_rows(),
    }
    for name, rows in tables.items():
        append_rows(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tiny_tables, tmp_path_factory) -> str:
    """Write tables that are empty except for the class listing and the network weights."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS.keys() - {"network_weights"}:
        append_rows(
            data_dir, name, records.listing_rows() if name == "train_listing" else []
        )
    shutil.copy(Path(tiny_tables, "network_weights.parquet"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def scoring_tables(spark, tiny_tables, tmp_path_factory) -> str:
    """Write network weights plus valid, blank, constant, duplicate and malformed lines to score."""
    data_dir = tmp_path_factory.mktemp("scoring")
    for name, leading_fields in (
        ("train_lines", ["é.jpg", 120]),
        ("test_lines", [' "é".jpg']),
    ):
        texts = [row["line_text"] for row in read_stored_rows(tiny_tables, name)]
        synthetic_lines = [
            records.make_csv_line(*leading_fields, values=values)
            for values in ([], ["0.5"] * 4096, ["nan"])
        ]
        append_rows(
            data_dir,
            name,
            records.line_rows([*texts, *texts[:3], *synthetic_lines, None]),
        )
    append_rows(data_dir, "gray_images", picture_rows())
    append_rows(data_dir, "train_listing", records.listing_rows())
    shutil.copy(Path(tiny_tables, "network_weights.parquet"), data_dir)
    return str(data_dir)
