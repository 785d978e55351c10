"""Tests for the image file audit, feature preparation and feature refresh jobs."""

import csv
import io
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from driftlens.jobs.refresh import FeatureTable
from driftlens.operators import catalog
from driftlens.plans import files
from driftlens.plans.inputs import read_classes
from driftlens.sources.feature_csv import (
    FeatureCsv,
    escape_name,
    read_lines,
    unescape_name,
)
from driftlens.sources.tables import SCHEMAS, read_table
from tests.support import records
from tests.support.files import (
    FILES,
    change_rows,
    expected_edge_features,
    file_rows,
    is_dataset_file,
    expected_label,
    expected_latest_versions,
)
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    read_part_files,
    collect_sorted_tuples,
)

FEATURE_VALUES_CSV = ",".join(map(str, range(4096)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("files")
    append_rows(tables_dir, "train_listing", records.listing_rows())
    append_rows(tables_dir, "file_changes", change_rows())
    return append_rows(tables_dir, "image_files", file_rows())


def read_feature_csv(spark, path, labelled, length=4096):
    valid_df = (
        FeatureCsv(labelled, length)
        .good_lines(read_lines(spark, str(path)))
        .drop("line_id")
    )
    return collect_dicts(valid_df)


def expected_current_features(changes) -> list[dict]:
    return [
        {
            "file_path": path,
            "label": expected_label(path),
            "version_at": version_at,
            "change_id": change_id,
            "features": expected_edge_features(content),
        }
        for path, (version_at, change_id, content) in expected_latest_versions(
            file_rows(), changes
        ).items()
        if is_dataset_file(path) and expected_edge_features(content) is not None
    ]


def test_audit_reports_first_failed_check(spark, tables):
    expected = sorted((path, status) for path, _, status in FILES)
    assert collect_sorted_tuples(files.audit_image_files(spark, tables)) == expected


def test_train_csv_matches_returned_rows(spark, tables, small_tables, tmp_path):
    files.prepare_train_features(spark, small_tables, str(tmp_path))
    prepared_df = files.prepare_train_features(spark, tables, str(tmp_path))
    expected = [
        {
            "file_path": path,
            "image": path.split("/")[-1],
            "label": expected_label(path),
            "features": expected_edge_features(content),
        }
        for path, content, status in FILES
        if status == "train"
    ]
    assert_same_rows(collect_dicts(prepared_df), expected, rtol=2e-7)
    written_rows = read_feature_csv(spark, tmp_path / "train.csv", labelled=True)
    assert sorted(map(repr, written_rows)) == sorted(
        map(repr, collect_dicts(prepared_df.drop("file_path")))
    )
    for text in read_part_files(tmp_path / "train.csv"):
        assert (
            text.startswith(f"image,label,{FEATURE_VALUES_CSV}\n")
            and text.count("image,label") == 1
        )

    [classes_csv] = read_part_files(tmp_path / "classes.csv")
    class_names = [
        row["class_name"] for row in csv.DictReader(io.StringIO(classes_csv))
    ]
    assert class_names == records.CLASS_NAMES
    stored_df = spark.read.parquet(str(tmp_path / "train_features.parquet"))
    assert collect_sorted_tuples(
        stored_df.filter("status != 'good'").select("file_path", "status")
    ) == sorted((path, status) for path, _, status in FILES if "/Zeta/" in path)


def test_test_csv_matches_returned_rows(spark, tables, tmp_path):
    prepared_rows = collect_dicts(
        files.prepare_test_features(spark, tables, str(tmp_path))
    )
    expected = [
        {"image": path.split("/")[-1], "features": expected_edge_features(content)}
        for path, content, status in FILES
        if status == "test"
    ]
    assert_same_rows(prepared_rows, expected, rtol=2e-7)
    assert_same_rows(
        read_feature_csv(spark, tmp_path / "test.csv", labelled=False),
        prepared_rows,
        rtol=0,
    )


def test_escaped_names_are_csv_safe_and_round_trip(spark):
    tokens = ["a", ",", "\n", "\r", "%", "2C", "25", "0A"]
    names_df = spark.createDataFrame(
        [("".join(parts),) for parts in product(tokens, repeat=4)]
    )
    escaped = escape_name(names_df[0])
    for name, field, restored in names_df.select(
        names_df[0], escaped, unescape_name(escaped)
    ).collect():
        assert restored == name and not set(field) & set(",\n\r")
        assert field == name or set(name) & set(",\n\r")
    assert names_df.filter(unescape_name(escape_name(escaped)) != escaped).isEmpty()


def test_empty_input_writes_header_only_csv(spark, empty_tables, tmp_path):
    assert files.prepare_test_features(spark, empty_tables, str(tmp_path)).count() == 0
    assert read_part_files(tmp_path / "test.csv") == [f"image,{FEATURE_VALUES_CSV}\n"]


def test_exceeding_max_classes_raises_instead_of_truncating(spark, tables, monkeypatch):
    monkeypatch.setattr(catalog, "MAX_CLASSES", 120)
    for query in (read_classes, files.image_counts):
        with pytest.raises(PySparkException, match="more than 120 classes"):
            query(spark, tables).collect()


@pytest.mark.parametrize("batches", [1, 5])
def test_refresh_returns_latest_versions(spark, tables, batches):
    refreshed_df = files.refresh_feature_table(spark, tables, batches)
    assert_same_rows(
        collect_dicts(refreshed_df), expected_current_features(change_rows()), rtol=2e-7
    )


def test_refresh_is_idempotent_and_recovers_from_failure(spark, tables, tmp_path):
    table = FeatureTable(spark, str(tmp_path), read_classes(spark, tables))
    table.load_snapshot(read_table(spark, tables, "image_files"))
    first_rows = change_rows()[:50]
    second_rows = change_rows()[50:]
    first_df, second_df = (
        spark.createDataFrame(rows, SCHEMAS["file_changes"])
        for rows in (first_rows, second_rows)
    )

    table.merge(1, first_df)
    mtimes = {path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("part-*")}
    table.merge(1, first_df)
    table.merge(2, first_df)
    assert [path.name for path in tmp_path.glob("batch-*2/[!.]*")] == ["_SUCCESS"]

    with pytest.raises(Exception, match="power cut"):
        table.merge(
            3,
            second_df.withColumn("file_bytes", raise_error("power cut").cast("binary")),
        )
    assert_same_rows(
        collect_dicts(table.current()), expected_current_features(first_rows), rtol=2e-7
    )

    table.merge(3, second_df)
    assert_same_rows(
        collect_dicts(table.current()),
        expected_current_features(change_rows()),
        rtol=2e-7,
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    quarantined = collect_sorted_tuples(
        table.set_aside().select("file_path", "change_id", "status")
    )
    assert ("data/test/text.jpg", None, "undecodable") in quarantined
    assert any(change_id is not None for _, change_id, _ in quarantined)


def test_feature_table_rejects_mismatched_feature_set(spark, tables, tmp_path):
    table = FeatureTable(
        spark, str(tmp_path), read_classes(spark, tables), "resize:side=3"
    )
    table.load_snapshot(read_table(spark, tables, "image_files"))
    assert {len(row["features"]) for row in collect_dicts(table.current())} == {9}
    with pytest.raises(ValueError, match="holds the features 'resize:side=3'"):
        FeatureTable(spark, str(tmp_path), read_classes(spark, tables))
