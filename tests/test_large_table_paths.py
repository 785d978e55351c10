"""Tests for code paths that only large or skewed tables reach, forced by lowering their thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from driftlens.operators import history
from driftlens.operators.frames import edges
from driftlens.operators.lookup import lookup_join
from driftlens.plans import files, runs
from driftlens.sources.tables import read_repartitioned, read_table
from tests.support import records
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    session_settings,
    read_part_files,
    collect_sorted_tuples,
)


@pytest.fixture
def all_partitions_kept(spark):
    """Disable AQE coalescing and auto-broadcast so small shuffles are partitioned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and some have a null key."""
    return spark.range(40_000).selectExpr(
        "id", "nullif(id % 2 * (id % 1500), 7) AS key"
    )


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(1000).select(col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "salted"), [(1000, False), (999, True)])
def test_lookup_join_matches_regular_join(skewed, names, how, limit, salted):
    joined_df = lookup_join(skewed, names, "key", ["id"], how, broadcast_rows=limit)
    assert ("salt" in get_executed_plan(joined_df)) == salted
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(names, "key", how)
    )


def test_lookup_join_balances_hot_key_across_partitions(
    skewed, names, all_partitions_kept
):
    joined_df = lookup_join(skewed, names, "key", ["id"], "left", broadcast_rows=500)
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * np.mean(
        partition_sizes
    )


def test_large_run_submission_is_split_across_part_files(
    spark, tmp_path, all_partitions_kept
):
    append_rows(tmp_path, "train_listing", records.listing_rows())
    rows = [(i % 2 * (i % 20), "same.jpg", 0, [0.5] * 121) for i in range(800)]
    append_rows(tmp_path, "holdout_scores", rows)
    runs.write_submission_lines(spark, str(tmp_path), str(tmp_path / "output"))
    row_counts = [
        text.count("\n") - 1
        for text in read_part_files(tmp_path / "output" / "submissions")
    ]
    assert (
        sum(row_counts) == 800 and max(row_counts) < 150 and len(row_counts) <= 11 + 8
    )


@pytest.mark.parametrize("judge", [history.running_best, history.stopping_verdicts])
@pytest.mark.parametrize("stretch", [1, 7])
def test_history_results_are_independent_of_chunk_size(
    spark, awkward_tables, judge, stretch
):
    history_df = read_table(spark, awkward_tables, "train_history")
    assert_same_rows(
        collect_dicts(judge(history_df, stretch=stretch)),
        collect_dicts(judge(history_df)),
    )


def test_wide_frame_shuffles_only_sampled_tiles(spark, monkeypatch):
    shuffled_counts = []
    original_edges_across_seams = edges.edges_across_seams

    def spy(tiles_df):
        shuffled_counts.append(tiles_df.count())
        return original_edges_across_seams(tiles_df)

    gray_expr = "transform(sequence(0, 4095), i -> int(pmod(hash(i, id), 256))) AS gray"
    tiles_df = spark.range(600).selectExpr(
        "1 frame_id", "0 tile_row", "int(id) tile_col", gray_expr
    )
    monkeypatch.setattr(edges, "edges_across_seams", spy)
    pruned_result = collect_dicts(edges.edge_features(tiles_df))
    monkeypatch.setattr(edges, "_is_near_tap", lambda *_: lit(True))
    assert_same_rows(
        pruned_result, collect_dicts(edges.edge_features(tiles_df)), rtol=1e-6
    )
    assert shuffled_counts[0] <= 128 and shuffled_counts[1] == 600


def test_only_small_tables_with_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch
):
    def is_repartitioned():
        return "Exchange" in get_executed_plan(
            read_repartitioned(spark, str(tmp_path), "test_lines")
        )

    append_rows(tmp_path, "test_lines", records.line_rows(["a"]))
    assert is_repartitioned()
    with monkeypatch.context() as patch:
        patch.setattr("driftlens.sources.tables._SMALL_TABLE_BYTES", 10)
        assert not is_repartitioned()
    for _ in range(4):
        append_rows(tmp_path, "test_lines", records.line_rows(["a"]))
    assert not is_repartitioned()


@pytest.mark.parametrize("query", [files.class_dictionary, files.label_training_files])
def test_file_listing_prunes_content_column_and_pushes_down_path_filter(
    spark, tiny_tables, query
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(query(spark, tiny_tables))
    assert "file_bytes" not in plan and "StringStartsWith(file_path,data/train" in plan


def test_edge_feature_partitions_scale_with_frame_count(spark, monkeypatch):
    monkeypatch.setattr(edges, "_OUTPUT_PIXELS_PER_TASK", 2 * 4096)
    gray_expr = "array_repeat(int(id), 4096) AS gray"
    tiles_df = spark.range(40).selectExpr(
        "id AS frame_id", "0 tile_row", "0 tile_col", gray_expr
    )
    feature_rows = collect_dicts(
        edges.edge_features(tiles_df).withColumn("task", spark_partition_id())
    )
    assert [row["features"] for row in feature_rows] == [[0] * 4096] * 40
    assert (
        len({row["task"] for row in feature_rows})
        > spark.sparkContext.defaultParallelism
    )
