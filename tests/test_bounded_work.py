"""Check that tasks hold a bounded number of wide rows, even without the image-specific Spark config."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, struct

from driftlens.functions import udfs
from driftlens.plans.index import all_queries
from tests.support import records
from tests.support.files import file_rows
from tests.support.tables import append_rows, read_stored_rows, collect_sorted_tuples

ROW_COUNT = 150


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default batch sizes and a single partition per table."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


@pytest.fixture(scope="module")
def long_tables(spark, tiny_tables, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("long")
    ids = range(ROW_COUNT)
    timestamp = records.NOON
    content = max((row[2] or b"" for row in file_rows()), key=len)
    paths = [f"data/{subdir}/{i}.jpg" for subdir in ("train/c0", "test") for i in ids]
    tables = {
        "gray_images": [(i, "c0", 1, 2, [i, 9]) for i in ids],
        "train_listing": [(f"data/train/c{i}", True) for i in range(121)],
        "image_files": [(path, timestamp, content) for path in paths],
        "file_changes": [
            (i, path, "put", timestamp, timestamp, content)
            for i, path in enumerate(paths)
        ],
        "frame_tiles": [(1, 0, i, [i] * 4096) for i in ids],
        "train_lines": records.line_rows(
            [records.make_csv_line("a.jpg", 4)] * ROW_COUNT
        ),
        "test_lines": records.line_rows([records.make_csv_line("a.jpg")] * ROW_COUNT),
        "network_weights": [
            row.values() for row in read_stored_rows(tiny_tables, "network_weights")
        ],
    }
    for name, rows in tables.items():
        append_rows(tables_dir, name, rows)
    return str(tables_dir)


@pytest.fixture
def long_results_refused(monkeypatch):
    """Make Arrow UDFs fail if they return a non-string batch longer than ``MAX_SLICE_ROWS``."""
    arrow_udf = F.arrow_udf
    max_rows = udfs.MAX_SLICE_ROWS

    def check_batch_size(result):
        assert len(result) <= max_rows or pa.types.is_string(result.type)
        return result

    def checked_arrow_udf(func, return_type):
        def wrapper(values):
            result = func(values)
            return (
                check_batch_size(result)
                if isinstance(result, pa.Array)
                else map(check_batch_size, result)
            )

        wrapper.__annotations__ = dict(
            zip(["values", "return"], func.__annotations__.values())
        )
        return arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", checked_arrow_udf)
    monkeypatch.setattr("driftlens.sources.tables._SMALL_TABLE_BYTES", 0)


@pytest.mark.parametrize(
    "name",
    [
        "build_feature_sets",
        "pixel_graph_affinity",
        "features_spectral_segments",
        "prepare_train_features",
        "prepare_test_features",
        "refresh_feature_table",
        "frame_edges",
        "decode_images",
        "network_gradient",
        "features_multi",
        "features_entropy",
        "classify_images_top5",
        "class_mean_image",
        "features_multiscale_keypoints",
        "stream_classify_uploads",
        "conv_pool_maps",
        "features_binary",
    ],
)
def test_udf_output_batches_respect_row_limit(
    plain_session, long_tables, long_results_refused, name
):
    original_conf = plain_session.conf.getAll
    assert all_queries()[name](plain_session, long_tables).toArrow().num_rows > 0
    assert plain_session.conf.getAll == original_conf


def test_large_images_use_smaller_slices(plain_session):
    @udfs.arrow_slice_udf("bigint")
    def get_slice_size(images: pa.Array) -> pa.Array:
        return pa.array([len(images)] * len(images))

    large_image = struct(array_repeat(col("id"), udfs.MAX_SLICE_BYTES // 20))
    result_df = plain_session.range(8, numPartitions=1).select(
        "id", get_slice_size(large_image)
    )
    assert collect_sorted_tuples(result_df) == [(row_id, 2) for row_id in range(8)]


def test_feature_sets_are_written_in_small_row_groups(
    plain_session, tmp_path, monkeypatch
):
    monkeypatch.setattr("driftlens.sources.tables._SMALL_TABLE_BYTES", 0)
    tables_dir = append_rows(
        tmp_path, "gray_images", [(i, None, 1, 1, [7]) for i in range(1200)]
    )
    all_queries()["build_feature_sets"](
        plain_session, tables_dir, ["resize"], str(tmp_path / "sets")
    )
    footers = [pq.read_metadata(path) for path in (tmp_path / "sets").rglob("part-*")]
    sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(sizes) == 1200 and max(sizes) <= 512
