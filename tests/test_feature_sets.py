"""Tests for spectral segmentation, keypoints, texture and patch vectors, and the feature store."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import size, when

from driftlens.functions import features
from driftlens.functions.graph import build_pixel_graph, compute_leading_eigenvectors
from driftlens.functions.picture import is_valid_image, make_image_struct
from driftlens.jobs.feature_store import read_feature_sets
from driftlens.plans import pictures
from driftlens.sources.tables import read_table
from tests.support import plain_pictures as plain
from tests.support.pictures import INVALID_PICTURES, make_blob, make_valid_pictures
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)


def write_images_table(tables_dir, images) -> str:
    rows = [
        (i, None, *image.shape, image.ravel().tolist())
        for i, image in enumerate(images)
    ]
    return append_rows(tables_dir, "gray_images", rows)


def collect_segments(spark, tables_dir, images, **options) -> list[np.ndarray]:
    images_df = read_table(spark, write_images_table(tables_dir, images), "gray_images")
    segments_df = images_df.select(
        "image_id", features.spectral_segments(make_image_struct(), **options)
    )
    return [np.array(values) for _, values in collect_sorted_tuples(segments_df)]


def test_spectral_segments_match_dense_eigensolver(spark, tiny_tables, tmp_path):
    parsed = [
        plain.parse_picture(row) for row in read_stored_rows(tiny_tables, "gray_images")
    ]
    images = [
        image for image in parsed if image is not None and len(np.unique(image)) > 20
    ][:20]
    for image, actual in zip(
        images, collect_segments(spark, tmp_path, images, side=32)
    ):
        affinity = np.zeros((32, 32, 32, 32))
        for (source, target), value in plain.affinity_graph(
            plain.resize(image, 32, 32)
        ).items():
            affinity[source + target] = value
        affinity = affinity.reshape(1024, 1024)[actual >= 0][:, actual >= 0]
        scale = affinity.sum(axis=1) ** -0.5
        _, eigenvectors = np.linalg.eigh(affinity * np.outer(scale, scale))
        expected = plain.best_split(eigenvectors[:, -2] * scale)
        assert (actual[actual >= 0] == (expected != expected[0])).mean() > 0.99


@pytest.mark.parametrize("clusters", [2, 3, 4])
def test_spectral_segments_separate_disconnected_components(spark, tmp_path, clusters):
    image = np.zeros((64, 64), int)
    expected = np.full((64, 64), -1)
    for label in range(clusters):
        component = np.s_[2 + 15 * label : 14 + 15 * label, 5 + label : 20 + 12 * label]
        image[component], expected[component] = 100 + 40 * label, label
    [actual] = collect_segments(spark, tmp_path, [image], clusters=clusters)
    assert actual.tolist() == expected.ravel().tolist()


def test_spectral_segments_split_off_tiny_component_before_cutting_weak_edges(
    spark, tmp_path
):
    image = np.full((64, 64), 250)
    expected = np.zeros((64, 64))
    image[:, :30] = 10
    image[40:44, 40:44], expected[40:44, 40:44] = 0, -1
    image[41:43, 41:43], expected[41:43, 41:43] = 250, 1
    [row] = collect_dicts(
        pictures.features_spectral_segments(
            spark, write_images_table(tmp_path, [image])
        )
    )
    assert row["features"] == expected.ravel().tolist()
    [labels] = collect_segments(spark, tmp_path / "three", [image], clusters=3)
    assert np.bincount(labels[labels >= 0].astype(int)).tolist() == [
        64 * 30,
        64 * 34 - 16,
        4,
    ]


def test_eigensolver_logs_non_convergence_and_falls_back_to_dense(caplog):
    image = np.random.default_rng(0).integers(0, 200, (9, 14)).astype(float)
    image[3, 2:9] = 0
    iterative = compute_leading_eigenvectors(build_pixel_graph(image), 2)
    assert not caplog.text
    dense = compute_leading_eigenvectors(build_pixel_graph(image), 2, sweeps=1)
    assert "no convergence" in caplog.text
    np.testing.assert_allclose(np.abs(dense), np.abs(iterative), atol=1e-3)


@pytest.mark.parametrize(
    "choice", ["sobel:side=20", "hog:side=32,cell=8", "patches:count=3"]
)
def test_feature_sets_accept_options(spark, tmp_path, choice):
    tables_dir = write_images_table(
        tmp_path, [make_blob(np.random.default_rng(0), 30, 40)]
    )
    [row] = collect_dicts(
        pictures.build_feature_sets(spark, tables_dir, [choice], str(tmp_path / "sets"))
    )
    assert (row["feature_set"], row["n_features"]) == (
        choice,
        features.feature_set(choice).length,
    )
    with pytest.raises(ValueError, match="no options"):
        features.feature_set("sobel:cell=8")


def test_spectral_segments_label_exactly_the_nonzero_pixels_in_edge_cases(
    spark, tmp_path
):
    sparse_images = [
        np.pad(np.full((1, count), 9), [(0, 63), (0, 64 - count)])
        for count in range(1, 7)
    ]
    images = [
        *make_valid_pictures(),
        *sparse_images,
        np.indices((64, 64)).sum(axis=0) % 2 * 255,
    ]
    for image, actual in zip(images, collect_segments(spark, tmp_path, images)):
        mask = plain.resize(image).ravel() != 0
        assert (actual[~mask] == -1).all() and set(actual[mask]) == set(
            range(min(2, mask.sum()))
        )


def reference_keypoints(image) -> list[tuple]:
    quadrant = [(0, 3), (1, 3), (2, 2), (3, 1)]
    circle = quadrant + [(c, -r) for r, c in quadrant]
    circle += [(-r, -c) for r, c in circle]
    keypoints = []
    for scale in 1.2 ** np.arange(8):
        sigma = 0.6 * np.sqrt(scale**2 - 1)
        blurred = (
            plain.gaussian_blur(image, sigma, int(4 * sigma + 0.5)) if sigma else image
        )
        resized = plain.resize(
            blurred, *(max(1, int(side / scale + 0.5)) for side in image.shape)
        )
        padded, responses = np.pad(resized, 7, "edge"), plain.corner_responses(resized)
        for r, c in plain.corners(resized):
            contrasts = [
                padded[r + 7 + dr, c + 7 + dc] - resized[r, c] for dr, dc in circle
            ]
            signs = "".join(
                "+" if d > 0.00255 else "-" if d < -0.00255 else " " for d in contrasts
            )
            if "++++" in signs * 2 or "----" in signs * 2:
                centroid = sum(
                    padded[r + 7 + dr, c + 7 + dc] * complex(dc, dr)
                    for dr, dc in plain.disc_offsets(7)
                )
                position = (np.array([r, c]) + 0.5) * image.shape / resized.shape - 0.5
                keypoints.append(
                    (-responses[r, c], scale, *position, np.angle(centroid))
                )
    return sorted(keypoints)[:10]


def test_multiscale_keypoints_match_reference_implementation(spark, tmp_path):
    rng = np.random.default_rng(0)
    images = [
        make_blob(rng, 60, 45),
        make_blob(rng, 21, 90),
        rng.integers(0, 256, (7, 9)),
    ]
    images += [np.array([[5]]), rng.integers(0, 256, (2, 40)), np.full((30, 41), 77)]
    expected = []
    for image_id, image in enumerate(images):
        keypoints = np.reshape(reference_keypoints(image), (-1, 5))
        padded = [*keypoints[:, 2:4].flat, *[-1] * 20][:20]
        scales = keypoints[:, 1].tolist()
        angles = keypoints[:, 4].tolist()
        expected.append(
            {
                "image_id": image_id,
                "features": padded,
                "scales": scales,
                "angles": angles,
            }
        )
    actual = collect_dicts(
        pictures.features_multiscale_keypoints(
            spark, write_images_table(tmp_path, images)
        )
    )
    assert_same_rows(actual, expected, rtol=1e-6)
    assert len(set(expected[0]["scales"])) > 2 and not expected[-1]["scales"]


def test_multiscale_keypoints_detect_corners_of_noisy_square(spark, tmp_path):
    image = np.pad(np.full((50, 50), 40), 30, constant_values=200)
    image += np.random.default_rng(0).integers(-30, 31, image.shape)
    [actual] = collect_dicts(
        pictures.features_multiscale_keypoints(
            spark, write_images_table(tmp_path, [image])
        )
    )
    corners = np.array([(row, col) for row in (29.5, 79.5) for col in (29.5, 79.5)])
    distances = np.linalg.norm(
        np.reshape(actual["features"], (10, 1, 2)) - corners, axis=2
    )
    assert (distances.min(axis=1) < 2 * np.array(actual["scales"])).all()
    assert set(distances.argmin(axis=1)) == {0, 1, 2, 3}


def test_feature_sets_have_declared_length_and_propagate_nulls(spark, awkward_tables):
    images_df = read_table(spark, awkward_tables, "gray_images")
    image = when(is_valid_image(), make_image_struct())
    feature_sets = features.FEATURE_SETS
    sizes_df = images_df.select(
        *[size(spec.compute(image)).alias(name) for name, spec in feature_sets.items()]
    )
    lengths = tuple(spec.length for spec in feature_sets.values())
    assert set(collect_sorted_tuples(sizes_df)) == {lengths, (None,) * len(lengths)}


def test_hog_supports_custom_parameters(spark, tmp_path):
    image = make_blob(np.random.default_rng(0), 30, 50)
    images_df = read_table(spark, write_images_table(tmp_path, [image]), "gray_images")
    [(actual,)] = collect_sorted_tuples(
        images_df.select(
            features.hog(make_image_struct(), side=32, orientations=9, cell=5)
        )
    )
    expected = plain.hog(plain.resize(image, 32, 32) / 255, orientations=9, cell=5)
    np.testing.assert_allclose(actual, expected.ravel(), 2e-7)


def test_haralick_vectors_concatenate_statistics_by_direction(spark, tmp_path):
    expected = []
    for image_id, image in enumerate(make_valid_pictures()):
        statistics = [
            plain.haralick(plain.count_cooccurrences(image, offset))
            for offset in plain.DIRECTIONS
        ]
        values = [
            value or 0.0
            for direction_stats in statistics
            for value in direction_stats.values()
        ]
        expected.append({"image_id": image_id, "features": values})
    result_df = pictures.features_haralick_vector(
        spark, write_images_table(tmp_path, make_valid_pictures())
    )
    assert_same_rows(collect_dicts(result_df), expected, rtol=2e-7)


def test_patch_vectors_contain_image_patches_with_zero_padding(spark, tmp_path):
    result_df = pictures.features_patch_vector(
        spark, write_images_table(tmp_path, make_valid_pictures())
    )
    for image, (_, values) in zip(
        make_valid_pictures(), collect_sorted_tuples(result_df), strict=True
    ):
        positions = np.ndindex(*np.maximum(np.subtract(image.shape, 7), 0))
        patch_counts = Counter(
            tuple(image[r : r + 8, c : c + 8].flat) for r, c in positions
        )
        sampled, padding = np.split(
            np.reshape(values, (10, 64)), [min(10, patch_counts.total())]
        )
        assert Counter(map(tuple, sampled)) <= patch_counts and not padding.any()


def test_feature_sets_are_stored_and_overwritten_per_partition(
    spark, awkward_tables, tiny_tables, empty_tables, tmp_path
):
    def run_feature_query(name, tables_dir):
        return collect_sorted_tuples(
            getattr(pictures, f"features_{name}")(spark, tables_dir)
        )

    output = str(tmp_path)
    with pytest.raises(ValueError, match="unknown feature set 'sobol'"):
        pictures.build_feature_sets(spark, awkward_tables, ["resize", "sobol"], output)
    assert not any(tmp_path.iterdir())

    summary_df = pictures.build_feature_sets(spark, awkward_tables, output=output)
    image_rows = read_stored_rows(awkward_tables, "gray_images")
    class_by_id = {row["image_id"]: row["class_name"] for row in image_rows}
    expected = [
        {
            "image_id": image_id,
            "feature_set": name,
            "class_name": class_by_id[image_id],
            "n_features": len(values),
            "feature_sum": sum(values),
            "feature_max": max(values),
        }
        for name in ("resize", "sobel", "equalize", "multi", "hog_equalized")
        for image_id, values in run_feature_query(name, awkward_tables)
    ]
    assert_same_rows(collect_dicts(summary_df), expected)
    rejected_df = spark.read.parquet(f"{output}/features.parquet/feature_set=unusable")
    rejection_reasons = dict(
        collect_sorted_tuples(rejected_df.select("image_id", "reason"))
    )
    assert rejection_reasons == {
        image_id: row[0] for image_id, row in INVALID_PICTURES.items()
    }

    pictures.build_feature_sets(spark, tiny_tables, ["sobel"], output)
    for name, tables_dir in (("sobel", tiny_tables), ("multi", awkward_tables)):
        stored_df = read_feature_sets(spark, output, [name]).select(
            "image_id", "features"
        )
        assert collect_sorted_tuples(stored_df) == run_feature_query(name, tables_dir)

    assert pictures.build_feature_sets(spark, empty_tables, ["sobel"], output).isEmpty()
    assert not read_feature_sets(spark, output, ["multi"]).isEmpty()
