"""Tests that compare each per-image query with its reference implementation."""

import math
from collections import defaultdict

import numpy as np
import pytest

from driftlens.plans import pictures
from tests.support import plain_pictures as plain
from tests.support.pictures import picture_rows
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
)


def combined(levels):
    resized = plain.resize(levels)
    bright_components = plain.components(
        plain.points(plain.above_mean(levels)), plain.NEIGHBOURS_4
    )
    areas = [
        plain.opening(resized != 0, radius).sum() for radius in (4, 8, 12, 16, 20, 24)
    ]
    gradient = np.hypot(*plain.sobel(resized, zero_border=False)) / 255
    return np.array(
        [*gradient.ravel(), levels.max(), levels.min(), len(bright_components), *areas]
    )


VECTOR_REFERENCES = {
    pictures.features_resize: lambda g: plain.resize(g) / 255,
    pictures.features_sobel: lambda g: plain.resize(plain.edge_magnitude(g)),
    pictures.features_binary: lambda g: plain.above_mean(plain.resize(g)),
    pictures.features_equalize: lambda g: plain.cumulative_counts(
        plain.round_half_up(plain.resize(g))
    )
    / 4096,
    pictures.features_equalize_binary: lambda g: plain.above_mean(
        plain.cumulative_counts(plain.round_half_up(plain.resize(g)))
    ),
    pictures.features_adaptive: lambda g: plain.resize(
        plain.adaptive_threshold(g, 19 / 6, 13)
    ),
    pictures.features_denoised_otsu: lambda g: plain.resize(
        plain.denoised_background_mask(g)
    ),
    pictures.features_entropy: lambda g: plain.local_entropy(
        plain.round_half_up(plain.resize(g))
    ),
    pictures.features_skeleton: lambda g: plain.skeleton(
        plain.below_mean(plain.resize(g))
    ),
    pictures.features_multi: combined,
    pictures.hog_descriptor: lambda g: plain.hog(plain.resize(g) / 255),
    pictures.features_hog_equalized: lambda g: plain.hog(
        plain.resize(plain.above_mean(plain.cumulative_counts(g)))
    ),
    pictures.features_hog_adaptive: lambda g: plain.hog(
        plain.resize(plain.adaptive_threshold(g, 1.5, 6))
    ),
    pictures.features_hog_otsu: lambda g: plain.hog(
        plain.resize(plain.denoised_background_mask(g))
    ),
}


def features_medial_axis(levels):
    resized = plain.resize(levels)
    dark_axis = plain.medial_axis(plain.below_mean(resized))
    yield {"features": plain.medial_axis(resized != 0), "dark_features": dark_axis}


def features_haralick(levels):
    for direction, offset in enumerate(plain.DIRECTIONS):
        yield {
            "direction": direction,
            **plain.haralick(plain.count_cooccurrences(levels, offset)),
        }


def cooccurrence_counts(levels):
    for direction, offset in enumerate(plain.DIRECTIONS):
        for (a, b), pair_count in plain.count_cooccurrences(
            levels // 32, offset
        ).items():
            yield {
                "direction": direction,
                "band_a": a,
                "band_b": b,
                "pairs": pair_count,
            }


def corner_keypoints(levels):
    corners = plain.corners(levels)
    yield {
        "corners": len(corners),
        "keypoints": np.array((corners + [(-1, -1)] * 10)[:10]),
    }


def image_stats(levels):
    below_count = plain.below_mean(levels).sum()
    above_count = plain.above_mean(levels).sum()
    yield {
        "min_level": levels.min(),
        "max_level": levels.max(),
        "mean_level": levels.mean(),
        "std_level": levels.std(),
        "below_mean": below_count,
        "at_mean": levels.size - below_count - above_count,
        "above_mean": above_count,
    }


def otsu_threshold(levels):
    yield {
        "threshold": plain.otsu(levels),
        "bright_pixels": (levels > plain.otsu(levels)).sum(),
    }


def bilateral_denoise(levels):
    yield {
        "height": levels.shape[0],
        "width": levels.shape[1],
        "denoised": plain.denoise(levels),
    }


def component_count(levels):
    yield {
        "bright_components": len(
            plain.components(plain.points(~plain.dark_mask(levels)), plain.NEIGHBOURS_4)
        ),
        "dark_components": len(
            plain.components(plain.points(plain.dark_mask(levels)), plain.NEIGHBOURS_8)
        ),
    }


def dilate_foreground(levels):
    mask = plain.dilate(plain.dark_mask(levels)).astype(int)
    yield {
        "foreground_pixels": plain.dark_mask(levels).sum(),
        "mask_pixels": mask.sum(),
        "mask": mask,
    }


def open_foreground(levels):
    mask = plain.opening(plain.dark_mask(levels), 4)
    yield {"mask_pixels": mask.sum(), "mask": mask}


def granulometry(levels):
    for radius in range(1, max(levels.shape) // 2, 2):
        yield {
            "radius": radius,
            "area": plain.opening(plain.dark_mask(levels), radius).sum(),
        }


def distance_map(levels):
    if levels.min() == levels.max():
        yield dict.fromkeys(["squared_distances", "max_distance", "ridge_pixels"])
        return
    squared_distances = plain.squared_distances(plain.dark_mask(levels))
    yield {
        "squared_distances": squared_distances,
        "max_distance": math.sqrt(squared_distances.max()),
        "ridge_pixels": plain.local_maxima(squared_distances).sum(),
    }


def label_regions(levels):
    label_map = np.zeros(levels.shape, int)
    for label, region in enumerate(plain.find_regions(levels), 1):
        label_map[tuple(np.transpose(list(region)))] = label
    yield {"regions": label, "label_map": label_map}


def region_properties(levels):
    for region in plain.measure_regions(levels):
        yield {
            name: value
            for name, value in region.items()
            if name[-3:] not in ("row", "col")
        }


def largest_region(levels):
    yield {
        name: value
        for name, value in plain.main_object(levels).items()
        if "axis" not in name
    }


def axis_ratio(levels):
    yield {"ratio": plain.axis_ratio(levels)}


def pixel_graph_affinity(levels):
    affinities = plain.affinity_graph(plain.resize(levels))
    maps_by_offset = defaultdict(lambda: np.zeros((64, 64)))
    for (node, neighbour), affinity in affinities.items():
        maps_by_offset[neighbour[0] - node[0], neighbour[1] - node[1]][node] = affinity
    node_count = sum(node == neighbour for node, neighbour in affinities)
    yield {
        "nodes": node_count,
        "links": (len(affinities) - node_count) // 2,
        "self_affinity": maps_by_offset[0, 0],
        "right_affinity": maps_by_offset[0, 1],
        "down_affinity": maps_by_offset[1, 0],
    }


def graph_diffusion_segments(levels):
    yield {"segments": plain.diffusion_segments(plain.resize(levels))}


SINGLE_PRECISION_QUERIES = [
    features_medial_axis,
    bilateral_denoise,
    pixel_graph_affinity,
]
MEASUREMENT_QUERIES = [
    *SINGLE_PRECISION_QUERIES,
    features_haralick,
    cooccurrence_counts,
    corner_keypoints,
    image_stats,
    otsu_threshold,
    component_count,
    dilate_foreground,
    open_foreground,
    granulometry,
    distance_map,
    label_regions,
    region_properties,
    largest_region,
    axis_ratio,
    graph_diffusion_segments,
]


@pytest.fixture(scope="module")
def tables(spark, tiny_tables, tmp_path_factory):
    sample_rows = [
        tuple(row.values()) for row in read_stored_rows(tiny_tables, "gray_images")
    ]
    return append_rows(
        tmp_path_factory.mktemp("pictures"), "gray_images", picture_rows() + sample_rows
    )


@pytest.fixture(scope="module")
def usable(tables):
    rows = [
        row | {"levels": plain.parse_picture(row)}
        for row in read_stored_rows(tables, "gray_images")
    ]
    return [row for row in rows if row["levels"] is not None]


@pytest.fixture(scope="module")
def by_class(usable):
    images_by_class = defaultdict(list)
    for row in usable:
        images_by_class[row["class_name"]].append(row["levels"])
    del images_by_class[None]
    return images_by_class


@pytest.mark.parametrize("query", VECTOR_REFERENCES, ids=lambda query: query.__name__)
def test_feature_vectors_match_reference(spark, tables, usable, query):
    expected = [
        {
            "image_id": row["image_id"],
            "features": VECTOR_REFERENCES[query](row["levels"]),
        }
        for row in usable
    ]
    assert_same_rows(collect_dicts(query(spark, tables)), expected, rtol=2e-7)


@pytest.mark.parametrize(
    "definition", MEASUREMENT_QUERIES, ids=lambda definition: definition.__name__
)
def test_measurements_match_reference(spark, tables, usable, definition):
    expected = [
        {"image_id": row["image_id"], **measurement}
        for row in usable
        for measurement in definition(row["levels"])
    ]
    actual = collect_dicts(getattr(pictures, definition.__name__)(spark, tables))
    assert_same_rows(
        actual, expected, rtol=2e-7 if definition in SINGLE_PRECISION_QUERIES else 1e-8
    )


@pytest.mark.parametrize(
    "name", [query.__name__ for query in [*VECTOR_REFERENCES, *MEASUREMENT_QUERIES]]
)
def test_per_image_queries_use_single_arrow_udf_and_no_shuffle(spark, tmp_path, name):
    for _ in range(spark.sparkContext.defaultParallelism):
        append_rows(tmp_path, "gray_images", [(1, None, 1, 1, [0])])
    result_df = getattr(pictures, name)(spark, str(tmp_path))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "class_name" not in plan


def test_class_mean_image(spark, tables, by_class):
    expected = [
        {
            "class_name": name,
            "images": len(images),
            "mean_pixels": np.mean(
                [plain.resize(levels) / 255 for levels in images], axis=0
            ),
        }
        for name, images in by_class.items()
    ]
    assert_same_rows(collect_dicts(pictures.class_mean_image(spark, tables)), expected)


def test_class_shape_profile(spark, tables, by_class):
    expected = []
    for name, images in by_class.items():
        ratios = [plain.axis_ratio(levels) for levels in images]
        areas = [plain.main_object(levels)["filled_area"] for levels in images]
        expected.append(
            {
                "class_name": name,
                "images": len(images),
                "mean_ratio": np.mean(ratios),
                "min_ratio": min(ratios),
                "max_ratio": max(ratios),
                "mean_filled_area": np.mean(areas),
                "mean_regions": np.mean(
                    [len(plain.find_regions(levels)) for levels in images]
                ),
            }
        )
    assert_same_rows(
        collect_dicts(pictures.class_shape_profile(spark, tables)), expected
    )


def test_image_size_quantiles(spark, tables, usable, by_class):
    groups = by_class | {"*": [row["levels"] for row in usable]}
    actual = collect_dicts(pictures.image_size_quantiles(spark, tables))
    assert sorted(row["class_name"] for row in actual) == sorted(groups)
    for row in actual:
        shapes = np.array([levels.shape for levels in groups[row["class_name"]]])
        assert (row["images"], row["min_side"], row["max_side"]) == (
            len(shapes),
            shapes.min(),
            shapes.max(),
        )
        for percentile in (50, 90, 99):
            expected = np.percentile(
                shapes.max(axis=1), percentile, method="inverted_cdf"
            )
            assert row[f"p{percentile}_side"] == expected


def test_patches_are_distinct_match_source_image_and_are_deterministic(
    spark, tables, usable, tmp_path
):
    patches = collect_dicts(pictures.features_patches(spark, tables))
    for row in usable:
        image_patches = [
            patch for patch in patches if patch["image_id"] == row["image_id"]
        ]
        expected_count = min(10, max(row["height"] - 7, 0) * max(row["width"] - 7, 0))
        assert sorted(patch["patch_no"] for patch in image_patches) == list(
            range(expected_count)
        )
        assert (
            len({(patch["top_row"], patch["left_col"]) for patch in image_patches})
            == expected_count
        )
        for patch in image_patches:
            crop = row["levels"][patch["top_row"] :, patch["left_col"] :][:8, :8]
            assert crop.shape == (8, 8) and patch["pixels"] == crop.ravel().tolist()
    reversed_rows = [
        tuple(row.values()) for row in read_stored_rows(tables, "gray_images")
    ][::-1]
    rerun_df = pictures.features_patches(
        spark, append_rows(tmp_path, "gray_images", reversed_rows)
    )
    assert_same_rows(collect_dicts(rerun_df), patches)


def test_patch_positions_are_uniformly_distributed(spark, tmp_path):
    append_rows(
        tmp_path, "gray_images", [(i, None, 11, 12, [0] * 132) for i in range(4000)]
    )
    counts_df = (
        pictures.features_patches(spark, str(tmp_path))
        .groupBy("top_row", "left_col")
        .count()
    )
    counts = np.array([row["count"] for row in collect_dicts(counts_df)])
    assert len(counts) == 20 and abs(counts - 2000).max() < 4 * math.sqrt(4000 / 4)
