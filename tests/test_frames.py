"""Tests that tiled frames produce the same results as the full, untiled image."""

from collections import defaultdict

import numpy as np
import pytest

from driftlens.operators.components import connected_components
from driftlens.operators.frames.objects import find_dark_objects
from driftlens.plans import frames
from driftlens.sources.tables import read_table
from tests.support import plain_pictures as plain
from tests.support.pictures import make_spiral
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)

MAX_INT32 = 2**31 - 1


def split_into_tiles(
    frame_id: int, levels: np.ndarray, without=(), origin=0
) -> list[tuple]:
    return [
        (
            frame_id,
            origin + r,
            origin + c,
            levels[64 * r :, 64 * c :][:64, :64].ravel().tolist(),
        )
        for r, c in np.ndindex(levels.shape[0] // 64, levels.shape[1] // 64)
        if (r, c) not in without
    ]


@pytest.fixture(scope="module")
def tables(spark, small_tables, tmp_path_factory):
    rng = np.random.default_rng(5)
    diagonal_cross = 255 - 255 * np.maximum(
        np.eye(128, dtype=int), np.eye(128, dtype=int)[::-1]
    )
    noise_tiles = split_into_tiles(
        3, np.where(rng.random((192, 256)) < 0.4, 30, 220), without=[(1, 1), (0, 3)]
    )
    rows = [
        *split_into_tiles(1, make_spiral(320)),
        *split_into_tiles(2, diagonal_cross, without=[(0, 0), (1, 1)]),
        *noise_tiles,
        *noise_tiles[:3] * 4,
        (3, 1, 1, [0] * 4095),
        (3, 0, 3, [0] * 4095 + [None]),
        *split_into_tiles(4, np.full((64, 128), 9)),
        *split_into_tiles(
            5, diagonal_cross, without=[(0, 1), (1, 0)], origin=MAX_INT32 - 1
        ),
        *split_into_tiles(
            6, np.hstack([np.full((64, 64), 255), rng.integers(0, 256, (64, 64))])
        ),
        (7, 0, 0, None),
        *[tuple(row.values()) for row in read_stored_rows(small_tables, "frame_tiles")],
    ]
    return append_rows(tmp_path_factory.mktemp("frames"), "frame_tiles", rows)


@pytest.fixture(scope="module")
def whole_frames(tables) -> list[tuple]:
    """Return each frame's ID, top-left tile position and gray levels (NaN for missing or invalid tiles)."""
    tiles_by_frame = defaultdict(dict)
    for row in read_stored_rows(tables, "frame_tiles"):
        if (
            levels := plain.parse_picture(row | {"height": 64, "width": 64})
        ) is not None:
            tiles_by_frame[row["frame_id"]][row["tile_row"], row["tile_col"]] = levels
    stitched_frames = []
    for frame_id, tiles in tiles_by_frame.items():
        (top, left), (bottom, right) = np.min(list(tiles), axis=0), np.max(
            list(tiles), axis=0
        )
        nan_tile = np.full((64, 64), np.nan)
        rows, cols = range(top, bottom + 1), range(left, right + 1)
        grid = [[tiles.get((r, c), nan_tile) for c in cols] for r in rows]
        stitched_frames.append((frame_id, (top, left), np.block(grid).astype(float)))
    return stitched_frames


@pytest.fixture(scope="module")
def expected_objects(whole_frames) -> list[dict]:
    objects = []
    for frame_id, origin, levels in whole_frames:
        for pixels in plain.components(
            plain.points(levels <= np.nanmean(levels)), plain.NEIGHBOURS_8
        ):
            rows, cols = (sorted(pixels) + 64 * np.array(origin)).T
            objects.append(
                {
                    "frame_id": frame_id,
                    "first_row": rows[0],
                    "first_col": cols[0],
                    "area": len(pixels),
                    "tiles": len(set(zip(rows // 64, cols // 64))),
                    "max_row": rows.max(),
                    "min_col": cols.min(),
                    "max_col": cols.max(),
                }
            )
    return objects


def expected_tile_rows(whole_frames, column: str, transform) -> list[dict]:
    """Apply ``transform`` to each full frame and split the result into one row per valid tile."""
    return [
        {"frame_id": frame_id, "tile_row": top + r, "tile_col": left + c, column: tile}
        for frame_id, (top, left), levels in whole_frames
        for _, r, c, tile in split_into_tiles(frame_id, transform(levels))
        if not np.isnan(levels[64 * r, 64 * c])
    ]


def test_edges_are_unaffected_by_tile_boundaries(spark, tables, whole_frames):
    expected = expected_tile_rows(
        whole_frames,
        "edges",
        lambda levels: np.nan_to_num(plain.edge_magnitude(levels)),
    )
    assert_same_rows(
        collect_dicts(frames.frame_edges(spark, tables)), expected, rtol=2e-7
    )


def test_edge_features_match_untiled_image(spark, tables, whole_frames):
    expected = []
    for frame_id, (top, left), levels in whole_frames:
        # Tiles billions of pixels from the origin are never sampled by an output pixel.
        features = np.zeros(4096)
        if top < MAX_INT32 - 1:
            edges = np.pad(
                np.nan_to_num(plain.edge_magnitude(levels)),
                [(64 * top, 0), (64 * left, 0)],
            )
            features = plain.resize(edges)
        expected.append({"frame_id": frame_id, "features": features})
    assert_same_rows(
        collect_dicts(frames.frame_features_sobel(spark, tables)), expected, rtol=2e-7
    )


def test_otsu_thresholds_match_untiled_image(spark, tables, whole_frames):
    expected = []
    for frame_id, _, levels in whole_frames:
        valid_levels = levels[~np.isnan(levels)].astype(int)
        threshold = plain.otsu(valid_levels)
        expected.append((frame_id, threshold, (valid_levels > threshold).sum()))
    assert collect_sorted_tuples(frames.frame_otsu_threshold(spark, tables)) == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_rows", [500_000, 256 * 5])
def test_equalization_uses_full_frame_histogram(
    spark, tables, whole_frames, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "driftlens.operators.frames.tiles.BROADCAST_ROWS", broadcast_rows
    )
    expected = expected_tile_rows(
        whole_frames,
        "shares",
        lambda g: plain.cumulative_counts(g) / np.isfinite(g).sum(),
    )
    assert_same_rows(
        collect_dicts(frames.frame_equalize(spark, tables)), expected, rtol=2e-7
    )


def test_objects_are_merged_across_tile_boundaries_and_corners(
    spark, tables, expected_objects
):
    assert_same_rows(
        collect_dicts(frames.frame_regions(spark, tables)), expected_objects
    )


@pytest.mark.parametrize("block", [1, 2])
def test_objects_are_merged_across_blocks(spark, tables, expected_objects, block):
    objects_df = find_dark_objects(read_table(spark, tables, "frame_tiles"), block)
    assert_same_rows(collect_dicts(objects_df), expected_objects)


@pytest.mark.parametrize("edges_per_task", [0, 60, 1000])
def test_connected_components_of_chain_star_and_self_loop(spark, edges_per_task):
    edges = [(i, f"chain{i}", f"chain{i + 1}") for i in range(400)]
    edges += [(i, "star", f"star{i}") for i in range(200)] + [(0, "loop", "loop")]
    edges_df = spark.createDataFrame(edges, "place int, first string, second string")
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(
        connected_components(edges_df, ["place"], edges_per_task)
    ):
        members[component].append(node[:4])
    assert sorted(members.values()) == [["chai"] * 401, ["loop"], ["star"] * 201]
