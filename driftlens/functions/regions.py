"""Connected-component labelling and region properties for binary masks."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    hypot,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
)

from driftlens.functions.grid import pad_image
from driftlens.functions.morphology import dilate_mask
from driftlens.functions.steps import GRAYSCALE_SCHEMA, image_udf
from driftlens.functions.thresholds import foreground


class MaskRuns(NamedTuple):
    """Run-length encoding of a mask in row-major order; ``end`` is exclusive.

    Components are labelled from 0, ordered by their first pixel.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    component: np.ndarray


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node ID in their connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def find_connected_runs(mask: np.ndarray, diagonal: bool = True) -> MaskRuns:
    """Run-length encode and label a mask, with 8-connectivity if ``diagonal`` and 4 otherwise."""
    stride = mask.shape[1] + 2
    flat = pad_image(mask != 0).ravel()
    transitions = np.flatnonzero(flat[1:] != flat[:-1]) - stride
    starts, ends = transitions[::2], transitions[1::2]
    # A run's neighbours in the previous row form a contiguous index range.
    first_adjacent = np.searchsorted(ends, starts - stride - diagonal, "right")
    counts = np.searchsorted(starts, ends - stride + diagonal) - first_adjacent
    lower = np.repeat(np.arange(len(starts)), counts)
    upper = np.arange(len(lower)) + np.repeat(
        first_adjacent - counts.cumsum() + counts, counts
    )
    root = label_components(len(starts), upper, lower)
    labels = np.cumsum(root == np.arange(len(root))) - 1
    return MaskRuns(starts // stride, starts % stride, ends % stride, labels[root])


@image_udf("int")
def count_components(mask: np.ndarray, diagonal: bool) -> int:
    """Count connected components, with 8-connectivity if ``diagonal`` and 4 otherwise."""
    return find_connected_runs(mask, diagonal).component.max(initial=-1) + 1


@image_udf(GRAYSCALE_SCHEMA)
def region_map(mask: np.ndarray, bridge: int = 4) -> np.ndarray:
    """Return a label image with regions numbered from 1 and background 0.

    A region is the foreground within one connected component of the dilated mask, so nearby
    fragments share a label.
    """
    dilated = dilate_mask(mask, bridge)
    runs = find_connected_runs(dilated)
    labels = np.zeros(mask.shape, np.int32)
    labels[dilated] = np.repeat(runs.component + 1, runs.end - runs.start)
    return labels * (mask != 0)


@image_udf(
    "array<struct<region_no:int, area:bigint, filled_area:bigint, min_row:int, min_col:int, "
    "max_row:int, max_col:int, row_variance:double, col_variance:double, covariance:double, "
    "determinant:double>>"
)
def measure_regions(numbers: np.ndarray) -> tuple:
    """Compute area, filled area, bounding box and coordinate covariance per ``region_map`` label."""
    rows, cols = np.nonzero(numbers)
    pixel_labels = numbers[rows, cols]
    order = np.argsort(pixel_labels, kind="stable")
    rows, cols = rows[order], cols[order]
    labels, starts, areas = np.unique(
        pixel_labels[order], return_index=True, return_counts=True
    )
    bounds = [
        ufunc.reduceat(coords, starts)
        for ufunc in (np.minimum, np.maximum)
        for coords in (rows, cols)
    ]
    # A region needs at least eight pixels to enclose a hole.
    hole_areas = [
        (
            _count_hole_pixels(numbers[top : bottom + 1, left : right + 1] == label)
            if area > 7
            else 0
        )
        for label, area, top, left, bottom, right in zip(labels, areas, *bounds)
    ]
    # Python integers keep the moments exact, so collinear pixels get a determinant of exactly 0.
    n = areas.astype(object)
    r, c, rr, cc, rc = (
        np.add.reduceat(term, starts).astype(object)
        for term in (rows, cols, rows * rows, cols * cols, rows * cols)
    )
    rr = n * rr - r * r
    cc = n * cc - c * c
    rc = n * rc - r * c
    moments = rr / n**2, cc / n**2, rc / n**2, (rr * cc - rc * rc) / n**4
    return labels, areas, areas + hole_areas, *bounds, *moments


def measure_dark_regions(image: Column) -> Column:
    """Compute region properties for the pixels at or below the image's mean intensity."""
    return measure_regions(region_map(foreground(image)))


def largest(regions: Column) -> Column:
    """Return the region with the largest filled area, breaking ties by lowest region number."""
    ranked = transform(
        regions,
        lambda region: struct(
            region["filled_area"].alias("size"),
            (-region["region_no"]).alias("seniority"),
            region.alias("region"),
        ),
    )
    return array_max(ranked)["region"]


def axis_lengths(region: Column) -> tuple[Column, Column]:
    """Return the major and minor axis lengths of the ellipse with the region's second moments."""
    row_var = region["row_variance"]
    col_var = region["col_variance"]
    max_eigenvalue = (row_var + col_var) / 2 + hypot(
        (row_var - col_var) / 2, region["covariance"]
    )
    # Divide the determinant rather than subtract the root, to avoid catastrophic cancellation.
    min_eigenvalue = least(
        try_divide(region["determinant"], max_eigenvalue), max_eigenvalue
    )
    return 4 * sqrt(max_eigenvalue), 4 * sqrt(min_eigenvalue)


def elongation_ratio(region: Column) -> Column:
    """Return the minor/major axis ratio: 1 for a disc, 0 for a line, single pixel or null."""
    major, minor = axis_lengths(region)
    return coalesce(try_divide(minor, major), lit(0.0))


def _count_hole_pixels(region_mask: np.ndarray) -> int:
    """Count the background pixels that are not 8-connected to the outside of the bounding box."""
    runs = find_connected_runs(pad_image(~region_mask, fill=True))
    return (runs.end - runs.start)[runs.component > 0].sum()
