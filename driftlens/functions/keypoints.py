"""Corner and oriented keypoint detection."""

import math
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.filters import blur
from driftlens.functions.grid import (
    disc_footprint,
    reduce_window_inplace,
    local_maxima_mask,
    sobel_gradients,
)
from driftlens.functions.resample import shrink
from driftlens.functions.steps import Step, fuse_steps, image_udf, combine_as_struct
from driftlens.functions.vectors import pad_vector

# The Harris response is det - trace**2 / 100. The FAST test requires an arc of four pixels that
# are all brighter or all darker than the centre by more than 0.00001 of the intensity range.
_INVERSE_SENSITIVITY = 100
_ARC_LENGTH = 4
_ARC_CONTRAST = 0.00001 * MAX_PIXEL_VALUE

_ARC_RADIUS = 3
_ORIENTATION_RADIUS = 7
# Blur assumed for the original image and targeted at each pyramid level, in that level's pixels.
_BLUR_SIGMA = 0.6


@image_udf("struct<corners:int, strongest:array<struct<row:int, col:int>>>")
def corners(levels: np.ndarray, count: int) -> tuple:
    """Return the number of corners (Harris and Stephens, 1988) and the ``count`` strongest."""
    rows, cols, _ = _detect_corners(levels.astype(np.int64))
    return len(rows), (rows[:count], cols[:count])


@image_udf("array<struct<strength:double, down:double, across:double, angle:double>>")
def oriented_keypoints(pixels: np.ndarray, count: int) -> tuple:
    """Return the strongest corners that also pass the FAST test (Rosten and Drummond, 2006).

    ``down`` and ``across`` are the pixel centre's coordinates, normalized by height and width.
    ``angle`` is the direction, in radians, to the local intensity centroid (Rublee et al., 2011).
    """
    rows, cols, strengths = _detect_corners(pixels)
    height, width = pixels.shape
    # Edge padding puts every point's neighbourhood at fixed offsets from its flat index.
    padded = pixels.take(_edge_padded_indices(height), axis=0).take(
        _edge_padded_indices(width), axis=1
    )
    stride = padded.shape[1]
    flat_indices = (rows * stride + cols + _ORIENTATION_RADIUS * (stride + 1))[:, None]
    circle_offsets, patch_offsets = _flat_offsets(stride)
    contrast = padded.take(flat_indices + circle_offsets) - padded.take(flat_indices)
    bitmasks = np.packbits([contrast > _ARC_CONTRAST, contrast < -_ARC_CONTRAST]).view(
        ">u2"
    )
    has_bright_arc, has_dark_arc = _build_arc_lookup().take(bitmasks).reshape(2, -1)
    selected = (has_bright_arc | has_dark_arc).nonzero()[0][:count]
    patches, (dy, dx) = (
        padded.take(flat_indices[selected] + patch_offsets),
        _orientation_patch_offsets(),
    )
    angles = np.arctan2(patches @ dy, patches @ dx)
    return (
        strengths[selected],
        (rows[selected] + 0.5) / height,
        (cols[selected] + 0.5) / width,
        angles,
    )


def multiscale_keypoints(
    image: Column, count: int, num_scales: int = 8, scale_factor: float = 1.2
) -> Column:
    """Return the ``count`` strongest oriented keypoints across an image pyramid.

    Each keypoint is a struct whose ``row`` and ``col`` are in the original image's coordinates.
    """

    def detect_at_scale(original: Step, scale: float) -> Step:
        downscaled = shrink(
            blur(original, _BLUR_SIGMA * math.sqrt(scale**2 - 1)), scale
        )
        return oriented_keypoints(downscaled, count)

    def detect_in_pyramid(original: Step) -> Step:
        return combine_as_struct(
            {
                f"level_{n}": detect_at_scale(original, scale_factor**n)
                for n in range(num_scales)
            }
        )

    levels = fuse_steps(image, detect_in_pyramid)

    def rescale_keypoints(level: int) -> Column:
        scale = scale_factor**level
        return transform(
            levels[f"level_{level}"],
            lambda point: struct(
                (-point["strength"]).alias("weakness"),
                lit(scale).alias("scale"),
                (point["down"] * image["height"] - 0.5).alias("row"),
                (point["across"] * image["width"] - 0.5).alias("col"),
                point["angle"].alias("angle"),
            ),
        )

    return F.slice(
        sort_array(concat(*map(rescale_keypoints, range(num_scales)))), 1, count
    )


def flatten_coordinates(points: Column, count: int, element_type: str) -> Column:
    """Flatten points into alternating rows and columns, padded with -1 to ``count`` points."""
    coordinates = flatten(
        transform(points, lambda point: array(point["row"], point["col"]))
    )
    return pad_vector(coordinates, 2 * count, filler=-1, kind=element_type)


def _detect_corners(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return corner rows, columns and responses, strongest first. Exact for integer input."""
    height, width = pixels.shape
    grad_x, grad_y = sobel_gradients(pixels)
    # The products are 0 on the border, so windows that wrap around a row end are unaffected.
    products = np.zeros((3, height + 4, width), grad_x.dtype)
    for product, factors in zip(
        products, [(grad_x, grad_x), (grad_y, grad_y), (grad_x, grad_y)]
    ):
        product[3:-3, 1:-1] = np.multiply(*factors)
    sxx, syy, sxy = reduce_window_inplace(np.add, products)[:, 2:-2]
    response = _INVERSE_SENSITIVITY * (sxx * syy - sxy * sxy) - (sxx + syy) ** 2
    [flat_indices] = local_maxima_mask(response).ravel().nonzero()
    flat_indices = flat_indices[(-response.take(flat_indices)).argsort(kind="stable")]
    return *np.divmod(flat_indices, width), response.take(flat_indices)


@lru_cache(maxsize=1024)
def _edge_padded_indices(length: int) -> np.ndarray:
    """Return the indices of an axis edge-padded by the orientation patch radius."""
    return np.pad(np.arange(length), _ORIENTATION_RADIUS, "edge")


@lru_cache(maxsize=1024)
def _flat_offsets(stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return flat offsets of the 16-pixel FAST circle and orientation patch for a row stride."""
    angles = np.arange(16) * np.pi / 8
    circle = [
        np.rint(_ARC_RADIUS * trig_fn(angles)).astype(int)
        for trig_fn in (np.sin, np.cos)
    ]
    return tuple(dy * stride + dx for dy, dx in (circle, _orientation_patch_offsets()))


@cache
def _build_arc_lookup() -> np.ndarray:
    """Build a lookup table of the circular 16-bit masks with ``_ARC_LENGTH`` adjacent bits set."""
    repeated_bits = np.arange(1 << 16) * ((1 << 16) + 1)
    return (
        np.bitwise_and.reduce([repeated_bits >> shift for shift in range(_ARC_LENGTH)])
        != 0
    )


@cache
def _orientation_patch_offsets() -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column offsets of the patch used to compute keypoint orientation."""
    return tuple(
        indices - _ORIENTATION_RADIUS
        for indices in np.nonzero(disc_footprint(_ORIENTATION_RADIUS))
    )
