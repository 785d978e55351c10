"""Dilation, opening and distance transforms for masks. Every non-zero pixel is foreground."""

from collections.abc import Sequence

import numpy as np

from driftlens.functions.grid import pad_image, local_maxima_mask, shifted_view
from driftlens.functions.steps import MASK_SCHEMA, image_udf, image_stack_udf


@image_udf(MASK_SCHEMA)
def dilate(mask: np.ndarray, size: int = 4) -> np.ndarray:
    """Dilate the foreground with a square footprint to bridge small gaps."""
    return dilate_mask(mask, size)


@image_udf("struct<mask_pixels:bigint, mask:array<int>>")
def counted_mask(mask: np.ndarray) -> tuple:
    """Return the foreground pixel count and the mask."""
    return np.count_nonzero(mask), mask


@image_udf("bigint")
def mask_area(mask: np.ndarray) -> int:
    """Count the foreground pixels."""
    return np.count_nonzero(mask)


@image_udf(MASK_SCHEMA)
def open_with_disc(mask: np.ndarray, radius: int) -> np.ndarray:
    """Apply a morphological opening with a disc footprint."""
    return _opening_from_distances(
        _squared_distance_to_background(mask, radius), radius
    )


@image_stack_udf("array<bigint>")
def opened_areas(masks: np.ndarray, radii: Sequence[int] | None = None) -> np.ndarray:
    """Return the area after opening per radius (default: 1, 3, ... below half the longer side)."""
    if radii is None:
        radii = range(1, max(masks.shape[1:]) // 2, 2)
    sq_distances = _squared_distance_to_background(masks, max(radii, default=0))
    max_sq_distance = sq_distances.max()
    areas = np.zeros((len(masks), len(radii)), np.int64)
    for i, radius in enumerate(radii):
        if radius**2 < max_sq_distance:
            opened_masks = _opening_from_distances(
                _crop_to_disc_bounds(sq_distances, radius), radius
            )
            areas[:, i] = [np.count_nonzero(mask) for mask in opened_masks]
    return areas


@image_udf(
    "struct<squared_distances:array<int>, max_distance:double, ridge_pixels:bigint>"
)
def distance_summary(mask: np.ndarray) -> tuple | None:
    """Summarize the Euclidean distance transform and its local maxima; null without background."""
    if mask.all():
        return None
    sq_distances = squared_distances(mask == 0)
    return (
        sq_distances,
        np.sqrt(float(sq_distances.max())),
        np.count_nonzero(local_maxima_mask(sq_distances)),
    )


def dilate_mask(mask: np.ndarray, size: int) -> np.ndarray:
    """Dilate with a square footprint. Even-sized windows extend one pixel further up and left."""
    padded = pad_image(mask != 0, size // 2)
    height, width = mask.shape
    vertical = np.any([padded[i : i + height] for i in range(size)], axis=0)
    return np.any([vertical[:, i : i + width] for i in range(size)], axis=0)


def squared_distances(
    targets: np.ndarray, max_distance: int | None = None
) -> np.ndarray:
    """Compute the squared Euclidean distance from each pixel to the nearest target.

    Beyond ``max_distance``, results are inexact and only guaranteed to exceed its square. The
    nearest target in each row is found first, then rows at increasing offsets are checked.
    """
    height, width = targets.shape[-2:]
    cap = height + width if max_distance is None else max_distance + 1
    # For speed, use the narrowest signed integer type that holds every sum below.
    columns = np.arange(width, dtype=np.min_scalar_type(-2 * cap**2 - width))
    left = columns - np.maximum.accumulate(np.where(targets, columns, -cap), axis=-1)
    right = columns - np.maximum.accumulate(
        np.where(targets[..., ::-1], columns, -cap), axis=-1
    )
    row_sq_distances = np.minimum(np.minimum(left, right[..., ::-1]), cap) ** 2
    sq_distances = row_sq_distances.copy()
    for dy in range(1, min(height, cap)):
        if dy % 4 == 0 and dy * dy >= sq_distances.max():
            break
        candidates = row_sq_distances + dy * dy
        np.minimum(
            sq_distances[..., dy:, :],
            candidates[..., :-dy, :],
            out=sq_distances[..., dy:, :],
        )
        np.minimum(
            sq_distances[..., :-dy, :],
            candidates[..., dy:, :],
            out=sq_distances[..., :-dy, :],
        )
    return sq_distances


def _squared_distance_to_background(mask: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute the squared distance to the background, which includes all out-of-bounds pixels."""
    return shifted_view(
        squared_distances(pad_image(mask == 0, fill=True), max_distance), 0, 0
    )


def _crop_to_disc_bounds(sq_distances: np.ndarray, radius: int) -> np.ndarray:
    """Crop a stack to the bounding box of all discs of this radius that fit in any foreground."""
    centres = (sq_distances > radius**2).any(axis=0)
    top, bottom = np.flatnonzero(centres.any(axis=1))[[0, -1]]
    left, right = np.flatnonzero(centres.any(axis=0))[[0, -1]]
    return sq_distances[
        :, top - radius : bottom + radius + 1, left - radius : right + radius + 1
    ]


def _opening_from_distances(sq_distances: np.ndarray, radius: int) -> np.ndarray:
    """Compute a disc opening from squared background distances: erode, then dilate."""
    return squared_distances(sq_distances > radius**2, radius) <= radius**2
