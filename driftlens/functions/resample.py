"""Image resizing with bilinear interpolation."""

from functools import lru_cache

import numpy as np

from driftlens.constants import IMAGE_SIZE
from driftlens.functions.steps import GRAYSCALE_SCHEMA, FLOAT_IMAGE_SCHEMA, image_udf


@image_udf(FLOAT_IMAGE_SCHEMA)
def resize(pixels: np.ndarray, side: int = IMAGE_SIZE) -> np.ndarray:
    """Resize to a square using bilinear interpolation, with zero padding and no anti-aliasing.

    If ``side`` is a power of two the weights are binary fractions, so integer intensities resize
    without rounding error and later comparisons with the mean are exact.
    """
    return _resize_bilinear(pixels, side, side)


@image_udf(FLOAT_IMAGE_SCHEMA)
def shrink(pixels: np.ndarray, factor: float) -> np.ndarray:
    """Downsample by ``factor`` using bilinear interpolation, keeping each dimension at least 1."""
    height, width = (max(1, int(dim / factor + 0.5)) for dim in pixels.shape)
    return _resize_bilinear(pixels, height, width)


@image_udf(GRAYSCALE_SCHEMA)
def whole_levels(pixels: np.ndarray) -> np.ndarray:
    """Round pixel values to the nearest integer, rounding halves up."""
    return np.floor(pixels + 0.5)


def _resize_bilinear(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    indices, weights = _interpolation_taps(pixels.shape[0], height)
    upper, lower = pixels.take(indices, axis=0) * weights[:, :, None]
    indices, weights = _interpolation_taps(pixels.shape[1], width)
    weighted = (upper + lower).take(indices, axis=1) * weights
    return weighted[:, 0] + weighted[:, 1]


@lru_cache(maxsize=4096)
def _interpolation_taps(length: int, new_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return source indices and weights along one axis, each of shape ``(2, new_length)``."""
    positions = (np.arange(new_length) + 0.5) * length / new_length - 0.5
    indices = np.floor(positions).astype(np.intp) + [[0], [1]]
    in_bounds = (indices >= 0) & (indices < length)
    return indices.clip(0, length - 1), (1 - np.abs(positions - indices)) * in_bounds
