"""Texture descriptors: histograms of oriented gradients (HOG) and grey-level co-occurrence."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, sqrt, when

from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.steps import image_udf, image_stack_udf

# Directions 0 to 3 as (row, column) offsets.
DIRECTIONS = ((0, 1), (1, 1), (1, 0), (1, -1))
# HOG defaults: the number of orientation bins and the cell size in pixels.
ORIENTATIONS, CELL = 11, 4

_EPSILON = 1e-12


@image_stack_udf("array<float>", pixels=1 << 14)
def oriented_gradients(
    pictures: np.ndarray,
    divisor: float = 1,
    orientations: int = ORIENTATIONS,
    cell: int = CELL,
) -> np.ndarray:
    """Compute unsigned HOG features (Dalal and Triggs, 2005), normalised per cell.

    Gradients are computed on ``sqrt(pictures / divisor)``. The output is ordered by cell row,
    cell column and orientation; pixels beyond the last complete cell are ignored.
    """
    sqrt_images = np.sqrt(pictures / divisor)
    grad_x, grad_y = np.zeros_like(sqrt_images), np.zeros_like(sqrt_images)
    grad_x[:, :, 1:-1] = sqrt_images[:, :, 2:] - sqrt_images[:, :, :-2]
    grad_y[:, 1:-1] = sqrt_images[:, 2:] - sqrt_images[:, :-2]
    grid_shape = (
        len(sqrt_images),
        sqrt_images.shape[1] // cell,
        sqrt_images.shape[2] // cell,
    )
    grad_x, grad_y = (
        grad[:, : grid_shape[1] * cell, : grid_shape[2] * cell]
        for grad in (grad_x, grad_y)
    )
    scaled_angles = np.arctan2(grad_y, grad_x) / np.pi
    bins = ((scaled_angles - np.floor(scaled_angles)) * orientations).astype(np.intp)
    cell_ids = (
        np.arange(np.prod(grid_shape))
        .reshape(grid_shape)
        .repeat(cell, axis=2)
        .repeat(cell, axis=1)
    )
    flat_bins = cell_ids * orientations + np.minimum(bins, orientations - 1)
    magnitudes = np.sqrt(grad_x * grad_x + grad_y * grad_y)
    hist = np.bincount(
        flat_bins.ravel(), magnitudes.ravel(), np.prod(grid_shape) * orientations
    )
    hist = hist.reshape(*grid_shape, orientations)
    return hist / np.sqrt(np.einsum("...i,...i", hist, hist) + 1e-10)[..., None]


@image_udf("array<struct<direction:int, band_a:int, band_b:int, pairs:bigint>>")
def cooccurrences(levels: np.ndarray, band_width: int = 32) -> tuple:
    """Return the non-zero entries of each direction's symmetric GLCM over binned grey levels."""
    bands = levels // band_width
    num_bands = MAX_PIXEL_VALUE // band_width + 1
    glcm = np.stack(
        [
            np.bincount(a * num_bands + b, minlength=num_bands * num_bands)
            for a, b in _neighbour_pairs(bands)
        ]
    ).reshape(-1, num_bands, num_bands)
    glcm = glcm + glcm.transpose(0, 2, 1)
    return *np.nonzero(glcm), glcm[glcm > 0]


@image_udf(
    "array<struct<pairs:bigint, energy:double, entropy:double, level_entropy:double, "
    "homogeneity:double, sum_mean:double, sum_variance:double, sum_entropy:double, "
    "difference_mean:double, difference_variance:double, difference_entropy:double>>"
)
def pair_distributions(levels: np.ndarray) -> tuple:
    """Compute the per-direction co-occurrence statistics used by ``haralick_features``."""
    return tuple(zip(*[_cooccurrence_stats(a, b) for a, b in _neighbour_pairs(levels)]))


def haralick_features(stats: Column) -> list[Column]:
    """Compute the 13 features of Haralick et al. (1973) from one ``pair_distributions`` element."""
    contrast = stats["difference_variance"] + stats["difference_mean"] ** 2
    # Both levels of a pair have the same marginal distribution, so Var(i+j) + E[(i-j)^2] = 4 Var(i).
    scaled_variance = stats["sum_variance"] + contrast
    has_variance = scaled_variance > 0
    mutual_info = _snap_to_zero(2 * stats["level_entropy"] - stats["entropy"])
    features = {
        "energy": stats["energy"],
        "contrast": contrast,
        "correlation": when(
            has_variance, (stats["sum_variance"] - contrast) / scaled_variance
        ).otherwise(1.0),
        "level_variance": scaled_variance / 4,
        "homogeneity": stats["homogeneity"],
        "sum_mean": stats["sum_mean"],
        "sum_variance": stats["sum_variance"],
        "sum_entropy": stats["sum_entropy"],
        "entropy": stats["entropy"],
        "difference_variance": stats["difference_variance"],
        "difference_entropy": stats["difference_entropy"],
        "information_1": when(
            has_variance, -mutual_info / stats["level_entropy"]
        ).otherwise(0.0),
        "information_2": sqrt(-expm1(-2 * mutual_info)),
    }
    has_pairs = stats["pairs"] > 0
    return [
        when(has_pairs, _snap_to_zero(value)).alias(name)
        for name, value in features.items()
    ]


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def _neighbour_pairs(levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened grey levels of all in-bounds (pixel, neighbour) pairs per direction."""
    height, width = levels.shape
    for dy, dx in DIRECTIONS:
        start, end = max(-dx, 0), width - max(dx, 0)
        reference = levels[: height - dy, start:end]
        neighbour = levels[dy:, start + dx : end + dx]
        yield reference.ravel(), neighbour.ravel()


def _cooccurrence_stats(reference: np.ndarray, neighbour: np.ndarray) -> tuple:
    num_pairs = len(reference)
    if num_pairs == 0:
        return (0,) * 11
    sums = reference + neighbour
    diffs = np.abs(reference - neighbour)
    # Sum and absolute difference identify an unordered pair. A pair of unequal levels is split
    # between two symmetric GLCM cells.
    pair_keys, counts = np.unique(diffs << 9 | sums, return_counts=True)
    pair_probs = counts / num_pairs
    cell_probs = np.where(pair_keys >> 9, pair_probs / 2, pair_probs)
    level_probs = np.bincount(np.concatenate([reference, neighbour])) / (2 * num_pairs)
    diff_probs = np.bincount(diffs) / num_pairs
    return (
        num_pairs,
        pair_probs @ cell_probs,
        -pair_probs @ np.log2(cell_probs),
        _entropy(level_probs),
        (diff_probs / (1 + np.arange(len(diff_probs)) ** 2)).sum(),
        *_mean_variance_entropy(np.bincount(sums) / num_pairs),
        *_mean_variance_entropy(diff_probs),
    )


def _mean_variance_entropy(probs: np.ndarray) -> tuple[float, float, float]:
    values = np.arange(len(probs), dtype=np.float64)
    mean = probs @ values
    return mean, probs @ (values - mean) ** 2, _entropy(probs)


def _entropy(probs: np.ndarray) -> float:
    probs = probs[probs > 0]
    return -probs @ np.log2(probs)
