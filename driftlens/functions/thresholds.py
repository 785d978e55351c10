"""Grey-level statistics and thresholding to separate foreground from background."""

from fractions import Fraction

import numpy as np

from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.filters import gaussian_blur
from driftlens.functions.steps import GRAYSCALE_SCHEMA, MASK_SCHEMA, image_udf


@image_udf(
    "struct<mean_level:double, std_level:double, below_mean:bigint, at_mean:bigint, "
    "above_mean:bigint>"
)
def level_summary(levels: np.ndarray) -> tuple:
    """Return the mean, population standard deviation and pixel counts below/at/above the mean."""
    mean = levels.sum(dtype=np.int64) / levels.size
    deviations = levels.ravel() - mean
    below = np.count_nonzero(deviations < 0)
    above = np.count_nonzero(deviations > 0)
    return (
        mean,
        np.sqrt(deviations @ deviations / levels.size),
        below,
        levels.size - below - above,
        above,
    )


@image_udf("array<int>")
def histogram(levels: np.ndarray) -> np.ndarray:
    """Count the pixels at each of the 256 grey levels."""
    return np.bincount(levels.ravel(), minlength=MAX_PIXEL_VALUE + 1)


@image_udf(MASK_SCHEMA)
def above_mean(pixels: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels strictly above the image mean."""
    return pixels > pixels.mean()


@image_udf(MASK_SCHEMA)
def below_mean(pixels: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels strictly below the image mean."""
    return pixels < pixels.mean()


@image_udf(MASK_SCHEMA)
def foreground(pixels: np.ndarray) -> np.ndarray:
    """Return the dark foreground mask: pixels at or below the image mean. It is never empty."""
    return pixels <= pixels.mean()


@image_udf(GRAYSCALE_SCHEMA)
def equalize(levels: np.ndarray) -> np.ndarray:
    """Equalise the histogram by mapping each pixel to the cumulative count of its grey level.

    Counts stay integers so that comparisons are exact; divide by the image area to normalise.
    """
    return np.bincount(levels.ravel()).cumsum().take(levels)


@image_udf("struct<threshold:int, bright_pixels:bigint>")
def otsu_split(levels: np.ndarray) -> tuple:
    """Return the Otsu threshold (Otsu, 1979) and the number of pixels above it."""
    threshold = _otsu_threshold(levels)
    return threshold, np.count_nonzero(levels > threshold)


@image_udf(MASK_SCHEMA)
def above_otsu(levels: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels strictly above the threshold from ``otsu_split``."""
    return levels > _otsu_threshold(levels)


@image_udf(MASK_SCHEMA)
def above_local_mean(
    pixels: np.ndarray, block_size: int, offset: float = 5
) -> np.ndarray:
    """Threshold at the Gaussian-weighted local mean minus ``offset``, with mirrored borders."""
    return pixels > gaussian_blur(pixels, sigma=(block_size - 1) / 6) - offset


def _otsu_threshold(levels: np.ndarray) -> int:
    hist = np.bincount(levels.ravel())
    unique_levels = np.flatnonzero(hist)
    if len(unique_levels) == 1:
        return unique_levels[0]
    counts = hist[unique_levels].cumsum()
    sums = (hist[unique_levels] * unique_levels).cumsum()
    mean_diffs = sums[-1] * counts[:-1] - sums[:-1] * counts[-1]
    size_products = counts[:-1] * (counts[-1] - counts[:-1])
    scores = mean_diffs.astype(np.float64) ** 2 / size_products
    # Shortlist with floats, then compare exact fractions so ties go to the lowest threshold.
    candidates = np.flatnonzero(scores >= scores.max() * (1 - 1e-12))
    return unique_levels[
        max(
            candidates,
            key=lambda i: Fraction(int(mean_diffs[i]) ** 2, int(size_products[i])),
        )
    ]
