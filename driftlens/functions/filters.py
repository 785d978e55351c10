"""Neighbourhood filters for edge detection, smoothing and local entropy."""

import math
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from driftlens.constants import MAX_PIXEL_VALUE
from driftlens.functions.grid import disc_footprint, pad_image, sobel_gradients
from driftlens.functions.steps import FLOAT_IMAGE_SCHEMA, image_udf, image_stack_udf


def inner_sobel_magnitude(pixels: np.ndarray) -> np.ndarray:
    """Sobel edge strength from 0 to 1 for the pixels that have all eight neighbours."""
    grad_x, grad_y = sobel_gradients(pixels)
    return np.sqrt((grad_x * grad_x + grad_y * grad_y) / 2) / (4 * MAX_PIXEL_VALUE)


@image_udf(FLOAT_IMAGE_SCHEMA)
def edge_strength(pixels: np.ndarray) -> np.ndarray:
    """Sobel edge strength from 0 to 1; the border rows and columns get 0."""
    edges = np.zeros(pixels.shape)
    edges[1:-1, 1:-1] = inner_sobel_magnitude(pixels)
    return edges


@image_udf(FLOAT_IMAGE_SCHEMA)
def gradient_magnitude(pixels: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Sobel magnitude, using zero padding."""
    grad_x, grad_y = sobel_gradients(pad_image(pixels))
    return np.sqrt(grad_x * grad_x + grad_y * grad_y)


def gaussian_blur(pixels: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a separable Gaussian filter with symmetric padding."""
    blurred = pixels.astype(np.float64)
    # Each pass convolves the columns and transposes, so two passes cover both axes.
    for length in pixels.shape:
        indices, weights = _mirrored_gaussian_kernel(length, sigma)
        padded = blurred.take(indices, axis=0)
        # Build the view by hand: sliding_window_view's checks dominate the runtime on small images.
        shape = (*blurred.shape, len(weights))
        strides = (*padded.strides, padded.strides[0])
        blurred = (np.ndarray(shape, np.float64, padded, 0, strides) @ weights).T
    return blurred


@image_udf(FLOAT_IMAGE_SCHEMA)
def blur(pixels: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing to prevent aliasing when downsampling."""
    return gaussian_blur(pixels, sigma) if sigma else pixels


@image_udf(FLOAT_IMAGE_SCHEMA)
def denoise(
    levels: np.ndarray, reach: int = 2, spatial_sigma: float = 1.0
) -> np.ndarray:
    """Apply a bilateral filter, weighting neighbours by distance and intensity similarity.

    The range sigma is the image's standard deviation, and the image is zero-padded. Results below
    1e-9 are set to 0.
    """
    variance = levels.var()
    if variance == 0:
        return levels
    range_kernel = np.exp(-np.arange(MAX_PIXEL_VALUE + 1.0) ** 2 / (2 * variance))
    padded = pad_image(levels.astype(np.intp), reach)
    flat = padded.ravel()
    weight_sum = np.ones(flat.size)
    weighted_diff_sum = np.zeros(flat.size)
    # Weights are symmetric, so visit half of the window's offsets and update both pixels of a pair.
    for dy in range(reach + 1):
        for dx in range(-reach if dy else 1, reach + 1):
            offset = dy * padded.shape[1] + dx
            spatial_weight = np.exp(-(dy**2 + dx**2) / (2 * spatial_sigma**2))
            difference = flat[offset:] - flat[:-offset]
            weight = (spatial_weight * range_kernel).take(np.abs(difference))
            weight_sum[:-offset] += weight
            weight_sum[offset:] += weight
            weight *= difference
            weighted_diff_sum[:-offset] += weight
            weighted_diff_sum[offset:] -= weight
    smoothed = (flat + weighted_diff_sum / weight_sum).reshape(padded.shape)[
        reach:-reach, reach:-reach
    ]
    return np.where(smoothed < 1e-9, 0, smoothed)


@image_stack_udf(FLOAT_IMAGE_SCHEMA, pixels=1 << 17)
def local_entropy(levels: np.ndarray, radius: int = 5) -> np.ndarray:
    """Compute the intensity entropy, in bits, of a disc around each pixel, clipped to the image."""
    footprint = disc_footprint(radius)
    counts = np.arange(footprint.sum() + 1)
    n_log_n = counts * np.log2(np.maximum(counts, 1))
    # Fixed-point running sums accumulate no rounding error, so a uniform region gives exactly 0.
    resolution = 2.0 ** (math.frexp(n_log_n[-1])[1] - 62)
    n_log_n = np.rint(n_log_n / resolution).astype(np.int64)
    valid_rows, valid_cols = (
        sliding_window_view(np.pad(np.ones(side, int), radius), len(footprint))
        for side in levels.shape[1:]
    )
    valid_counts = valid_rows @ footprint @ valid_cols.T
    return (
        (n_log_n[valid_counts] - _sliding_histogram_sums(levels, footprint, n_log_n))
        * resolution
        / valid_counts
    )


def _sliding_histogram_sums(
    levels: np.ndarray, footprint: np.ndarray, lookup: np.ndarray
) -> np.ndarray:
    """For each pixel in a stack, sum ``lookup[n]`` over the bin counts n of its local histogram.

    Each column of each image maintains one histogram as the disc slides down it, so a step only
    processes the pixels that leave at the top edge and those that enter at the bottom edge.
    """
    num_images, height, width = levels.shape
    radius = len(footprint) // 2
    half_heights = (footprint.sum(axis=0) // 2).tolist()
    # Histograms are indexed by column, then image, and include padding columns on both sides.
    num_cols = width * num_images
    num_histograms = (width + 2 * radius) * num_images
    rows = levels.astype(np.int16).transpose(1, 2, 0).reshape(height, num_cols)
    bin_indices = (rows - np.intp(rows.min())) * num_histograms + np.arange(num_cols)
    counts = np.zeros(
        bin_indices.max() + num_histograms, np.min_scalar_type(len(lookup))
    )
    deltas = np.diff(lookup)
    running_sums = np.zeros(num_histograms, lookup.dtype)
    sums = np.empty((height, num_cols), lookup.dtype)
    for row in range(-radius, height):
        for shift, half_height in enumerate(half_heights):
            counts_view = counts[shift * num_images :]
            sums_view = running_sums[shift * num_images :][:num_cols]
            if row - half_height > 0:
                leaving = bin_indices[row - half_height - 1]
                counts_view[leaving] = new_counts = counts_view.take(leaving) - 1
                sums_view -= deltas.take(new_counts)
            if 0 <= row + half_height < height:
                entering = bin_indices[row + half_height]
                old_counts = counts_view.take(entering)
                counts_view[entering] = old_counts + 1
                sums_view += deltas.take(old_counts)
        if row >= 0:
            sums[row] = running_sums[radius * num_images :][:num_cols]
    return np.ascontiguousarray(
        sums.reshape(height, width, num_images).transpose(2, 0, 1)
    )


@lru_cache(maxsize=1024)
def _mirrored_gaussian_kernel(
    length: int, sigma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of an axis symmetrically padded by four sigmas, and the kernel weights."""
    radius = int(4 * sigma + 0.5)
    weights = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2 * sigma**2))
    return np.pad(np.arange(length), radius, "symmetric"), weights / weights.sum()
