"""Neighbourhood helpers shared by the image steps. They act on the last two axes of an array."""

import numpy as np

# The eight neighbours as (row, column) offsets, clockwise from north.
NEIGHBOUR_OFFSETS = (
    (-1, 0),
    (-1, 1),
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
    (0, -1),
    (-1, -1),
)


def pad_image(pixels: np.ndarray, margin: int = 1, fill=0) -> np.ndarray:
    """Return a copy padded with ``margin`` rows and columns of ``fill`` on every side."""
    *batch_shape, height, width = pixels.shape
    padded = np.full(
        (*batch_shape, height + 2 * margin, width + 2 * margin), fill, pixels.dtype
    )
    shifted_view(padded, 0, 0, margin)[...] = pixels
    return padded


def shifted_view(padded: np.ndarray, dy: int, dx: int, margin: int = 1) -> np.ndarray:
    """Return a view of the unpadded region, shifted by ``dy`` rows and ``dx`` columns."""
    height, width = padded.shape[-2:]
    rows = slice(margin + dy, height - margin + dy)
    return padded[..., rows, margin + dx : width - margin + dx]


def disc_footprint(radius: int) -> np.ndarray:
    """Return a square mask of the offsets with ``dy**2 + dx**2 <= radius**2``."""
    squared_offsets = np.arange(-radius, radius + 1) ** 2
    return squared_offsets[:, None] + squared_offsets <= radius**2


def sobel_gradients(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the x (right minus left) and y (lower minus upper) Sobel gradients of the interior."""
    diff_x = pixels[..., 2:] - pixels[..., :-2]
    diff_y = pixels[..., 2:, :] - pixels[..., :-2, :]
    return (
        diff_x[..., :-2, :] + 2 * diff_x[..., 1:-1, :] + diff_x[..., 2:, :],
        diff_y[..., :-2] + 2 * diff_y[..., 1:-1] + diff_y[..., 2:],
    )


def reduce_window(ufunc: np.ufunc, pixels: np.ndarray) -> np.ndarray:
    """Reduce each pixel's 3x3 window with a ufunc such as ``np.add``, using zero padding."""
    return shifted_view(reduce_window_inplace(ufunc, pad_image(pixels)), 0, 0)


def reduce_window_inplace(ufunc: np.ufunc, padded: np.ndarray) -> np.ndarray:
    """In-place variant of ``reduce_window`` for a contiguous array that is already padded.

    The array is flattened because NumPy is much faster on one long row than on many short ones.
    """
    flat = padded.reshape(-1)
    stride = padded.shape[-1]
    vertical = ufunc(
        ufunc(flat[: -2 * stride], flat[stride:-stride]), flat[2 * stride :]
    )
    ufunc(
        ufunc(vertical[:-2], vertical[1:-1]),
        vertical[2:],
        out=flat[stride + 1 : -stride - 1],
    )
    return padded


def local_maxima_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the positive values that are at least as large as all their neighbours."""
    return (values > 0) & (values == reduce_window(np.maximum, values))
