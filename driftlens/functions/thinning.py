"""Skeletonisation and medial axis transform of binary masks.

Whether a pixel can be removed depends only on which of its eight neighbours are set. This is
encoded as a one-byte neighbour code, so each rule is precomputed as a 256-entry lookup table.
"""

from functools import cache
from itertools import cycle

import numpy as np

from driftlens.functions.grid import NEIGHBOUR_OFFSETS, pad_image, shifted_view
from driftlens.functions.morphology import squared_distances
from driftlens.functions.steps import MASK_SCHEMA, FLOAT_IMAGE_SCHEMA, image_stack_udf

_ALL_NEIGHBOURS_CODE = 0b11111111


@image_stack_udf(MASK_SCHEMA)
def skeleton(masks: np.ndarray) -> np.ndarray:
    """Thin shapes to one-pixel-wide skeletons (Zhang and Suen, 1984)."""
    padded = pad_image((masks != 0).view(np.uint8))
    flat = padded.ravel()
    offsets = _flat_neighbour_offsets(padded)
    lookups = cycle(_build_thinning_lookups())
    # A pixel only needs rechecking if a neighbour was removed in one of the last two passes.
    prev_dirty = dirty = np.flatnonzero(
        flat & (_all_neighbour_codes(padded).ravel() != _ALL_NEIGHBOURS_CODE)
    )
    while len(prev_dirty) or len(dirty):
        candidate_mask = np.zeros(flat.size, bool)
        candidate_mask[prev_dirty] = candidate_mask[dirty] = True
        indices = np.flatnonzero(candidate_mask & flat.view(bool))
        removed = indices[next(lookups)[_neighbour_codes_at(flat, indices, offsets)]]
        flat[removed] = 0
        prev_dirty = dirty
        dirty = (removed[:, None] + offsets).ravel()
    return shifted_view(padded, 0, 0)


@image_stack_udf(FLOAT_IMAGE_SCHEMA, pixels=1 << 20)
def medial_axis(masks: np.ndarray) -> np.ndarray:
    """Return the distance to the background on the medial axis, and 0 elsewhere.

    A mask with no background returns all zeros. Pixels are removed from the boundary inwards,
    except for endpoints and pixels needed to preserve connectivity. Removal is order-dependent,
    so it is vectorised across the stack: iteration n processes the n-th pixel of every image.
    """
    masks = (masks != 0) & ~masks.all(axis=(1, 2), keepdims=True)
    padded = pad_image(masks.view(np.uint8))
    sq_distances = np.stack([squared_distances(~mask) for mask in masks])
    flat = padded.ravel()
    offsets = _flat_neighbour_offsets(padded)
    removable = _build_removable_lookup()
    max_area = masks.sum(axis=(1, 2)).max()
    for indices in _removal_order(padded, sq_distances).T[:max_area]:
        flat[indices[removable[_neighbour_codes_at(flat, indices, offsets)]]] = 0
    return np.sqrt(sq_distances * shifted_view(padded, 0, 0), dtype=np.float64)


def _removal_order(padded: np.ndarray, sq_distances: np.ndarray) -> np.ndarray:
    """Sort each image's flat indices by distance, then unset neighbour count; background last."""
    num_images, area = len(padded), padded[0].size
    num_unset = 8 - np.bitwise_count(_all_neighbour_codes(padded))
    rank = np.where(
        padded,
        pad_image(sq_distances.astype(np.int64)) * 9 + num_unset,
        9 * (area**2 + 1),
    )
    # Packing rank and index into one sort key is stable, and much faster than argsort.
    order = np.sort(rank.reshape(num_images, area) * area + np.arange(area)) % area
    return order + np.arange(num_images)[:, None] * area


def _flat_neighbour_offsets(padded: np.ndarray) -> np.ndarray:
    """Return the index offsets of the eight neighbours in the flattened array."""
    return np.array([dy * padded.shape[-1] + dx for dy, dx in NEIGHBOUR_OFFSETS])


def _neighbour_codes_at(
    flat: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.packbits(
        flat.take(indices[:, None] + offsets, mode="clip"), bitorder="little"
    )


def _all_neighbour_codes(padded: np.ndarray) -> np.ndarray:
    bits = [
        shifted_view(padded, *offset) * np.uint8(1 << i)
        for i, offset in enumerate(NEIGHBOUR_OFFSETS)
    ]
    return pad_image(np.bitwise_or.reduce(bits))


def _neighbour_bit_table() -> np.ndarray:
    """Return a boolean table of the set neighbours (rows) for each of the 256 codes (columns)."""
    return (
        np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0, bitorder="little")
        == 1
    )


def _count_transitions(neighbours: np.ndarray) -> np.ndarray:
    """Count the 0-to-1 transitions in the circular sequence of a pixel's neighbours."""
    return (neighbours & ~np.roll(neighbours, 1, axis=0)).sum(axis=0)


@cache
def _build_thinning_lookups() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables of removable codes for the two Zhang-Suen passes."""
    neighbours = _neighbour_bit_table()
    north, east, south, west = neighbours[::2]
    on_boundary = (
        (neighbours.sum(axis=0) >= 2)
        & (neighbours.sum(axis=0) <= 6)
        & (_count_transitions(neighbours) == 1)
    )
    return (
        on_boundary & ~(east & south & (north | west)),
        on_boundary & ~(north & west & (east | south)),
    )


@cache
def _build_removable_lookup() -> np.ndarray:
    """Flag the codes with at least two set neighbours that stay connected without the centre."""
    neighbours = _neighbour_bit_table()
    bridged = neighbours.copy()
    # Adjacent edge neighbours are diagonally connected, so treat the corner between them as set.
    bridged[1::2] |= neighbours[::2] & np.roll(neighbours[::2], -1, axis=0)
    return (neighbours.sum(axis=0) >= 2) & (_count_transitions(bridged) <= 1)
