"""Affinity graphs over an image's non-zero pixels, weighted by the similarity of neighbours."""

import logging
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from driftlens.functions.regions import label_components
from driftlens.functions.steps import image_udf

_TOLERANCE = 1e-5
_MAX_SWEEPS = 50
_STEPS_PER_SWEEP = 40

log = logging.getLogger(__name__)


class PixelGraph(NamedTuple):
    """Row-major affinities of each pixel to itself and to its right and lower neighbours."""

    width: int
    nodes: np.ndarray
    links: int
    own: np.ndarray
    right: np.ndarray
    down: np.ndarray

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Multiply row-major pixel values by the affinity matrix."""
        result = self.own * values
        for offset, affinity in ((1, self.right), (self.width, self.down)):
            result[..., :-offset] += affinity[:-offset] * values[..., offset:]
            result[..., offset:] += affinity[:-offset] * values[..., :-offset]
        return result


@image_udf(
    "struct<nodes:int, links:int, self_affinity:array<float>, right_affinity:array<float>, "
    "down_affinity:array<float>>"
)
def affinities(pixels: np.ndarray) -> tuple:
    """Return the result of ``build_pixel_graph`` as a struct, with 0 for missing edges."""
    graph = build_pixel_graph(pixels)
    return (
        np.count_nonzero(graph.nodes),
        graph.links,
        graph.own,
        graph.right,
        graph.down,
    )


def build_pixel_graph(pixels: np.ndarray) -> PixelGraph:
    """Build the 4-connected affinity graph of the non-zero pixels.

    Edges have weight exp(-difference / s) and self-loops exp(-intensity / s), where s is the
    standard deviation of all intensities and differences, counting each edge in both directions.
    """
    nodes = pixels != 0
    edge_mask = np.zeros((3, *pixels.shape), bool)
    weights = np.zeros((3, *pixels.shape))
    edge_mask[0], weights[0] = nodes, pixels
    edge_mask[1, :, :-1], weights[1, :, :-1] = nodes[:, 1:] & nodes[:, :-1], np.diff(
        pixels, axis=1
    )
    edge_mask[2, :-1], weights[2, :-1] = nodes[1:] & nodes[:-1], np.diff(pixels, axis=0)
    weights = np.abs(weights)
    differences = weights[1:][edge_mask[1:]]
    entries = np.concatenate([pixels[nodes], differences, differences])
    has_variance = len(entries) > 0 and entries.min() < entries.max()
    affinity = (
        np.exp(weights / -entries.std()) * edge_mask
        if has_variance
        else edge_mask * 1.0
    )
    return PixelGraph(
        pixels.shape[1], nodes.ravel(), len(differences), *affinity.reshape(3, -1)
    )


def compute_leading_eigenvectors(
    graph: PixelGraph, count: int, sweeps: int = _MAX_SWEEPS
) -> np.ndarray:
    """Return the leading non-constant eigenvectors of the graph's random walk, one per row.

    If the graph is disconnected, the first eigenvectors only separate its components. The rest
    come from subspace iteration: a Chebyshev filter damps everything below the target
    eigenvalues, followed by a Rayleigh-Ritz step. If this has not converged after ``sweeps``
    iterations, the function logs a warning and falls back to a dense eigendecomposition.
    """
    num_pixels = len(graph.nodes)
    degrees = np.maximum(graph.spread(np.ones(num_pixels)), 1e-30) * graph.nodes
    scale = graph.nodes / np.sqrt(degrees + ~graph.nodes)
    normalized_graph = graph._replace(
        own=graph.own * scale * scale,
        right=graph.right * scale * np.roll(scale, -1),
        down=graph.down * scale * np.roll(scale, -graph.width),
    )
    trivial_vector = np.sqrt(degrees / degrees.sum())
    component_vectors = _component_masks(graph, count + 1) * trivial_vector
    known_vectors = np.linalg.qr(
        np.vstack([trivial_vector, component_vectors[:-1]]).T
    ).Q.T
    num_remaining = count + 1 - len(known_vectors)
    if num_remaining == 0:
        return known_vectors[1:] * scale

    # Two extra vectors keep clustered eigenvalues from slowing convergence.
    block_size = min(
        num_remaining + 2, np.count_nonzero(graph.nodes) - len(known_vectors)
    )
    basis = (
        _initial_basis(num_pixels // graph.width, graph.width, block_size)
        * trivial_vector
    )
    for _ in range(sweeps):
        basis = (
            np.linalg.qr(np.vstack([known_vectors, basis]).T)
            .Q.T[len(known_vectors) :]
            .copy()
        )
        product = normalized_graph.spread(basis)
        eigenvalues, rotation = np.linalg.eigh(basis @ product.T)
        basis = rotation.T @ basis
        product = rotation.T @ product
        if (
            np.linalg.norm((product - eigenvalues[:, None] * basis)[-num_remaining:])
            < _TOLERANCE
        ):
            break
        basis = _apply_chebyshev_filter(
            normalized_graph, basis, max(eigenvalues[0] - 1e-3, 0.97)
        )
    else:
        log.warning(
            "no convergence in %d sweeps, so the picture is solved densely", sweeps
        )
        deflation = known_vectors.T @ known_vectors + np.diag(~graph.nodes)
        basis = np.linalg.eigh(
            normalized_graph.spread(np.eye(num_pixels)) - 3 * deflation
        ).eigenvectors.T
    return np.vstack([known_vectors[1:], basis[::-1][:num_remaining]]) * scale


def _component_masks(graph: PixelGraph, max_masks: int) -> np.ndarray:
    """Return a mask per component, largest first; any beyond ``max_masks`` merge into the last."""
    right_edges = np.flatnonzero(graph.right)
    down_edges = np.flatnonzero(graph.down)
    endpoints = np.append(right_edges, down_edges), np.append(
        right_edges + 1, down_edges + graph.width
    )
    labels = label_components(len(graph.nodes), *endpoints)
    component_ids, sizes = np.unique(labels[graph.nodes], return_counts=True)
    masks = labels == component_ids[np.argsort(-sizes, kind="stable")[:max_masks], None]
    masks[-1] = graph.nodes & ~masks[:-1].any(axis=0)
    return masks


def _apply_chebyshev_filter(
    graph: PixelGraph, basis: np.ndarray, cutoff: float
) -> np.ndarray:
    """Apply a Chebyshev polynomial filter that damps eigenvalues from -1 to ``cutoff``."""
    scale = 4 / (cutoff + 1)
    diagonals = {
        "own": graph.own + (1 - cutoff) / 2,
        "right": graph.right,
        "down": graph.down,
    }
    # No edge crosses the image border, so the vectors can be concatenated into one taller image.
    tiled = np.tile(
        (np.stack([*diagonals.values()]) * scale).astype(np.float32), len(basis)
    )
    doubled_operator = graph._replace(**dict(zip(diagonals, tiled)))
    previous = basis.astype(np.float32).ravel()
    current = doubled_operator.spread(previous) / 2
    for _ in range(_STEPS_PER_SWEEP - 1):
        previous, current = current, np.subtract(
            doubled_operator.spread(current), previous, out=previous
        )
    return current.reshape(basis.shape)


@lru_cache(maxsize=16)
def _initial_basis(height: int, width: int, count: int) -> np.ndarray:
    """Return the lowest-frequency DCT modes, with noise so they overlap every eigenvector."""
    frequencies = sorted(
        np.ndindex(count + 1, count + 1), key=lambda k: k[0] ** 2 + k[1] ** 2
    )
    rows, cols = ((np.arange(side) + 0.5) * np.pi / side for side in (height, width))
    modes = [
        np.outer(np.cos(i * rows), np.cos(j * cols)).ravel()
        for i, j in frequencies[1 : count + 1]
    ]
    return modes + np.random.default_rng(0).uniform(
        -1e-3, 1e-3, (count, height * width)
    )
