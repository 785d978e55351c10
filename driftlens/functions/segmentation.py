"""Graph-based image segmentation using pixel affinities."""

import numpy as np

from driftlens.functions.graph import build_pixel_graph, compute_leading_eigenvectors
from driftlens.functions.steps import GRAYSCALE_SCHEMA, image_udf

# Label for black pixels, which are excluded from the graph.
BACKGROUND_LABEL = -1

# Values with a range smaller than this are not split.
_MIN_SPAN = 1e-6


@image_udf(GRAYSCALE_SCHEMA)
def diffusion_segments(pixels: np.ndarray, steps: int = 20) -> np.ndarray:
    """Diffuse intensities over the pixel graph, then cluster them into dark (0) and bright (1)."""
    graph = build_pixel_graph(pixels)
    values = pixels.ravel()
    degree = graph.spread(np.ones(pixels.size))
    # A pixel whose affinities are all 0 keeps its original intensity.
    isolated = degree == 0
    isolated_values = values * isolated
    degree = degree + isolated
    for _ in range(steps):
        values = graph.spread(values) / degree + isolated_values
    segments = np.full(pixels.size, BACKGROUND_LABEL)
    values = values[graph.nodes]
    can_split = len(values) > 0 and np.ptp(values) >= _MIN_SPAN
    segments[graph.nodes] = _two_means_upper_mask(values) if can_split else 0
    return segments.reshape(pixels.shape)


@image_udf(GRAYSCALE_SCHEMA)
def spectral_segments(pixels: np.ndarray, clusters: int = 2) -> np.ndarray:
    """Segment by normalised cuts (Shi and Malik, 2000), ordering labels by their first pixel."""
    graph = build_pixel_graph(pixels)
    segments = np.full(pixels.size, BACKGROUND_LABEL)
    labels = np.arange(np.count_nonzero(graph.nodes))
    if len(labels) > clusters:
        embedding = compute_leading_eigenvectors(graph, clusters - 1)[:, graph.nodes]
        labels = (
            _two_means_upper_mask(embedding[0])
            if clusters == 2
            else _k_means(embedding.T, clusters)
        )
    _, first_indices, labels = np.unique(labels, return_index=True, return_inverse=True)
    segments[graph.nodes] = np.argsort(np.argsort(first_indices))[labels]
    return segments.reshape(pixels.shape)


def _two_means_upper_mask(values: np.ndarray) -> np.ndarray:
    """Return the upper-cluster mask from exact 1-D 2-means; ties use the lowest threshold."""
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(values))
    gain = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * lower_counts[::-1]
    )
    gain *= sorted_values[1:] > sorted_values[:-1]
    return values > sorted_values[np.argmax(gain >= gain.max() * (1 - 1e-13))]


def _k_means(points: np.ndarray, clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm with farthest-point initialisation, which needs no random seed."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = points[[np.argmax((points**2).sum(axis=1))]]
    while len(centroids) < clusters:
        centroids = np.vstack(
            [centroids, points[squared_distances(centroids).min(axis=1).argmax()]]
        )
    cost = np.inf
    while (distances := squared_distances(centroids)).min(axis=1).sum() < cost:
        cost, labels = distances.min(axis=1).sum(), distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels
