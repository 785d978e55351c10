"""Naive reference implementations of the image operations, written directly from their definitions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np

NEIGHBOURS_4 = [(-1, 0), (0, 1), (1, 0), (0, -1)]
NEIGHBOURS_8 = [(-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1)]
DIRECTIONS = [(0, 1), (1, 1), (1, 0), (1, -1)]


def parse_picture(row: dict) -> np.ndarray | None:
    height = row["height"] or 0
    width = row["width"] or 0
    gray = row["gray"] or []
    if min(height, width) < 1 or len(gray) != height * width:
        return None
    return np.reshape(gray, (height, width)) if set(gray) <= set(range(256)) else None


def shift(image, dr, dc, fill=0):
    """Return the value at offset (dr, dc) from each pixel, using ``fill`` outside the image."""
    pad = max(abs(dr), abs(dc))
    padded = np.pad(image, pad, constant_values=fill)
    return padded[pad + dr :, pad + dc :][: image.shape[0], : image.shape[1]]


def points(mask) -> set:
    return set(map(tuple, np.argwhere(mask).tolist()))


def resize(image, height=64, width=64):
    padded = np.pad(image.astype(float), 1)
    rows = (np.arange(height) + 0.5) * image.shape[0] / height - 0.5
    cols = (np.arange(width) + 0.5) * image.shape[1] / width - 0.5
    result = np.zeros((height, width))
    for dr, dc in product((0, 1), repeat=2):
        r = np.floor(rows).astype(int) + dr
        c = np.floor(cols).astype(int) + dc
        result += (
            np.outer(1 - abs(rows - r), 1 - abs(cols - c))
            * padded[np.ix_(r + 1, c + 1)]
        )
    return result


def round_half_up(image):
    return np.floor(image + 0.5).astype(int)


def sobel(image, zero_border=True):
    weights = ((-1, 1), (0, 2), (1, 1))
    gx = sum(w * (shift(image, d, 1) - shift(image, d, -1)) for d, w in weights)
    gy = sum(w * (shift(image, 1, d) - shift(image, -1, d)) for d, w in weights)
    for gradient in (gx, gy) if zero_border else ():
        gradient[[0, -1]] = gradient[:, [0, -1]] = 0
    return gx, gy


def edge_magnitude(image):
    gx, gy = sobel(image)
    return np.sqrt((gx**2 + gy**2) / 2) / 1020


def cumulative_counts(levels):
    return np.searchsorted(np.sort(levels.ravel()), levels, "right")


def above_mean(image):
    return (image * image.size > image.sum()).astype(int)


def below_mean(image):
    return image * image.size < image.sum()


def dark_mask(image):
    return image * image.size <= image.sum()


def gaussian_blur(image, sigma, radius):
    padded = np.pad(image, radius, "symmetric")
    total = weight_sum = 0
    for i, j in product(range(2 * radius + 1), repeat=2):
        weight = math.exp(-((i - radius) ** 2 + (j - radius) ** 2) / (2 * sigma**2))
        total = total + weight * padded[i : i + image.shape[0], j : j + image.shape[1]]
        weight_sum += weight
    return total / weight_sum


def adaptive_threshold(image, sigma, radius):
    return image > gaussian_blur(image, sigma, radius) - 5


def denoise(image):
    if image.min() == image.max():
        return image * 1.0
    total = weight_sum = 0
    for dr, dc in product(range(-2, 3), repeat=2):
        shifted = shift(image, dr, dc)
        weight = np.exp(
            -(dr**2 + dc**2) / 2 - (shifted - image) ** 2 / (2 * image.var())
        )
        total = total + weight * shifted
        weight_sum = weight_sum + weight
    return np.where(total / weight_sum < 1e-9, 0, total / weight_sum)


def otsu(levels) -> int:
    def between_class_variance(t):
        low = levels[levels <= t]
        high = levels[levels > t]
        mean_diff = Fraction(int(low.sum()), len(low)) - Fraction(
            int(high.sum()), len(high)
        )
        return len(low) * len(high) * mean_diff**2

    return int(
        max(np.unique(levels)[:-1], key=between_class_variance, default=levels.max())
    )


def denoised_background_mask(image):
    levels = round_half_up(denoise(image))
    return levels > otsu(levels)


def disc_offsets(radius):
    span = range(-radius, radius + 1)
    return [(dr, dc) for dr in span for dc in span if dr**2 + dc**2 <= radius**2]


def shannon_entropy(counts) -> float:
    total = sum(counts)
    return -math.fsum(count / total * math.log2(count / total) for count in counts)


def local_entropy(levels):
    windows = np.stack(
        [shift(levels, *offset, fill=-1).ravel() for offset in disc_offsets(5)], axis=1
    )
    return np.array(
        [shannon_entropy(Counter(row[row >= 0].tolist()).values()) for row in windows]
    )


def components(pixels: set, offsets) -> list[set]:
    """Return the connected components, ordered by their first pixel in row-major order."""
    result, unvisited = [], set(pixels)
    for start in sorted(pixels):
        if start in unvisited:
            unvisited.remove(start)
            component = [start]
            for row, col in component:
                neighbours = {(row + dr, col + dc) for dr, dc in offsets} & unvisited
                unvisited -= neighbours
                component += neighbours
            result.append(set(component))
    return result


def dilate(mask):
    return np.any(
        [shift(mask, *offset) for offset in product(range(-2, 2), repeat=2)], axis=0
    )


def opening(mask, radius):
    """Compute the opening by convolution: a disc fits where its foreground overlap equals its area."""
    if 2 * radius + 1 > min(mask.shape):
        return np.zeros(mask.shape, int)
    shape = np.add(mask.shape, 2 * radius)
    kernel = np.zeros(shape)
    kernel[tuple(np.transpose(disc_offsets(radius)))] = 1

    def convolve(image):
        spectrum = np.fft.rfft2(image, shape) * np.fft.rfft2(kernel)
        return np.fft.irfft2(spectrum, shape)[: mask.shape[0], : mask.shape[1]]

    return (convolve(convolve(mask) > kernel.sum() - 0.5) > 0.5).astype(int)


def squared_distances(mask):
    rows, cols = np.nonzero(~mask)
    result = np.zeros(mask.shape, int)
    for row, col in points(mask):
        result[row, col] = ((rows - row) ** 2 + (cols - col) ** 2).min()
    return result


def local_maxima(values):
    min_value = values.min()
    return (values > 0) & np.all(
        [values >= shift(values, *offset, fill=min_value) for offset in NEIGHBOURS_8],
        axis=0,
    )


def skeleton(mask):
    mask = mask.copy()
    while True:
        previous_area = mask.sum()
        for first_pass in (True, False):
            neighbours = [shift(mask, *offset) for offset in NEIGHBOURS_8]
            n, e, s, w = neighbours[::2]
            count = sum(neighbour.astype(int) for neighbour in neighbours)
            transitions = sum(
                (~neighbours[i - 1] & neighbours[i]).astype(int) for i in range(8)
            )
            preserved = (
                (n & e & s) | (e & s & w) if first_pass else (n & e & w) | (n & s & w)
            )
            mask &= ~((count >= 2) & (count <= 6) & (transitions == 1) & ~preserved)
        if mask.sum() == previous_area:
            return mask * 1.0


def medial_axis(mask):
    result = np.zeros(mask.shape)
    remaining = points(mask)
    if mask.all():
        return result
    sq_distances = squared_distances(mask)

    def get_neighbours(pixel):
        return {(pixel[0] + dr, pixel[1] + dc) for dr, dc in NEIGHBOURS_8} & remaining

    for pixel in sorted(
        remaining,
        key=lambda pixel: (sq_distances[pixel], -len(get_neighbours(pixel)), pixel),
    ):
        if (
            len(get_neighbours(pixel)) >= 2
            and len(components(get_neighbours(pixel), NEIGHBOURS_8)) == 1
        ):
            remaining.remove(pixel)
    for pixel in remaining:
        result[pixel] = math.sqrt(sq_distances[pixel])
    return result


def find_regions(image) -> list[set]:
    foreground = points(dark_mask(image))
    return [
        dilated & foreground
        for dilated in components(points(dilate(dark_mask(image))), NEIGHBOURS_8)
    ]


def measure(region: set) -> dict:
    rows, cols = np.transpose(sorted(region))
    padded_bbox = set(
        product(
            range(rows.min() - 1, rows.max() + 2), range(cols.min() - 1, cols.max() + 2)
        )
    )
    exterior = components(padded_bbox - region, NEIGHBOURS_8)[0]
    minor, major = np.linalg.eigvalsh(np.cov(rows, cols, bias=True))
    dr, dc = rows - rows[0], cols - cols[0]
    is_collinear = not (dr * dc[-1] - dc * dr[-1]).any()
    return {
        "area": len(region),
        "filled_area": len(padded_bbox - exterior),
        "major_axis": 4 * math.sqrt(major),
        "minor_axis": 0.0 if is_collinear else 4 * math.sqrt(minor),
        "min_row": rows.min(),
        "min_col": cols.min(),
        "max_row": rows.max(),
        "max_col": cols.max(),
    }


def measure_regions(image) -> list[dict]:
    return [
        {"region_no": i, **measure(region)}
        for i, region in enumerate(find_regions(image), 1)
    ]


def main_object(image) -> dict:
    return max(measure_regions(image), key=lambda region: region["filled_area"])


def axis_ratio(image) -> float:
    largest = main_object(image)
    return largest["minor_axis"] and largest["minor_axis"] / largest["major_axis"]


def hog(image, orientations=11, cell=4):
    sqrt_image = np.sqrt(image).tolist()
    last_index = len(image) - 1
    n_cells = len(image) // cell
    histograms = np.zeros((n_cells, n_cells, orientations))
    for r, c in product(range(n_cells * cell), repeat=2):
        gx = sqrt_image[r][c + 1] - sqrt_image[r][c - 1] if 0 < c < last_index else 0
        gy = sqrt_image[r + 1][c] - sqrt_image[r - 1][c] if 0 < r < last_index else 0
        angle = math.degrees(math.atan2(gy, gx)) % 180
        histograms[r // cell, c // cell, int(angle * orientations / 180)] += math.hypot(
            gx, gy
        )
    return histograms / np.sqrt((histograms**2).sum(axis=2, keepdims=True) + 1e-10)


def count_cooccurrences(levels, offset) -> Counter:
    shifted = shift(levels, *offset, fill=-1)
    pairs = list(zip(levels[shifted >= 0].tolist(), shifted[shifted >= 0].tolist()))
    return Counter(pairs) + Counter((b, a) for a, b in pairs)


def haralick(counts: Counter) -> dict:
    total = counts.total() or 1

    def mean(term):
        return Fraction(
            sum(term(i, j) * count for (i, j), count in counts.items()), total
        )

    def variance(term):
        return mean(lambda i, j: term(i, j) ** 2) - mean(term) ** 2

    def entropy(term):
        histogram = Counter()
        for (i, j), count in counts.items():
            histogram[term(i, j)] += count
        return shannon_entropy(histogram.values())

    level_variance = variance(lambda i, j: i)
    level_entropy = entropy(lambda i, j: i)
    covariance = mean(lambda i, j: i * j) - mean(lambda i, j: i) ** 2
    mutual_info = 2 * level_entropy - shannon_entropy(counts.values())
    mutual_info = 0 if abs(mutual_info) < 1e-12 else mutual_info
    statistics = {
        "energy": sum((count / total) ** 2 for count in counts.values()),
        "contrast": mean(lambda i, j: (i - j) ** 2),
        "correlation": covariance / level_variance if level_variance else 1,
        "level_variance": level_variance,
        "homogeneity": sum(
            n / total / (1 + (i - j) ** 2) for (i, j), n in counts.items()
        ),
        "sum_mean": mean(lambda i, j: i + j),
        "sum_variance": variance(lambda i, j: i + j),
        "sum_entropy": entropy(lambda i, j: i + j),
        "entropy": shannon_entropy(counts.values()),
        "difference_variance": variance(lambda i, j: abs(i - j)),
        "difference_entropy": entropy(lambda i, j: abs(i - j)),
        "information_1": -mutual_info / level_entropy if level_variance else 0,
        "information_2": math.sqrt(-math.expm1(-2 * mutual_info)),
    }
    if not counts:
        return dict.fromkeys(statistics)
    return {
        name: 0.0 if abs(value) < 1e-12 else float(value)
        for name, value in statistics.items()
    }


def corner_responses(image):
    gx, gy = sobel(image)
    a, b, c = (
        sum(shift(term, *offset) for offset in [(0, 0), *NEIGHBOURS_8])
        for term in (gx**2, gy**2, gx * gy)
    )
    return 100 * (a * b - c * c) - (a + b) ** 2


def corners(image) -> list[tuple]:
    response = corner_responses(image)
    return sorted(
        points(local_maxima(response)), key=lambda pixel: (-response[pixel], pixel)
    )


def affinity_graph(image) -> dict:
    """Return edge affinities keyed by (source pixel, target pixel)."""
    nodes, weights = points(image), {}
    for node in sorted(nodes):
        weights[node, node] = image[node]
        for neighbour in {
            (node[0] + dr, node[1] + dc) for dr, dc in NEIGHBOURS_4
        } & nodes:
            weights[node, neighbour] = abs(image[node] - image[neighbour])
    std = np.std(list(weights.values())) if len(set(weights.values())) > 1 else math.inf
    return {edge: math.exp(-weight / std) for edge, weight in weights.items()}


def best_split(values):
    """Return a mask of the values above the threshold that minimises the within-group sum of squares."""
    sorted_values = sorted(map(Fraction, values.tolist()))
    total = sum(sorted_values)
    prefix_sum = 0
    gains = {}
    for count, (value, next_value) in enumerate(
        zip(sorted_values, sorted_values[1:]), 1
    ):
        prefix_sum += value
        if value < next_value:
            gains[value] = prefix_sum**2 / count + (total - prefix_sum) ** 2 / (
                len(sorted_values) - count
            )
    return values > float(max(gains, key=gains.get))


def diffusion_segments(image):
    segments = np.full(image.shape, -1)
    edges = affinity_graph(image)
    if not edges:
        return segments
    source, target = (np.array(list(edges)) @ [image.shape[1], 1]).T
    affinity = np.array(list(edges.values()))
    values = image.flatten()
    nodes = np.unique(source)
    for _ in range(20):
        weighted_sums = np.bincount(source, affinity * values[target])
        values[nodes] = weighted_sums[nodes] / np.bincount(source, affinity)[nodes]
    segments[image != 0] = (
        best_split(values[nodes]) if np.ptp(values[nodes]) >= 1e-6 else 0
    )
    return segments
