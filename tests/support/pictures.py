"""Synthetic images: typical cases, edge cases and invalid rows."""

import numpy as np


def picture_from_ascii(*lines: str) -> np.ndarray:
    """Build an image from ASCII art, where ``#`` is dark and any other character is bright."""
    return np.array([[20 if char == "#" else 240 for char in line] for line in lines])


def make_spiral(side: int) -> np.ndarray:
    """Draw a single dark spiral from the border to the centre."""
    pixels = np.full((side, side), 250)
    row, col, row_step, col_step = 0, 0, 0, 1
    for length in [side - 1, *np.repeat(np.arange(side - 1, 0, -2), 2)]:
        for _ in range(length):
            pixels[row, col] = 10
            row, col = row + row_step, col + col_step
        row_step, col_step = col_step, -row_step
    return pixels


def make_blob(rng: np.random.Generator, height: int, width: int) -> np.ndarray:
    """Draw a dark ellipse on a bright background and add noise."""
    rows, cols = np.indices((height, width))
    sq_distance = ((rows - height / 2) / (height / 3)) ** 2 + (
        (cols - width / 2.2) / (width / 4)
    ) ** 2
    return np.clip(
        np.where(sq_distance < 1, 70, 245) + rng.integers(-12, 13, rows.shape), 0, 255
    )


def make_valid_pictures() -> list[np.ndarray]:
    rng = np.random.default_rng(7)
    rows, cols = np.indices((41, 41))
    radius = np.hypot(rows - 20, cols - 20)
    equal_squares = np.full((20, 40), 255)
    equal_squares[3:8, 3:8] = equal_squares[10:15, 25:30] = 0
    return [
        np.array([[7]]),
        np.zeros((5, 6), int),
        np.full((64, 64), 255),
        np.full((12, 9), 100),
        rng.integers(0, 256, (1, 30)),
        rng.integers(0, 256, (23, 1)),
        np.array([[0, 255], [255, 0]]),
        np.array([[10, 20, 30]] * 3),
        np.indices((16, 17)).sum(axis=0) % 2 * 255,
        np.tile([0, 0, 0, 128, 128, 128, 255, 255, 255], (18, 2)),
        255 - np.eye(15, dtype=int) * 255,
        np.where((abs(radius - 17) < 2) | (radius < 4), 0, 255),
        picture_from_ascii(".....", ".###.", ".#.#.", ".###.", "....."),
        picture_from_ascii(".....", "..#..", ".#.#.", "..#..", "....."),
        equal_squares,
        make_spiral(33),
        np.where(rng.random((50, 45)) < 0.01, 0, 255),
        rng.integers(0, 256, (64, 64)),
        rng.integers(0, 2, (8, 9)) * 255,
        make_blob(rng, 30, 47),
        make_blob(rng, 131, 70),
        (make_blob(rng, 40, 40) * np.linspace(0.5, 1, 40)).astype(int),
    ]


INVALID_PICTURES = {
    -1: ("bad_size", None, 2, [1, 2]),
    -2: ("bad_size", 0, 0, []),
    -3: ("bad_size", -1, -2, [1, 2]),
    -4: ("wrong_length", 2, 2, None),
    -5: ("wrong_length", 2, 2, [1, 2, 3]),
    -6: ("wrong_length", 65536, 65536, []),
    -7: ("bad_level", 1, 2, [1, None]),
    -8: ("bad_level", 1, 2, [1, 256]),
    -9: ("bad_level", 1, 2, [-1, 3]),
    -10: ("bad_level", 1, 1, [None]),
}


def picture_rows() -> list[tuple]:
    """Build rows for ``gray_images``. The last valid image is duplicated under a second ID."""
    images = make_valid_pictures()
    classes = ["ovals", "Ovals", "ovals ", None]
    valid_rows = [
        (2**40 + 3 * i, classes[i % 4], *pixels.shape, pixels.ravel().tolist())
        for i, pixels in enumerate([*images, images[-1]])
    ]
    return valid_rows + [
        (image_id, "broken", *row) for image_id, (_, *row) in INVALID_PICTURES.items()
    ]
