"""Synthetic image files and change feeds. Some file contents are intentionally corrupt."""

import re
import struct
import zlib
from datetime import timedelta

import numpy as np

from tests.support import plain_pictures as plain
from tests.support.pictures import make_blob
from tests.support.records import CLASS_NAMES, NOON

PICTURES = [make_blob(np.random.default_rng(i), 12 + 3 * i, 30 - i) for i in range(8)]


def encode_png(
    pixels: np.ndarray, filters=(0,), colour_type: int | None = None, palette=b""
) -> bytes:
    """Encode an 8-bit PNG, cycling through the given filter types by scanline."""
    pixels = np.atleast_3d(pixels).astype(int)
    height, width, channels = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    paeth_index = np.argmin(
        np.abs(left + up - upper_left - np.stack([left, up, upper_left])), axis=0
    )
    predictors = [
        0 * left,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_index, [left, up, upper_left]),
    ]
    scanlines = b""
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((pixels - predictors[filter_type])[row] % 256).astype("u1").tobytes()
        )
    colour_type = (
        {1: 0, 2: 4, 3: 2, 4: 6}[channels] if colour_type is None else colour_type
    )
    compressed = zlib.compress(scanlines)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0),
        *[b"PLTE" + palette] * bool(palette),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    return assemble_png_chunks(chunks)


def assemble_png_chunks(chunks: list[bytes]) -> bytes:
    framed = [(len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


PNG_CONTENTS = [encode_png(pixels) for pixels in PICTURES]

# (path, content, expected audit status)
FILES = [
    ("data/train/alpha/1.jpg", PNG_CONTENTS[0], "train"),
    ("data/train/alpha/tow.2/deep/1.jpg", PNG_CONTENTS[1], "train"),
    ("data/train/alpha/._2.jpg", PNG_CONTENTS[2], "train"),
    ("data/train/alpha-ish/1.jpg", PNG_CONTENTS[0], "train"),
    ('data/train/beta mixed/ a, "b" 100%.jpg', PNG_CONTENTS[3], "train"),
    ("data/train/ébène/#3.jpg", PNG_CONTENTS[4], "train"),
    ("data/train/Zeta/cut.jpg", PNG_CONTENTS[4][:-20], "undecodable"),
    ("data/train/Zeta/empty.jpg", b"", "no_content"),
    ("data/train/Zeta/unread.jpg", None, "no_content"),
    ("data/train/zeta/1.jpg", PNG_CONTENTS[0], "outside"),
    ("data/train/alpha.old/1.jpg", PNG_CONTENTS[0], "outside"),
    ("data/train/alpha.jpg", PNG_CONTENTS[0], "outside"),
    ("old/data/train/alpha/1.jpg", PNG_CONTENTS[0], "outside"),
    ("data/train/alpha/4.JPG", PNG_CONTENTS[0], "wrong_suffix"),
    ("data/test/1.jpg", PNG_CONTENTS[0], "test"),
    ("data/test/2 (2).jpg", PNG_CONTENTS[5], "test"),
    ("data/test/a,b%2C\n.jpg", PNG_CONTENTS[6], "test"),
    ("data/test/text.jpg", b"not a picture", "undecodable"),
    ("data/test/.3.jpg", None, "hidden"),
    ("data/test/extra/.4.jpg", PNG_CONTENTS[0], "outside"),
    ("data/test/5.jpg.sum", None, "wrong_suffix"),
]


def expected_edge_features(content: bytes | None) -> np.ndarray | None:
    """Return the edge features for an entry of ``PNG_CONTENTS``, or None for any other content."""
    if content not in PNG_CONTENTS:
        return None
    return plain.resize(plain.edge_magnitude(PICTURES[PNG_CONTENTS.index(content)]))


def expected_label(path: str) -> int | None:
    class_matches = [path.startswith(f"data/train/{name}/") for name in CLASS_NAMES]
    return class_matches.index(True) if any(class_matches) else None


def is_test_file(path: str) -> bool:
    return bool(re.fullmatch(r"data/test/[^./][^/]*\.jpg", path))


def is_dataset_file(path: str) -> bool:
    return is_test_file(path) or (
        path.endswith(".jpg") and expected_label(path) is not None
    )


def file_rows() -> list[tuple]:
    return [(path, NOON, content) for path, content, _ in FILES]


def change_rows(count: int = 90) -> list[tuple]:
    """Generate changes to existing and new paths, with timestamp ties, late events and duplicates."""
    rng = np.random.default_rng(11)
    paths = [path for path, _, _ in FILES[1:]] + [
        f"data/test/new{i}.jpg" for i in range(8)
    ]
    paths += [f"data/train/Zeta/new{i}.jpg" for i in range(3)]
    contents = [*PNG_CONTENTS, *PNG_CONTENTS, None, b"", b"\xff\xd8\xff"]
    rows = []
    for change_id in rng.permutation(count).tolist():
        change_type = str(rng.choice(["put", "delete", "touch"], p=[0.7, 0.25, 0.05]))
        changed_at = NOON + timedelta(hours=12 * int(rng.integers(-2, 3)))
        received_at = changed_at + timedelta(hours=int(rng.integers(0, 140)))
        content = (
            None if change_type == "delete" else contents[rng.integers(len(contents))]
        )
        rows.append(
            (
                change_id - 5,
                str(rng.choice(paths)),
                change_type,
                changed_at,
                received_at,
                content,
            )
        )
    return rows + rows[::4]


def expected_latest_versions(
    files: list[tuple], changes: list[tuple]
) -> dict[str, tuple]:
    """Return the timestamp, change ID and content of the latest version of each path."""
    versions = [
        (timestamp, False, None, path, content) for path, timestamp, content in files
    ]
    versions += [
        (timestamp, True, change_id, path, content)
        for change_id, path, change_type, timestamp, _, content in set(changes)
        if change_type in ("put", "delete")
    ]
    return {
        path: (timestamp, change_id, content)
        for timestamp, _, change_id, path, content in sorted(versions)
    }
