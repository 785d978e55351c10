"""Fuzzy hashing: text fingerprints that remain similar after small edits.

The algorithm is context-triggered piecewise hashing (Kornblum, 2006). A rolling hash over the last
few bytes triggers a chunk boundary about once per block size, and each chunk is hashed to one
character of the signature. An edit therefore changes only the characters of the affected chunks.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from driftlens.functions.udfs import arrow_batch_udf
from driftlens.llm.batches import apply_text_udf

WINDOW_BYTES = 16
HASH_MULTIPLIER = 0x9E3779B1
MIN_BLOCK_SIZE = 3
FEWEST_CHUNKS = 16
USUAL_CHUNKS = 64
MOST_CHUNKS = 128
MIN_COMMON_SUBSTRING = 5
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def fingerprint(text: Column | str) -> Column:
    """Compute the fuzzy hash of a text's UTF-8 bytes.

    The format is ``block size:signature:signature at twice the block size:checksum``. The block
    size grows with the text, so at most ``MOST_CHUNKS`` characters cover all of it evenly. Equal
    texts have equal fingerprints, and null or empty text gives ``3:::00000000``.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_of, texts.cast(pa.large_binary()).to_pylist()), pa.string()
        )

    return apply_text_udf(fingerprint_batch, pa.string(), text)


@arrow_batch_udf("double")
def likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """Compute ``fingerprint_similarity`` (0 to 1) per row, or null if either input is null."""
    pairs = zip(first.to_pylist(), second.to_pylist())
    return pa.array(
        (fingerprint_similarity(*pair) if all(pair) else None for pair in pairs),
        pa.float64(),
    )


def fingerprint_of(content: bytes) -> str:
    hashes = rolling_hashes(content)

    def count_chunks(size: int) -> int:
        return np.count_nonzero(hashes < 2**32 // size) + 1

    def signature(size: int) -> str:
        ends = (np.flatnonzero(hashes < 2**32 // size) + 1).tolist()
        crcs = [
            zlib.crc32(content[a:b])
            for a, b in pairwise([0, *ends, len(content)])
            if a < b
        ]
        return "".join([BASE64_ALPHABET[crc % len(BASE64_ALPHABET)] for crc in crcs])

    block_size = MIN_BLOCK_SIZE
    while block_size * USUAL_CHUNKS < len(content):
        block_size *= 2
    while count_chunks(block_size) < FEWEST_CHUNKS and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
    while count_chunks(block_size) > MOST_CHUNKS:
        block_size *= 2
    return f"{block_size}:{signature(block_size)}:{signature(2 * block_size)}:{zlib.crc32(content):08x}"


def rolling_hashes(content: bytes) -> np.ndarray:
    """Compute a polynomial hash of the last ``WINDOW_BYTES`` at each byte, by window doubling."""
    hashes = (np.frombuffer(content, np.uint8) + np.uint32(1)) * np.uint32(
        HASH_MULTIPLIER
    )
    width = 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(
            pow(HASH_MULTIPLIER, width, 2**32)
        )
        width *= 2
    return hashes


def fingerprint_similarity(first: str, second: str) -> float:
    """Return 1 minus the normalised edit distance, at the best-scoring common block size.

    Equal fingerprints score 1, and those with no common block size score 0. Because any two
    signatures partly match by chance, they also score 0 unless they have a common substring of
    ``MIN_COMMON_SUBSTRING`` characters (fewer for short signatures).
    """
    if first == second:
        return 1.0
    first_sigs = _signatures_by_block_size(first)
    second_sigs = _signatures_by_block_size(second)
    best_score = 0.0
    for block_size in first_sigs.keys() & second_sigs.keys():
        left, right = first_sigs[block_size], second_sigs[block_size]
        min_common = min(MIN_COMMON_SUBSTRING, 2 + max(len(left), len(right)) // 12)
        if any(
            left[i : i + min_common] in right for i in range(len(left) - min_common + 1)
        ):
            best_score = max(
                best_score, 1 - edit_distance(left, right) / (len(left) + len(right))
            )
    return best_score


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, using Hyyro's bit-parallel LCS algorithm."""
    char_masks = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    row = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = row & char_masks.get(char, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return 2 * row.bit_count() + len(right) - len(left)


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse, _ = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}
