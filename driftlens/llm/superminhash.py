"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftlens.llm.batches import (
    Words,
    lengths_to_offsets,
    split_buffer,
    offsets_to_segment_ids,
    mix64,
    split_words,
)

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def hashed_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    columns, offsets = _build_shingles(words, shingle_size)
    word_hashes = np.append(words.hashes(), np.uint64(0))
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in columns:
        hashes = mix64(hashes + word_hashes.take(codes))
    return _distinct_per_text(hashes, offsets)


def shingle_ids(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as zero-based ids, collision-free in the batch."""
    columns, offsets = _build_shingles(split_words(pc.ascii_lower(texts)), shingle_size)
    rows = np.stack(columns, axis=1)
    shingle_bytes = split_buffer(
        rows.ravel(), np.arange(len(rows) + 1) * shingle_size * rows.itemsize
    )
    return _distinct_per_text(
        shingle_bytes.dictionary_encode().indices.to_numpy(), offsets
    )


def compute_signatures(shingle_sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature row of ``num_slots`` values per set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element permutes the slots, seeded by its hash, and gives the j-th slot a candidate value
    of j plus a random fraction. Each slot keeps its minimum. Step j is vectorized over all
    elements, and a set stops early once all its slots are filled, since later candidates are
    larger. A large set needs only one step.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(shingle_sets), num_slots), unset)
    elements = np.concatenate(shingle_sets)
    set_ids = offsets_to_segment_ids(lengths_to_offsets([len(s) for s in shingle_sets]))
    permutations = row_offsets = None
    for step in range(num_slots):
        random_bits = mix64(elements + np.uint64((step + 1) * _GOLDEN_GAMMA % 2**64))
        slot = swap_index = step + (
            (random_bits >> 32) * np.uint64(num_slots - step) >> 32
        ).astype(np.int64)
        if step:
            slot = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + step]
        candidates = (random_bits & 0xFFFFFFFF) + np.uint64(step << 32)
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slot, candidates)

        active = np.flatnonzero((signatures.max(axis=1) == unset)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        if step:
            row_offsets = row_offsets[active]
        else:
            # Allocate permutations only for the elements still active after the first step.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
            )
            row_offsets = np.arange(len(active)) * num_slots
            permutations[row_offsets + swap_index[active]] = 0
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key per band of each signature, seeded to keep bands distinct."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def _build_shingles(
    words: Words, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the shingle offsets of each text.

    A non-empty text with fewer than ``shingle_size`` words yields one shingle, padded with an
    out-of-vocabulary code.
    """
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    )
    pad_counts = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.bounds[1:], pad_counts), len(words.distinct)
    )
    shifts = lengths_to_offsets(lengths + pad_counts)[:-1] - offsets[:-1]
    shingle_starts = np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))
    return [
        codes[position:].take(shingle_starts) for position in range(shingle_size)
    ], offsets


def _distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    distinct_values = []
    for start, end in pairwise(offsets.tolist()):
        sorted_values = np.sort(values[start:end])
        is_new = np.ones(len(sorted_values), bool)
        is_new[1:] = sorted_values[1:] != sorted_values[:-1]
        distinct_values.append(sorted_values[is_new])
    return distinct_values
