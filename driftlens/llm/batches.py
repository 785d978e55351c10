"""Process Arrow text batches as flat arrays, sliced to bound worker memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import struct

from driftlens.functions.udfs import arrow_batch_udf
from driftlens.llm.documents import sanitize_text

MAX_SLICE_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 256


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.bincount(
            offsets_to_segment_ids(self.bounds),
            values[self.codes],
            len(self.bounds) - 1,
        )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column | str,
    *cols: Column,
) -> Column:
    """Apply an Arrow function to complete, non-null texts and any additional columns."""

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in iter_slices(*batch.flatten()):
                yield func(*arrays).cast(return_type)

    fields = (
        column.alias(f"_{i}") for i, column in enumerate([sanitize_text(text), *cols])
    )
    return arrow_batch_udf(return_type)(by_slice)(struct(*fields))


def iter_slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row slices of the columns, each holding one text plus at most ``MAX_SLICE_BYTES``."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(ends // MAX_SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield [column[start:end] for column in (texts, *other_columns)]
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy binary array. The inverse of ``flat``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and the byte offsets that delimit them."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(non_empty), lengths_to_offsets(non_empty)[offsets - offsets[0]]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
