"""Find every sliding window of words that duplicates an earlier one in the corpus, at any offset.

A window's fingerprint is the minimum hash of any ``SEED_WORDS`` consecutive words in it, so
identical windows have the same fingerprint. Adjacent windows usually select the same seed and are
shuffled together as one window range. A range with a unique fingerprint has no duplicates, and a
range identical to an earlier one is a duplicate. Only distinct ranges that share a fingerprint,
such as those at the ends of a copied passage, are compared window by window.
"""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct

from driftlens import storage
from driftlens.llm import groups
from driftlens.llm.batches import (
    Words,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    mix64,
)
from driftlens.llm.documents import DOC_KEY, select_with_key

# Affects performance only: longer seeds produce more ranges, shorter seeds more chance matches.
SEED_WORDS = 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A range of ``count`` consecutive windows, starting at word index ``first``.
_WINDOW_RANGE_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "digest": pa.int64(),
        "first": pa.int32(),
        "count": pa.int32(),
    }
)
_WINDOW_TYPE = pa.struct({"digest": pa.int64(), "first": pa.int32()})


def normalise_text(text: str) -> str:
    """Apply NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def mark_duplicate_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return the key and ``marks`` of documents that may have duplicate ``length``-word windows.

    A mark with ``sign`` 1 covers windows whose fingerprint is shared, and a mark with ``sign`` -1
    cancels those that are first occurrences. Use ``repeated_word_ranges`` to resolve the marks.
    """
    # Hash the texts twice to avoid checkpointing every range, since few ranges are shared.
    compute_ranges = partial(_compute_window_ranges, length=length)
    ranges_df = select_with_key(
        docs,
        inline(apply_text_udf(compute_ranges, pa.list_(_WINDOW_RANGE_TYPE), "text")),
    )
    duplicate_keys_df = groups.find_duplicate_keys(ranges_df, "fingerprint")
    matches_df = groups.skew_join_groups(
        ranges_df, duplicate_keys_df, "fingerprint", [*DOC_KEY, "first"]
    )
    matches_df = storage.checkpoint(matches_df.select(*ranges_df.columns))

    distinct_df = storage.checkpoint(
        _first_occurrences(matches_df, "fingerprint", "digest")
    )
    ambiguous_keys_df = groups.find_duplicate_keys(distinct_df, "fingerprint")
    distinct_df = groups.skew_join_groups(
        distinct_df, ambiguous_keys_df, "fingerprint", [*DOC_KEY, "first"], "left"
    )
    is_ambiguous = col("size").isNotNull()

    ambiguous_df = _collect_marks_by_document(
        distinct_df.filter(is_ambiguous), "first", "count"
    )
    texts_df = select_with_key(docs, col("text")).join(
        ambiguous_df.hint("shuffle_hash"), list(DOC_KEY)
    )
    windows_col = apply_text_udf(
        partial(_expand_window_ranges, length=length),
        pa.list_(_WINDOW_TYPE),
        "text",
        col("marks"),
    )
    windows_df = _first_occurrences(
        texts_df.select(*DOC_KEY, inline(windows_col)), "digest"
    ).withColumn("count", lit(1))

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*DOC_KEY, "first", "count", lit(sign).alias("sign"))

    first_occurrences_df = with_sign(distinct_df.filter(~is_ambiguous), -1).union(
        with_sign(windows_df, -1)
    )
    return _collect_marks_by_document(
        with_sign(matches_df, 1).union(first_occurrences_df), "first", "count", "sign"
    )


def repeated_word_ranges(marks: pa.ListScalar, length: int) -> list[tuple[int, int]]:
    """Return the end-exclusive word ranges covered by one document's duplicate windows."""
    if not marks.is_valid:
        return []
    starts, counts, signs = (field.to_numpy() for field in marks.values.flatten())
    deltas = np.bincount(
        np.concatenate([starts, starts + counts]), np.concatenate([signs, -signs])
    )
    duplicate_starts = np.flatnonzero(np.cumsum(deltas) > 0)
    runs = np.split(
        duplicate_starts, np.flatnonzero(np.diff(duplicate_starts) > length) + 1
    )
    return [(int(run[0]), int(run[-1]) + length) for run in runs if len(run)]


def _first_occurrences(df: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate on ``content_cols``, keeping the first row by document key, then position."""
    position = struct(*df.drop(*content_cols).columns)
    return (
        df.groupBy(*content_cols)
        .agg(F.min(position).alias("place"))
        .select("place.*", *content_cols)
    )


def _collect_marks_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect ``fields`` into distinct ``marks`` per document key, so duplicate rows count once."""
    marks = collect_set(struct(*fields)).alias("marks")
    return df.repartition(*DOC_KEY).groupBy(*DOC_KEY).agg(marks)


def _compute_window_ranges(texts: pa.Array, length: int) -> pa.Array:
    """Group each text's windows into ranges by seed, breaking ties by the leftmost minimum."""
    hashes, offsets = _word_hashes(texts)
    text_ids = offsets_to_segment_ids(offsets)
    window_starts = np.flatnonzero(
        np.arange(len(hashes)) + length <= offsets[text_ids + 1]
    )
    if not len(window_starts):
        return pa.array([[]] * len(texts), pa.list_(_WINDOW_RANGE_TYPE))

    seed_words = min(SEED_WORDS, length)
    seeds = _sliding_reduce(hashes, seed_words)
    fingerprints = _sliding_reduce(seeds, length - seed_words + 1, np.minimum)[
        window_starts
    ]
    # End a range when its seed leaves the window, so that identical windows in periodic text fall
    # into separate ranges.
    is_range_end = (
        (seeds[window_starts] == fingerprints)[:-1]
        | (np.diff(fingerprints) != 0)
        | (np.diff(text_ids[window_starts]) != 0)
    )
    range_starts = np.flatnonzero(np.append(True, is_range_end))
    digests = np.add.reduceat(
        _sliding_reduce(hashes, length)[window_starts], range_starts
    )

    first_word = window_starts[range_starts]
    counts = np.diff(range_starts, append=len(window_starts))
    hash_fields = [fingerprints[range_starts].view(np.int64), digests.view(np.int64)]
    fields = [*hash_fields, first_word - offsets[text_ids[first_word]], counts]
    ranges = pa.StructArray.from_arrays(fields, _WINDOW_RANGE_TYPE.names)
    return pa.ListArray.from_arrays(np.searchsorted(first_word, offsets), ranges)


def _expand_window_ranges(
    texts: pa.Array, stretches: pa.Array, length: int
) -> pa.Array:
    """Expand each text's window ranges (``stretches``) into individual windows."""
    hashes, offsets = _word_hashes(texts)
    first_word, counts = (field.to_numpy() for field in stretches.flatten().flatten())
    range_offsets = lengths_to_offsets(counts)
    window_offsets = range_offsets[
        lengths_to_offsets(stretches.value_lengths().to_numpy())
    ]
    window_starts = np.arange(range_offsets[-1]) + np.repeat(
        first_word - range_offsets[:-1], counts
    )
    digests = _sliding_reduce(hashes, length)[
        window_starts + offsets[offsets_to_segment_ids(window_offsets)]
    ]
    windows = pa.StructArray.from_arrays(
        [digests.view(np.int64), window_starts], _WINDOW_TYPE.names
    )
    return pa.ListArray.from_arrays(window_offsets, windows)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every normalised word, and the word offsets of each text."""
    word_lists = pa.array(map(str.split, texts.to_pylist()), pa.list_(pa.string()))
    words = Words.of(
        word_lists.flatten(), lengths_to_offsets(word_lists.value_lengths().to_numpy())
    )
    encoded_words = (
        normalise_text(word).encode()
        for word in words.distinct.to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64)
    return hashes[words.codes], words.bounds


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _HASH_MULTIPLIER + right)


def _sliding_reduce(
    values: np.ndarray, length: int, combine=_combine_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling. Combined halves may overlap."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
