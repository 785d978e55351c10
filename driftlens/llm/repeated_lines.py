"""Deduplicate lines, or runs of lines, across the corpus, keeping the first occurrence.

Matches are found by winnowing (Schleimer, Wilkerson and Aiken, 2003) over line hashes. The
fingerprint of a window of ``min_lines`` lines is the minimum hash of any ``seed_lines`` consecutive
lines in it. Identical windows have the same fingerprint, so no duplicate run of that length is
missed. The default window is one line, so every line is fingerprinted and every duplicate is found.
"""

from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from driftlens import storage
from driftlens.llm import groups
from driftlens.llm.batches import (
    lengths_to_offsets,
    split_buffer,
    apply_text_udf,
    offsets_to_segment_ids,
    mix64,
)
from driftlens.llm.documents import DOC_KEY, select_with_key, join_annotations
from driftlens.llm.spans import REMOVAL_RESULT_TYPE, remove_spans

MIN_LINES = 1
SEED_LINES = 2

_HASH_BYTES = 8
# ``context`` holds the line hashes of all windows that selected the seed, from ``first_line`` on.
_SEED_TYPE = pa.struct(
    {"fingerprint": pa.int64(), "first_line": pa.int32(), "context": pa.binary()}
)
_WINDOW_COLUMNS = (*DOC_KEY, "line", "run")


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    seed_lines: int | None = None,
    min_chars: int = 0,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the ``removed`` spans.

    Spans are code point offsets into the original text. A line is removed if it is part of a run of
    ``min_lines`` lines that also starts earlier, either in a document with a smaller id or in the
    same document. The first occurrence of every line is therefore kept. Lines are compared after
    stripping leading and trailing whitespace. Blank lines are ignored for matching and are removed
    only inside a removed span. All rows are returned, null texts become empty strings, and
    duplicate input rows are not deduplicated against each other.

    By default every later occurrence of a line is removed, since boilerplate can be as short as a
    line that recurs by chance. Set ``min_chars`` to keep duplicate runs with fewer than that many
    characters in total.
    """
    if seed_lines is None:
        seed_lines = min(SEED_LINES, min_lines)
    if not 1 <= seed_lines <= min_lines:
        raise ValueError("seed_lines must be from 1 to min_lines")

    def remove_duplicates(texts: pa.Array, window_starts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), window_starts.to_pylist())
        removals = (
            (text, _removal_spans(text, starts, min_lines, min_chars))
            for text, starts in rows
        )
        return pa.array((remove_spans(*row) for row in removals), REMOVAL_RESULT_TYPE)

    duplicates_df = _find_duplicate_windows(docs, min_lines, seed_lines)
    edits_df = duplicates_df.groupBy(*DOC_KEY).agg(collect_set("line").alias("lines"))
    return join_annotations(
        docs,
        edits_df,
        lambda edit: apply_text_udf(
            remove_duplicates, REMOVAL_RESULT_TYPE, "text", edit["lines"]
        ),
    )


def winnow(texts: pa.Array, min_lines: int, seed_lines: int) -> pa.Array:
    """Return the winnowing fingerprints of each text, breaking ties by the leftmost minimum."""
    lines_by_text = [
        [*filter(None, map(str.strip, text.split("\n")))] for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(lines) for lines in lines_by_text])
    if offsets[-1] < min_lines:
        return pa.array([[]] * len(texts), pa.list_(_SEED_TYPE))
    encoded_lines = (line.encode() for lines in lines_by_text for line in lines)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded_lines), np.uint64)

    seeds = hashes
    for line_offset in range(1, seed_lines):
        seeds = mix64(mix64(seeds[:-1]) + hashes[line_offset:])
    text_ids = offsets_to_segment_ids(offsets)
    window_starts = np.flatnonzero(
        text_ids[: len(hashes) - min_lines + 1] == text_ids[min_lines - 1 :]
    )
    candidates = sliding_window_view(seeds, min_lines - seed_lines + 1)[window_starts]
    min_positions = window_starts + candidates.argmin(axis=1)

    selected, first_window, window_counts = np.unique(
        min_positions, return_index=True, return_counts=True
    )
    first_line = window_starts[first_window]
    context_offsets = lengths_to_offsets(window_counts + min_lines - 1)
    shift = (first_line - context_offsets[:-1])[offsets_to_segment_ids(context_offsets)]
    contexts = split_buffer(
        hashes[np.arange(len(shift)) + shift], context_offsets * _HASH_BYTES
    )
    fields = [
        seeds[selected].view(np.int64),
        first_line - offsets[text_ids[selected]],
        contexts,
    ]
    fingerprints = pa.StructArray.from_arrays(fields, _SEED_TYPE.names)
    return pa.ListArray.from_arrays(np.searchsorted(selected, offsets), fingerprints)


def _find_duplicate_windows(
    docs: DataFrame, min_lines: int, seed_lines: int
) -> DataFrame:
    """Return the document key and starting ``line`` of each window that duplicates an earlier one.

    Only seeds with a shared fingerprint are expanded into the windows that selected them. Grouping
    windows by content instead of comparing them pairwise keeps the cost linear, however often a run
    occurs. A longer run is the union of its overlapping windows.
    """
    winnow_batch = partial(winnow, min_lines=min_lines, seed_lines=seed_lines)
    seeds_df = select_with_key(
        docs, inline(apply_text_udf(winnow_batch, pa.list_(_SEED_TYPE), "text"))
    )
    if min_lines == 1:
        # The fingerprint covers the whole window, so no expansion is needed.
        return _exclude_first_occurrences(
            seeds_df.select(*DOC_KEY, "first_line", "fingerprint").toDF(
                *_WINDOW_COLUMNS
            )
        )
    seeds_df = storage.checkpoint(seeds_df)
    duplicate_keys_df = groups.find_duplicate_keys(seeds_df, "fingerprint")
    matches_df = groups.skew_join_groups(
        seeds_df, duplicate_keys_df, "fingerprint", [*DOC_KEY, "first_line"]
    )

    def extract_window(shift: Column) -> Column:
        run = substring("context", shift * _HASH_BYTES + 1, min_lines * _HASH_BYTES)
        return struct((col("first_line") + shift).alias("line"), run.alias("run"))

    shifts = sequence(lit(0), (length("context") / _HASH_BYTES).cast("int") - min_lines)
    return _exclude_first_occurrences(
        matches_df.select(*DOC_KEY, inline(transform(shifts, extract_window)))
    )


def _exclude_first_occurrences(windows_df: DataFrame) -> DataFrame:
    """Return the windows whose ``run`` also occurs at an earlier position."""
    windows_df = storage.checkpoint(windows_df)
    position = struct(*DOC_KEY, "line")
    runs_df = groups.find_duplicate_keys(windows_df, "run", earliest=F.min(position))
    return groups.skew_join_groups(
        windows_df, runs_df, "run", [*DOC_KEY, "line"]
    ).filter(position > col("earliest"))


def _removal_spans(
    text: str, window_starts: list[int] | None, min_lines: int, min_chars: int
) -> list[tuple[int, int]]:
    """Merge duplicate windows into character spans, each including one adjacent newline.

    ``window_starts`` are indices into the non-blank lines of ``text``.
    """
    if not window_starts:
        return []
    lines = text.split("\n")
    line_spans = pairwise(accumulate((len(line) + 1 for line in lines), initial=0))
    line_spans = [span for span, line in zip(line_spans, lines) if line.strip()]
    runs = []
    for start in sorted(window_starts):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = start + min_lines
        else:
            runs.append([start, start + min_lines])
    line_lengths = [*filter(None, (len(line.strip()) for line in lines))]
    runs = [
        (start, end) for start, end in runs if sum(line_lengths[start:end]) >= min_chars
    ]
    spans = [(line_spans[start][0], line_spans[end - 1][1]) for start, end in runs]
    if spans and spans[-1][1] > len(text):
        spans[-1] = (max(spans[-1][0] - 1, 0), len(text))
    return spans
