"""Deduplicate passages across the corpus at word, clause, line or paragraph granularity."""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, struct

from driftlens.llm.batches import apply_text_udf
from driftlens.llm.documents import DOC_KEY, select_with_key, join_annotations
from driftlens.llm.spans import REMOVAL_RESULT_TYPE, remove_spans
from driftlens.llm.word_windows import (
    mark_duplicate_windows,
    normalise_text,
    repeated_word_ranges,
)

# Delimiter for each unit type, including trailing whitespace. A clause ends at a line break, at
# punctuation or after a long word; the last rule lets unpunctuated text be split too.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
    "line": re.compile(r"\n\s*"),
    "clause": re.compile(r"[\n。！？ ](?:(?<! )|(?<=[.,;:!?] )|(?<=\S{10} ))\s*"),
}
# Shorter clauses are not distinctive enough and are merged with the next clause on the same line.
MIN_CLAUSE_LENGTH = 24
MIN_WORDS = 30

_DIGESTS_TYPE = pa.list_(pa.binary())
_WORD_PATTERN = re.compile(r"\S+")


def remove_repeated_passages(
    docs: DataFrame, unit: str = "word", min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add the ``removed`` spans.

    Spans are code point offsets into the original text. A word is removed if it is part of a run of
    ``min_words`` words that, after ``normalise_text``, also starts earlier, either in a document
    with a smaller id or in the same document. A duplicate passage is therefore removed in full
    regardless of its context, while short common phrases are kept.

    With a larger ``unit``, only whole paragraphs, lines or clauses are compared and removed. The
    first occurrence is kept, and consecutive duplicate units are removed if they total at least
    ``min_words`` words.

    All rows are returned, null texts become empty strings, and duplicate input rows are not
    deduplicated against each other. First occurrences are found with partial aggregation and only
    they are joined back to their documents, so even a passage shared by a third of the corpus does
    not cause partition skew.
    """
    if unit == "word":
        return _remove_repeated_word_runs(docs, max(min_words, 1))
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of word, {', '.join(UNIT_DELIMITERS)}")

    def compute_digests(texts: pa.Array) -> pa.Array:
        def hash_units(text: str) -> list[bytes]:
            encoded_units = (
                normalise_text(text[start:end]).encode()
                for start, end in iter_unit_spans(text, unit)
            )
            return list(map(xxhash.xxh3_128_digest, encoded_units))

        return pa.array(map(hash_units, texts.to_pylist()), _DIGESTS_TYPE)

    def remove_duplicates(texts: pa.Array, keep_indices: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), keep_indices.to_pylist())
        removals = (
            (text, _find_duplicate_spans(text, unit, set(indices or ()), min_words))
            for text, indices in rows
        )
        return pa.array((remove_spans(*row) for row in removals), REMOVAL_RESULT_TYPE)

    units_df = select_with_key(
        docs,
        posexplode(apply_text_udf(compute_digests, _DIGESTS_TYPE, "text")).alias(
            "unit", "digest"
        ),
    )
    earliest_df = units_df.groupBy("digest").agg(
        F.min(struct(*DOC_KEY, "unit")).alias("place")
    )
    keep_df = earliest_df.select("place.*").repartition(*DOC_KEY)
    keep_df = keep_df.groupBy(*DOC_KEY).agg(collect_list("unit").alias("units"))
    return join_annotations(
        docs,
        keep_df,
        lambda annotation: apply_text_udf(
            remove_duplicates, REMOVAL_RESULT_TYPE, "text", annotation["units"]
        ),
    )


def iter_unit_spans(text: str, unit: str) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each unit, covering all of the text except leading whitespace."""
    start = previous_end = len(text) - len(text.lstrip())
    for delimiter in UNIT_DELIMITERS[unit].finditer(text, start):
        end = delimiter.end()
        if (
            delimiter.start() - previous_end >= MIN_CLAUSE_LENGTH
            or "\n" in delimiter[0]
        ):
            yield start, end
            start = end
        previous_end = end
    if start < len(text):
        yield start, len(text)


def _remove_repeated_word_runs(docs: DataFrame, min_words: int) -> DataFrame:
    def remove_duplicates(texts: pa.Array, marks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), marks)
        removals = (
            (text, _word_spans(text, repeated_word_ranges(doc_marks, min_words)))
            for text, doc_marks in rows
        )
        return pa.array((remove_spans(*row) for row in removals), REMOVAL_RESULT_TYPE)

    marks_df = mark_duplicate_windows(docs, min_words)
    return join_annotations(
        docs,
        marks_df,
        lambda annotation: apply_text_udf(
            remove_duplicates, REMOVAL_RESULT_TYPE, "text", annotation["marks"]
        ),
    )


def _word_spans(text: str, word_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Convert word ranges to character spans, each including the whitespace on one side."""
    if not word_ranges:
        return []
    word_offsets = [*map(re.Match.start, _WORD_PATTERN.finditer(text)), len(text)]
    return [
        _preserve_line_breaks(text, word_offsets[start], word_offsets[end])
        for start, end in word_ranges
    ]


def _find_duplicate_spans(
    text: str, unit: str, keep_indices: set[int], min_words: int
) -> list[tuple[int, int]]:
    """Return spans of consecutive units not in ``keep_indices`` with at least ``min_words`` words."""
    spans = []
    for is_kept, run in groupby(
        enumerate(iter_unit_spans(text, unit)), lambda item: item[0] in keep_indices
    ):
        if not is_kept:
            unit_spans = [span for _, span in run]
            start, end = unit_spans[0][0], unit_spans[-1][1]
            if len(text[start:end].split()) >= min_words:
                spans.append(_preserve_line_breaks(text, start, end))
    return spans


def _preserve_line_breaks(text: str, start: int, end: int) -> tuple[int, int]:
    """Adjust a removal span so that it does not join two lines or leave trailing whitespace.

    A span that ends the text, or starts mid-line and ends a line, includes the preceding whitespace
    instead of the trailing whitespace.
    """
    content_end = start + len(text[start:end].rstrip())
    is_line_start = start == 0 or text[start - 1] == "\n"
    if content_end == len(text) or (
        "\n" in text[content_end:end] and not is_line_start
    ):
        while start and text[start - 1].isspace():
            start -= 1
        return start, content_end
    return start, end
