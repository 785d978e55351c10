r"""Pre-tokenize texts for byte-level BPE. Merges never cross a pre-token boundary.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but matching is vectorized over a whole batch by comparing each character with its neighbours.
"""

import re
import sys
from collections.abc import Collection
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from driftlens.llm.batches import Words, decode_code_points, split_buffer, flat

OTHER, LETTER, NUMBER, BLANK = range(4)
# English contraction suffixes. Each forms its own pre-token together with the leading apostrophe.
CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pretokens(texts: pa.Array, special_tokens: Collection[bytes] = ()) -> Words:
    """Split texts into pre-tokens. A special token stays whole and acts as a text boundary."""
    data, text_offsets = flat(texts)
    code_points, char_offsets = decode_code_points(data)
    special_spans = np.searchsorted(
        char_offsets, _find_special_tokens(special_tokens, data, text_offsets)
    )
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    is_boundary[special_spans] = True

    is_start = _word_starts(code_points, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = char_offsets[np.flatnonzero(is_start)]
    return Words.of(
        split_buffer(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def _word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts, with one extra entry for the end of the input.

    No pre-token crosses a position flagged in ``is_boundary``.
    """
    char_classes = _build_char_class_lookup().take(code_points)
    is_whitespace = char_classes == BLANK
    is_start = is_boundary.copy()
    has_space_prefix = (code_points[:-1] == ord(" ")) & ~is_whitespace[1:]
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~has_space_prefix
    # Split the last whitespace character before a word from the rest of the whitespace run.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _find_special_tokens(
    special_tokens: Collection[bytes], data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of each special token, preferring the longest match."""
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for text_span in pairwise(text_offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(data.data, *text_span)]
    return np.array(spans, np.int64).reshape(-1, 2)


@cache
def _build_char_class_lookup() -> np.ndarray:
    """Map each code point to its character class, using the Unicode version of ``tokenizers``."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    patterns = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}
    matchers = {
        char_class: Split(Regex(pattern), "removed", invert=True)
        for char_class, pattern in patterns.items()
    }
    # Skip surrogates (not valid characters) and planes 4 and up (no letters, numbers or whitespace).
    for block_start in chain(range(0, 0xD800, 0x800), range(0xE000, 0x40000, 0x800)):
        characters = "".join(map(chr, range(block_start, block_start + 0x800)))
        for char_class, matcher in matchers.items():
            for _, (start, end) in matcher.pre_tokenize_str(characters):
                char_classes[block_start + start : block_start + end] = char_class
    return char_classes
