"""Subword segmentation lattices and the forward-backward algorithm over them (Kudo, 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from driftlens.llm.batches import lengths_to_offsets, flat, offsets_to_segment_ids

MAX_WORD_LENGTH = 64
# Per-byte scale factor that keeps path sums within the range of a double, for words of up to
# ``MAX_WORD_LENGTH`` bytes and piece probabilities down to ``MIN_PROBABILITY``.
_BYTE_SCALE = 2e4
MIN_PROBABILITY = 1e-9


class PieceTrie:
    """A trie of byte strings. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, vocabulary: Iterable[bytes]):
        valid_pieces = {
            piece for piece in vocabulary if 0 < len(piece) <= MAX_WORD_LENGTH
        }
        self.strings = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        self.lengths = np.array([len(piece) for piece in self.strings])
        prefixes = sorted(
            {piece[:end] for piece in self.strings for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.at_node = np.full(len(prefixes), -1)
        self.at_node[[node_ids[piece] for piece in self.strings]] = np.arange(
            len(self.strings)
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 (also the root's id) if it has none."""
        return self._branches.get_indexer(256 * nodes + next_bytes) + 1

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert probabilities, one column per piece, to the scaled weights a ``Lattice`` uses."""
        return np.maximum(probabilities, MIN_PROBABILITY) * _BYTE_SCALE**self.lengths


class Lattice:
    """A graph over byte positions in words, with one edge per occurrence of a piece."""

    def __init__(self, words: pa.Array, pieces: PieceTrie):
        data, word_offsets = flat(words)
        word_ids = offsets_to_segment_ids(word_offsets)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = []
        remaining_bytes = word_offsets[1:][word_ids] - starts
        while len(starts):
            length = len(edges) + 1
            nodes = pieces.follow(nodes, data[starts + length - 1])
            matches = np.flatnonzero((piece_ids := pieces.at_node[nodes]) >= 0)
            edges.append((starts[matches], piece_ids[matches]))
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        starts, piece_ids = map(np.concatenate, zip(*edges))

        edge_offsets = (starts - word_offsets[word_ids[starts]]).astype(np.uint8)
        order = np.argsort(edge_offsets, kind="stable")
        self._steps = lengths_to_offsets(np.bincount(edge_offsets))
        self.piece = piece_ids[order]
        self.word = word_ids[starts[order]]
        # A word of n bytes has n + 1 lattice positions.
        self._source = starts[order] + self.word
        self._target = self._source + pieces.lengths[self.piece]
        self._first = word_offsets[:-1] + np.arange(len(words))
        self._last = self._first + np.diff(word_offsets)

    def log_likelihoods(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        log_scale = (self._last - self._first) * np.log(_BYTE_SCALE)
        return np.log(self._forward(edge_weights)[self._last]) - log_scale

    def edge_shares(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation."""
        forward = self._forward(edge_weights)
        backward = np.zeros_like(forward)
        backward[self._last] = 1
        for step in reversed(list(self._by_offset())):
            np.add.at(
                backward,
                self._source[step],
                edge_weights[step] * backward[self._target[step]],
            )
        path_weights = forward[self._source] * edge_weights * backward[self._target]
        return path_weights / forward[self._last][self.word]

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all paths from the start of a word to each position."""
        forward = np.zeros(self._last[-1] + 1)
        forward[self._first] = 1
        for step in self._by_offset():
            np.add.at(
                forward,
                self._target[step],
                forward[self._source[step]] * edge_weights[step],
            )
        return forward

    def _by_offset(self) -> Iterator[slice]:
        """Iterate over slices of edges, grouped by ascending start offset within their word."""
        return map(slice, self._steps[:-1], self._steps[1:])
