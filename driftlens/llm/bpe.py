"""Byte-level byte-pair encoding and decoding, as column functions that need no shuffle."""

import heapq
import json
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from driftlens.functions.udfs import arrow_batch_udf
from driftlens.llm.batches import split_buffer, flat, apply_text_udf
from driftlens.llm.pretokens import split_pretokens

ID_BYTES = 4
WORD_CACHE_SIZE = 650_000

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _IDS_TYPE, "decoded": pa.string()})

# Vocabulary files map printable Latin-1 bytes to themselves and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: code
    for code, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
}


class BytePairCodec:
    """A byte-level BPE tokenizer that reproduces the token ids of a JSON tokenizer definition.

    With ``match_specials``, special token strings in a text are encoded as those tokens, which is
    the default in the ``tokenizers`` library. Unsupported tokenizer options raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, match_specials: bool = True):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._specials = added_tokens if match_specials else {}
        self._byte_ids = [vocab[chr(_BYTE_TO_UNICODE[byte])] for byte in range(256)]
        self._merges = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocab[left], vocab[right]] = rank, vocab[left + right]

        to_byte = {code: byte for byte, code in _BYTE_TO_UNICODE.items()}
        tokens = {
            id_: token.translate(to_byte).encode("latin-1")
            for token, id_ in vocab.items()
        }
        tokens |= {id_: token for token, id_ in added_tokens.items()}
        # The last entry is an empty sentinel for unknown ids.
        self._strings = pa.array(tokens.get(id_, b"") for id_ in range(max(tokens) + 2))
        self._known = {}

    def merge(self, word: bytes) -> list[int]:
        """Apply the BPE merges to one word and return its token ids, in O(n log n) time.

        The symbols form a doubly linked list, and a heap orders the candidate merges by rank and
        then by position. Stale entries, whose symbols have since changed, are skipped.
        """
        get_rule = self._merges.get
        symbols = [None, *map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(get_rule, pairwise(symbols)))
            if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            removed_pos = next_pos[pos]
            if get_rule((symbols[pos], symbols[removed_pos])) is not rule:
                continue
            symbols[pos], symbols[removed_pos] = rule[1], None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if rule := get_rule((symbols[left], symbols[pos])):
                heapq.heappush(heap, (rule, left))
            if rule := get_rule((symbols[pos], symbols[right])):
                heapq.heappush(heap, (rule, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian 32-bit token ids, caching the result for each word."""
        words = split_pretokens(texts, self._specials)
        if len(self._known) + len(words.distinct) > WORD_CACHE_SIZE:
            self._known.clear()
        get_cached = self._known.get
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        packed = [get_cached(word) or self._learn(word) for word in distinct_words]
        data, word_offsets = flat(pa.array(packed, pa.large_binary()).take(words.codes))
        return split_buffer(data, word_offsets[words.bounds])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        indices = np.minimum(ids.astype(np.uint64), len(self._strings) - 1)
        return str(flat(self._strings.take(indices))[0].data, "utf-8", "replace")

    def _learn(self, word: bytes) -> bytes:
        ids = [self._specials[word]] if word in self._specials else self.merge(word)
        packed = self._known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class CompiledCodec(BytePairCodec):
    """An equivalent codec that merges uncached words with the compiled ``tokenizers`` model."""

    def __init__(self, tokenizer_json: str, match_specials: bool = True):
        super().__init__(tokenizer_json, match_specials)
        self._model = Tokenizer.from_str(tokenizer_json).model

    def merge(self, word: bytes) -> list[int]:
        unicode_word = word.decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in self._model.tokenize(unicode_word)]


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode a text as ``array<int>`` token ids without truncation. Null gives an empty array."""
    codec_bc = SparkSession.active().sparkContext.broadcast(codec)
    return apply_text_udf(
        lambda texts: _encode_batch(codec_bc.value, texts), _IDS_TYPE, text
    )


def encode_to_bytes(text: Column | str, codec: BytePairCodec) -> Column:
    """Like ``encode``, but pack the ids into one binary value as little-endian uint32."""
    codec_bc = SparkSession.active().sparkContext.broadcast(codec)
    return apply_text_udf(lambda texts: codec_bc.value.encode(texts), pa.binary(), text)


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped."""
    codec_bc = SparkSession.active().sparkContext.broadcast(codec)

    @arrow_batch_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(codec_bc.value, id_lists)

    return decode_udf(coalesce(ids, array().cast("array<int>")))


def round_trip(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode and decode a text into ``struct<ids, decoded>``, using one Python worker per task."""
    codec_bc = SparkSession.active().sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(codec_bc.value, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(codec_bc.value, ids)], _ROUND_TRIP_TYPE.names
        )

    return apply_text_udf(encode_and_decode, _ROUND_TRIP_TYPE, text)


def _encode_batch(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    data, offsets = flat(codec.encode(texts))
    return pa.ListArray.from_arrays(offsets // ID_BYTES, data.view("<i4"))


def _decode_batch(codec: BytePairCodec, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy()
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        (codec.decode(ids[start:end]) for start, end in pairwise(offsets)), "string"
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE, without normaliser or affixes, is supported"
        )
