"""Test that chunking and sequence packing keep every token, never overlap and waste little space."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftlens.llm import queries
from driftlens.llm.packing import assemble_sequences, chunk_documents, pack, assign_bins
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support.tables import get_executed_plan, collect_dicts, read_stored_rows


def collect_sequences(
    chunks: list[dict], capacity: int = 1024
) -> dict[int, list[dict]]:
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequence = sequences[chunk["sequence_id"]]
        assert (
            chunk["offset"]
            == sum(prev["length"] for prev in sequence)
            <= capacity - chunk["length"]
        )
        sequence.append(chunk)
    return sequences


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def placement_cost(gap: int, length: int) -> tuple[int, int]:
        counts = Counter(gaps.values()) - Counter([gap]) + Counter([gap - length])
        return sum(count**2 for remaining, count in counts.items() if remaining), gap

    gaps = {}
    for length, bin_id, offset in zip(lengths, *assign_bins(lengths, 12)):
        candidates = [
            placement_cost(gap, length) for gap in gaps.values() if gap >= length
        ]
        assert (
            12 - offset
            == gaps.get(bin_id, 12)
            == (min(candidates)[1] if candidates else 12)
        )
        gaps[bin_id] = 12 - offset - length


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    spark, codec, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (14, 15, 16, 31, 32, 3, 3))]
    ids = [*range(len(texts) - 3), None, 99, 99]
    packed_df = pack(
        chunk_documents(make_documents_df(spark, texts, ids), codec, 16),
        16,
        pieces_per_group=5,
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
    chunks = collect_dicts(packed_df)
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        tokens = np.array([*library_tokenizer.encode(text or "").ids, 2], "<u4")
        for chunk_idx, end in enumerate(reversed(range(len(tokens), 0, -16))):
            start = max(end - 16, 0)
            expected[
                doc_id, chunk_idx, start, end - start, tokens[start:end].tobytes()
            ] += 1
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == expected
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == {
        sequence_id: b"".join(chunk["ids"] for chunk in sequence)
        for sequence_id, sequence in collect_sequences(chunks, 16).items()
    }


def test_pack_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(Exception, match="from 1 to 16"):
        pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 17 AS length"), 16)


def test_stored_documents_pack_within_one_percent_of_lower_bound(
    spark, small_tables, library_tokenizer
):
    rows = read_stored_rows(small_tables, "documents")
    tokens = {
        row["doc_id"]: [*library_tokenizer.encode(row["text"]).ids, 2] for row in rows
    }
    chunks = collect_dicts(queries.packing_plan(spark, small_tables))
    for chunk in chunks:
        ids = tokens[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
    total_tokens = sum(map(len, tokens.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert len(collect_sequences(chunks)) < 1.01 * total_tokens / 1024
