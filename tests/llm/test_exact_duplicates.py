"""Test block-based exact deduplication against direct string comparison."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from driftlens import storage
from driftlens.llm import queries, queries_sql
from driftlens.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, collect_by_doc_id
from tests.support.tables import assert_same_rows, get_executed_plan, collect_dicts
from tests.test_against_sql import run_duckdb_query


def assert_marks_match_reference(marked_df, ids, texts) -> None:
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        group_ids = [
            other_id
            for other_id, other_text in zip(ids, texts)
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[doc_id, text, keep_id, len(group_ids), doc_id == keep_id] += 1
    assert Counter(collect_by_doc_id(marked_df, *marked_df.columns)) == expected


def test_distinguishes_all_short_texts_with_skewed_blocks_and_pairs(spark):
    short_texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab", repeat=length)
    ]
    texts = [
        *short_texts,
        *short_texts[::3],
        *["ababa"] * 700,
        None,
        "é",
        "e\u0301",
        "a ",
        "A",
        "a\0",
    ]
    ids = range(-5, len(texts) - 5)
    assert_marks_match_reference(
        mark_exact_duplicates(make_documents_df(spark, texts, ids), 1), ids, texts
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = "é" * 40_000
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text,
        long_text + "x",
        "x" + long_text,
        "alone",
        long_text,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 40, 50, 2**62, None, None]
    docs_df = make_documents_df(spark, texts, ids)
    assert_marks_match_reference(mark_exact_duplicates(docs_df), ids, texts)
    retained_ids = collect_by_doc_id(drop_exact_duplicates(docs_df, 1 << 16), "doc_id")
    assert retained_ids == [*range(1, len(EDGE_CASE_TEXTS)), 50, 50, 2**62, None]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("long"))
    texts = ["abcd", "abdc", "cdab", "ab", "abcd"]
    assert_marks_match_reference(
        mark_exact_duplicates(make_documents_df(spark, texts), 2), range(5), texts
    )


def test_stored_documents_match_sql_without_python_udfs(
    spark, small_tables, monkeypatch
):
    plans = []
    original_checkpoint = storage.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(storage, "checkpoint", checkpoint_spy)
    actual = collect_dicts(
        checkpoint_spy(queries.exact_duplicate_groups(spark, small_tables))
    )
    assert_same_rows(
        actual, run_duckdb_query(queries_sql.EXACT_DUPLICATE_GROUPS, small_tables)
    )
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
