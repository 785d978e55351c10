"""Test line-level and passage-level deduplication."""

import random

import pyarrow as pa
import pytest

from driftlens.llm import queries
from driftlens.llm.repeated_lines import remove_repeated_lines, winnow
from driftlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support.tables import read_stored_rows

PASSAGE = " ".join(
    generate_text(seed, 9).capitalize() + "." for seed in range(100, 107)
)


def collect_deduplicated_texts(df, originals: list) -> list[str]:
    """Collect the texts, asserting that each equals its original minus the ``removed`` spans."""
    texts = []
    for original, (text, spans) in zip(
        originals, collect_by_doc_id(df, "text", "removed"), strict=True
    ):
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(original or ""),
        ]
        assert offsets == sorted(offsets)
        assert text == "".join(
            (original or "")[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        texts.append(text)
    return texts


def reference_deduplicate_windows(texts: list[str], length: int) -> list[str]:
    seen, deduplicated = set(), []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines) - length + 1):
            if (window := tuple(lines[start : start + length])) in seen:
                removed_indices.update(range(start, start + length))
            seen.add(window)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduplicated


def reference_deduplicate_passages(texts: list[str], length: int) -> list[list[str]]:
    word_per_line_texts = ["\n".join(text.casefold().split()) for text in texts]
    return [
        text.split()
        for text in reference_deduplicate_windows(word_per_line_texts, length)
    ]


@pytest.mark.parametrize(
    ("min_lines", "seed_lines", "kinds"), [(3, 2, 16), (6, 2, 4), (1, 1, 900)]
)
def test_winnowing_finds_every_repeated_window(spark, min_lines, seed_lines, kinds):
    rng = random.Random(0)
    lines = [f"lïne {i}" for i in range(kinds)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(120)]
    texts += ["\n".join(lines[:8])] * 600
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, texts), min_lines, seed_lines
    )
    assert collect_deduplicated_texts(
        deduped_df, texts
    ) == reference_deduplicate_windows(texts, min_lines)


def test_winnowing_has_expected_fingerprint_density():
    [seeds] = winnow(pa.array(["\n".join(map(str, range(5000)))]), 10, 2).to_pylist()
    assert len(seeds) == pytest.approx(5000 * 2 / (9 + 1), rel=0.1)


def test_removes_duplicate_lines_and_line_pairs_from_short_documents(spark):
    long_line = generate_text(1, 291)
    texts = [
        f"{long_line}\nAd.\nHome",
        long_line,
        "one\nAd.\ntwo",
        "Ad.\nHome\nthree",
        "four\nfour",
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_deduplicated_texts(deduped_df, texts) == [
        texts[0],
        "",
        "one\ntwo",
        "three",
        "four",
    ]


def test_keeps_duplicate_spans_shorter_than_min_chars(spark):
    texts = [
        "The.\nEnd.\nRead more",
        "one\n The. \ntwo\nRead more",
        "The.\n\nEnd.\nthree",
        "End.",
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts), min_chars=5)
    assert collect_deduplicated_texts(deduped_df, texts) == [
        texts[0],
        "one\n The. \ntwo",
        "three",
        "End.",
    ]


@pytest.mark.parametrize(("options", "pair"), [({}, ""), ({"min_lines": 3}, "a\nb\n")])
def test_line_deduplication_handles_blank_lines_whitespace_and_edge_cases(
    spark, options, pair
):
    long_text = "\n".join(map(str, range(50_000)))
    cases = [(text, text or "") for text in EDGE_CASE_TEXTS] + [
        ("a\nb\nc", "a\nb\nc"),
        ("top\n\n a\r\n\nb\t\nc\n\nend\n", "top\n\n\nend\n"),
        ("a\nb\nother", f"{pair}other"),
        ("echo\n" * 9, "echo\n"),
        (long_text, long_text),
        (f"new\n{long_text}", "new"),
    ]
    texts, expected = map(list, zip(*cases))
    assert (
        collect_deduplicated_texts(
            remove_repeated_lines(make_documents_df(spark, texts), **options), texts
        )
        == expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_keeps_identical_rows_intact_and_orders_null_ids_last(spark, remove):
    text = PASSAGE.replace(". ", ".\n")
    deduped_df = remove(make_documents_df(spark, [text] * 4, [None, 8, -3, -3]))
    assert collect_by_doc_id(deduped_df, "doc_id", "text") == [
        (-3, text),
        (-3, text),
        (8, ""),
        (None, ""),
    ]


def test_keeps_first_occurrence_of_each_normalised_line(spark):
    rng = random.Random(1)
    seen = set()
    texts = []
    expected = []
    for _ in range(150):
        line_ids = rng.choices(range(400), k=rng.randint(1, 8))
        lines = [
            rng.choice(["ﬁne {}", "FINE  {}", "Fine\t{}"]).format(n) for n in line_ids
        ]
        unseen_indices = [
            i for i, n in enumerate(line_ids) if n not in seen and n not in line_ids[:i]
        ]
        seen.update(line_ids)
        texts.append("\n".join(lines))
        expected.append("\n".join(lines[i] for i in unseen_indices))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), "line", min_words=1
    )
    assert collect_deduplicated_texts(deduped_df, texts) == expected


def test_paragraph_matching_ignores_line_breaks(spark):
    texts = ["one\ntwo\n\nthree", "one\n \none two\n\nfour"]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), "paragraph", min_words=1
    )
    assert collect_deduplicated_texts(deduped_df, texts) == [texts[0], "one\n \nfour"]


def test_removes_passages_within_lines_and_keeps_short_phrases(spark):
    phrase = "Thank you very much for reading this."
    unpunctuated = generate_text(7, 200, "ka lo mi nest sura tiv")
    long_text = ". ".join(generate_text(seed, 8) for seed in range(1000, 21_000))
    cases = [
        (text, text or "")
        for text in [*EDGE_CASE_TEXTS, f"{phrase}\n{PASSAGE}", unpunctuated, long_text]
    ] + [
        (f"{phrase}\nOwn words.", f"{phrase}\nOwn words."),
        (f"😀 in between {PASSAGE} and on", "😀 in between and on"),
        (f"Before {PASSAGE}\nAfter", "Before\nAfter"),
        (f"Above\n{PASSAGE.upper()}\nBelow", "Above\nBelow"),
        (long_text, ""),
    ]
    texts = [*(text for text, _ in cases), f"start {unpunctuated} end"]
    *actual, actual_unpunctuated = collect_deduplicated_texts(
        remove_repeated_passages(make_documents_df(spark, texts)), texts
    )
    assert actual == [expected for _, expected in cases]
    assert actual_unpunctuated == "start end"


def test_removes_entire_duplicate_passage_regardless_of_punctuation(spark):
    long_clauses = ". ".join(generate_text(seed, 17) for seed in range(3))
    short_clauses = ", ".join(generate_text(seed, 3) for seed in range(10, 27))
    passages = [
        long_clauses,
        short_clauses,
        generate_text(30, 51),
        generate_text(31, 30),
    ]
    too_short = generate_text(32, 29)
    cases = [(text, text) for text in [*passages, too_short, f"own {too_short} words"]]
    cases += [
        (f"in{n} {text} out{n}", f"in{n} out{n}") for n, text in enumerate(passages)
    ]
    cases += [("buy it now " * 40, "buy it now ")]
    texts, expected = map(list, zip(*cases))
    assert (
        collect_deduplicated_texts(
            remove_repeated_passages(make_documents_df(spark, texts)), texts
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_words", "kinds"), [(30, 500), (30, 2), (12, 2), (3, 20), (1, 900)]
)
def test_removes_exactly_the_repeated_word_windows(spark, min_words, kinds):
    rng, texts = random.Random(2), []
    words = [f"wörd{i}" for i in range(kinds)]
    source = rng.choices(words, k=1500)
    for start in rng.choices(range(len(source)), k=150):
        prefix, suffix = (rng.choices(words, k=rng.randint(0, 9)) for _ in range(2))
        excerpt = source[start : start + rng.randint(0, 70)]
        texts.append(" ".join(prefix * rng.randint(1, 9) + excerpt + suffix))
    texts += [f"{i} {' '.join(source[:40])}" for i in range(600)]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), min_words=min_words
    )
    actual = [text.split() for text in collect_deduplicated_texts(deduped_df, texts)]
    assert actual == reference_deduplicate_passages(texts, min_words)


def test_deduplicates_lines_and_passages_in_stored_documents(spark, small_tables):
    rows = sorted(
        read_stored_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    )
    texts = [row["text"] for row in rows]
    line_deduped_df = queries.texts_without_repeated_lines(spark, small_tables)
    assert collect_deduplicated_texts(
        line_deduped_df, texts
    ) == reference_deduplicate_windows(texts, 1)

    seen = set()
    passage_deduped_df = queries.texts_without_repeated_passages(spark, small_tables)
    expected = reference_deduplicate_passages(texts, 30)
    for i, (text, actual) in enumerate(
        zip(texts, collect_deduplicated_texts(passage_deduped_df, texts))
    ):
        assert actual.casefold().split() == expected[i]
        words = text.casefold().split()
        ngrams = list(zip(*(words[shift:] for shift in range(8))))
        if text in texts[:i] and len(words) >= 30:
            assert actual == ""
        elif seen.isdisjoint(ngrams) and len(set(ngrams)) == len(ngrams):
            assert actual == text
        seen.update(ngrams)
