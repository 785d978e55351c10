"""Test lattice sums against brute-force enumeration, and language ID on held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from driftlens.llm import language, queries
from driftlens.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    split_letter_words,
)
from driftlens.llm.lattice import MAX_WORD_LENGTH, MIN_PROBABILITY, Lattice, PieceTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support.tables import collect_dicts, read_stored_rows

SYLLABLES = {"aa": "ka lo mi ne", "bb": "sch ü ßt rz", "cc": "да не по ры"}
VOCABULARY = [
    syllable.encode()
    for syllables in SYLLABLES.values()
    for syllable in syllables.split()
]


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(pieces[i]) :], pieces)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(0, 60, syllables) for syllables in SYLLABLES.values()] + [
        None,
        generate_text(1, 900, "sch ü"),
    ]
    return fit_language_model(
        make_documents_df(spark, texts, lang=[*SYLLABLES, "aa", None]), VOCABULARY
    )


def test_forward_and_backward_sums_cover_all_segmentations():
    trie = PieceTrie([b"ab", b"ba", b"aba", b"abab", b"bb", b"ababbbc"])
    words = [b"a", b"abababb", b"bbb", b"cab"]
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.strings)))
    lattice = Lattice(pa.array(words), trie)
    weights = trie.weights(piece_probs)[lattice.piece]
    for word_idx, word in enumerate(words):
        paths = enumerate_segmentations(word, trie.strings)
        path_probs = [piece_probs[path].prod() for path in paths]
        assert lattice.log_likelihoods(weights)[word_idx] == pytest.approx(
            math.log(sum(path_probs))
        )
        edge_mask = lattice.word == word_idx
        posterior_counts = np.bincount(
            lattice.piece[edge_mask],
            lattice.edge_shares(weights)[edge_mask],
            len(piece_probs),
        )
        counts = [np.bincount(path, minlength=len(piece_probs)) for path in paths]
        np.testing.assert_allclose(
            posterior_counts, np.average(counts, axis=0, weights=path_probs)
        )


@pytest.mark.parametrize("chance", [MIN_PROBABILITY, 1.0])
def test_max_length_word_does_not_underflow_or_overflow(chance):
    trie = PieceTrie([])
    lattice = Lattice(pa.array([b"x" * MAX_WORD_LENGTH]), trie)
    [actual] = lattice.log_likelihoods(
        trie.weights(np.full(256, chance))[lattice.piece]
    )
    assert actual == pytest.approx(MAX_WORD_LENGTH * math.log(chance), abs=1e-9)


def test_splits_on_non_letters_and_chunks_long_words_without_truncation():
    words = split_letter_words(pa.array(["Él dijo: no2NO", "tal", "", "7", "x" * 130]))
    decoded = words.distinct.take(words.codes).cast(pa.string()).to_pylist()
    assert decoded == [
        " él",
        " dijo",
        " no",
        " no",
        " tal",
        *[" " + "x" * 63] * 2,
        " xxxx",
    ]
    assert words.bounds.tolist() == [0, 4, 5, 5, 5, 8]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = (
        generate_text(2, 1000, SYLLABLES["aa"])
        + generate_text(3, 2000, SYLLABLES["bb"]) * 200
    )
    texts = [
        *(generate_text(4, 2, syllables) for syllables in SYLLABLES.values()),
        mixed_text,
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions[:4]] == ["aa", "bb", "cc", "bb"]
    assert predictions[4:8] == [("und", 0)] * 4
    assert all(
        lang in SYLLABLES and 1 / 3 <= score <= 1 for lang, score in predictions[8:]
    )
    assert model.guess(pa.array([""])).to_pylist() == [{"lang_pred": "und", "score": 0}]
    assert collect_by_doc_id(
        filter_by_language(make_documents_df(spark, texts[:8]), model, ["bb"]), "doc_id"
    ) == [1, 3]


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    docs_df = make_documents_df(spark, ["kalo"] * 2, lang=["zz", "yy"])
    model = fit_language_model(docs_df, VOCABULARY, passes=1)
    assert (
        collect_by_doc_id(identify_languages(docs_df, model), "lang_pred", "score")
        == [("yy", 0.5)] * 2
    )
    assert filter_by_language(docs_df, model).isEmpty()


def test_model_without_labels_only_filters_texts_without_letters(spark):
    docs_df = make_documents_df(
        spark, ["kalo", "12", None], lang=pa.nulls(3, pa.string())
    )
    filtered_df = filter_by_language(
        docs_df, fit_language_model(docs_df, VOCABULARY, passes=1)
    )
    assert collect_by_doc_id(filtered_df, "doc_id", "lang_pred") == [(0, "und")]


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_documents_df(spark, ["x"] * 3, lang=list(SYLLABLES)), VOCABULARY
        )


def test_identifies_language_of_held_out_documents(spark, small_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(small_tables, "documents")
    }
    predictions = collect_dicts(queries.document_languages(spark, small_tables))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels}
    assert {row["doc_id"]: row["held_out"] for row in predictions} == held_out
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
