"""Test the quality classifier on held-out documents and against a reference computation."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from driftlens.llm import quality, queries
from driftlens.llm.quality import QualityConfig, bags, fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support.tables import collect_dicts, read_stored_rows

RECIPE = QualityConfig(buckets=1 << 14)


def example(number: int) -> str:
    """Return prose for odd numbers and synthetic, test-only low-quality text for even numbers."""
    text = generate_text(number, 40)
    return [text.upper().replace(" ", "!! "), text, text[:7] * 40, text][number % 4]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    docs_df = make_documents_df(spark, [example(doc_id) for doc_id in range(80)])
    return docs_df, spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, RECIPE)


def test_classifies_held_out_documents(spark, small_tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(small_tables, "labels")
    }
    scored_rows = collect_dicts(queries.quality_scores(spark, small_tables))
    assert len(scored_rows) == len(read_stored_rows(small_tables, "documents"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) > 0.9


def test_score_is_softmax_of_mean_embedding_over_full_text(spark, model):
    texts = [
        *map(example, range(100, 104)),
        example(1) + example(0) * 9000,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), model), "score", "predicted"
    )
    assert [predicted for _, predicted in actual[:5]] == [0, 1, 0, 1, 0]
    for text, (score, predicted) in zip(texts, actual):
        [bag] = bags(pa.array([text or ""]), RECIPE).to_pylist()
        exp_logits = np.exp(
            bag["shares"] @ model.embeddings[bag["buckets"]] @ model.output + model.bias
        )
        assert score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), 1e-4
        ) and predicted == (score >= 0.5)
        assert model.scores(pa.array([text or ""])).to_pylist() == [
            pytest.approx(score)
        ]


def test_features_are_words_and_character_ngrams():
    [bag] = bags(pa.array(["ñu y ñu ñu"]), RECIPE).to_pylist()
    # Once each: end marker, repeat marker, y and its three n-grams. Twice: ñu and its six n-grams.
    assert sorted(np.multiply(bag["shares"], 20)) == pytest.approx([1] * 6 + [2] * 7)


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, labelled, model
):
    docs_df, labels_df = labelled
    edge_case_labels = [
        (None, 1),
        (90, None),
        (91, 7),
        (92, 0),
        (92, 1),
        (93, 1),
        (5, 1),
    ]
    noisy_docs_df = docs_df.union(docs_df).union(
        make_documents_df(spark, ["x"] * 4, [None, 90, 91, 92])
    )
    noisy_labels_df = labels_df.union(
        spark.createDataFrame(edge_case_labels, labels_df.schema)
    )
    assert np.array_equal(
        fit_quality_model(noisy_docs_df, noisy_labels_df, RECIPE).embeddings,
        model.embeddings,
    )


def test_training_sample_respects_row_and_feature_limits(labelled):
    assert (
        quality._sample_training_examples(
            *labelled, replace(RECIPE, max_examples=7)
        ).count()
        == 7
    )
    sample = collect_dicts(
        quality._sample_training_examples(*labelled, replace(RECIPE, max_features=2000))
    )
    assert 1500 < sum(len(row["buckets"]) for row in sample) <= 2000


def test_scores_are_one_half_without_training_examples(labelled):
    docs_df, labels_df = labelled
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter("doc_id < 0"), RECIPE)
    )
    assert set(collect_by_doc_id(scored_df, "score", "predicted")) == {(0.5, 1)}
