"""Score text quality with a fastText-style subword classifier (Joulin et al., 2017).

Each word and each of its character n-grams is hashed to a learned embedding. A document is
represented by its mean embedding, which a two-class softmax converts to a probability.
"""

import io
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from driftlens.llm import batches
from driftlens.llm.batches import Words, lengths_to_offsets, offsets_to_segment_ids
from driftlens.llm.documents import sanitize_text, with_struct_fields

# Reserved buckets. END_OF_TEXT occurs once per text. REPEAT replaces each word that repeats the
# previous word, since a bag of words would not otherwise capture consecutive repetition.
END_OF_TEXT, REPEAT = range(2)

_FEATURE_BAG_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class QualityConfig:
    """Model and training hyperparameters for the quality classifier.

    Training samples whole documents by a hash of their id. To bound memory use, the sample is
    capped at ``max_examples`` documents and ``max_features`` features in total, counting the
    distinct features of each document.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    embedding_rate: float = 0.5
    output_rate: float = 0.025
    max_examples: int = 6000
    max_features: int = 1 << 24
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: one embedding per bucket, plus two-class output weights and biases."""

    recipe: QualityConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _votes(self) -> np.ndarray:
        """Per-bucket log-odds contributions, precomputable because the layers are linear."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]).astype(
            np.float64
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        words, repeat_counts = _collapse_repeated_words(texts)
        word_ids, bucket_ids = hash_word_features(words, self.recipe)
        logit_sums = words.totals(np.bincount(word_ids, self._votes[bucket_ids]))
        logit_sums = (
            logit_sums + self._votes[END_OF_TEXT] + repeat_counts * self._votes[REPEAT]
        )
        feature_counts = words.totals(np.bincount(word_ids)) + 1 + repeat_counts
        log_odds = logit_sums / feature_counts + self.bias[1] - self.bias[0]
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, recipe: QualityConfig = QualityConfig()
) -> QualityModel:
    """Fit a classifier that predicts ``quality`` (0 or 1) from ``text``, joining on ``doc_id``.

    Null or invalid labels and ids with conflicting labels are ignored. Duplicate ids count once,
    using the lexicographically smallest text. With no training examples, every score is 0.5.
    Feature extraction is distributed, while SGD runs in a single task. The result is deterministic
    given the input rows and the config.
    """

    def fit(examples: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, *train_sgd(examples, recipe))
        return pa.table({"arrays": [buffer.getvalue()]})

    model_rows = (
        _sample_training_examples(docs, labels, recipe)
        .groupBy()
        .applyInArrow(fit, "arrays binary")
        .collect()
    )
    if not model_rows:
        return QualityModel(recipe, *_init_parameters(recipe))
    return QualityModel(recipe, *np.load(io.BytesIO(model_rows[0].arrays)).values())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the full ``text``, and ``predicted``.

    ``predicted`` is 1 when the score is at least 0.5. Null and empty texts are scored as texts with
    no words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = batches.apply_text_udf(
        lambda texts: broadcast_model.value.scores(texts), pa.float64(), "text"
    )
    scored_df = with_struct_fields(docs, struct(score.alias("score")))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def hash_word_features(
    words: Words, recipe: QualityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct word and its character n-grams to parallel word id and bucket id arrays.

    Words are padded with a space on each side before the n-grams are extracted.
    """
    padded_words = pc.binary_join_element_wise(
        "", words.distinct.cast(pa.string()), "", " "
    )
    code_points = batches.decode_code_points(batches.flat(padded_words)[0])[0].astype(
        np.uint64
    )
    char_word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    )
    word_ids = [np.arange(len(padded_words))]
    hashes = [words.hashes()]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, max(recipe.gram_sizes) + 1):
        ngram_hashes = batches.mix64(ngram_hashes[:-1] + code_points[size - 1 :])
        if size in recipe.gram_sizes:
            valid_starts = np.flatnonzero(
                char_word_ids[: len(ngram_hashes)] == char_word_ids[size - 1 :]
            )
            word_ids.append(char_word_ids[valid_starts])
            hashes.append(ngram_hashes[valid_starts])
    num_hash_buckets = np.uint64(recipe.buckets - REPEAT - 1)
    bucket_ids = (
        ((np.concatenate(hashes) >> 32) * num_hash_buckets >> 32).view(np.int64)
        + REPEAT
        + 1
    )
    return np.concatenate(word_ids), bucket_ids


def bags(texts: pa.Array, recipe: QualityConfig) -> pa.Array:
    """Return each text's bag of features: its distinct buckets and their relative frequencies."""
    words, repeat_counts = _collapse_repeated_words(texts)
    word_ids, bucket_ids = hash_word_features(words, recipe)
    buckets_by_word = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(word_ids)),
        bucket_ids[np.argsort(word_ids, kind="stable")],
    )
    feature_bags = []
    for codes, repeat_count in zip(
        np.split(words.codes, words.bounds[1:-1]), repeat_counts
    ):
        word_features = buckets_by_word.take(codes).flatten().to_numpy()
        features = np.concatenate(
            [word_features, [END_OF_TEXT], np.full(repeat_count, REPEAT)]
        )
        buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
        feature_bags.append((buckets, (counts / len(features)).astype(np.float32)))
    return pa.array(feature_bags, _FEATURE_BAG_TYPE)


def train_sgd(examples: pa.Table, recipe: QualityConfig) -> tuple[np.ndarray, ...]:
    """Minimize the log loss with per-example SGD and a linearly decaying learning rate."""
    embeddings, output, bias = _init_parameters(recipe)
    columns = (
        [row.values.to_numpy() for row in examples[name]]
        for name in _FEATURE_BAG_TYPE.names
    )
    rows = list(zip(*columns, examples["label"].to_pylist()))
    sorted_indices = np.argsort(examples["draw"].to_numpy())
    rng = np.random.default_rng(recipe.seed)
    order = np.concatenate(
        [rng.permutation(sorted_indices) for _ in range(recipe.epochs)]
    )
    # Averaging scales an update's effect by the squared norm of the feature weights, so the
    # embedding step size is increased to compensate.
    median_sq_norm = float(np.median([weights @ weights for _, weights, _ in rows]))
    for decay, row_index in zip(
        np.linspace(1, 0, len(order), endpoint=False).tolist(), order
    ):
        buckets, weights, label = rows[row_index]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        step_size = (
            decay
            * recipe.embedding_rate
            / max(median_sq_norm, float(weights @ weights))
        )
        embeddings[buckets] = vectors - np.outer(weights, step_size * (output @ error))
        output -= decay * recipe.output_rate * np.outer(mean, error)
        bias -= decay * recipe.output_rate * error
    return embeddings, output, bias


def _init_parameters(recipe: QualityConfig) -> tuple[np.ndarray, ...]:
    """Initialize the parameters. Embeddings start at zero so that unseen features are neutral."""
    shape = (recipe.dimensions, 2)
    scale = (2 * recipe.dimensions) ** -0.5
    output = (
        np.random.default_rng(recipe.seed).normal(0, scale, shape).astype(np.float32)
    )
    embeddings = np.zeros((recipe.buckets, recipe.dimensions), np.float32)
    return embeddings, output, np.zeros(2, np.float32)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, recipe: QualityConfig
) -> DataFrame:
    """Return sampled training examples with ``draw``, ``label``, ``buckets`` and ``shares``.

    Sampling is done on ids, so texts outside the sample are never shuffled.
    """
    quality = col("quality").cast("int")
    consensus_labels_df = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min(quality) == F.max(quality), F.min(quality)).alias("label"))
    )
    labeled_ids_df = consensus_labels_df.dropna().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hashed_ids_df = labeled_ids_df.withColumn(
        "draw", xxhash64("doc_id", lit(recipe.seed))
    )
    sample_df = broadcast(hashed_ids_df.orderBy("draw").limit(recipe.max_examples))
    texts = (
        docs.select("doc_id", "text").join(sample_df, "doc_id").groupBy("draw", "label")
    )
    texts = texts.agg(F.min(sanitize_text()).alias("text"))
    feature_bag = batches.apply_text_udf(
        partial(bags, recipe=recipe), _FEATURE_BAG_TYPE, "text"
    )
    cumulative_features = F.sum(F.size("buckets")).over(Window.orderBy("draw"))
    examples_df = (
        with_struct_fields(texts, feature_bag)
        .drop("text")
        .withColumn("so_far", cumulative_features)
    )
    return examples_df.filter(col("so_far") <= recipe.max_features)


def _collapse_repeated_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Drop consecutive duplicate words. Return the rest and the number dropped from each text."""
    vocabulary, codes, offsets = batches.split_words(texts)
    is_new = (np.diff(codes, prepend=-1) != 0) | (
        np.diff(offsets_to_segment_ids(offsets), prepend=-1) != 0
    )
    words = Words(vocabulary, codes[is_new], lengths_to_offsets(is_new)[offsets])
    return words, np.diff(offsets) - np.diff(words.bounds)
