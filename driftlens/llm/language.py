"""Identify languages with one unigram model per language over a fixed subword vocabulary.

A word's probability is the sum over all its segmentations into pieces. No piece crosses a word
boundary, so both training and scoring process each distinct word once.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftlens import storage
from driftlens.llm import batches
from driftlens.llm.batches import Words
from driftlens.llm.documents import sanitize_text, with_struct_fields
from driftlens.llm.lattice import MAX_WORD_LENGTH, Lattice, PieceTrie
from driftlens.session import ship_package

UNDETERMINED = "und"
MOST_LANGUAGES = 256
MIN_SCORE = 0.65
# Fraction of each language's probability mass that is spread uniformly to cover unseen pieces.
SMOOTHING = 0.01

_WORDS_PER_LATTICE = 4096
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (``shares`` of the documents) and unigram piece probabilities."""

    languages: list[str]
    shares: np.ndarray
    pieces: PieceTrie
    probabilities: np.ndarray

    @cached_property
    def weights(self) -> np.ndarray:
        return self.pieces.weights(self.probabilities)

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return log-likelihoods with one row per language and one column per text."""
        word_scores = np.empty((len(self.languages), len(words.distinct)))
        for word_slice, lattice in _iter_lattices(words.distinct, self.pieces):
            for row, weights in zip(word_scores, self.weights):
                row[word_slice] = lattice.log_likelihoods(weights[lattice.piece])
        return np.array([words.totals(row) for row in word_scores])

    def guess(self, texts: pa.Array) -> pa.Array:
        words = split_letter_words(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_words = np.diff(words.bounds) > 0
            log_joint = (
                self.log_likelihoods(words)[:, has_words] + np.log(self.shares)[:, None]
            )
            labels[has_words] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_words] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], _PREDICTION_TYPE.names
        )


def fit_language_model(
    docs: DataFrame, vocabulary: Sequence[bytes], passes: int = 3
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of all rows whose ``lang`` is not null.

    The texts are scanned once to count their words. Each of the ``passes`` of expectation
    maximisation then reads those counts and collects one sum per language and piece. Raises
    ``ValueError`` for more than ``MOST_LANGUAGES`` languages. Without labelled rows, the model
    has no languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull())
    doc_counts = dict(labelled.groupBy("lang").count().take(MOST_LANGUAGES + 1))
    if len(doc_counts) > MOST_LANGUAGES:
        raise ValueError(f"there are more than {MOST_LANGUAGES} languages")
    languages = sorted(doc_counts)
    pieces = PieceTrie(vocabulary)
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    uniform = np.full((len(languages), len(pieces.strings)), 1 / len(pieces.strings))
    model = LanguageModel(languages, priors, pieces, uniform)

    with storage.scratch_folder(spark, "languages") as scratch_dir:
        word_counts = labelled.mapInArrow(
            _count_words, "lang string, word binary, count long"
        )
        word_counts = word_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        word_counts = storage.materialize(
            word_counts, storage.table_path(scratch_dir, "words")
        )
        for _ in range(passes):
            piece_counts = _expected_piece_counts(word_counts, model)
            totals = piece_counts.sum(axis=1, keepdims=True)
            unsmoothed = np.divide(
                piece_counts, totals, out=uniform.copy(), where=totals > 0
            )
            model = replace(
                model, probabilities=(1 - SMOOTHING) * unsmoothed + SMOOTHING * uniform
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full ``text``.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model has no
    languages. Ties between languages are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = batches.apply_text_udf(
        lambda texts: broadcast_model.value.guess(texts), _PREDICTION_TYPE, "text"
    )
    return with_struct_fields(docs, prediction)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows of ``identify_languages`` in ``languages`` that score at least ``min_score``.

    By default, every language in the model is allowed. If the model has no languages, only texts
    without letters are dropped.
    """
    predictions = identify_languages(docs, model)
    if not model.languages:
        return predictions.filter(col("text").rlike(r"\p{L}"))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return predictions.filter(
        col("lang_pred").isin(allowed) & (col("score") >= min_score)
    )


def split_letter_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase, space-prefixed runs of letters, splitting very long runs."""
    data, text_offsets = batches.flat(pc.utf8_lower(texts))
    code_points, char_offsets = batches.decode_code_points(data)
    is_letter = np.concatenate(
        [[False], _build_letter_lookup().take(code_points), [False]]
    )
    is_boundary = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = True
    starts = char_offsets[np.flatnonzero(is_boundary & is_letter[1:])]
    ends = char_offsets[np.flatnonzero(is_boundary & is_letter[:-1])]

    max_length = MAX_WORD_LENGTH - 1
    too_long = ends - starts > max_length
    if too_long.any():
        long_runs = zip(starts[too_long], ends[too_long])
        splits = np.concatenate(
            [np.arange(start + max_length, end, max_length) for start, end in long_runs]
        )
        starts = np.sort(np.append(starts, splits))
        ends = np.sort(np.append(ends, splits))
    segments = batches.split_buffer(
        data, np.append(np.stack([starts, ends], axis=1), len(data))
    )
    letter_runs = segments.take(2 * np.arange(len(starts)))
    words = Words.of(letter_runs, np.searchsorted(starts, text_offsets))
    return words._replace(distinct=pc.binary_replace_slice(words.distinct, 0, 0, b" "))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for (text_slice,) in batches.iter_slices(texts):
                distinct, codes, _ = split_letter_words(text_slice)
                columns = [
                    pa.repeat(language, len(distinct)),
                    distinct.cast(pa.binary()),
                ]
                yield pa.record_batch(
                    [*columns, np.bincount(codes)], ["lang", "word", "count"]
                )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language over all segmentations (E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def aggregate_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        piece_counts = np.zeros(model.probabilities.size)
        for batch in rows:
            language_ids = pc.index_in(
                batch["lang"], pa.array(model.languages)
            ).to_numpy()
            counts = batch["count"].to_numpy()
            for word_slice, lattice in _iter_lattices(batch["word"], model.pieces):
                flat_indices = (
                    language_ids[word_slice][lattice.word] * len(model.pieces.strings)
                    + lattice.piece
                )
                posteriors = lattice.edge_shares(model.weights.take(flat_indices))
                np.add.at(
                    piece_counts,
                    flat_indices,
                    posteriors * counts[word_slice][lattice.word],
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    sums = (
        word_counts.mapInArrow(aggregate_partition, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.destroy()
    piece_counts = np.zeros(model.probabilities.shape)
    piece_counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return piece_counts


def _iter_lattices(
    words: pa.Array, pieces: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    for start in range(0, len(words), _WORDS_PER_LATTICE):
        word_slice = slice(start, start + _WORDS_PER_LATTICE)
        yield word_slice, Lattice(words[word_slice], pieces)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
