"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. One binary classifier over character n-grams predicts each bit, so
a few misclassified bits can be corrected. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): a text gets
the codeword with the lowest loss, with each classifier weighted by its accuracy on that language.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
    xxhash64,
)

from tapemill.files.scratch import materialize, scratch_scope
from tapemill.llm.arrays import lengths_to_offsets, slice_text_batches
from tapemill.llm.frames import get_unused_column_names, text_or_empty

UNDETERMINED = "und"
# Together with the number of n-gram buckets, this bounds the size of the collected counts and the broadcast model.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_SLICE_BYTES = 2**16
_SMOOTHING = 0.01
# Up to this many languages, train a classifier for every possible binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 5


class LanguageModel(NamedTuple):
    """Language identification model returned by `fit_language_model`.

    Attributes:
        languages: Sorted language labels.
        code: Code matrix of +1/-1 values, with one row per language and one column per classifier.
        gram_weights: Weight per n-gram bucket and classifier. A text's margins are the mean of its n-gram weights.
        reliability: Classifier weights in each language's loss. Each row sums to 1.
    """

    languages: list[str]
    code: np.ndarray
    gram_weights: np.ndarray
    reliability: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 4_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language identification model on the full text of labelled rows that contain at least one letter.

    Languages with more than ``docs_per_language`` such rows are downsampled by text hash to roughly that many.
    The sample is deduplicated. Each classifier is a naive Bayes model for one column of the code matrix.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    code = generate_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((1 << _BUCKET_BITS, 1), np.float32),
            np.ones_like(code),
        )

    label = array_position(lit(languages), col("lang")).cast("int") - 1
    sample_rates = lit(
        [docs_per_language / doc_counts[language] for language in languages]
    )
    sampled_df = labelled_df.select(label.alias("label"), "text").filter(
        pmod(xxhash64("text"), lit(2**40)) / 2**40 < get(sample_rates, "label")
    )
    with scratch_scope():
        sample = materialize(sampled_df.distinct())
        return _calibrate_model(
            sample,
            languages,
            code,
            _compute_log_odds(_count_ngrams(sample, len(languages)), code),
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.1,
    text_col: str = "text",
) -> DataFrame:
    """Classify the full text of each row, adding the ``lang_pred``, ``score`` and ``ambiguous`` columns.

    The score is ``1 - best_loss / second_best_loss`` and ranges from 0 (a tie, resolved by language name) to 1.
    Rows scoring below ``min_score`` are flagged as ambiguous. Null texts and texts without letters are labelled
    `UNDETERMINED` with score 0, as are all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lm = LanguageModel(*broadcast_model.value)
        ngrams = _HashedNGrams()
        for texts in text_batches:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            yield pa.concat_arrays(
                [
                    _decode(lm, *ngrams.margins(batch["text"], lm.gram_weights))
                    for batch in batches
                ]
            )

    (pred_col,) = get_unused_column_names(docs, "found")
    language = col(pred_col)["lang_pred"]
    score = col(pred_col)["score"]
    # Mark the UDF as nondeterministic so that a downstream filter on its result does not evaluate it twice.
    pred_df = docs.withColumn(
        pred_col, predict.asNondeterministic()(text_or_empty(text_col))
    )
    return pred_df.withColumns(
        {"lang_pred": language, "score": score, "ambiguous": score < min_score}
    ).drop(pred_col)


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return well-separated +1/-1 codewords: the exhaustive code for few languages, otherwise the best random code."""
    if num_languages < 2:
        return np.ones((num_languages, 1))
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return (
            2.0
            * (
                np.arange(1, 2 ** (num_languages - 1))
                >> np.arange(num_languages)[:, None]
                & 1
            )
            - 1
        )
    rng = np.random.default_rng(0)
    num_bits = math.ceil(8 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


class _HashedNGrams:
    """Hashes character n-grams of lowercased text, treating each run of non-letters as one word boundary."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = code_points * np.char.isalpha(code_points.view("U1"))

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket of the n-gram ending at each position (one row per n) and the offsets of the texts.

        A text has one position per letter and one for the end of each word.
        """
        padding = " " * (_MAX_NGRAM_LENGTH - 1)
        padded = [f"{padding}{text.lower()} " for text in texts.to_pylist()]
        code_points = self._letters.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        positions = np.flatnonzero(code_points[1:] | code_points[:-1]) + 1
        offsets = np.searchsorted(positions, lengths_to_offsets(list(map(len, padded))))
        code_points = code_points[positions]
        text_starts = offsets[:-1][np.diff(offsets) > 0]

        buckets = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.intp)
        hashes = np.zeros(len(code_points), np.uint32)
        for n in range(_MAX_NGRAM_LENGTH):
            hashes = np.roll(hashes, 1)
            hashes[text_starts] = 0
            hashes = (
                hashes ^ hashes >> np.uint32(15) ^ code_points + np.uint32(n + 1 << 24)
            ) * np.uint32(0x9E3779B1)
            buckets[n] = hashes >> np.uint32(32 - _BUCKET_BITS)
        return buckets, offsets

    def margins(
        self, texts: pa.Array, gram_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin per text and classifier, and a mask of the texts that contain a letter."""
        buckets, offsets = self.buckets(texts)
        margins = np.zeros((len(texts), gram_weights.shape[1]))
        for margin, start, end in zip(margins, offsets, offsets[1:]):
            for pos in range(start, end, _SLICE_BYTES):
                weights = gram_weights.take(
                    buckets[:, pos : min(end, pos + _SLICE_BYTES)].ravel(), axis=0
                )
                margin += np.ones(len(weights), np.float32) @ weights
        lengths = np.diff(offsets)
        return (
            margins / np.maximum(lengths * _MAX_NGRAM_LENGTH, 1)[:, None],
            lengths > 0,
        )


def _count_ngrams(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-gram occurrences per language and hash bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = _HashedNGrams()
        counts = np.zeros(num_languages << _BUCKET_BITS, np.int64)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            buckets, offsets = ngrams.buckets(batch["text"])
            row_offsets = np.repeat(
                batch["label"].to_numpy().astype(np.intp) << _BUCKET_BITS,
                np.diff(offsets),
            )
            np.add.at(counts, (buckets + row_offsets).ravel(), 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts[nonzero_idx]})

    totals = (
        sample.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(num_languages << _BUCKET_BITS, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(num_languages, -1)


def _compute_log_odds(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute the log odds of the positive class per bucket and classifier, weighting all languages equally."""
    frequencies = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _SMOOTHING / counts.shape[1]
    )
    positive, negative = (
        frequencies.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _calibrate_model(
    sample: DataFrame, languages: list[str], code: np.ndarray, log_odds: np.ndarray
) -> LanguageModel:
    """Scale each classifier to a mean absolute margin of 1 and measure its accuracy per language."""
    broadcast_log_odds = sample.sparkSession.sparkContext.broadcast(log_odds)

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams, bits = _HashedNGrams(), code.shape[1]
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            labels = batch["label"].to_numpy().astype(np.int64)
            margins = (
                ngrams.margins(batch["text"], broadcast_log_odds.value)[0]
                * code[labels]
            )
            yield pa.record_batch(
                {
                    "cell": (labels[:, None] * bits + np.arange(bits)).ravel(),
                    "z": margins.ravel(),
                }
            )

    grouped = sample.mapInArrow(compute_margins, "cell long, z double").groupBy("cell")
    mean_abs_margin = np.zeros(code.shape)
    accuracy = np.full(code.shape, 0.5)
    for cell, margin, correct, n in grouped.agg(
        avg(F.abs("z")), count_if(col("z") > 0), count("*")
    ).collect():
        mean_abs_margin.flat[cell], accuracy.flat[cell] = margin, (correct + 1) / (
            n + 2
        )
    gram_weights = (log_odds / np.maximum(mean_abs_margin.mean(axis=0), 1e-6)).astype(
        np.float32
    )
    return LanguageModel(
        languages, code, gram_weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def _decode(
    model: LanguageModel, margins: np.ndarray, has_letter: np.ndarray
) -> pa.StructArray:
    """Return the language with the lowest weighted exponential loss and its relative gap to the second lowest."""
    best_idx = np.zeros(len(margins), np.int64)
    score = np.full(len(margins), float(bool(model.languages)))
    if len(model.languages) > 1:
        odds = np.exp(np.clip(margins, -30, 30))
        losses = (
            1 / odds @ (model.reliability * (model.code > 0)).T
            + odds @ (model.reliability * (model.code < 0)).T
        )
        best_loss, second_best_loss = np.partition(losses, 1, axis=1)[:, :2].T
        best_idx = losses.argmin(axis=1)
        score = 1 - best_loss / second_best_loss
    labels = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(has_letter, best_idx, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [labels, pa.array(score * has_letter)], ["lang_pred", "score"]
    )
