"""Language identification with a string kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized so
that self-similarity is 1. This is the blended-spectrum presence kernel of Ionescu et al., "Can
characters reveal your native language?" (2014). A one-vs-rest kernel ridge regression is fitted for
each language. The Nystroem approximation keeps the models small by comparing each text with only a
few hundred landmark texts.

A score is a weighted sum of kernel values against the landmarks. Precomputing per-n-gram weights
reduces inference to a single matrix product per batch of texts, within the scan.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    xxhash64,
)

from casario.llm.batches import split_balanced_batches, byte_lengths
from casario.llm.documents import doc_id, sanitized_text
from casario.llm.sharing import broadcast_with_code
from casario.sinks.scratch import materialize

UNDETERMINED = "und"
# Texts score about 1 in their own language and about 0 in any other.
MIN_SCORE = 0.5

_BATCH_BYTES = 2**17
_WINDOW_CHARACTERS = 2**18
_NGRAM_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Prefer texts up to this length as landmarks, to keep the model small.
_LANDMARK_CHARACTERS = 4_000
_OVERSAMPLING = 1.25


@dataclass(frozen=True)
class LanguageModel:
    """The landmarks' n-grams as sorted hashes, with a weight for each n-gram and language."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language of each text and its score between 0 and 1."""
        ngram_sets = [hash_ngrams(text, self.longest_gram) for text in texts]
        scores = _presence_product(
            ngram_sets, self.grams, lambda indices: self.weights[indices]
        )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, labels, UNDETERMINED),
            scores.max(axis=1).clip(0, 1) * has_letter,
        )


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 12_000,
    num_landmarks: int = 512,
    max_ngram_length: int = 4,
    ridge_penalty: float = 0.1,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Uses at most `max_examples` distinct, untruncated texts, `num_landmarks` of which serve as
    landmarks. Both are split evenly across languages, with at least one per language, and are
    sampled by text hash. With no eligible rows, the model labels every text as undetermined.
    """
    eligible = labelled.select(sanitized_text(), col("lang").cast("string")).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    eligible = eligible.withColumn("draw", xxhash64("text"))
    language_counts = dict(
        eligible.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    if not language_counts:
        return LanguageModel(
            (), max_ngram_length, np.zeros(1, np.uint64), np.zeros((1, 0))
        )
    languages = tuple(sorted(language_counts))
    examples = _sample(
        eligible, language_counts, max(1, max_examples // len(languages))
    )

    landmark_order = (greatest(length("text"), lit(_LANDMARK_CHARACTERS)), "draw")
    landmarks = _limit_per_language(
        examples, landmark_order, max(1, num_landmarks // len(languages))
    )
    basis = _Landmarks(
        sorted({row.text for row in landmarks.collect()}), max_ngram_length
    )

    @arrow_udf("array<float>")
    def compute_kernels(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for batch in _iter_text_batches(texts)
            for row in basis.kernels(batch).astype(np.float32)
        ]
        return pa.array(rows, pa.list_(pa.float32()))

    # Safe to collect: there is one kernel row per example, so the parameters bound the size.
    table = examples.select(
        "lang", "draw", compute_kernels("text").alias("kernels")
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("draw", "ascending")])
    example_kernels = (
        table["kernels"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    one_hot_labels = table["lang"].to_numpy()[:, None] == np.array(languages, object)
    coefficients = _fit_nystroem_ridge(
        basis.kernels(basis.texts), example_kernels, one_hot_labels, ridge_penalty
    )
    return LanguageModel(
        languages, max_ngram_length, basis.grams, basis.gram_weights(coefficients)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, predicted language (`lang_pred`) and `score`.

    Texts that are null, empty or contain no letters get 'und' with score 0. Long texts are not
    truncated. Ties go to the language that sorts first. Rows are scored independently using only
    their text; other columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.select(doc_id(), prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows to which `identify_languages` assigns a language scoring at least `min_score`.

    Rows are returned unchanged. A model trained on no data can't reject a language, so it keeps
    every text that contains a letter.
    """
    if not model.languages:
        return documents.filter(sanitized_text().rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def hash_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the distinct n-grams of the lowercased text as sorted 64-bit hashes."""
    text = text.lower()
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(text), _WINDOW_CHARACTERS):
        window = text[start : start + _WINDOW_CHARACTERS + max_ngram_length - 1]
        char_codes = np.frombuffer(window.encode("utf-32-le"), "<u4") + np.uint64(1)
        ngrams = [char_codes]
        for shift in range(1, max_ngram_length):
            ngrams.append(ngrams[-1][:-1] * _HASH_MULTIPLIER + char_codes[shift:])
        hashes = _sorted_unique(np.concatenate((hashes, *ngrams)))
    return hashes


class _Landmarks:
    """The Nystroem landmark texts, stored as a bit-packed n-gram presence matrix."""

    def __init__(self, texts: list[str], max_ngram_length: int):
        self.texts = texts
        self._longest_gram = max_ngram_length
        ngram_sets = [hash_ngrams(text, max_ngram_length) for text in texts]
        self.grams = _sorted_unique(np.concatenate(ngram_sets))
        self._scales = 1 / np.sqrt([len(ngrams) for ngrams in ngram_sets])
        self._bits = np.zeros((len(self.grams), len(texts) // 8 + 1), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self.grams, ngrams), i // 8] |= 0x80 >> i % 8

    def kernels(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        ngram_sets = [hash_ngrams(text, self._longest_gram) for text in texts]
        return _presence_product(ngram_sets, self.grams, self._presence) * self._scales

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to equivalent per-n-gram weights."""
        scaled = coefficients * self._scales[:, None]
        starts = range(0, len(self.grams), _NGRAM_BATCH_SIZE)
        return np.vstack(
            [
                self._presence(slice(start, start + _NGRAM_BATCH_SIZE)) @ scaled
                for start in starts
            ]
        )

    def _presence(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self._bits[indices], axis=1, count=len(self._scales)
        ).astype(np.float32)


def _presence_product(
    ngram_sets: list[np.ndarray],
    vocabulary: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply L2-normalized presence vectors by a matrix with one row per `vocabulary` entry.

    To bound memory, only n-grams that occur in the batch are used, a few thousand at a time.
    """
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    all_ngrams = np.concatenate(ngram_sets)
    vocab_indices = np.searchsorted(vocabulary, all_ngrams).clip(
        max=len(vocabulary) - 1
    )
    in_vocab = vocabulary[vocab_indices] == all_ngrams
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[in_vocab]
    vocab_indices = vocab_indices[in_vocab]
    is_present = np.bincount(vocab_indices, minlength=len(vocabulary)) > 0
    present_indices = np.flatnonzero(is_present)
    presence = np.zeros((len(sizes), len(present_indices)), bool)
    presence[text_indices, np.cumsum(is_present)[vocab_indices] - 1] = True

    product = 0
    for start in range(0, len(present_indices) + 1, _NGRAM_BATCH_SIZE):
        chunk = slice(start, start + _NGRAM_BATCH_SIZE)
        rows = get_rows(present_indices[chunk])
        product = product + presence[:, chunk].astype(rows.dtype) @ rows
    return product / np.sqrt(np.maximum(sizes, 1))[:, None]


def _fit_nystroem_ridge(
    landmark_kernels: np.ndarray,
    example_kernels: np.ndarray,
    targets: np.ndarray,
    ridge_penalty: float,
) -> np.ndarray:
    """Fit landmark coefficients for each column of `targets`, tolerating redundant landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernels)
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = example_kernels @ whitening
    normal_matrix = features.T @ features + ridge_penalty * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)


def _sample(
    df: DataFrame, language_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample each language's lowest-hash texts, filtering out most others before the shuffle."""
    fractions = {
        lang: _OVERSAMPLING * (max_per_language + 32) / count
        for lang, count in language_counts.items()
    }
    map_args = [lit(item) for entry in fractions.items() for item in entry]
    fraction = create_map(*map_args)[col("lang")]
    sampled = df.filter(col("draw") / 2.0**64 + 0.5 <= fraction).dropDuplicates(
        ["lang", "draw"]
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        _limit_per_language(sampled, ["draw"], max_per_language).repartition(
            num_partitions, "draw"
        )
    )


def _limit_per_language(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return (
        df.withColumn("place", row_number).filter(col("place") <= limit).drop("place")
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    # Safe to broadcast: model size depends on a fixed number of landmarks, not on corpus size.
    broadcast_model = broadcast_with_code(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, scores = zip(
            *map(broadcast_model.value.predict, _iter_text_batches(texts)), strict=True
        )
        fields = (
            pa.array(np.concatenate(languages), pa.string()),
            np.concatenate(scores).round(6),
        )
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict_batch(sanitized_text())


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    return (
        texts[batch_slice].to_pylist()
        for batch_slice in split_balanced_batches(byte_lengths(texts), _BATCH_BYTES)
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values of a non-empty array; faster than `np.unique` on hashes."""
    values.sort()
    return values[np.concatenate(([True], values[1:] != values[:-1]))]
