"""Tests that the language classifier matches kernel ridge regression and handles unseen texts."""

import numpy as np
import pytest

from casario.llm.language import (
    identify_languages,
    filter_by_language_score,
    hash_ngrams,
    train_language_model,
)
from casario.llm.queries import predicted_languages, read_documents
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents_df, random_text

# Synthetic languages, each defined by its alphabet.
LETTERS = {"aa": "aeioustrnl", "bb": "aeiobdgkmz", "cc": "αεικλμνσ"}
LABELLED_ROWS = [
    (doc_id, random_text(100 + doc_id, 40, alphabet), lang)
    for doc_id, (lang, alphabet) in enumerate(list(LETTERS.items()) * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (None, None, "xx"),
        (90, "123", "yy"),
        (91, random_text(91, 40), None),
    ]
    return train_language_model(
        make_documents_df(spark, LABELLED_ROWS * 2 + unusable_rows)
    )


def grams_of(text):
    text = text.lower()
    return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}


def reference_kernel_matrix(left_texts, right_texts):
    left_ngrams = list(map(grams_of, left_texts))
    right_ngrams = list(map(grams_of, right_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_scores_match_exact_ridge_regression_when_all_texts_are_landmarks(model):
    train_texts = [text for _, text, _ in LABELLED_ROWS]
    targets = np.array(
        [[lang == label for label in LETTERS] for _, _, lang in LABELLED_ROWS]
    )
    coefficients = np.linalg.solve(
        reference_kernel_matrix(train_texts, train_texts)
        + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    test_texts = [random_text(7, 30, alphabet).upper() for alphabet in LETTERS.values()]
    languages, scores = model.predict(test_texts)
    assert list(languages) == list(model.languages) == list(LETTERS)
    assert scores == pytest.approx(
        (reference_kernel_matrix(test_texts, train_texts) @ coefficients).max(axis=1),
        abs=1e-4,
    )


def test_hash_ngrams_does_not_truncate_long_text():
    text = "ab" * (2**17 - 1) + "cdefgh" + "ab" * 50_000 + "xyz"
    assert len(hash_ngrams(text, 4)) == len(grams_of(text))


def test_identify_languages_handles_edge_cases(odd_documents, no_documents, model):
    actual = identify_languages(odd_documents, model).collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    undetermined = [(row.doc_id, row.score) for row in actual if row.lang_pred == "und"]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0.0) for doc_id in (0, 1, 2, 3, None)
    )
    assert {row.lang_pred for row in actual if row.doc_id in (12, 50)} == {"aa"}
    assert all(0 <= row.score <= 1 for row in actual)
    assert identify_languages(no_documents, model).collect() == []


def test_drops_documents_in_unknown_languages(spark, no_documents, model):
    known_language_rows = [
        (doc_id, random_text(doc_id, 50, alphabet))
        for doc_id, alphabet in enumerate(LETTERS.values())
    ]
    unknown_language_row = (5, random_text(5, 50, "абвгдежз"))
    documents = make_documents_df(
        spark, [*known_language_rows, unknown_language_row, (6, None), (7, "12 + 3")]
    )
    assert to_multiset(
        filter_by_language_score(documents, model).collect()
    ) == to_multiset(make_documents_df(spark, known_language_rows).collect())

    untrained_model = train_language_model(no_documents)
    assert {
        row.lang_pred
        for row in identify_languages(documents, untrained_model).collect()
    } == {"und"}
    assert filter_by_language_score(documents, untrained_model).count() == 4


def test_held_out_accuracy_on_sample(spark, sample_archive):
    labels_df = read_documents(spark, sample_archive).select("doc_id", "lang")
    predictions = (
        predicted_languages(spark, sample_archive).join(labels_df, "doc_id").collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
