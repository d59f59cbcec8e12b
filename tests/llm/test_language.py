from __future__ import annotations

import zlib

import numpy as np
import pytest

from tapemill.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from tapemill.llm.queries import language_id
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    random_text,
    read_stored_rows,
)
from tests.support import assert_rows

# Synthetic languages that differ only in their overlapping alphabets.
ALPHABETS = {
    "a": "abcde",
    "b": "cdefg",
    "c": "efghi",
    "d": "ghijk",
    "e": "aeiké",
    "f": "абвгд",
    "g": "数据语言文",
}
LABELLED = [
    (n, random_text(30, n, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "none"), (2, "123", "digits"), (3, "abc", None)]
    return fit_language_model(
        create_documents_df(spark, LABELLED + invalid_rows, "lang"),
        docs_per_language=40,
    )


@pytest.mark.parametrize("languages", [4, 5, 7, 100])
def test_codewords_can_correct_single_bit_error(languages):
    codewords = generate_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        hamming_distances.min() >= 3
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_identifies_unseen_texts_despite_one_corrupted_classifier(spark, model):
    assert model.languages == list(ALPHABETS)
    unseen_rows = [
        (n, random_text(25, -n, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(1, 20)
    ]
    corrupted_weights = model.gram_weights.copy()
    corrupted_weights[:, 0] *= -1
    for model_variant in (model, model._replace(gram_weights=corrupted_weights)):
        assert (
            identify_languages(
                create_documents_df(spark, unseen_rows, "lang"), model_variant
            )
            .filter("lang_pred != lang")
            .isEmpty()
        )


def test_predicts_from_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    prefix = random_text(2_000, 0, ALPHABETS["f"])
    body = random_text(40_000, 0, ALPHABETS["g"])
    rows = [
        (1, f"{prefix} {body}"),
        (2, f"{prefix} {body[: len(prefix)]}"),
        (3, None),
        (4, ""),
        (5, "12 🙂 ½ Ⅳ!"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(create_documents_df(spark, rows), model)
        .drop("text")
        .collect()
    }
    assert (
        predictions[1].lang_pred,
        predictions[1].ambiguous,
        predictions[1]["_found"],
    ) == ("g", False, "mine")
    assert predictions[2].lang_pred in "fg" and predictions[2].ambiguous
    assert {
        (predictions[n].lang_pred, predictions[n].score, predictions[n].ambiguous)
        for n in (3, 4, 5)
    } == {("und", 0, True)}


@pytest.mark.parametrize(
    ("label", "verdict"), [("only", ("only", 1.0)), (None, ("und", 0.0))]
)
def test_handles_edge_case_docs_with_one_or_no_training_language(spark, label, verdict):
    docs_df = create_documents_df(
        spark, [(*row, label) for row in EDGE_CASE_DOCS], "lang"
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df)).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows(
        result_df,
        [
            (doc_id, *(verdict if (text or "").strip() else ("und", 0.0)))
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [], "lang")
    assert identify_languages(docs_df, fit_language_model(docs_df)).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    true_labels = dict(read_stored_rows(sample_data, "documents", "doc_id", "lang"))
    rows = language_id(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert np.mean([row.ambiguous for row in rows]) <= 0.02
