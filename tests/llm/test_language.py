"""Tests for language identification with error-correcting output codes, on synthetic and held-out sample documents."""

import random

import numpy as np
import pytest

from tallygraph.llm import language, queries
from tallygraph.llm.language import LanguageModel
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
N_LANGUAGES = 9


def generate_language_text(language_id, seed, n_words):
    rng = random.Random(language_id)
    return generate_text(
        seed,
        n_words,
        " ".join(
            rng.choice("bdfgklmnprstжш") + rng.choice("aeiouüé") for _ in range(12)
        ),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(n % N_LANGUAGES, n, 30), f"l{n % N_LANGUAGES}")
        for n in range(180)
    ]
    rows += [(generate_language_text(0, n, 30), "l0") for n in range(2000)] + [
        (None, "l1"),
        ("12", "digits"),
        ("words", None),
    ]
    return LanguageModel.fit(
        create_dataframe(spark, rows, LABELLED_SCHEMA), max_examples=150
    )


@pytest.mark.parametrize(
    ("n_classes", "n_bits", "distance"),
    [(2, 1, 1), (4, 7, 4), (6, 31, 16), (40, 54, 17)],
)
def test_codewords_meet_minimum_hamming_distance(n_classes, n_bits, distance):
    codebook = language.codewords(n_classes)
    assert (
        codebook.shape == (n_classes, n_bits) and (np.ptp(codebook, axis=0) == 2).all()
    )
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(n_classes, 1)
    ].min() >= distance


def test_decoding_corrects_bit_errors(model):
    margins = 3.0 * model.codewords
    margins[:, :4] *= -1
    assert model.losses(margins).argmin(axis=1).tolist() == list(range(N_LANGUAGES))


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    rows = [
        (n, generate_language_text(n % N_LANGUAGES, 5000 + n, 25).upper())
        for n in range(90)
    ]
    actual = model.predict(documents(spark, rows)).select(
        "doc_id", "lang_pred", "ambiguous"
    )
    assert_same_rows(actual, [(n, f"l{n % N_LANGUAGES}", False) for n in range(90)])


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(spark):
    zero_weight_model = LanguageModel(
        ("aa", "bb"), language.codewords(2), np.zeros((1 << 15, 1)), np.ones((2, 1))
    )
    actual = zero_weight_model.predict(documents(spark, [(1, "word")]))
    assert_same_rows(
        actual.select("lang_pred", "score", "runner_up", "ambiguous"),
        [("aa", 0.5, "bb", True)],
    )


def test_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (9, "12 + 3 … 😀 ́")]
    predictions = collect_sorted_rows(
        model.predict(documents(spark, rows)).select("text", "lang_pred", "score")
    )
    assert (
        len(predictions) == len(rows) and model.predict(documents(spark, [])).isEmpty()
    )
    for text, predicted, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (predicted in model.languages and 0 < score <= 1)
            if has_letter
            else (predicted, score) == ("und", 0)
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("word", "xx")], ("xx", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    actual = LanguageModel.fit(create_dataframe(spark, rows, LABELLED_SCHEMA)).predict(
        documents(spark, [(1, "other"), (2, None)])
    )
    assert_same_rows(
        actual.select("doc_id", "lang_pred", "score"), [(1, *expected), (2, "und", 0.0)]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    labels = dict(
        query(
            sample_tables,
            "SELECT doc_id, lang FROM documents WHERE lang NOT NULL AND text NOT NULL",
        )
    )
    predictions = collect_sorted_rows(
        queries.document_languages(spark, sample_tables)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, predicted in predictions
                if doc_id in labels
            ]
        )
        >= 0.98
    )
