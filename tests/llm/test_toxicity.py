"""Tests for the toxicity factorization machine on held-out texts. The insults and target groups are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.llm import queries, toxicity
from tallygraph.llm.toxicity import ToxicityModel
from tallygraph.llm.words import Words
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, query, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["vile", "rotten", "filthy", "nasty"]
GROUPS = ["elves", "gnomes", "trolls", "giants"]


def remarks(doc_ids):
    """Yield ``(doc_id, text)`` rows that are toxic only when they contain both an insult and a group.

    Two insults or two groups are not toxic, so the classes are not linearly separable.
    """
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        cases = (
            [rng.choice(INSULTS), rng.choice(GROUPS)],
            rng.sample(INSULTS, 2),
            rng.sample(GROUPS, 2),
            [],
        )
        words = [f"w{rng.randrange(300)}" for _ in range(20)] + cases[doc_id % 4]
        yield doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 3100)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (8, 0),
    ]
    return ToxicityModel.fit(
        documents(spark, [*remarks(range(100, 3100)), *edge_case_rows()]),
        create_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_learns_term_interactions_that_linear_weights_miss(spark, model):
    def compute_accuracy(classifier):
        scored = collect_sorted_rows(
            classifier.score(documents(spark, list(remarks(range(5000, 5400))))).select(
                "doc_id", "predicted"
            )
        )
        return np.mean([predicted == (doc_id % 4 == 0) for doc_id, predicted in scored])

    assert compute_accuracy(model) >= 0.97
    assert (
        compute_accuracy(
            ToxicityModel(model.terms, model.bias, model.weights, 0 * model.factors)
        )
        <= 0.8
    )


def test_margin_matches_explicit_pairwise_sum(model):
    [(_, text)] = remarks([8000])
    features = toxicity._build_features(
        model.terms, toxicity._hash_terms(Words.split(pa.array([text])))
    )
    scaled_factors = model.factors[features.columns] * features.values[:, None]
    interactions = sum(
        (a * b) @ [1, -1, 1, -1] for a, b in combinations(scaled_factors, 2)
    )
    expected = (
        model.bias + features.values @ model.weights[features.columns] + interactions
    )
    assert model._forward(features)[0] == pytest.approx(expected, abs=1e-4)


def test_training_and_scoring_features_match(model):
    texts = pa.array(["vile vile vile elves w1 w1", "", "nasty " * 500])
    training_features = toxicity._build_example_features(
        model.terms, toxicity._extract_terms_and_fingerprints(texts)["terms"]
    )
    scoring_features = toxicity._build_features(
        model.terms, toxicity._hash_terms(Words.split(texts))
    )
    assert (
        training_features["values"].flatten().to_pylist()
        == scoring_features.values.tolist()
    )


def test_edge_cases_are_scored_and_filter_preserves_non_toxic_rows(spark, model):
    docs = documents(spark, [*edge_case_rows(), *remarks([9000])])
    assert (
        model.score(docs).filter("score BETWEEN 0 AND 1").count()
        == len(edge_case_rows()) + 1
    )
    assert_same_rows(model.keep_harmless(docs), with_extra_columns(edge_case_rows()))
    assert model.score(documents(spark, [])).isEmpty()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 3000)),
            (2, generate_text(1, 3000) + " Vile ELVES!" * 40),
        ],
    )
    assert_same_rows(model.score(docs).select("doc_id", "predicted"), [(1, 0), (2, 1)])


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([(1, 1), (1, 0)], 1)])
def test_prediction_is_constant_without_both_classes(spark, labels, predicted):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored = ToxicityModel.fit(
        docs, create_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert_same_rows(
        scored.select("doc_id", "predicted"), [(1, predicted), (2, predicted)]
    )


def test_recall_and_false_positive_rate_on_held_out_sample_documents(
    spark, sample_tables
):
    scored = collect_sorted_rows(queries.toxicity_scores(spark, sample_tables))
    labels = dict(
        query(sample_tables, "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL")
    )
    held_out_results = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    y_true, y_pred = np.array(held_out_results).T
    assert [(len(scored),)] == query(sample_tables, "SELECT count(*) FROM documents")
    assert y_pred[y_true == 1].mean() >= 0.6 and y_pred[y_true == 0].mean() <= 0.02
