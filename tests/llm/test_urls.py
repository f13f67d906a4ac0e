"""Test URL rules on hand-written cases and the tree model on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygraph.llm import queries, recipe, urls
from tests.llm.corpus import generate_text
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_dataframe,
    query,
    collect_sorted_rows,
)

LABELLED_URL_SCHEMA = "url string, verdict string"
URL_CASES = [
    (
        "https://Shop.EXAMPLE.com/en/a?x=/es/#y",
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?to=ftp://b.net/es/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def address(seed):
    """Generate a labelled URL. Numeric subdomains and long query strings are blocked, except on one trusted domain."""
    rng = random.Random(seed)
    is_numeric = rng.random() < 0.3
    has_many_params = rng.random() < 0.3
    domain = rng.choice(["good.test", "fair.test", "okay.test"])
    subdomain = str(rng.getrandbits(24)) if is_numeric else generate_text(seed, 1)
    query_string = "&".join(
        f"{name}=1"
        for name in "abcdef"[
            : rng.randint(4, 6) if has_many_params else rng.randint(0, 2)
        ]
    )
    is_blocked = (is_numeric or has_many_params) and domain != "good.test"
    return (
        f"http://{subdomain}.{domain}/{generate_text(-seed, 2).replace(' ', '/')}?{query_string}",
        "block" if is_blocked else "allow",
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        *map(address, range(800)),
        (None, "block"),
        ("http://x.test/", None),
        ("http://x.test/", "maybe"),
    ]
    return urls.UrlModel.fit(
        create_dataframe(spark, labelled, LABELLED_URL_SCHEMA),
        max_examples=700,
        n_trees=5,
    )


def test_longest_matching_rule_takes_precedence(spark):
    actual = urls.apply_rules(
        create_dataframe(spark, [case[:1] for case in URL_CASES], "url string"),
        recipe.URL_RULES,
    )
    assert_same_rows(actual, URL_CASES)


def test_entropy(spark):
    texts = create_dataframe(spark, [("",), ("aaaa",), ("aab😀",)], "text string")
    assert_same_rows(
        texts.select("text", urls.entropy(F.col("text"))),
        [("", 0), ("aaaa", 0), ("aab😀", 1.5)],
    )


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark, model):
    classified_df = urls.classify_urls(
        create_dataframe(
            spark, map(address, range(1000, 1300)), "url string, truth string"
        ),
        [],
        model,
    )
    assert (
        np.mean(
            [
                label == verdict
                for label, verdict in collect_sorted_rows(
                    classified_df.select("truth", "verdict")
                )
            ]
        )
        >= 0.97
    )
    assert "Python" not in get_final_plan(
        classified_df
    ) and "Exchange hashpartitioning" not in get_final_plan(classified_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [case[:1] for case in URL_CASES] * 2 + [
        ("http://a.test/" + "long/" * 20_000,)
    ]
    colliding_columns = {
        name: F.lit("mine")
        for name in ("features", "probability", "suffix", "host", "block_score", "a.b")
    }
    classified_df = urls.classify_urls(
        create_dataframe(spark, rows, "url string").withColumns(colliding_columns),
        recipe.URL_RULES,
        model,
    )
    actual = collect_sorted_rows(
        classified_df.filter("block_score BETWEEN 0 AND 1").select(
            "url", "verdict", "features", "probability"
        )
    )
    rule_verdicts = {url: verdict for url, *_, verdict in URL_CASES if verdict}
    assert len(actual) == len(rows)
    assert all(
        verdict == rule_verdicts.get(url, verdict) and rest == ["mine", "mine"]
        for url, verdict, *rest in actual
    )
    assert urls.classify_urls(
        create_dataframe(spark, [], "url string"), recipe.URL_RULES, model
    ).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], "allow"), ([("http://a.test/", "block")], "block")]
)
def test_prediction_is_constant_without_both_classes(spark, labelled, verdict):
    classified_df = urls.classify_urls(
        create_dataframe(spark, [(None,)], "url string"),
        [],
        urls.UrlModel.fit(create_dataframe(spark, labelled, LABELLED_URL_SCHEMA)),
    )
    assert classified_df.first().verdict == verdict


def test_classifies_every_sample_page(spark, sample_tables):
    classified_df = queries.url_verdicts(spark, sample_tables).filter(
        "verdict IN ('allow', 'block')"
    )
    assert_same_rows(
        classified_df.select("page_id"),
        query(sample_tables, "SELECT page_id FROM pages"),
    )
