"""Tests for PII detection and redaction. Every address, number and key is synthetic or a published example."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygraph.llm import pii, queries
from tests.llm.corpus import documents, edge_case_rows, with_extra_columns
from tests.support import assert_same_rows, create_dataframe, query


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits(match)[-2::-2]]
    return (sum(digits(match)[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RECOGNIZERS[kind][1](match[0])
    ]


def detect_spans(text):
    return pii._detect_spans(pii.RECOGNIZERS, pii.DEFAULT_THRESHOLD, pa.array([text]))[
        0
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (😀",
                "b.c",
                "1",
                "0.",
                "255.",
                "256",
                "0000000",
                "4111 1111 1111 1111",
            ]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    assert [
        span[:3] for span in detect_spans("".join(fragments)) if span.base
    ] == reference_spans("".join(fragments))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1112 or 1.2.3.256", []),
        ("pay 4111-1111-1111-1111", [("card", "4111-1111-1111-1111", 0.7)]),
        ("Visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.25)]),
        (
            "4111111111111111 5555555555554444",
            [("card", "4111111111111111", 0.6), ("card", "5555555555554444", 0.6)],
        ),
        (
            "to GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        ),
        ("see 078-05-1120", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120", 0.65)]),
        ("Telefon 030 23125 000", [("phone", "030 23125 000", 0.55)]),
        (
            "+1 (202) 555-0143 192.0.2.17",
            [("ip", "192.0.2.17", 0.6), ("phone", "+1 (202) 555-0143", 0.6)],
        ),
        ("host 2001:db8::1", [("ip", "2001:db8::1", 0.75)]),
        (
            'api_key = "made0up1for2this3test4"',
            [("secret", "made0up1for2this3test4", 0.65)],
        ),
        ("commit made0up1for2this3test4", []),
    ],
)
def test_validators_filter_matches_and_context_adjusts_scores(text, expected):
    assert [
        (span.kind, text[span.start : span.end], span.score)
        for span in detect_spans(text)
    ] == expected


def test_long_character_runs_take_linear_time():
    start_time = time.process_time()
    assert [
        span.kind
        for span in detect_spans(
            f"{'a' * 300_000} {'7' * 300_000} @ {'0' * 9000}1.2.3.4"
        )
    ] == ["ip"]
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_texts_with_pii(spark):
    rows = [*edge_case_rows(), (20, "😀 ann@example.org, bo@192.0.2.1!")]
    expected = with_extra_columns([*edge_case_rows(), (20, "😀 [EMAIL], [EMAIL]!")])
    assert_same_rows(pii.redact(documents(spark, rows)), expected)
    span_counts = pii.find_spans(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_same_rows(span_counts, [(doc_id, 3 * (doc_id == 20)) for doc_id, _ in rows])
    assert pii.redact(documents(spark, [])).isEmpty()


def test_redaction_updates_length_of_changed_text(spark):
    docs = create_dataframe(
        spark, [("at 192.0.2.1", 12), ("clean", None)], "text string, n long"
    )
    assert_same_rows(pii.redact(docs, length="n"), [("at [IP]", 7), ("clean", None)])


def test_sample_matches_reference_patterns(spark, sample_tables):
    expected = []
    for doc_id, text in query(sample_tables, "SELECT doc_id, text FROM documents"):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_RECOGNIZERS
                ),
                digest,
            )
        )
    assert_same_rows(
        queries.personal_data(spark, sample_tables).drop("spans", "scores"), expected
    )
