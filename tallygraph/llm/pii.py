"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and context
words raise or lower their score. Spans from the four base recognizers are always reported, regardless of score. Spans
from the other recognizers are reported only if they meet the threshold and are not fully covered by earlier spans.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.llm.batches import (
    Columns,
    add_computed_columns,
    temp_column_name,
    sanitize_text,
)

DEFAULT_THRESHOLD = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35
# Context words suggesting that a nearby number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = (
    "isbn|sku|serial|version|build|order|invoice|tracking|checksum|commit"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one kind of PII.

    ``trigger`` is a cheap RE2 prefilter: only texts that match it are searched with ``pattern``. Matches that pass
    ``valid`` get ``score`` as their initial score, which is boosted if any ``context`` word appears nearby.
    """

    kind: str
    trigger: str
    pattern: str
    valid: Callable[[str], bool]
    score: float
    context: str
    base: bool = False

    def find(self, text: str) -> list[Span]:
        """Return the leftmost non-overlapping matches that pass validation."""
        valid_spans = (
            match.span()
            for match in re.finditer(self.pattern, text)
            if self.valid(match[0])
        )
        return [
            Span(self.kind, start, end, self._score(text, start, end), self.base)
            for start, end in valid_spans
        ]

    def _score(self, text: str, start: int, end: int) -> float:
        context_window = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
        words = set(re.findall(r"[^\W\d_]+", context_window.lower()))
        boost, penalty = (
            not words.isdisjoint(keywords.split("|"))
            for keywords in (self.context, _NON_PII_CONTEXT_WORDS)
        )
        return round(
            min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * (boost - penalty))), 2
        )


def is_card_number(candidate: str) -> bool:
    """Return whether the candidate has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def is_iban(candidate: str) -> bool:
    """Return whether the candidate has a valid IBAN length and passes the mod-97 check."""
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _has_domain(candidate: str) -> bool:
    return "@" in candidate


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        return ipaddress.IPv6Address(candidate).packed[0] >= 0x20
    except ValueError:
        return False


def _is_phone_number(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def _is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(candidate: str) -> bool:
    return len(set(candidate)) >= 10 and 2 <= len(_extract_digits(candidate)) < len(
        candidate
    )


_EMAIL_CONTEXT_WORDS = "email|mail|contact|courriel|correo"
_IP_CONTEXT_WORDS = "ip|address|host|server|client"
_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_BANK_CONTEXT_WORDS = "iban|bank|account|konto|compte|cuenta"
_SECRET_CONTEXT_WORDS = "token|key|apikey|secret|password|passwd|bearer"

# The optional domain and the lookbehind keep matching linear-time on long runs of letters or digits.
_EMAIL = r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
_IPV4 = r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"
_DIGIT_RUN = r"[0-9](?:[ -]?[0-9])+"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Fixed-format patterns, which still match where the greedy base patterns would also consume an adjacent number.
_FORMATTED_CARD = (
    r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])"
)
_FORMATTED_PHONE = r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
_LOCAL_PHONE = r"(?<![0-9.])[0-9]{2,5}(?:[ /-][0-9]{2,8}){1,4}(?![0-9])"
_IPV6 = r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_SECRET = r"[A-Za-z0-9_-]{20,}"

RECOGNIZERS = (
    Recognizer("email", "@", _EMAIL, _has_domain, 0.9, _EMAIL_CONTEXT_WORDS, base=True),
    Recognizer(
        "ip", r"\.[0-9]+\.[0-9]", _IPV4, _is_ipv4, 0.6, _IP_CONTEXT_WORDS, base=True
    ),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){13}",
        _DIGIT_RUN,
        is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        _INTERNATIONAL_PHONE,
        _is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer("iban", "[A-Z]{2}[0-9]{2}", _IBAN, is_iban, 0.9, _BANK_CONTEXT_WORDS),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){13}",
        _FORMATTED_CARD,
        is_card_number,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-[0-9]{4}",
        _SSN,
        _is_social_security_number,
        0.3,
        "ssn|social|security",
    ),
    Recognizer(
        "phone",
        r"\([0-9]{3}\)",
        _FORMATTED_PHONE,
        _is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        "[0-9]{2}[ /-][0-9]{2}",
        _LOCAL_PHONE,
        _is_phone_number,
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer("ip", ":[0-9A-Fa-f]{0,4}:", _IPV6, _is_ipv6, 0.4, _IP_CONTEXT_WORDS),
    Recognizer(
        "secret",
        "[0-9][A-Za-z]|[A-Za-z][0-9]",
        _SECRET,
        _looks_like_secret,
        0.3,
        _SECRET_CONTEXT_WORDS,
    ),
)


def find_spans(
    docs: DataFrame,
    text: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add or overwrite a ``spans`` column with the ``kind, start, end, score, base`` of all PII in each full text.

    Spans are sorted by kind, in order of first appearance in ``recognizers``, and then by start offset. Spans of
    different kinds may overlap. Null and empty texts have no spans. Each row is processed independently, in time linear
    in its length, so duplicate rows and null ids are preserved. Empty input gives empty output.
    """
    detect = partial(_detect_spans, recognizers, threshold)
    schema = "spans array<struct<kind string, start int, end int, score double, base boolean>>"
    return add_computed_columns(
        docs, sanitize_text(text), lambda texts: {"spans": detect(texts)}, schema
    )


def redact(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the spans detected by ``find_spans`` with placeholders such as ``[EMAIL]``; overlapping spans share one.

    If ``length`` names a column, it is updated with the new length of each redacted text. No rows are dropped. Other
    columns and texts without PII, including null texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        spans_by_row = _detect_spans(recognizers, threshold, texts)
        return {
            redacted_col: [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        }

    redacted_col = temp_column_name()
    redacted_df = add_computed_columns(
        docs, sanitize_text(text), redact_batch, f"{redacted_col} string"
    )
    length_update = (
        {length: F.coalesce(F.length(redacted_col), length)} if length else {}
    )
    return redacted_df.withColumns(
        {text: F.coalesce(redacted_col, text), **length_update}
    ).drop(redacted_col)


def _detect_spans(
    recognizers: Sequence[Recognizer], threshold: float, texts: pa.Array
) -> list[list[Span]]:
    kinds = [recognizer.kind for recognizer in recognizers]
    any_trigger = "|".join(recognizer.trigger for recognizer in recognizers)
    rows = np.flatnonzero(pc.match_substring_regex(texts, any_trigger))
    candidate_texts = texts.take(rows)
    triggered = np.column_stack(
        [
            pc.match_substring_regex(candidate_texts, recognizer.trigger)
            for recognizer in recognizers
        ]
    )
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, text, flags in zip(rows, candidate_texts.to_pylist(), triggered):
        candidate_spans = [
            span
            for recognizer, flag in zip(recognizers, flags)
            if flag
            for span in recognizer.find(text)
        ]
        accepted = _select_spans(candidate_spans, threshold, len(text))
        spans_by_row[row] = sorted(
            accepted, key=lambda span: (kinds.index(span.kind), span.start)
        )
    return spans_by_row


def _select_spans(
    candidate_spans: list[Span], threshold: float, length: int
) -> list[Span]:
    covered, accepted = np.zeros(length, bool), []
    for span in candidate_spans:
        if span.base or (
            span.score >= threshold and not covered[span.start : span.end].all()
        ):
            covered[span.start : span.end] = True
            accepted.append(span)
    return accepted


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
