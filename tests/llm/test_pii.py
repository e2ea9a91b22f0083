"""Test PII detection against reference regular expressions. All names, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallyloom.llm import jobs
from tallyloom.llm.pii import estimate_labeler_accuracies, find_personal_data
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan, read_corpus_rows


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(span)[::-1])
    )
    return 12 <= len(extract_digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str]) -> list[list]:
    return [
        row.spans
        for row in sorted(
            find_personal_data(documents(spark, enumerate(texts))).collect()
        )
    ]


def test_job_hashes_rule_based_spans_without_python_udfs(spark, corpus_dir):
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = jobs.personal_data(spark, corpus_dir)
    assert_same_rows(
        result_df,
        [
            build_expected_row(doc_id, text)
            for doc_id, text, _ in read_corpus_rows(corpus_dir)
        ],
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_rule_based_spans_match_reference_on_random_input(spark):
    fragments = [
        *"0019. .-@+(_a)é🙂\n",
        "255",
        "256",
        "0000000",
        "1.2",
        "x.org",
        "a@b.c",
        "4" + "1" * 15,
        "+49 30 1234",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [
            (span.kind, span.start, span.end) for span in spans if span.is_certain
        ] == find_reference_spans(text), text


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 10**6,
        "7" * 10**6,
        "1-" * 500_000,
        "+1" + " " * 10**6,
        "Aa " * 20_000,
        "a@" * 300_000,
    ]
    spans_per_text = collect_pii_spans(
        spark,
        [
            *(f"{run} x@y.io" for run in runs),
            "10.0.0.1, " * 20_000,
            "a@b" + ".c" * 300_000,
        ],
    )
    assert [len(spans) for spans in spans_per_text] == [1] * len(runs) + [20_000, 1]
    assert [spans[0].start for spans in spans_per_text[: len(runs)]] == [
        len(run) + 1 for run in runs
    ]


def test_classifier_adds_spans_supported_by_labeler_votes(spark):
    cases = {
        "please call 030 555 0100 today": [("national_phone", "030 555 0100")],
        "it is (212) 555-0100 now": [("national_phone", "(212) 555-0100")],
        "or +1 (212) 555-0100 now": [("phone", "+1 (212) 555-0100")],
        "see order 030 555 0100": [],
        "my card is 4111 1111 1111 1112": [("card", "4111 1111 1111 1112")],
        "about 4111111111111112 grains": [],
        "ssn: 123-45-6789": [("social_security", "123-45-6789")],
        "pay to DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "but not to DE88 3704 0044 0532 0130 00": [],
        "she met Maria Quillfeather there": [("person", "Maria Quillfeather")],
        "ask Dr. Zorvan Plimsett about it": [("person", "Zorvan Plimsett")],
        "under the General Public License in Northern Lights": [],
        "it stands at 12 Nowhere Street now": [("street_address", "12 Nowhere Street")],
    }
    results = zip(cases, collect_pii_spans(spark, list(cases)))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in results
    } == cases


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.7, 0.95, 0.9, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((100_000, 4)) < accuracy, true_labels, -true_labels) * (
        rng.random((100_000, 4)) < 0.7
    )
    patterns, pattern_counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_labeler_accuracies(
        np.zeros(len(patterns), int), patterns, pattern_counts
    )
    assert estimated == pytest.approx(accuracy, abs=0.01)
