"""PII detection tests. All names, numbers, addresses and credentials are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    collect_sorted_by_id,
    random_text,
    read_column_by_id,
)
from tests.support import index_by_key
from touchline.llm.personal_data import train_span_classifier, with_personal_data
from touchline.llm.pii_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    AMBIGUOUS_PATTERNS,
    matches,
)
from touchline.llm.queries import personal_data_report
from touchline.llm.weak_supervision import estimate_accuracies

FRAGMENTS = [
    *"a.@+-( )0é\n",
    "b.c",
    "255",
    "256",
    "1.2.3",
    "4111111111111111",
    "4111 1111-1111 1111",
    "+4930123",
]

PII_EXAMPLES = {
    "Please ask Mary Johnson about it.": ("name", "Mary Johnson"),
    "We saw Dr. Okonkwo today.": ("name", "Okonkwo"),
    "my name is Zorblat Quenneville, hello": ("name", "Zorblat Quenneville"),
    "call (212) 555-0142 now": ("telephone", "(212) 555-0142"),
    "her ssn is 078-05-1120": ("ssn", "078-05-1120"),
    "pay to DE89 3704 0044 0532 0130 00 please": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "she was born on 1984-02-29": ("birthdate", "1984-02-29"),
    "write to jane.roe [at] mail [dot] org": (
        "mailbox",
        "jane.roe [at] mail [dot] org",
    ),
    "he lives at 12 Larkspur Street": ("address", "12 Larkspur Street"),
    "amex 3782 822463 10005 expires": ("account", "3782 822463 10005"),
    'set token = "9f8e7d6c5b4a39281706" first': ("secret", "9f8e7d6c5b4a39281706"),
}
NON_PII_EXAMPLES = [
    "Licensed under the Apache License, Version 2.0.",
    "the John Smith Foundation, Saint Paul and the Grand Central Station",
    "released on 2021-03-04 as build 20210304",
    "order 4111111111111112 has shipped",
    "password=changeme and token: <your-token>",
    "ssn 000-00-0000",
    "Again Again Again",
]


def reference_regex_spans(text):
    def reversed_digits(value):
        return [int(character) for character in reversed(value) if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and passes_luhn(reversed_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def detect_pii(spark, texts):
    docs = documents(spark, texts)
    spans = collect_sorted_by_id(
        with_personal_data(docs, train_span_classifier(docs)), "spans"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


@settings(database=None, deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from([*FRAGMENTS, "a@b.c"]), min_size=6).map("".join))
def test_high_confidence_spans_match_reference_regexes(text):
    detected = [
        span
        for _, _, spans in matches(pa.array([text]), HIGH_CONFIDENCE_PATTERNS)
        for span in spans
    ]
    assert detected == reference_regex_spans(text)


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "a@", "+1", "Ab ", "Ab", "1.", "token", "A"]
)
def test_patterns_do_not_hang_on_long_repetitive_input(run):
    ((_, text, spans),) = matches(
        pa.array([f"{run * 100_000}, 1.2.3.{'0' * 5000}4 @ = Mr. Ab Cd"]),
        HIGH_CONFIDENCE_PATTERNS + AMBIGUOUS_PATTERNS,
    )
    assert ("ip", text.index(", ") + 2, text.index(" @")) in spans


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    is_correct = rng.random((40_000, 5)) < accuracies
    has_vote = rng.random((40_000, 5)) < 0.6
    votes = rng.choice([-1, 1], (40_000, 1)) * np.where(is_correct, 1, -1) * has_vote
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_ambiguous_spans_are_reported_only_for_pii(spark):
    headings = [
        f"{random_text(seed, 9)}, {random_text(-seed - 1, 2).title()} {random_text(seed + 500, 9)}"
        for seed in range(300)
    ]
    detected = detect_pii(spark, [*PII_EXAMPLES, *NON_PII_EXAMPLES, *headings])
    assert detected == [[span] for span in PII_EXAMPLES.values()] + [[]] * (
        len(NON_PII_EXAMPLES) + 300
    )


def test_classifier_uses_context_when_all_labelers_abstain(spark):
    labeled_texts = [
        f"deliver to {number} Larkspur Street today" for number in range(10, 20)
    ]
    assert detect_pii(spark, [*labeled_texts, "deliver to 44 Heron Way today"])[-1] == [
        ("address", "44 Heron Way")
    ]
    assert detect_pii(spark, ["deliver to 44 Heron Way today"]) == [[]]


def test_overlapping_spans_are_redacted_together(spark):
    docs = documents(spark, ["\U0001f3c6 1.2.3.4@mail.example, or Mary Johnson", None])
    redacted = collect_sorted_by_id(
        with_personal_data(docs, train_span_classifier(docs), redact=True), "redacted"
    )
    assert redacted == ["\U0001f3c6 [EMAIL], or [NAME]", ""]


def test_report_keeps_high_confidence_spans_and_adds_only_credentials(
    spark, sample_dir
):
    report = index_by_key(personal_data_report(spark, sample_dir), "doc_id")
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        row, base_spans = report[doc_id], reference_regex_spans(text)
        secrets = [
            ("secret", *match.span())
            for match in re.finditer(r'AKIA\w{16}|(?<=["=])[0-9a-fA-F]{10,}', text)
        ]
        serialized_spans = [":".join(map(str, span)) for span in base_spans + secrets]
        assert (
            row["base_sha256"]
            == sha256(
                ",".join(serialized_spans[: len(base_spans)]).encode()
            ).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
        assert row["spans"] == ",".join(serialized_spans)
