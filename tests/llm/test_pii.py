"""Tests for PII patterns against a reference implementation, and for the skip-chain model on unseen text.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrbook.llm import queries
from arrbook.llm.pii import default_model, predict_entity_spans, find_pii, redact_pii
from arrbook.llm.pii_examples import generate_labelled_texts
from arrbook.llm.pii_patterns import find_pattern_spans
from arrbook.llm.skip_chain import TokenGraph, SkipChainModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def _reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted_digits = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(digit - 9 * (digit > 9) for digit in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _extract_entities(text):
    return [
        (kind, text[start:end])
        for kind, start, end in predict_entity_spans(default_model(), pa.array([text]))[
            0
        ]
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@. -+(é٣1",
                "b.c",
                "0",
                "1.",
                "256.",
                "0255.",
                "4111 1111",
                "0000",
                "+1 555",
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    assert find_pattern_spans("".join(parts)) == _reference_spans("".join(parts))


def test_label_propagates_to_distant_similar_mentions():
    filler = " ".join(prose(1, 500))
    ambiguous_text = (
        f"{filler}. They thanked Okónwe for it. {filler}, and OKONWE left for Lisbon."
    )
    entities = _extract_entities(f"We met Dr. Okónwe there. {ambiguous_text}")
    assert entities == [("person", name) for name in ("Okónwe", "Okónwe", "OKONWE")]
    assert _extract_entities(ambiguous_text * 20) == []


def test_label_does_not_propagate_across_documents():
    texts = pa.array(["We met Dr. Okonwe there. Ask Dr", "Okonwe is what they said."])
    assert predict_entity_spans(default_model(), texts) == [[("person", 11, 17)], []]


def test_detects_address_birth_date_and_identifier():
    text = "I live at 12 Maple Street and was born on 3 March 1980. My passport number is X7654321."
    expected = [
        ("address", "12 Maple Street"),
        ("birth_date", "3 March 1980"),
        ("identifier", "X7654321"),
    ]
    assert _extract_entities(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Dear Mira Tovalez, thank you for writing. Tovalez replied later.",
            ["Mira Tovalez", "Tovalez"],
        ),
        ("Best regards,\nTom Brakel", ["Tom Brakel"]),
        ("Written by Priya Natoran", ["Priya Natoran"]),
        ("My name is Anna-Lena O'Brael.", ["Anna-Lena O'Brael"]),
        ("Ship to 16B Pine Ave, Apt 4.", ["16B Pine Ave"]),
        ("The Eiffel Tower is in Paris. Contact Us Today.", []),
        ("Was " * 25, []),
    ],
)
def test_detects_entities_in_letters_and_bylines_but_not_headings_or_repeated_words(
    text, expected
):
    assert [mention for _, mention in _extract_entities(text)] == expected


def test_sign_off_context_does_not_leak_into_next_document():
    assert predict_entity_spans(
        default_model(), pa.array(["Best regards,", "Green Valley"])
    ) == [[], []]


def test_precision_and_recall_on_held_out_texts():
    texts, ground_truth = zip(*generate_labelled_texts(150, seed=42))
    predictions = predict_entity_spans(default_model(), pa.array(texts))
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, expected in zip(predictions, ground_truth)
    )
    assert true_positives > 0.95 * sum(
        map(len, predictions)
    ) and true_positives > 0.9 * sum(map(len, ground_truth))


@pytest.mark.parametrize(
    ("chained", "tolerance"), [([True, False, True], 1e-5), ([True, True, True], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph(
    chained, tolerance
):
    unary_weights, chain_weights, skip_weights = (
        np.random.default_rng(size).normal(size=(2, size))[:, :4] / 2
        for size in (4, 2, 2)
    )
    unnormalized = np.zeros((2, 4))
    for labels in product(range(2), repeat=4):
        edge_score = (
            sum(chain_weights[labels[i : i + 2]] for i in range(3) if chained[i])
            + skip_weights[labels[0], labels[3]]
        )
        unnormalized[labels, range(4)] += np.exp(
            unary_weights[labels, range(4)].sum() + edge_score
        )
    graph = TokenGraph(
        [np.arange(4)], np.array(chained), np.array([0, 3]), np.array([True])
    )
    assert SkipChainModel(unary_weights, chain_weights, skip_weights).marginals(
        graph
    ) == pytest.approx(unnormalized / unnormalized.sum(0), abs=tolerance)


def test_spans_use_code_point_offsets_and_edge_cases_have_no_spans(spark):
    text = "😀 Mail jane.roe@mail.example or +1 (555) 010-9999 from 192.0.2.7 today. Roe paid 4111 1111 1111 1111."
    texts = [text, text, *EDGE_CASE_TEXTS, "9" * 50_000 + ".1.1.1@"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [0, 0, *[None] * (len(texts) - 2)])
    )
    actual = [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for row in find_pii(docs_df).collect()
    ]
    expected = [
        ("email", "jane.roe@mail.example"),
        ("phone", "+1 (555) 010-9999"),
        ("ip", "192.0.2.7"),
    ]
    assert actual == [
        [*expected, ("person", "Roe"), ("card", "4111 1111 1111 1111")]
    ] * 2 + [[]] * (len(texts) - 2)
    assert find_pii(create_documents_df(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    raw_text = "😀 Mail jane.roe@mail.example or root@192.0.2.7 today. Roe paid 4111 1111 1111 1111"
    redacted_text = "😀 Mail [EMAIL] or [EMAIL] today. [PERSON] paid [CARD]"
    ids = [0, 0, *[None] * len(EDGE_CASE_TEXTS)]
    input_df, expected_df = (
        with_conflicting_columns(
            create_documents_df(spark, [text, text, *EDGE_CASE_TEXTS], ids)
        )
        for text in (raw_text, redacted_text)
    )
    redacted_df = redact_pii(input_df)
    assert (
        redacted_df.dtypes == input_df.dtypes
        and redacted_df.collect() == expected_df.collect()
    )
    assert redact_pii(create_documents_df(spark, [])).collect() == []


def test_sample_digests_match_reference(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = sorted(_reference_spans(row.text), key=lambda span: span[1])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert sorted(
        queries.personal_data(spark, sample_dir).drop("spans").collect()
    ) == sorted(expected)
