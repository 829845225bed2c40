"""Tests for secret detection against a reference implementation, and for verdicts based on owner counts.

All credentials in this module are synthetic.
"""

import hashlib
import re
from random import Random

from arrbook.llm import queries
from arrbook.llm.secret_scan import BASE_KINDS, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

_HEX_SECRET = "9f3b7c1e5a2d8046" * 2


def _reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference(spark):
    rng = Random(0)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
        "abc1",
        "AKIA",
        "Q7Q7Q7",
        _HEX_SECRET[:16],
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefghij",
        _HEX_SECRET,
        _HEX_SECRET,
        _HEX_SECRET[1:],
        f"{_HEX_SECRET} " * 3000,
    ]
    ids = [None, *(i // 2 for i in range(len(texts) - 1))]
    actual = [
        (
            row.doc_id,
            [
                (span.kind, span.start, span.end)
                for span in row.spans
                if span.kind in BASE_KINDS
            ],
        )
        for row in scan_secrets(
            with_conflicting_columns(create_documents_df(spark, texts, ids))
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        zip(ids, map(_reference_spans, texts)), key=repr
    )


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    shared_token = "ghp_" + "q7Lm2Xc9" * 4
    single_owner_token = "ghp_" + "Zr4Tb8Wn" * 4
    rows = [
        (f"password = Tr0ub4dor99 {shared_token}", f"owner{i}/docs") for i in range(5)
    ]
    rows += [
        (f"password = Hx82kLq0vN {single_owner_token}", f"busy/fork{i}")
        for i in range(60)
    ]
    rows += [(single_owner_token, None)] * 10 + [("token: changeme123", "other/app")]
    texts, sources = zip(*rows)
    findings_by_doc = {
        row.doc_id: [
            (span.kind, span.verdict, span.repositories, span.owners)
            for span in row.spans
        ]
        for row in scan_secrets(
            create_documents_df(spark, texts, source=sources)
        ).collect()
    }
    assert findings_by_doc[0] == [("assign", "example", 5, 5)]
    assert findings_by_doc[5] == [
        (kind, "live", 60, 1) for kind in ("assign", "vendor", "opaque")
    ]
    assert findings_by_doc[75] == [("assign", "placeholder", 1, 1)]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    private_key = "-----BEGIN PRIVATE KEY-----\nbm90IGEga2V5\n-----END PRIVATE KEY-----"
    raw_text = f'é token = "{_HEX_SECRET}" and db://me:Hx82kLq0vN@host, {private_key}{_HEX_SECRET}'
    redacted_text = 'é token = "[SECRET]" and db://me:[SECRET]@host, [SECRET][SECRET]'
    ids = [0, 0, *range(1, len(EDGE_CASE_TEXTS) + 1)]
    input_df, expected_df = (
        with_conflicting_columns(
            create_documents_df(spark, [text, text, *EDGE_CASE_TEXTS], ids)
        )
        for text in (raw_text, redacted_text)
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes and sorted(
        redacted_df.collect()
    ) == sorted(expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_sample_digests_match_reference(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = _reference_spans(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert sorted(
        row[:5] for row in queries.secret_findings(spark, sample_dir).collect()
    ) == sorted(expected)
