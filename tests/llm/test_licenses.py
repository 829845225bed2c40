"""Tests for license family classification on synthetic notices that are not in the training data."""

import pytest

from arrbook.llm import queries
from arrbook.llm.licenses import fit_license_model, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

_FILLER_TEXT = " ".join(prose(1, 300)) + "."
_CASES = {
    "Our parser is released under the MIT License, see the notes.": ["mit"],
    f"{_FILLER_TEXT} Licensed under the Apache License, Version 2.0. {_FILLER_TEXT}": [
        "apache"
    ],
    "THE ENGINE IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2.": ["gpl"],
    "It is distributed under the terms of the GNU Lesser\nGeneral Public License, version 2.1.": [
        "lgpl"
    ],
    "The server is licensed under the GNU Affero General Public License v3.": ["agpl"],
    "Photos are licensed under CC BY-NC 2.0.": ["cc-by-nc"],
    "Text is available under CC BY-SA 4.0.\n\n// SPDX-License-Identifier: BSD-3-Clause": [
        "bsd",
        "cc-by-sa",
    ],
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated\n"
    "documentation files, to deal in it without restriction.": ["mit"],
    f"{_FILLER_TEXT}\n© 2031 Nowhere Ltd. All rights reserved.": ["proprietary"],
    "Licensed under the Frobnicator License.": [],
    "He lost his license in 2004 and went to MIT.": [],
    "Sie kam mit der Bahn, mit Hund und mit Katze.": [],
    "An Apache helicopter was shown to the general public.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


@pytest.fixture(scope="module")
def scanned(spark, model):
    return dict(
        zip(
            _CASES,
            scan_licenses(create_documents_df(spark, list(_CASES)), model)
            .orderBy("doc_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("text", _CASES, ids=range(len(_CASES)))
def test_classifies_unseen_notices_by_license_family(scanned, text):
    assert scanned[text].licenses == _CASES[text]


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    text = "They discussed redistribution and use in source and binary forms, with or without modification."
    (row,) = scan_licenses(
        create_documents_df(spark, [f"First.\n{text}"]), model
    ).collect()
    assert row.licenses == []
    assert [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ] == [(1, "bsd", False)]


def test_handles_edge_cases_without_python_udfs(spark, model):
    texts = [*EDGE_CASE_TEXTS, *["Released under the MIT License."] * 2]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, texts, [None] * len(texts))
        ),
        model,
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "InPandas", "InArrow")
    )
    assert (
        sorted((row.licenses, len(row.findings)) for row in result_df.collect())
        == [([], 0)] * 10 + [(["mit"], 1)] * 2
    )
    assert scan_licenses(create_documents_df(spark, []), model).collect() == []


def test_detects_licenses_in_exactly_the_sample_documents_with_notices(
    spark, sample_dir
):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    expected_ids = {
        row.doc_id
        for row in docs_df.where("text rlike '(?i)license|rights reserved'").collect()
    }
    rows = queries.license_findings(spark, sample_dir).collect()
    assert expected_ids and expected_ids == {row.doc_id for row in rows if row.licenses}
