"""Tests for the FM-index and benchmark decontamination, checked against brute-force reference implementations."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrbook.llm import queries
from arrbook.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    remove_contamination,
)
from arrbook.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

_ITEMS_SCHEMA = "item_id long, text string"


def _words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _brute_force_contamination(text, items, window_size=10):
    words = _words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = _words(item_text)
        ngram_size = min(len(item_words), window_size)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FMIndex(np.array(text, int), sample_rate=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("largest", [3, 1 << 25])
def test_suffix_array_is_sorted_with_and_without_key_packing(largest):
    text = [*Random(1).choices([1, 2, largest], k=100) * 3, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_contamination_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = Random(3)
    texts = [
        " ".join(rng.choices(["a", "B,", "é", "É", "d4"], k=rng.randrange(60)))
        for _ in range(60)
    ]
    items = [
        *enumerate(text[:25] for text in texts[:6]),
        (10, "X"),
        (9, "x"),
        (9, "x"),
        (None, "long long"),
    ]
    items += [(20, None), (21, "?!"), (22, "x long")]
    texts += EDGE_CASE_TEXTS + texts[:2]
    doc_ids = [*range(len(texts) - 2), 0, None]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    actual = (
        find_contamination(
            docs_df, spark.createDataFrame(items, _ITEMS_SCHEMA), 4, block_bytes
        )
        .drop("spans")
        .collect()
    )
    expected = [
        (doc_id, *_brute_force_contamination(text, items, 4))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_overlapping_windows_are_removed_as_one_span(spark):
    item_text = " ".join(prose(1, 14))
    nine_words = " ".join(item_text.split()[:9])
    texts = [
        f"😀 é: {item_text}! Between. {item_text}",
        nine_words,
        item_text.removeprefix(nine_words),
        f"({item_text})",
        None,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    benchmark_df = spark.createDataFrame([(1, item_text)], _ITEMS_SCHEMA)
    spans = find_contamination(docs_df, benchmark_df).filter("doc_id = 0").first().spans
    assert [texts[0][span.start : span.end] for span in spans] == [item_text, item_text]
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes and "Exchange" not in get_physical_plan(
        cleaned_df
    )
    expected = {0: "😀 é: ! Between. ", 1: texts[1], 2: texts[2], 4: None}
    assert {
        row.doc_id: (row.text, row.n_chars, row.spans) for row in cleaned_df.collect()
    } == {
        doc_id: (text, text and len(text), "mine") for doc_id, text in expected.items()
    }


def test_handles_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], _ITEMS_SCHEMA)
    assert find_contamination(
        create_documents_df(spark, ["a b"]), empty_benchmark_df
    ).collect() == [(0, 2, 0, [], [])]
    assert (
        remove_contamination(
            create_documents_df(spark, []), empty_benchmark_df
        ).collect()
        == []
    )


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        num_words, num_matched_words, item_ids = _brute_force_contamination(
            row.text, items
        )
        expected.append(
            (
                row.doc_id,
                num_words,
                num_matched_words,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                num_matched_words > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        queries.benchmark_contamination(spark, sample_dir).drop("spans").collect()
    ) == sorted(expected)
