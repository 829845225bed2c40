"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from arrbook.llm import bpe, queries
from arrbook.llm.word_split import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def library():
    ranks = dict(zip(*bpe.Vocabulary.read().tokens.to_pydict().values()))
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    rng = Random(0)
    fragments = [
        *"aab  \n\t'sé1.",
        "'ll",
        "\r\n",
        "\x1c",
        "\x85",
        " ",
        "日本",
        "😀",
        "<|endoftext|>",
        "ing",
        "٣",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=60)) for _ in range(200)] * 2
    )
    for size in (bpe.LONG_WORD_BYTES, bpe.LONG_WORD_BYTES + 1, 3000):
        texts += ["a" * size, " " * size, "".join(rng.choices("etaoin", k=size))]
    texts += ["é," * bpe.ROWS_PER_QUERY, "it\u0558's \U000323b0'll 1\U00011de0's"]
    result_df = bpe.round_trip(
        with_conflicting_columns(create_documents_df(spark, texts, [None] * len(texts)))
    )
    expected = [library.encode_ordinary(text or "") for text in texts]
    assert result_df.collect() == [
        (None, len(token_ids), _pack_token_ids(token_ids), (text or "").encode())
        for token_ids, text in zip(expected, texts)
    ]
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    byte_encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (words,) = split_words(regex.compile(pattern), pa.array([text]))
    assert set(words.cast(pa.string()).to_pylist()) == set(
        bytes(byte_encoding.encode_ordinary(text)).decode()
    )


def test_merges_leftmost_lowest_rank_pair_first(spark, tmp_path):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"bc",
        b"aa",
        b"ab",
        b"aaaa",
        b"xyz",
    ]
    vocab_path = tmp_path / "ranks.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    ids_by_text = {
        "aaa": [257, 97],
        "abc": [97, 256],
        "aaaaab": [259, 258],
        "xyz": [260],
        "xyzx": [120, 121, 122, 120],
    }
    encoded_df = bpe.encode(
        create_documents_df(spark, list(ids_by_text)), str(vocab_path)
    )
    assert [row.token_ids for row in encoded_df.collect()] == [
        _pack_token_ids(token_ids) for token_ids in ids_by_text.values()
    ]
    assert [
        row.decoded.decode()
        for row in bpe.decode(encoded_df, str(vocab_path)).collect()
    ] == list(ids_by_text)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark):
    def decode_tokens(packed_ids):
        return bpe.decode(
            spark.createDataFrame(
                [(1, packed_ids)], "doc_id long, token_ids binary"
            ).coalesce(1)
        ).collect()

    assert decode_tokens(None) == [(1, b"")]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_tokens(_pack_token_ids([1, 10**6]))


def test_round_trip_handles_empty_input(spark):
    assert bpe.round_trip(create_documents_df(spark, [])).collect() == []


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        token_ids = library.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (_pack_token_ids(token_ids), row.text.encode())
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
