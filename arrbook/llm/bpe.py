"""Byte-level BPE with pretrained ranks, run as recursive DuckDB queries within each partition.

Texts are pre-tokenized into words using the tokenizer's pattern. Each word not yet cached in the partition is
expanded to one row per token position. A recursive query joins those rows to the merge table and merges the word's
leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered aggregation. No shuffle is needed.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per text, the format that
training data loaders memory-map.
"""

import base64
import heapq
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.llm.columns import pack_columns
from arrbook.llm.tasks import chunk_by_size, map_slices, map_texts, sizes_to_offsets
from arrbook.llm.word_split import SPLIT_PATTERN, split_words

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The recursive query runs one iteration per merge, so its cost is quadratic in word length. Longer words use a
# heap-based implementation that applies the same merges in the same order.
LONG_WORD_BYTES = 256
MAX_VOCAB_SIZE = 1 << 20
MAX_CACHED_WORDS = 1 << 19
ROWS_PER_QUERY = 1 << 18

# Each row holds the token spanning bytes [start, stop) of its word, and the next token. Each iteration drops the
# pair's left row, replaces its right row with the merged token, and updates `following` on the preceding row.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM byte_positions
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + (start::BIGINT << 16) + start + width) AS choice
            FROM tokens JOIN merges ON token = left_token AND following = right_token
            WHERE NOT settled
            GROUP BY word
        ), pair AS (
            SELECT word, (choice >> 32)::INT AS merged, ((choice >> 16) & 65535)::INT AS pair_start,
                   (choice & 65535)::INT AS pair_stop
            FROM best
        )
        SELECT word,
               CASE WHEN stop = pair_stop THEN pair_start ELSE start END,
               stop,
               CASE WHEN stop = pair_stop THEN merged ELSE token END,
               CASE WHEN stop = pair_start THEN merged ELSE following END,
               merged IS NULL
        FROM tokens LEFT JOIN pair USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

# Tokens are not necessarily valid UTF-8, so their bytes are concatenated as hex strings.
DECODE_SQL = """
SELECT text, unhex(string_agg(hex_bytes, '' ORDER BY position)) AS bytes, count(*) AS tokens
FROM token_positions JOIN vocabulary USING (token)
GROUP BY text
"""


def encode(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` without special tokens, returning the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    ``ranks_path`` is a ``.tiktoken`` file and defaults to the multilingual one in ``TOKENIZER_DIR``.
    Null and empty texts produce no tokens. Duplicate rows are preserved, and other columns are ignored.
    """
    codec = _Codec(docs.sparkSession, ranks_path, pattern)
    encoded_df = map_texts(docs, codec.encode, "n_tokens long, token_ids binary", keep)
    return encoded_df.select("row.*", "n_tokens", "token_ids")


def decode(
    encoded_df: DataFrame,
    ranks_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ``token_ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    Null decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    codec = _Codec(encoded_df.sparkSession, ranks_path, SPLIT_PATTERN)
    packed_df = encoded_df.select(
        pack_columns(*keep), F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return map_slices(packed_df, codec.decode, "decoded binary").select(
        "row.*", "decoded"
    )


def round_trip(
    docs: DataFrame,
    ranks_path: str | None = None,
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the output columns of both :func:`encode` and :func:`decode` in a single pass."""
    codec = _Codec(docs.sparkSession, ranks_path, pattern)
    result_df = map_texts(
        docs, codec.round_trip, "n_tokens long, token_ids binary, decoded binary", keep
    )
    return result_df.select("row.*", "n_tokens", "token_ids", "decoded")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's bytes and rank (its id), and every token pair that merges into another token."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if len(ranks) > MAX_VOCAB_SIZE or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"A vocabulary must hold all 256 bytes and at most {MAX_VOCAB_SIZE} tokens"
            )
        merges = [
            (ranks[token[:boundary]], ranks[token[boundary:]], rank, len(token))
            for token, rank in ranks.items()
            for boundary in range(1, len(token))
            if token[:boundary] in ranks and token[boundary:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 4).T
        return cls(
            pa.table(
                {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                list(columns), names=["left_token", "right_token", "merged", "width"]
            ),
        )


class _Codec:
    """A per-partition encoder and decoder with an embedded database and a cache of encoded words."""

    def __init__(
        self, spark: SparkSession, ranks_path: str | None, pattern: str
    ) -> None:
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.read(ranks_path))
        self._pattern = regex.compile(pattern)
        self._words = self._ids = None

    def encode(self, texts: pa.Array) -> list:
        """Return the token count and packed token ids for each text."""
        words_per_text = split_words(self._pattern, texts)
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[
            sizes_to_offsets([len(text_words) for text_words in words_per_text])
        ]
        buffers = [
            None,
            pa.py_buffer(4 * offsets),
            pa.py_buffer(ids.values.to_numpy().astype("<u4")),
        ]
        return [
            np.diff(offsets).astype(np.int64),
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        ]

    def decode(self, token_ids: pa.Array) -> list:
        """Decode each sequence of packed token ids to bytes."""
        tokens = np.frombuffer(b"".join(token_ids.to_pylist()), "<i4")
        text_ids = np.repeat(
            np.arange(len(token_ids), dtype=np.int32),
            pc.binary_length(token_ids).to_numpy() // 4,
        )
        table = pa.table(
            {
                "text": text_ids,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        chunks_per_text = [[] for _ in range(len(token_ids))]
        for start in range(0, len(table), ROWS_PER_QUERY):
            batch = table.slice(start, ROWS_PER_QUERY)
            decoded = self._run(DECODE_SQL, "token_positions", batch)
            if pc.sum(decoded["tokens"]).as_py() != len(batch):
                raise ValueError("A token id is not in the vocabulary")
            for text_id, chunk in zip(
                decoded["text"].to_pylist(), decoded["bytes"].to_pylist()
            ):
                chunks_per_text[text_id].append(chunk)
        return [pa.array([b"".join(chunks) for chunks in chunks_per_text], pa.binary())]

    def round_trip(self, texts: pa.Array) -> list:
        """Return the output of :meth:`encode` followed by the decoded bytes."""
        n_tokens, token_ids = self.encode(texts)
        return [n_tokens, token_ids, *self.decode(token_ids)]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. A word in the vocabulary maps directly to its id, skipping merges."""
        if (
            self._words is None
            or len(self._words) > len(self._ranks) + MAX_CACHED_WORDS
        ):
            tokens = self._vocabulary.value.tokens
            self._words = tokens["bytes"].combine_chunks()
            self._ids = _to_list_array(
                np.ones(len(tokens), int), tokens["token"].combine_chunks()
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        sizes = pc.binary_length(words).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        short_misses = misses[sizes[misses] <= LONG_WORD_BYTES]
        long_misses = misses[sizes[misses] > LONG_WORD_BYTES]
        batch_ranges = chunk_by_size(sizes[short_misses], ROWS_PER_QUERY)
        short_ids = [
            self._merge(words.take(short_misses[start:stop]))
            for start, stop in batch_ranges
        ]
        long_ids = [
            merge_long_word(word, self._ranks)
            for word in words.take(long_misses).to_pylist()
        ]
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, *short_ids, pa.array(long_ids, self._ids.type)]
        )
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = byte_tokens[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        starts = (np.arange(len(tokens)) - offsets[word_ids]).astype(np.int32)
        table = pa.table(
            {
                "word": word_ids,
                "start": starts,
                "token": tokens,
                "following": next_tokens,
            }
        )
        merged = self._run(MERGE_WORDS_SQL, "byte_positions", table)
        return _to_list_array(
            np.bincount(merged["word"], minlength=len(words)),
            merged["token"].combine_chunks(),
        )

    def _run(self, query: str, view_name: str, table: pa.Table) -> pa.Table:
        return self._database.register(view_name, table).sql(query).to_arrow_table()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        tokens = self._vocabulary.value.tokens
        return dict(
            zip(tokens["bytes"].to_numpy(), tokens["token"].to_numpy().tolist())
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """An in-memory DuckDB connection, limited to the task's single core, with disk spilling disabled."""
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = self._vocabulary.value
        connection.from_arrow(vocabulary.merges).create("merges")
        connection.from_arrow(vocabulary.tokens).select(
            "token, hex(bytes) AS hex_bytes"
        ).create("vocabulary")
        return connection


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a word's token ids, using a heap to merge the leftmost lowest-rank pair in O(log n) time per step."""
    start_to_stop = {start: start + 1 for start in range(len(word))}
    stop_to_start = {stop: start for start, stop in start_to_stop.items()}
    heap = []

    def push_pair(mid: int) -> None:
        if (
            mid in stop_to_start
            and mid in start_to_stop
            and (pair := word[stop_to_start[mid] : start_to_stop[mid]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[pair], stop_to_start[mid], mid, start_to_stop[mid])
            )

    for mid in range(1, len(word)):
        push_pair(mid)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if start_to_stop.get(start) == mid and start_to_stop.get(mid) == stop:
            del start_to_stop[mid], stop_to_start[mid]
            start_to_stop[start], stop_to_start[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in start_to_stop.items()]


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
