"""Find and remove benchmark text in training documents, with one FM-index per training shard.

A shard is a slice of about 2 MB of whole documents. Each shard is indexed in the task that reads it, so the
corpus is never shuffled. Every benchmark window is looked up by backward search, its occurrences are located
from the sampled suffix array, and overlapping or adjacent occurrences are merged into removal spans.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.llm.columns import pack_columns, text_or_empty, unpack_with_text
from arrbook.llm.fm_index import FMIndex
from arrbook.llm.spans import replace_spans
from arrbook.llm.tasks import map_slices, concat_ranges
from arrbook.llm.words import TokenizedTexts
from arrbook.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_SPAN_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("start", "end", "first_word", "n_words")]
)
_SPANS_DDL = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_END_OF_TEXT, _FIRST_WORD_SYMBOL = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and the removal ``spans`` for each row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the entire item if
    it is shorter. ``n_hit`` counts the document's words covered by a matching window. ``item_ids`` lists the
    matching items as sorted strings. Span offsets are in code points, end exclusive.

    Null and empty texts have no words. Duplicate documents each produce a row, benchmark items are deduplicated,
    and an item with a null id contributes matches but is not listed. The benchmark is broadcast in blocks of
    about ``block_bytes``, each of which takes one pass over the corpus.
    """
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    matches_df = _search_benchmark(docs, ["doc_id"], benchmark, window, block_bytes)
    return matches_df.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from ``docs`` and update ``n_chars``.

    Fully contaminated documents are dropped. Clean rows, null texts and other columns are unchanged.
    """
    matches_df = _search_benchmark(docs, docs.columns, benchmark, window, block_bytes)
    is_fully_contaminated = F.exists(
        "spans", lambda span: span.n_words == F.col("n_words")
    )
    text = F.make_valid_utf8("row.text")
    return unpack_with_text(
        matches_df.filter(~is_fully_contaminated),
        replace_spans(text, F.col("spans"), ""),
    )


class BenchmarkWindows:
    """Sliding word windows over a block of benchmark items, stored as slices of one array of word ids."""

    def __init__(
        self, item_ids: list[str | None], texts: list[str], window: int
    ) -> None:
        words = TokenizedTexts(pa.array(texts, pa.string()))
        windows_per_item = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        self.item_ids = item_ids
        self.word_ids = words.ids
        self.vocabulary = words.vocabulary
        self.starts = concat_ranges(words.first[:-1], windows_per_item).astype(np.int32)
        self.lengths = np.repeat(
            np.minimum(words.counts, window), windows_per_item
        ).astype(np.int32)
        self.items = np.repeat(np.arange(len(texts), dtype=np.int32), windows_per_item)

    def symbols_in(self, shard: TokenizedTexts) -> np.ndarray:
        """Map the items' words to the shard's index symbols, using zero for out-of-vocabulary words."""
        ids = (
            pc.index_in(self.vocabulary, shard.vocabulary)
            .fill_null(-_FIRST_WORD_SYMBOL)
            .to_numpy()
        )
        return ids[self.word_ids] + _FIRST_WORD_SYMBOL


def _search_benchmark(
    docs: DataFrame,
    keep_cols: Sequence[str],
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``keep_cols`` as a ``row`` struct, with ``n_words``, ``spans`` and ``item_ids`` across all blocks."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    schema = f"n_words long, spans {_SPANS_DDL}, item_ids array<string>"
    result_df = docs.select(
        pack_columns(*keep_cols),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.array().cast(_SPANS_DDL).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for windows, is_last in _iter_benchmark_blocks(benchmark, window, block_bytes):
        scan_fn = partial(
            _scan_shard, docs.sparkSession.sparkContext.broadcast(windows)
        )
        if is_last:
            result_df = map_slices(result_df, scan_fn, schema)
        else:
            matches_df = map_slices(
                result_df.withColumn("row", F.struct("row", "text")), scan_fn, schema
            )
            result_df = materialize(matches_df.select("row.*", "spans", "item_ids"))
    return result_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple[BenchmarkWindows, bool]]:
    """Hash-partition the benchmark into one or more blocks of about ``block_bytes``; yield ``(windows, is_last)``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block in range(n_blocks):
        rows = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).collect()
        yield BenchmarkWindows(
            [row.item_id for row in rows], [row.text for row in rows], window
        ), block == n_blocks - 1


def _scan_shard(
    block: Broadcast, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> list:
    """Index one shard, search it for a block's windows, and merge the matches with those of previous blocks."""
    windows = block.value
    words = TokenizedTexts(texts)
    word_positions = np.arange(len(words.ids)) + words.text_of
    symbols = np.full(len(words.ids) + len(texts), _END_OF_TEXT, np.int32)
    symbols[word_positions] = words.ids + _FIRST_WORD_SYMBOL
    index = FMIndex(symbols)

    low, high = index.search(windows.symbols_in(words), windows.starts, windows.lengths)
    matched_windows = np.flatnonzero(low < high)
    # Identical windows from different items share a suffix array range, so deduplicate to locate it only once.
    matches = np.stack(
        [low[matched_windows], high[matched_windows], windows.lengths[matched_windows]]
    )
    (low, high, lengths), phrase_by_window = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrase_ids = np.repeat(np.arange(len(low)), high - low)
    match_starts = np.searchsorted(
        word_positions, index.locate(concat_ranges(low, high - low))
    )

    items_by_phrase = defaultdict(set)
    for phrase_id, item_idx in zip(
        phrase_by_window.ravel().tolist(), windows.items[matched_windows].tolist()
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_idx])
    items_by_text = [set(prev_ids) for prev_ids in item_ids.to_pylist()]
    for text_idx, phrase_id in set(
        zip(words.text_of[match_starts].tolist(), phrase_ids.tolist())
    ):
        items_by_text[text_idx] |= items_by_phrase[phrase_id]

    prev_spans = spans.flatten()
    text_offsets = np.repeat(words.first[:-1], spans.value_lengths())
    match_starts = np.concatenate(
        [match_starts, text_offsets + prev_spans.field("first_word").to_numpy()]
    )
    match_lengths = np.concatenate(
        [lengths[phrase_ids], prev_spans.field("n_words").to_numpy()]
    )
    merged_item_ids = pa.array(
        [sorted(items - {None}) for items in items_by_text], pa.list_(pa.string())
    )
    return [
        words.counts,
        _merge_spans(words, match_starts, match_lengths),
        merged_item_ids,
    ]


def _merge_spans(
    words: TokenizedTexts, match_starts: np.ndarray, match_lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into maximal spans within each text."""
    order = np.argsort(match_starts)
    starts = match_starts[order]
    max_stops = np.maximum.accumulate((match_starts + match_lengths)[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_stops[:-1]) | (
        words.text_of[starts[1:]] != words.text_of[starts[:-1]]
    )
    starts = starts[is_span_start]
    stops = max_stops[np.roll(is_span_start, -1)]
    text_indices = words.text_of[starts]
    fields = (
        words.code_points(words.starts[starts], text_indices),
        words.code_points(words.ends[stops - 1], text_indices),
        starts - words.first[text_indices],
        stops - starts,
    )
    spans = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields], fields=list(_SPAN_ARROW_TYPE)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.first).astype(np.int32), spans
    )
