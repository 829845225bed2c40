"""Detect PII: fixed formats with patterns, and names, addresses, birth dates and identifiers with a model.

The model is a skip-chain conditional random field over all tokens of a document. A name recognized once, such as
after a title or in an email address, propagates its label to its other mentions at any distance. Documents are
labelled within their input partitions, without a shuffle.
"""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.llm import pii_patterns
from arrbook.llm.columns import unpack_with_text
from arrbook.llm.pii_examples import generate_labelled_texts
from arrbook.llm.pii_features import N_FEATURES, build_token_graph, tokenize
from arrbook.llm.skip_chain import SkipChainModel
from arrbook.llm.tasks import map_texts

BASE_KINDS = pii_patterns.KINDS
LABELS = ("none", "person", "address", "birth_date", "identifier")

Span = tuple[str, int, int]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_KIND_ORDER = {kind: index for index, kind in enumerate(BASE_KINDS + LABELS)}


def find_pii(docs: DataFrame, model: SkipChainModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``), sorted by start and then kind.

    Offsets are in code points, end exclusive. All valid pattern matches are reported, and the model's spans are
    added unless pattern matches fully cover them. Null and empty texts have no spans. Duplicate rows are preserved,
    and other columns are ignored. The default model is trained on the built-in labelled texts.
    """
    find_spans = partial(_find_pii_batch, model or default_model())
    with_spans = map_texts(
        docs,
        find_spans,
        "spans array<struct<kind: string, start: int, end: int>>",
        ["doc_id"],
    )
    return with_spans.select("row.doc_id", "spans")


def redact_pii(docs: DataFrame, model: SkipChainModel | None = None) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a marker for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's marker, and ``n_chars`` is updated. No rows are dropped.
    Rows without PII, null texts and other columns are unchanged.
    """
    redacted = map_texts(
        docs,
        partial(_redact_pii_batch, model or default_model()),
        "redacted string",
        docs.columns,
    )
    return unpack_with_text(redacted, F.col("redacted"))


def fit_pii_model(
    training_data: Sequence[tuple[str, Sequence[Span]]],
) -> SkipChainModel:
    """Train on texts annotated with ``(kind, start, end)`` PII spans. Each kind must be in :data:`LABELS`."""
    tokens = tokenize(pa.array([text for text, _ in training_data], pa.string()))
    starts = tokens.code_points(tokens.starts, tokens.text_of)
    labels = np.zeros(len(tokens.ids), int)
    for first_token, stop_token, (_, spans) in zip(
        tokens.first, tokens.first[1:], training_data
    ):
        for kind, *span_bounds in spans:
            labels[
                slice(
                    *first_token
                    + np.searchsorted(starts[first_token:stop_token], span_bounds)
                )
            ] = LABELS.index(kind)
    return SkipChainModel.fit(
        build_token_graph(tokens), labels, len(LABELS), N_FEATURES
    )


@cache
def default_model() -> SkipChainModel:
    """Return the model trained on the built-in labelled texts."""
    return fit_pii_model(generate_labelled_texts())


def predict_entity_spans(model: SkipChainModel, texts: pa.Array) -> list[list[Span]]:
    """Return each text's entity spans: runs of chained tokens that have the same predicted label."""
    tokens = tokenize(texts)
    spans = [[] for _ in range(len(texts))]
    if not len(tokens.ids):
        return spans
    graph = build_token_graph(tokens)
    labels = model.marginals(graph).argmax(axis=0)
    run_bounds = np.flatnonzero(
        np.concatenate([[True], (np.diff(labels) != 0) | ~graph.chained, [True]])
    )
    is_entity = labels[run_bounds[:-1]] > 0
    first_tokens = run_bounds[:-1][is_entity]
    last_tokens = run_bounds[1:][is_entity] - 1
    text_indices = tokens.text_of[first_tokens]
    starts = tokens.code_points(tokens.starts[first_tokens], text_indices)
    ends = tokens.code_points(tokens.ends[last_tokens], text_indices)
    for text_index, label, start, end in np.column_stack(
        [text_indices, labels[first_tokens], starts, ends]
    ).tolist():
        spans[text_index].append((LABELS[label], start, end))
    return spans


def _find_pii_batch(model: SkipChainModel, texts: pa.Array) -> list:
    return [pa.array(_find_all_spans(model, texts), _SPANS_ARROW_TYPE)]


def _redact_pii_batch(model: SkipChainModel, texts: pa.Array) -> list:
    texts_with_spans = zip(texts, _find_all_spans(model, texts))
    return [
        pa.array(
            [
                _replace_with_markers(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )
    ]


def _replace_with_markers(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_all_spans(model: SkipChainModel, texts: pa.Array) -> list[list[Span]]:
    spans = predict_entity_spans(model, texts)
    for text_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pii_patterns.PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[text_index].as_py()
        pattern_spans, uncovered = pii_patterns.find_pattern_spans(text), np.ones(
            len(text), bool
        )
        for _, start, end in pattern_spans:
            uncovered[start:end] = False
        model_spans = [
            (kind, start, end)
            for kind, start, end in spans[text_index]
            if uncovered[start:end].any()
        ]
        spans[text_index] = sorted(
            pattern_spans + model_spans,
            key=lambda span: (span[1], _KIND_ORDER[span[0]]),
        )
    return spans
