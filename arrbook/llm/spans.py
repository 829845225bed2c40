"""Column expressions over spans: structs with a ``start`` and an exclusive ``end``, in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text``, or return null if there are no spans. Spans must be sorted and disjoint."""
    segment_starts = F.concat(F.array(F.lit(0)), spans["end"])
    segment_ends = F.concat(spans["start"], F.array(F.length(text)))
    segments = F.zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement))


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))
