"""Annotate and redact sensitive text spans."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import map_values
from wardstar.llm.documents import sanitised_text, with_derived_columns

_SPAN_TYPE = "struct<start: int, end: int, kind: string, score: double, base: boolean>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. A ``base`` span is reported regardless of score."""

    start: int
    end: int
    kind: str
    score: float
    base: bool


def with_spans(
    docs: DataFrame, output_col: str, detector: Callable[[str], Iterable[Span]]
) -> DataFrame:
    """Add the sorted spans from ``detector`` as ``output_col``, along with ``redacted_text``."""

    def scan(text: str) -> tuple:
        spans = sorted(detector(text))
        return spans, redact(text, spans) if spans else None

    scan_result = map_values(
        scan, f"struct<spans: array<{_SPAN_TYPE}>, text: string>", sanitised_text()
    )
    return with_derived_columns(
        docs,
        scan_result,
        lambda result: {
            output_col: result.spans,
            "redacted_text": F.coalesce(result.text, "text"),
        },
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
