"""PII detection and masking: regex patterns first, then a trained tagger for the rest.

The tagger is fitted on a small labelled table and serialised with the tasks. Each task decodes
about a megabyte of text at a time; no shuffle is needed.
"""

from __future__ import annotations

import ipaddress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, xxhash64

from fluidledger.llm.pii_patterns import (
    BASE_KINDS,
    Span,
    base_spans,
    extract_digits,
    passes_luhn,
)
from fluidledger.llm.pii_tagger import ShapeTagger
from fluidledger.llm.tables import to_valid_utf8, select_text_columns
from fluidledger.llm.words import iter_chunk_slices

SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": "string", "start": "int64", "end": "int64"})
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_MIN_LENGTH_BY_KIND = {"account": 15, "national_id": 9, "secret": 6}
_FINDINGS_ARROW_TYPE = pa.struct(
    {"base_spans": SPANS_ARROW_TYPE, "spans": SPANS_ARROW_TYPE, "masked": "string"}
)


def train_tagger(examples: DataFrame, max_characters: int = 500_000) -> ShapeTagger:
    """Fit the tagger on rows of `text` and `spans` (kind, start, end in code points).

    Input with more than `max_characters` of text is downsampled to that limit by content hash.
    Null texts and incomplete spans are skipped. A tagger trained without spans predicts none.
    """
    valid_df = examples.select("text", "spans").filter(
        length("text").between(1, max_characters)
    )
    valid_df = valid_df.distinct().withColumn("draw", xxhash64("text", "spans"))
    texts, spans, total_chars = [], [], 0
    for text, annotations, _ in valid_df.orderBy("draw").toLocalIterator():
        if (total_chars := total_chars + len(text)) > max_characters:
            break
        texts.append(text)
        spans.append(
            [
                tuple(span)
                for span in annotations or []
                if span and None not in tuple(span)
            ]
        )
    return ShapeTagger.fit(texts, spans)


def find_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Return `doc_id`, the regex matches as `base_spans`, and all `spans` for each row.

    A span is (kind, start, end) in code points, end exclusive. Spans are sorted by kind (email, ip,
    card, phone, then the tagger's other kinds alphabetically), then start. The tagger only adds
    spans, and only where no pattern matched. Null text is treated as empty and has no spans; long
    text is not truncated. Rows are scanned independently, regardless of ids or duplicates. Empty
    input returns no rows. All other columns are ignored, regardless of name.
    """
    scanned_df = select_text_columns(documents).withColumn(
        "found", _detect_pii(col("text"), tagger)
    )
    return scanned_df.select("doc_id", "found.base_spans", "found.spans")


def mask_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, keeping all other data.

    Overlapping spans share one placeholder. Null texts and texts without spans are unchanged.
    """
    text = to_valid_utf8("text")
    return documents.withColumn(
        "text", coalesce(_detect_pii(text, tagger)["masked"], text)
    )


def _detect_pii(text: Column, tagger: ShapeTagger) -> Column:
    @arrow_udf(f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, masked string")
    def detect_personal_data(column: pa.Array) -> pa.Array:
        findings = []
        for chunk_slice in iter_chunk_slices(column):
            texts = column[chunk_slice].fill_null("").to_pylist()
            findings += map(_combine_and_mask_spans, texts, tagger.spans(texts))
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return detect_personal_data(text)


def _combine_and_mask_spans(
    text: str, tagged: list[Span]
) -> tuple[list[Span], list[Span], str | None]:
    pattern_spans = base_spans(text)
    if not pattern_spans and not tagged:
        return [], [], None
    is_covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        is_covered[start:end] = b"\1" * (end - start)
    extra_spans = [
        (kind, start, end)
        for kind, start, end in tagged
        if not any(is_covered[start:end]) and _is_plausible(kind, text[start:end])
    ]
    spans = sorted(
        pattern_spans + extra_spans,
        key=lambda span: ((*BASE_KINDS, span[0]).index(span[0]), span),
    )
    return pattern_spans, spans, _mask_spans(text, spans)


def _is_plausible(kind: str, candidate: str) -> bool:
    """Validate the candidate's format where possible, since token shapes hide the characters."""
    digits = extract_digits(candidate)
    if kind == "email":
        return any(
            separator in candidate.lower() for separator in ("@", "[at]", "(at)")
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15 and "," not in candidate
    if kind == "ip":
        try:
            ipaddress.ip_address(candidate)
        except ValueError:
            return False
    return len(candidate) >= _MIN_LENGTH_BY_KIND.get(kind, 1)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
