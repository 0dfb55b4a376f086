"""Detect and redact PII spans in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat_ws,
    element_at,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan
from tallyhouse.llm.pii.candidates import PII_KINDS, generate_candidates
from tallyhouse.llm.pii.model import SpanModel
from tallyhouse.operators.frames import with_column_computed_once


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, `text` and the detected PII `spans` for each input row.

    Spans are structs of (`start`, `kind`, `end`, `certain`), sorted by start and kind. Offsets are zero-based
    code points, and `end` is exclusive. Well-formed email addresses, IPv4 addresses, card numbers and
    international phone numbers are `certain` and always included, even if they overlap. Other candidates are
    included if they meet the model's threshold and are not already contained in another span.

    Null and empty texts have no spans, and long texts are scanned in full. Null and duplicate ids pass through,
    and other columns are ignored.
    """
    with_candidates = documents.select(
        "doc_id", "text", generate_candidates(col("text")).alias("candidates")
    )
    accepted = expr(
        f"filter(candidates, candidate -> candidate.certain OR {model.accepts})"
    )
    return with_column_computed_once(
        with_candidates, "spans", _drop_covered_spans(accepted)
    ).drop("candidates")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as `[EMAIL]`. Overlapping spans are merged and use the first's kind."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            indices = when(start < end, sequence(start, end - 1))
            return array_join(transform(indices, lambda index: characters[index]), "")

        def render_segment(span: Column, index: Column) -> Column:
            segment = concat_ws(
                "",
                slice_text(max_ends[index], span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= max_ends[index], segment)

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(element_at(max_ends, -1), size(characters)),
        )

    redacted = let(
        split(text, ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each index, followed by the overall maximum."""
    ends = transform(spans, lambda span: span.end)
    return prefix_scan(array_prepend(ends, 0), lambda acc, x: greatest(acc, x))


def _drop_covered_spans(accepted: Column) -> Column:
    kinds = lit(list(PII_KINDS))

    def build_sort_key(span: Column) -> Column:
        sort_fields = (
            span.start.alias("start"),
            (-span.end).alias("shortness"),
            (~span.certain).alias("doubtful"),
        )
        return struct(
            *sort_fields,
            array_position(kinds, span.kind).cast("int").alias("rank"),
            span.end.alias("end"),
        )

    def keep_certain_or_uncovered(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, index: ~span.doubtful | (span.end > max_ends[index])
            ),
        )

    retained_spans = let(
        sort_array(transform(accepted, build_sort_key)), keep_certain_or_uncovered
    )
    sortable_spans = transform(
        retained_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "rank", "end", "doubtful"))
        ),
    )
    return transform(
        sort_array(sortable_spans),
        lambda span: struct(
            span.start.alias("start"),
            element_at(kinds, span.rank).alias("kind"),
            span.end.alias("end"),
            (~span.doubtful).alias("certain"),
        ),
    )
