"""Find, format and redact text spans with built-in functions. Offsets are in code points, 0-based and end-exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwatch.llm.expressions import find_all, let, prefix_scan

CONTEXT_BEFORE = 48
CONTEXT_AFTER = 24
# The decoder strips one leading byte order mark. Prepending this one preserves any BOM in the text itself.
UTF32_BOM = b"\x00\x00\xfe\xff"


def prefilter_text(text: Column, char_class: str) -> Column:
    """Return the text if it contains a character in `char_class`, else an empty string, to skip expensive searches."""
    return F.when(text.rlike(f"[{char_class}]"), text).otherwise("")


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, context), where context is the nearby text.

    Spark does not expose match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = F.right(gaps[index], F.lit(CONTEXT_BEFORE)), F.left(
                gaps[index + 1], F.lit(CONTEXT_AFTER)
            )
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                F.concat_ws(" ", *context).alias("context"),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let(find_all(text, pattern), locate_matches)


def sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Stably sort spans by the keys that `key_fn` returns for each span."""

    def add_sort_keys(span: Column, index: Column) -> Column:
        keys = (key.alias(f"key{i}") for i, key in enumerate([*key_fn(span), index]))
        return F.struct(*keys, span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_keys))["span"]


def prefix_max_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Spans must be sorted by start; overlapping spans merge into one placeholder."""

    def replace_spans(matches: Column, max_ends: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(UTF32_BOM),
                    F.substring(utf32_text, start * 4 + 1, (end - start) * 4),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(matches, redact_segment), ""), suffix)

    def redact_if_matched(matches: Column) -> Column:
        # UTF-32 is fixed-width, so a slice costs only its own length. UTF-8 would need a scan from the start each time.
        encoded = F.encode(text, "UTF-32")
        redacted = let(
            encoded,
            lambda utf32_text: let(
                prefix_max_end(matches),
                lambda max_ends: replace_spans(matches, max_ends, utf32_text),
            ),
        )
        return F.when(F.size(matches) > 0, redacted).otherwise(text)

    return let(spans, redact_if_matched)
