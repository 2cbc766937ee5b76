"""Column expressions for matching known PII formats and extracting candidate identifiers.

The regexes use possessive quantifiers and only match from the start of a character run. They find the same matches
as their backtracking equivalents, but in linear time and without recursion, so they are safe on a megabyte of digits
or letters.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from swipewatch.llm.frames import bind_once, prefix_scan

MIN_IDENTIFIER_LENGTH = 6
CONTEXT_CHARACTERS = 60

_TOKEN = r"[\p{L}\p{N}_.%+@#/()-]"
# Matches a token containing a digit, at sign or underscore, plus any digit groups that continue it.
_CANDIDATE = (
    rf"(?<!{_TOKEN}){_TOKEN}*?[0-9@_]{_TOKEN}*+(?:(?<=[0-9)])\x20\(?[0-9]{_TOKEN}*+)*+"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            weighted = substring(digits, -pos_from_right, 1).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn)


class PiiFormat(NamedTuple):
    """A PII kind, with its regex and a validator for the matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiFormat(
        "ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    PiiFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


def may_contain_identifiers(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text containing a format match or a candidate."""
    return text.rlike("[0-9@_]")


def _transform_matches(
    text: Column, pattern: str, func: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply ``func(value, start, text_before, text_after)`` to each leftmost, non-overlapping match.

    Spark does not return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def apply_with_offsets(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: func(
                values[i], end - length(values[i]), gaps[i], gaps[i + 1]
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0).alias("values")
    return bind_once(
        struct(values, split(text, pattern).alias("gaps")), apply_with_offsets
    )


def _make_span(kind: str, value: Column, start: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        (start + length(value)).alias("end"),
    )


def find_format_spans(text: Column) -> Column:
    """Return valid format matches as (kind, start, end) in code points, ordered by kind, then start."""

    def find_spans(fmt: PiiFormat) -> Column:
        return _transform_matches(
            text,
            fmt.pattern,
            lambda value, start, *_: when(
                fmt.is_valid(value), _make_span(fmt.kind, value, start)
            ),
        )

    return F.filter(
        concat(*map(find_spans, PII_FORMATS)), lambda span: span.isNotNull()
    )


def candidates(text: Column, kind: str) -> Column:
    """Extract identifier-like tokens, each with its ``span``, ``value`` and context ``patterns``.

    Patterns are built from the two preceding words, the preceding word if it ends in a colon or equals sign, and the
    word on each side. Context is case-insensitive and does not cross line boundaries.
    """

    def build_candidate(
        token: Column, start: Column, before: Column, after: Column
    ) -> Column:
        value = rtrim(token, lit(".)/-"))
        left = substring_index(F.right(before, lit(CONTEXT_CHARACTERS)), "\n", -1)
        right = substring_index(F.left(after, lit(CONTEXT_CHARACTERS)), "\n", 1)
        words = array(
            *(
                regexp_extract_all(lower(context), lit(r"\S+"), 0)
                for context in (left, right)
            )
        )
        candidate = struct(
            _make_span(kind, value, start).alias("span"),
            value.alias("value"),
            bind_once(words, _build_context_patterns).alias("patterns"),
        )
        return when(length(value) >= MIN_IDENTIFIER_LENGTH, candidate)

    return F.filter(
        _transform_matches(text, _CANDIDATE, build_candidate),
        lambda candidate: candidate.isNotNull(),
    )


def _build_context_patterns(words: Column) -> Column:
    second_last, last = (try_element_at(words[0], lit(i)) for i in (-2, -1))
    patterns = array(
        concat(second_last, lit(" "), last, lit(" _")),
        when(last.rlike(r"\p{L}[:=]$"), concat(last, lit(" _"))),
        concat(last, lit(" _ "), get(words[1], 0)),
    )
    return F.filter(patterns, lambda pattern: pattern.isNotNull())


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first span's placeholder."""
    # Slicing UTF-8 by code point rescans from the start each time; fixed-width UTF-32 allows random access.
    utf32_text = encode(make_valid_utf8(text), "UTF-32").alias("wide")
    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span.start, span.end, span.kind))
    )

    def replace_spans(inputs: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(
                inputs.wide,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), placeholder),
            )

        return concat_ws(
            "",
            transform(inputs.spans, render_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    def redact(inputs: Column) -> Column:
        return bind_once(
            prefix_scan(inputs.spans.end, greatest),
            lambda max_ends: replace_spans(inputs, max_ends),
        )

    typed_spans = sorted_spans.cast(
        "array<struct<start: long, end: long, kind: string>>"
    ).alias("spans")
    return when(
        size(spans) > 0, bind_once(struct(utf32_text, typed_spans), redact)
    ).otherwise(text)
