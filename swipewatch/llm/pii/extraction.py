"""PII detection using known formats, plus context patterns bootstrapped from the format matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.llm.frames import AliasedFrame, bind_once, prefix_scan
from swipewatch.llm.pii.bootstrap import (
    BootstrapConfig,
    BootstrapResult,
    bootstrap_patterns,
)
from swipewatch.llm.pii.formats import (
    candidates,
    find_format_spans,
    may_contain_identifiers,
    redact_spans,
)
from swipewatch.operators.joins import join_smaller
from swipewatch.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

_ROW_KEY = ["doc_id", "text_hash"]


def detect_pii(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``pii_spans``, an array of (kind, start, end) ordered by kind, then start.

    Offsets are in code points and ``end`` is exclusive. Valid ``email``, ``ip``, ``card`` and ``phone`` matches are
    always included, and seed context patterns such as ``reach me at _``. Other values that match an accepted pattern
    are tagged as ``identifier`` wherever they occur in the corpus.

    Null or empty texts have no spans, and long texts are never truncated. All rows are preserved, including those
    with null or duplicate ids. An existing ``pii_spans`` column is overwritten; other columns pass through. Empty
    input returns an empty result.
    """
    aliased = AliasedFrame(documents)
    text = aliased["text"]
    keyed_df = aliased.rows.withColumns(
        {"doc_id": aliased["doc_id"], "text_hash": xxhash64(text)}
    )
    mentions_df = _extract_mentions(keyed_df, text)
    values_df = bootstrap_patterns(mentions_df, config).values.select("value")
    matched_df = join_smaller(
        mentions_df.filter(~col("is_seed")), values_df, ["value"], "left_semi"
    )
    discovered_df = materialize(
        matched_df.groupBy(*_ROW_KEY).agg(
            sort_array(collect_set("span")).alias("discovered")
        )
    )
    joined_df = join_smaller(
        keyed_df, discovered_df, _ROW_KEY, "left", match_nulls=True
    )
    span_arrays = (
        when(may_contain_identifiers(text), find_format_spans(text)),
        col("discovered"),
    )
    spans = concat(*(coalesce(span_array, array()) for span_array in span_arrays))
    return aliased.restore(joined_df.withColumn("pii_spans", spans), "pii_spans")


def redact_pii(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Null texts and texts without PII are unchanged.
    """
    aliased = AliasedFrame(documents)
    pii_df = detect_pii(
        aliased.rows.withColumns({name: aliased[name] for name in ("doc_id", "text")}),
        config,
    )
    return aliased.restore(
        pii_df.withColumn(
            aliased.alias("text"), redact_spans(col("text"), col("pii_spans"))
        )
    )


def learn_context_patterns(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> BootstrapResult:
    """Return the patterns and values that :func:`detect_pii` would use, so they can be reviewed."""
    keyed_df = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    return bootstrap_patterns(_extract_mentions(keyed_df, col("text")), config)


def _extract_mentions(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per candidate identifier, with ``is_seed`` set if it overlaps a format match."""
    extracted_df = df.filter(may_contain_identifiers(text)).select(
        *_ROW_KEY,
        find_format_spans(text).alias("formatted"),
        candidates(text, DISCOVERED_KIND).alias("candidates")
    )
    flagged = arrays_zip(
        "candidates",
        _flag_overlaps(col("candidates.span"), col("formatted")).alias("is_seed"),
    )
    return materialize(
        extracted_df.select(*_ROW_KEY, inline(flagged)).select(
            *_ROW_KEY, "candidates.*", "is_seed"
        )
    )


def _flag_overlaps(spans: Column, reference_spans: Column) -> Column:
    """Flag each span that overlaps a reference span, using a sweep line. ``spans`` must be in ascending order."""

    def make_event(offset: Column, is_query: bool, value: Column) -> Column:
        return struct(
            offset.alias("at"), lit(not is_query).alias("tells"), value.alias("value")
        )

    def sweep(events: Column) -> Column:
        max_ends = prefix_scan(
            transform(
                events, lambda event: when(event.tells, event.value).otherwise(0)
            ),
            greatest,
        )
        flags = zip_with(
            events,
            max_ends,
            lambda event, max_end: when(~event.tells, max_end > event.value),
        )
        return F.filter(flags, lambda flag: flag.isNotNull())

    query_events = transform(spans, lambda span: make_event(span.end, True, span.start))
    reference_events = transform(
        reference_spans, lambda span: make_event(span.start, False, span.end)
    )
    return bind_once(sort_array(concat(query_events, reference_events)), sweep)
